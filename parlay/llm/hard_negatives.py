"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Vectors are sorted along a Hilbert curve through all dimensions and written as Parquet in blocks of
``BLOCK_ROWS`` neighbours. Each block has a zone map, its lowest and highest value in each dimension.
Interval arithmetic turns a zone map into bounds for the inner product of an anchor with any row of
the block, and an anchor reads only the blocks that can hold a row of its score windows. For its
positives the window begins at the score of the last positive found in its own block.

Anchors meet blocks in parts of about ``ANCHOR_ROWS``; no task holds more than one part and one block.

Defined results: components become ``floor(scale * x)``, scores are exact integers; ties go to the
smaller id. A row without id or label, whose vector is null or empty or has a component that is null
or not finite, takes no part. Only vectors of one length are compared. A row never matches one of its
own id; of rows that repeat an anchor's id, the one with the smallest label and vector is the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlay.llm.vectors import matrix, usable
from parlay.session import checkpointed, fresh_work_path

BLOCK_ROWS, ANCHOR_ROWS = 2048, 4096
#: Zone maps compared with a part of the anchors at once, and anchors compared with a block at once.
ZONES, TILE_ROWS = 4096, 512
#: Bits of each dimension that place a vector on the curve.
CURVE_BITS = 2
POSITIVES, NEGATIVES = 5, 3
#: Scores of negatives, in percent of the positive's.
LOWEST, HIGHEST = 50, 95
#: Ends of a window without bounds.
BOTTOM, TOP = -(1 << 62), 1 << 62


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place on the Hilbert curve of each row of cell numbers below ``2 ** bits``, as bytes that sort."""
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1) * below
            swapped = (axes[0] ^ axis) & below & ~turned
            axes[0] ^= turned | swapped
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        flips ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    axes ^= flips
    planes = np.concatenate([axes >> bit & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def best_scores(anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
                count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of the ``count`` highest scores of each anchor from low to high; ties to the first rows."""
    scores = anchors @ rows.T
    scores[~(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))] = -np.inf
    every, found = np.arange(len(anchors)), []
    for _ in range(min(count, len(rows))):
        row = np.argmax(scores, axis=1)
        score = scores[every, row]
        some = score > -np.inf
        found.append(np.stack([every[some], row[some], score[some].astype(np.int64)]))
        scores[every, row] = -np.inf
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, dtype=np.int64),) * 3


def write_blocks(rows: DataFrame, positives: int) -> DataFrame:
    """Blocks of (vec_id, label, asks, vector) rows with zone maps, read back from Parquet.

    ``anchors`` has the rows that ask, each with a bound: its score with the last of its positives in the
    block, if there are enough.
    """
    spark = rows.sparkSession
    widest = rows.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0] or 1

    @F.arrow_udf("binary")
    def place(batch: pa.Array) -> pa.Array:
        out: list[bytes] = [b""] * len(batch)
        lengths = np.diff(batch.offsets.to_numpy())
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            cells = ((matrix(batch.take(pa.array(at))) / widest + 1) * (1 << CURVE_BITS) / 2).astype(np.int64)
            for row, one in zip(at, curve_places(np.minimum(cells, (1 << CURVE_BITS) - 1)), strict=True):
                out[row] = one
        return pa.array(out, pa.binary())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for length in np.unique(batch.column("length").to_numpy()):
                own = batch.filter(pa.array(batch.column("length").to_numpy() == length))
                for start in range(0, len(own), BLOCK_ROWS):
                    yield block(own.slice(start, BLOCK_ROWS), number)
                    number += 1

    def block(own: pa.RecordBatch, number: int) -> pa.RecordBatch:
        own = own.take(pa.array(np.argsort(own.column("vec_id").to_numpy(), kind="stable")))
        ids, labels, vectors = own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own.column("vector"))
        asks = np.flatnonzero(own.column("asks").to_numpy(zero_copy_only=False))
        allowed = (labels[asks, None] == labels) & (ids[asks, None] != ids)
        bound = np.full(len(asks), BOTTOM)
        anchor, _, score = best_scores(vectors[asks], vectors, allowed, np.full(len(asks), -np.inf),
                                       np.full(len(asks), np.inf), positives)
        full = np.flatnonzero(np.bincount(anchor, minlength=len(asks)) == positives)
        bound[full] = np.array([score[anchor == at].min() for at in full], dtype=np.int64)
        anchors = [{"vec_id": ids[at], "label": labels[at], "vector": vectors[at].astype(np.int64), "bound": low}
                   for at, low in zip(asks, bound, strict=True)]
        return pa.record_batch({
            "block": pa.array([number]), "length": pa.array([vectors.shape[1]], pa.int32()),
            "lows": pa.array([vectors.min(axis=0).astype(np.int64)]), "highs": pa.array([vectors.max(axis=0).astype(np.int64)]),
            "ids": pa.array([ids.tobytes()]), "labels": pa.array([labels.tobytes()]), "vectors": pa.array([vectors.tobytes()]),
            "anchors": pa.array([anchors], pa.list_(pa.struct([
                ("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64())), ("bound", pa.int64())])))})

    path = fresh_work_path(spark, "hard_negatives", "blocks")
    (rows.withColumns({"length": F.size("vector"), "place": place("vector")})
     .repartitionByRange("length", "place", "vec_id").sortWithinPartitions("length", "place", "vec_id")
     .mapInArrow(packed, "block bigint, length int, lows array<bigint>, highs array<bigint>, ids binary, labels binary, "
                         "vectors binary, anchors array<struct<vec_id: bigint, label: bigint, vector: array<bigint>, bound: bigint>>")
     .write.parquet(path))
    return spark.read.parquet(path)


def stacked(column: pd.Series) -> np.ndarray:
    """Integers as doubles, which multiply faster; scores below 2 ** 53 stay exact."""
    return np.stack(column.to_numpy()).astype(np.float64)


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with a vector from each block's lows to its highs."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


def meets(windows: pd.Series, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether any of an anchor's windows meets the bounds of each block."""
    return np.array([np.any([(most[at] >= one["low"]) & (least[at] <= one["high"]) for one in own], axis=0)
                     for at, own in enumerate(windows)])


def search_windows(anchors: DataFrame, blocks: DataFrame, parts: int, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows of each window: ``anchor_id``, ``window`` (from 0), ``vec_id``, ``score`` and ``rank``.

    ``anchors`` has part, vec_id, label, vector and windows (array of low and high, none of them empty).
    """
    zones = max(1, -(-blocks.count() // ZONES))

    def needed(asking: pd.DataFrame, maps: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(maps):
            return pd.DataFrame({"part": [], "block": []}, dtype="int64")
        bounds = score_bounds(stacked(asking["vector"]), stacked(maps["lows"]), stacked(maps["highs"]))
        chosen = meets(asking["windows"], *bounds).any(axis=0)
        return pd.DataFrame({"part": asking["part"].iloc[0], "block": maps["block"].to_numpy()[chosen]})

    def search(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((4, 0), dtype=np.int64)]
        if len(asking) and len(block):
            own = block.iloc[0]
            ids, labels = np.frombuffer(own["ids"], dtype=np.int64), np.frombuffer(own["labels"], dtype=np.int64)
            rows = np.frombuffer(own["vectors"]).reshape(len(ids), -1)
            bounds = score_bounds(stacked(asking["vector"]), own["lows"][None].astype(float), own["highs"][None].astype(float))
            asking = asking[meets(asking["windows"], *bounds)[:, 0]]
            for start in range(0, len(asking), TILE_ROWS):
                tile = asking.iloc[start:start + TILE_ROWS]
                own_ids, vectors = tile["vec_id"].to_numpy(), stacked(tile["vector"])
                allowed = ((tile["label"].to_numpy()[:, None] == labels) == same_label) & (own_ids[:, None] != ids)
                for window in range(max(map(len, tile["windows"]))):
                    some = np.flatnonzero([len(windows) > window for windows in tile["windows"]])
                    ends = [tile["windows"].iloc[at][window] for at in some]
                    anchor, row, score = best_scores(vectors[some], rows, allowed[some], np.array([end["low"] for end in ends]),
                                                     np.array([end["high"] for end in ends]), count)
                    found.append(np.stack([own_ids[some[anchor]], np.full(len(row), window), ids[row], score]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "window", "vec_id", "score"])

    maps = (blocks.select("block", "length", "lows", "highs")
            .withColumns({"zone": F.pmod(F.xxhash64("block"), F.lit(zones)), "of": F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))})
            .withColumn("part", F.xxhash64("length", "of")))
    pairs = (anchors.withColumn("zone", F.explode(F.expr(f"sequence(0L, {zones - 1}L)"))).groupBy("part", "zone")
             .cogroup(maps.groupBy("part", "zone")).applyInPandas(needed, "part bigint, block bigint")
             .transform(checkpointed))
    found = (anchors.join(pairs, "part").groupBy("part", "block")
             .cogroup(blocks.drop("anchors", "length").join(pairs, "block").groupBy("part", "block"))
             .applyInPandas(search, "anchor_id bigint, window bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, anchors: Column, scale: int = 256, id_column: str = "vec_id",
                        label: str = "label", vector: str = "embedding") -> DataFrame:
    """The best ``NEGATIVES`` rows of other labels for each anchor and each of its positives.

    ``anchors`` tells which rows are anchors. An anchor's positives are its ``POSITIVES`` best other rows of
    its label. A negative scores from ``LOWEST`` to ``HIGHEST`` percent of the positive. Labels are integers.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    whole = rows.where(usable(F.col(vector)) & F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    blocks = write_blocks(whole, POSITIVES)
    asked = blocks.select("block", "length", F.explode("anchors").alias("anchor")).select("block", "length", "anchor.*")
    parts = max(1, -(-asked.count() // ANCHOR_ROWS))
    # Anchors of one block stay together, so that a part needs few blocks.
    asked = (asked.withColumn("part", F.xxhash64("length", F.pmod(F.xxhash64("block"), F.lit(parts))))
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "part", "bound")).alias("own"))
             .select("vec_id", "own.*").transform(checkpointed))

    def windows(low: Column, high: Column) -> Column:
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    open_window = asked.withColumn("windows", F.array(windows(F.col("bound"), F.lit(TOP)))).drop("bound")
    positives = search_windows(open_window, blocks, parts, True, POSITIVES).withColumns({
        "low": F.ceil(F.expr(f"{LOWEST} * score / 100D")), "high": F.floor(F.expr(f"{HIGHEST} * score / 100D"))})
    positives = (positives.where("low <= high").withColumn(
        "window", F.row_number().over(Window.partitionBy("anchor_id").orderBy("rank")) - 1)
        .select("anchor_id", "window", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "low", "high")
        .transform(checkpointed))
    asking = asked.drop("bound").join(
        positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("window", "low", "high"))),
                        lambda one: windows(one["low"], one["high"])).alias("windows")), "vec_id")
    return (search_windows(asking, blocks, parts, False, NEGATIVES).join(positives, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", F.col("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
