"""Passages of a given number of bytes that occur more than once in a corpus.

A suffix array finds them: where the suffixes are in order of their first ``length`` bytes and then of
their place, the nearest smaller place before a suffix is its neighbour exactly if the two share those
bytes. Its longest previous factor then has at least ``length`` bytes, and the suffix starts a later
copy. In the same way the neighbour after it tells of copies still to come.

No task holds the suffixes of the whole corpus. Each is dealt by its anchor: of the 64-byte strings
inside its first ``length`` bytes, the one with the lowest hash. Suffixes that share ``length`` bytes
share the anchor, and neighbouring suffixes mostly have the same one, so they travel as one piece of
text. Pieces with the same hash are copies as a whole, and only one of them is compared. Where an
anchor has more than ``MOST`` different pieces, their suffixes are grouped by digest.

Defined results: texts are UTF-8 bytes, a null text is empty; places are ordered by document id, then
by position; of rows that repeat both id and text, each is treated as the others are; a text shorter
than ``length`` has no repeats, and matches never reach from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches
from parlay.llm.near_duplicates import whole_blocks
from parlay.session import fresh_work_path

LENGTH, ANCHOR = 200, 64
#: Different pieces of one anchor that are compared in one task.
MOST = 4096
#: Bytes whose anchors are found at once; a longer text is read in parts. A place has 24 bits.
PART_BYTES = 1 << 20
PLACE = np.uint64((1 << 24) - 1)

_codes = np.random.default_rng(11).integers(1, 1 << 64, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Cuts texts into pieces whose suffixes have one anchor."""

    def __init__(self, length: int):
        self.length = length
        self.up = powers(_FACTOR, 2 * PART_BYTES + 2 * length)
        self.down = powers(pow(_FACTOR, -1, 1 << 64), len(self.up))

    def pieces(self, parts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Of each piece: its part, its first suffix there, its number of suffixes, anchor and hash."""
        text = np.frombuffer(b"".join(parts), dtype=np.uint8)
        ends = np.cumsum([len(part) for part in parts])
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_codes[text] * self.up[:len(text)])])

        def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return mixed((sums[stop] - sums[start]) * self.down[start])

        grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * self.down[:len(sums) - ANCHOR])
        lowest, span, width = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1, self.length - ANCHOR + 1
        while 2 * span <= width:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
        if span < width:
            lowest = np.minimum(lowest[:span - width], lowest[width - span:])
        anchor = (lowest & PLACE).astype(np.int64)

        firsts = np.concatenate([[0], ends[:-1]])
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new[firsts] = True
        start = np.flatnonzero(new)
        part = np.searchsorted(ends, start, side="right")
        stop = np.minimum(np.append(start[1:], len(anchor)), ends[part] - self.length + 1)
        start, stop, part = (column[stop > start] for column in (start, stop, part))
        own = anchor[start]
        whole = mixed(hashed(start, stop + self.length - 1) + (own - start).astype(np.uint64) * np.uint64(_FACTOR)
                      + (stop - start).astype(np.uint64))
        return part, start - firsts[part], stop - start, grams[own].view(np.int64), whole.view(np.int64)


def repeated_suffixes(text: bytes, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which of the suffixes at ``starts`` (rising) share their first ``length`` bytes with an earlier one.

    Unless the first is kept, also those that share them with a later one.
    """
    padded = np.frombuffer(text + bytes(length), dtype=np.uint8)
    # Seven bytes fit into one number.
    known = min(7, length)
    packed = sum(padded[at:len(padded) - known + 1 + at].astype(np.int64) << (8 * (known - 1 - at)) for at in range(known))
    rank = np.unique(packed, return_inverse=True)[1]
    while known < length:
        # Two overlapping stretches order the suffixes by as many bytes as they cover.
        step = min(known, length - known)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        known += step
    order = np.argsort(rank[starts], kind="stable")
    same = rank[starts[order[1:]]] == rank[starts[order[:-1]]]
    found = np.zeros(len(starts), dtype=bool)
    found[order[1:][same]] = True
    if not keep_first:
        found[order[:-1][same]] = True
    return found


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``id``, ``hash`` (of the text) and ``spans`` (start, stop) of the texts with repeated passages."""
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            held: list[tuple[int, int, bytes]] = []
            texts, total = batch.column("text"), 0
            for row in range(len(batch)):
                raw = (texts[row].as_py() or "").encode("utf-8", "replace")
                for at in range(0, len(raw) - length + 1, PART_BYTES):
                    held.append((row, at, raw[at:at + PART_BYTES + length - 1]))
                    total += len(held[-1][2])
                    if total >= PART_BYTES:
                        yield described(batch, anchors, held)
                        held, total = [], 0
            if held:
                yield described(batch, anchors, held)

    def described(batch: pa.RecordBatch, anchors: Anchors, held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        part, at, size, anchor, piece = anchors.pieces([raw for _, _, raw in held])
        row = pa.array(np.array([row for row, _, _ in held])[part])
        return pa.record_batch({"id": batch.column("id").take(row), "hash": batch.column("hash").take(row),
                                "at": np.array([start for _, start, _ in held])[part] + at, "size": size,
                                "anchor": anchor, "piece": piece})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            anchor, piece = table.column("block").to_numpy(), table.column("piece").to_numpy()
            # Rows that repeat a document bring its pieces again.
            table = table.filter(pa.array(np.concatenate(
                [[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])])))
            size = table.column("size").to_numpy()
            firsts = np.cumsum(size + length - 1) - (size + length - 1)
            of = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
            found = np.flatnonzero(repeated_suffixes(
                b"".join(table.column("bytes").to_pylist()), firsts[of] + place, length, keep_first))
            new = np.flatnonzero((np.diff(found, prepend=-2) > 1) | (np.diff(of[found], prepend=-1) > 0))
            first, last = found[new], found[np.append(new[1:], len(found))[:len(new)] - 1]
            row, at = pa.array(of[first]), table.column("at").to_numpy()[of[first]]
            yield pa.record_batch({"id": table.column("id").combine_chunks().take(row),
                                   "hash": table.column("hash").combine_chunks().take(row),
                                   "start": at + place[first], "stop": at + place[last] + length})

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, "repeated_passages", name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    pieces = docs.mapInArrow(cut, f"id {id_type}, hash long, at long, size long, anchor long, piece long")
    # Written first, so that the joins with these lists can split an anchor that is very common.
    again = stored(pieces.groupBy("anchor").count().where("count > 1").select("anchor"), "again")
    pieces = stored(pieces.join(again, "anchor", "left_semi"), "pieces")
    kinds = stored(pieces.groupBy("anchor", "piece")
                   .agg(F.count("*").alias("copies"), F.min(F.struct("id", "hash", "at", "size")).alias("first")), "kinds")

    copied = pieces.join(kinds.where("copies > 1").select("anchor", "piece", "first"), ["anchor", "piece"])
    if keep_first:
        copied = copied.where(~F.struct("id", "hash", "at", "size").eqNullSafe(F.col("first")))
    spans = copied.select("id", "hash", F.col("at").alias("start"), (F.col("at") + F.col("size") + length - 1).alias("stop"))

    several = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "several")
    wanted = (kinds.join(several, "anchor").select("first.*", "anchor", "piece", "kinds").groupBy("id", "hash")
              .agg(F.collect_list(F.struct("at", "size", "anchor", "piece", "kinds")).alias("of"))
              .select(F.col("id").alias("of_id"), F.col("hash").alias("of_hash"), "of"))
    different = stored(
        docs.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash")))
        .select("id", "hash", F.col("text").cast("binary").alias("text"), F.explode("of").alias("of"))
        .select("id", "hash", "of.*", F.expr(f"substring(text, int(of.at) + 1, int(of.size) + {length - 1})").alias("bytes")),
        "different")
    compared_spans = (
        different.where(F.col("kinds") <= MOST).withColumnRenamed("anchor", "block")
        .repartition("block").sortWithinPartitions("block", "id", "hash", "at", "piece")
        .mapInArrow(compared, f"id {id_type}, hash long, start long, stop long"))
    suffixes = (different.where(F.col("kinds") > MOST)
                .select("id", "hash", "at", "bytes", F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1)).alias("in"))
                .select("id", "hash", (F.col("at") + F.col("in")).alias("start"),
                        F.unhex(F.md5(F.expr(f"substring(bytes, in + 1, {length})"))).alias("digest")))
    place = F.struct("id", "hash", "start")
    classes = (suffixes.groupBy("digest").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
               .where("earliest != latest").select("digest", "earliest"))
    grouped_spans = suffixes.join(classes, "digest")
    if keep_first:
        grouped_spans = grouped_spans.where(~place.eqNullSafe(F.col("earliest")))
    return (spans.unionByName(compared_spans)
            .unionByName(grouped_spans.select("id", "hash", "start", (F.col("start") + length).alias("stop")))
            .groupBy("id", "hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH,
                   keep_first: bool = True) -> DataFrame:
    """Add ``removed`` (array of start and stop, in bytes) and ``kept`` (binary, the bytes that are left).

    A byte is removed if a string of ``length`` bytes around it also starts at an earlier place; with
    ``keep_first`` false, at any other place. Other columns stay; columns of these names are replaced.
    """
    keyed = in_small_batches(docs).select(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    found = repeated_spans(keyed, length, keep_first).select(
        F.col("id").alias("__id"), F.col("hash").alias("__hash"), F.col("spans").alias("__spans"))

    @F.arrow_udf("struct<removed: array<struct<start: bigint, stop: bigint>>, kept: binary>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text_item, span_item in zip(texts, spans, strict=True):
            raw, own = (text_item.as_py() or "").encode("utf-8", "replace"), []
            for start, stop in sorted((span["start"], span["stop"]) for span in span_item.as_py() or ()):
                if own and start <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], stop)
                else:
                    own.append({"start": start, "stop": stop})
            edges = [0, *(edge for span in own for edge in (span["start"], span["stop"])), len(raw)]
            removed.append(own)
            kept.append(b"".join(raw[start:stop] for start, stop in zip(edges[::2], edges[1::2], strict=True)))
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
             pa.array(kept, pa.binary())], ["removed", "kept"])

    joined = docs.join(found, F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left")
    return (joined.withColumn("__cut", without(F.col(text), F.col("__spans")))
            .withColumns({"removed": F.col("__cut.removed"), "kept": F.col("__cut.kept")})
            .drop("__id", "__hash", "__spans", "__cut"))
