"""Near duplicates and exact nearest neighbours among embedding vectors.

Both take a column of arrays of numbers. A vector that is null or has a component that is null or
not finite takes no part. Only vectors of one length are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlay.llm.components import connected_components
from parlay.llm.near_duplicates import whole_blocks
from parlay.session import checkpointed

SIMILARITY = 0.95
#: Share of the pairs at the threshold that no leaf may bring together, on average over the vectors.
MISSED = 0.001
LEAST_TREES = 8
#: Vectors compared with each other in a leaf, about, and rows of them at once.
LEAF_ROWS, TILE_ROWS = 4096, 512
#: Vectors that trees are grown from, at least, and of each leaf; levels after which no leaf is split.
SAMPLE_ROWS, SAMPLED_OF_LEAF, DEEPEST = 20_000, 16, 64
#: Candidates and queries compared at once by the exact search.
CANDIDATE_ROWS, QUERY_ROWS = 20_000, 2_000


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array, dtype: str = "float64") -> np.ndarray:
    """The rows of a list column, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tree:
    """Splits unit vectors by random planes until a leaf has about ``LEAF_ROWS`` of them.

    All nodes of a level share a plane's direction. Each has its own offset, at random near the mean of
    its vectors, so that a dense group is split as well as the rest, and elsewhere in each tree.
    """

    def __init__(self, sample: np.ndarray, near: np.ndarray, most: float, rng: np.random.Generator):
        """``near`` has a vector close to each of the sample; ``together`` tells which of them share its leaf."""
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.together = np.ones(len(sample), dtype=bool)
        self.splits_copies = False
        node = np.zeros(len(sample), dtype=np.int64)
        while len(self.levels) < DEEPEST and (large := (sizes := np.bincount(node)) > most).any():
            plane = rng.standard_normal(sample.shape[1])
            place = sample @ plane
            mean = np.bincount(node, place) / sizes
            spread = np.sqrt(np.bincount(node, (place - mean[node]) ** 2) / sizes)
            cut = np.where(large, mean + rng.uniform(-0.5, 0.5, len(sizes)) * spread, np.inf)
            side = place > cut[node]
            # Where most vectors link with each other, a vector near to one is near to some on either side.
            order = np.argsort(node, kind="stable")
            means = np.add.reduceat(sample[order], np.cumsum(sizes) - sizes) / sizes[:, None]
            tight = (means**2).sum(axis=1) >= SIMILARITY
            self.splits_copies |= bool((tight & large).any())
            self.together &= (side == (near @ plane > cut[node])) | tight[node]
            used, node = np.unique(2 * node + side, return_inverse=True)
            children = np.full(2 * len(sizes), -1)
            children[used] = np.arange(len(used))
            children = children.reshape(-1, 2)
            self.levels.append((plane, cut, np.where(children < 0, children[:, ::-1], children)))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), dtype=np.int64)
        for plane, cut, children in self.levels:
            node = children[node, (vectors @ plane > cut[node]).astype(np.int64)]
        return node


def grow_trees(sample: np.ndarray, most: float) -> list[Tree]:
    """As many trees as it takes for pairs at the threshold to share a leaf in one, but for a share of ``MISSED``.

    The share is measured: each vector of the sample gets a made-up neighbour at the threshold. The
    parts of a split group of near copies are connected by ``LEAST_TREES`` trees that split it differently.
    """
    rng = np.random.default_rng(sample.shape[1])
    away = rng.standard_normal(sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    near = SIMILARITY * sample + math.sqrt(1 - SIMILARITY**2) * away
    trees, missed = [], np.ones(len(sample), dtype=bool)
    while missed.mean() > MISSED or len(trees) < LEAST_TREES and any(tree.splits_copies for tree in trees):
        trees.append(Tree(sample, near, most, rng))
        missed &= ~trees[-1].together
    return trees


def blocks_of(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """First row and unit vectors of each block of a table that is sorted by ``block``."""
    blocks, vectors = table.column("block").to_numpy(), table.column("vector").combine_chunks()
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    for start, stop in zip(starts, [*starts[1:], len(blocks)], strict=True):
        if stop - start > 1:
            yield start, unit(matrix(vectors.slice(start, stop - start)))


def spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that suffice to connect the rows of each block as all its links do."""
    for table in whole_blocks(batches):
        found: list[tuple[int, int]] = []
        for first, vectors in blocks_of(table):
            root = np.arange(len(vectors))
            for start in range(0, len(vectors), TILE_ROWS):
                near = vectors[start:start + TILE_ROWS] @ vectors[:start + TILE_ROWS].T >= SIMILARITY
                near = np.tril(near, start - 1)
                for row in np.flatnonzero(near.any(axis=1)):
                    others = np.flatnonzero(near[row])
                    roots, at = np.unique(root[others], return_index=True)
                    found.extend((first + start + row, first + other) for other in others[at])
                    root[start + row] = roots[0]
                    if len(roots) > 1:
                        root[np.isin(root, roots)] = roots[0]
        nodes, ends = table.column("node").combine_chunks(), np.array(found, dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": nodes.take(pa.array(ends[:, 0])), "b": nodes.take(pa.array(ends[:, 1]))})


def link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each row within its block, counted with copies; in a crossing block, only those between parts."""
    for table in whole_blocks(batches):
        part, copies = table.column("part").to_numpy(), table.column("copies").to_numpy().astype(np.float64)
        crossing, links = table.column("crossing").to_numpy(), np.zeros(len(table))
        for first, vectors in blocks_of(table):
            own = slice(first, first + len(vectors))
            lower = part[own] == part[own].min()
            left, right = np.flatnonzero(lower), np.flatnonzero(~lower if crossing[first] else lower)
            for start in range(0, len(left), TILE_ROWS):
                rows = left[start:start + TILE_ROWS]
                near = (vectors[rows] @ vectors[right].T >= SIMILARITY).astype(np.float64)
                if crossing[first]:
                    links[first + right] += copies[first + rows] @ near
                else:
                    near[np.arange(len(rows)), start + np.arange(len(rows))] = 0
                links[first + rows] += near @ copies[first + right]
        yield pa.record_batch({"node": table.column("node").combine_chunks(), "links": links.astype(np.int64)})


def near_duplicate_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: id, n_links, component and kept.

    Random trees bring near vectors together in leaves, and each leaf is searched by exact cosine.
    The links found form the components; then all pairs within a component are compared, so
    ``n_links`` is exact for it. There are as many trees as a miss rate of ``MISSED`` takes for pairs
    at the threshold. Equal vectors are compared once, and link with each other. A component's name
    is its smallest id. Zero vectors link with nothing. With a null id a vector links as others do,
    and sorts first.
    """
    valid = usable(F.col(vector)) & F.exists(vector, lambda x: x != 0)
    named = rows.select(F.col(id_column).alias("id"), F.when(valid, F.col(vector)).alias("vector"))
    distinct = (named.where("vector is not null").groupBy("vector")
                .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                .select(F.struct(F.col("first").cast("bigint").alias("first"), F.xxhash64("vector").alias("hash"))
                        .alias("node"), "copies", "vector")
                .transform(checkpointed))

    forests = {}
    for length, count in distinct.groupBy(F.size("vector")).count().collect():
        if count > LEAF_ROWS:
            share = min(1.0, max(SAMPLE_ROWS / count, SAMPLED_OF_LEAF / LEAF_ROWS))
            sample = (distinct.where((F.size("vector") == length)
                                     & (F.pmod("node.hash", F.lit(1 << 30)) < int(share * (1 << 30))))
                      .select("node.hash", "vector").toArrow().sort_by("hash"))
            forests[length] = grow_trees(unit(matrix(sample.column("vector").combine_chunks())), share * LEAF_ROWS)
    sent = rows.sparkSession.sparkContext.broadcast(forests)

    @F.arrow_udf("array<int>")
    def leaves(batch: pa.Array) -> pa.Array:
        lengths = np.diff(batch.offsets.to_numpy())
        out: list[np.ndarray | None] = [None] * len(batch)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            vectors = unit(matrix(batch.take(pa.array(at))))
            found = [tree.leaves(vectors) for tree in sent.value.get(int(length), [])] or [np.zeros(len(at), dtype=int)]
            for place, row in zip(at, np.stack(found, axis=1), strict=True):
                out[place] = row
        return pa.array(out, pa.list_(pa.int32()))

    node = "struct<first: bigint, hash: bigint>"
    found = (distinct.select("node", "vector", F.posexplode(leaves("vector")).alias("tree", "leaf"))
             .select(F.xxhash64(F.size("vector"), "tree", "leaf").alias("block"), "node", "vector")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(spanning_links, f"a {node}, b {node}"))
    groups = connected_components(found).transform(checkpointed)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / LEAF_ROWS).cast("int").alias("parts"))
    counts = (groups.join(sizes, "component")
              .withColumns({"part": F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"),
                            "other": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
              .select("node", "part", (F.col("part") != F.col("other")).alias("crossing"),
                      F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
              .join(distinct, "node").repartition("block").sortWithinPartitions("block")
              .mapInArrow(link_counts, f"node {node}, links bigint")
              .groupBy("node").agg(F.sum("links").alias("links")))
    described = (distinct.join(groups, "node", "left").join(counts, "node", "left")
                 .select(F.col("vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                         .alias("n_links"), F.coalesce("component", "node")["first"].alias("component")))
    return (named.join(described, F.col("vector") == F.col("of"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component"))))


def threshold_search(ids: np.ndarray, rows: np.ndarray, rising: np.ndarray, query: np.ndarray,
                     own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` rows with the highest inner product, by the threshold algorithm.

    ``rising`` has, for each dimension, the rows in rising order of its values. All lists are read in
    parallel from the end that suits the query's sign; no unread row can score above the sum of the
    last values read.
    """
    falls, rises = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    used = np.concatenate([falls, rises])
    unread = ids != own
    best, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=rows.dtype)
    depth, step, total = 0, 4 * count, len(rows)
    while depth < total:
        stop = min(depth + step, total) if len(used) else total
        reached = np.zeros(total, dtype=bool)
        reached[rising[falls, total - stop:total - depth]] = True
        reached[rising[rises, depth:stop]] = True
        new = np.flatnonzero(reached & unread if len(used) else unread)
        unread[new] = False
        found = rows[new] @ query
        if len(best) == count:
            new, found = new[found >= scores[-1]], found[found >= scores[-1]]
        elif len(new) > count:
            high = found >= np.partition(found, -count)[-count]
            new, found = new[high], found[high]
        best, scores = np.concatenate([best, new]), np.concatenate([scores, found])
        order = np.lexsort((ids[best], -scores))[:count]
        best, scores = best[order], scores[order]
        depth, step = stop, 2 * step
        if depth < total and len(best) == count:
            last = np.concatenate([rising[falls, total - 1 - depth], rising[rises, depth]])
            if rows[last, used] @ query[used] < scores[-1]:
                break
    return ids[best], scores


def nearest_by_product(rows: DataFrame, queries: Column, count: int = 10, scale: int = 1024,
                       id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` highest inner products of each query with all rows but those of its own id.

    Components are floor(scale * x). Returns query_id, rank, vec_id and score; ties go to the smaller
    id. ``queries`` tells which rows are queries; of rows that repeat a query's id, the smallest
    vector is the query. Rows without an id take no part.
    """
    whole = rows.where(usable(F.col(vector)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("vec_id"), queries.alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")).transform(checkpointed)
    asked = whole.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = max(1, math.ceil(whole.count() / CANDIDATE_ROWS))
    asking = max(1, math.ceil(whole.where("asks").count() / QUERY_ROWS))

    def dealt(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Rows in one of their own parts, once for each part of the other side."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_parts)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {other_parts - 1}L)")))
                .withColumn("length", F.size("vector")).select("length", "part", "asking", "vec_id", "vector"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, candidates = left["vec_id"].to_numpy(), np.stack(left["vector"].to_numpy()).astype(np.int64)
            wanted = np.stack(right["vector"].to_numpy()).astype(np.int64)
            widest = float(np.abs(candidates).max()) * float(np.abs(wanted).max()) * candidates.shape[1]
            if widest < 2**53:  # exact as doubles, which multiply faster
                candidates, wanted = candidates.astype(np.float64), wanted.astype(np.float64)
            rising = np.ascontiguousarray(np.argsort(candidates, axis=0, kind="stable").T)
            for own, query in zip(right["vec_id"].tolist(), wanted, strict=True):
                best, scores = threshold_search(ids, candidates, rising, query, own, count)
                found.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["length", "part", "asking"]
    found = (dealt(whole, "part", parts, "asking", asking).groupBy(keys)
             .cogroup(dealt(asked, "asking", asking, "part", parts).groupBy(keys))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
