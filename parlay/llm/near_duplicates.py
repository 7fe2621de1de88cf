"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

Documents with the same set of shingles are one node, however many copies there are. Each node has
``HASHES`` MinHash values. Nodes that agree on all values of a band are compared value by value:
after each part of the values, a pair is dropped if the posterior probability that its similarity
reaches the threshold is below ``TOLERANCE`` (uniform prior). The pairs left link nodes into
clusters, each cluster's shingles are brought together, and every pair in it that survives the same
test is verified exactly.

Groups are compared in blocks of ``CHUNK`` by ``CHUNK`` nodes, so a group of any size is spread over
tasks. Blocks return link counts and spanning links, never all of their pairs.

At the threshold itself, the bands miss a pair with probability 3e-5, and less above it.

Defined results: words are runs of characters other than white space, as they stand; a text of one
to four words is one shingle; a text without words, or null, links with nothing, not even its like;
rows that repeat a document link with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches, slices
from parlay.llm.components import connected_components
from parlay.session import checkpointed

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_HASHES = 20, 4
HASHES = BANDS * BAND_HASHES
TOLERANCE = 1e-5
CHUNK = 512
#: Hash values compared before the next test, and words whose hash a worker remembers.
PART, REMEMBERED = 16, 100_000

_FACTORS = np.random.default_rng(7).integers(1 << 32, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


_hashes = _WordHashes()


def shingles(text: str) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    words = text.split()
    codes = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(max(len(words) - SHINGLE_WORDS, 0) + bool(words), width, dtype=np.uint64)
    for at in range(width):
        rolled = (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[at:at + len(rolled)]
    return np.unique((rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of each MinHash value."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    mixed = hashes ^ (hashes >> np.uint64(32))
    for start in range(0, len(mixed), 4096):
        lowest = np.minimum(lowest, (mixed[start:start + 4096] * _FACTORS[:, None]).min(axis=1))
    return ((lowest ^ (lowest >> np.uint64(17)) ^ (lowest >> np.uint64(37))) & np.uint64(0xFFFF)).astype("<u2")


def fewest_matches(seen: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``seen`` that leave a pair a chance of at least ``tolerance``."""
    chance = 0.0
    for matches in range(seen + 1):
        chance += comb(seen + 1, matches) * similarity**matches * (1 - similarity) ** (seen + 1 - matches)
        if chance >= tolerance:
            return matches
    return seen


_FEWEST = {seen: fewest_matches(seen) for seen in range(PART, HASHES + 1, PART)}


def likely_pairs(block: np.ndarray, chunk: np.ndarray, crossing: np.ndarray,
                 signatures: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one block that may reach the threshold. Rows are sorted by block.

    In a block that crosses two chunks, only rows of different chunks are compared.
    """
    for step in range(1, len(block)):
        first = np.flatnonzero(block[step:] == block[:-step])
        if not len(first):
            return
        first = first[~crossing[first] | (chunk[first] != chunk[first + step])]
        matches = np.zeros(len(first), dtype=np.int64)
        for seen, fewest in _FEWEST.items():
            part = slice(seen - PART, seen)
            matches += (signatures[first, part] == signatures[first + step, part]).sum(axis=1)
            first, matches = first[matches >= fewest], matches[matches >= fewest]
        yield first, first + step


class Forest:
    """Links between rows that suffice to connect them as all links seen do."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)
        self.links: list[tuple[int, int]] = []

    def find(self, row: int) -> int:
        while self.root[row] != row:
            self.root[row] = row = self.root[self.root[row]]
        return row

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        new = self.root[first] != self.root[second]
        for one, other in zip(first[new].tolist(), second[new].tolist(), strict=True):
            if (left := self.find(one)) != (right := self.find(other)):
                self.root[max(left, right)] = min(left, right)
                self.links.append((one, other))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their column ``block``, cut anew so that no block is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        if not len(blocks):
            continue
        cut = int(np.searchsorted(blocks, blocks[-1]))
        if cut or held and held[-1].column("block")[-1].as_py() != blocks[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)], batch.schema).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def in_blocks(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add block, chunk and crossing: each row once for every block that compares its chunk.

    Rows alone in their group are left out.
    """
    own = Window.partitionBy(group)
    return (rows.withColumns({"chunk": F.floor((F.row_number().over(own.orderBy(order)) - 1) / CHUNK).cast("int"),
                              "members": F.count("*").over(own)})
            .where("members > 1")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.floor((F.col("members") - 1) / CHUNK).cast("int"))))
            .withColumn("block", F.xxhash64(group, F.least("chunk", "other"), F.greatest("chunk", "other")))
            .withColumn("crossing", F.col("chunk") != F.col("other")).drop("members", "other"))


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype="<u2").reshape(-1, HASHES)
    return (*(table.column(name).to_numpy() for name in ("block", "chunk", "crossing")), packed)


def _spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_blocks(batches):
        forest, nodes = Forest(len(table)), table.column("node").to_pylist()
        for first, second in likely_pairs(*_columns(table)):
            forest.add(first, second)
        yield pa.record_batch({"a": pa.array([nodes[one] for one, _ in forest.links], pa.binary()),
                               "b": pa.array([nodes[other] for _, other in forest.links], pa.binary())})


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each row within its block, counted with copies, and a spanning link for it, if any."""
    for table in whole_blocks(batches):
        nodes, copies = table.column("node").to_pylist(), table.column("copies").to_numpy()
        sets = [np.frombuffer(item.as_buffer(), dtype=np.uint64) for item in table.column("shingles")]
        sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
        forest, links = Forest(len(table)), np.zeros(len(table), dtype=np.int64)
        pairs = list(likely_pairs(*_columns(table)))
        first, second = (np.concatenate([pair[at] for pair in pairs] or [np.empty(0, dtype=np.int64)])
                         for at in (0, 1))
        order = np.argsort(first, kind="stable")
        first, second = first[order], second[order]
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(first)], strict=True):
            own, others = sets[first[start]], second[start:stop]
            joined = np.concatenate([sets[other] for other in others])
            same = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
            common = np.add.reduceat(same, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            linked = others[common >= SIMILARITY * (len(own) + sizes[others] - common) - 1e-9]
            links[first[start]] += copies[linked].sum()
            links[linked] += copies[first[start]]
            forest.add(np.full(len(linked), first[start]), linked)
        counted = np.flatnonzero(links)
        yield pa.record_batch({
            "a": pa.array([nodes[at] for at in counted] + [nodes[one] for one, _ in forest.links], pa.binary()),
            "b": pa.array([None] * len(counted) + [nodes[other] for _, other in forest.links], pa.binary()),
            "links": np.concatenate([links[counted], np.zeros(len(forest.links), dtype=np.int64)])})


def find_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, key, component, n_links and kept.

    ``key`` is a digest of id and text. ``component`` is the smallest id that can be reached by links
    and ``n_links`` the number of other documents at or above the similarity. ``kept`` marks one
    document per component, the first by id, and every row that repeats it.
    """
    @F.arrow_udf("struct<node: binary, signature: binary>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            nodes, signatures = [], []
            for texts in slices(batch):
                for one in texts:
                    hashes = shingles(one)
                    nodes.append(xxhash.xxh128_digest(hashes.tobytes()) if len(hashes) else None)
                    signatures.append(signature(hashes).tobytes() if len(hashes) else None)
            yield pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary())],
                                             ["node", "signature"])

    @F.arrow_udf("binary")
    def packed_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingles(one).tobytes() for texts in slices(batch) for one in texts], pa.binary())

    keyed = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text).alias("text"), document_key(id_column, text))
    signed_docs = (keyed.withColumn("signed", signed("text"))
                   .select("id", "key", "signed.node", "signed.signature").transform(checkpointed))
    nodes = (signed_docs.where("node is not null").groupBy("node")
             .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"),
                  F.count("*").alias("copies"), F.first("signature").alias("signature")).transform(checkpointed))

    bands = nodes.select("node", F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), at -> xxhash64(at, substring(signature, at * {2 * BAND_HASHES} + 1, "
        f"{2 * BAND_HASHES})))")).alias("band"))
    clusters = connected_components(
        in_blocks(bands, "band", "node").drop("band").join(nodes.select("node", "signature"), "node")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_spanning, "a binary, b binary"))

    members = clusters.join(nodes.select("node", "copies", "signature", F.col("first.key").alias("key")), "node")
    texts = (keyed.select("key", "text").join(members, "key").dropDuplicates(["key"])
             .select("node", packed_shingles("text").alias("shingles")))
    found = (in_blocks(members.select("component", "node", "copies", "signature"), "component", "node")
             .drop("component").join(texts, "node").repartition("block").sortWithinPartitions("block")
             .mapInArrow(_verified, "a binary, b binary, links long").transform(checkpointed))
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))

    described = nodes.join(groups, "node", "left").join(links, "node", "left")
    named = (described.withColumn("component", F.coalesce("component", "node"))
             .select("node", "component", "first", "copies", "links"))
    firsts = named.groupBy("component").agg(F.min("first").alias("group_first"))
    described = named.join(firsts, "component").select(
        F.col("node").alias("of"), "group_first",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed_docs.join(described, F.col("node") == F.col("of"), "left")
            .select("id", "key", F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("group_first.id"))
                    .alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("key") == F.col("group_first.key"), F.lit(True)).alias("kept")))


def document_key(id_column: str, text: str):
    """A digest of a document's id and text."""
    return F.md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.lit(" "),
                          F.coalesce(F.col(text), F.lit(""))).cast("binary")).alias("key")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, with all its columns, and every document without words."""
    dropped = find_near_duplicates(docs, id_column, text)
    kept = dropped.where("kept").groupBy(F.col("key").alias("__key")).agg(F.count("*").alias("__rows"))
    return (docs.withColumn("__key", document_key(id_column, text)).join(kept, "__key")
            .dropDuplicates(["__key"]).drop("__key", "__rows"))
