"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by ``SPLIT_PATTERN``; each piece is merged on its own. The merge keeps a segment
tree over the piece's byte positions whose root is the leftmost pair of lowest rank. A merge
changes at most three leaves (the merged pair, its dead right half, and the pair that ends in it),
so it costs a logarithmic number of node updates. Short pieces of equal tree size are merged
together as numpy rows; a piece too long for that has a tree of its own.

Defined results: a null text encodes as an empty text, with no tokens; white space, unknown
characters and very long pieces are ordinary bytes; no special tokens are recognised.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches, slices

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Above any rank times ROW_BYTES, so that leaves of short pieces fit into 32 bits.
NO_PAIR = np.int32(2**31 - 1)
#: Pieces of more bytes than this are merged one at a time.
ROW_BYTES = 64
#: Pieces merged together at most; fewer than FEW_ROWS are faster one at a time.
FEW_ROWS, ROWS_AT_ONCE = 40, 20_000
#: Distinct pieces whose ids a worker remembers, about 200 bytes each.
REMEMBERED = 100_000
#: Texts decoded before they are handed on.
ROWS_DECODED = 500


class PairRanks:
    """Token bytes by id, and the merged id of each pair of ids."""

    def __init__(self, rank_file: bytes):
        self.ids = {base64.b64decode(token): int(rank)
                    for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], dtype=np.int32)
        self.byte_ids = np.array([self.ids[bytes([value])] for value in range(256)], dtype=np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NO_PAIR`` where a side is missing (-1) or the pair never merges."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == wanted), self.ranks[at], NO_PAIR)


def merge_rows(pieces: list[bytes], size: int, pairs: PairRanks) -> list[bytes]:
    """Ids of pieces of at most ``size`` bytes (a power of two), as little-endian unsigned ints."""
    rows = len(pieces)
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=rows)
    raw = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), dtype=np.uint8)
    place = np.arange(size, dtype=np.int32)
    # One column more than there are positions: the neighbour of the first and the last token.
    ids = np.full((rows, size + 1), -1, dtype=np.int32)
    ids[:, :size] = np.where(place < lengths[:, None], pairs.byte_ids[raw.reshape(rows, size)], -1)
    after = np.tile(np.arange(1, size + 2, dtype=np.int32), (rows, 1))
    after[:, size] = size
    before = np.tile(np.arange(-1, size, dtype=np.int32), (rows, 1))
    before[:, 0] = size
    tree = np.full((rows, 2 * size), NO_PAIR)

    def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.where(rank < NO_PAIR, rank * np.int32(size) + position, NO_PAIR)

    tree[:, size:] = leaf(pairs.lookup(ids[:, :size], ids[:, 1:]), place)
    width = size
    while width > 1:
        width //= 2
        tree[:, width:2 * width] = np.minimum(tree[:, 2 * width:4 * width:2], tree[:, 2 * width + 1:4 * width:2])

    row = np.arange(rows)
    while len(row := row[tree[row, 1] < NO_PAIR]):
        rank, here = tree[row, 1] // size, tree[row, 1] % size
        gone = after[row, here]
        right, left = after[row, gone], before[row, here]
        ids[row, here] = rank
        ids[row, gone] = -1
        after[row, here] = right
        before[row, right] = here
        tree[row, size + gone] = NO_PAIR
        tree[row, size + here] = leaf(pairs.lookup(rank, ids[row, right]), here)
        inner = left < size
        tree[row[inner], size + left[inner]] = leaf(
            pairs.lookup(ids[row[inner], left[inner]], rank[inner]), left[inner])
        touched = np.concatenate([row, row, row[inner]])
        node = size + np.concatenate([here, gone, left[inner]])
        for _ in range(size.bit_length() - 1):
            node = node >> 1
            tree[touched, node] = np.minimum(tree[touched, 2 * node], tree[touched, 2 * node + 1])

    live = ids[:, :size] >= 0
    packed, width = ids[:, :size][live].astype("<u4").tobytes(), live.sum(axis=1) * 4
    ends = np.cumsum(width).tolist()
    return [packed[end - count:end] for end, count in zip(ends, width.tolist(), strict=True)]


def merge_long(piece: bytes, pairs: PairRanks) -> bytes:
    """The same merge for one piece of any length."""
    count = len(piece)
    size = 1 << max(1, (count - 1).bit_length())
    none = 1 << 62
    merged = pairs.pairs
    ids = pairs.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    tree = [none] * (2 * size)

    def leaf(left: int, right: int) -> int:
        if left < 0 or right >= count:
            return none
        rank = merged.get((ids[left] << 32) | ids[right])
        return none if rank is None else rank * size + left

    for position in range(count):
        tree[size + position] = leaf(position, position + 1)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(position: int, value: int) -> None:
        node = size + position
        tree[node] = value
        while node > 1:
            node >>= 1
            lowest = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == lowest:
                break
            tree[node] = lowest

    while tree[1] < none:
        ids_here, here = divmod(tree[1], size)
        gone = after[here]
        ids[here], ids[gone] = ids_here, -1
        after[here] = after[gone]
        if after[here] < count:
            before[after[here]] = here
        put(gone, none)
        put(here, leaf(here, after[here]))
        if before[here] >= 0:
            put(before[here], leaf(before[here], here))
    return np.array([token for token in ids if token >= 0], dtype="<u4").tobytes()


class Encoder:
    """Encodes texts, remembering the ids of frequent pieces up to a fixed number of them."""

    def __init__(self, rank_file: bytes):
        self.pairs = PairRanks(rank_file)
        pattern = regex.compile(SPLIT_PATTERN)
        self.split, self.split_from = pattern.findall, pattern.finditer
        self.known: dict[str, bytes] = {}
        self.remembered = REMEMBERED

    def learn(self, pieces: Iterable[str]) -> None:
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if (whole := self.pairs.ids.get(raw)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > ROW_BYTES:
                self.known[piece] = merge_long(raw, self.pairs)
            else:
                by_size.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for size, found in by_size.items():
            if len(found) < FEW_ROWS:
                self.known.update((piece, merge_long(raw, self.pairs)) for piece, raw in found)
                continue
            for start in range(0, len(found), ROWS_AT_ONCE):
                part = found[start:start + ROWS_AT_ONCE]
                self.known.update(zip((piece for piece, _ in part),
                                      merge_rows([raw for _, raw in part], size, self.pairs), strict=True))

    def pieces(self, texts: list[str]) -> list[list[str]]:
        """The pieces of each text; afterwards ``known`` has the ids of all of them."""
        split = [self.split(text) for text in texts]
        wanted = set().union(*split)
        if len(self.known) > self.remembered:
            # Pieces that come again are likely to be frequent.
            self.known = {piece: self.known[piece] for piece in wanted & self.known.keys()}
        self.learn(wanted - self.known.keys())
        return split

    def encode(self, texts: list[str]) -> list[bytes]:
        split, known = self.pieces(texts), self.known
        return [b"".join(map(known.__getitem__, parts)) for parts in split]


_loaded: dict[int, Encoder] = {}


def encoder(rank_file: bytes) -> Encoder:
    """The worker's encoder for a rank file, built on first use."""
    key = hash(rank_file)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Encoder(rank_file)
    _loaded[key].remembered = REMEMBERED
    return _loaded[key]


def read_ranks(spark: SparkSession, tokenizer_dir: str | None = None):
    """The rank file (under 1 MB) from a folder, TOKENIZER_DIR by default, sent to every worker."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit ids) and ``n_tokens``.

    Columns of these names are replaced; all others stay as they are.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(ranks.value)
        for batch in batches:
            for texts in slices(batch):
                yield pa.array(own.encode(texts), pa.binary())
        own.known.clear()

    return (in_small_batches(docs).withColumn("token_ids", encoded(F.col(text)))
            .withColumn("n_tokens", F.expr("cast(octet_length(token_ids) / 4 as bigint)")))


def token_bytes(rank_file: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}


def joined(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def decode_texts(docs: DataFrame, ranks, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary, UTF-8): the bytes that packed token ids stand for."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS_DECODED):
                yield pa.array([joined(item.as_py() or b"", tokens) for item in batch.slice(at, ROWS_DECODED)], pa.binary())

    return in_small_batches(docs).withColumn("decoded", decoded(F.col(ids)))


def round_trip(docs: DataFrame, ranks, text: str = "text") -> DataFrame:
    """``encode_texts`` and then ``decode_texts``, with one Python worker per task instead of two."""

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, tokens = encoder(ranks.value), token_bytes(ranks.value)
        for batch in batches:
            for texts in slices(batch):
                ids = own.encode(texts)
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(
                    [joined(one, tokens) for one in ids], pa.binary())], ["ids", "decoded"])
        own.known.clear()

    return (in_small_batches(docs).withColumn("token_ids", there_and_back(F.col(text)))
            .withColumns({"decoded": F.col("token_ids.decoded"), "token_ids": F.col("token_ids.ids"),
                          "n_tokens": F.expr("cast(octet_length(token_ids.ids) / 4 as bigint)")}))
