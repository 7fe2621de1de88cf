"""Token counts that follow edits without encoding whole texts again.

A document keeps a segment tree over its pieces (``SPLIT_PATTERN`` cuts a text into pieces that are
encoded one by one). Leaves hold runs of pieces, nodes hold sums of characters and tokens. An edit
finds its first piece by walking down the sums, cuts the text anew from there until a new piece ends
where an old one did, encodes only these pieces, and updates the sums above the leaves touched.

A piece depends on no text before it and on at most ``CONTEXT`` characters after it, so this is all
the context that an edit needs, and counts are always those of the whole new text.

Defined results: a null text counts as empty; edits apply in their order, each to the text that the
one before left; offsets beyond the text mean its end; an end before its start means the start; a
null replacement deletes; a null list changes nothing.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches, slices
from parlay.llm.bpe import Encoder, encoder

LEAF, CONTEXT = 64, 2
#: Edited documents that a task holds before it hands them on.
DOCS_AT_ONCE = 200
#: Distinct pieces that a worker remembers. Only their counts are handed on, so there is room for more than in encoding.
REMEMBERED = 300_000
EDITS = "array<struct<start: int, end: int, text: string>>"


class PieceTree:
    """Sums of characters and tokens over a text's pieces. ``pieces``: (characters, tokens) by row."""

    def __init__(self, pieces: np.ndarray):
        starts = range(0, max(len(pieces), 1), LEAF)
        self.leaves = [pieces[at:at + LEAF] for at in starts]
        self.size = 1 << (len(starts) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.size)
        if len(pieces):
            self.sums[self.size:self.size + len(starts)] = np.add.reduceat(pieces, starts).tolist()
        for node in range(self.size - 1, 0, -1):
            self.add_up(node)

    def add_up(self, node: int) -> None:
        left, right = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = (left[0] + right[0], left[1] + right[1])

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def packed(self) -> bytes:
        return np.concatenate(self.leaves).astype("<u4").tobytes()

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf with the character at an offset, and where the leaf starts; the last at the end."""
        node, start = 1, 0
        while node < self.size:
            left = self.sums[2 * node][0]
            if offset < start + left or self.sums[2 * node + 1][0] == 0:
                node = 2 * node
            else:
                node, start = 2 * node + 1, start + left
        return min(node - self.size, len(self.leaves) - 1), start

    def replace(self, text: str, start: int, end: int, own: Encoder) -> int:
        """Update for a text whose old characters from ``start`` to ``end`` have changed.

        Returns the number of characters encoded again.
        """
        grown = len(text) - self.sums[1][0]
        leaf, leaf_start = self.leaf_at(max(start - CONTEXT, 0))
        ends = leaf_start + np.cumsum(self.leaves[leaf][:, 0])
        first = int(np.searchsorted(ends, max(start - CONTEXT, 0), side="right"))
        at = int(ends[first - 1]) if first else leaf_start
        begun, new, last_leaf, old = at, [], leaf, {}
        bounds = iter([*range(leaf, len(self.leaves))])
        covered = leaf_start

        def old_ends_up_to(offset: int) -> None:
            nonlocal covered, last_leaf
            while covered <= offset and (number := next(bounds, None)) is not None:
                for piece, width in enumerate(self.leaves[number][:, 0].tolist()):
                    covered += width
                    old[covered] = (number, piece + 1)
                last_leaf = number

        stop = None
        if end <= begun and begun == start:
            old[begun] = (leaf, first)
        for match in own.split_from(text, at):
            piece = match.group()
            new.append(piece)
            at = match.end()
            if at - grown >= end:
                old_ends_up_to(at - grown)
                if (stop := old.get(at - grown)) is not None:
                    break
        own.learn({piece for piece in new if piece not in own.known})
        rows = np.array([(len(piece), len(own.known[piece]) // 4) for piece in new], dtype=np.int64).reshape(-1, 2)
        last, kept = stop or (len(self.leaves) - 1, len(self.leaves[-1]))
        changed = np.concatenate([self.leaves[leaf][:first], rows, self.leaves[last][kept:]])
        if len(changed) > 4 * LEAF:
            self.__init__(np.concatenate([*self.leaves[:leaf], changed, *self.leaves[last + 1:]]))
            return at - begun
        nodes = set()
        for number in range(leaf, last + 1):
            self.leaves[number] = changed if number == leaf else changed[:0]
            self.sums[self.size + number] = tuple(self.leaves[number].sum(axis=0).tolist())
            nodes.add((self.size + number) // 2)
        while nodes and 0 not in nodes:
            for node in nodes:
                self.add_up(node)
            nodes = {node // 2 for node in nodes}
        return at - begun


def edit(text: str, tree: PieceTree, edits: list[dict], own: Encoder) -> tuple[str, int]:
    """Apply edits to a text and its tree; returns the text and the characters encoded again."""
    encoded = 0
    for change in edits:
        start = min(max(change["start"] or 0, 0), len(text))
        end = min(max(change["end"] or 0, start), len(text))
        text = text[:start] + (change["text"] or "") + text[end:]
        encoded += tree.replace(text, start, end, own)
    return text, encoded


class PackedRows(dict):
    """Characters and tokens of each piece that an encoder knows, packed as a row of a tree."""

    def __init__(self, own: Encoder):
        super().__init__()
        self.own = own

    def __missing__(self, piece: str) -> bytes:
        row = self[piece] = struct.pack("<2I", len(piece), len(self.own.known[piece]) // 4)
        return row


def count_tokens(docs: DataFrame, ranks, text: str = "text") -> DataFrame:
    """Add n_tokens and token_tree, the packed pieces; columns of these names are replaced."""
    @F.arrow_udf("struct<tree: binary, tokens: bigint>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(ranks.value)
        own.remembered = REMEMBERED
        rows = PackedRows(own)
        for batch in batches:
            for texts in slices(batch):
                trees, tokens = [], []
                if len(rows) > REMEMBERED:
                    rows.clear()
                for pieces in own.pieces(texts):
                    trees.append(b"".join(map(rows.__getitem__, pieces)))
                    tokens.append(int(np.frombuffer(trees[-1], dtype="<u4")[1::2].sum(dtype=np.int64)))
                yield pa.StructArray.from_arrays([pa.array(trees, pa.binary()), pa.array(tokens, pa.int64())],
                                                 ["tree", "tokens"])

    return (in_small_batches(docs).withColumn("token_tree", counted(F.col(text)))
            .withColumns({"n_tokens": F.col("token_tree.tokens"), "token_tree": F.col("token_tree.tree")}))


def apply_edits(docs: DataFrame, ranks, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply each row's ``edits`` (type ``EDITS``) to its text, n_tokens and token_tree.

    Adds reencoded_chars, the number of characters that were encoded again.
    """
    @F.arrow_udf("struct<text: string, tree: binary, tokens: bigint, encoded: bigint>")
    def edited(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = encoder(ranks.value)
        own.remembered = REMEMBERED
        for batch in batches:
            for at in range(0, len(batch[0]), DOCS_AT_ONCE):
                rows = []
                for one, packed, change in zip(*(column.slice(at, DOCS_AT_ONCE) for column in batch), strict=True):
                    tree = PieceTree(np.frombuffer(packed.as_py() or b"", dtype="<u4").reshape(-1, 2).astype(np.int64))
                    new, encoded = edit(one.as_py() or "", tree, change.as_py() or [], own)
                    rows.append((new, tree.packed(), tree.tokens, encoded))
                yield pa.StructArray.from_arrays(
                    [pa.array([row[field] for row in rows], kind)
                     for field, kind in enumerate((pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                    ["text", "tree", "tokens", "encoded"])

    return (in_small_batches(docs).withColumn("token_tree", edited(F.col(text), F.col("token_tree"), F.col(edits)))
            .withColumns({text: F.col("token_tree.text"), "n_tokens": F.col("token_tree.tokens"),
                          "reencoded_chars": F.col("token_tree.encoded"), "token_tree": F.col("token_tree.tree")}))
