"""Byte-level BPE against tiktoken, and token counts that follow edits against full counts."""

import base64
import os
import random
import struct

import numpy as np
import pytest
import tiktoken

from parlay.llm import bpe, token_counts

TEXTS = ["", " ", "It's 12 o'clock!", "  two  spaces \n\n next", "é" * 300, "x" * 3000, "<|endoftext|>", "😀 👩‍👧 ١٢ ²Ⅷ",
         "\x00\x1c\x1d \x85\xa0z", "don't DON'T", "한국어 텍스트", None]


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(rank_file):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, reference):
    docs = spark.createDataFrame([(at, text, "kept") for at, text in enumerate(TEXTS)],
                                 "doc_id long, text string, token_ids string")
    ranks = bpe.read_ranks(spark)
    both = bpe.round_trip(docs, ranks)
    apart = bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks)
    assert sorted(both.select(apart.columns).collect()) == sorted(apart.collect())
    for row in apart.collect():
        text = TEXTS[row.doc_id] or ""
        wanted = reference.encode_ordinary(text)
        assert list(struct.unpack(f"<{row.n_tokens}I", row.token_ids)) == wanted
        assert bytes(row.decoded).decode() == text


def test_empty_table_encodes_to_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, bpe.read_ranks(spark)).count() == 0


def test_long_and_short_pieces_merge_alike(rank_file):
    pairs = bpe.encoder(rank_file).pairs
    rng = random.Random(3)
    pieces = [bytes(rng.choice(b"abethn ") for _ in range(rng.randint(1, 32))) for _ in range(400)]
    assert bpe.merge_rows(pieces, 32, pairs) == [bpe.merge_long(piece, pairs) for piece in pieces]


def test_edited_trees_equal_new_ones(rank_file):
    own = bpe.Encoder(rank_file)
    rng = random.Random(5)
    parts = ["a", " ", "  ", "\n", "'", "'s", "1", "é", "!", " the", "word", "\t "]

    def some(most):
        return "".join(rng.choice(parts) for _ in range(rng.randint(0, most)))

    def pieces(text):
        return np.array([(len(piece), len(own.known[piece]) // 4) for piece in own.pieces([text])[0]],
                        dtype=np.int64).reshape(-1, 2)

    for trial in range(600):
        text = some(900 if trial % 20 == 0 else 30)
        tree = token_counts.PieceTree(pieces(text))
        for _ in range(4):
            start = rng.randint(0, len(text))
            change = {"start": start, "end": start + rng.choice([0, 1, 5, 200]), "text": some(4)}
            text, _ = token_counts.edit(text, tree, [change], own)
            assert np.array_equal(np.concatenate(tree.leaves), pieces(text))
            assert tree.tokens == pieces(text)[:, 1].sum()


def test_edits_apply_in_order_and_encode_little(spark, reference):
    long_text = "some words here " * 500
    rows = [(1, "one two", [(3, 4, "-"), (0, 3, None)]), (2, None, [(5, 9, "new")]), (3, "as is", None),
            (4, long_text, [(8000, 8001, "X")])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}")
    ranks = bpe.read_ranks(spark)
    found = {row.doc_id: row for row in token_counts.apply_edits(token_counts.count_tokens(docs, ranks), ranks).collect()}
    assert [found[at].text for at in (1, 2, 3)] == ["-two", "new", "as is"]
    assert all(row.n_tokens == len(reference.encode_ordinary(row.text)) for row in found.values())
    assert found[4].reencoded_chars < 50
