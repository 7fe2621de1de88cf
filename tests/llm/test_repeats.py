"""Repeated passages, word runs and hard negatives against brute force on small made-up rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlay.llm import hard_negatives, repeated_passages, word_runs


def without_repeats(texts, length, keep_first):
    """What stays of each text, by looking up every string of ``length`` bytes."""
    places = {}
    raws = [(text or "").encode() for text in texts]
    for number, raw in enumerate(raws):
        for at in range(len(raw) - length + 1):
            places.setdefault(raw[at:at + length], []).append((number, at))
    marks = [bytearray(len(raw)) for raw in raws]
    for found in places.values():
        for number, at in found[keep_first:] if len(found) > 1 else ():
            marks[number][at:at + length] = b"\1" * length
    return [bytes(byte for byte, gone in zip(raw, mark, strict=True) if not gone)
            for raw, mark in zip(raws, marks, strict=True)]


def made_up_passages():
    rng = random.Random(3)
    shared = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(150, 900))) for _ in range(12)]
    texts = [None, "", "x" * 150, "y" * 1000]
    for _ in range(80):
        text = "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, 300)))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(100)
            text += rng.choice(shared)[start:start + rng.randint(100, 600)] + str(rng.random())
        texts.append(text)
    return texts + texts[10:14]


@pytest.mark.parametrize(("most", "keep_first"), [(4096, True), (4096, False), (2, True), (2, False)])
def test_what_stays_of_repeated_passages_equals_brute_force(spark, monkeypatch, most, keep_first):
    monkeypatch.setattr(repeated_passages, "MOST", most)
    texts = made_up_passages()
    docs = spark.createDataFrame([(at, text, at) for at, text in enumerate(texts)], "doc_id long, text string, hash int")
    found = repeated_passages.remove_repeats(docs, keep_first=keep_first)
    assert found.columns == ["doc_id", "text", "hash", "removed", "kept"]
    kept = {row.doc_id: bytes(row.kept) for row in found.collect()}
    assert [kept[at] for at in range(len(texts))] == without_repeats(texts, 200, keep_first)


def test_passages_of_long_texts_repeated_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 5000)
    rng = random.Random(4)
    long = "".join(rng.choice("abcdefghij") for _ in range(30_000))
    texts = [long + long[7000:7300], "z" + long[14_900:15_200], "alone " * 10]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (None, None)], "doc_id long, text string")
    for keep_first in (True, False):
        kept = {row.doc_id: bytes(row.kept) for row in repeated_passages.remove_repeats(docs, keep_first=keep_first).collect()}
        assert [kept[at] for at in range(3)] == without_repeats(texts, 200, keep_first)
    twice = spark.createDataFrame([(1, long[:500])] * 2, "doc_id long, text string")
    assert [len(row.kept) for row in repeated_passages.remove_repeats(twice).collect()] == [500, 500]
    assert [len(row.kept) for row in repeated_passages.remove_repeats(twice, keep_first=False).collect()] == [0, 0]
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def runs_by_period(words):
    """Every stretch of at least 12 words and two periods, by trying all periods."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                length, own = at + period - start, words[start:at + period]
                if length >= max(12, 2 * period) and not any(own[less:] == own[:-less] for less in range(1, period)):
                    found.append((start, length, period))
                start = at + 1
    return sorted(found)


def looping_texts(seed):
    rng = random.Random(seed)
    for _ in range(12):
        words = []
        for _ in range(rng.randint(0, 6)):
            letters = "abcdefghijklmnopqrstuvwxyz"[:rng.choice([2, 3, 4, 26])]
            words += [rng.choice(letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 6)
            words += words[-rng.randint(1, 20):] * rng.randint(0, 1)
        yield rng.choice([" ", "\n", " \t "]).join(words)


def test_word_runs_equal_brute_force():
    for seed in range(60):
        texts = list(looping_texts(seed))
        for text, (runs, count, collapsed) in zip(texts, word_runs.collapse(texts), strict=True):
            words = text.split()
            assert (runs, count) == (runs_by_period(words), len(words))
            repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
            assert collapsed == " ".join(word for at, word in enumerate(words) if at not in repeated)


def test_word_runs_of_odd_rows(spark):
    # A no-break space does not end a word.
    rows = [(1, None, "a"), (2, " \n ", "b"), (3, "one\u00a0two " * 12, "c"), (4, "x " * 100_000, "d"), (4, "x " * 100_000, "d")]
    found = word_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, words string"))
    assert found.columns == ["doc_id", "text", "words", "runs", "n_words", "collapsed"]
    assert sorted((row.doc_id, [tuple(run) for run in row.runs], row.n_words, row.collapsed) for row in found.collect()) == [
        (1, [], 0, ""), (2, [], 0, ""), (3, [(0, 12, 1)], 12, "one\u00a0two"), (4, [(0, 100_000, 1)], 100_000, "x"),
        (4, [(0, 100_000, 1)], 100_000, "x")]
    assert word_runs.collapse_runs(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (4, 2), (2, 1)])
def test_neighbours_on_the_curve_are_neighbouring_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = hard_negatives.curve_places(cells, bits)
    along = cells[sorted(range(len(places)), key=places.__getitem__)]
    assert len(set(places)) == len(places) and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def negatives_by_brute_force(rows, every):
    ids, labels = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    whole = np.floor(256 * np.array([row[2] for row in rows])).astype(np.int64)
    found = set()
    for anchor in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [at for at in order if labels[at] == labels[anchor] and ids[at] != ids[anchor]][:5]:
            fits = [at for at in order if labels[at] != labels[anchor]
                    and 50 * scores[positive] <= 100 * scores[at] <= 95 * scores[positive]]
            found |= {(ids[anchor], ids[positive], rank + 1, ids[at], scores[positive], scores[at])
                      for rank, at in enumerate(fits[:3])}
    return found


def test_hard_negatives_equal_brute_force_over_many_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6))
    # Rows 800 to 819 tie with each other.
    rows = [(at, int(rng.integers(3)), (centres[at % 8] + 0.3 * rng.normal(size=6)).tolist()) for at in range(800)]
    rows += [(800 + at, at % 2, rows[5][2]) for at in range(20)]
    odd = [(900, 1, None), (910, None, rows[0][2]), (None, 1, rows[0][2]), (920, 1, [float("nan")] * 6), (930, 1, []),
           (940, 1, [None] * 6), (950, 1, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    for name, size in (("BLOCK_ROWS", 2048), ("BLOCK_ROWS", 32), ("ANCHOR_ROWS", 16), ("ZONES", 8)):
        monkeypatch.setattr(hard_negatives, name, size)
        found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == negatives_by_brute_force(rows, 10)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
