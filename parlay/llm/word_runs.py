"""Stretches of a text that repeat themselves word for word, again and again.

A run has a smallest period q, at least ``2 * q`` words and at least ``SHORTEST``, and no neighbouring
word extends it. The suffixes of a text form classes by their common first words. Neighbours in suffix
order are taken by falling length of their common prefix, and their classes united, each with its
places in order. Two places that become neighbours in a class, no further apart than the length of
that prefix, begin a run whose period is their distance. Every run is found so: its start and the
place one period later unite at just that length, with no other place between them. They share at
least ``SHORTEST / 2`` words, so shorter prefixes need not be looked at.

Texts are independent, so a text never leaves its task. Suffixes are ordered for many texts at once.

Defined results: words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; a text that is null or has no words has no runs, and collapses to an empty
text; rows that repeat are treated alike.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches, slices

SHORTEST = 12
LEAST_SHARED = SHORTEST // 2

split_words = re.compile("[^\x20\x09-\x0d]+").findall


def suffix_classes(codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number per place that tells its first so many codes apart.

    The numbers of the last array are all different and put the suffixes in order. A class is numbered
    by the suffixes that sort before it, so the order holds when it splits.
    """
    count = len(codes)
    rank = np.unique(codes, return_inverse=True)[1]
    sizes = np.bincount(rank, minlength=1)
    levels = [np.append((np.cumsum(sizes) - sizes)[rank], count)]
    places, width = np.flatnonzero(sizes[rank] > 1), 1
    while len(places):
        own, after = levels[-1][places], levels[-1][np.minimum(places + width, count)]
        order = np.lexsort((after, own))
        places, own, after = places[order], own[order], after[order]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        split = np.flatnonzero(np.diff(own, prepend=-1) | np.diff(after, prepend=-1))
        sizes = np.diff(np.append(split, len(own)))
        levels.append(levels[-1].copy())
        levels[-1][places] = own + np.repeat(split, sizes) - np.repeat(first, np.diff(np.append(first, len(own))))
        places, width = places[np.repeat(sizes, sizes) > 1], 2 * width
    return levels


def shared_words(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at each pair of places."""
    shared = np.zeros(len(one), dtype=np.int64)
    for power in range(len(levels) - 1, -1, -1):
        last = len(levels[power]) - 1
        at, to = np.minimum(one + shared, last), np.minimum(other + shared, last)
        shared += (levels[power][at] == levels[power][to]) * (at < last) * (to < last) * (1 << power)
    return shared


def neighbours_in_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order (one, other) that may belong to a run, and the words they share, longest first."""
    levels = suffix_classes(codes)
    order = np.argsort(levels[-1][:-1])
    # Only places whose first words come again are compared.
    start = levels[min(LEAST_SHARED.bit_length() - 1, len(levels) - 1)]
    near = np.flatnonzero(start[order[1:]] == start[order[:-1]])
    one, other = order[near], order[near + 1]
    shared = shared_words(levels, one, other)
    long = shared >= LEAST_SHARED
    near, one, other, shared = near[long], one[long], other[long], shared[long]
    if not len(near):
        return one, other, shared
    # A class whose places all lie further apart than its longest common prefix has no run.
    heads = np.flatnonzero(np.diff(near, prepend=-2) > 1)
    sizes = np.diff(np.append(heads, len(near)))
    group = np.repeat(np.arange(len(heads)), sizes)
    places, of = np.concatenate([one[heads], other]), np.concatenate([np.arange(len(heads)), group])
    by_place = np.lexsort((places, of))
    gaps = np.diff(places[by_place], append=0)
    gaps[np.diff(of[by_place], append=-1) != 0] = len(codes)
    closest = np.minimum.reduceat(gaps, np.cumsum(sizes + 1) - sizes - 1)
    kept = np.flatnonzero((closest <= np.maximum.reduceat(shared, heads))[group])
    kept = kept[np.argsort(-shared[kept], kind="stable")]
    return one[kept], other[kept], shared[kept]


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    classes: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}
    for one, other, shared in zip(*(column.tolist() for column in neighbours_in_order(codes)), strict=True):
        large, small = classes.get(one) or [one], classes.get(other) or [other]
        if len(large) < len(small):
            large, small = small, large
        before = -1
        for place, after in zip(small, [*small[1:], len(codes)], strict=True):
            at = bisect_left(large, place)
            # New neighbours are a place of either class with none of both between them.
            pairs = [(large[at - 1], place)] if at and large[at - 1] != before else []
            if at < len(large) and large[at] < after:
                pairs.append((place, large[at]))
            for left, right in pairs:
                if right - left <= shared:
                    # All pairs of a run end where it ends.
                    run = (right - left, right + shared)
                    starts[run] = min(left, starts.get(run, left))
            large.insert(at, place)
            classes[place], before = large, place
        classes[one] = classes[other] = large
    return sorted((start, stop - start, period) for (period, stop), start in starts.items() if stop - start >= SHORTEST)


def collapse(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], int, str]]:
    """Runs of each text, its number of words, and its words without those that repeat an earlier period."""
    words = [split_words(text) for text in texts]
    counts = [len(own) for own in words]
    ends = np.cumsum(counts)
    codes = pd.factorize(np.array([word for own in words for word in own], dtype=object))[0].astype(np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # A word has another code in each text, so suffixes of different texts share nothing.
    for start, length, period in runs_of(codes * len(texts) + np.repeat(np.arange(len(texts)), counts)) if len(codes) else ():
        text = int(np.searchsorted(ends, start, side="right"))
        found[text].append((start - int(ends[text]) + counts[text], length, period))
    for own, runs in zip(words, found, strict=True):
        if runs:
            stays = np.ones(len(own), dtype=bool)
            for start, length, period in runs:
                stays[start + period:start + length] = False
            yield runs, len(own), " ".join(own[at] for at in np.flatnonzero(stays))
        else:
            yield runs, len(own), " ".join(own)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (array of start, length and period, in words), ``n_words`` and ``collapsed``.

    ``collapsed`` has the words of the text, one space between them, but of each run only the first
    period. Columns of these names are replaced; all others stay as they are.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, collapsed: string>")
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [row for texts in slices(batch) for row in collapse(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array([[dict(zip(("start", "length", "period"), one, strict=True)) for one in runs] for runs, _, _ in rows],
                          pa.list_(run)),
                 pa.array([count for _, count, _ in rows], pa.int64()), pa.array([left for _, _, left in rows], pa.string())],
                ["runs", "n_words", "collapsed"])

    return (in_small_batches(docs).withColumn("__runs", collapsed(F.col(text)))
            .withColumns({name: F.col(f"__runs.{name}") for name in ("runs", "n_words", "collapsed")}).drop("__runs"))
