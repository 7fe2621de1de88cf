"""Toxicity by the nearest labelled examples.

Documents are compared by the TF-IDF cosine of the words that mark toxic examples: words found in
mostly toxic examples, more often than chance allows (``select_terms``). The labelled examples lie
in an inverted index whose postings are cut into blocks of examples. A block's highest weight per
word bounds the cosine of every example in it, so blocks are read from the highest bound down, and
reading stops when no block can hold a nearer example: the neighbours are exact.

Neighbours vote for their label by similarity, against a fixed weight for the example without any
marked word, which is clean. A logistic curve, fitted to the votes that examples get when they are
left out, turns votes into probabilities.

The examples are a sample of at most ``EXAMPLES`` labelled documents. Document frequencies come from
all documents. Scores of at least ``TOXIC`` mean toxic.

Defined results: a null or empty text has no marked words, and the lowest score; examples that are
equally near count in their order by id; a document with several labels is toxic if one says so; a
labelled document that is missing or null teaches nothing; without labels all scores are 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches, slices
from parlay.session import checkpointed

EXAMPLES, TERMS = 20_000, 5_000
NEIGHBOURS, BLOCK = 15, 64
TOXIC = 0.7
#: Weight of the vote against toxicity that is always cast.
CLEAN_VOTE = 0.5

words = re.compile(r"\w+").findall


def distinct_words(text: str) -> set[str]:
    return set(words(text.lower()))


class ExampleIndex:
    """Term weights of labelled examples, by term and block of examples.

    ``rows`` has (example id, label, term numbers) for each example with a marked word.
    """

    def __init__(self, terms: list[str], idf: np.ndarray, rows: list[tuple[int, int, list[int]]]):
        self.terms = {term: at for at, term in enumerate(terms)}
        self.idf = idf
        # Examples that share their rarest word lie together, so that few blocks have high bounds.
        rows = sorted(rows, key=lambda row: (max(row[2], key=lambda term: (idf[term], term)), row[0] or 0, row[1]))
        self.ids = [row[0] for row in rows]
        self.labels = np.array([row[1] for row in rows], dtype=np.float64)
        self.blocks = -(-len(rows) // BLOCK)
        found = [(term, at, idf[term] / np.linalg.norm(idf[row[2]])) for at, row in enumerate(rows) for term in row[2]]
        found.sort()
        self.example = np.array([at for _, at, _ in found], dtype=np.int64)
        self.weight = np.array([weight for _, _, weight in found])
        cell = np.array([term for term, _, _ in found], dtype=np.int64) * self.blocks + self.example // BLOCK
        self.start = np.searchsorted(cell, np.arange(len(terms) * self.blocks + 1))
        self.highest = np.zeros(len(terms) * self.blocks)
        np.maximum.at(self.highest, cell, self.weight)
        self.highest = self.highest.reshape(len(terms), self.blocks)
        self.slope, self.shift = 1.0, 0.0

    def nearest(self, terms: list[int], leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, nearest first; fewer if no more share a term."""
        weights = self.idf[terms] / np.linalg.norm(self.idf[terms])
        bounds = weights @ self.highest[terms]
        at, cosines = np.empty(0, dtype=np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(cosines) == NEIGHBOURS and bounds[block] < cosines[-1]:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                first, last = self.start[term * self.blocks + block], self.start[term * self.blocks + block + 1]
                sums[self.example[first:last] - block * BLOCK] += weight * self.weight[first:last]
            if leave_out // BLOCK == block:
                sums[leave_out % BLOCK] = 0
            new = np.flatnonzero(sums)
            at, cosines = np.concatenate([at, new + block * BLOCK]), np.concatenate([cosines, sums[new]])
            order = np.lexsort((at, -cosines))[:NEIGHBOURS]
            at, cosines = at[order], cosines[order]
        return at, cosines

    def vote(self, at: np.ndarray, cosines: np.ndarray) -> float:
        return float(cosines @ self.labels[at] / (cosines.sum() + CLEAN_VOTE))

    def calibrate(self, rows: list[tuple[int, int, list[int]]], clean: int) -> None:
        """Fit the logistic curve; ``clean`` more examples have no marked word and get no vote."""
        place = {id_: at for at, id_ in enumerate(self.ids)}
        votes = np.array([self.vote(*self.nearest(terms, place[id_])) for id_, _, terms in rows] + [0.0])
        labels = np.array([float(label) for _, label, _ in rows] + [0.0])
        count = np.array([1.0] * len(rows) + [clean + 1.0])
        inputs = np.stack([votes, np.ones(len(votes))])
        fitted = np.array([1.0, 0.0])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(fitted @ inputs, -30, 30)))
            slopes = inputs @ (count * (labels - chance)) - 1e-2 * fitted
            curve = (inputs * (count * chance * (1 - chance))) @ inputs.T + 1e-2 * np.eye(2)
            fitted = fitted + np.clip(np.linalg.solve(curve, slopes), -5, 5)
        self.slope, self.shift = map(float, fitted)

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and the three nearest examples."""
        terms = sorted(self.terms[word] for word in distinct_words(text) & self.terms.keys())
        at, cosines = self.nearest(terms) if terms else (np.empty(0, dtype=np.int64), np.empty(0))
        chance = 1 / (1 + np.exp(-np.clip(self.slope * self.vote(at, cosines) + self.shift, -30, 30)))
        return float(chance), [{"example": self.ids[one], "cosine": float(cosine)}
                               for one, cosine in zip(at[:3], cosines[:3], strict=True)]


def select_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[str]:
    """Up to ``TERMS`` words, given the toxic and clean examples with each word and in all.

    A word marks toxic examples if over half of those with it are toxic (one more clean one
    assumed), they are four at least, and their number is far above that of a word spread by chance
    (a chi-squared value of 20).
    """
    found = []
    share = toxic / max(toxic + clean, 1)
    for word, (bad, good) in counts.items():
        expected = (bad + good) * share
        if bad >= 4 and bad > good + 1 and bad > expected:
            spread = (bad - expected) ** 2 / (expected * (1 - share) + 1e-9)
            if spread >= 20:
                found.append((-spread, word))
    return [word for _, word in sorted(found)[:TERMS]]


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
        label: str = "toxic") -> ExampleIndex | None:
    """An index over a sample of ``labels`` (id and 0 or 1); frequencies come from all of ``docs``.

    Returns None without a toxic example.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("example")).agg(F.max(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("example"), "example").limit(EXAMPLES))
    known = (in_small_batches(docs).select(F.col(id_column).alias("example"), F.col(text).alias("text")).where("text is not null")
             .join(F.broadcast(sample), "example").dropDuplicates(["example"]).transform(checkpointed))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            labels_, at = batch.column(1).to_pylist(), 0
            for texts in slices(batch.column(0)):
                for one in texts:
                    seen[labels_[at]].update(distinct_words(one))
                    at += 1
            every = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch({"word": pa.array(every, pa.string()),
                                   "bad": pa.array([seen[1][word] for word in every], pa.int64()),
                                   "good": pa.array([seen[0][word] for word in every], pa.int64())})

    sizes = dict(known.groupBy("toxic").count().collect())
    if not sizes.get(1):
        return None
    counts = (known.select("text", "toxic").mapInArrow(count_words, "word string, bad long, good long")
              .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where("bad >= 4 and bad > good + 1").orderBy(F.desc(F.col("bad") - F.col("good")), "word")
              .limit(20 * TERMS).collect())
    terms = select_terms({row.word: (row.bad, row.good) for row in counts}, sizes[1], sizes.get(0, 0))
    if not terms:
        return None
    numbers = {term: at for at, term in enumerate(terms)}

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(numbers), dtype=np.int64), 0
        for batch in batches:
            for texts in slices(batch.column(0)):
                total += len(texts)
                for one in texts:
                    seen[[numbers[word] for word in distinct_words(one) & numbers.keys()]] += 1
        yield pa.record_batch({"term": np.arange(-1, len(numbers)), "n": np.concatenate([[total], seen])})

    @F.arrow_udf("array<int>")
    def marked(batch: pa.Array) -> pa.Array:
        return pa.array([sorted(numbers[word] for word in distinct_words(one) & numbers.keys())
                         for texts in slices(batch) for one in texts], pa.list_(pa.int32()))

    frequencies = dict(docs.select(text).mapInArrow(count_terms, "term long, n long")
                       .groupBy("term").agg(F.sum("n")).collect())
    total = frequencies.pop(-1)
    idf = np.log((1 + total) / np.array([1 + frequencies[at] for at in range(len(terms))])) + 0.01
    rows = [tuple(row) for row in known.select("example", "toxic", marked("text").alias("terms")).collect()]
    rows = [row for row in rows if row[2]]
    index = ExampleIndex(terms, idf, rows)
    index.calibrate(rows, sizes[1] + sizes.get(0, 0) - len(rows))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex | None, text: str = "text") -> DataFrame:
    """Add toxicity (0 to 1), toxic (boolean) and toxic_evidence, the nearest examples.

    Columns of these names are replaced.
    """
    if index is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic": F.lit(False), "toxic_evidence": F.expr(
            "cast(array() as array<struct<example: bigint, cosine: double>>)")})
    sent = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score: double, evidence: array<struct<example: bigint, cosine: double>>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64())]))
        for batch in batches:
            rows = [sent.value.score(one) for texts in slices(batch) for one in texts]
            yield pa.StructArray.from_arrays([pa.array([row[0] for row in rows], pa.float64()),
                                              pa.array([row[1] for row in rows], evidence)], ["score", "evidence"])

    return (in_small_batches(docs).withColumn("toxicity", scored(F.col(text)))
            .withColumns({"toxic_evidence": F.col("toxicity.evidence"), "toxicity": F.col("toxicity.score")})
            .withColumn("toxic", F.col("toxicity") >= TOXIC))
