"""Language identification by nearest centroid.

A text is a vector of TF-IDF weights over the pairs and triples of its letters, with one space for
whatever lies between two words; n-grams are hashed into ``FEATURES`` dimensions. Every language
has several centroids, found by spherical k-means, because one language has several kinds of text.
A text gets the language of the centroid with the highest cosine. It is rejected if even that one is
low for a text of its length. The limit is learned: it lies between the cosines that texts have with
their own language and those that they have with the others, as if theirs had not been learned.

Document frequencies come from all training texts. The centroids come from a sample of about
``SAMPLE`` texts per language. Every language with at least ``LEAST_TEXTS`` texts is learned.

Defined results: a text that is null or has no letter gets the language ``und`` with score 0 and is
rejected; ties go to the language that sorts first; texts that repeat count again. Without training
texts every document is ``und``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches, slices

FEATURES = 4096
SAMPLE, CENTROIDS, LEAST_TEXTS = 400, 3, 2
#: Characters whose n-grams are counted at once; longer texts are counted in parts.
PART_CHARS = 500_000
#: Shares of texts that the upper and the lower end of the limit's range leave out, the latter for texts
#: that mix languages, and the highest limit relative to the upper end, for languages near to each other.
OUTLIERS, MIXED, HIGHEST = 0.01, 0.05, 0.5

_fold: list[np.ndarray] = []


def folded(codes: np.ndarray) -> np.ndarray:
    """Code points with everything but letters turned into 0."""
    if not _fold:
        _fold.append(np.fromiter((code * chr(code).isalpha() for code in range(0x110000)), dtype=np.uint32,
                                 count=0x110000))
    return _fold[0][codes]


def count_ngrams(texts: list[str]) -> np.ndarray:
    """A row of n-gram counts per text."""
    counts = np.zeros((len(texts), FEATURES), dtype=np.float32)
    start = 0
    while start < len(texts):
        stop, total = start, 0
        while stop < len(texts) and (stop == start or total + len(texts[stop]) < PART_CHARS):
            total += len(texts[stop])
            stop += 1
        for offset in range(0, max(total, 1), PART_CHARS) if stop == start + 1 else (0,):
            part = [text[max(offset - 2, 0):offset + PART_CHARS] for text in texts[start:stop]]
            counts[start:stop] += _count_part(part)
        start = stop
    return counts


def _count_part(texts: list[str]) -> np.ndarray:
    spaced = [f" {text.lower()} " for text in texts]
    letters = folded(np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), dtype=np.uint32))
    lengths = np.fromiter(map(len, spaced), dtype=np.int64, count=len(spaced))
    row = np.repeat(np.arange(len(texts)), lengths)
    # Of a run of other characters, only the first stays, as the space between two words.
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[np.cumsum(lengths) - lengths] = True
    letters, row = letters[keep].astype(np.uint64), row[keep]
    pair = letters[:-1] * np.uint64(0x9E3779B1) + letters[1:] * np.uint64(0x85EBCA77)
    triple = pair[:-1] * np.uint64(0xC2B2AE3D) + letters[2:] * np.uint64(0x27D4EB2F)
    cells = []
    for hashed, width in ((pair, 2), (triple, 3)):
        hashed = ((hashed ^ (hashed >> np.uint64(15))) * np.uint64(0x2545F491) >> np.uint64(13)) % np.uint64(FEATURES)
        whole = row[:1 - width] == row[width - 1:]
        if width == 2:
            whole &= (letters[:-1] > 0) | (letters[1:] > 0)
        cells.append(row[:1 - width][whole] * FEATURES + hashed[whole].astype(np.int64))
    return np.bincount(np.concatenate(cells), minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means, started from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) <= min(count, len(vectors)):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen[1:])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        for at in range(len(centroids)):
            if (own := vectors[nearest == at]).size:
                centroids[at] = own.mean(axis=0)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


class LanguageModel:
    """IDF weights, and unit centroids with the language of each."""

    def __init__(self, idf: np.ndarray, centroids: np.ndarray, languages: list[str], least: float = 0.0):
        self.idf, self.centroids, self.languages, self.least = idf, centroids, languages, least

    def compare(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cosines with all centroids, what is usual for texts of this length, and whether there are n-grams."""
        counts = count_ngrams(texts)
        cosines = np.clip(unit_vectors(counts, self.idf) @ self.centroids.T, 0, 1)
        # A text of few n-grams has few of its language's, so its cosine is low.
        return cosines, np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / FEATURES)), counts.any(axis=1)

    def identify(self, texts: list[str]) -> Iterator[tuple[str, float, bool]]:
        """Language, cosine with its nearest centroid, and whether the text is rejected."""
        if not self.languages:
            yield from (("und", 0.0, True) for _ in texts)
            return
        for start in range(0, len(texts), 256):
            cosines, usual, counted = self.compare(texts[start:start + 256])
            best = np.argmax(cosines, axis=1)
            for text, at, row, expected, any_ in zip(texts[start:start + 256], best, cosines, usual, counted, strict=True):
                if any_ or any(map(str.isalpha, text)):
                    yield self.languages[at], float(row[at]), bool(row[at] < self.least * expected)
                else:
                    yield "und", 0.0, True


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn from every row with a language; the id only picks the sample."""
    known = in_small_batches(docs).where(F.col(lang).isNotNull() & F.col(text).isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                for start in range(0, len(texts), 256):
                    seen += (count_ngrams(texts[start:start + 256]) > 0).sum(axis=0)
                total += len(texts)
        yield pa.record_batch({"feature": np.arange(-1, FEATURES), "n": np.concatenate([[total], seen])})

    sums = dict(known.select(text).mapInArrow(frequencies, "feature long, n long")
                .groupBy("feature").agg(F.sum("n")).collect())
    total = sums.pop(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([sums.get(at, 0) for at in range(FEATURES)]))) + 0.01
    languages = {row[0]: row[1] for row in known.groupBy(lang).count()
                 .where(F.col("count") >= LEAST_TEXTS).collect()}
    if not languages:
        return LanguageModel(idf, np.zeros((0, FEATURES)), [])

    def centroids(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        texts = group[text].tolist()
        vectors = np.concatenate([unit_vectors(count_ngrams(texts[at:at + 64]), idf).astype(np.float32)
                                  for at in range(0, len(texts), 64)])
        return pd.DataFrame({"lang": key[0], "centroid": list(cluster(vectors, CENTROIDS).astype(float))})

    share = F.element_at(F.create_map(*(F.lit(item) for name, count in languages.items()
                                        for item in (name, min(1.0, SAMPLE / count)))), F.col(lang))
    place = F.pmod(F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.lit(""))), F.lit(1 << 30)) / (1 << 30)
    found = (known.where(place < share).select(lang, text).groupBy(lang)
             .applyInPandas(centroids, "lang string, centroid array<double>").orderBy("lang").collect())
    model = LanguageModel(idf.astype(np.float32), np.array([row.centroid for row in found], dtype=np.float32),
                          [row.lang for row in found])
    # Where there are enough texts, these are others than the centroids come from.
    model.least = learn_limit(known.where(place >= 1 - share).select(lang, text), model)
    return model


def learn_limit(texts: DataFrame, model: LanguageModel) -> float:
    """Lowest cosine of an accepted text, relative to what is usual for its length; ``texts`` has (lang, text)."""
    names = np.array(model.languages)

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken, at = np.array(batch.column(0).to_pylist()), 0
            for part in slices(batch.column(1)):
                for start in range(0, len(part), 256):
                    cosines, usual, counted = model.compare(part[start:start + 256])
                    own = spoken[at:at + len(cosines), None] == names
                    at += len(cosines)
                    relative = cosines[counted] / usual[counted, None]
                    yield pa.record_batch({
                        "own": np.where(own[counted], relative, 0).max(axis=1, initial=0).astype(float),
                        "other": np.where(own[counted], 0, relative).max(axis=1, initial=0).astype(float)})

    own, other = texts.mapInArrow(ratios, "own double, other double").agg(
        F.percentile("own", F.lit(OUTLIERS)), F.percentile("other", F.lit(1 - MIXED))).first()
    return min(math.sqrt(own * other) if other else math.inf, HIGHEST * own) if own else 0.0


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_rejected; columns of these names are replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [row for texts in slices(batch) for row in sent.value.identify(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array([row[at] for row in rows], kind)
                 for at, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))], ["lang", "score", "rejected"])

    return (in_small_batches(docs).withColumn("lang_pred", identified(F.col(text)))
            .withColumns({"lang_score": F.col("lang_pred.score"), "lang_rejected": F.col("lang_pred.rejected"),
                          "lang_pred": F.col("lang_pred.lang")}))


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for tests; one without an id does not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
