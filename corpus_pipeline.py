"""From raw documents to a tokenized training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with the columns
of ``docs``; the last one returns tokens. ``run`` writes every stage's result as Parquet below the
shared checkpoint folder and reads it again for the next stage, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.llm import bpe, languages, mixing, near_duplicates, toxicity
from parlay.session import fresh_work_path
from parlay.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages learned from ``lang``, such as those without letters."""
    identified = languages.identify_languages(docs, languages.fit(docs))
    return identified.where("not lang_rejected").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the nearest examples of the ``labels`` table mark as toxic."""
    index = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, index).where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take and repeat documents so that every source has its share of the words, in training order."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix, and whether they decode to its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (bpe.round_trip(docs, bpe.read_ranks(spark))
            .select("doc_id", "source", "n_tokens", "token_ids", (F.col("decoded") == text).alias("decodes")))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of the mix made from the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
