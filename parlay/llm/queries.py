"""Corpus queries over the landed tables. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.llm import (
    bpe, html_text, languages, mixing, near_duplicates, repeated_passages, toxicity, urls, vectors,
)
from parlay.sources.tables import read_table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the character models."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.schedule(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.read_ranks(spark)).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the three folds that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = languages.held_out("doc_id", folds=4, fold=2)
    model = languages.fit(docs.where(~held_out))
    return languages.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labels of the two folds that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = languages.held_out("doc_id", folds=3, fold=1)
    index = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"), "toxic_evidence")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by its smallest id, and its number of links."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.find_near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.col("component").alias("component_id"), "n_links", "kept")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's group of near duplicates, by its smallest id, and its number of links."""
    found = vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector, by id, with all others."""
    return vectors.nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                                F.char_length("main_text").cast("long").alias("n_chars"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of each document before and after all passages that occur more than once are gone, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeated_passages.remove_repeats(docs, keep_first=False).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
