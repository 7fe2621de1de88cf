"""Incremental loads: landed rows read as a stream and merged into keyed tables.

Each job reads its landed table with Structured Streaming, so new files are
picked up as they land and a restart resumes from the checkpoint instead of
rereading everything. A micro-batch adds one part with the newest row of each
of its keys, and then a version of the table that includes the part; no stored
row is rewritten. Readers take the newest row per key over all parts. Once
there are ``MOST_PARTS`` of them, they are merged into one.

The newest row by the ordering columns wins, in any order of arrival, so a
batch replayed after a failure, or a late row with an older fetch time, never
replaces newer data. A merge that stops halfway leaves the version before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.operators.dedupe import keep_by_order
from parlay.sources.versions import current_version, publish_version, write_part

#: Parts that a reader merges at most.
MOST_PARTS = 16
#: Landed files that a micro-batch reads together. Each batch has a fixed cost, so their number follows the bytes, not the files.
BATCH_BYTES = 2**30


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame | None:
    """The newest row of every key, or None if nothing was merged yet."""
    parts = current_version(spark, root)
    return keep_by_order(spark.read.parquet(*parts.values()), keys, order) if parts else None


def merge_latest(spark: SparkSession, batch: DataFrame, root: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Merge ``batch`` into the keyed table at ``root``: the newest row per key wins."""
    if batch.isEmpty():
        return
    parts = current_version(spark, root)
    folder = write_part(keep_by_order(batch, keys, order), root, "parts")
    parts[folder.rsplit("/", 1)[1]] = folder
    if len(parts) > MOST_PARTS:
        merged = write_part(keep_by_order(spark.read.parquet(*parts.values()), keys, order), root, "parts")
        parts = {merged.rsplit("/", 1)[1]: merged}
    publish_version(spark, root, parts)


def run_to_end(spark: SparkSession, stream: DataFrame, checkpoint: str,
               on_batch: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def landed_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landed Parquet table (a folder of files, or one file) read as a stream with its own schema.

    New files dropped into a table folder are picked up by later runs; a
    single-file table is streamed with its folder as the base path.
    """
    import os

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if not _is_dir(spark, path):
        # A plain file path would become its own base path; a one-file glob
        # keeps the folder as the base.
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def keyed_upsert_job(spark: SparkSession, source_path: str, out_root: str,
                     prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Stream ``source_path`` through ``prepare`` into a keyed table; return the table."""
    table = f"{out_root}/table"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, prepare(batch), table, keys, order)

    source = landed_stream(spark, source_path)
    run_to_end(spark, source, f"{out_root}/checkpoint", on_batch)
    found = read_latest(spark, table, keys, order)
    # Nothing has landed yet: an empty table with the prepared columns.
    return prepare(spark.createDataFrame([], source.schema)) if found is None else found


def bar_rows(batch: DataFrame) -> DataFrame:
    """Parsed price rows that passed parsing, keyed by symbol and date."""
    from parlay.sources.prices import parse_price_payloads

    parsed = parse_price_payloads(batch).where("parse_ok")
    return parsed.select("symbol", "bar_date", "close", "adjusted_close", "volume", "fetched_at", "fetch_id")


def football_state_rows(batch: DataFrame) -> DataFrame:
    """Match rows with an id: the fields that change when a result arrives."""
    return batch.where(F.col("id").isNotNull()).select(
        "id", "status", "homeGoalCount", "awayGoalCount", "fetched_at", "page")


def failure_counts(stream: DataFrame) -> DataFrame:
    """Running count of failed attempts per (source, reason)."""
    from parlay.sources.envelopes import attempt_failed, failure_reason

    failed = stream.where(attempt_failed()).select("source", failure_reason().alias("reason"))
    return failed.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("attempts"))


def failure_count_job(spark: SparkSession, source_path: str, out_root: str) -> DataFrame:
    """Stream fetch envelopes into a running failure count per source and reason.

    The counts are streaming state kept in the checkpoint; each batch
    rewrites the (small) result table in full.
    """
    table = f"{out_root}/table"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_to_end(spark, failure_counts(landed_stream(spark, source_path)), f"{out_root}/checkpoint", on_batch,
               output_mode="complete")
    return spark.read.parquet(table)
