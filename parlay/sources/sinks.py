"""Writing results: whole tables, keyed stores and header CSV files.

All writes are plain DataFrame writes. Keyed stores use dynamic partition
overwrite, so rewriting some keys replaces exactly those keys' folders and
leaves every other key untouched; a rerun over the same input writes the same
files (idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parlay.operators.checks import require_unique
from parlay.session import checkpointed


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite one zstd-compressed Parquet table."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def publish_checked(df: DataFrame, path: str, keys: Sequence[str], what: str) -> DataFrame:
    """Overwrite a table only once its keys are known to be unique; returns it as written.

    A repeated key fails the job and leaves the table of the run before in place.
    """
    table = checkpointed(df)
    require_unique(table, keys, what)
    write_table(table, path)
    return df.sparkSession.read.parquet(path)


def write_keyed_store(df: DataFrame, path: str, keys: Sequence[str],
                      sort_within: Sequence[str] = ()) -> None:
    """Write one folder per key value, replacing only the keys present in ``df``.

    Rows are exchanged on the key so each key's folder is written by one
    task as one file, sorted by ``sort_within``.
    """
    out = df.repartition(*keys)
    if sort_within:
        out = out.sortWithinPartitions(*keys, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(*keys).parquet(path))


def write_csv(df: DataFrame, path: str) -> None:
    """A header CSV folder (for schedules and failure lists read by people)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_json_archive(df: DataFrame, path: str) -> None:
    """Archive raw records as JSON lines (with whatever fetch metadata columns ``df`` carries)."""
    df.write.mode("overwrite").option("compression", "gzip").json(path)


def read_json_archive(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """(records, unreadable lines) of a JSON-lines archive.

    Lines that do not parse are not an error: they come back separately, so a
    damaged file counts as absent data rather than failing the load.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    raw = checkpointed(spark.read.schema(full).option("mode", "PERMISSIVE")
                       .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
    good = raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")
    return good, bad
