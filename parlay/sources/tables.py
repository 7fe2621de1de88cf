"""Reading landed tables by name from a tables folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from parlay.session import table_path, work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed Parquet table; a missing table is an error."""
    return spark.read.parquet(table_path(tables_dir, name))


def run_root(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Output location for jobs run over one tables folder.

    Keyed by the input folder, so rerunning a job over the same input
    rewrites the same outputs (idempotent), and runs over different inputs
    never mix their stores.
    """
    key = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "runs", key, *parts)


def read_id_list(spark: SparkSession, path: str, uppercase: bool = False) -> DataFrame:
    """Ids from the first column of a header CSV: trimmed, blanks and repeats dropped."""
    from pyspark.sql import functions as F

    raw = spark.read.option("header", True).csv(path)
    ids = F.trim(F.col(f"`{raw.columns[0]}`"))
    if uppercase:
        ids = F.upper(ids)
    return raw.select(ids.alias("item_id")).where(F.length("item_id") > 0).distinct()


def union_distinct_ids(*id_lists: DataFrame) -> DataFrame:
    """Distinct union of several one-column id lists."""
    out = None
    for ids in id_lists:
        one = ids.select(ids.columns[0]).toDF("item_id")
        out = one if out is None else out.unionByName(one)
    return out.distinct()
