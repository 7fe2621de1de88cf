"""Streaming queries: landed tables read as streams and kept as keyed tables.

Each function takes ``(spark, tables_dir)``, runs its stream over everything
landed so far into a new folder below the shared checkpoint root and returns
the resulting table. A long-lived deployment calls the jobs in
:mod:`parlay.streaming.upserts` with a fixed folder instead, so each run
resumes from the previous run's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlay.session import table_path
from parlay.session import fresh_work_path
from parlay.streaming import upserts


def bar_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current bar per (symbol, date): newest fetch wins, ties to the larger fetch id."""
    out = upserts.keyed_upsert_job(spark, table_path(tables_dir, "bar_records"), fresh_work_path(spark, "streams", "bars"),
                                   upserts.bar_rows, ["symbol", "bar_date"], ["fetched_at", "fetch_id"])
    return out.select("symbol", "bar_date", "close", "adjusted_close", "volume", "fetched_at")


def football_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's newest state, so late results replace scheduled rows.

    Newest is the latest fetch, then the higher page; rows equal on both are
    ordered by their values (present beats missing) so the pick is stable.
    """
    out = upserts.keyed_upsert_job(spark, table_path(tables_dir, "football_rows"),
                                   fresh_work_path(spark, "streams", "football"),
                                   upserts.football_state_rows, ["id"],
                                   ["fetched_at", "page", "status", "homeGoalCount", "awayGoalCount"])
    return out.select("id", "status", "homeGoalCount", "awayGoalCount", "fetched_at")


def fetch_failure_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of failed fetch attempts per source and reason."""
    return upserts.failure_count_job(spark, table_path(tables_dir, "fetch_envelopes"),
                                     fresh_work_path(spark, "streams", "failures"))
