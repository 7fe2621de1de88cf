"""Steps that must not read, copy or keep more than their result needs."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from parlay.operators.buckets import bucket_columns
from parlay.operators.dedupe import keep_by_order
from parlay.operators.profile import profile
from parlay.plans import market, model_queries
from parlay.sources import prices


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_on_the_key_applies_before_one_record_per_key_is_kept(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 1, "z")], "k string, at int, v string")
    kept = keep_by_order(rows, ["k"], ["at"])
    assert sorted(map(tuple, kept.collect())) == [("a", 2, None), ("b", 1, "z")]
    lines = plan(kept.where("k = 'a'")).splitlines()
    filters = [at for at, line in enumerate(lines) if "Filter" in line]
    assert min(filters) > next(at for at, line in enumerate(lines) if "Aggregate" in line)


def test_bucket_ids_are_plain_comparisons(spark):
    rows = spark.createDataFrame([(-1.0,), (0.5,), (1.0,), (9.0,), (float("nan"),), (None,)], "x double")
    found = rows.select("x", bucket_columns("x", "X", [1.0, 2.0], 3)["TARGET_TYPE_X"].alias("id"))
    assert [row.id for row in found.collect()] == [0, 1, 2, 3, -1, -1]
    assert "lambda" not in plan(found)


def test_profiles_do_not_copy_rows_for_every_column(spark):
    rows = spark.createDataFrame([(1, "a", (1, 2)), (1, None, (1, 2)), (2, None, None)], "i int, s string, p struct<a:int,b:int>")
    found = profile(rows, "t")
    assert {row.column_name: tuple(row)[2:] for row in found.collect()} == {"i": (3, 3, 2), "s": (3, 1, 1), "p": (3, 2, 1)}
    assert {tuple(row)[2:] for row in profile(rows.limit(0), "t").collect()} == {(0, 0, 0)}
    assert "Expand" not in plan(found)


def test_splits_by_date_keep_only_their_own_columns(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(model_queries, "checkpointed", lambda df: kept.append(df.columns) or df)
    model_queries.split_by_date(spark, sf001)
    assert kept == [["SERIES_SYMBOL", "LABEL_DATE"]]


def test_quantiles_partition_only_values_near_the_wanted_ranks(spark, monkeypatch):
    from parlay.operators import buckets

    rows = spark.range(50_000).select("id", F.lit("g").alias("g"), ((F.col("id") * 7919) % 50_000).cast("double").alias("x"))
    kept, checkpointed = [], buckets.checkpointed

    def counted(df):
        kept.append(checkpointed(df))
        return kept[-1]

    monkeypatch.setattr(buckets, "checkpointed", counted)
    assert buckets.exact_quantiles(rows, ["g"], "x", [0.5], ["id"]).first()["edge"] == 24_999.5
    assert max(df.count() for df in kept) < 500


def test_quantiles_missed_by_the_sketch_are_found_among_all_values(spark, monkeypatch):
    from parlay.operators import buckets

    monkeypatch.setattr(buckets, "MARGIN", -0.2)
    rows = spark.range(1000).select("id", F.lit("g").alias("g"), F.col("id").cast("double").alias("x"))
    assert [r["edge"] for r in buckets.exact_quantiles(rows, ["g"], "x", [0.25, 0.5], ["id"]).orderBy("edge").collect()] == [249.75, 499.5]


def one_bar(spark):
    return spark.createDataFrame([("f", "A", "2024-01-02", *"111111", dt.datetime(2024, 1, 3))], ", ".join(
        f"{name} string" for name in ("fetch_id", "symbol", "bar_date", *prices.PRICE_FIELDS)) + ", fetched_at timestamp")


def test_bars_are_dealt_out_by_key_before_they_are_sorted(spark):
    bars = prices.accepted_bars(one_bar(spark))
    assert bars.count() == 1
    read, *later = bars._jdf.queryExecution().sparkPlan().toString().split("Aggregate")[::-1]
    assert "RepartitionBy" in read or "REPARTITION_BY_COL" in read
    assert later and all("fetched_at" not in line for line in plan(bars).splitlines() if "Window" in line)


def test_bars_are_sorted_once_to_be_accepted_and_to_get_their_features(spark):
    featured = market.add_price_features(prices.accepted_bars(one_bar(spark)))
    sorts = [line for line in featured._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [symbol" in line
             or "Sort [SERIES_SYMBOL" in line]
    assert len(sorts) == 2, "one to keep the latest fetch of each bar, one for all steps in date order"
