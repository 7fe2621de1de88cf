"""Properties of the market plans: no look-ahead, no single-task steps, no per-row Python."""

import datetime as dt

from pyspark.sql import functions as F

from parlay.plans import market
from parlay.sources.prices import accepted_bars


def _bars(spark, symbols=("AAA", "BMK"), days=40, bump_after=None):
    # Made-up daily bars: a steady drift per symbol; optionally later prices are changed.
    rows = []
    start = dt.date(2020, 1, 1)
    for s_i, sym in enumerate(symbols):
        for d in range(days):
            price = 10.0 + s_i + 0.1 * d
            if bump_after is not None and d > bump_after:
                price *= 3.0
            text = f"{price:.4f}"
            rows.append((d + 1000 * s_i, f" {sym.lower()} ", (start + dt.timedelta(days=d)).isoformat(), text,
                         f"{price * 1.01:.4f}", f"{price * 0.99:.4f}", text, text, "1000",
                         dt.datetime(2020, 3, 1)))
    schema = ("fetch_id bigint, symbol string, bar_date string, open string, high string, low string, close string, "
              "adjusted_close string, volume string, fetched_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_changing_later_rows_never_changes_earlier_features(spark):
    base = market.add_price_features(accepted_bars(_bars(spark)))
    moved = market.add_price_features(accepted_bars(_bars(spark, bump_after=25)))
    cut = dt.date(2020, 1, 1) + dt.timedelta(days=25)
    cols = ["SERIES_SYMBOL", "LABEL_DATE", *market.PRICE_FEATURES]
    a = base.where(F.col("LABEL_DATE") <= F.lit(cut)).select(*cols)
    b = moved.where(F.col("LABEL_DATE") <= F.lit(cut)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forward_targets_do_not_depend_on_partitioning(spark):
    bars = accepted_bars(_bars(spark, symbols=("AAA", "BBB", "BMK"), days=60))
    macro = spark.createDataFrame([], "SERIES_ID string, LABEL_DATE date, FEATURE_VALUE double")
    spec = market.MarketSpec()
    one = market.targets_frame(bars.repartition(1), macro, spec)
    many = market.targets_frame(bars.repartition(7), macro, spec)
    cols = ["SERIES_SYMBOL", "LABEL_DATE"] + [c for c in one.columns if c.startswith("TARGET_")]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_market_table_plan_has_no_single_task_exchange_or_python_rows(spark, sf001):
    from parlay.plans import market_queries

    plan = _plan(market_queries.market_training_table(spark, sf001))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
