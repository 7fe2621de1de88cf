"""Targets, splits, feature choice and imputation for grammar training tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlay.functions.numbers import finite


def discover_targets(df: DataFrame) -> DataFrame:
    """One row per ``TARGET_TYPE_*`` column with a valid id: bucket count = highest id + 1."""
    cols = [c for c in df.columns if c.startswith("TARGET_TYPE_")]
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "target string, bucket_count int")
    stats = df.agg(*[F.max(F.when(F.col(c) != -1, F.col(c))).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("target"), (F.col(c) + 1).cast("int").alias("bucket_count"))
                     for c in cols])
    return stats.select(F.inline(rows)).where(F.col("bucket_count").isNotNull())


def bucket_counts(df: DataFrame) -> dict[str, int]:
    """``discover_targets`` as a small dict (a handful of targets)."""
    return {r["target"]: r["bucket_count"] for r in discover_targets(df).collect()}


def trainable(df: DataFrame, target: str) -> DataFrame:
    """Rows with a finite target, or a bucket id other than -1 for a type column."""
    if target.startswith("TARGET_TYPE_"):
        return df.where(F.col(target).isNotNull() & (F.col(target) != -1))
    return df.where(finite(F.col(target)))


def date_cut(df: DataFrame, date_col: str = "LABEL_DATE", test_fraction: float = 0.2):
    """Cut date: sorted distinct dates d0..d(n-1), cut = d[floor(n (1 - f))].

    Only the distinct dates are ranked (a calendar, not the table), and only
    the single cut value reaches the driver.
    """
    dates = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    n = dates.count()
    if n == 0:
        return None
    idx = int(n * (1 - test_fraction))
    idx = min(idx, n - 1)
    ranked = dates.withColumn("__i", F.row_number().over(Window.orderBy(date_col)) - 1)
    return ranked.where(F.col("__i") == idx).first()[0]


def split_by_date(df: DataFrame, date_col: str = "LABEL_DATE", test_fraction: float = 0.2) -> DataFrame:
    """Adds ``is_test``: rows dated on or after the cut date."""
    cut = date_cut(df, date_col, test_fraction)
    if cut is None:
        return df.withColumn("is_test", F.lit(False))
    return df.withColumn("is_test", F.col(date_col) >= F.lit(cut))


def split_by_rows(df: DataFrame, order_cols: Sequence[str], test_fraction: float = 0.2,
                  min_rows: int = 5) -> DataFrame:
    """Adds ``is_test``: the last max(1, round-half-even(n f)) rows in ``order_cols`` order.

    Rows are numbered by a global order computed from per-date counts: each
    leading sort key's rows are counted in one aggregation, a running total
    over those (small) counts gives each key's starting rank, and rows are
    numbered only within their key. No task holds the whole table.
    """
    n = df.count()
    if n < min_rows:
        raise ValueError(f"need at least {min_rows} rows to split, got {n}")
    from decimal import ROUND_HALF_EVEN, Decimal

    test_n = max(1, int(Decimal(n * test_fraction).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)))
    lead, rest = order_cols[0], list(order_cols[1:])
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("__c"))
    starts = counts.withColumn("__start", F.sum("__c").over(
        Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["__start"])
    within = F.row_number().over(Window.partitionBy(lead).orderBy(*rest)) if rest else F.lit(1)
    starts = starts.select(F.col(lead).alias("__lead"), "__start")
    ranked = (df.withColumn("__r", within).join(starts, F.col(lead).eqNullSafe(F.col("__lead")), "left")
              .drop("__lead"))
    return (ranked.withColumn("is_test", (F.col("__start") + F.col("__r")) > F.lit(n - test_n))
            .drop("__r", "__start"))


def fill_values(train: DataFrame, feature_cols: Sequence[str], category_cols: Sequence[str]) -> DataFrame:
    """Training medians of numbers and modes of categories (ties to the smallest).

    Medians are exact (the mean of the two middle values when the count is
    even) over finite values; modes come from a count per (column, value), so
    no column's values are gathered in one place.
    """
    from parlay.operators.buckets import exact_quantiles

    spark = train.sparkSession
    parts = []
    if feature_cols:
        # Medians of all columns at once, from the exact quantiles: no task
        # gathers a column's distinct values. Row numbers tell equal values apart.
        stacked = train.select(F.monotonically_increasing_id().alias("__row"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("__v")) for c in feature_cols
        ])).alias("__s")).select("__row", "__s.*")
        med = exact_quantiles(stacked, ["column_name"], "__v", [0.5], ["__row", "column_name"])
        present = spark.createDataFrame([(c,) for c in feature_cols], "column_name string")
        parts.append(present.join(med, "column_name", "left").select(
            "column_name", F.col("edge").alias("fill_number"), F.lit(None).cast("string").alias("fill_text")))
    if category_cols:
        stacked = train.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in category_cols])).alias("s")).select("s.*").where(F.col("value").isNotNull())
        counts = stacked.groupBy("column_name", "value").count()
        best = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("fill_text"))
        present = spark.createDataFrame([(c,) for c in category_cols], "column_name string")
        parts.append(present.join(best, "column_name", "left").select(
            "column_name", F.lit(None).cast("double").alias("fill_number"), "fill_text"))
    if not parts:
        return spark.createDataFrame([], "column_name string, fill_number double, fill_text string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_columns(df: DataFrame, prefixes: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name.startswith(tuple(prefixes)) and isinstance(f.dataType, T.NumericType)]


def bucket_labels(df: DataFrame) -> DataFrame:
    """Class label of every bucket id found in the ``TARGET_TYPE_<target>`` columns, in one pass.

    Ids below 0 mark rows without a class and have no label.
    """
    targets = [c.removeprefix("TARGET_TYPE_") for c in df.columns if c.startswith("TARGET_TYPE_")]
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"TARGET_TYPE_{t}").cast("int").alias("class_id"),
                               F.col(f"TARGET_CLASS_{t}").alias("class_label")) for t in targets])
    return df.select(F.inline(pairs)).where("class_id >= 0").distinct()


def class_from_indicators(df: DataFrame, name: str, k: int) -> "F.Column":
    """Class id from the one-hot bucket columns when they sum to one, else null."""
    cols = [F.col(f"TARGET_BUCKET_{name}_{i:02d}") for i in range(k + 1)]
    arr = F.array(*cols)
    total = F.aggregate(arr, F.lit(0), lambda a, x: a + F.coalesce(x.cast("int"), F.lit(0)))
    return F.when(total == 1, F.array_position(arr, 1) - 1)
