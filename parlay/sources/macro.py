"""Macro-series observation rows -> typed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.functions.dates import parse_iso_date
from parlay.functions.numbers import finite, parse_decimal

SERIES_ID_PATTERN = r"^[A-Za-z0-9._\-]+$"


def type_macro_records(macro_records: DataFrame) -> DataFrame:
    """Every landed observation typed; ``value`` is null when it is not a number.

    Overflowing values (``1e400``) parse to an infinity and are flagged by
    ``is_finite``; missing markers (``.``, blank, ``n/a``) give null.
    """
    value = parse_decimal("value", finite_only=False)
    return macro_records.select(
        "fetch_id", "series_id",
        parse_iso_date(F.trim("obs_date")).alias("obs_date"),
        value.alias("value"),
        finite(value).alias("is_finite"),
        F.col("obs_date").alias("obs_date_text"),
        "fetched_at",
    )


def parse_macro_payloads(macro_records: DataFrame) -> DataFrame:
    """Observations whose value is a decimal number (infinite ones flagged)."""
    return (type_macro_records(macro_records)
            .where(F.col("value").isNotNull())
            .select("fetch_id", "series_id", "obs_date", "value", "is_finite"))


def macro_rule_violations(parsed: DataFrame) -> DataFrame:
    """One row per (observation, broken rule): null_date, bad_series_id, not_finite."""
    c = F.col
    rules = [
        ("null_date", c("obs_date").isNull()),
        ("bad_series_id", ~F.coalesce(c("series_id").rlike(SERIES_ID_PATTERN), F.lit(False))),
        ("not_finite", ~c("is_finite")),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules]), lambda x: x.isNotNull())
    return parsed.select("fetch_id", "series_id", "obs_date", F.explode(broken).alias("rule"))


def split_accepted_series(macro_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted observations, rejected series) after deduplication and checks.

    Per (series, date text) the latest fetch wins (ties to the larger fetch
    id); then rows whose value is not a number are dropped. A series is
    rejected when nothing is left, a kept date is invalid, a kept value is
    infinite or its id is malformed. A series id is kept as given.
    """
    from pyspark.sql import Window

    from parlay.operators.dedupe import keep_by_order

    typed = type_macro_records(macro_records).withColumn("__date_key", F.trim("obs_date_text"))
    kept = keep_by_order(typed, ["series_id", "__date_key"], ["fetched_at", "fetch_id"])
    c = F.col
    reason = (F.when(~F.coalesce(c("series_id").rlike(SERIES_ID_PATTERN), F.lit(False)), F.lit("bad_series_id"))
              .when(c("obs_date").isNull(), F.lit("invalid_date"))
              .when(~c("is_finite"), F.lit("not_finite")))
    numeric = kept.where(c("value").isNotNull()).withColumn("__reason", reason)
    flagged = numeric.withColumn(
        "__series_reason",
        F.min_by(c("__reason"), F.struct(c("__reason").isNull(), "__date_key", "fetch_id"))
        .over(Window.partitionBy("series_id")))
    accepted = flagged.where(c("__series_reason").isNull())
    bad = (numeric.where(c("__reason").isNotNull()).groupBy("series_id")
           .agg(F.min_by("__reason", F.struct("__date_key", "fetch_id")).alias("reason")))
    empty = (kept.groupBy("series_id").agg(F.count("value").alias("__n")).where("__n = 0")
             .select("series_id", F.lit("no_values").alias("reason")))
    rejected = bad.unionByName(empty)
    return accepted.drop("__reason", "__series_reason", "__date_key"), rejected


def accepted_observations(macro_records: DataFrame) -> DataFrame:
    """Accepted macro observations in grammar names (without ids)."""
    accepted, _ = split_accepted_series(macro_records)
    return accepted.select(F.col("series_id").alias("SERIES_ID"), F.col("obs_date").alias("LABEL_DATE"),
                           F.col("value").alias("FEATURE_VALUE"))


def macro_store(macro_records: DataFrame) -> DataFrame:
    """The validated macro store with stable ids of the trimmed series ids."""
    from parlay.functions.ids import with_series_ids

    obs = accepted_observations(macro_records).withColumn("__trimmed", F.trim("SERIES_ID"))
    names = macro_records.select(F.trim("series_id"))
    return with_series_ids(obs, "__trimmed", "SERIES_ID_ID", names).drop("__trimmed")
