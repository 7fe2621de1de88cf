"""Daily-price payload rows -> typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.functions.dates import parse_iso_date
from parlay.functions.numbers import parse_decimal

PRICE_FIELDS = ["open", "high", "low", "close", "adjusted_close", "volume"]


def parse_price_payloads(bar_records: DataFrame) -> DataFrame:
    """Type every landed bar row; ``parse_ok`` flags rows where all fields parsed.

    The symbol is trimmed and uppercased, the date parsed strictly as
    ``yyyy-MM-dd`` and each price or volume as a finite decimal (blank,
    ``None``, ``NaN`` and words give null). Rows are never dropped here, so
    exact repeats stay repeated. ``bar_date_text`` and ``fetched_at`` are kept
    for deduplication and reporting.
    """
    typed = bar_records.select(
        "fetch_id",
        F.upper(F.trim("symbol")).alias("symbol"),
        parse_iso_date(F.trim("bar_date")).alias("bar_date"),
        *[parse_decimal(c).alias(c) for c in PRICE_FIELDS],
        F.col("bar_date").alias("bar_date_text"),
        "fetched_at",
    )
    ok = F.col("bar_date").isNotNull()
    for c in PRICE_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("parse_ok", ok)


def price_rule_violations(parsed: DataFrame) -> DataFrame:
    """One row per (bar, broken rule) of parsed bars.

    Rules: ``null_field`` (a parsed field is null), ``bad_symbol``,
    ``nonpositive_price``, ``negative_volume``, ``high_bound`` (high below
    open, close or low) and ``low_bound`` (low above open or close).
    Comparisons with a null field are not violations of the bound rules.
    """
    prices = ["open", "high", "low", "close", "adjusted_close"]
    c = F.col
    rules = [
        ("null_field", ~c("parse_ok")),
        ("bad_symbol", ~F.coalesce(c("symbol").rlike(r"^[A-Z0-9.^/\-]+$"), F.lit(False))),
        ("nonpositive_price", F.coalesce(F.greatest(*[(c(p) <= 0) for p in prices]), F.lit(False))),
        ("negative_volume", F.coalesce(c("volume") < 0, F.lit(False))),
        ("high_bound", F.coalesce(c("high") < F.greatest("open", "close", "low"), F.lit(False))),
        ("low_bound", F.coalesce(c("low") > F.least("open", "close"), F.lit(False))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return parsed.select("*", F.explode(broken).alias("rule"))


def bar_rule_columns() -> list[tuple[str, object]]:
    """Rule name -> failing condition for one kept bar, in report order."""
    prices = ["open", "high", "low", "close", "adjusted_close"]
    c = F.col
    bad_date = c("bar_date").isNull()
    bad_number = F.lit(False)
    for p in prices + ["volume"]:
        bad_number = bad_number | c(p).isNull()
    return [
        ("invalid_date", bad_date),
        ("unparsed_number", bad_number),
        ("nonpositive_price", F.coalesce(F.greatest(*[(c(p) <= 0) for p in prices]), F.lit(False))),
        ("negative_volume", F.coalesce(c("volume") < 0, F.lit(False))),
        ("high_bound", F.coalesce(c("high") < F.greatest("open", "close", "low"), F.lit(False))),
        ("low_bound", F.coalesce(c("low") > F.least("open", "close"), F.lit(False))),
        ("bad_symbol", ~F.coalesce(c("symbol").rlike(r"^[A-Z0-9.^/\-]+$"), F.lit(False))),
    ]


def latest_bar_per_key(bar_records: DataFrame) -> DataFrame:
    """Parsed bars, one per (symbol, date text): the latest fetch wins.

    Refetched symbols repeat (symbol, date); the row with the latest
    ``fetched_at`` is kept, ties to the larger ``fetch_id``. Rows are dealt out
    by key first: the aggregate sorts its rows, and the files' tasks read far more
    rows than they could sort in memory.
    """
    from parlay.operators.dedupe import keep_by_order

    parsed = parse_price_payloads(bar_records).withColumn("__date_key", F.trim("bar_date_text")).repartition("symbol", "__date_key")
    kept = keep_by_order(parsed, ["symbol", "__date_key"], ["fetched_at", "fetch_id"])
    return kept.drop("__date_key")


def bar_rejection_reason() -> "Column":
    """First broken rule of one kept bar, in rule order; null when it passes."""
    reason = None
    for name, cond in bar_rule_columns():
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def split_accepted_bars(bar_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted bars, rejected symbols) after deduplication and validation.

    A symbol is rejected as a whole when any of its kept bars breaks a rule.
    The per-symbol decision is a window over the symbol, so it reuses the
    partitioning that the later per-symbol windows need; after deduplication
    a symbol has at most one row per calendar day, which bounds the window.
    Rejected symbols carry the first failing rule of their earliest bad bar.
    """
    from pyspark.sql import Window

    kept = latest_bar_per_key(bar_records).withColumn("__reason", bar_rejection_reason())
    # In date order, as the windows of all later steps are, so that bars are sorted once.
    by_symbol = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    # Only the number of bad bars, so that no text that merely orders them is shuffled with the bars.
    flagged = kept.withColumn("__bad", F.count("__reason").over(by_symbol))
    accepted = flagged.where("__bad = 0").drop("__reason", "__bad")
    rejected = (kept.where(F.col("__reason").isNotNull())
                .groupBy("symbol")
                .agg(F.min_by("__reason", F.struct("bar_date_text", "fetch_id")).alias("reason"),
                     F.count(F.lit(1)).alias("bad_rows")))
    return accepted, rejected


def accepted_bars(bar_records: DataFrame) -> DataFrame:
    """Accepted bars in grammar names (without ids)."""
    accepted, _ = split_accepted_bars(bar_records)
    return accepted.select(
        F.col("symbol").alias("SERIES_SYMBOL"),
        F.col("bar_date").alias("LABEL_DATE"),
        F.col("open").alias("FEATURE_OPEN"),
        F.col("high").alias("FEATURE_HIGH"),
        F.col("low").alias("FEATURE_LOW"),
        F.col("close").alias("FEATURE_CLOSE"),
        F.col("adjusted_close").alias("FEATURE_ADJ_CLOSE"),
        F.col("volume").alias("FEATURE_VOLUME"),
    )


def price_store(bar_records: DataFrame) -> DataFrame:
    """The validated bar store: accepted bars with their stable symbol ids."""
    from parlay.functions.ids import with_series_ids

    names = bar_records.select(F.upper(F.trim("symbol")))
    return with_series_ids(accepted_bars(bar_records), "SERIES_SYMBOL", "SERIES_SYMBOL_ID", names)
