"""Market training data: price features, anchor and macro returns, forward
excess-return targets and quantile buckets.

The flagship job turns the accepted bar and macro stores into one training
table with a row per (symbol, date). Its plan:

* one exchange on the symbol, then one sort and window pass for every lag
  and lead (features and forward returns together);
* benchmark, hurdle, anchor and macro columns are per-date tables (one row
  per calendar date at most), joined on the date; adaptive execution
  broadcasts them when they are small, which they are by construction;
* bucket edges are a small fitted value (K - 1 numbers per target),
  computed without gathering a target into one task, then applied as
  literals in a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlay.functions.dates import calendar_columns
from parlay.functions.numbers import log_ratio
from parlay.operators.buckets import bucket_columns, collect_edges, exact_quantile_edges
from parlay.operators.grammar import finalize_grammar
from parlay.operators.series import (
    anchor_column, macro_column, pivot_on_date, previous_row_change, series_window,
)
from parlay.sources.macro import macro_store
from parlay.sources.prices import price_store
from parlay.sources.tables import read_table
from parlay.operators.sizing import join_measured
from parlay.session import checkpointed


@dataclass(frozen=True)
class MarketSpec:
    """Parameters of a market training build."""

    benchmark: str = "BMK"
    anchors: tuple[str, ...] = ("BMK",)
    macro_features: tuple[str, ...] = ("RATE3M",)
    horizons: tuple[int, ...] = (5, 21)
    hurdle_series: str | None = "RATE3M"
    hurdle_scale: float = 0.01 / 252
    daily_constant: float = 0.0
    buckets: int = 9
    symbols: tuple[str, ...] | None = None  # None: every accepted symbol but the benchmark
    extra: dict = field(default_factory=dict)


PRICE_FEATURES = [
    "FEATURE_LOG_ADJ_CLOSE_TO_CLOSE_RETURN", "FEATURE_LOG_OPEN_TO_CLOSE_RETURN", "FEATURE_LOG_RANGE",
    "FEATURE_LOG_CLOSE_RETURN", "FEATURE_LOG_ADJ_CLOSE_RETURN", "FEATURE_LOG_OPEN_GAP_RETURN",
    "FEATURE_LOG_VOLUME_RETURN", "FEATURE_LOG_ADJ_DOLLAR_VOLUME_RETURN", "FEATURE_LOG_ADJ_DOLLAR_VOLUME",
]


def load_stores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted bar and macro stores computed from the landed feeds."""
    bars = price_store(read_table(spark, tables_dir, "bar_records"))
    macro = macro_store(read_table(spark, tables_dir, "macro_records"))
    return bars, macro


def add_price_features(bars: DataFrame) -> DataFrame:
    """Intrabar and previous-row log features (rows, not days, back)."""
    w = series_window("SERIES_SYMBOL")
    c = F.col
    dv = c("FEATURE_VOLUME") * c("FEATURE_ADJ_CLOSE")

    def prev(name):
        return F.lag(name).over(w)

    prev_dv = F.lag(dv).over(w)
    return bars.withColumns({
        "FEATURE_LOG_ADJ_CLOSE_TO_CLOSE_RETURN": log_ratio(c("FEATURE_ADJ_CLOSE"), c("FEATURE_CLOSE")),
        "FEATURE_LOG_OPEN_TO_CLOSE_RETURN": log_ratio(c("FEATURE_CLOSE"), c("FEATURE_OPEN")),
        "FEATURE_LOG_RANGE": log_ratio(c("FEATURE_HIGH"), c("FEATURE_LOW")),
        "FEATURE_LOG_CLOSE_RETURN": log_ratio(c("FEATURE_CLOSE"), prev("FEATURE_CLOSE")),
        "FEATURE_LOG_ADJ_CLOSE_RETURN": log_ratio(c("FEATURE_ADJ_CLOSE"), prev("FEATURE_ADJ_CLOSE")),
        "FEATURE_LOG_OPEN_GAP_RETURN": log_ratio(c("FEATURE_OPEN"), prev("FEATURE_CLOSE")),
        "FEATURE_LOG_VOLUME_RETURN": log_ratio(c("FEATURE_VOLUME"), prev("FEATURE_VOLUME")),
        "FEATURE_LOG_ADJ_DOLLAR_VOLUME_RETURN": log_ratio(dv, prev_dv),
        "FEATURE_LOG_ADJ_DOLLAR_VOLUME": F.when(dv > 0, F.log(dv)),
    })


def add_forward_returns(bars: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """``LABEL_TARGET_DATE_h`` and ``TARGET_RAW_LOG_RETURN_h`` per horizon h."""
    w = series_window("SERIES_SYMBOL")
    cols = {}
    for h in horizons:
        cols[f"LABEL_TARGET_DATE_{h}"] = F.lead("LABEL_DATE", h).over(w)
        cols[f"TARGET_RAW_LOG_RETURN_{h}"] = log_ratio(F.lead("FEATURE_ADJ_CLOSE", h).over(w),
                                                       F.col("FEATURE_ADJ_CLOSE"))
    return bars.withColumns(cols)


def benchmark_returns(bars: DataFrame, benchmark: str, horizons: Sequence[int]) -> DataFrame:
    """The benchmark's own forward returns by date (one row per benchmark date).

    The benchmark's rows are selected before the window, so this branch
    sorts and windows one symbol's calendar rather than every symbol.
    """
    own = add_forward_returns(bars.where(F.col("SERIES_SYMBOL") == F.lit(benchmark)), horizons)
    return own.select("LABEL_DATE", *[F.col(f"TARGET_RAW_LOG_RETURN_{h}").alias(f"__bench_{h}")
                                      for h in horizons])


def hurdle_values(macro: DataFrame, series: str | None) -> DataFrame:
    """The hurdle series' value by exact date."""
    if series is None:
        return macro.limit(0).select("LABEL_DATE", F.lit(None).cast("double").alias("__hurdle"))
    return (macro.where(F.col("SERIES_ID") == F.lit(series))
            .select("LABEL_DATE", F.col("FEATURE_VALUE").alias("__hurdle")))


def add_excess_returns(df: DataFrame, bench: DataFrame, hurdle: DataFrame, spec: MarketSpec) -> DataFrame:
    """Baseline = benchmark + hurdle x scale x h + constant x h (missing parts 0); excess = raw - baseline."""
    joined = join_measured(df, bench.join(hurdle, "LABEL_DATE", "full"), "LABEL_DATE")
    cols = {}
    for h in spec.horizons:
        base = (F.coalesce(F.col(f"__bench_{h}"), F.lit(0.0))
                + F.coalesce(F.col("__hurdle") * F.lit(spec.hurdle_scale) * F.lit(float(h)), F.lit(0.0))
                + F.lit(spec.daily_constant * h))
        cols[f"TARGET_BASELINE_LOG_RETURN_{h}"] = base
        cols[f"TARGET_EXCESS_LOG_RETURN_{h}"] = F.col(f"TARGET_RAW_LOG_RETURN_{h}") - base
    drop = [f"__bench_{h}" for h in spec.horizons] + ["__hurdle"]
    return joined.withColumns(cols).drop(*drop)


def anchor_changes(bars: DataFrame, anchors: Sequence[str]) -> DataFrame:
    """``anchor_returns`` for the anchors' own dates only, so that no other symbol's bars are read."""
    anchor_rows = bars.where(F.col("SERIES_SYMBOL").isin(list(anchors)))
    changes = previous_row_change(anchor_rows, "SERIES_SYMBOL", "FEATURE_ADJ_CLOSE", "__chg")
    return pivot_on_date(changes, "SERIES_SYMBOL", "__chg", anchors, anchor_column)


def anchor_returns(bars: DataFrame, anchors: Sequence[str]) -> DataFrame:
    """Per date, each anchor's one-row adjusted-close log return and its square.

    Only the anchors' rows are windowed; dates come from every accepted bar.
    """
    dates = bars.select("LABEL_DATE").distinct()
    return dates.join(anchor_changes(bars, anchors), "LABEL_DATE", "left")


def macro_returns(macro: DataFrame, series: Sequence[str]) -> DataFrame:
    """Per date, each macro series' previous-row log change and its square."""
    changes = previous_row_change(macro, "SERIES_ID", "FEATURE_VALUE", "__chg")
    return pivot_on_date(changes, "SERIES_ID", "__chg", series, macro_column)


def targets_frame(bars: DataFrame, macro: DataFrame, spec: MarketSpec) -> DataFrame:
    """Bars with price features, forward returns and excess returns (all symbols)."""
    featured = add_forward_returns(add_price_features(bars), spec.horizons)
    bench = benchmark_returns(bars, spec.benchmark, spec.horizons)
    return add_excess_returns(featured, bench, hurdle_values(macro, spec.hurdle_series), spec)


def fit_edges(df: DataFrame, target_cols: Sequence[str], k: int,
              key_cols: Sequence[str] = ("SERIES_SYMBOL", "LABEL_DATE")) -> dict[str, list[float]]:
    """Exact positive-quantile edges of several targets, fitted in one pass."""
    stacked = df.select(*key_cols, F.explode(F.array(*[
        F.struct(F.lit(t).alias("__target"), F.col(t).cast("double").alias("__value"))
        for t in target_cols])).alias("__s")).select(*key_cols, "__s.*")
    edges = exact_quantile_edges(stacked, ["__target"], "__value", k, tiebreak_cols=list(key_cols))
    found = collect_edges(edges, "__target")
    return {t: found.get(t, []) for t in target_cols}


def market_training_table(bars: DataFrame, macro: DataFrame, spec: MarketSpec = MarketSpec(),
                          edges: dict[str, list[float]] | None = None) -> DataFrame:
    """The flagship training table: one row per (symbol, date) of the chosen symbols."""
    data = targets_frame(bars, macro, spec)
    if spec.symbols is None:
        data = data.where(F.col("SERIES_SYMBOL") != F.lit(spec.benchmark))
    else:
        data = data.where(F.col("SERIES_SYMBOL").isin(list(spec.symbols)))
    by_date = anchor_changes(bars, spec.anchors).join(macro_returns(macro, spec.macro_features), "LABEL_DATE", "full")
    data = join_measured(data, by_date, "LABEL_DATE").withColumns(calendar_columns("LABEL_DATE"))
    data = data.drop("FEATURE_OPEN", "FEATURE_HIGH", "FEATURE_LOW", "FEATURE_CLOSE", "FEATURE_ADJ_CLOSE",
                     "FEATURE_VOLUME")
    targets = [f"TARGET_EXCESS_LOG_RETURN_{h}" for h in spec.horizons]
    data = checkpointed(data)
    if edges is None:
        edges = fit_edges(data, targets, spec.buckets)
    bucketed = {}
    for t in targets:
        bucketed.update(bucket_columns(t, t[len("TARGET_"):], edges[t], spec.buckets))
    return finalize_grammar(data.withColumns(bucketed))


def return_correlations(changes: DataFrame, targets: DataFrame) -> DataFrame:
    """How each series' change on a day goes with the targets of all rows of that day.

    ``changes`` has source, series_id, LABEL_DATE and change, at most one row per series and day; ``targets`` has
    LABEL_DATE and target. The result has one row per series: its number of (change, target) pairs and their
    correlation, null if all changes or all targets are equal. Targets are summed by day first, so no pair is
    ever built.
    """
    days = targets.groupBy("LABEL_DATE").agg(
        F.count("target").alias("n"), F.avg("target").alias("mean"), F.var_pop("target").alias("variance"),
        F.min("target").alias("least"), F.max("target").alias("most"))
    series = ["source", "series_id"]
    paired = changes.where(F.col("change").isNotNull()).join(days.where("n > 0"), "LABEL_DATE")
    own, n = Window.partitionBy(*series), F.col("n")
    x, y = (F.col(c) - F.sum(n * F.col(c)).over(own) / F.sum("n").over(own) for c in ("change", "mean"))
    varies = (F.min("change") < F.max("change")) & (F.min("least") < F.max("most"))
    ratio = F.sum(n * F.col("x") * F.col("y")) / F.sqrt(
        F.sum(n * F.col("x") ** 2) * F.sum(n * (F.col("y") ** 2 + F.col("variance"))))
    found = paired.select("*", x.alias("x"), y.alias("y")).groupBy(*series).agg(
        F.sum("n").alias("n_rows"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"))
    return changes.select(*series).distinct().join(found, series, "left").select(
        *series, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "correlation")


def resolve_series_sources(ids: DataFrame, price_names: DataFrame, macro_names: DataFrame) -> DataFrame:
    """Which store each requested series comes from: one row per id, whatever its case and outer blanks.

    ``ids`` and the stores' names are one-column tables. ``source`` is
    ``price`` or ``macro``, ``ambiguous`` if both stores have the id and
    ``unresolved`` if neither does.
    """
    def named(names: DataFrame, column: str) -> DataFrame:
        name = F.upper(F.trim(F.col(names.columns[0])))
        return names.select(name.alias("item_id")).where("item_id != ''").distinct().withColumn(column, F.lit(True))

    in_price, in_macro = F.col("__price").isNotNull(), F.col("__macro").isNotNull()
    source = (F.when(in_price & in_macro, "ambiguous").when(in_price, "price").when(in_macro, "macro")
              .otherwise("unresolved"))
    return (named(ids, "__asked").join(named(price_names, "__price"), "item_id", "left")
            .join(named(macro_names, "__macro"), "item_id", "left").select("item_id", source.alias("source")))


def adjustment_revisions(parsed: DataFrame) -> DataFrame:
    """Symbols whose adjusted closes differ between fetches of the same date.

    ``parsed`` has typed bars (see :func:`parlay.sources.prices.parse_price_payloads`).
    A split or dividend changes the adjusted closes of all earlier dates, so dates
    before the first revised one (``stale_dates``) still hold old values and need
    a refetch. ``max_change`` is the greatest relative change of one date.
    """
    close = F.col("adjusted_close")
    by_date = (parsed.where(F.col("parse_ok") & (close > 0)).groupBy("symbol", "bar_date")
               .agg(F.min(close).alias("low"), F.max(close).alias("high")))
    revised = F.when(F.col("high") > F.col("low"), F.col("bar_date"))
    marked = by_date.withColumn("first", F.min(revised).over(Window.partitionBy("symbol")))
    return (marked.where("first is not null").groupBy("symbol")
            .agg(F.count(revised).alias("revised_dates"), F.min("first").alias("first_revised"),
                 F.max(revised).alias("last_revised"), (F.max(F.col("high") / F.col("low")) - 1).alias("max_change"),
                 F.count_if(F.col("bar_date") < F.col("first")).alias("stale_dates")))
