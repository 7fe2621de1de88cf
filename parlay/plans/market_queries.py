"""Market and macro queries over the landed feeds, one function per result.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
heavy lifting lives in :mod:`parlay.sources` and :mod:`parlay.plans.market`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlay.functions.dates import calendar_columns, date_of_epoch_seconds, parse_iso_date, season_of_date
from parlay.functions.ids import series_id
from parlay.operators.buckets import approx_quantile_edges, bucket_columns, exact_quantile_edges
from parlay.plans import market as m
from parlay.session import checkpointed
from parlay.sources import envelopes, macro, prices
from parlay.sources.tables import read_table

SPEC = m.MarketSpec()


def _bars(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_records")


def _macro(spark, tables_dir):
    return read_table(spark, tables_dir, "macro_records")


def parse_price_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed price row typed, with a flag for rows that fail parsing."""
    return prices.parse_price_payloads(_bars(spark, tables_dir)).select(
        "fetch_id", "symbol", "bar_date", "open", "high", "low", "close", "adjusted_close", "volume", "parse_ok")


def parse_macro_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro observations whose value is a number (overflows kept and flagged)."""
    return macro.parse_macro_payloads(_macro(spark, tables_dir))


def quarantine_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested items that never delivered rows, with the reason of the last attempt."""
    return envelopes.failed_items(read_table(spark, tables_dir, "fetch_envelopes"))


def check_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (bar row, broken rule)."""
    return prices.price_rule_violations(prices.parse_price_payloads(_bars(spark, tables_dir))).select(
        "fetch_id", "symbol", "bar_date_text", "rule")


def check_macro_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (macro observation, broken rule)."""
    return macro.macro_rule_violations(macro.parse_macro_payloads(_macro(spark, tables_dir)))


def price_store_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated bar store (accepted symbols only) with stable symbol ids."""
    return prices.price_store(_bars(spark, tables_dir))


def macro_store_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated macro store (accepted series only) with stable ids."""
    return macro.macro_store(_macro(spark, tables_dir))


def filter_observation_window(spark: SparkSession, tables_dir: str,
                              start: str = "2015-01-01", end: str = "2020-12-31") -> DataFrame:
    """Accepted macro observations with a date inside [start, end]."""
    obs = macro.accepted_observations(_macro(spark, tables_dir))
    return obs.where(F.col("LABEL_DATE").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price series (case-insensitive) with row counts and date range."""
    bars = prices.accepted_bars(_bars(spark, tables_dir))
    return (bars.groupBy(F.upper("SERIES_SYMBOL").alias("symbol"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("LABEL_DATE").alias("first_date"),
                 F.max("LABEL_DATE").alias("last_date")))


def check_stable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored (symbol, id) pairs whose name is blank or whose id is not the recomputed one.

    Reads the bar store as written by the price store job.
    """
    store = written_price_store(spark, tables_dir)
    pairs = store.select("SERIES_SYMBOL", "SERIES_SYMBOL_ID").distinct()
    expected = series_id(F.trim("SERIES_SYMBOL"))
    blank = F.coalesce(F.length(F.trim("SERIES_SYMBOL")) == 0, F.lit(True))
    return pairs.where(blank | ~F.col("SERIES_SYMBOL_ID").eqNullSafe(expected))


def stable_series_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable ids of every series name used across domains, one row per (kind, name)."""
    from parlay.functions.text import collapse_upper

    fb = read_table(spark, tables_dir, "football_rows")
    tn = read_table(spark, tables_dir, "tennis_records")
    names = (
        _bars(spark, tables_dir).select(F.lit("symbol").alias("kind"), F.upper(F.trim("symbol")).alias("name"))
        .unionByName(_macro(spark, tables_dir).select(F.lit("macro").alias("kind"), F.trim("series_id").alias("name")))
        .unionByName(fb.select(F.lit("team").alias("kind"), F.explode(F.array(
            collapse_upper("home_name"), collapse_upper("away_name"))).alias("name")))
        .unionByName(tn.select(F.lit("player").alias("kind"), F.explode(F.array(
            F.upper(F.trim("player1.name")), F.upper(F.trim("player2.name")))).alias("name")))
    )
    distinct = names.where(F.length("name") > 0).distinct()
    return distinct.withColumn("series_id", series_id("name"))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen more than once in the raw price, macro and football feeds."""
    bars = _bars(spark, tables_dir).select(
        F.lit("bar_records").alias("table_name"),
        F.concat_ws("|", F.upper(F.trim("symbol")), F.col("bar_date")).alias("key_text"))
    obs = _macro(spark, tables_dir).select(
        F.lit("macro_records").alias("table_name"), F.concat_ws("|", "series_id", "obs_date").alias("key_text"))
    fb = (read_table(spark, tables_dir, "football_rows").where(F.col("id").isNotNull())
          .select(F.lit("football_rows").alias("table_name"), F.col("id").cast("string").alias("key_text")))
    keys = bars.unionByName(obs).unionByName(fb)
    return keys.groupBy("table_name", "key_text").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def check_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows whose date is earlier than the previous row's within their fetch.

    Row position is the landed file and the row's index in it; a row is out of order when its parsed date precedes the
    previous parsed date of the same fetch.
    """
    landed = _bars(spark, tables_dir).select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("__pos"))
    parsed = landed.withColumns({"symbol": F.upper(F.trim("symbol")), "bar_date": parse_iso_date(F.trim("bar_date"))})
    w = Window.partitionBy("fetch_id").orderBy("__pos")
    prev = F.lag("bar_date").over(w)
    return (parsed.withColumn("previous_date", prev)
            .where(F.col("bar_date") < F.col("previous_date"))
            .select("fetch_id", "symbol", "bar_date", "previous_date"))


def calendar_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year, month, ISO week and August season of every bar and match date."""
    bar_dates = _bars(spark, tables_dir).select(parse_iso_date(F.trim("bar_date")).alias("LABEL_DATE"))
    match_dates = read_table(spark, tables_dir, "football_rows").select(
        date_of_epoch_seconds("date_unix").alias("LABEL_DATE"))
    dates = bar_dates.unionByName(match_dates).where(F.col("LABEL_DATE").isNotNull()).distinct()
    return dates.withColumns(calendar_columns("LABEL_DATE")).withColumn(
        "CATEGORY_SEASON_AUG", season_of_date("LABEL_DATE"))


def price_return_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intrabar and previous-row log features of every accepted bar."""
    bars = prices.accepted_bars(_bars(spark, tables_dir))
    return m.add_price_features(bars).select("SERIES_SYMBOL", "LABEL_DATE", *m.PRICE_FEATURES)


def _targets_long(spark, tables_dir) -> DataFrame:
    bars = prices.accepted_bars(_bars(spark, tables_dir))
    obs = macro.accepted_observations(_macro(spark, tables_dir))
    data = m.targets_frame(bars, obs, SPEC)
    per_h = [F.struct(F.lit(h).alias("horizon"),
                      F.col(f"LABEL_TARGET_DATE_{h}").alias("LABEL_TARGET_DATE"),
                      F.col(f"TARGET_RAW_LOG_RETURN_{h}").alias("TARGET_RAW_LOG_RETURN"),
                      F.col(f"TARGET_BASELINE_LOG_RETURN_{h}").alias("TARGET_BASELINE_LOG_RETURN"),
                      F.col(f"TARGET_EXCESS_LOG_RETURN_{h}").alias("TARGET_EXCESS_LOG_RETURN"))
             for h in SPEC.horizons]
    return data.select("SERIES_SYMBOL", "LABEL_DATE", F.inline(F.array(*per_h)))


def forward_excess_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward log return, baseline and excess per (symbol, date, horizon)."""
    return _targets_long(spark, tables_dir)


def positive_quantile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interior quantile edges of the positive excess returns, per horizon."""
    t = _targets_long(spark, tables_dir)
    return exact_quantile_edges(t, ["horizon"], "TARGET_EXCESS_LOG_RETURN", SPEC.buckets,
                                tiebreak_cols=["SERIES_SYMBOL", "LABEL_DATE"])


def approx_bucket_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive quantile edges from a bounded-memory sketch (rank error under 0.001 n)."""
    t = _targets_long(spark, tables_dir)
    return approx_quantile_edges(t, ["horizon"], "TARGET_EXCESS_LOG_RETURN", SPEC.buckets, accuracy=10_000)


def quantile_bucket_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket id, class and indicators of every excess return by its horizon's edges."""
    from parlay.operators.buckets import collect_edges

    t = checkpointed(_targets_long(spark, tables_dir))
    edges = collect_edges(exact_quantile_edges(t, ["horizon"], "TARGET_EXCESS_LOG_RETURN", SPEC.buckets,
                                               tiebreak_cols=["SERIES_SYMBOL", "LABEL_DATE"]), "horizon")
    k = SPEC.buckets
    per_h = {h: bucket_columns("TARGET_EXCESS_LOG_RETURN", "X", edges.get(h, []), k) for h in SPEC.horizons}
    names = [f"TARGET_TYPE_X", "TARGET_CLASS_X"] + [f"TARGET_BUCKET_X_{i:02d}" for i in range(k + 1)]
    out = []
    for name in names:
        expr = None
        for h in SPEC.horizons:
            cond = F.col("horizon") == F.lit(h)
            expr = F.when(cond, per_h[h][name]) if expr is None else expr.when(cond, per_h[h][name])
        out.append(expr.alias(name.replace("_X", "")))
    return t.select("SERIES_SYMBOL", "LABEL_DATE", "horizon", *out)


def _anchor_symbols(bars: DataFrame, benchmark: str, extra: int) -> list[str]:
    """The benchmark plus the ``extra`` non-benchmark symbols with the most rows (ties alphabetical)."""
    top = (bars.where(F.col("SERIES_SYMBOL") != F.lit(benchmark))
           .groupBy("SERIES_SYMBOL").count()
           .orderBy(F.desc("count"), "SERIES_SYMBOL").limit(extra).collect())
    return [benchmark] + [r[0] for r in top]


def anchor_return_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, anchor log returns and squares (benchmark plus the two busiest symbols)."""
    bars = checkpointed(prices.accepted_bars(_bars(spark, tables_dir)))
    return m.anchor_returns(bars, _anchor_symbols(bars, SPEC.benchmark, 2))


def macro_return_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, every accepted macro series' log change and square (N-way outer join on date)."""
    obs = checkpointed(macro.accepted_observations(_macro(spark, tables_dir)))
    series = sorted(r[0] for r in obs.select("SERIES_ID").distinct().collect())
    return m.macro_returns(obs, series)


def market_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship training table (see :func:`parlay.plans.market.market_training_table`)."""
    bars, obs = m.load_stores(spark, tables_dir)
    return m.market_training_table(bars, obs, SPEC)


def compact_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest storage type of each numeric column of the market training table."""
    from parlay.operators.types import narrowest_types

    return narrowest_types(market_training_table(spark, tables_dir))


def discover_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket targets of the market table with their bucket counts."""
    from parlay.ml.prepare import discover_targets as discover

    return discover(market_training_table(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null and distinct counts of every column of the raw feeds."""
    from parlay.operators.profile import profile

    out = None
    for name in ["bar_records", "macro_records", "football_rows", "tennis_records", "game_lines"]:
        p = profile(read_table(spark, tables_dir, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def rejected_price_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols rejected by the store checks, with their first failing rule and bad-bar count."""
    _, rejected = prices.split_accepted_bars(_bars(spark, tables_dir))
    return rejected.select("symbol", "reason", "bad_rows")


def rejected_macro_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro series rejected by the store checks, with the reason."""
    _, rejected = macro.split_accepted_series(_macro(spark, tables_dir))
    return rejected.select("series_id", "reason")


def written_price_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price store job (store by symbol, rejected symbols, failed items) and read the store back."""
    from parlay.plans.stores import build_price_store
    from parlay.sources.tables import run_root

    return build_price_store(spark, tables_dir, run_root(spark, tables_dir, "prices"))


def written_macro_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the macro store job (store by series, rejected series, failed items) and read the store back."""
    from parlay.plans.stores import build_macro_store
    from parlay.sources.tables import run_root

    return build_macro_store(spark, tables_dir, run_root(spark, tables_dir, "macro"))


def written_market_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both stores, build the market table from what they hold, check it and write it."""
    from parlay.plans.stores import build_market_training_table
    from parlay.sources.tables import run_root

    return build_market_training_table(written_price_store(spark, tables_dir), written_macro_store(spark, tables_dir),
                                       run_root(spark, tables_dir, "market", "training_table"))


def resolve_anchor_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store that holds each series ever requested from a provider."""
    asked = read_table(spark, tables_dir, "fetch_envelopes").select("item_id")
    return m.resolve_series_sources(asked, written_price_store(spark, tables_dir).select("SERIES_SYMBOL"),
                                    written_macro_store(spark, tables_dir).select("SERIES_ID"))


def price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose adjusted closes a later fetch revised, rejected symbols included."""
    return m.adjustment_revisions(prices.parse_price_payloads(_bars(spark, tables_dir)))


def update_price_store(spark: SparkSession, tables_dir: str, later_from: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """The price store after two rounds of fetches, the second of them fetched from ``later_from`` on."""
    from parlay.plans.stores import add_fetch_round
    from parlay.sources.tables import run_root

    store = run_root(spark, tables_dir, "price_rounds")
    later = F.col("fetched_at") >= F.to_timestamp(F.lit(later_from))
    add_fetch_round(_bars(spark, tables_dir).where(~later), store, 1)
    return add_fetch_round(_bars(spark, tables_dir).where(later), store, 2)
