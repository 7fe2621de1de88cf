"""Tennis jobs: the feed match table, the odds schedule and the daily refresh.

The daily refresh replaces, as a whole, the stored history of every player
who had a fixture since the run before, and saves the fixtures that are to
come for the next run. Histories and fixtures become current together, last
of all, so a run that stops halfway can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.functions.dates import localize_utc_text, parse_date_prefix
from parlay.functions.tennis import court_surface, set_score_columns, tier_name
from parlay.operators.dedupe import keep_by_order
from parlay.operators.grammar import finalize_grammar
from parlay.sources import tennis as src
from parlay.sources.sinks import read_back
from parlay.sources.versions import current_version, publish_version, write_part


def feed_table(records: DataFrame, as_of: str, days: int) -> DataFrame:
    """Played matches (no futures, deduplicated) and upcoming fixtures, one row per (division, match)."""
    played = src.played(records).where(~src.is_futures(F.col("tournament")))
    results = src.results_flat(src.dedupe_matches(played))
    fixtures = src.fixtures_flat(records, as_of, days)
    key = ["CATEGORY_DIVISION", "LABEL_SOURCE_MATCH_ID"]
    # A fixture that was played since keeps its played row.
    pending = fixtures.join(results.select(*key), key, "left_anti")
    return finalize_grammar(results.unionByName(pending, allowMissingColumns=True))


def match_stats_wide(deduped: DataFrame) -> DataFrame:
    """Per-match rows with tournament, round, player 1's set scores and both players side by side."""
    t = F.col("tournament")
    sets = set_score_columns("result", F.lit(True), prefix="SET_")
    court = court_surface(t["court"]["name"])
    cols = {
        "LABEL_SOURCE_MATCH_ID": F.col("id"),
        "LABEL_DATE": parse_date_prefix("date"),
        "CATEGORY_DIVISION": F.col("division"),
        "CATEGORY_TOURNAMENT": F.upper(F.trim(t["name"])),
        "CATEGORY_SURFACE": court["surface"],
        "LABEL_SOURCE_COURT_ID": F.coalesce(t["court"]["id"].cast("long"), F.lit(-1).cast("long")),
        "LABEL_SOURCE_RANK_ID": F.coalesce(t["rank"]["id"].cast("long"), F.lit(-1).cast("long")),
        "CATEGORY_SERIES": F.upper(tier_name(t)),
        "CATEGORY_ROUND": F.col("round")["name"],
        "LABEL_SOURCE_WINNER_ID": F.col("match_winner"),
        **{f"FEATURE_PLAYER1_SET_{i}": sets[f"SET_W{i}"] for i in range(1, 6)},
        **{f"FEATURE_PLAYER2_SET_{i}": sets[f"SET_L{i}"] for i in range(1, 6)},
        "FEATURE_PLAYER1_SETS_WON": sets["SET_WSETS"],
        "FEATURE_PLAYER2_SETS_WON": sets["SET_LSETS"],
        "CATEGORY_RESULT_STATUS": sets["SET_STATUS"],
    }
    for n, side in (("1", "player1"), ("2", "player2")):
        p = F.col(side)
        cols[f"LABEL_SOURCE_PLAYER{n}_ID"] = F.col(f"{side}Id")
        cols[f"SERIES_PLAYER{n}"] = F.upper(F.trim(p["name"]))
        cols[f"CATEGORY_PLAYER{n}_COUNTRY"] = F.upper(F.trim(p["countryAcr"]))
        cols[f"FEATURE_PLAYER{n}_SEED"] = F.col(f"seed{n}").try_cast("double")
        cols[f"FEATURE_PLAYER{n}_H2H_WINS"] = F.col("h2h")[f"player{n}AllWins"].cast("double")
    return finalize_grammar(deduped.select(*[v.alias(k) for k, v in cols.items()]))


def bettable(events: DataFrame) -> DataFrame:
    """Events where some bookmaker offers a head-to-head market."""
    has_h2h = F.exists(F.coalesce(F.col("bookmakers"), F.array()),
                       lambda b: F.exists(F.coalesce(b["markets"], F.array()), lambda m: m["key"] == "h2h"))
    return events.where(has_h2h)


def event_division(key, title) -> "F.Column":
    k, t = F.lower(F.coalesce(F.col(key), F.lit(""))), F.lower(F.coalesce(F.col(title), F.lit("")))
    return (F.when(k.contains("wta") | t.contains("wta"), F.lit("WTA"))
            .when(k.contains("atp") | t.contains("atp"), F.lit("ATP")).otherwise(F.lit("UNKNOWN")))


def bookmaker_titles(bookmakers) -> "F.Column":
    """Titles (the key when the title is blank) joined by ', ' in the given order."""
    names = F.transform(F.coalesce(F.col(bookmakers), F.array()),
                        lambda b: F.coalesce(F.nullif(F.trim(b["title"]), F.lit("")), F.trim(b["key"])))
    return F.array_join(F.filter(names, lambda n: F.length(n) > 0), ", ")


def schedule_table(events: DataFrame, zone: str, start: str, days: int) -> DataFrame:
    """Newest fetch of each event, bettable and starting (local date) on one of ``days`` days from ``start``."""
    newest = keep_by_order(events, ["id"], ["fetched_at", "commence_time", "home_team", "away_team"])
    local = localize_utc_text("commence_time", zone)
    lo = F.lit(start).cast("date")
    rows = bettable(newest).select(
        F.col("id").alias("LABEL_SOURCE_EVENT_ID"),
        local["local_date"].alias("LABEL_DATE"),
        local["local_iso"].alias("LABEL_COMMENCE_LOCAL"),
        event_division("sport_key", "sport_title").alias("CATEGORY_DIVISION"),
        bookmaker_titles("bookmakers").alias("CATEGORY_BOOKMAKERS"),
        F.trim("home_team").alias("SERIES_HOME"),
        F.trim("away_team").alias("SERIES_AWAY"),
    ).where((F.col("LABEL_DATE") >= lo) & (F.col("LABEL_DATE") < F.date_add(lo, days)))
    return rows.orderBy("LABEL_DATE", "CATEGORY_DIVISION", "SERIES_HOME", "SERIES_AWAY")


def run_schedule(spark: SparkSession, events: DataFrame, out_root: str, zone: str, start: str,
                 days: int) -> DataFrame:
    """Archive the raw events with their fetch time, write the schedule as header CSV, return it.

    An empty schedule is an error: downstream jobs append it to the archive.
    """
    from parlay.operators.checks import CheckFailed
    from parlay.sources.sinks import write_csv, write_json_archive

    write_json_archive(events, f"{out_root}/odds_archive/{start}")
    schedule = schedule_table(events, zone, start, days)
    if schedule.limit(1).count() == 0:
        raise CheckFailed(f"empty tennis schedule for {start} + {days} days")
    write_csv(schedule.coalesce(1), f"{out_root}/schedule/{start}")
    return schedule


def top_ranked(ranks: DataFrame, n: int) -> DataFrame:
    """The ``n`` best-placed players per division at its latest snapshot (ties to the smaller id).

    ``row_number() <= n`` over a division is planned as a group limit: each
    task keeps its own top ``n`` before the exchange, so a division never
    ships more than ``n`` rows per task.
    """
    from pyspark.sql import Window

    latest = ranks.groupBy("division").agg(F.max("snapshot_date").alias("snapshot_date"))
    at_latest = ranks.join(latest, ["division", "snapshot_date"], "left_semi")
    w = Window.partitionBy("division").orderBy("position", "player_id")
    return (at_latest.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
            .select("division", "player_id", "position"))


def refresh_worklist(records: DataFrame, ranked: DataFrame, last_success: str, as_of: str) -> DataFrame:
    """Ranked players with a fixture dated in [last_success, as_of - 1], or with no cached history."""
    d = parse_date_prefix("date")
    lo = F.lit(last_success).cast("date")
    hi = F.date_sub(F.lit(as_of).cast("date"), 1)
    due_players = (records.where(F.col("complete").isNull() & d.between(lo, hi))
                   .select(F.explode(F.array("player1Id", "player2Id")).alias("player_id")).distinct())
    cached = records.select(F.col("fetched_for").alias("player_id")).distinct()
    due = ranked.join(due_players, "player_id", "left_semi").select(
        "division", "player_id", F.lit("due_fixture").alias("reason"))
    uncached = ranked.join(cached, "player_id", "left_anti").select(
        "division", "player_id", F.lit("no_history").alias("reason"))
    return due.unionByName(uncached).groupBy("division", "player_id").agg(F.min("reason").alias("reason"))


def _utc_micros(day: str) -> int:
    d = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp()) * 1_000_000


def split_cache(records: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(cached records fetched before ``as_of`` UTC, fresh records fetched on or after it)."""
    t = F.unix_micros("fetched_at")
    cut = F.lit(_utc_micros(as_of))
    return records.where(t < cut), records.where(t >= cut)


def upsert_histories(cached: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each refreshed player's cached history as a whole.

    Players with fresh records get exactly those; everyone else keeps the
    cached records. A refresh that returned nothing for a player leaves the
    stale history in place. Returns (merged records, hit/miss counts).
    """
    refreshed = fresh.select("fetched_for").distinct()
    kept = cached.join(refreshed, "fetched_for", "left_anti")
    merged = kept.unionByName(fresh)
    players = (cached.select("fetched_for", F.lit(True).alias("__cached")).distinct()
               .join(refreshed.withColumn("__fresh", F.lit(True)), "fetched_for", "full"))
    stats = players.agg(
        F.count_if(F.col("__cached") & F.col("__fresh").isNull()).alias("cache_hits"),
        F.count_if(F.col("__fresh").isNotNull()).alias("cache_misses"))
    return merged, stats


def pending_state(fixtures: DataFrame, run_date: str) -> DataFrame:
    """One row per pending (division, fixture) with its date and players."""
    return fixtures.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.col("CATEGORY_DIVISION").alias("division"),
        F.col("LABEL_SOURCE_MATCH_ID").alias("fixture_id"),
        F.col("LABEL_DATE").alias("fixture_date"),
        F.col("LABEL_SOURCE_PLAYER1_ID").alias("player1_id"),
        F.col("LABEL_SOURCE_PLAYER2_ID").alias("player2_id"),
    )


def fixtures_from(records: DataFrame, day: str, days: int) -> DataFrame:
    """Distinct (division, fixture_date, player_id) of unplayed matches on ``days`` days from ``day``."""
    return src.upcoming(records, day, days).select(
        src.division().alias("division"), parse_date_prefix("date").alias("fixture_date"),
        F.explode(F.array("player1Id", "player2Id")).alias("player_id")).distinct()


def refresh_day(spark: SparkSession, records: DataFrame, ranked: DataFrame, root: str, day: str, days: int) -> DataFrame:
    """One day's refresh of the ranked players' histories; returns whom it refreshed, and why.

    Players are due whose fixtures, as the run before saved them, were dated from that run's day to
    yesterday. Without a readable state everyone is. The histories stored for refreshed players are
    replaced by what was fetched for them up to this day. State and histories become current together,
    after all else is written, so a run that stops halfway can be repeated.
    """
    saved = current_version(spark, root)
    try:
        fixtures, stored = (spark.read.parquet(saved[name]) for name in ("fixtures", "histories"))
        last_day = fixtures.agg(F.max("run_date")).first()[0]
    except (KeyError, PySparkException):
        last_day = None
    if last_day is None:
        refreshed = ranked.select("division", "player_id", F.lit("full").alias("reason"))
    else:
        due = fixtures.where((F.col("fixture_date") >= F.lit(last_day)) & (F.col("fixture_date") < F.lit(day).cast("date")))
        refreshed = ranked.join(due, ["division", "player_id"], "left_semi").select(
            "division", "player_id", F.lit("fixture").alias("reason"))
    today = F.lit(day).cast("date").alias("run_date")
    refreshed = read_back(spark, write_part(refreshed.select(today, "*"), root, "refreshed"))

    of_player = ["division", "fetched_for"]
    whom = refreshed.select("division", F.col("player_id").alias("fetched_for"))
    histories = (src.with_division(records).where(F.to_date("fetched_at") <= F.lit(day).cast("date"))
                 .join(whom, of_player, "left_semi"))
    if last_day is not None:
        histories = stored.join(whom, of_player, "left_anti").unionByName(histories)
    counts = ranked.join(refreshed, ["division", "player_id"], "left").agg(
        F.count_if(F.col("reason").isNull()).alias("cache_hits"), F.count("reason").alias("cache_misses"))
    write_part(counts.select(today, "*"), root, "cache_counts")
    # A row without a fixture keeps the run's day when there are no fixtures.
    state = fixtures_from(records, day, days).select(today, "*").unionByName(
        spark.range(1).select(today), allowMissingColumns=True)
    publish_version(spark, root, {"histories": write_part(histories, root, "histories"),
                                  "fixtures": write_part(state, root, "fixtures")})
    return refreshed


def player_training_table(feed: DataFrame) -> DataFrame:
    """Two rows per match, one for each player, with what was known of the player before the match's day.

    Form, number of matches, rest and head-to-head count decided matches of earlier dates. Players are told
    apart by division and name. Matches without a date or with an unknown player are left out.
    """
    from pyspark.sql import Window

    from parlay.operators.form import add_prior_ewm

    decided = F.col("CATEGORY_STATUS") != "INCOMPLETE"

    def side(player: str, contra: str, won: float) -> F.Column:
        return F.struct(F.col(player).alias("SERIES_PLAYER"), F.col(contra).alias("SERIES_CONTRA"),
                        F.when(decided, F.lit(won)).alias("TARGET_WIN"))

    winner, loser = F.col("SERIES_WINNER"), F.col("SERIES_LOSER")
    rows = feed.where(F.col("LABEL_DATE").isNotNull() & (winner != "UNKNOWN") & (loser != "UNKNOWN") & (winner != loser)).select(
        "LABEL_SOURCE_MATCH_ID", "LABEL_DATE", "CATEGORY_DIVISION",
        F.inline(F.array(side("SERIES_WINNER", "SERIES_LOSER", 1.0), side("SERIES_LOSER", "SERIES_WINNER", 0.0))))
    player, day = ["CATEGORY_DIVISION", "SERIES_PLAYER"], F.unix_date("LABEL_DATE")
    formed = add_prior_ewm(rows.withColumn("FEATURE_WIN", F.col("TARGET_WIN")), player,
                           ["LABEL_DATE", "LABEL_SOURCE_MATCH_ID"], ["FEATURE_WIN"])
    same_day = Window.partitionBy(*player, "LABEL_DATE").orderBy("LABEL_SOURCE_MATCH_ID")
    before = Window.partitionBy(*player).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    met = Window.partitionBy(*player, "SERIES_CONTRA").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("TARGET_WIN").isNotNull(), F.col("LABEL_DATE"))).over(before)
    return formed.select(
        "LABEL_SOURCE_MATCH_ID", "LABEL_DATE", *[F.first(c).over(same_day).alias(c) for c in ("FEATURE_WIN_EWM_S", "FEATURE_WIN_EWM_L")],
        F.count("TARGET_WIN").over(before).alias("FEATURE_MATCH_COUNT"),
        F.datediff("LABEL_DATE", last).alias("FEATURE_DAYS_SINCE_LAST_MATCH"),
        F.count_if(F.col("TARGET_WIN") == 1).over(met).alias("FEATURE_H2H_WINS"),
        F.count_if(F.col("TARGET_WIN") == 0).over(met).alias("FEATURE_H2H_LOSSES"),
        "TARGET_WIN", "CATEGORY_DIVISION", "SERIES_PLAYER", "SERIES_CONTRA")


def build_feed(spark: SparkSession, records: DataFrame, out_root: str, as_of: str, days: int) -> DataFrame:
    """Write the feed table, then new tournament rows, then (last) the pending-fixture state.

    Returns the feed table as written. The state is written only after the
    table is saved, so a failed run leaves the previous state in force.
    """
    from parlay.sources.sinks import read_back, write_table

    write_table(feed_table(records, as_of, days), f"{out_root}/feed/{as_of}")
    feed = read_back(spark, f"{out_root}/feed/{as_of}")
    fixtures = src.fixtures_flat(records, as_of, days)
    known = src.tournament_dimension(src.played(records))
    wanted = fixtures.select(
        F.col("CATEGORY_DIVISION").alias("division"), F.col("LABEL_SOURCE_TOURNAMENT_ID").alias("tournament_id"))
    new = (src.tournament_dimension(records).join(wanted.distinct(), ["division", "tournament_id"], "left_semi")
           .join(known.select("division", "tournament_id"), ["division", "tournament_id"], "left_anti"))
    write_table(new, f"{out_root}/new_tournaments/{as_of}")
    write_table(pending_state(fixtures, as_of), f"{out_root}/state/{as_of}")
    return feed
