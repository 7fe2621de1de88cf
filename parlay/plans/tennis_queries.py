"""Tennis queries over fetched player histories, fixtures, rankings and odds events.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Dates
that a daily run would take from the clock are parameters (``as_of``
2026-06-01, the run date of the landed tables), so results never depend on
when a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.functions.dates import localize_utc_text
from parlay.functions.numbers import parse_amount, parse_decimal, parse_integer_text
from parlay.functions.tennis import best_of_sets, court_surface, round_label, set_score_columns, tier_name
from parlay.functions.text import player_name_key
from parlay.plans import tennis_archive
from parlay.sources import tennis as src
from parlay.sources.tables import read_table

AS_OF = "2026-06-01"
UPCOMING_DAYS = 5
TOP_N = 500
LAST_SUCCESS = "2026-05-01"


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, "tennis_records")


def _rankings(spark, tables_dir):
    return read_table(spark, tables_dir, "ranking_entries")


def set_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set scores, set totals and status of every distinct (result, player 1 won) of played records."""
    recs = src.played(_records(spark, tables_dir))
    pairs = recs.select("result", src.p1_won().alias("p1_won")).distinct()
    return pairs.select("result", "p1_won", *[c.alias(k) for k, c in set_score_columns("result", "p1_won").items()])


def player_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SURNAME I join keys of every player name in histories and rankings."""
    recs = _records(spark, tables_dir)
    ranks = _rankings(spark, tables_dir)
    names = (recs.select(F.explode(F.array(F.col("player1")["name"], F.col("player2")["name"])).alias("raw_name"))
             .unionByName(ranks.select(F.explode(F.array("name", F.col("player")["name"])).alias("raw_name"))))
    distinct = names.where(F.length(F.trim("raw_name")) > 0).distinct()
    return distinct.select("raw_name", player_name_key("raw_name").alias("name_key"))


def court_surfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface and indoor flag of every distinct court name."""
    courts = _records(spark, tables_dir).select(F.col("tournament")["court"]["name"].alias("court_name")).distinct()
    c = court_surface("court_name")
    return courts.select("court_name", c["surface"].alias("surface"), c["is_indoor"].alias("is_indoor"))


def match_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-of sets for each distinct (supplied value, tier, division)."""
    recs = _records(spark, tables_dir).select(
        "best_of", tier_name(F.col("tournament")).alias("tier"), src.division().alias("division")).distinct()
    return recs.withColumn("best_of_sets", best_of_sets("best_of", "tier", "division"))


def round_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round label for each distinct (round name, round id)."""
    recs = _records(spark, tables_dir).select(F.col("round")["name"].alias("round_name"),
                                              F.col("roundId").alias("round_id")).distinct()
    return recs.withColumn("label", round_label("round_name", "round_id"))


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric seed and amount of every distinct seed or prize text."""
    recs = _records(spark, tables_dir)
    texts = recs.select(F.explode(F.array("seed1", "seed2", F.col("tournament")["prize"])).alias("text"))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_integer_text("text").alias("seed"), parse_amount("text").alias("amount"))


def localize_event_times(spark: SparkSession, tables_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Local date and ISO local time with offset of every distinct odds start time."""
    times = read_table(spark, tables_dir, "odds_events").select("commence_time").distinct()
    local = localize_utc_text("commence_time", zone)
    return times.select("commence_time", local["local_date"].alias("local_date"),
                        local["local_iso"].alias("local_iso"))


def dedupe_tennis_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per match seen in several player histories (earliest fetch kept)."""
    kept = src.dedupe_matches(_records(spark, tables_dir))
    first = ["division", "id", "fetched_for", "result"]
    return kept.select(*first, *[c for c in kept.columns if c not in first])


def filter_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played, deduplicated matches outside futures-level events."""
    kept = src.played(src.dedupe_matches(_records(spark, tables_dir)))
    return kept.where(~src.is_futures(F.col("tournament"))).select("division", "id")


RESULT_COLUMNS = [
    "LABEL_SOURCE_MATCH_ID", "LABEL_DATE", "CATEGORY_DIVISION", "SERIES_WINNER", "SERIES_LOSER", "FEATURE_W1",
    "FEATURE_L1", "FEATURE_WSETS", "FEATURE_LSETS", "FEATURE_BEST_OF", "CATEGORY_STATUS", "CATEGORY_SURFACE",
    "IS_INDOOR", "CATEGORY_ROUND", "CATEGORY_LOCATION",
]
FEED_COLUMNS = [
    "LABEL_SOURCE_MATCH_ID", "LABEL_DATE", "CATEGORY_DIVISION", "CATEGORY_STATUS", "SERIES_WINNER", "SERIES_LOSER",
    "FEATURE_WSETS", "FEATURE_LSETS", "FEATURE_PRIZE",
]


def _leading(df: DataFrame, first: list[str]) -> DataFrame:
    """The given columns first, then the rest in their existing order."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def tennis_results_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played records as winner/loser rows with sets, surface, format and round."""
    return _leading(src.results_flat(src.dedupe_matches(src.played(_records(spark, tables_dir)))), RESULT_COLUMNS)


def tennis_fixtures_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming fixtures in [as_of, as_of + 4 days] with player 1 in the winner slot."""
    return src.fixtures_flat(_records(spark, tables_dir), AS_OF, UPCOMING_DAYS)


def tournament_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tournament table per division from the newest record of each tournament."""
    return src.tournament_dimension(_records(spark, tables_dir))


def missing_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(division, tournament) pairs of upcoming fixtures absent from the played-records dimension."""
    recs = _records(spark, tables_dir)
    dim = src.tournament_dimension(src.played(recs)).select("division", "tournament_id")
    wanted = src.fixtures_flat(recs, AS_OF, UPCOMING_DAYS).select(
        F.col("CATEGORY_DIVISION").alias("division"),
        F.col("LABEL_SOURCE_TOURNAMENT_ID").alias("tournament_id")).distinct()
    return wanted.join(dim, ["division", "tournament_id"], "left_anti")


def player_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One player row per (snapshot, division, player) from nested or flat entries."""
    return src.player_rankings(_rankings(spark, tables_dir))


def top_ranked_players(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` best-placed distinct players per division at its latest snapshot."""
    from parlay.plans.tennis import top_ranked

    return top_ranked(src.player_rankings(_rankings(spark, tables_dir)), n)


def latest_player_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's position at their latest ranking snapshot."""
    ranks = src.player_rankings(_rankings(spark, tables_dir))
    last = ranks.groupBy("division", "player_id").agg(
        F.max_by(F.struct("snapshot_date", "position"), "snapshot_date").alias("s"))
    return last.select("division", "player_id", "s.snapshot_date", "s.position")


def impute_best_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-of sets per played match, filled from the tournament when no number is supplied.

    A completed match that was won in two sets was best of three, whatever was supplied.
    The tournament's most sets won is a grouped max (combined on the map side,
    so a very large tournament never lands in one task) joined back on the
    (tournament, division) key.
    """
    recs = src.dedupe_matches(src.played(_records(spark, tables_dir)))
    flat = src.results_flat(recs).join(
        recs.select(F.col("division").alias("CATEGORY_DIVISION"), F.col("id").alias("LABEL_SOURCE_MATCH_ID"),
                    "best_of"), ["CATEGORY_DIVISION", "LABEL_SOURCE_MATCH_ID"])
    key = ["LABEL_SOURCE_TOURNAMENT_ID", "CATEGORY_DIVISION"]
    most = flat.groupBy(*key).agg(F.greatest(F.max("FEATURE_WSETS"), F.max("FEATURE_LSETS")).alias("__most"))
    most = most.select(*[F.col(k).alias(f"__{k}") for k in key], "__most")
    # Null-safe: rows without a tournament id form one group of their own.
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key]
    joined = flat.join(most, cond[0] & cond[1], "left")
    supplied = parse_decimal("best_of").try_cast("int")
    short_win = ((F.greatest("FEATURE_WSETS", "FEATURE_LSETS") <= 2) & F.col("FEATURE_WSETS").isNotNull()
                 & F.col("FEATURE_LSETS").isNotNull() & (F.col("CATEGORY_STATUS") == "COMPLETED"))
    return joined.select("CATEGORY_DIVISION", "LABEL_SOURCE_MATCH_ID",
                         F.when(short_win, F.lit(3)).otherwise(F.coalesce(supplied, F.col("__most").try_cast("int")))
                         .alias("best_of_sets"))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players per division from a mergeable sketch (1% target error)."""
    recs = _records(spark, tables_dir)
    ids = recs.select(src.division().alias("division"), F.explode(F.array("player1Id", "player2Id")).alias("p"))
    return ids.groupBy("division").agg(F.approx_count_distinct("p", 0.01).cast("long").alias("players"))


def tennis_feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played (non-futures, deduplicated) and upcoming matches in one grammar table."""
    from parlay.plans.tennis import feed_table

    return _leading(feed_table(_records(spark, tables_dir), AS_OF, UPCOMING_DAYS), FEED_COLUMNS)


def match_stats_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide per-match rows: tournament, round, sets and both players' details side by side."""
    from parlay.plans.tennis import match_stats_wide as wide

    return wide(src.dedupe_matches(src.played(_records(spark, tables_dir))))


def suggest_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known ranked players whose name contains the first token of an unknown odds-feed name."""
    from parlay.operators.names import containment_candidates

    known = src.player_rankings(_rankings(spark, tables_dir)).select(F.upper("name").alias("known_name"))
    known = known.where(F.col("known_name").isNotNull()).distinct()
    odds = read_table(spark, tables_dir, "odds_events")
    names = odds.select(F.explode(F.array(F.upper(F.trim("home_team")), F.upper(F.trim("away_team")))).alias("n"))
    unknown = (names.where(F.length("n") > 0).distinct()
               .join(known, F.col("n") == F.col("known_name"), "left_anti")
               .select(F.col("n").alias("unknown_name")))
    return containment_candidates(unknown, "unknown_name", known, "known_name")


def apply_name_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming fixtures with unknown player names renamed or removed by a decisions table.

    Unknown names are fixture names never seen in played matches; the
    decisions come from :func:`parlay.operators.names.decide_from_candidates`
    (rename when exactly one known name contains the first token).
    """
    from parlay.operators.names import apply_decisions, containment_candidates, decide_from_candidates

    recs = _records(spark, tables_dir)
    fixtures = src.fixtures_flat(recs, AS_OF, UPCOMING_DAYS)
    history = src.results_flat(src.dedupe_matches(src.played(recs)))
    known = (history.select(F.explode(F.array("SERIES_WINNER", "SERIES_LOSER")).alias("known_name"))
             .distinct())
    unknown = (fixtures.select(F.explode(F.array("SERIES_WINNER", "SERIES_LOSER")).alias("unknown_name"))
               .distinct().join(known, F.col("unknown_name") == F.col("known_name"), "left_anti"))
    decisions = decide_from_candidates(unknown, containment_candidates(unknown, "unknown_name", known, "known_name"))
    return apply_decisions(fixtures, decisions, ["SERIES_WINNER", "SERIES_LOSER"])


def tennis_schedule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bettable tennis events in the local-date window, sorted by date, division and teams."""
    from parlay.plans.tennis import schedule_table

    return schedule_table(read_table(spark, tables_dir, "odds_events"), "America/New_York",
                          "2026-05-27", 14)


def refresh_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked players whose histories a daily refresh must refetch, with the reason."""
    from parlay.plans.tennis import refresh_worklist as worklist

    top = top_ranked_players(spark, tables_dir)
    return worklist(_records(spark, tables_dir), top, LAST_SUCCESS, AS_OF)


def upsert_player_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached histories with each refreshed player's history replaced as a whole.

    The counts of cache hits and misses are written below the run's folder.
    """
    from parlay.plans.tennis import split_cache, upsert_histories
    from parlay.sources.sinks import write_table
    from parlay.sources.tables import run_root

    cached, fresh = split_cache(_records(spark, tables_dir), AS_OF)
    merged, counts = upsert_histories(cached, fresh)
    write_table(counts, run_root(spark, tables_dir, "tennis_histories", "cache_counts"))
    first = ["fetched_for", "id", "fetched_at"]
    return merged.select(*first, *[c for c in merged.columns if c not in first])


def pending_fixture_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-state rows for the pending fixtures of a refresh run on ``as_of``."""
    from parlay.plans.tennis import pending_state

    return pending_state(tennis_fixtures_flat(spark, tables_dir), AS_OF)


def refresh_tennis_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh, going on from the last state over these tables; returns the stored histories.

    The feed table and new tournaments are built from them.
    """
    from parlay.plans.tennis import build_feed, refresh_day
    from parlay.sources.sinks import read_back
    from parlay.sources.tables import run_root
    from parlay.sources.versions import current_version

    root = run_root(spark, tables_dir, "tennis_refresh")
    refresh_day(spark, _records(spark, tables_dir), top_ranked_players(spark, tables_dir), root, AS_OF, UPCOMING_DAYS)
    histories = read_back(spark, current_version(spark, root)["histories"])
    build_feed(spark, histories, root, AS_OF, UPCOMING_DAYS)
    return histories


def tennis_refresh_runs(spark: SparkSession, tables_dir: str,
                        days: tuple[str, ...] = ("2026-06-01", "2026-06-02", "2026-06-05")) -> DataFrame:
    """Whom the refresh takes on each of several days, starting without a state."""
    from functools import reduce

    from parlay.plans.tennis import refresh_day
    from parlay.session import checkpointed, fresh_work_path

    root, ranked = fresh_work_path(spark, "tennis_refresh_runs"), checkpointed(top_ranked_players(spark, tables_dir))
    runs = [refresh_day(spark, _records(spark, tables_dir), ranked, root, day, UPCOMING_DAYS) for day in days]
    return reduce(DataFrame.unionByName, runs)


def _season_sheets(spark, tables_dir):
    return tennis_archive.season_sheets(read_table(spark, tables_dir, "tennis_sheet_rows"),
                                        read_table(spark, tables_dir, "tennis_aliases"))


def repair_missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season sheet matches whose date was missing or unreadable, with the date that their event gives them."""
    repaired = tennis_archive.repair_dates(_season_sheets(spark, tables_dir))
    return repaired.where((F.col("IS_DATE_REPAIRED") == 1) | F.col("LABEL_DATE").isNull()).select(
        "LABEL_SEASON", "CATEGORY_DIVISION", *tennis_archive.EVENT, "CATEGORY_ROUND", "SERIES_WINNER", "SERIES_LOSER",
        "LABEL_DATE", "IS_DATE_REPAIRED")


def tennis_archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season sheets of all years and the odds schedule as one archive match table."""
    sheets, aliases, events = (read_table(spark, tables_dir, name)
                               for name in ("tennis_sheet_rows", "tennis_aliases", "odds_events"))
    return tennis_archive.archive_table(sheets, aliases, events, "America/New_York", "2026-05-27", 14)


def link_tennis_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's player id for each player of the season sheets, from the names in histories and rankings."""
    sides = F.array(*[F.struct(F.col(f"{side}Id").alias("player_id"), F.col(side)["name"].alias("name"))
                      for side in ("player1", "player2")])
    names = _records(spark, tables_dir).select("division", F.inline(sides)).unionByName(
        src.player_rankings(_rankings(spark, tables_dir)).select("division", "player_id", "name"))
    return tennis_archive.link_players(read_table(spark, tables_dir, "tennis_sheet_rows"), names)


def written_tennis_feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed table, new tournaments and the run state (last); return the table as written."""
    from parlay.plans.tennis import build_feed
    from parlay.sources.tables import run_root

    feed = build_feed(spark, _records(spark, tables_dir), run_root(spark, tables_dir, "tennis_feed"), AS_OF,
                      UPCOMING_DAYS)
    return _leading(feed, FEED_COLUMNS)


def written_pending_fixture_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run state as written after the feed table is saved."""
    from parlay.sources.sinks import read_back
    from parlay.sources.tables import run_root

    written_tennis_feed_table(spark, tables_dir)
    return read_back(spark, f"{run_root(spark, tables_dir, 'tennis_feed')}/state/{AS_OF}")


def written_tennis_schedule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw events, write the schedule as header CSV (failing when empty), return it."""
    from parlay.plans.tennis import run_schedule
    from parlay.sources.tables import run_root

    return run_schedule(spark, read_table(spark, tables_dir, "odds_events"), run_root(spark, tables_dir, "odds"),
                        "America/New_York", "2026-05-27", 14)


def tennis_player_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player-perspective table of played and upcoming matches; return it as written."""
    from parlay.plans.tennis import player_training_table
    from parlay.sources.sinks import read_back, write_table
    from parlay.sources.tables import run_root

    out = run_root(spark, tables_dir, "tennis_player_training_table")
    write_table(player_training_table(tennis_feed_table(spark, tables_dir)), out)
    return read_back(spark, out)
