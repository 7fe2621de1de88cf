"""College basketball queries over result lines, the schedule and the team reference.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.functions.text import clean_entity_name
from parlay.plans import college as plan
from parlay.sources import college as src
from parlay.sources.tables import read_table, run_root


def _lines(spark, d):
    return read_table(spark, d, "game_lines")


def _seasons(spark, d):
    return read_table(spark, d, "team_seasons")


def _aliases(spark, d):
    return read_table(spark, d, "team_aliases")


def _schedule(spark, d):
    return read_table(spark, d, "game_schedule")


def fixed_width_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed games from the fixed-width result files, tagged with their season."""
    return src.fixed_width_games(_lines(spark, tables_dir))


def game_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neutral flag and overtime periods of every distinct result status."""
    statuses = src.parse_result_lines(_lines(spark, tables_dir)).select("status").distinct()
    flags = src.status_flags("status")
    return statuses.select("status", *[v.alias(k) for k, v in flags.items()])


def schedule_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Away team, home team and neutral flag of every schedule row."""
    return src.schedule_matchups(_schedule(spark, tables_dir), src.conference_names(_seasons(spark, tables_dir)))


def clean_entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join keys of every team and coach name in results and the reference."""
    games = src.fixed_width_games(_lines(spark, tables_dir))
    ref = _seasons(spark, tables_dir)
    names = (games.select(F.explode(F.array("AWAY", "HOME")).alias("raw_name"))
             .unionByName(ref.select(F.explode(F.array("TEAMNAME", "Coach")).alias("raw_name"))))
    distinct = names.where(F.col("raw_name").isNotNull()).distinct()
    return distinct.select("raw_name", clean_entity_name("raw_name").alias("clean_name"))


def team_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team-by-season reference with cleaned coach and dense conference and coach codes."""
    return src.team_reference(_seasons(spark, tables_dir))


def latest_name_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's cleaned name from its latest named season."""
    return src.latest_names(_seasons(spark, tables_dir))


def resolve_entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical name and team id of every raw team name in results and the schedule."""
    games = src.fixed_width_games(_lines(spark, tables_dir))
    sched = schedule_matchups(spark, tables_dir)
    raw = plan.game_names(games).unionByName(sched.select(F.explode(F.array("AWAY", "HOME")).alias("raw_name")))
    return plan.resolve_names(raw, _seasons(spark, tables_dir), _aliases(spark, tables_dir))


def college_games_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed game with both sides' canonical names, ids, conferences and coaches."""
    games = src.fixed_width_games(_lines(spark, tables_dir))
    resolved = resolve_entity_names(spark, tables_dir)
    enriched = plan.enrich_both_sides(games, resolved, src.team_reference(_seasons(spark, tables_dir)))
    first = ["file_name", "line_no", "SERIES_HOME", "SERIES_AWAY", "SERIES_HOME_ID", "SERIES_AWAY_ID",
             "CATEGORY_HOME_CONFERENCE", "CATEGORY_AWAY_CONFERENCE"]
    rest = [c for c in enriched.columns if c.startswith("CATEGORY_") and c not in first and c != "CATEGORY_SEASON"]
    return enriched.select(*first, "CATEGORY_SEASON", "LABEL_DATE", *rest)


def check_bijection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names and ids that are not one-to-one in the reference."""
    return plan.bijection_violations(_seasons(spark, tables_dir))


def check_join_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys that occur more than once before a many-to-one join."""
    return plan.lookup_key_repeats(_seasons(spark, tables_dir), _aliases(spark, tables_dir))


def check_match_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the parsed games."""
    return plan.match_rule_violations(src.fixed_width_games(_lines(spark, tables_dir)))


def null_counts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every parsed-game column per date, for dates with any null."""
    return plan.null_counts_by_date(src.fixed_width_games(_lines(spark, tables_dir)))


def college_game_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity-resolved played and scheduled games in grammar names."""
    return plan.college_game_table(_lines(spark, tables_dir), _schedule(spark, tables_dir),
                                   _seasons(spark, tables_dir), _aliases(spark, tables_dir))


def build_college_game_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the joins' lookups, write the game table and its null report, return the table as written."""
    from parlay.operators.checks import require_empty
    from parlay.sources.sinks import read_back, write_table

    require_empty(check_join_cardinality(spark, tables_dir), "lookup keys repeat")
    out = out_dir or run_root(spark, tables_dir, "college")
    write_table(college_game_table(spark, tables_dir), f"{out}/games")
    games = read_back(spark, f"{out}/games")
    write_table(plan.null_counts_by_date(games), f"{out}/null_counts_by_date")
    return games


def college_team_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the team-perspective table of played and scheduled college games; return it as written."""
    from parlay.sources.sinks import read_back, write_table

    scheduled = src.scheduled_games(_schedule(spark, tables_dir), src.conference_names(_seasons(spark, tables_dir)))
    games = src.fixed_width_games(_lines(spark, tables_dir)).unionByName(scheduled)
    rows = plan.team_games(games, resolve_entity_names(spark, tables_dir))
    out = run_root(spark, tables_dir, "college", "team_training_table")
    write_table(plan.team_training_table(rows), out)
    return read_back(spark, out)


def college_team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every college team's rating in each season, corrected for opponents and home advantage."""
    from parlay.plans.college_ratings import team_ratings

    return team_ratings(src.fixed_width_games(_lines(spark, tables_dir)), resolve_entity_names(spark, tables_dir))
