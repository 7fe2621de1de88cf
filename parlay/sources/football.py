"""Fetched football league-season pages -> typed match rows and the match table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.functions.dates import date_of_epoch_seconds
from parlay.functions.ids import ID_TYPE, with_series_ids
from parlay.functions.text import collapse_upper
from parlay.operators.dedupe import keep_by_order

# Page columns carry the fetch (season, league, page, time); the rest
# describe the match and are all null on empty placeholder rows.
PAGE_FIELDS = ["season_id", "league_name", "page", "fetched_at"]
STATISTICS = ["homeGoalCount", "awayGoalCount", "ht_goals_team_a", "ht_goals_team_b", "team_a_shots", "team_b_shots"]


def match_fields(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in PAGE_FIELDS]


def non_empty_rows(rows: DataFrame) -> DataFrame:
    """Rows with at least one non-null match field."""
    cond = None
    for c in match_fields(rows):
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return rows.where(cond)


def page_rows(rows: DataFrame) -> DataFrame:
    """Every non-empty fetched row, typed and tagged; repeats stay repeated."""
    return non_empty_rows(rows).select(
        "season_id", "league_name", "id",
        date_of_epoch_seconds("date_unix").alias("match_date"),
        F.lower(F.trim("status")).alias("status"),
        "home_name", "away_name", "homeID", "awayID", "homeGoalCount", "awayGoalCount", "fetched_at",
    )


def latest_match_rows(rows: DataFrame) -> DataFrame:
    """One row per match id: the latest fetch, ties to the higher page.

    Results of scheduled matches arrive later as a second row with the same
    id, so the newest fetch carries the current state. Rows equal on fetch
    time and page are ordered by their values (present beats missing), so the
    pick never depends on row order.
    """
    present = non_empty_rows(rows).where(F.col("id").isNotNull())
    order = ["fetched_at", "page", "status", "homeGoalCount", "awayGoalCount"]
    return keep_by_order(present, ["id"], order + [c for c in match_fields(rows) if c not in order + ["id"]])


def match_table(rows: DataFrame) -> DataFrame:
    """The grammar match table: one row per match with stable team ids.

    Statistics are doubles; team names are trimmed, collapsed and uppercased.
    """
    from parlay.operators.grammar import finalize_grammar

    typed = latest_match_rows(rows).select(
        F.col("id").alias("LABEL_ID"), F.col("date_unix").alias("LABEL_DATE_UNIX"),
        F.col("homeID").alias("LABEL_SOURCE_HOME_ID"), F.col("awayID").alias("LABEL_SOURCE_AWAY_ID"),
        *(F.col(name).cast("double").alias(f"FEATURE_{name.upper()}") for name in STATISTICS),
        F.col("status").alias("CATEGORY_STATUS"), F.col("season").alias("CATEGORY_SEASON"),
        F.col("league_name").alias("CATEGORY_LEAGUE"),
        collapse_upper("home_name").alias("SERIES_HOME"), collapse_upper("away_name").alias("SERIES_AWAY"))
    # Team names straight from the raw rows: a cheap scan, not a second run
    # of the newest-fetch aggregate.
    names = (rows.select(F.explode(F.array(collapse_upper("home_name"), collapse_upper("away_name"))).alias("__team"))
             .where(F.length("__team") > 0).distinct())
    ids = with_series_ids(names, "__team", "__team_id")
    home = ids.select(F.col("__team").alias("__h"), F.col("__team_id").alias("SERIES_HOME_ID"))
    away = ids.select(F.col("__team").alias("__a"), F.col("__team_id").alias("SERIES_AWAY_ID"))
    out = (typed.join(home, typed["SERIES_HOME"] == home["__h"], "left")
           .join(away, typed["SERIES_AWAY"] == away["__a"], "left")
           .drop("__h", "__a")
           .withColumn("SERIES_HOME_ID", F.col("SERIES_HOME_ID").cast(ID_TYPE))
           .withColumn("SERIES_AWAY_ID", F.col("SERIES_AWAY_ID").cast(ID_TYPE)))
    return finalize_grammar(out)


def match_table_summary(table: DataFrame) -> DataFrame:
    """Status summary of a match table: rows, completed, distinct teams, last completed date."""
    complete = F.lower(F.trim("CATEGORY_STATUS")) == "complete"
    sides = table.select(complete.alias("__complete"), date_of_epoch_seconds("LABEL_DATE_UNIX").alias("__d"),
                         F.posexplode(F.array("SERIES_HOME", "SERIES_AWAY")).alias("__side", "__team"))
    first = F.col("__side") == 0
    return sides.agg(
        F.count_if(first).alias("rows"),
        F.count_if(first & F.col("__complete")).alias("completed"),
        F.count_distinct("__team").alias("distinct_teams"),
        F.max(F.when(F.col("__complete"), F.col("__d"))).alias("last_completed_date"),
    )
