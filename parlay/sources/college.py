"""College basketball feeds: fixed-width result lines, schedule text and the
team-by-season reference."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlay.functions.dates import season_of_date
from parlay.functions.text import clean_entity_name
from parlay.operators.ranking import dense_codes

# Result line layout: (field, one-based start, length).
RESULT_LAYOUT = [
    ("date", 1, 10), ("away", 11, 24), ("away_score", 35, 3),
    ("home", 38, 24), ("home_score", 62, 3), ("status", 65, 24),
]
DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"


def _field(line: Column, start: int, length: int) -> Column:
    return F.trim(F.substring(line, start, length))


def status_flags(status) -> dict[str, Column]:
    """Neutral site (status starts with digits then N) and overtime periods (leading digits)."""
    s = F.upper(F.trim(F.col(status) if isinstance(status, str) else status))
    s = F.coalesce(s, F.lit(""))
    neutral = s.rlike(r"^\d*N")
    overtime = F.regexp_extract(s, r"^(\d+)", 1)
    return {
        "IS_NEUTRAL": neutral.cast("tinyint"),
        "FEATURE_OVERTIME_PERIODS": F.coalesce(F.nullif(overtime, F.lit("")).try_cast("double"), F.lit(0.0)),
    }


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Typed games from fixed-width lines; the season comes from the file name's leading digits."""
    fields = {name: _field(F.col("line"), start, length) for name, start, length in RESULT_LAYOUT}
    kept = lines.where(F.length(F.trim("line")) > 0)
    d = fields["date"]
    flags = status_flags(fields["status"])
    return kept.select(
        "file_name", "line_no",
        F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "MM/dd/yyyy")).alias("LABEL_DATE"),
        F.regexp_extract("file_name", r"^(\d+)", 1).try_cast("int").alias("CATEGORY_SEASON"),
        fields["away"].alias("AWAY"),
        fields["home"].alias("HOME"),
        fields["away_score"].try_cast("smallint").alias("AWAYSCORE"),
        fields["home_score"].try_cast("smallint").alias("HOMESCORE"),
        F.lit(1).cast("tinyint").alias("IS_COMPLETE"),
        flags["IS_NEUTRAL"].alias("IS_NEUTRAL"),
        flags["FEATURE_OVERTIME_PERIODS"].alias("FEATURE_OVERTIME_PERIODS"),
        fields["status"].alias("status"),
    )


def fixed_width_games(lines: DataFrame) -> DataFrame:
    return parse_result_lines(lines).drop("status")


def conferences(team_seasons: DataFrame) -> DataFrame:
    return team_seasons.select(F.upper(F.trim("confshort")).alias("conference")).where(
        F.length("conference") > 0).distinct()


def matchup_columns(game, conference_names: Sequence[str]) -> dict[str, Column]:
    """Away team, home team and neutral flag from schedule text.

    Strips, in order: a trailing conference (longest first, optional -T),
    digits, extra spaces, ``NR `` and `` NCAA``, ``-T`` / ``*-T`` tags; then splits on
    `` at `` or `` vs. `` (a neutral site).
    """
    g = F.trim(F.col(game) if isinstance(game, str) else game)
    names = sorted(set(conference_names), key=lambda c: (-len(c), c))
    if names:
        alternation = "|".join(re.escape(c) for c in names)
        g = F.regexp_replace(g, rf"(?i)\s\b(?:{alternation})(?:-T)?$", "")
    g = F.regexp_replace(g, r"[0-9]+", "")
    g = F.regexp_replace(g, r"\s+", " ")
    g = F.regexp_replace(g, r"\bNR ", "")
    g = F.regexp_replace(g, " NCAA", "")
    # Tournament tags: "-T" or "*-T" after a name (the tag only, not the name).
    g = F.regexp_replace(g, r"\*?-T\b", "")
    g = F.trim(g)
    neutral = g.contains(" vs. ")
    parts = F.split(g, r" at | vs\. ")
    return {
        "AWAY": F.trim(F.get(parts, 0)),
        "HOME": F.trim(F.get(parts, 1)),
        "IS_NEUTRAL": neutral.cast("tinyint"),
    }


def schedule_matchups(schedule: DataFrame, conference_names: Sequence[str]) -> DataFrame:
    cols = matchup_columns("Game", conference_names)
    return schedule.select("schedule_date", "Game", *[v.alias(k) for k, v in cols.items()])


def conference_names(team_seasons: DataFrame) -> list[str]:
    """The distinct conference codes (a small dimension) used to build the strip pattern."""
    return [r[0] for r in conferences(team_seasons).collect()]


def scheduled_games(schedule: DataFrame, conference_list: Sequence[str]) -> DataFrame:
    """Scheduled games in the layout of parsed results (not complete, placeholder 0-0 scores)."""
    m = schedule_matchups(schedule, conference_list)
    return m.select(
        F.lit("schedule").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("schedule_date").alias("LABEL_DATE"),
        season_of_date("schedule_date").alias("CATEGORY_SEASON"),
        "AWAY", "HOME",
        F.lit(0).cast("smallint").alias("AWAYSCORE"),
        F.lit(0).cast("smallint").alias("HOMESCORE"),
        F.lit(0).cast("tinyint").alias("IS_COMPLETE"),
        "IS_NEUTRAL",
        F.lit(0.0).alias("FEATURE_OVERTIME_PERIODS"),
    )


def team_reference(team_seasons: DataFrame) -> DataFrame:
    """Team-by-season reference with cleaned coach, uppercased conference and dense codes."""
    ref = team_seasons.select(
        F.col("SEASON").cast("int").alias("CATEGORY_SEASON"), "TEAMID", "TEAMNAME",
        F.upper(F.trim("confshort")).alias("CONFERENCE"),
        clean_entity_name("Coach").alias("COACH"),
    ).distinct()
    ref = dense_codes(ref, "CONFERENCE", "CONFERENCEID")
    ref = dense_codes(ref, "COACH", "COACHID")
    return ref.select("CATEGORY_SEASON", "TEAMID", "TEAMNAME", "CONFERENCE", "CONFERENCEID", "COACH", "COACHID")


def latest_names(team_seasons: DataFrame) -> DataFrame:
    """Each team's cleaned name from its latest season with a non-null name."""
    named = team_seasons.where(F.col("TEAMNAME").isNotNull())
    return named.groupBy("TEAMID").agg(
        clean_entity_name(F.max_by("TEAMNAME", "SEASON")).alias("latest_name"))
