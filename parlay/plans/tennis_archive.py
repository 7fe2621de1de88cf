"""The tennis archive: yearly season sheets cleaned into one match table, and its players' ids in the feed.

Sheets are kept by hand. Dates are missing at times, places, tournaments and
rounds come under several names, and men's and women's sheets differ in their
columns. An alias table turns each value into the name in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlay.functions.dates import parse_iso_date
from parlay.functions.ids import with_series_ids
from parlay.functions.numbers import parse_decimal, parse_integer_text
from parlay.functions.text import given_name_last, player_name_key, upper_or_unknown
from parlay.operators.grammar import alphabetical_within_prefix
from parlay.operators.names import apply_alias_table
from parlay.plans.tennis import schedule_table

SHEET_DIVISIONS = {"men": "ATP", "women": "WTA"}
ALIASED = ["location", "tournament", "round", "surface", "series", "comment"]
EVENT = ["CATEGORY_LOCATION", "CATEGORY_TOURNAMENT"]


def sheet_division(file_name: str = "file_name") -> Column:
    """ATP for files below ``men/``, WTA for those below ``women/``."""
    folder = F.regexp_extract(file_name, r"(?:^|/)(men|women)/[^/]*$", 1)
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in SHEET_DIVISIONS.items() for x in pair]), folder)


def one_per_place(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows without copies: a file has one row at each place."""
    return sheet_rows.dropDuplicates(["file_name", "row_no"])


def season_sheets(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed matches of all sheets, with the names in use.

    Columns that no sheet has are null, as are numbers and dates that can't be
    read. Blank names become ``UNKNOWN``; men's and women's matches without a
    series belong to the series ``OTHER``.
    """
    def text(name: str) -> Column:
        return F.col(name) if name in sheet_rows.columns else F.lit(None).cast("string")

    named = one_per_place(sheet_rows).select(
        F.regexp_extract("file_name", r"(\d{4})[^/]*$", 1).try_cast("int").alias("LABEL_SEASON"),
        parse_iso_date(F.trim(text("Date"))).alias("LABEL_DATE"),
        sheet_division().alias("CATEGORY_DIVISION"),
        *[text(field.capitalize()).alias(field) for field in ALIASED],
        upper_or_unknown(text("Court")).alias("CATEGORY_COURT"),
        parse_integer_text(text("Best_of")).alias("CATEGORY_SETS"),
        *[player_name_key(text(side.capitalize())).alias(f"SERIES_{side.upper()}") for side in ("winner", "loser")],
        *[parse_decimal(text(f"{side[0]}{column}")).alias(f"FEATURE_{side}_{name}")
          for side in ("WINNER", "LOSER")
          for column, name in [("Rank", "RANK"), ("Pts", "POINTS"), ("sets", "SETS"),
                               *[(str(n), f"SET_{n}") for n in range(1, 6)]]])
    named = apply_alias_table(named, aliases, ALIASED)
    return named.withColumns({
        f"CATEGORY_{field.upper()}": F.coalesce(F.nullif(F.col(field), F.lit("")),
                                                F.lit("OTHER" if field == "series" else "UNKNOWN"))
        for field in ALIASED}).drop(*ALIASED)


def repair_dates(matches: DataFrame) -> DataFrame:
    """Give matches without a date the day after the last known date of their event.

    That is the event's last date in the same season, or in the latest season before it that has one; then
    ``LABEL_SEASON`` still tells the right year. Without any, the date stays null. ``IS_DATE_REPAIRED`` marks
    the filled dates. The dates are first reduced to one per event and season, so the size of an event
    doesn't matter.
    """
    seasons = matches.groupBy(*EVENT, "LABEL_SEASON").agg(F.max("LABEL_DATE").alias("last_date"))
    so_far = Window.partitionBy(*EVENT).orderBy("LABEL_SEASON")
    known = seasons.select(*[F.col(c).alias(f"known_{c}") for c in [*EVENT, "LABEL_SEASON"]],
                           F.last("last_date", ignorenulls=True).over(so_far).alias("last_date"))
    same_event = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in [*EVENT, "LABEL_SEASON"]]
    return matches.join(known, same_event, "left").withColumns({
        "IS_DATE_REPAIRED": (F.col("LABEL_DATE").isNull() & F.col("last_date").isNotNull()).cast("tinyint"),
        "LABEL_DATE": F.coalesce("LABEL_DATE", F.date_add("last_date", 1)),
    }).select(*matches.columns, "IS_DATE_REPAIRED")


def archive_table(sheet_rows: DataFrame, aliases: DataFrame, events: DataFrame, zone: str, start: str,
                  days: int) -> DataFrame:
    """All sheet matches, followed by the scheduled ones with the home side in the winner's place.

    Players go by their name keys, the same for a player on the sheets and in the schedule, and by the keys'
    stable ids. Columns are alphabetical within each grammar prefix.
    """
    played = repair_dates(season_sheets(sheet_rows, aliases))
    scheduled = schedule_table(events, zone, start, days).select(
        "LABEL_DATE", F.year("LABEL_DATE").alias("LABEL_SEASON"), "LABEL_SOURCE_EVENT_ID", "CATEGORY_DIVISION",
        player_name_key(given_name_last("SERIES_HOME")).alias("SERIES_WINNER"),
        player_name_key(given_name_last("SERIES_AWAY")).alias("SERIES_LOSER"),
        F.lit("INCOMPLETE").alias("CATEGORY_COMMENT"), F.lit(0).cast("tinyint").alias("IS_DATE_REPAIRED"),
        *[F.lit("UNKNOWN").alias(f"CATEGORY_{c}")
          for c in ("LOCATION", "TOURNAMENT", "ROUND", "SURFACE", "SERIES", "COURT")])
    table = played.unionByName(scheduled, allowMissingColumns=True).withColumn(
        "IS_COMPLETE", (F.col("CATEGORY_COMMENT") != "INCOMPLETE").cast("tinyint"))
    for side in ("SERIES_WINNER", "SERIES_LOSER"):
        table = with_series_ids(table, side, f"{side}_ID")
    return alphabetical_within_prefix(table)


def link_players(sheet_rows: DataFrame, feed_names: DataFrame) -> DataFrame:
    """Each sheet player's id in the feed, where exactly one player of the division has the same name key.

    ``feed_names`` has the columns division, player_id and name, the given name first. ``candidates`` counts
    the feed's players with the key; with none or several, the id is null.
    """
    keys = F.array_distinct(F.array(player_name_key("Winner"), player_name_key("Loser")))
    players = (one_per_place(sheet_rows).select(sheet_division().alias("division"), F.explode(keys).alias("name_key"))
               .where(F.col("name_key").isNotNull())
               .groupBy("division", "name_key").agg(F.count(F.lit(1)).alias("matches")))
    # The same few names come with every match, so keys are taken of distinct names only.
    known = (feed_names.where(F.col("player_id").isNotNull())
             .select(F.upper(F.trim("division")).alias("division"), "player_id", "name").distinct()
             .select("division", player_name_key(given_name_last("name")).alias("name_key"), "player_id").distinct()
             .groupBy("division", "name_key")
             .agg(F.count(F.lit(1)).alias("candidates"), F.min("player_id").cast("long").alias("player_id")))
    return players.join(known, ["division", "name_key"], "left").select(
        "division", "name_key", "matches", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("player_id")).alias("player_id"))
