"""Fetched tennis histories, fixtures and rankings -> flat grammar rows.

A match appears once in each fetched player history, so played records are
deduplicated per (division, match id) before flattening. The pick is a grouped
``min_by`` over the whole record (combined on the map side), so a match seen
in many histories costs one buffer per key and task, not a sort of its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlay.functions.dates import parse_date_prefix
from parlay.functions.numbers import parse_amount, parse_integer_text
from parlay.functions.tennis import (
    best_of_sets, court_surface, location, round_label, set_score_columns, tier_name,
)
from parlay.functions.text import upper_or_unknown
from parlay.operators.dedupe import keep_by_order


def division(c: str = "division") -> Column:
    return F.lower(F.trim(F.col(c)))


def with_division(records: DataFrame) -> DataFrame:
    return records.withColumn("division", division())


def played(records: DataFrame) -> DataFrame:
    return records.where(F.col("complete").isNotNull())


def upcoming(records: DataFrame, start: str, days: int) -> DataFrame:
    """Unplayed records dated in [start, start + days - 1]."""
    d = parse_date_prefix("date")
    lo = F.lit(start).cast("date")
    return records.where(F.col("complete").isNull() & d.between(lo, F.date_add(lo, days - 1)))


def is_futures(records_tournament: Column) -> Column:
    return F.coalesce(F.upper(tier_name(records_tournament)).contains("FUTURE"), F.lit(False))


def dedupe_matches(records: DataFrame) -> DataFrame:
    """One record per (lower(trim(division)), id): earliest fetch, ties to the smaller fetched_for."""
    return keep_by_order(with_division(records), ["division", "id"], ["fetched_at", "fetched_for"], latest=False)


def p1_won() -> Column:
    """Player 1 won: no winner recorded, or the winner is player 1."""
    w = F.col("match_winner")
    return w.isNull() | (w == F.col("player1Id"))


def _tournament_columns() -> dict[str, Column]:
    t = F.col("tournament")
    court = court_surface(t["court"]["name"])
    return {
        "LABEL_SOURCE_TOURNAMENT_ID": F.col("tournamentId"),
        "FEATURE_PRIZE": parse_amount(t["prize"]),
        "FEATURE_DRAW_SIZE": parse_integer_text(t["draw_size"]).cast("double"),
        "CATEGORY_TOURNAMENT": F.upper(F.trim(t["name"])),
        "CATEGORY_SERIES": F.upper(tier_name(t)),
        "CATEGORY_SURFACE": court["surface"],
        "IS_INDOOR": court["is_indoor"],
        "CATEGORY_LOCATION": location(t),
    }


def results_flat(deduped: DataFrame) -> DataFrame:
    """Played, deduplicated records as winner/loser rows.

    A null winner or player 1's id means player 1 won; player 2's id means
    player 2 won; any other id drops the row.
    """
    w = F.col("match_winner")
    p2 = w.eqNullSafe(F.col("player2Id"))
    p1 = (w.isNull() | w.eqNullSafe(F.col("player1Id"))) & ~p2
    oriented = deduped.where(p1 | p2).withColumn("__p1_won", p1)
    win = F.when(F.col("__p1_won"), F.col("player1")).otherwise(F.col("player2"))
    lose = F.when(F.col("__p1_won"), F.col("player2")).otherwise(F.col("player1"))
    sets = set_score_columns("result", F.col("__p1_won"), prefix="FEATURE_")
    cols = {
        "LABEL_SOURCE_MATCH_ID": F.col("id"),
        "LABEL_DATE": parse_date_prefix("date"),
        "LABEL_SOURCE_PLAYER1_ID": F.col("player1Id"),
        "LABEL_SOURCE_PLAYER2_ID": F.col("player2Id"),
        "LABEL_SOURCE_WINNER_PLAYER_ID": F.when(F.col("__p1_won"), F.col("player1Id")).otherwise(F.col("player2Id")),
        "LABEL_SOURCE_LOSER_PLAYER_ID": F.when(F.col("__p1_won"), F.col("player2Id")).otherwise(F.col("player1Id")),
        "LABEL_SOURCE_ROUND_ID": F.coalesce(F.col("roundId"), F.lit(0)),
        "CATEGORY_DIVISION": F.col("division"),
        "SERIES_WINNER": upper_or_unknown(win["name"]),
        "SERIES_LOSER": upper_or_unknown(lose["name"]),
        **{k: v for k, v in sets.items() if k != "FEATURE_STATUS"},
        "FEATURE_BEST_OF": best_of_sets("best_of", tier_name(F.col("tournament")), "division").cast("double"),
        "CATEGORY_STATUS": sets["FEATURE_STATUS"],
        "CATEGORY_ROUND": round_label(F.col("round")["name"], "roundId"),
        "CATEGORY_P1_COUNTRY": F.upper(F.trim(win["countryAcr"])),
        "CATEGORY_P2_COUNTRY": F.upper(F.trim(lose["countryAcr"])),
        **_tournament_columns(),
    }
    return oriented.select(*[v.alias(k) for k, v in cols.items()])


def fixtures_flat(records: DataFrame, start: str, days: int) -> DataFrame:
    """Upcoming fixtures: player 1 fills the winner slot, head-to-head counts kept, scores null."""
    pending = dedupe_matches(upcoming(records, start, days))
    null = F.lit(None).cast("double")
    cols = {
        "LABEL_SOURCE_MATCH_ID": F.col("id"),
        "LABEL_DATE": parse_date_prefix("date"),
        "LABEL_SOURCE_PLAYER1_ID": F.col("player1Id"),
        "LABEL_SOURCE_PLAYER2_ID": F.col("player2Id"),
        "LABEL_COMMENCE_TIME": F.col("date"),
        "CATEGORY_DIVISION": F.col("division"),
        "SERIES_WINNER": upper_or_unknown(F.col("player1")["name"]),
        "SERIES_LOSER": upper_or_unknown(F.col("player2")["name"]),
        "FEATURE_P1_H2H_WINS": F.col("h2h")["player1AllWins"].cast("double"),
        "FEATURE_P2_H2H_WINS": F.col("h2h")["player2AllWins"].cast("double"),
        "FEATURE_P1_SEED": parse_integer_text("seed1").cast("double"),
        "FEATURE_P2_SEED": parse_integer_text("seed2").cast("double"),
        **{f"FEATURE_{s}{i}": null for s in "WL" for i in range(1, 6)},
        "FEATURE_WSETS": null, "FEATURE_LSETS": null,
        "FEATURE_BEST_OF": best_of_sets("best_of", tier_name(F.col("tournament")), "division").cast("double"),
        "CATEGORY_STATUS": F.lit("INCOMPLETE"),
        "CATEGORY_ROUND": round_label(F.col("round")["name"], "roundId"),
        **_tournament_columns(),
    }
    return pending.select(*[v.alias(k) for k, v in cols.items()])


def tournament_dimension(records: DataFrame) -> DataFrame:
    """One row per (division, tournament id) from the newest record (ties to the larger match id)."""
    r = with_division(records).withColumn("tournament_id", F.col("tournament")["id"]).where(
        F.col("tournament_id").isNotNull())
    newest = r.groupBy("division", "tournament_id").agg(
        F.max_by("tournament", F.struct("fetched_at", "id")).alias("t"))
    t = F.col("t")
    court = court_surface(t["court"]["name"])
    return newest.select(
        "division", "tournament_id",
        F.upper(F.trim(t["name"])).alias("name"),
        F.upper(F.trim(t["site"])).alias("site"),
        court["surface"].alias("surface"),
        t["tier"].alias("tier"),
        parse_amount(t["prize"]).alias("prize"),
        parse_integer_text(t["draw_size"]).alias("draw_size"),
    )


def player_rankings(entries: DataFrame) -> DataFrame:
    """Ranking entries, nested or flat, as one player row per (snapshot, division, player).

    The nested player struct wins when it carries an id; entries without an id
    are dropped; repeated entries keep the smallest position.
    """
    nested = F.col("player")["id"].isNotNull()
    rows = entries.select(
        "snapshot_date",
        division().alias("division"),
        F.when(nested, F.col("player")["id"]).otherwise(F.col("id")).alias("player_id"),
        "position",
        F.when(nested, F.col("player")["name"]).otherwise(F.col("name")).alias("name"),
        F.when(nested, F.col("player")["countryAcr"]).otherwise(F.col("countryAcr")).alias("country"),
        F.when(nested, parse_date_prefix(F.col("player")["birthday"])).alias("birthday"),
    ).where(F.col("player_id").isNotNull())
    return keep_by_order(rows, ["snapshot_date", "division", "player_id"],
                         ["position", "name", "country", "birthday"], latest=False)
