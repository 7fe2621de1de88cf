"""Tennis column expressions: set scores, court surfaces, match format, rounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlay.functions.numbers import parse_decimal

# One set as written in a result: games-games with an optional tiebreak.
SET_PATTERN = r"(\d+)-(\d+)(?:\(\d+\))?"
WALKOVER_PATTERN = r"(?i)\bW[/ ]?O\b|\bWALKOVER\b"
RETIRED_PATTERN = r"(?i)\bRET(IRED)?\b"
MAX_SETS = 5

# Round names by round id, used when a record carries no round name.
ROUND_NAMES = {
    0: "Qualifying", 1: "Final", 2: "Semi-Final", 3: "Quarter-Final",
    4: "R16", 5: "R32", 6: "R64", 7: "R128", 16: "Round Robin",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def result_status(result) -> Column:
    """INCOMPLETE (blank), WALKOVER, RETIRED or COMPLETED, by whole words in any case."""
    r = F.trim(_col(result))
    return (F.when(F.coalesce(F.length(r), F.lit(0)) == 0, F.lit("INCOMPLETE"))
            .when(r.rlike(WALKOVER_PATTERN), F.lit("WALKOVER"))
            .when(r.rlike(RETIRED_PATTERN), F.lit("RETIRED"))
            .otherwise(F.lit("COMPLETED")))


def set_score_columns(result, p1_won, prefix: str = "") -> dict[str, Column]:
    """Winner and loser games of the first five sets, sets won by each side, status.

    Scores are written from player 1's side; they are swapped when player 2
    won. A set counts for the winner only if the winner's games are strictly
    more; a tied, unfinished set counts for the loser. No sets: both totals null.
    """
    r = F.coalesce(_col(result), F.lit(""))
    first = F.slice(F.regexp_extract_all(r, F.lit(SET_PATTERN), 1), 1, MAX_SETS)
    second = F.slice(F.regexp_extract_all(r, F.lit(SET_PATTERN), 2), 1, MAX_SETS)
    won = _col(p1_won)
    w = F.when(won, first).otherwise(second)
    lo = F.when(won, second).otherwise(first)
    n = F.size(first)
    pairs = F.arrays_zip(w.alias("w"), lo.alias("l"))
    w_sets = F.size(F.filter(pairs, lambda p: p["w"].cast("double") > p["l"].cast("double")))
    cols = {}
    for i in range(MAX_SETS):
        cols[f"{prefix}W{i + 1}"] = F.get(w, i).cast("double")
    for i in range(MAX_SETS):
        cols[f"{prefix}L{i + 1}"] = F.get(lo, i).cast("double")
    cols[f"{prefix}WSETS"] = F.when(n > 0, w_sets.cast("double"))
    cols[f"{prefix}LSETS"] = F.when(n > 0, (n - w_sets).cast("double"))
    cols["STATUS" if not prefix else f"{prefix}STATUS"] = result_status(result)
    return cols


def court_surface(court_name) -> dict[str, Column]:
    """Surface and indoor flag of a court name.

    Uppercased and trimmed; indoor if it contains INDOOR or is CARPET
    (outdoor when blank). The surface is the name without INDOOR, so
    ``Indoor Hard`` is HARD; a null name keeps a null surface.
    """
    u = F.upper(F.trim(_col(court_name)))
    indoor = F.coalesce(u.contains("INDOOR") | (u == "CARPET"), F.lit(False))
    surface = F.trim(F.regexp_replace(u, "INDOOR", ""))
    return {"surface": surface, "is_indoor": indoor.cast("tinyint")}


def tier_name(tournament) -> Column:
    """The tournament's rank name, else its tier (blank names skipped)."""
    t = _col(tournament)
    return F.coalesce(F.nullif(F.trim(t["rank"]["name"]), F.lit("")), F.nullif(F.trim(t["tier"]), F.lit("")))


def best_of_sets(best_of, tier, division) -> Column:
    """Supplied best-of truncated to an integer; else 5 for ATP Grand Slams; else 3."""
    supplied = parse_decimal(best_of)
    slam = (F.lower(F.trim(_col(division))) == "atp") & F.upper(F.coalesce(_col(tier), F.lit(""))).contains(
        "GRAND SLAM")
    rule = F.when(slam, F.lit(5)).otherwise(F.lit(3))
    return F.coalesce(F.floor(supplied).try_cast("int"), rule)


def round_label(round_name, round_id) -> Column:
    """The supplied round name if not blank, else the name of the round id, else Round_<id>."""
    name = _col(round_name)
    rid = F.coalesce(_col(round_id), F.lit(0))
    lookup = F.create_map(*[x for k, v in ROUND_NAMES.items() for x in (F.lit(k), F.lit(v))])
    by_id = F.coalesce(F.try_element_at(lookup, rid), F.concat(F.lit("Round_"), rid.cast("string")))
    return F.when(F.length(F.trim(name)) > 0, name).otherwise(by_id)


def location(tournament) -> Column:
    """Country name (``country``, else the misspelled ``coutry``), else country code, else site."""
    t = _col(tournament)

    def filled(c):
        return F.nullif(F.trim(c), F.lit(""))

    return F.coalesce(filled(t["country"]["name"]), filled(t["coutry"]["name"]),
                      filled(t["countryAcr"]), filled(t["site"]))
