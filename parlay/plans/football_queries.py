"""Football queries over the fetched league-season pages, one function per result.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlay.functions.ids import ID_TYPE, series_id
from parlay.plans import football as fb
from parlay.sources import football as src
from parlay.sources.tables import read_table, run_root

SPEC = fb.FootballSpec()


def _rows(spark, tables_dir):
    return read_table(spark, tables_dir, "football_rows")


def football_page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty fetched match row, typed and tagged with league and season."""
    return src.page_rows(_rows(spark, tables_dir))


def football_match_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean grammar row per match (newest fetch) with stable team ids."""
    return src.match_table(_rows(spark, tables_dir))


def build_football_match_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the match table and its status summary; return the table as written."""
    from parlay.sources.sinks import read_back, write_table

    out = out_dir or run_root(spark, tables_dir, "football")
    table = football_match_table(spark, tables_dir)
    write_table(table, f"{out}/match_table")
    written = read_back(spark, f"{out}/match_table")
    write_table(src.match_table_summary(written), f"{out}/match_table_summary")
    return written


def team_perspective_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per match, one per side, with made/gave and outcome features."""
    rows = fb.team_perspective_rows(fb.load_match_table(spark, tables_dir))
    first = ["SERIES_TEAM", "SERIES_CONTRA", "LABEL_MATCHID", "LABEL_DATE", "IS_HOME"]
    feats = [c for c in rows.columns if c.startswith("FEATURE_")]
    return rows.select(*first, *feats)


def ewm_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and long EWM form of every outcome column over each team's earlier rows."""
    rows = fb.team_perspective_rows(fb.load_match_table(spark, tables_dir))
    formed = fb.add_team_form(rows, SPEC)
    return formed.select("SERIES_TEAM", "LABEL_MATCHID",
                         *[c for c in formed.columns if c.endswith("_EWM_S") or c.endswith("_EWM_L")])


def rest_days_and_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the team's previous match and its zero-based count within the season."""
    rows = fb.add_rest(fb.team_perspective_rows(fb.load_match_table(spark, tables_dir)))
    return rows.select("SERIES_TEAM", "LABEL_MATCHID", "FEATURE_DAYS_SINCE_LAST_MATCH",
                       "FEATURE_SEASON_MATCH_COUNT")


def team_match_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team-perspective training table (form, rest, targets, buckets)."""
    return fb.team_match_training_table(fb.load_match_table(spark, tables_dir), SPEC)


def build_team_match_training_table(spark: SparkSession, tables_dir: str,
                                    out_path: str | None = None) -> DataFrame:
    """Check (team, date, match) is unique, write the training table, return it as written."""
    from parlay.sources.sinks import publish_checked

    path = out_path or run_root(spark, tables_dir, "football", "training_table")
    table = team_match_training_table(spark, tables_dir)
    return publish_checked(table, path, ["SERIES_TEAM", "LABEL_DATE", "LABEL_MATCHID"], "team match training table")


def latest_n_rows(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The ``n`` most recent training rows (0 keeps all): a top-n, not a global sort."""
    t = team_match_training_table(spark, tables_dir)
    order = [F.desc("LABEL_DATE"), F.desc("LABEL_MATCHID"), F.desc("SERIES_TEAM")]
    t = t.select("SERIES_TEAM", "LABEL_DATE", "LABEL_MATCHID",
                 *[c for c in t.columns if c not in ("SERIES_TEAM", "LABEL_DATE", "LABEL_MATCHID")])
    out = t.orderBy(*order)
    return out.limit(n) if n else out


def sample_n_rows(spark: SparkSession, tables_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ``min(n, rows)`` rows of a table without dates.

    Rows are ranked by a seeded hash of their key and the ``n`` smallest kept:
    the same seed gives the same rows on any partitioning.
    """
    pages = src.page_rows(_rows(spark, tables_dir)).drop("match_date")
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in pages.columns])
    return pages.withColumn("__h", key).orderBy("__h", *pages.columns).limit(n).drop("__h")


def _team_values(spark, tables_dir):
    rows = _rows(spark, tables_dir)
    values = rows.select(F.explode(F.array(F.trim("home_name"), F.trim("away_name"))).alias("value"))
    return values.where(F.length("value") > 0).distinct()


def id_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed team names (case kept) with their stable ids."""
    values = _team_values(spark, tables_dir)
    return values.select("value", series_id("value").cast(ID_TYPE).alias("id"))


def id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids shared by more than one value of the dictionary; must be empty."""
    d = id_dictionary(spark, tables_dir)
    return (d.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("value").alias("values"))
            .where("n > 1"))


def checked_id_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary, after failing if two values share an id."""
    from parlay.operators.checks import require_empty

    require_empty(id_collisions(spark, tables_dir), "series id collision")
    return id_dictionary(spark, tables_dir)


def football_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status summary of the match table: rows, completed, distinct teams, last completed date."""
    return src.match_table_summary(football_match_table(spark, tables_dir))
