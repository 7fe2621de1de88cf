"""College games: entity resolution against the team reference, enrichment of
both sides, and the checks that guard the joins.

Raw team names are resolved once per distinct name (far fewer than games),
then joined back to every game on both sides. Lookups are keyed tables joined
on equality; adaptive execution broadcasts them when they are small, which
reference dimensions are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlay.functions.text import clean_entity_name
from parlay.operators.buckets import bucket_id
from parlay.operators.form import add_prior_ewm
from parlay.operators.ranking import rank_distinct
from parlay.plans.market import fit_edges
from parlay.session import checkpointed
from parlay.sources import college as src


def current_names(team_seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """TEAMID -> current_name: the alias of the team's latest name, else that name."""
    return (src.latest_names(team_seasons).join(aliases, F.col("latest_name") == F.col("TEAMNAME"), "left")
            .select("TEAMID", F.coalesce("CANONICALNAME", "latest_name").alias("current_name")))


def resolve_names(raw_names: DataFrame, team_seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """raw_name -> canonical_name, team_id, matched.

    A name leads to its alias, else to the current name of the team that bore it in any season, else to
    itself, cleaned. The id is that of the team now called so, the smallest of several. Names without a
    team get ids after the largest id found, in alphabetical order.
    """
    aliases = aliases.groupBy("TEAMNAME").agg(F.min("CANONICALNAME").alias("CANONICALNAME"))
    current = current_names(team_seasons, aliases)
    former = (team_seasons.select("TEAMID", clean_entity_name("TEAMNAME").alias("__clean")).where("__clean is not null")
              .join(current, "TEAMID").groupBy("__clean").agg(F.min_by("current_name", "TEAMID").alias("__current")))
    named = (raw_names.where(F.col("raw_name").isNotNull()).distinct()
             .withColumn("__clean", clean_entity_name("raw_name"))
             .join(aliases.withColumnRenamed("TEAMNAME", "__clean"), "__clean", "left").join(former, "__clean", "left")
             .select("raw_name", F.coalesce("CANONICALNAME", "__current", "__clean").alias("canonical_name")))
    ids = current.groupBy(F.col("current_name").alias("canonical_name")).agg(F.min("TEAMID").alias("__tid"))
    matched = named.join(ids, "canonical_name", "left")
    unmatched = matched.where(F.col("__tid").isNull()).select("canonical_name").distinct()
    offsets = rank_distinct(unmatched, ["canonical_name"], "__offset")
    top = matched.agg(F.max("__tid")).first()[0] or 0
    extra = offsets.select("canonical_name", (F.lit(top) + F.col("__offset")).alias("__new"))
    out = matched.join(extra, "canonical_name", "left")
    return out.select("raw_name", "canonical_name",
                      F.coalesce("__tid", "__new").cast("long").alias("team_id"),
                      F.col("__tid").isNotNull().alias("matched"))


def game_names(games: DataFrame) -> DataFrame:
    return games.select(F.explode(F.array("AWAY", "HOME")).alias("raw_name"))


def enrich_both_sides(games: DataFrame, resolved: DataFrame, reference: DataFrame) -> DataFrame:
    """Canonical name and id of each side, then its conference and coach for the season.

    A side with no reference row for the season gets conference and coach
    ``OTHER`` with the id one above the largest code.
    """
    tops = reference.agg(F.max("CONFERENCEID").alias("__conf_max"), F.max("COACHID").alias("__coach_max")).first()
    other_conf = (tops["__conf_max"] or 0) + 1
    other_coach = (tops["__coach_max"] or 0) + 1
    ref = reference.select("CATEGORY_SEASON", "TEAMID", "CONFERENCE", "CONFERENCEID", "COACH", "COACHID")
    out = games
    for side in ("HOME", "AWAY"):
        names = resolved.select(F.col("raw_name").alias(f"__raw_{side}"),
                                F.col("canonical_name").alias(f"SERIES_{side}"),
                                F.col("team_id").alias(f"SERIES_{side}_ID"))
        out = out.join(names, F.col(side) == F.col(f"__raw_{side}"), "left").drop(f"__raw_{side}")
        side_ref = ref.select(
            F.col("CATEGORY_SEASON").alias(f"__season_{side}"), F.col("TEAMID").alias(f"__tid_{side}"),
            F.col("CONFERENCE").alias(f"CATEGORY_{side}_CONFERENCE"),
            F.col("CONFERENCEID").alias(f"CATEGORY_{side}_CONFERENCEID"),
            F.col("COACH").alias(f"CATEGORY_{side}_COACH"),
            F.col("COACHID").alias(f"CATEGORY_{side}_COACHID"))
        cond = (F.col("CATEGORY_SEASON") == F.col(f"__season_{side}")) & (
            F.col(f"SERIES_{side}_ID") == F.col(f"__tid_{side}"))
        out = out.join(side_ref, cond, "left").drop(f"__season_{side}", f"__tid_{side}")
        out = out.withColumns({
            f"CATEGORY_{side}_CONFERENCE": F.coalesce(f"CATEGORY_{side}_CONFERENCE", F.lit("OTHER")),
            f"CATEGORY_{side}_CONFERENCEID": F.coalesce(f"CATEGORY_{side}_CONFERENCEID", F.lit(other_conf).cast("long")),
            f"CATEGORY_{side}_COACH": F.coalesce(f"CATEGORY_{side}_COACH", F.lit("OTHER")),
            f"CATEGORY_{side}_COACHID": F.coalesce(f"CATEGORY_{side}_COACHID", F.lit(other_coach).cast("long")),
        })
    return out


def match_rule_violations(games: DataFrame, max_season: int = 2027) -> DataFrame:
    """One row per (file, line, broken rule) of parsed games."""
    c = F.col

    def blank(x):
        return F.coalesce(F.length(F.trim(c(x))) == 0, F.lit(True))

    rules = [
        ("season_range", ~F.coalesce(c("CATEGORY_SEASON").between(2005, max_season), F.lit(False))),
        ("empty_name", blank("AWAY") | blank("HOME")),
        ("negative_score", F.coalesce((c("AWAYSCORE") < 0) | (c("HOMESCORE") < 0), F.lit(False))),
        ("null_score", c("AWAYSCORE").isNull() | c("HOMESCORE").isNull()),
        ("bad_flag", ~F.coalesce(c("IS_COMPLETE").isin(0, 1) & c("IS_NEUTRAL").isin(0, 1), F.lit(False))),
        ("null_date", c("LABEL_DATE").isNull()),
        ("self_play", F.coalesce(clean_entity_name("AWAY") == clean_entity_name("HOME"), F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules]), lambda x: x.isNotNull())
    return games.select("file_name", "line_no", F.explode(broken).alias("rule")).distinct()


def null_counts_by_date(games: DataFrame, date_col: str = "LABEL_DATE") -> DataFrame:
    """Null count of every column per date (rows with a null date excluded), positive counts only."""
    cols = games.columns
    per_date = games.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    stacked = per_date.select(date_col, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])))
    return stacked.where(F.col("nulls") > 0)


def bijection_violations(team_seasons: DataFrame) -> DataFrame:
    """Names with several ids and ids with several names in the team reference."""
    pairs = team_seasons.where(F.col("TEAMNAME").isNotNull()).select(
        clean_entity_name("TEAMNAME").alias("name"), F.col("TEAMID").cast("string").alias("tid")).distinct()
    by_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("partners")).where("partners > 1").select(
        F.lit("name_to_id").alias("direction"), F.col("name").alias("value"), "partners")
    by_id = pairs.groupBy("tid").agg(F.count(F.lit(1)).alias("partners")).where("partners > 1").select(
        F.lit("id_to_name").alias("direction"), F.col("tid").alias("value"), "partners")
    return by_name.unionByName(by_id)


def lookup_key_repeats(team_seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Lookup keys that are not unique, so a many-to-one join would multiply rows."""
    a = aliases.select(F.lit("team_aliases").alias("lookup"), clean_entity_name("TEAMNAME").alias("key_text"))
    s = team_seasons.select(F.lit("team_seasons").alias("lookup"),
                            F.concat_ws("|", F.col("SEASON").cast("string"), F.col("TEAMID").cast("string"))
                            .alias("key_text"))
    keys = a.unionByName(s)
    return keys.groupBy("lookup", "key_text").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def college_game_table(lines: DataFrame, schedule: DataFrame, team_seasons: DataFrame,
                       aliases: DataFrame) -> DataFrame:
    """Played and scheduled games with both sides resolved and enriched, in grammar names."""
    from parlay.functions.ids import with_series_ids
    from parlay.operators.grammar import finalize_grammar

    played = src.fixed_width_games(lines)
    scheduled = src.scheduled_games(schedule, src.conference_names(team_seasons))
    games = played.unionByName(scheduled)
    resolved = resolve_names(game_names(games), team_seasons, aliases)
    enriched = enrich_both_sides(games, resolved, src.team_reference(team_seasons))
    out = enriched.select(
        "LABEL_DATE", F.col("file_name").alias("LABEL_SOURCE_FILE"), F.col("line_no").alias("LABEL_SOURCE_LINE"),
        F.col("SERIES_HOME_ID").alias("LABEL_SOURCE_HOME_ID"), F.col("SERIES_AWAY_ID").alias("LABEL_SOURCE_AWAY_ID"),
        F.col("HOMESCORE").cast("double").alias("FEATURE_HOMESCORE"),
        F.col("AWAYSCORE").cast("double").alias("FEATURE_AWAYSCORE"),
        "FEATURE_OVERTIME_PERIODS", "IS_COMPLETE", "IS_NEUTRAL", "CATEGORY_SEASON",
        *[f"CATEGORY_{s}_{k}" for s in ("HOME", "AWAY") for k in ("CONFERENCE", "CONFERENCEID", "COACH", "COACHID")],
        "SERIES_HOME", "SERIES_AWAY",
    )
    out = with_series_ids(out, "SERIES_HOME", "SERIES_HOME_ID")
    out = with_series_ids(out, "SERIES_AWAY", "SERIES_AWAY_ID")
    return finalize_grammar(out)


def team_games(games: DataFrame, resolved: DataFrame) -> DataFrame:
    """Two rows per game, one for each team, under canonical names.

    Games without a date or without a name on either side are dropped.
    Scores are null for games not played.
    """
    names = resolved.select("raw_name", "canonical_name")
    for side in ("HOME", "AWAY"):
        games = games.join(names.select(F.col("raw_name").alias(side), F.col("canonical_name").alias(f"__{side}")),
                           side, "left")
    played = F.col("IS_COMPLETE") == 1
    kept = games.where("LABEL_DATE is not null and trim(__HOME) != '' and trim(__AWAY) != ''")

    def side(team: str, contra: str) -> F.Column:
        made, gave = (F.when(played, F.col(f"{s}SCORE").cast("double")) for s in (team, contra))
        return F.struct(F.col(f"__{team}").alias("SERIES_TEAM"), F.col(f"__{contra}").alias("SERIES_CONTRA"),
                        F.lit(int(team == "HOME")).cast("tinyint").alias("IS_HOME"),
                        (made - gave).alias("TARGET_DELTA_SCORE"), (made + gave).alias("TARGET_TOTAL_SCORE"))

    return kept.select(
        "LABEL_DATE", F.when(played, F.col("file_name")).alias("LABEL_SOURCE_FILE"),
        F.when(played, F.col("line_no")).alias("LABEL_SOURCE_LINE"), "IS_NEUTRAL", "IS_COMPLETE",
        F.inline(F.array(side("HOME", "AWAY"), side("AWAY", "HOME"))))


def team_training_table(rows: DataFrame, buckets: int = 9) -> DataFrame:
    """Each team's form and rest before the day of the game, with score targets and their buckets.

    A day's games share what was known before that day, so no result of the
    same day enters a feature.
    """
    scores = {"TARGET_DELTA_SCORE": "FEATURE_DELTA_SCORE", "TARGET_TOTAL_SCORE": "FEATURE_TOTAL_SCORE"}
    by_team = Window.partitionBy("SERIES_TEAM").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("LABEL_DATE", "LABEL_SOURCE_FILE", "LABEL_SOURCE_LINE")], F.desc("IS_HOME"))
    placed = rows.withColumns({f: F.col(t) for t, f in scores.items()} | {
        "__game": F.row_number().over(by_team),
        "FEATURE_DAYS_SINCE_LAST_MATCH": F.datediff("LABEL_DATE", F.lag("LABEL_DATE").over(by_team))})
    formed = add_prior_ewm(placed, ["SERIES_TEAM"], ["__game"], list(scores.values()))
    form = [f"{f}_EWM_{span}" for f in scores.values() for span in "SL"]
    same_day = Window.partitionBy("SERIES_TEAM", "LABEL_DATE").orderBy("__game")
    known = checkpointed(formed.withColumns(
        {c: F.first(c).over(same_day) for c in [*form, "FEATURE_DAYS_SINCE_LAST_MATCH"]}))
    edges = fit_edges(known, list(scores), buckets, key_cols=("SERIES_TEAM", "LABEL_DATE"))
    types = [bucket_id(t, edges[t], buckets).alias(t.replace("TARGET_", "TARGET_TYPE_")) for t in scores]
    return known.select("LABEL_DATE", "LABEL_SOURCE_FILE", "LABEL_SOURCE_LINE", *form, "FEATURE_DAYS_SINCE_LAST_MATCH",
                        *scores, *types, "IS_HOME", "IS_NEUTRAL", "IS_COMPLETE", "SERIES_TEAM", "SERIES_CONTRA")
