"""Sports queries against plain-SQL statements of the same results."""

import pytest

from parlay.plans import college_queries as cq
from parlay.plans import college_sql
from parlay.plans import football_queries as fq
from parlay.plans import football_sql
from parlay.plans import stream_queries as sq
from parlay.plans import tennis_queries as tq
from parlay.plans import tennis_sql
from parlay.plans import market_queries as mk
from parlay.plans import market_sql
from tests.compare import check_against_sql

CASES = [
    (cq.fixed_width_games, college_sql.FIXED_WIDTH_GAMES_SQL),
    (cq.game_status_flags, college_sql.GAME_STATUS_FLAGS_SQL),
    (cq.clean_entity_names, college_sql.CLEAN_ENTITY_NAMES_SQL),
    (cq.latest_name_per_team, college_sql.LATEST_NAME_PER_TEAM_SQL),
    (cq.check_bijection, college_sql.CHECK_BIJECTION_SQL),
    (cq.check_join_cardinality, college_sql.CHECK_JOIN_CARDINALITY_SQL),
    (tq.court_surfaces, tennis_sql.COURT_SURFACE_SQL),
    (tq.round_labels, tennis_sql.ROUND_LABELS_SQL),
    (tq.coerce_numbers, tennis_sql.COERCE_NUMBERS_SQL),
    (tq.match_format, tennis_sql.MATCH_FORMAT_SQL),
    (tq.player_rankings, tennis_sql.PLAYER_RANKINGS_SQL),
    (tq.latest_player_rank, tennis_sql.LATEST_PLAYER_RANK_SQL),
    (tq.top_ranked_players, tennis_sql.TOP_RANKED_PLAYERS_SQL),
    (tq.filter_tiers, tennis_sql.FILTER_TIERS_SQL),
    (tq.set_scores, tennis_sql.SET_SCORES_SQL),
    (tq.localize_event_times, tennis_sql.LOCALIZE_EVENT_TIMES_SQL),
    (tq.tournament_dimension, tennis_sql.TOURNAMENT_DIMENSION_SQL),
    (fq.football_page_rows, football_sql.FOOTBALL_PAGE_ROWS_SQL),
    (fq.team_perspective_rows, football_sql.TEAM_PERSPECTIVE_ROWS_SQL),
    (fq.rest_days_and_counts, football_sql.REST_DAYS_AND_COUNTS_SQL),
    (cq.check_match_schemas, college_sql.CHECK_MATCH_SCHEMAS_SQL),
    (cq.null_counts_by_date, college_sql.NULL_COUNTS_BY_DATE_SQL),
    (mk.check_macro_series, market_sql.CHECK_MACRO_SERIES_SQL),
    (cq.team_reference, college_sql.TEAM_REFERENCE_SQL),
    (cq.schedule_matchups, college_sql.SCHEDULE_MATCHUPS_SQL),
    (cq.resolve_entity_names, college_sql.RESOLVE_ENTITY_NAMES_SQL),
    (cq.college_games_enriched, college_sql.COLLEGE_GAMES_ENRICHED_SQL),
    (tq.written_pending_fixture_state, tennis_sql.PENDING_FIXTURE_STATE_SQL),
    (fq.football_match_summary, football_sql.FOOTBALL_MATCH_SUMMARY_SQL),
    (tq.refresh_worklist, tennis_sql.REFRESH_WORKLIST_SQL),
    (sq.football_results_stream, football_sql.FOOTBALL_RESULTS_STREAM_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, query, reference):
    tables = data_dir(scale)
    check_against_sql(query(spark, tables), reference, tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_keeps_fresh_histories_whole(spark, data_dir, scale):
    tables = data_dir(scale)
    check_against_sql(tq.upsert_player_histories(spark, tables), tennis_sql.UPSERT_PLAYER_HISTORIES_SQL, tables,
                      columns=["fetched_for", "id", "fetched_at"])


def test_results_flat_matches_reference_sql(spark, sf01):
    columns = ["LABEL_SOURCE_MATCH_ID", "LABEL_DATE", "CATEGORY_DIVISION", "SERIES_WINNER",
                                 "SERIES_LOSER", "FEATURE_W1", "FEATURE_L1", "FEATURE_WSETS", "FEATURE_LSETS",
                                 "FEATURE_BEST_OF", "CATEGORY_STATUS", "CATEGORY_SURFACE", "IS_INDOOR",
                                 "CATEGORY_ROUND", "CATEGORY_LOCATION"]
    check_against_sql(tq.tennis_results_flat(spark, sf01), tennis_sql.TENNIS_RESULTS_FLAT_SQL, sf01,
                      columns=columns)


def test_impute_best_of_matches_reference_sql(spark, sf01):
    check_against_sql(tq.impute_best_of(spark, sf01), tennis_sql.IMPUTE_BEST_OF_SQL, sf01)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_football_match_table_matches_latest_rows(spark, data_dir, scale):
    tables = data_dir(scale)
    sql = f"""
    SELECT id AS LABEL_ID, date_unix AS LABEL_DATE_UNIX, homeID AS LABEL_SOURCE_HOME_ID,
           awayID AS LABEL_SOURCE_AWAY_ID, CAST(homeGoalCount AS DOUBLE) AS FEATURE_HOMEGOALCOUNT,
           CAST(team_b_shots AS DOUBLE) AS FEATURE_TEAM_B_SHOTS, status AS CATEGORY_STATUS,
           season AS CATEGORY_SEASON, league_name AS CATEGORY_LEAGUE
    FROM ({football_sql.LATEST_MATCHES_SQL}) m
    """
    df = fq.football_match_table(spark, tables)
    check_against_sql(df, sql, tables, columns=["LABEL_ID", "LABEL_DATE_UNIX", "LABEL_SOURCE_HOME_ID",
                                                 "LABEL_SOURCE_AWAY_ID", "FEATURE_HOMEGOALCOUNT",
                                                 "FEATURE_TEAM_B_SHOTS", "CATEGORY_STATUS", "CATEGORY_SEASON",
                                                 "CATEGORY_LEAGUE"])


def test_series_ids_are_blake2b_of_the_name(spark, sf001):
    import hashlib

    df = fq.football_match_table(spark, sf001).select("SERIES_HOME", "SERIES_HOME_ID").distinct().collect()
    assert df
    for name, sid in df:
        digest = hashlib.blake2b(name.encode("utf-8"), digest_size=8, person=b"seriesid").digest()
        assert int(sid) == int.from_bytes(digest, "little")


@pytest.mark.parametrize("query,reference,columns", [
    (tq.tennis_fixtures_flat, tennis_sql.TENNIS_FIXTURES_FLAT_SQL,
     ["LABEL_SOURCE_MATCH_ID", "LABEL_DATE", "CATEGORY_DIVISION", "SERIES_WINNER", "SERIES_LOSER",
      "FEATURE_P1_H2H_WINS", "FEATURE_P2_H2H_WINS", "CATEGORY_STATUS"]),
    (tq.dedupe_tennis_matches, tennis_sql.DEDUPE_TENNIS_MATCHES_SQL, ["division", "id", "fetched_for", "result"]),
    (tq.missing_tournaments, tennis_sql.MISSING_TOURNAMENTS_SQL, None),
], ids=["fixtures", "dedupe", "missing_tournaments"])
def test_tennis_selections_match_reference_sql(spark, sf01, query, reference, columns):
    check_against_sql(query(spark, sf01), reference, sf01, columns=columns)


def test_impute_best_of_on_odd_rows_runs_and_keeps_one_row_per_match(spark, data_dir):
    tables = data_dir("odd")
    out = tq.impute_best_of(spark, tables)
    assert out.count() == out.select("CATEGORY_DIVISION", "LABEL_SOURCE_MATCH_ID").distinct().count()
