"""Reference SQL for football queries, used by the tests as an independent check.

DuckDB queries over the landed tables registered as views under their own names.
"""

FOOTBALL_PAGE_ROWS_SQL = """
SELECT season_id, league_name, id, CAST(to_timestamp(floor(date_unix / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)
         AS match_date,
       lower(trim(status)) AS status, home_name, away_name, homeID, awayID, homeGoalCount, awayGoalCount, fetched_at
FROM football_rows
WHERE NOT (id IS NULL AND date_unix IS NULL AND status IS NULL AND season IS NULL AND home_name IS NULL
           AND away_name IS NULL AND homeID IS NULL AND awayID IS NULL AND homeGoalCount IS NULL
           AND awayGoalCount IS NULL AND ht_goals_team_a IS NULL AND ht_goals_team_b IS NULL
           AND team_a_shots IS NULL AND team_b_shots IS NULL)
"""

FOOTBALL_RESULTS_STREAM_SQL = """
SELECT id, status, homeGoalCount, awayGoalCount, fetched_at FROM football_rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, status DESC NULLS LAST,
                           homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST) = 1
"""

_MATCH_FIELDS_ORDER = ("fetched_at DESC, page DESC, status DESC NULLS LAST, homeGoalCount DESC NULLS LAST, "
                       "awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, season DESC NULLS LAST, "
                       "home_name DESC NULLS LAST, away_name DESC NULLS LAST, homeID DESC NULLS LAST, "
                       "awayID DESC NULLS LAST, ht_goals_team_a DESC NULLS LAST, ht_goals_team_b DESC NULLS LAST, "
                       "team_a_shots DESC NULLS LAST, team_b_shots DESC NULLS LAST")

LATEST_MATCHES_SQL = f"""
SELECT * FROM football_rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_MATCH_FIELDS_ORDER}) = 1
"""

# White space in the Unicode sense (tabs, no-break and other spaces), as the Spark key collapses it.
_NAME = "upper(trim(regexp_replace({c}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g')))"

PERSPECTIVE_SQL = f"""
WITH m AS ({LATEST_MATCHES_SQL}),
sides AS (
  SELECT id, date_unix, status, season, {_NAME.format(c='home_name')} AS team, {_NAME.format(c='away_name')} AS contra,
         1 AS is_home, homeGoalCount AS made, awayGoalCount AS gave, ht_goals_team_a AS made_ht,
         ht_goals_team_b AS gave_ht, team_a_shots AS made_shots, team_b_shots AS gave_shots FROM m
  UNION ALL
  SELECT id, date_unix, status, season, {_NAME.format(c='away_name')}, {_NAME.format(c='home_name')},
         0, awayGoalCount, homeGoalCount, ht_goals_team_b, ht_goals_team_a, team_b_shots, team_a_shots FROM m),
c AS (SELECT *, coalesce(lower(status) = 'complete', false) AS complete,
             CAST(to_timestamp(floor(date_unix / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS d FROM sides)
SELECT team AS SERIES_TEAM, contra AS SERIES_CONTRA, CAST(id AS VARCHAR) AS LABEL_MATCHID, d AS LABEL_DATE,
       CAST(is_home AS TINYINT) AS IS_HOME,
       CASE WHEN complete THEN CAST(made AS DOUBLE) END AS FEATURE_MADE_SCORE,
       CASE WHEN complete THEN CAST(gave AS DOUBLE) END AS FEATURE_GAVE_SCORE,
       CASE WHEN complete THEN CAST(made - gave AS DOUBLE) END AS FEATURE_DELTA_SCORE,
       CASE WHEN complete THEN CAST(made + gave AS DOUBLE) END AS FEATURE_TOTAL_SCORE,
       CASE WHEN complete THEN CAST(coalesce(made - gave > 0, false) AS DOUBLE) END AS FEATURE_WIN,
       CASE WHEN complete THEN CAST(coalesce(made - gave = 0, false) AS DOUBLE) END AS FEATURE_DRAW,
       CASE WHEN complete THEN CAST(coalesce(gave <= 0, false) AS DOUBLE) END AS FEATURE_CLEAN_SHEET,
       CASE WHEN complete THEN CAST(coalesce(made > 0, false) AS DOUBLE) END AS FEATURE_SCORED,
       CASE WHEN complete THEN CAST(made_ht AS DOUBLE) END AS FEATURE_MADE_HT_SCORE,
       CASE WHEN complete THEN CAST(gave_ht AS DOUBLE) END AS FEATURE_GAVE_HT_SCORE,
       CASE WHEN complete THEN CAST(made_ht - gave_ht AS DOUBLE) END AS FEATURE_HT_DELTA_SCORE,
       CASE WHEN complete THEN CAST(coalesce(made_ht - gave_ht > 0, false) AS DOUBLE) END AS FEATURE_HT_WIN,
       CASE WHEN complete THEN CAST(coalesce(made_ht - gave_ht = 0, false) AS DOUBLE) END AS FEATURE_HT_DRAW,
       CASE WHEN complete THEN CAST((made - gave) - (made_ht - gave_ht) AS DOUBLE) END AS FEATURE_2H_DELTA_SCORE,
       CASE WHEN complete THEN CAST(made_ht - gave_ht AS DOUBLE) END AS FEATURE_MVG_HT_GOALS,
       CASE WHEN complete THEN CAST(made_shots - gave_shots AS DOUBLE) END AS FEATURE_MVG_SHOTS,
       season AS CATEGORY_SEASON
FROM c
"""

TEAM_PERSPECTIVE_ROWS_SQL = f"""
SELECT * EXCLUDE (CATEGORY_SEASON) FROM ({PERSPECTIVE_SQL}) p
"""

REST_DAYS_AND_COUNTS_SQL = f"""
SELECT SERIES_TEAM, LABEL_MATCHID,
       CAST(LABEL_DATE - lag(LABEL_DATE) OVER (PARTITION BY SERIES_TEAM ORDER BY LABEL_DATE, LABEL_MATCHID) AS INTEGER)
         AS FEATURE_DAYS_SINCE_LAST_MATCH,
       CAST(row_number() OVER (PARTITION BY SERIES_TEAM, CATEGORY_SEASON ORDER BY LABEL_DATE, LABEL_MATCHID) - 1
            AS INTEGER) AS FEATURE_SEASON_MATCH_COUNT
FROM ({PERSPECTIVE_SQL}) p
"""

FOOTBALL_MATCH_SUMMARY_SQL = f"""
WITH m AS ({LATEST_MATCHES_SQL}),
t AS (SELECT *, coalesce(lower(trim(status)) = 'complete', false) AS done,
             CAST(to_timestamp(floor(date_unix / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS d FROM m),
teams AS (SELECT {_NAME.format(c='home_name')} AS team FROM t UNION ALL SELECT {_NAME.format(c='away_name')} FROM t)
SELECT (SELECT count(*) FROM t) AS rows, (SELECT count(*) FILTER (WHERE done) FROM t) AS completed,
       (SELECT count(DISTINCT team) FROM teams) AS distinct_teams,
       (SELECT max(d) FILTER (WHERE done) FROM t) AS last_completed_date
"""
