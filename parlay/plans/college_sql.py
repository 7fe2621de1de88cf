"""Reference SQL for college queries, used by the tests as an independent check.

DuckDB queries over the landed tables registered as views under their own names.
"""

_CLEAN = ("trim(regexp_replace(regexp_replace(regexp_replace(upper({c}), '[*'']', '', 'g'), "
          "'[.0-9-]', ' ', 'g'), '\\s+', ' ', 'g'))")


def clean_sql(c: str) -> str:
    return _CLEAN.format(c=c)


FIXED_WIDTH_GAMES_SQL = """
WITH f AS (
  SELECT file_name, line_no,
         trim(substr(line, 1, 10)) AS d, trim(substr(line, 11, 24)) AS away, trim(substr(line, 35, 3)) AS a_s,
         trim(substr(line, 38, 24)) AS home, trim(substr(line, 62, 3)) AS h_s,
         upper(trim(substr(line, 65, 24))) AS st
  FROM game_lines WHERE length(trim(line)) > 0)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(d, '\\d{2}/\\d{2}/\\d{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END
         AS LABEL_DATE,
       TRY_CAST(regexp_extract(file_name, '^(\\d+)', 1) AS INTEGER) AS CATEGORY_SEASON,
       away AS AWAY, home AS HOME,
       TRY_CAST(a_s AS SMALLINT) AS AWAYSCORE, TRY_CAST(h_s AS SMALLINT) AS HOMESCORE,
       CAST(1 AS TINYINT) AS IS_COMPLETE,
       CAST(CASE WHEN regexp_matches(st, '^\\d*N') THEN 1 ELSE 0 END AS TINYINT) AS IS_NEUTRAL,
       coalesce(TRY_CAST(nullif(regexp_extract(st, '^(\\d+)', 1), '') AS DOUBLE), 0.0) AS FEATURE_OVERTIME_PERIODS
FROM f
"""

GAME_STATUS_FLAGS_SQL = """
SELECT DISTINCT trim(substr(line, 65, 24)) AS status,
       CAST(CASE WHEN regexp_matches(upper(trim(substr(line, 65, 24))), '^\\d*N') THEN 1 ELSE 0 END AS TINYINT)
         AS IS_NEUTRAL,
       coalesce(TRY_CAST(nullif(regexp_extract(upper(trim(substr(line, 65, 24))), '^(\\d+)', 1), '') AS DOUBLE), 0.0)
         AS FEATURE_OVERTIME_PERIODS
FROM game_lines WHERE length(trim(line)) > 0
"""

CLEAN_ENTITY_NAMES_SQL = f"""
WITH names AS (
  SELECT trim(substr(line, 11, 24)) AS raw_name FROM game_lines WHERE length(trim(line)) > 0
  UNION SELECT trim(substr(line, 38, 24)) FROM game_lines WHERE length(trim(line)) > 0
  UNION SELECT TEAMNAME FROM team_seasons
  UNION SELECT Coach FROM team_seasons)
SELECT raw_name, {clean_sql('raw_name')} AS clean_name FROM names WHERE raw_name IS NOT NULL
"""

LATEST_NAME_PER_TEAM_SQL = f"""
SELECT TEAMID, {clean_sql('arg_max(TEAMNAME, SEASON)')} AS latest_name
FROM team_seasons WHERE TEAMNAME IS NOT NULL GROUP BY TEAMID
"""

CHECK_BIJECTION_SQL = f"""
WITH pairs AS (SELECT DISTINCT {clean_sql('TEAMNAME')} AS name, CAST(TEAMID AS VARCHAR) AS tid
               FROM team_seasons WHERE TEAMNAME IS NOT NULL)
SELECT 'name_to_id' AS direction, name AS value, count(*) AS partners FROM pairs GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'id_to_name', tid, count(*) FROM pairs GROUP BY tid HAVING count(*) > 1
"""

CHECK_JOIN_CARDINALITY_SQL = f"""
WITH keys AS (
  SELECT 'team_aliases' AS lookup, {clean_sql('TEAMNAME')} AS key_text FROM team_aliases
  UNION ALL
  SELECT 'team_seasons', CAST(SEASON AS VARCHAR) || '|' || CAST(TEAMID AS VARCHAR) FROM team_seasons)
SELECT lookup, key_text, count(*) AS n FROM keys GROUP BY lookup, key_text HAVING count(*) > 1
"""

CHECK_MATCH_SCHEMAS_SQL = f"""
WITH g AS ({FIXED_WIDTH_GAMES_SQL}),
r AS (
  SELECT file_name, line_no, 'season_range' AS rule FROM g
  WHERE NOT coalesce(CATEGORY_SEASON BETWEEN 2005 AND 2027, false)
  UNION ALL SELECT file_name, line_no, 'empty_name' FROM g
  WHERE coalesce(length(trim(AWAY)) = 0, true) OR coalesce(length(trim(HOME)) = 0, true)
  UNION ALL SELECT file_name, line_no, 'negative_score' FROM g WHERE coalesce(AWAYSCORE < 0 OR HOMESCORE < 0, false)
  UNION ALL SELECT file_name, line_no, 'null_score' FROM g WHERE AWAYSCORE IS NULL OR HOMESCORE IS NULL
  UNION ALL SELECT file_name, line_no, 'bad_flag' FROM g
  WHERE NOT coalesce(IS_COMPLETE IN (0, 1) AND IS_NEUTRAL IN (0, 1), false)
  UNION ALL SELECT file_name, line_no, 'null_date' FROM g WHERE LABEL_DATE IS NULL
  UNION ALL SELECT file_name, line_no, 'self_play' FROM g
  WHERE coalesce({clean_sql('AWAY')} = {clean_sql('HOME')}, false))
SELECT DISTINCT file_name, line_no, rule FROM r
"""

_GAME_COLUMNS = ["file_name", "line_no", "LABEL_DATE", "CATEGORY_SEASON", "AWAY", "HOME", "AWAYSCORE", "HOMESCORE",
                 "IS_COMPLETE", "IS_NEUTRAL", "FEATURE_OVERTIME_PERIODS"]

NULL_COUNTS_BY_DATE_SQL = "WITH g AS (" + FIXED_WIDTH_GAMES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT LABEL_DATE, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM g "
    f"WHERE LABEL_DATE IS NOT NULL GROUP BY LABEL_DATE HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for c in _GAME_COLUMNS)

TEAM_REFERENCE_SQL = f"""
WITH r AS (SELECT DISTINCT CAST(SEASON AS INTEGER) AS CATEGORY_SEASON, TEAMID, TEAMNAME,
                           upper(trim(confshort)) AS CONFERENCE, {clean_sql('Coach')} AS COACH FROM team_seasons)
SELECT CATEGORY_SEASON, TEAMID, TEAMNAME, CONFERENCE,
       CASE WHEN CONFERENCE IS NOT NULL THEN dense_rank() OVER (ORDER BY CONFERENCE NULLS LAST) END AS CONFERENCEID,
       COACH,
       CASE WHEN COACH IS NOT NULL THEN dense_rank() OVER (ORDER BY COACH NULLS LAST) END AS COACHID
FROM r
"""

SCHEDULE_MATCHUPS_SQL = """
WITH conf AS (SELECT DISTINCT upper(trim(confshort)) AS c FROM team_seasons WHERE length(trim(confshort)) > 0),
g AS (SELECT row_number() OVER () AS rid, schedule_date, Game, trim(Game) AS t FROM game_schedule),
m AS (SELECT g.rid,
             max(CASE WHEN upper(g.t) LIKE '% ' || conf.c || '-T' THEN length(conf.c) + 3
                      WHEN upper(g.t) LIKE '% ' || conf.c THEN length(conf.c) + 1 END) AS cut
      FROM g CROSS JOIN conf GROUP BY g.rid),
s AS (SELECT g.rid, g.schedule_date, g.Game,
             CASE WHEN m.cut IS NOT NULL THEN substr(g.t, 1, length(g.t) - m.cut) ELSE g.t END AS x
      FROM g LEFT JOIN m USING (rid)),
c AS (SELECT rid, schedule_date, Game,
             trim(regexp_replace(replace(replace(regexp_replace(regexp_replace(x, '[0-9]+', '', 'g'),
                                                               '\\s+', ' ', 'g'), 'NR ', ''), ' NCAA', ''),
                                 '\\*?-T\\b', '', 'g')) AS y
      FROM s)
SELECT schedule_date, Game,
       trim(string_split(replace(replace(y, ' at ', '@'), ' vs. ', '@'), '@')[1]) AS AWAY,
       trim(string_split(replace(replace(y, ' at ', '@'), ' vs. ', '@'), '@')[2]) AS HOME,
       CAST(CASE WHEN contains(y, ' vs. ') THEN 1 ELSE 0 END AS TINYINT) AS IS_NEUTRAL
FROM c
"""

RESOLVE_ENTITY_NAMES_SQL = f"""
WITH games AS ({FIXED_WIDTH_GAMES_SQL}),
sched AS ({SCHEDULE_MATCHUPS_SQL}),
raw AS (SELECT AWAY AS raw_name FROM games UNION SELECT HOME FROM games
        UNION SELECT AWAY FROM sched UNION SELECT HOME FROM sched),
n AS (SELECT raw_name, {clean_sql('raw_name')} AS cl FROM raw WHERE raw_name IS NOT NULL),
latest AS (SELECT TEAMID, {clean_sql('arg_max(TEAMNAME, SEASON)')} AS latest_name
           FROM team_seasons WHERE TEAMNAME IS NOT NULL GROUP BY TEAMID),
cur AS (SELECT TEAMID, coalesce(CANONICALNAME, latest_name) AS now FROM latest
        LEFT JOIN team_aliases ON team_aliases.TEAMNAME = latest_name),
former AS (SELECT {clean_sql('s.TEAMNAME')} AS was, arg_min(cur.now, cur.TEAMID) AS now
           FROM team_seasons s JOIN cur ON cur.TEAMID = s.TEAMID WHERE s.TEAMNAME IS NOT NULL GROUP BY 1),
named AS (SELECT raw_name, coalesce(al.CANONICALNAME, former.now, n.cl) AS canonical_name
          FROM n LEFT JOIN team_aliases al ON al.TEAMNAME = n.cl LEFT JOIN former ON former.was = n.cl),
lt AS (SELECT now AS latest_name, min(TEAMID) AS tid FROM cur GROUP BY now),
matched AS (SELECT named.*, lt.tid FROM named LEFT JOIN lt ON lt.latest_name = named.canonical_name),
mx AS (SELECT coalesce(max(tid), 0) AS m FROM matched),
un AS (SELECT canonical_name, row_number() OVER (ORDER BY canonical_name) AS k
       FROM (SELECT DISTINCT canonical_name FROM matched WHERE tid IS NULL) u)
SELECT raw_name, canonical_name, CAST(coalesce(tid, (SELECT m FROM mx) + un.k) AS BIGINT) AS team_id,
       tid IS NOT NULL AS matched
FROM matched LEFT JOIN un USING (canonical_name)
"""

COLLEGE_GAMES_ENRICHED_SQL = f"""
WITH g AS ({FIXED_WIDTH_GAMES_SQL}),
res AS ({RESOLVE_ENTITY_NAMES_SQL}),
ref AS ({TEAM_REFERENCE_SQL}),
tops AS (SELECT coalesce(max(CONFERENCEID), 0) + 1 AS oc, coalesce(max(COACHID), 0) + 1 AS ok FROM ref)
SELECT g.file_name, g.line_no, h.canonical_name AS SERIES_HOME, a.canonical_name AS SERIES_AWAY,
       h.team_id AS SERIES_HOME_ID, a.team_id AS SERIES_AWAY_ID,
       coalesce(rh.CONFERENCE, 'OTHER') AS CATEGORY_HOME_CONFERENCE,
       coalesce(ra.CONFERENCE, 'OTHER') AS CATEGORY_AWAY_CONFERENCE,
       g.CATEGORY_SEASON, g.LABEL_DATE,
       coalesce(rh.CONFERENCEID, (SELECT oc FROM tops)) AS CATEGORY_HOME_CONFERENCEID,
       coalesce(rh.COACH, 'OTHER') AS CATEGORY_HOME_COACH,
       coalesce(rh.COACHID, (SELECT ok FROM tops)) AS CATEGORY_HOME_COACHID,
       coalesce(ra.CONFERENCEID, (SELECT oc FROM tops)) AS CATEGORY_AWAY_CONFERENCEID,
       coalesce(ra.COACH, 'OTHER') AS CATEGORY_AWAY_COACH,
       coalesce(ra.COACHID, (SELECT ok FROM tops)) AS CATEGORY_AWAY_COACHID
FROM g
LEFT JOIN res h ON h.raw_name = g.HOME
LEFT JOIN res a ON a.raw_name = g.AWAY
LEFT JOIN ref rh ON rh.CATEGORY_SEASON = g.CATEGORY_SEASON AND rh.TEAMID = h.team_id
LEFT JOIN ref ra ON ra.CATEGORY_SEASON = g.CATEGORY_SEASON AND ra.TEAMID = a.team_id
"""
