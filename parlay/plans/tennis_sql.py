"""Reference SQL for tennis queries, used by the tests as an independent check.

DuckDB queries over the landed tables registered as views under their own names.
"""

COURT_SURFACE_SQL = """
SELECT DISTINCT tournament.court.name AS court_name,
       trim(replace(upper(trim(tournament.court.name)), 'INDOOR', '')) AS surface,
       CAST(CASE WHEN coalesce(contains(upper(trim(tournament.court.name)), 'INDOOR')
                               OR upper(trim(tournament.court.name)) = 'CARPET', false) THEN 1 ELSE 0 END AS TINYINT)
         AS is_indoor
FROM tennis_records
"""

ROUND_LABELS_SQL = """
SELECT DISTINCT round.name AS round_name, roundId AS round_id,
       CASE WHEN length(trim(round.name)) > 0 THEN round.name
            ELSE coalesce(CASE coalesce(roundId, 0) WHEN 0 THEN 'Qualifying' WHEN 1 THEN 'Final'
                              WHEN 2 THEN 'Semi-Final' WHEN 3 THEN 'Quarter-Final' WHEN 4 THEN 'R16' WHEN 5 THEN 'R32'
                              WHEN 6 THEN 'R64' WHEN 7 THEN 'R128' WHEN 16 THEN 'Round Robin' END,
                          'Round_' || CAST(coalesce(roundId, 0) AS VARCHAR)) END AS label
FROM tennis_records
"""

COERCE_NUMBERS_SQL = """
WITH t AS (SELECT seed1 AS text FROM tennis_records UNION SELECT seed2 FROM tennis_records
           UNION SELECT tournament.prize FROM tennis_records)
SELECT text,
       CASE WHEN regexp_full_match(trim(text), '[+-]?\\d+') THEN TRY_CAST(trim(text) AS INTEGER) END AS seed,
       CASE WHEN regexp_full_match(regexp_replace(text, '[^0-9.]', '', 'g'), '\\d+\\.?\\d*|\\.\\d+')
            THEN TRY_CAST(regexp_replace(text, '[^0-9.]', '', 'g') AS DOUBLE) END AS amount
FROM t WHERE text IS NOT NULL
"""

MATCH_FORMAT_SQL = """
WITH r AS (
  SELECT DISTINCT best_of,
         coalesce(nullif(trim(tournament.rank.name), ''), nullif(trim(tournament.tier), '')) AS tier,
         lower(trim(division)) AS division
  FROM tennis_records)
SELECT best_of, tier, division,
       coalesce(CAST(floor(CASE WHEN regexp_full_match(trim(best_of), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                                THEN TRY_CAST(trim(best_of) AS DOUBLE) END) AS INTEGER),
                CASE WHEN division = 'atp' AND contains(upper(coalesce(tier, '')), 'GRAND SLAM') THEN 5 ELSE 3 END)
         AS best_of_sets
FROM r
"""

PLAYER_RANKINGS_SQL = """
WITH e AS (
  SELECT snapshot_date, lower(trim(division)) AS division,
         CASE WHEN player.id IS NOT NULL THEN player.id ELSE id END AS player_id, position,
         CASE WHEN player.id IS NOT NULL THEN player.name ELSE name END AS name,
         CASE WHEN player.id IS NOT NULL THEN player.countryAcr ELSE countryAcr END AS country,
         CASE WHEN player.id IS NOT NULL AND regexp_full_match(substr(trim(player.birthday), 1, 10),
                                                               '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(substr(trim(player.birthday), 1, 10), '%Y-%m-%d') AS DATE) END AS birthday
  FROM ranking_entries)
SELECT snapshot_date, division, player_id, position, name, country, birthday FROM e
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, division, player_id
                           ORDER BY position, name NULLS FIRST, country NULLS FIRST, birthday NULLS FIRST) = 1
"""

LATEST_PLAYER_RANK_SQL = f"""
SELECT division, player_id, snapshot_date, position FROM ({PLAYER_RANKINGS_SQL}) p
QUALIFY row_number() OVER (PARTITION BY division, player_id ORDER BY snapshot_date DESC) = 1
"""

TOP_RANKED_PLAYERS_SQL = f"""
WITH p AS ({PLAYER_RANKINGS_SQL}),
latest AS (SELECT division, max(snapshot_date) AS snapshot_date FROM p GROUP BY division)
SELECT division, player_id, position FROM p JOIN latest USING (division, snapshot_date)
QUALIFY row_number() OVER (PARTITION BY division ORDER BY position, player_id) <= 500
"""

FILTER_TIERS_SQL = """
WITH d AS (
  SELECT *, lower(trim(division)) AS div FROM tennis_records
  QUALIFY row_number() OVER (PARTITION BY lower(trim(division)), id ORDER BY fetched_at, fetched_for) = 1)
SELECT div AS division, id FROM d
WHERE complete IS NOT NULL
  AND NOT coalesce(contains(upper(coalesce(nullif(trim(tournament.rank.name), ''), nullif(trim(tournament.tier), ''))),
                            'FUTURE'), false)
"""

SET_SCORES_SQL = """
WITH p AS (
  SELECT DISTINCT result, (match_winner IS NULL OR match_winner = player1Id) AS p1_won
  FROM tennis_records WHERE complete IS NOT NULL),
s AS (
  SELECT result, p1_won,
         regexp_extract_all(coalesce(result, ''), '(\\d+)-(\\d+)(?:\\(\\d+\\))?', 1)[1:5] AS a,
         regexp_extract_all(coalesce(result, ''), '(\\d+)-(\\d+)(?:\\(\\d+\\))?', 2)[1:5] AS b
  FROM p),
o AS (SELECT result, p1_won, CASE WHEN p1_won THEN a ELSE b END AS w, CASE WHEN p1_won THEN b ELSE a END AS l FROM s)
SELECT result, p1_won,
       CAST(w[1] AS DOUBLE) AS W1, CAST(w[2] AS DOUBLE) AS W2, CAST(w[3] AS DOUBLE) AS W3, CAST(w[4] AS DOUBLE) AS W4,
       CAST(w[5] AS DOUBLE) AS W5,
       CAST(l[1] AS DOUBLE) AS L1, CAST(l[2] AS DOUBLE) AS L2, CAST(l[3] AS DOUBLE) AS L3, CAST(l[4] AS DOUBLE) AS L4,
       CAST(l[5] AS DOUBLE) AS L5,
       CASE WHEN len(w) > 0 THEN CAST(len(list_filter(range(1, len(w) + 1),
                                                      lambda i: CAST(w[i] AS INTEGER) > CAST(l[i] AS INTEGER)))
                                      AS DOUBLE) END AS WSETS,
       CASE WHEN len(w) > 0 THEN CAST(len(list_filter(range(1, len(w) + 1),
                                                      lambda i: CAST(w[i] AS INTEGER) <= CAST(l[i] AS INTEGER)))
                                      AS DOUBLE) END AS LSETS,
       CASE WHEN coalesce(length(trim(result)), 0) = 0 THEN 'INCOMPLETE'
            WHEN regexp_matches(trim(result), '(?i)\\bW[/ ]?O\\b|\\bWALKOVER\\b') THEN 'WALKOVER'
            WHEN regexp_matches(trim(result), '(?i)\\bRET(IRED)?\\b') THEN 'RETIRED'
            ELSE 'COMPLETED' END AS STATUS
FROM o
"""

LOCALIZE_EVENT_TIMES_SQL = """
WITH t AS (SELECT DISTINCT commence_time FROM odds_events),
p AS (SELECT commence_time,
             TRY_CAST(CASE WHEN regexp_matches(trim(commence_time), '(Z|[+-]\\d{2}:?\\d{2})$') THEN trim(commence_time)
                           ELSE trim(commence_time) || 'Z' END AS TIMESTAMPTZ) AS ts
      FROM t),
l AS (SELECT commence_time, ts, timezone('America/New_York', ts) AS local_ts FROM p)
SELECT commence_time, CAST(local_ts AS DATE) AS local_date,
       CASE WHEN ts IS NOT NULL THEN
         strftime(local_ts, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN epoch(local_ts) - epoch(ts AT TIME ZONE 'UTC') < 0 THEN '-' ELSE '+' END ||
         lpad(CAST(CAST(floor(abs(epoch(local_ts) - epoch(ts AT TIME ZONE 'UTC')) / 3600) AS INTEGER) AS VARCHAR), 2, '0')
         || ':' ||
         lpad(CAST(CAST(floor((abs(epoch(local_ts) - epoch(ts AT TIME ZONE 'UTC')) % 3600) / 60) AS INTEGER) AS VARCHAR),
              2, '0')
       END AS local_iso
FROM l
"""

TOURNAMENT_DIMENSION_SQL = """
WITH r AS (
  SELECT lower(trim(division)) AS division, tournament.id AS tournament_id, tournament AS t
  FROM tennis_records WHERE tournament.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(division)), tournament.id ORDER BY fetched_at DESC, id DESC) = 1)
SELECT division, tournament_id, upper(trim(t.name)) AS name, upper(trim(t.site)) AS site,
       trim(replace(upper(trim(t.court.name)), 'INDOOR', '')) AS surface, t.tier AS tier,
       CASE WHEN regexp_full_match(regexp_replace(t.prize, '[^0-9.]', '', 'g'), '\\d+\\.?\\d*|\\.\\d+')
            THEN TRY_CAST(regexp_replace(t.prize, '[^0-9.]', '', 'g') AS DOUBLE) END AS prize,
       CASE WHEN regexp_full_match(trim(t.draw_size), '[+-]?\\d+') THEN TRY_CAST(trim(t.draw_size) AS INTEGER) END
         AS draw_size
FROM r
"""

_FIXTURE_DATE = ("CASE WHEN regexp_full_match(substr(trim(date), 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
                 "THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END")

REFRESH_WORKLIST_SQL = f"""
WITH top AS ({TOP_RANKED_PLAYERS_SQL}),
due AS (SELECT DISTINCT unnest([player1Id, player2Id]) AS player_id FROM tennis_records
        WHERE complete IS NULL AND {_FIXTURE_DATE} BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'),
cached AS (SELECT DISTINCT fetched_for AS player_id FROM tennis_records),
w AS (SELECT division, player_id, 'due_fixture' AS reason FROM top WHERE player_id IN (SELECT player_id FROM due)
      UNION ALL
      SELECT division, player_id, 'no_history' FROM top
      WHERE player_id NOT IN (SELECT player_id FROM cached WHERE player_id IS NOT NULL))
SELECT division, player_id, min(reason) AS reason FROM w GROUP BY division, player_id
"""

UPSERT_PLAYER_HISTORIES_SQL = """
WITH cached AS (SELECT * FROM tennis_records WHERE fetched_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
fresh AS (SELECT * FROM tennis_records WHERE fetched_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00')
SELECT fetched_for, id, fetched_at FROM cached WHERE fetched_for NOT IN (SELECT fetched_for FROM fresh)
UNION ALL
SELECT fetched_for, id, fetched_at FROM fresh
"""

TENNIS_RESULTS_FLAT_SQL = f"""
WITH d AS (
  SELECT *, lower(trim(division)) AS div FROM tennis_records WHERE complete IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(division)), id ORDER BY fetched_at, fetched_for) = 1),
o AS (
  SELECT *, CASE WHEN match_winner IS NOT DISTINCT FROM player2Id THEN false
                 WHEN match_winner IS NULL OR match_winner = player1Id THEN true END AS p1_won
  FROM d),
s AS ({SET_SCORES_SQL})
SELECT o.id AS LABEL_SOURCE_MATCH_ID,
       CASE WHEN regexp_full_match(substr(trim(date), 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS LABEL_DATE,
       div AS CATEGORY_DIVISION,
       coalesce(nullif(upper(trim(CASE WHEN o.p1_won THEN player1.name ELSE player2.name END)), ''), 'UNKNOWN')
         AS SERIES_WINNER,
       coalesce(nullif(upper(trim(CASE WHEN o.p1_won THEN player2.name ELSE player1.name END)), ''), 'UNKNOWN')
         AS SERIES_LOSER,
       s.W1 AS FEATURE_W1, s.L1 AS FEATURE_L1, s.WSETS AS FEATURE_WSETS, s.LSETS AS FEATURE_LSETS,
       CAST(coalesce(CAST(floor(CASE WHEN regexp_full_match(trim(best_of), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                                      THEN TRY_CAST(trim(best_of) AS DOUBLE) END) AS INTEGER),
                     CASE WHEN div = 'atp' AND contains(upper(coalesce(coalesce(nullif(trim(tournament.rank.name), ''),
                                                                                nullif(trim(tournament.tier), '')), '')),
                                                        'GRAND SLAM') THEN 5 ELSE 3 END) AS DOUBLE) AS FEATURE_BEST_OF,
       s.STATUS AS CATEGORY_STATUS,
       trim(replace(upper(trim(tournament.court.name)), 'INDOOR', '')) AS CATEGORY_SURFACE,
       CAST(CASE WHEN coalesce(contains(upper(trim(tournament.court.name)), 'INDOOR')
                               OR upper(trim(tournament.court.name)) = 'CARPET', false) THEN 1 ELSE 0 END AS TINYINT)
         AS IS_INDOOR,
       CASE WHEN length(trim(round.name)) > 0 THEN round.name
            ELSE coalesce(CASE coalesce(roundId, 0) WHEN 0 THEN 'Qualifying' WHEN 1 THEN 'Final'
                              WHEN 2 THEN 'Semi-Final' WHEN 3 THEN 'Quarter-Final' WHEN 4 THEN 'R16' WHEN 5 THEN 'R32'
                              WHEN 6 THEN 'R64' WHEN 7 THEN 'R128' WHEN 16 THEN 'Round Robin' END,
                          'Round_' || CAST(coalesce(roundId, 0) AS VARCHAR)) END AS CATEGORY_ROUND,
       coalesce(nullif(trim(tournament.country.name), ''), nullif(trim(tournament.coutry.name), ''),
                nullif(trim(tournament.countryAcr), ''), nullif(trim(tournament.site), '')) AS CATEGORY_LOCATION
FROM o JOIN s ON o.result IS NOT DISTINCT FROM s.result AND o.p1_won = s.p1_won
WHERE o.p1_won IS NOT NULL
"""

IMPUTE_BEST_OF_SQL = f"""
WITH d AS (
  SELECT *, lower(trim(division)) AS div FROM tennis_records WHERE complete IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(division)), id ORDER BY fetched_at, fetched_for) = 1),
o AS (
  SELECT *, CASE WHEN match_winner IS NOT DISTINCT FROM player2Id THEN false
                 WHEN match_winner IS NULL OR match_winner = player1Id THEN true END AS p1_won
  FROM d),
s AS ({SET_SCORES_SQL}),
f AS (SELECT o.div, o.id, o.tournamentId, o.best_of, s.WSETS, s.LSETS, s.STATUS
      FROM o JOIN s ON o.result IS NOT DISTINCT FROM s.result AND o.p1_won = s.p1_won WHERE o.p1_won IS NOT NULL),
m AS (SELECT *, greatest(max(WSETS) OVER (PARTITION BY tournamentId, div),
                         max(LSETS) OVER (PARTITION BY tournamentId, div)) AS most FROM f)
SELECT div AS CATEGORY_DIVISION, id AS LABEL_SOURCE_MATCH_ID,
       CASE WHEN WSETS <= 2 AND LSETS <= 2 AND STATUS = 'COMPLETED' THEN 3
            ELSE coalesce(CAST(trunc(CASE WHEN regexp_full_match(trim(best_of), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                                          THEN TRY_CAST(trim(best_of) AS DOUBLE) END) AS INTEGER),
                          CAST(most AS INTEGER)) END AS best_of_sets
FROM m
"""

TENNIS_FIXTURES_FLAT_SQL = f"""
WITH u AS (
  SELECT *, lower(trim(division)) AS div FROM tennis_records
  WHERE complete IS NULL AND {_FIXTURE_DATE} BETWEEN DATE '2026-06-01' AND DATE '2026-06-05'
  QUALIFY row_number() OVER (PARTITION BY lower(trim(division)), id ORDER BY fetched_at, fetched_for) = 1)
SELECT id AS LABEL_SOURCE_MATCH_ID, {_FIXTURE_DATE} AS LABEL_DATE, div AS CATEGORY_DIVISION,
       coalesce(nullif(upper(trim(player1.name)), ''), 'UNKNOWN') AS SERIES_WINNER,
       coalesce(nullif(upper(trim(player2.name)), ''), 'UNKNOWN') AS SERIES_LOSER,
       CAST(h2h.player1AllWins AS DOUBLE) AS FEATURE_P1_H2H_WINS,
       CAST(h2h.player2AllWins AS DOUBLE) AS FEATURE_P2_H2H_WINS,
       'INCOMPLETE' AS CATEGORY_STATUS
FROM u
"""

DEDUPE_TENNIS_MATCHES_SQL = """
SELECT lower(trim(division)) AS division, id, fetched_for, result FROM tennis_records
QUALIFY row_number() OVER (PARTITION BY lower(trim(division)), id ORDER BY fetched_at, fetched_for) = 1
"""

MISSING_TOURNAMENTS_SQL = f"""
WITH dim AS (SELECT DISTINCT lower(trim(division)) AS division, tournament.id AS tournament_id
             FROM tennis_records WHERE complete IS NOT NULL AND tournament.id IS NOT NULL),
fx AS (SELECT DISTINCT CATEGORY_DIVISION AS division, tournamentId AS tournament_id
       FROM ({TENNIS_FIXTURES_FLAT_SQL.replace("'INCOMPLETE' AS CATEGORY_STATUS", "tournamentId")}) f)
SELECT division, tournament_id FROM fx
WHERE NOT EXISTS (SELECT 1 FROM dim WHERE dim.division = fx.division AND dim.tournament_id = fx.tournament_id)
"""

PENDING_FIXTURE_STATE_SQL = f"""
SELECT DATE '2026-06-01' AS run_date, CATEGORY_DIVISION AS division, LABEL_SOURCE_MATCH_ID AS fixture_id,
       LABEL_DATE AS fixture_date, player1Id AS player1_id, player2Id AS player2_id
FROM ({TENNIS_FIXTURES_FLAT_SQL.replace("'INCOMPLETE' AS CATEGORY_STATUS", "player1Id, player2Id")}) f
"""
