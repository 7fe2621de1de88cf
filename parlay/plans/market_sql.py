"""Reference SQL for the market queries, used by the tests as an independent check.

Each constant is a DuckDB query over the landed tables registered as views
under their own names. It states what a query returns in plain SQL; the
Spark plans in :mod:`parlay.plans.market_queries` compute the same result
without global sorts or single-task steps.
"""

_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _num(col: str) -> str:
    v = f"CASE WHEN regexp_matches(trim({col}), '{_NUM}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE) END")


PARSED_BARS_SQL = f"""
SELECT fetch_id, upper(trim(symbol)) AS symbol, {_date('bar_date')} AS bar_date,
       {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
       {_num('close')} AS close, {_num('adjusted_close')} AS adjusted_close,
       {_num('volume')} AS volume, bar_date AS bar_date_text, fetched_at
FROM bar_records
"""

PARSE_PRICE_PAYLOADS_SQL = f"""
SELECT fetch_id, symbol, bar_date, open, high, low, close, adjusted_close, volume,
       (bar_date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND close IS NOT NULL AND adjusted_close IS NOT NULL AND volume IS NOT NULL) AS parse_ok
FROM ({PARSED_BARS_SQL}) p
"""

_BAR_FAILS = """(bar_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
   OR adjusted_close IS NULL OR volume IS NULL
   OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjusted_close <= 0 OR volume < 0
   OR high < greatest(open, close, low) OR low > least(open, close)
   OR NOT regexp_matches(symbol, '^[A-Z0-9.^/\\-]+$'))"""

ACCEPTED_BARS_SQL = f"""
WITH kept AS (
  SELECT * FROM ({PARSED_BARS_SQL}) p
  QUALIFY row_number() OVER (PARTITION BY symbol, trim(bar_date_text)
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1),
bad AS (SELECT DISTINCT symbol FROM kept WHERE {_BAR_FAILS})
SELECT symbol AS SERIES_SYMBOL, bar_date AS LABEL_DATE, open AS FEATURE_OPEN, high AS FEATURE_HIGH,
       low AS FEATURE_LOW, close AS FEATURE_CLOSE, adjusted_close AS FEATURE_ADJ_CLOSE,
       volume AS FEATURE_VOLUME
FROM kept WHERE symbol NOT IN (SELECT symbol FROM bad)
"""

CHECK_PRICE_BARS_SQL = f"""
WITH p AS ({PARSED_BARS_SQL}),
r AS (
  SELECT fetch_id, symbol, bar_date_text, 'null_field' AS rule FROM p
   WHERE bar_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR adjusted_close IS NULL OR volume IS NULL
  UNION ALL SELECT fetch_id, symbol, bar_date_text, 'bad_symbol' FROM p
   WHERE NOT coalesce(regexp_matches(symbol, '^[A-Z0-9.^/\\-]+$'), false)
  UNION ALL SELECT fetch_id, symbol, bar_date_text, 'nonpositive_price' FROM p
   WHERE coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjusted_close <= 0, false)
  UNION ALL SELECT fetch_id, symbol, bar_date_text, 'negative_volume' FROM p WHERE coalesce(volume < 0, false)
  UNION ALL SELECT fetch_id, symbol, bar_date_text, 'high_bound' FROM p
   WHERE coalesce(high < greatest(open, close, low), false)
  UNION ALL SELECT fetch_id, symbol, bar_date_text, 'low_bound' FROM p
   WHERE coalesce(low > least(open, close), false))
SELECT * FROM r
"""

PARSED_MACRO_SQL = f"""
SELECT fetch_id, series_id, {_date('obs_date')} AS obs_date,
       CASE WHEN regexp_matches(trim(value), '{_NUM}') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
       obs_date AS obs_date_text, fetched_at
FROM macro_records
"""

PARSE_MACRO_PAYLOADS_SQL = f"""
SELECT fetch_id, series_id, obs_date, value, isfinite(value) AS is_finite
FROM ({PARSED_MACRO_SQL}) p WHERE value IS NOT NULL
"""

ACCEPTED_MACRO_SQL = f"""
WITH kept AS (
  SELECT * FROM ({PARSED_MACRO_SQL}) p
  QUALIFY row_number() OVER (PARTITION BY series_id, trim(obs_date_text)
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1),
num AS (SELECT * FROM kept WHERE value IS NOT NULL),
bad AS (SELECT DISTINCT series_id FROM num
        WHERE obs_date IS NULL OR NOT isfinite(value)
           OR NOT regexp_matches(series_id, '^[A-Za-z0-9._\\-]+$'))
SELECT series_id AS SERIES_ID, obs_date AS LABEL_DATE, value AS FEATURE_VALUE
FROM num WHERE series_id NOT IN (SELECT series_id FROM bad)
"""

FILTER_OBSERVATION_WINDOW_SQL = f"""
SELECT * FROM ({ACCEPTED_MACRO_SQL}) a
WHERE LABEL_DATE BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
"""

QUARANTINE_FAILED_FETCHES_SQL = """
WITH a AS (
  SELECT *, CASE WHEN source = 'prices' THEN upper(trim(item_id)) ELSE item_id END AS item,
    (coalesce(length(trim(error_message)) > 0, false) OR coalesce(length(trim(note)) > 0, false)
     OR coalesce(length(trim(information)) > 0, false) OR status_code <> 200 OR record_count = 0) AS failed,
    CASE WHEN coalesce(length(trim(error_message)) > 0, false) THEN 'error'
         WHEN lower(coalesce(note, '')) LIKE '%rate%' OR lower(coalesce(note, '')) LIKE '%per minute%' THEN 'rate_limit'
         WHEN coalesce(length(trim(information)) > 0, false) THEN 'notice'
         WHEN status_code <> 200 THEN 'http_' || CAST(status_code AS VARCHAR)
         ELSE 'empty' END AS why
  FROM fetch_envelopes)
SELECT source, item AS item_id,
       arg_max(why, (requested_at, fetch_id)) AS reason, CAST(count(*) AS INTEGER) AS attempts
FROM a GROUP BY source, item HAVING bool_and(failed)
"""

SERIES_CATALOG_SQL = f"""
SELECT upper(SERIES_SYMBOL) AS symbol, count(*) AS n_rows, min(LABEL_DATE) AS first_date,
       max(LABEL_DATE) AS last_date
FROM ({ACCEPTED_BARS_SQL}) b GROUP BY 1
"""


def _lr(a: str, b: str) -> str:
    return f"CASE WHEN ({a}) > 0 AND ({b}) > 0 THEN ln(({a}) / ({b})) END"


_W = "OVER (PARTITION BY SERIES_SYMBOL ORDER BY LABEL_DATE)"

PRICE_RETURN_FEATURES_SQL = f"""
SELECT SERIES_SYMBOL, LABEL_DATE,
  {_lr('FEATURE_ADJ_CLOSE', 'FEATURE_CLOSE')} AS FEATURE_LOG_ADJ_CLOSE_TO_CLOSE_RETURN,
  {_lr('FEATURE_CLOSE', 'FEATURE_OPEN')} AS FEATURE_LOG_OPEN_TO_CLOSE_RETURN,
  {_lr('FEATURE_HIGH', 'FEATURE_LOW')} AS FEATURE_LOG_RANGE,
  {_lr('FEATURE_CLOSE', f'lag(FEATURE_CLOSE) {_W}')} AS FEATURE_LOG_CLOSE_RETURN,
  {_lr('FEATURE_ADJ_CLOSE', f'lag(FEATURE_ADJ_CLOSE) {_W}')} AS FEATURE_LOG_ADJ_CLOSE_RETURN,
  {_lr('FEATURE_OPEN', f'lag(FEATURE_CLOSE) {_W}')} AS FEATURE_LOG_OPEN_GAP_RETURN,
  {_lr('FEATURE_VOLUME', f'lag(FEATURE_VOLUME) {_W}')} AS FEATURE_LOG_VOLUME_RETURN,
  {_lr('FEATURE_VOLUME * FEATURE_ADJ_CLOSE', f'lag(FEATURE_VOLUME * FEATURE_ADJ_CLOSE) {_W}')}
    AS FEATURE_LOG_ADJ_DOLLAR_VOLUME_RETURN,
  CASE WHEN FEATURE_VOLUME * FEATURE_ADJ_CLOSE > 0 THEN ln(FEATURE_VOLUME * FEATURE_ADJ_CLOSE) END
    AS FEATURE_LOG_ADJ_DOLLAR_VOLUME
FROM ({ACCEPTED_BARS_SQL}) b
"""

FORWARD_EXCESS_TARGETS_SQL = f"""
WITH b AS ({ACCEPTED_BARS_SQL}),
m AS ({ACCEPTED_MACRO_SQL}),
hz AS (SELECT unnest([5, 21]) AS horizon),
raw AS (
  SELECT b.SERIES_SYMBOL, b.LABEL_DATE, hz.horizon,
    lead(b.LABEL_DATE, hz.horizon) OVER (PARTITION BY b.SERIES_SYMBOL, hz.horizon ORDER BY b.LABEL_DATE)
      AS LABEL_TARGET_DATE,
    {_lr('lead(b.FEATURE_ADJ_CLOSE, hz.horizon) OVER (PARTITION BY b.SERIES_SYMBOL, hz.horizon ORDER BY b.LABEL_DATE)', 'b.FEATURE_ADJ_CLOSE')}
      AS TARGET_RAW_LOG_RETURN
  FROM b CROSS JOIN hz),
base AS (
  SELECT r.*, coalesce(k.TARGET_RAW_LOG_RETURN, 0)
         + coalesce(h.FEATURE_VALUE * (0.01 / 252) * r.horizon, 0) + 0.0 * r.horizon
           AS TARGET_BASELINE_LOG_RETURN
  FROM raw r
  LEFT JOIN raw k ON k.SERIES_SYMBOL = 'BMK' AND k.LABEL_DATE = r.LABEL_DATE AND k.horizon = r.horizon
  LEFT JOIN m h ON h.SERIES_ID = 'RATE3M' AND h.LABEL_DATE = r.LABEL_DATE)
SELECT SERIES_SYMBOL, LABEL_DATE, horizon, LABEL_TARGET_DATE, TARGET_RAW_LOG_RETURN,
       TARGET_BASELINE_LOG_RETURN, TARGET_RAW_LOG_RETURN - TARGET_BASELINE_LOG_RETURN AS TARGET_EXCESS_LOG_RETURN
FROM base
"""

POSITIVE_QUANTILE_EDGES_SQL = f"""
WITH t AS ({FORWARD_EXCESS_TARGETS_SQL}),
pos AS (SELECT horizon, TARGET_EXCESS_LOG_RETURN AS x FROM t
        WHERE isfinite(TARGET_EXCESS_LOG_RETURN) AND TARGET_EXCESS_LOG_RETURN > 0),
q AS (SELECT horizon, quantile_cont(x, [1/9, 2/9, 3/9, 4/9, 5/9, 6/9, 7/9, 8/9]) AS e FROM pos GROUP BY horizon)
SELECT horizon, CAST(i AS INTEGER) AS edge_index, e[i] AS edge
FROM q, range(1, 9) r(i)
"""

CALENDAR_CATEGORIES_SQL = f"""
WITH d AS (
  SELECT {_date('bar_date')} AS LABEL_DATE FROM bar_records
  UNION SELECT CAST(to_timestamp(date_unix) AT TIME ZONE 'UTC' AS DATE) FROM football_rows)
SELECT LABEL_DATE, CAST(year(LABEL_DATE) AS INTEGER) AS CATEGORY_YEAR,
       CAST(month(LABEL_DATE) AS INTEGER) AS CATEGORY_MONTH,
       CAST(weekofyear(LABEL_DATE) AS INTEGER) AS CATEGORY_ISO_WEEK,
       CAST(year(LABEL_DATE) + CASE WHEN month(LABEL_DATE) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS CATEGORY_SEASON_AUG
FROM d WHERE LABEL_DATE IS NOT NULL
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'bar_records' AS table_name, concat_ws('|', upper(trim(symbol)), bar_date) AS key_text FROM bar_records
  UNION ALL SELECT 'macro_records', concat_ws('|', series_id, obs_date) FROM macro_records
  UNION ALL SELECT 'football_rows', CAST(id AS VARCHAR) FROM football_rows WHERE id IS NOT NULL)
SELECT table_name, key_text, count(*) AS n FROM k GROUP BY ALL HAVING count(*) > 1
"""

CHECK_MACRO_SERIES_SQL = f"""
WITH p AS ({PARSE_MACRO_PAYLOADS_SQL})
SELECT fetch_id, series_id, obs_date, 'null_date' AS rule FROM p WHERE obs_date IS NULL
UNION ALL
SELECT fetch_id, series_id, obs_date, 'bad_series_id' FROM p
WHERE NOT coalesce(regexp_full_match(series_id, '[A-Za-z0-9._\\-]+'), false)
UNION ALL
SELECT fetch_id, series_id, obs_date, 'not_finite' FROM p WHERE NOT is_finite
"""

ANCHOR_BMK_RETURNS_SQL = f"""
WITH b AS ({ACCEPTED_BARS_SQL}),
c AS (SELECT LABEL_DATE, {_lr('FEATURE_ADJ_CLOSE', f'lag(FEATURE_ADJ_CLOSE) {_W}')} AS r
      FROM b WHERE SERIES_SYMBOL = 'BMK'),
d AS (SELECT DISTINCT LABEL_DATE FROM b)
SELECT d.LABEL_DATE, c.r AS FEATURE_ANCHOR_BMK_LOG_RETURN, c.r * c.r AS FEATURE_ANCHOR_BMK_LOG_RETURN_SQUARED
FROM d LEFT JOIN c USING (LABEL_DATE)
"""

MACRO_RATE3M_RETURNS_SQL = f"""
WITH m AS ({ACCEPTED_MACRO_SQL}),
c AS (SELECT SERIES_ID, LABEL_DATE,
             {_lr('FEATURE_VALUE', 'lag(FEATURE_VALUE) OVER (PARTITION BY SERIES_ID ORDER BY LABEL_DATE)')} AS r
      FROM m),
d AS (SELECT DISTINCT LABEL_DATE FROM m)
SELECT d.LABEL_DATE, c.r AS FEATURE_FRED_RATE3M_LOG_RETURN, c.r * c.r AS FEATURE_FRED_RATE3M_LOG_RETURN_SQUARED
FROM d LEFT JOIN (SELECT * FROM c WHERE SERIES_ID = 'RATE3M') c USING (LABEL_DATE)
"""


QUANTILE_BUCKET_TARGETS_SQL = f"""
WITH t AS ({FORWARD_EXCESS_TARGETS_SQL}),
e AS ({POSITIVE_QUANTILE_EDGES_SQL}),
c AS (SELECT t.SERIES_SYMBOL, t.LABEL_DATE, t.horizon, t.TARGET_EXCESS_LOG_RETURN AS x,
             count(e.edge) FILTER (WHERE e.edge <= t.TARGET_EXCESS_LOG_RETURN) AS above
      FROM t LEFT JOIN e ON e.horizon = t.horizon
      GROUP BY t.SERIES_SYMBOL, t.LABEL_DATE, t.horizon, t.TARGET_EXCESS_LOG_RETURN),
k AS (SELECT *, CASE WHEN x IS NULL OR NOT isfinite(x) THEN -1 WHEN x <= 0 THEN 0
                     ELSE least(9, 1 + above) END AS b FROM c)
SELECT SERIES_SYMBOL, LABEL_DATE, horizon, CAST(b AS SMALLINT) AS TARGET_TYPE,
       CASE WHEN b = 0 THEN 'LTE_0' WHEN b > 0 THEN 'POS_Q' || lpad(CAST(b AS VARCHAR), 2, '0') END AS TARGET_CLASS,
       CAST(CASE WHEN b = 0 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_00,
       CAST(CASE WHEN b = 1 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_01,
       CAST(CASE WHEN b = 2 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_02,
       CAST(CASE WHEN b = 3 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_03,
       CAST(CASE WHEN b = 4 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_04,
       CAST(CASE WHEN b = 5 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_05,
       CAST(CASE WHEN b = 6 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_06,
       CAST(CASE WHEN b = 7 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_07,
       CAST(CASE WHEN b = 8 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_08,
       CAST(CASE WHEN b = 9 THEN 1 ELSE 0 END AS TINYINT) AS TARGET_BUCKET_09
FROM k
"""

SPLIT_BY_DATE_SQL = f"""
WITH t AS (SELECT SERIES_SYMBOL, LABEL_DATE FROM ({FORWARD_EXCESS_TARGETS_SQL}) f
           WHERE horizon = 5 AND SERIES_SYMBOL <> 'BMK' AND isfinite(TARGET_EXCESS_LOG_RETURN)),
d AS (SELECT DISTINCT LABEL_DATE FROM t),
r AS (SELECT LABEL_DATE, row_number() OVER (ORDER BY LABEL_DATE) - 1 AS i, count(*) OVER () AS n FROM d),
c AS (SELECT LABEL_DATE AS cut FROM r WHERE i = least(CAST(floor(n * 0.8) AS BIGINT), n - 1))
SELECT SERIES_SYMBOL, LABEL_DATE, LABEL_DATE >= (SELECT cut FROM c) AS is_test FROM t
"""

# Columns of the landed feeds that the profile covers, in table order.
PROFILED_COLUMNS = {
    "bar_records": ["fetch_id", "symbol", "bar_date", "open", "high", "low", "close", "adjusted_close", "volume",
                    "fetched_at"],
    "macro_records": ["fetch_id", "series_id", "obs_date", "value", "fetched_at"],
    "football_rows": ["season_id", "league_name", "page", "fetched_at", "id", "date_unix", "status", "season",
                      "home_name", "away_name", "homeID", "awayID", "homeGoalCount", "awayGoalCount",
                      "ht_goals_team_a", "ht_goals_team_b", "team_a_shots", "team_b_shots"],
    "tennis_records": ["fetched_for", "division", "fetched_at", "id", "date", "result", "match_winner", "best_of",
                       "complete", "player1Id", "player2Id", "tournamentId", "roundId", "seed1", "seed2", "player1",
                       "player2", "round", "h2h", "tournament"],
    "game_lines": ["file_name", "line_no", "line"],
}

DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, count(\"{col}\") AS non_null, "
    f"count(DISTINCT \"{col}\") AS distinct_values FROM {table}"
    for table, cols in PROFILED_COLUMNS.items() for col in cols)

REJECTED_MACRO_SERIES_SQL = f"""
WITH kept AS (
  SELECT *, trim(obs_date_text) AS dk FROM ({PARSED_MACRO_SQL}) p
  QUALIFY row_number() OVER (PARTITION BY series_id, trim(obs_date_text) ORDER BY fetched_at DESC, fetch_id DESC) = 1),
num AS (
  SELECT *, CASE WHEN NOT coalesce(regexp_matches(series_id, '^[A-Za-z0-9._\\-]+$'), false) THEN 'bad_series_id'
                 WHEN obs_date IS NULL THEN 'invalid_date'
                 WHEN NOT isfinite(value) THEN 'not_finite' END AS reason
  FROM kept WHERE value IS NOT NULL),
bad AS (SELECT series_id, arg_min(reason, struct_pack(dk := dk, fid := fetch_id)) AS reason
        FROM num WHERE reason IS NOT NULL GROUP BY series_id),
empty AS (SELECT series_id, 'no_values' AS reason FROM kept GROUP BY series_id HAVING count(value) = 0)
SELECT series_id, reason FROM bad
UNION ALL
SELECT series_id, reason FROM empty
"""

REJECTED_PRICE_SYMBOLS_SQL = f"""
WITH kept AS (
  SELECT *, trim(bar_date_text) AS dk FROM ({PARSED_BARS_SQL}) p
  QUALIFY row_number() OVER (PARTITION BY symbol, trim(bar_date_text) ORDER BY fetched_at DESC, fetch_id DESC) = 1),
r AS (
  SELECT symbol, dk, fetch_id,
         CASE WHEN bar_date IS NULL THEN 'invalid_date'
              WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adjusted_close IS NULL
                   OR volume IS NULL THEN 'unparsed_number'
              WHEN coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjusted_close <= 0, false)
                THEN 'nonpositive_price'
              WHEN coalesce(volume < 0, false) THEN 'negative_volume'
              WHEN coalesce(high < greatest(open, close, low), false) THEN 'high_bound'
              WHEN coalesce(low > least(open, close), false) THEN 'low_bound'
              WHEN NOT coalesce(regexp_full_match(symbol, '[A-Z0-9.^/\\-]+'), false) THEN 'bad_symbol' END AS reason
  FROM kept)
SELECT symbol, arg_min(reason, struct_pack(dk := dk, fid := fetch_id)) AS reason, count(*) AS bad_rows
FROM r WHERE reason IS NOT NULL GROUP BY symbol
"""

PRICE_REVISIONS_SQL = f"""
WITH d AS (
  SELECT symbol, bar_date, min(adjusted_close) AS low, max(adjusted_close) AS high,
         count(DISTINCT adjusted_close) > 1 AS revised
  FROM ({PARSE_PRICE_PAYLOADS_SQL}) p WHERE parse_ok AND adjusted_close > 0 GROUP BY ALL),
r AS (
  SELECT symbol, count(*) AS revised_dates, min(bar_date) AS first_revised, max(bar_date) AS last_revised,
         max(high / low - 1) AS max_change
  FROM d WHERE revised GROUP BY symbol)
SELECT r.*, (SELECT count(*) FROM d WHERE d.symbol = r.symbol AND d.bar_date < r.first_revised) AS stale_dates
FROM r
"""
