"""Building blocks of the DuckDB SQL that states what several jobs return.

The statements read the input tables as views named after them (tick_log,
fx_responses, ...). They restate the rules independently of the Spark code,
and the tests compare each job with its statement.
"""

ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"
WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"


def tick_time(json_col: str) -> str:
    """SQL for the tick time of a JSON object column: ISO-8601 text, offset applied, else NULL."""
    s = f"json_extract_string({json_col}, '$.timestamp')"
    return (
        f"CASE WHEN json_type({json_col}, '$.timestamp') = 'VARCHAR' AND regexp_matches({s}, '{ISO_DATETIME}') "
        f"THEN try_cast(CASE WHEN regexp_matches({s}, '{ISO_OFFSET}') THEN {s} ELSE {s} || '+00:00' END AS TIMESTAMPTZ) END"
    )


def fx_time(text: str) -> str:
    """SQL for a publication time like 'Tue, 02 Jan 2024 00:02:31 +0000', NULL when unparseable."""
    return (
        f"CASE WHEN regexp_matches({text}, '{WEEKDAY}') THEN "
        f"try_strptime(regexp_replace({text}, '{WEEKDAY}', ''), '%d %b %Y %H:%M:%S %z') END"
    )


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def number(json_col: str, path: str) -> str:
    """SQL for the number at a JSON path as DOUBLE, NULL unless it is a JSON number."""
    return (
        f"CASE WHEN json_type({json_col}, '{path}') IN {NUMBER_TYPES} "
        f"THEN CAST(json_extract({json_col}, '{path}') AS DOUBLE) END"
    )


CORE_TICKS_CTE = f"""
core_lines AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, feed, line
  FROM tick_log WHERE feed = 'core-usd'
),
core_obj AS (
  SELECT log_file, line_no,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j
  FROM core_lines
),
core_ticks AS (
  SELECT log_file, line_no,
         {tick_time('j')} AS "timestamp",
         {number('j', '$.bitcoin.usd')} AS BTC_usd,
         {number('j', '$.ethereum.usd')} AS ETH_usd
  FROM core_obj
)"""

FX_USABLE_CTE = f"""
fx_distinct AS (
  SELECT DISTINCT ON (fetch_id) * FROM fx_responses
),
fx_obj AS (
  SELECT fetch_id, base, requested_at, fetched_at, http_status, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM fx_distinct
),
fx_parsed AS (
  SELECT *,
         json_extract_string(j, '$.result') AS result,
         json_extract_string(j, '$.base_code') AS base_code,
         {fx_time("json_extract_string(j, '$.time_last_update_utc')")} AS published_at,
         {fx_time("json_extract_string(j, '$.time_next_update_utc')")} AS next_update_at
  FROM fx_obj
),
fx_usable AS (
  SELECT * FROM fx_parsed
  WHERE j IS NOT NULL AND result = 'success' AND base_code IS NOT NULL
    AND json_type(j, '$.rates') = 'OBJECT' AND published_at IS NOT NULL
),
usd_mad AS (
  SELECT fetch_id, published_at, {number('j', '$.rates.MAD')} AS rate
  FROM fx_usable WHERE base_code = 'USD' AND json_type(j, '$.rates.MAD') IN {NUMBER_TYPES}
),
usd_mad_day AS (
  SELECT {utc_day('published_at')} AS rate_date, arg_max(rate, (published_at, fetch_id)) AS rate
  FROM usd_mad GROUP BY 1
)"""


LOG_LINES_CTE = f"""
log_lines AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, feed, line FROM tick_log
),
log_obj AS (
  SELECT log_file, line_no, feed, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j
  FROM log_lines
),
log_parsed AS (
  SELECT *, CASE WHEN j IS NOT NULL THEN {tick_time('j')} END AS tick_time FROM log_obj
)"""

LONG_QUOTES_CTE = f"""
long_cfg AS (
  SELECT feed_id AS feed, list_distinct(asset_ids) AS asset_ids, list_distinct(vs_currencies) AS vs FROM feeds
),
quote_assets AS (
  SELECT p.log_file, p.line_no, p.feed, p.tick_time, p.j, unnest(f.asset_ids) AS asset_id, f.vs
  FROM log_parsed p JOIN long_cfg f USING (feed) WHERE p.j IS NOT NULL
),
quote_objs AS (
  SELECT *, json_extract(j, '$."' || asset_id || '"') AS aj FROM quote_assets
),
quote_cells AS (
  SELECT log_file, line_no, feed, tick_time, asset_id, aj, unnest(vs) AS currency
  FROM quote_objs WHERE json_type(aj) = 'OBJECT'
),
long_quotes AS (
  SELECT log_file, line_no, feed, tick_time, asset_id, currency,
         CASE WHEN json_type(aj, '$."' || currency || '"') IN {NUMBER_TYPES}
              THEN CAST(json_extract(aj, '$."' || currency || '"') AS DOUBLE) END AS price
  FROM quote_cells WHERE list_contains(json_keys(aj), currency)
)"""

RESPONSES_CTE = """
resp AS (
  SELECT DISTINCT ON (response_id) * FROM price_responses
),
resp_obj AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j FROM resp
),
resp_checked AS (
  SELECT *,
         CASE WHEN body IS NULL OR body = '' THEN 'no_body'
              WHEN j IS NULL THEN 'not_object'
              WHEN list_contains(json_keys(j), 'error') THEN 'error_key'
              WHEN list_contains(json_keys(j), 'status') THEN 'status_key'
              ELSE 'accepted' END AS reason
  FROM resp_obj
)"""

RATE_HISTORY_CTE = f"""
rate_entries AS (
  SELECT u.fetch_id, u.base_code AS base, u.published_at, u.next_update_at, x.k AS currency,
         json_type(u.j, '$.rates."' || x.k || '"') AS t,
         CAST(json_extract(u.j, '$.rates."' || x.k || '"') AS DOUBLE) AS rate
  FROM fx_usable u, unnest(json_keys(u.j, '$.rates')) AS x(k)
),
rate_history AS (
  SELECT base, currency, CAST(timezone('UTC', published_at) AS DATE) AS rate_date, rate, published_at, next_update_at
  FROM rate_entries WHERE t IN {NUMBER_TYPES}
  QUALIFY row_number() OVER (PARTITION BY base, currency, CAST(timezone('UTC', published_at) AS DATE)
                             ORDER BY published_at DESC, fetch_id DESC) = 1
)"""


ENRICHED_LATEST_CTE = """
latest_rate AS (
  SELECT rate, CAST(timezone('UTC', published_at) AS DATE) AS d
  FROM usd_mad ORDER BY published_at DESC, fetch_id DESC LIMIT 1
),
enriched AS (
  SELECT t."timestamp", t.BTC_usd, t.ETH_usd, l.rate AS RATE, t.ETH_usd * l.rate AS ETH_MAD,
         t.BTC_usd * l.rate AS BTC_MAD, strftime(l.d, '%Y-%m-%d') AS EXCH_time, t.log_file, t.line_no
  FROM core_ticks t LEFT JOIN latest_rate l ON CAST(timezone('UTC', t."timestamp") AS DATE) = l.d
),
target_mark AS (
  SELECT max("timestamp") AS m FROM loaded_prices
),
staged AS (
  SELECT e.* FROM enriched e, target_mark
  WHERE e."timestamp" IS NOT NULL AND (target_mark.m IS NULL OR e."timestamp" > target_mark.m)
),
staged_once AS (
  SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY log_file, line_no) = 1
),
new_rows AS (
  SELECT * FROM staged_once
  WHERE "timestamp" NOT IN (SELECT "timestamp" FROM loaded_prices WHERE "timestamp" IS NOT NULL)
)"""

ENRICHED_HISTORY_CTE = """
enriched_history AS (
  SELECT t."timestamp", t.BTC_usd, t.ETH_usd, r.rate AS RATE, t.ETH_usd * r.rate AS ETH_MAD,
         t.BTC_usd * r.rate AS BTC_MAD, strftime(r.rate_date, '%Y-%m-%d') AS EXCH_time, t.log_file, t.line_no
  FROM core_ticks t LEFT JOIN usd_mad_day r ON CAST(timezone('UTC', t."timestamp") AS DATE) = r.rate_date
)"""


def path(*keys: str) -> str:
    """SQL for a JSON path of quoted keys; each argument is an SQL string expression."""
    return "'$' || " + " || ".join(f"'.\"' || {k} || '\"'" for k in keys)


FEED_CFG_CTE = """
feed_cfg AS (
  SELECT feed_id AS feed, list_distinct(asset_ids) AS asset_ids, list_distinct(vs_currencies) AS vs, poll_seconds
  FROM feeds
)"""
