"""Report jobs over the log, the price requests, the exchange rates and the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas, session
from tickflow.operators import logstats, market, rates, requests, responses, target, ticks
from tickflow.plans import inputs
from tickflow.plans.statements import (
    CORE_TICKS_CTE, ENRICHED_HISTORY_CTE, FX_USABLE_CTE, LOG_LINES_CTE, LONG_QUOTES_CTE, NUMBER_TYPES, RATE_HISTORY_CTE, RESPONSES_CTE,
)
from tickflow.plans.statements import FEED_CFG_CTE, path
from tickflow.plans.statements import number as number_sql
from tickflow.plans.statements import tick_time as tick_time_sql
from tickflow.sources import files, tables


# --- the raw log --------------------------------------------------------------------------

def run_read_tick_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the raw log: validity, tick time and the nested price map."""
    return ticks.read_tick_log(inputs.lines(spark, root))


def run_flatten_quotes_long(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per line, configured asset and configured quote currency."""
    return inputs.quotes(spark, root)


def run_infer_tick_schema(spark: SparkSession, root: str) -> DataFrame:
    """Field paths the log carries per feed, with line counts and the widest value type."""
    return logstats.infer_schema(inputs.lines(spark, root))


def routed_write(df: DataFrame, route, path: str, name: str) -> dict:
    """Write rows split by a route column in one pass; returns per-route counts from the write."""
    obs = Observation(name)
    observed = df.withColumn("route", route).observe(
        obs,
        F.count_if(F.col("route") == "quarantine").alias("quarantined"),
        F.count_if(F.col("route") == "sound").alias("sound"),
    )
    files.write_parquet(observed, path, "route")
    return dict(obs.get)


def quarantined(written: DataFrame, path: str) -> DataFrame:
    """The quarantined rows of a routed dataset; none if every row was sound."""
    schema = written.schema.add("route", "string")
    return files.read_parquet(written.sparkSession, path, schema).where("route = 'quarantine'").drop("route")


def run_quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Route lines that cannot become ticks to a quarantine table and sound lines onward, in one pass."""
    out = session.work_dir(spark, "lines-by-route")
    status = ticks.with_line_status(inputs.lines(spark, root))
    route = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("sound"))
    status = status.select("log_file", "line_no", "feed", "reason", "line")
    routed_write(status, route, out, "bad-lines")
    return quarantined(status, out)


def run_dedupe_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed and tick time with how many lines carried it."""
    return ticks.dedupe_ticks(inputs.lines(spark, root))


def run_duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition in the log per feed and tick day."""
    return logstats.duplicate_report(tables.table(spark, root, "tick_log"))


def run_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Lines logged in a file more than an hour after their tick."""
    return logstats.late_lines(inputs.lines(spark, root))


def run_feed_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return logstats.feed_daily_stats(inputs.lines(spark, root), tables.feed_config(spark, root))


def run_poll_gaps(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    return logstats.poll_gaps(inputs.lines(spark, root, distinct=False), tables.feed_config(spark, root), factor)


def run_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    return logstats.feed_coverage(inputs.lines(spark, root), tables.feed_config(spark, root))


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return logstats.schema_drift(inputs.lines(spark, root), tables.feed_config(spark, root))


def run_delisted_asset_quotes(spark: SparkSession, root: str) -> DataFrame:
    assets = tables.dimension(tables.table(spark, root, "assets"))
    return logstats.delisted_quotes(inputs.lines(spark, root), assets)


def run_approx_distinct_ticks(spark: SparkSession, root: str) -> DataFrame:
    return logstats.approx_distinct_ticks(inputs.lines(spark, root))


# --- price requests -----------------------------------------------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return tables.responses(tables.table(spark, root, "price_responses"))


def run_validate_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.validate(_responses(spark, root))


def run_error_response_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return requests.error_breakdown(_responses(spark, root))


def run_error_streaks(spark: SparkSession, root: str, min_run: int = 3) -> DataFrame:
    return requests.error_streaks(_responses(spark, root), min_run)


def run_response_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    return requests.latency_daily(_responses(spark, root))


def run_feed_latency_alerts(spark: SparkSession, root: str, factor: float = 2.0) -> DataFrame:
    """Ten-minute windows in which a feed answered much more slowly than over the day before."""
    return requests.latency_alerts(_responses(spark, root), factor)


# --- exchange rates -----------------------------------------------------------------------

def run_latest_rate_per_day(spark: SparkSession, root: str) -> DataFrame:
    return rates.latest_rate_per_day(inputs.usable_fx(spark, root))


def run_fx_publications(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_publications(inputs.usable_fx(spark, root))


def run_fx_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per usable exchange-rate answer: pair, rate, publication time and next update."""
    return rates.fx_records(inputs.fx(spark, root))


def run_quarantine_fx_responses(spark: SparkSession, root: str) -> DataFrame:
    """Route exchange-rate answers that cannot give a MAD rate to a quarantine table, in one pass."""
    out = session.work_dir(spark, "fx-by-route")
    checked = rates.quarantine_reason(inputs.fx(spark, root))
    route = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("sound"))
    cols = ["fetch_id", "base", "requested_at", "fetched_at", "http_status", "body", "reason"]
    checked = checked.select(*cols)
    routed_write(checked, route, out, "fx-quarantine")
    return quarantined(checked, out).select("fetch_id", "base", "http_status", "reason")


def run_fx_missing_days(spark: SparkSession, root: str, first_day: str = "2024-01-01",
                        last_day: str = "2024-02-29") -> DataFrame:
    fetched = tables.fetches(tables.table(spark, root, "fx_responses"))
    return rates.fx_missing_days(inputs.usable_fx(spark, root), fetched, first_day, last_day)


def run_fx_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_rate_changes(rates.latest_rate_per_day(inputs.usable_fx(spark, root)))


def run_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    return rates.cross_rates(rates.latest_rate_per_day(inputs.usable_fx(spark, root)), "USD")


# --- market views -------------------------------------------------------------------------

def run_daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    days = rates.day_rates(inputs.usable_fx(spark, root), "USD", schemas.CORE_TARGET)
    return market.daily_summary(inputs.quotes(spark, root), days)


def run_hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    return market.candles_of(inputs.counted_quotes(spark, root), F.col("span"))


def run_cross_feed_divergence(spark: SparkSession, root: str, min_spread: float = 0.0) -> DataFrame:
    return market.cross_feed_divergence(inputs.quotes(spark, root, distinct=False), min_spread)


def run_stuck_quotes(spark: SparkSession, root: str, min_run: int = 10) -> DataFrame:
    return market.stuck_quotes(inputs.counted_quotes(spark, root), min_run)


def run_approx_daily_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_daily_quantiles(inputs.quotes(spark, root))


def run_reference_prices_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One price per asset and hour that no single feed decides."""
    history = rates.latest_rate_per_day(inputs.usable_fx(spark, root)).where(F.col("base") == "USD")
    feeds = tables.feed_config(spark, root)
    return market.reference_prices(ticks.quote_lists(inputs.lines(spark, root, distinct=False), feeds), feeds, history)


def run_daily_return_volatility(spark: SparkSession, root: str) -> DataFrame:
    return market.daily_volatility(inputs.counted_quotes(spark, root, lambda q: (q["currency"] == "usd") & (q["price"] > 0), "day"))


def run_asset_correlations(spark: SparkSession, root: str) -> DataFrame:
    return market.asset_correlations(run_daily_price_summary(spark, root))


def run_implied_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rates implied by quotes of one asset in two currencies, beside the published ones."""
    pairs = ticks.currency_pairs(inputs.lines(spark, root, distinct=False), tables.feed_config(spark, root))
    return market.implied_rates(pairs, run_cross_rates(spark, root))


# --- the target table ---------------------------------------------------------------------

def _target(spark: SparkSession, root: str) -> DataFrame:
    return tables.table(spark, root, "loaded_prices")


def run_target_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return target.high_water_mark(_target(spark, root))


def run_target_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return target.duplicate_keys(_target(spark, root))


def run_reconcile_target(spark: SparkSession, root: str) -> DataFrame:
    return target.reconcile(inputs.enriched_history(spark, root), _target(spark, root))


def run_repair_target_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Repair conversions of target rows loaded before their day's rate, as a new version of the table."""
    out = session.work_dir(spark, "target-repaired")
    days = rates.day_rates(inputs.usable_fx(spark, root), "USD", schemas.CORE_TARGET)
    obs = Observation("repair")
    fixed = target.repair_conversions(_target(spark, root), days).observe(
        obs, F.count_if("repaired").alias("rows_repaired"), F.count(F.lit(1)).alias("rows")
    )
    files.write_parquet(fixed.select(*schemas.ENRICHED_COLUMNS), out)
    inputs.log.info("repair: %s", dict(obs.get))
    return spark.read.parquet(out)


def run_quote_anomaly_model(spark: SparkSession, root: str, train_until: str = "2024-02-15",
                            threshold: float = 8.0) -> DataFrame:
    """Learn per-series return behaviour on ticks before ``train_until`` and score the ticks after it."""
    from tickflow.operators import anomaly

    rets = anomaly.returns_of(inputs.counted_quotes(spark, root))
    cut = F.to_timestamp(F.lit(train_until))
    model = anomaly.fit(rets.where(F.col("tick_time") < cut))
    return anomaly.score(rets.where(F.col("tick_time") >= cut), model, threshold)


# --- DuckDB statements of what the reports return (see statements) ----------------------

VALIDATED_RESPONSES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, feed, reason = 'accepted' AS accepted, reason FROM resp_checked
"""

ERROR_RESPONSE_BREAKDOWN_SQL = f"""
WITH {RESPONSES_CTE}
SELECT feed, CAST(timezone('UTC', requested_at) AS DATE) AS request_date, http_status, reason, count(*) AS responses
FROM resp_checked GROUP BY ALL
"""

RATE_HISTORY_SQL = f"""
WITH {FX_USABLE_CTE}, {RATE_HISTORY_CTE}
SELECT * FROM rate_history
"""

FX_PUBLICATIONS_SQL = f"""
WITH {FX_USABLE_CTE},
numeric_counts AS (
  SELECT u.fetch_id, count(*) FILTER (WHERE json_type(u.j, '$.rates."' || x.k || '"') IN {NUMBER_TYPES}) AS n
  FROM fx_usable u, unnest(json_keys(u.j, '$.rates')) AS x(k) GROUP BY u.fetch_id
),
mad AS (
  SELECT fetch_id, {number_sql('j', '$.rates.MAD')} AS mad FROM fx_usable
)
SELECT u.base_code AS base, u.published_at, count(*) AS fetches, min(u.fetched_at) AS first_fetched_at,
       max(u.fetched_at) AS last_fetched_at, CAST(max(coalesce(c.n, 0)) AS INTEGER) AS currencies,
       arg_max(m.mad, u.fetch_id) FILTER (WHERE m.mad IS NOT NULL) AS mad_rate
FROM fx_usable u LEFT JOIN numeric_counts c USING (fetch_id) JOIN mad m USING (fetch_id)
GROUP BY 1, 2
"""

QUARANTINED_FX_SQL = f"""
WITH {FX_USABLE_CTE},
checked AS (
  SELECT fetch_id, base, http_status,
         CASE WHEN body IS NULL OR body = '' THEN 'no_body'
              WHEN j IS NULL THEN 'not_json'
              WHEN result IS NULL OR result <> 'success' THEN 'error_result'
              WHEN published_at IS NULL THEN 'bad_time'
              WHEN coalesce(json_type(j, '$.rates') <> 'OBJECT', true)
                   OR coalesce(json_type(j, '$.rates.MAD') NOT IN {NUMBER_TYPES}, true) THEN 'missing_target'
         END AS reason
  FROM fx_parsed
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

FX_MISSING_DAYS_SQL = f"""
WITH {FX_USABLE_CTE},
bases AS (SELECT DISTINCT base_code AS base FROM fx_usable),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY) AS t(d)),
pub AS (SELECT DISTINCT base_code AS base, CAST(timezone('UTC', published_at) AS DATE) AS d FROM fx_usable),
fetches AS (
  SELECT base, CAST(timezone('UTC', requested_at) AS DATE) AS d, count(DISTINCT fetch_id) AS n FROM fx_responses GROUP BY 1, 2
)
SELECT b.base, days.d AS missing_date, coalesce(f.n, 0) AS fetches_that_day
FROM bases b CROSS JOIN days
LEFT JOIN pub ON pub.base = b.base AND pub.d = days.d
LEFT JOIN fetches f ON f.base = b.base AND f.d = days.d
WHERE pub.d IS NULL
"""

FX_RATE_CHANGES_SQL = f"""
WITH {FX_USABLE_CTE}, {RATE_HISTORY_CTE},
w AS (
  SELECT base, currency, rate_date, rate,
         lag(rate_date) OVER (PARTITION BY base, currency ORDER BY rate_date) AS prev_rate_date,
         lag(rate) OVER (PARTITION BY base, currency ORDER BY rate_date) AS prev_rate
  FROM rate_history
)
SELECT *, CASE WHEN prev_rate <> 0 THEN rate / prev_rate - 1 END AS change,
       CAST(rate_date - prev_rate_date AS INTEGER) AS gap_days
FROM w
"""

CROSS_RATES_SQL = f"""
WITH {FX_USABLE_CTE}, {RATE_HISTORY_CTE},
usd AS (SELECT rate_date, currency, rate FROM rate_history WHERE base = 'USD')
SELECT a.rate_date, a.currency AS from_currency, b.currency AS to_currency, b.rate / a.rate AS rate
FROM usd a JOIN usd b ON a.rate_date = b.rate_date AND a.currency <> b.currency
WHERE a.rate <> 0
"""

TARGET_HIGH_WATER_MARK_SQL = """
SELECT max("timestamp") AS mark, count(*) AS target_rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps
FROM loaded_prices
"""

TARGET_DUPLICATE_KEYS_SQL = """
SELECT "timestamp", copies, versions FROM (
  SELECT "timestamp", sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM loaded_prices WHERE "timestamp" IS NOT NULL
        GROUP BY "timestamp", BTC_usd, ETH_usd, RATE, ETH_MAD, BTC_MAD, EXCH_time) GROUP BY 1
) WHERE copies > 1
"""

DISTINCT_TARGET_ROWS_SQL = """
SELECT DISTINCT "timestamp", BTC_usd, ETH_usd, RATE, ETH_MAD, BTC_MAD, EXCH_time FROM loaded_prices
"""

TARGET_TABLE_SQL = """
SELECT "timestamp", BTC_usd, ETH_usd, RATE, ETH_MAD, BTC_MAD, EXCH_time FROM loaded_prices
"""

LONG_QUOTES_SQL = f"""
WITH {LOG_LINES_CTE}, {LONG_QUOTES_CTE}
SELECT * FROM long_quotes
"""

DEDUPED_TICKS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT feed, tick_time, count(*) AS copies, count(DISTINCT line) AS distinct_texts,
       arg_min(log_file, (log_file, line_no)) AS log_file, arg_min(line_no, (log_file, line_no)) AS line_no,
       arg_min(line, (log_file, line_no)) AS line
FROM log_parsed WHERE j IS NOT NULL AND tick_time IS NOT NULL GROUP BY 1, 2
"""

LATE_LINES_SQL = f"""
WITH {LOG_LINES_CTE},
h AS (
  SELECT log_file, line_no, feed, tick_time,
         CAST(regexp_extract(log_file, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)
           + to_hours(CAST(regexp_extract(log_file, '-(\\d{{2}})(-retry)?\\.jsonl$', 1) AS INTEGER)) AS fh,
         date_trunc('hour', timezone('UTC', tick_time)) AS th
  FROM log_parsed WHERE j IS NOT NULL AND tick_time IS NOT NULL
)
SELECT log_file, line_no, feed, tick_time, timezone('UTC', fh) AS file_hour,
       CAST(floor(epoch(fh - th) / 3600) AS INTEGER) AS lateness_hours, ends_with(log_file, '-retry.jsonl') AS is_retry
FROM h WHERE fh > th + INTERVAL 1 HOUR
"""

HOURLY_CANDLES_SQL = f"""
WITH {LOG_LINES_CTE}, {LONG_QUOTES_CTE},
one AS (
  SELECT feed, asset_id, currency, tick_time, arg_min(price, (log_file, line_no)) AS price
  FROM long_quotes WHERE tick_time IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT feed, asset_id, currency, timezone('UTC', date_trunc('hour', timezone('UTC', tick_time))) AS hour_start,
       arg_min(price, tick_time) AS open, max(price) AS high, min(price) AS low, arg_max(price, tick_time) AS close,
       count(*) AS quotes
FROM one GROUP BY 1, 2, 3, 4
"""

DAILY_PRICE_SUMMARY_SQL = f"""
WITH {LOG_LINES_CTE}, {LONG_QUOTES_CTE}, {FX_USABLE_CTE},
q AS (SELECT *, CAST(timezone('UTC', tick_time) AS DATE) AS trade_date FROM long_quotes
      WHERE currency = 'usd' AND tick_time IS NOT NULL AND price IS NOT NULL),
g AS (
  SELECT asset_id, trade_date, arg_min(price, (tick_time, log_file, line_no)) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, (tick_time, log_file, line_no)) AS close, count(*) AS quotes,
         count(DISTINCT feed) AS feeds
  FROM q GROUP BY 1, 2
)
SELECT g.*, g.close * r.rate AS close_mad FROM g LEFT JOIN usd_mad_day r ON r.rate_date = g.trade_date
"""

RESPONSE_LATENCY_DAILY_SQL = f"""
WITH {RESPONSES_CTE},
l AS (SELECT feed, CAST(timezone('UTC', requested_at) AS DATE) AS request_date, fetched_at,
             (epoch_us(fetched_at) - epoch_us(requested_at)) / 1000.0 AS ms FROM resp)
SELECT feed, request_date, count(ms) AS responses,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms,
       count(*) FILTER (WHERE fetched_at IS NULL) AS timeouts
FROM l GROUP BY 1, 2
"""

RECONCILED_TARGET_SQL = f"""
WITH {CORE_TICKS_CTE}, {FX_USABLE_CTE}, {ENRICHED_HISTORY_CTE},
s AS (SELECT * FROM enriched_history WHERE "timestamp" IS NOT NULL),
t AS (SELECT * FROM loaded_prices WHERE "timestamp" IS NOT NULL),
sc AS (SELECT "timestamp", count(*) AS n FROM s GROUP BY 1),
tc AS (SELECT "timestamp", count(*) AS n FROM t GROUP BY 1),
matched AS (
  SELECT DISTINCT s."timestamp" FROM s JOIN t ON s."timestamp" = t."timestamp"
   AND s.BTC_usd IS NOT DISTINCT FROM t.BTC_usd AND s.ETH_usd IS NOT DISTINCT FROM t.ETH_usd
),
j AS (
  SELECT coalesce(sc."timestamp", tc."timestamp") AS "timestamp", coalesce(sc.n, 0) AS source_rows,
         coalesce(tc.n, 0) AS target_rows, m."timestamp" IS NOT NULL AS is_matched
  FROM sc FULL JOIN tc ON sc."timestamp" = tc."timestamp"
  LEFT JOIN matched m ON m."timestamp" = coalesce(sc."timestamp", tc."timestamp")
)
SELECT "timestamp", 'missing' AS status, source_rows, target_rows FROM j WHERE source_rows > 0 AND target_rows = 0
UNION ALL SELECT "timestamp", 'extra', source_rows, target_rows FROM j WHERE target_rows > 0 AND source_rows = 0
UNION ALL SELECT "timestamp", 'repeated', source_rows, target_rows FROM j WHERE target_rows > 1
UNION ALL SELECT "timestamp", 'price_mismatch', source_rows, target_rows FROM j
  WHERE source_rows > 0 AND target_rows > 0 AND NOT is_matched
"""

REPAIRED_TARGET_SQL = f"""
WITH {FX_USABLE_CTE},
j AS (
  SELECT p.*, r.rate AS day_rate, r.rate_date,
         p.RATE IS NULL AND p."timestamp" IS NOT NULL AND r.rate IS NOT NULL AS fix
  FROM loaded_prices p LEFT JOIN usd_mad_day r ON CAST(timezone('UTC', p."timestamp") AS DATE) = r.rate_date
)
SELECT "timestamp", BTC_usd, ETH_usd,
       CASE WHEN fix THEN day_rate ELSE RATE END AS RATE,
       CASE WHEN fix THEN ETH_usd * day_rate ELSE ETH_MAD END AS ETH_MAD,
       CASE WHEN fix THEN BTC_usd * day_rate ELSE BTC_MAD END AS BTC_MAD,
       CASE WHEN fix THEN strftime(rate_date, '%Y-%m-%d') ELSE EXCH_time END AS EXCH_time
FROM j
"""

_P = path

QUARANTINED_LINES_SQL = f"""
WITH {LOG_LINES_CTE},
r AS (
  SELECT log_file, line_no, feed, line,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN tick_time IS NULL THEN 'bad_timestamp'
              WHEN NOT coalesce(len(list_filter(json_keys(j), lambda k:
                     json_type(j, {_P('k')}) = 'OBJECT'
                     AND len(list_filter(json_keys(j, {_P('k')}), lambda c: json_type(j, {_P('k', 'c')}) IN {NUMBER_TYPES})) > 0
                   )) > 0, false) THEN 'no_prices' END AS reason
  FROM log_parsed
)
SELECT log_file, line_no, feed, reason, line FROM r WHERE reason IS NOT NULL
"""

FEED_DAILY_STATS_SQL = f"""
WITH {LOG_LINES_CTE}, {FEED_CFG_CTE},
d AS (
  SELECT p.*, CAST(timezone('UTC', p.tick_time) AS DATE) AS tick_date, f.asset_ids, f.vs
  FROM log_parsed p LEFT JOIN feed_cfg f USING (feed) WHERE p.j IS NOT NULL AND p.tick_time IS NOT NULL
),
x AS (
  SELECT *,
         coalesce(len(list_filter(asset_ids, lambda a: NOT list_contains(json_keys(j), a))) > 0, false) AS missing,
         coalesce(list_sum(list_transform(asset_ids, lambda a:
             len(list_filter(vs, lambda c: json_type(j, {_P('a', 'c')}) = 'NULL')))), 0) AS nulls
  FROM d
)
SELECT feed, tick_date, count(*) AS lines, count(DISTINCT tick_time) AS ticks,
       count(*) FILTER (WHERE missing) AS lines_missing_asset, sum(nulls) AS null_prices,
       min(tick_time) AS first_tick, max(tick_time) AS last_tick
FROM x GROUP BY 1, 2
"""

DUPLICATE_LINE_REPORT_SQL = f"""
WITH per_line AS (
  SELECT log_file, line_no, count(*) AS copies, any_value(feed) AS feed, any_value(line) AS line FROM tick_log GROUP BY 1, 2
),
o AS (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j FROM per_line),
p AS (SELECT *, CASE WHEN j IS NOT NULL THEN {tick_time_sql('j')} END AS tick_time FROM o),
d AS (SELECT *, CAST(timezone('UTC', tick_time) AS DATE) AS tick_date FROM p)
SELECT feed, tick_date, sum(copies) AS table_rows, count(*) AS lines,
       count(*) FILTER (WHERE ends_with(log_file, '-retry.jsonl')) AS retry_lines,
       count(DISTINCT tick_time) AS distinct_ticks,
       CASE WHEN tick_date IS NOT NULL THEN count(*) - count(DISTINCT tick_time) END AS repeated_lines
FROM d GROUP BY feed, tick_date
"""

FEED_COVERAGE_SQL = f"""
WITH {LOG_LINES_CTE}, {FEED_CFG_CTE},
configured AS (SELECT feed, unnest(asset_ids) AS asset_id, vs FROM feed_cfg),
objs AS (SELECT feed, j FROM log_parsed WHERE j IS NOT NULL),
counts AS (
  SELECT c.feed, c.asset_id, count(o.j) AS lines,
         count(o.j) FILTER (WHERE len(list_filter(c.vs, lambda v: json_type(o.j, {_P('c.asset_id', 'v')}) IN {NUMBER_TYPES})) > 0)
           AS lines_with_price
  FROM configured c LEFT JOIN objs o ON o.feed = c.feed GROUP BY 1, 2
)
SELECT feed, asset_id, lines, lines_with_price, CASE WHEN lines > 0 THEN lines_with_price / lines END AS coverage FROM counts
"""

SCHEMA_DRIFT_SQL = f"""
WITH {LOG_LINES_CTE}, {FEED_CFG_CTE},
l AS (SELECT p.*, f.asset_ids, f.vs FROM log_parsed p JOIN feed_cfg f USING (feed) WHERE p.j IS NOT NULL),
top_keys AS (SELECT feed, tick_time, j, asset_ids, vs, unnest(json_keys(j)) AS k FROM l),
nested AS (
  SELECT feed, tick_time, k, unnest(json_keys(j, {_P('k')})) AS s, vs
  FROM top_keys WHERE list_contains(asset_ids, k) AND json_type(j, {_P('k')}) = 'OBJECT'
),
paths AS (
  SELECT feed, tick_time, k AS key_path FROM top_keys WHERE k <> 'timestamp' AND NOT list_contains(asset_ids, k)
  UNION ALL
  SELECT feed, tick_time, k || '.' || s FROM nested WHERE NOT list_contains(vs, s)
)
SELECT feed, key_path, count(*) AS lines, min(tick_time) AS first_seen, max(tick_time) AS last_seen FROM paths GROUP BY 1, 2
"""

DELISTED_QUOTES_SQL = f"""
WITH {LOG_LINES_CTE},
d AS (SELECT asset_id, delisted_on FROM assets WHERE delisted_on IS NOT NULL),
hits AS (
  SELECT p.feed, d.asset_id, d.delisted_on, p.tick_time
  FROM log_parsed p JOIN d ON list_contains(json_keys(p.j), d.asset_id)
  WHERE p.j IS NOT NULL AND p.tick_time IS NOT NULL AND CAST(timezone('UTC', p.tick_time) AS DATE) > d.delisted_on
    AND json_type(p.j, {_P('d.asset_id')}) = 'OBJECT'
    AND len(list_filter(json_keys(p.j, {_P('d.asset_id')}), lambda c: json_type(p.j, {_P('d.asset_id', 'c')}) IN {NUMBER_TYPES})) > 0
)
SELECT feed, asset_id, delisted_on, count(*) AS quotes_after, min(tick_time) AS first_after, max(tick_time) AS last_after
FROM hits GROUP BY 1, 2, 3
"""

INFERRED_SCHEMA_SQL = f"""
WITH {LOG_LINES_CTE},
l AS (SELECT feed, j FROM log_parsed WHERE j IS NOT NULL),
top_keys AS (SELECT feed, j, unnest(json_keys(j)) AS k FROM l),
paths AS (
  SELECT feed, k AS field, json_type(j, {_P('k')}) AS t FROM top_keys
  UNION ALL
  SELECT feed, k || '.' || s, json_type(j, {_P('k', 's')}) FROM (
    SELECT feed, j, k, unnest(json_keys(j, {_P('k')})) AS s FROM top_keys WHERE json_type(j, {_P('k')}) = 'OBJECT'
  )
)
SELECT feed, field, count(*) AS lines,
       CASE WHEN bool_or(t = 'OBJECT') THEN 'object'
            WHEN bool_or(t = 'ARRAY') THEN 'array'
            WHEN bool_or(t = 'VARCHAR') THEN 'string'
            WHEN bool_or(t = 'BOOLEAN') AND bool_or(t IN {NUMBER_TYPES}) THEN 'string'
            WHEN bool_or(t = 'DOUBLE') THEN 'double'
            WHEN bool_or(t IN {NUMBER_TYPES}) THEN 'bigint'
            WHEN bool_or(t = 'BOOLEAN') THEN 'boolean'
            ELSE 'null' END AS value_type
FROM paths GROUP BY 1, 2
"""

CROSS_FEED_DIVERGENCE_SQL = f"""
WITH {LOG_LINES_CTE}, {LONG_QUOTES_CTE},
g AS (
  SELECT asset_id, currency, timezone('UTC', date_trunc('minute', timezone('UTC', tick_time))) AS minute_start,
         count(DISTINCT feed) AS feeds, min(price) AS min_price, max(price) AS max_price
  FROM long_quotes WHERE tick_time IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN min_price > 0 THEN max_price / min_price - 1 END AS spread FROM g WHERE feeds >= 2
"""

POLL_GAPS_SQL = f"""
WITH {LOG_LINES_CTE}, {FEED_CFG_CTE},
t AS (SELECT DISTINCT feed, tick_time FROM log_parsed WHERE j IS NOT NULL AND tick_time IS NOT NULL),
w AS (SELECT feed, lag(tick_time) OVER (PARTITION BY feed ORDER BY tick_time) AS gap_start, tick_time AS gap_end FROM t)
SELECT w.feed, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM w JOIN feed_cfg f USING (feed)
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 5 * f.poll_seconds
"""

MULTI_CURRENCY_SQL = f"""
WITH {LOG_LINES_CTE}, {LONG_QUOTES_CTE}, {FX_USABLE_CTE}, {RATE_HISTORY_CTE},
usd AS (SELECT rate_date, currency, rate FROM rate_history WHERE base = 'USD'),
q AS (SELECT *, CAST(timezone('UTC', tick_time) AS DATE) AS d, unnest(['MAD', 'EUR']) AS target FROM long_quotes)
SELECT q.log_file, q.line_no, q.feed, q.tick_time, q.asset_id, q.currency, q.price, q.target,
       CASE WHEN a.rate IS NOT NULL AND b.rate IS NOT NULL THEN q.d END AS rate_date,
       CASE WHEN a.rate IS NOT NULL AND b.rate IS NOT NULL THEN q.price * b.rate / a.rate END AS converted
FROM q LEFT JOIN usd a ON a.rate_date = q.d AND a.currency = upper(q.currency)
       LEFT JOIN usd b ON b.rate_date = q.d AND b.currency = q.target
"""

_COUNTED_CTE = f"""
{LOG_LINES_CTE}, {LONG_QUOTES_CTE},
counted AS (
  SELECT DISTINCT ON (feed, tick_time, asset_id, currency) * FROM long_quotes WHERE tick_time IS NOT NULL AND price > 0
  ORDER BY feed, tick_time, asset_id, currency, log_file, line_no
)"""

REFERENCE_PRICES_HOURLY_SQL = f"""
WITH {_COUNTED_CTE}, {FX_USABLE_CTE}, {RATE_HISTORY_CTE},
usd_rates AS (SELECT * FROM rate_history WHERE base = 'USD' AND rate > 0),
usd AS (
  SELECT asset_id, feed, date_trunc('hour', tick_time) AS hour_start, CASE WHEN q.currency = 'usd' THEN price ELSE price / r.rate END AS p
  FROM counted q LEFT JOIN usd_rates r ON r.currency = upper(q.currency) AND r.rate_date = CAST(timezone('UTC', tick_time) AS DATE)
),
own AS (SELECT asset_id, hour_start, feed, median(p) AS p FROM usd WHERE p IS NOT NULL GROUP BY ALL),
hourly AS (SELECT asset_id, hour_start, count(*) AS feeds, median(p) AS p FROM own GROUP BY ALL),
hours AS (SELECT asset_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hourly GROUP BY 1),
filled AS (
  SELECT h.asset_id, h.hour_start, coalesce(feeds, 0) AS feeds,
         last_value(p IGNORE NULLS) OVER (PARTITION BY h.asset_id ORDER BY h.hour_start) AS price_usd
  FROM hours h LEFT JOIN hourly USING (asset_id, hour_start)
)
SELECT f.*, price_usd * m.rate AS price_mad
FROM filled f LEFT JOIN usd_rates m ON m.currency = 'MAD' AND m.rate_date = CAST(timezone('UTC', hour_start) AS DATE)
"""

DAILY_RETURN_VOLATILITY_SQL = f"""
WITH {_COUNTED_CTE},
moves AS (
  SELECT feed, asset_id, CAST(timezone('UTC', tick_time) AS DATE) AS trade_date,
         ln(price / lag(price) OVER (PARTITION BY feed, asset_id, CAST(timezone('UTC', tick_time) AS DATE) ORDER BY tick_time)) AS r
  FROM counted WHERE currency = 'usd'
),
own AS (SELECT feed, asset_id, trade_date, count(*) AS n, sum(r * r) AS v FROM moves WHERE r IS NOT NULL GROUP BY ALL)
SELECT asset_id, trade_date, count(*) AS feeds, sum(n) AS returns, sqrt(avg(v)) AS volatility FROM own GROUP BY ALL
"""

ASSET_CORRELATIONS_SQL = f"""
WITH daily AS ({DAILY_PRICE_SUMMARY_SQL}),
moves AS (
  SELECT a.asset_id, a.trade_date, ln(a.close / b.close) AS r
  FROM daily a JOIN daily b ON a.asset_id = b.asset_id AND a.trade_date = b.trade_date + 1 WHERE a.close > 0 AND b.close > 0
)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN greatest(-1, least(1, corr(a.r, b.r))) END AS correlation
FROM moves a JOIN moves b ON a.trade_date = b.trade_date AND a.asset_id < b.asset_id GROUP BY 1, 2 HAVING count(*) >= 2
"""

IMPLIED_RATE_CHECK_SQL = f"""
WITH {LOG_LINES_CTE}, {LONG_QUOTES_CTE},
sound AS (SELECT * REPLACE (upper(currency) AS currency) FROM long_quotes WHERE tick_time IS NOT NULL AND price > 0),
implied AS (
  SELECT a.feed, CAST(timezone('UTC', a.tick_time) AS DATE) AS tick_date, a.currency AS from_currency, b.currency AS to_currency,
         count(*) AS pairs, median(b.price / a.price) AS implied_rate
  FROM sound a JOIN sound b ON a.log_file = b.log_file AND a.line_no = b.line_no AND a.asset_id = b.asset_id AND a.currency < b.currency
  GROUP BY ALL
)
SELECT i.*, c.rate AS published_rate, implied_rate / c.rate AS ratio
FROM implied i LEFT JOIN ({CROSS_RATES_SQL}) c
  ON c.rate_date = i.tick_date AND c.from_currency = i.from_currency AND c.to_currency = i.to_currency
"""

FEED_LATENCY_ALERTS_SQL = f"""
WITH {RESPONSES_CTE},
timed AS (SELECT feed, requested_at, (epoch_us(fetched_at) - epoch_us(requested_at)) / 1000.0 AS ms FROM resp WHERE fetched_at IS NOT NULL),
steps AS (
  SELECT feed, to_timestamp(floor(epoch(requested_at) / 600) * 600) AS window_start, count(*) AS responses,
         list_sort(list(ms)) AS own FROM timed GROUP BY ALL
),
known AS (
  SELECT s.feed, s.window_start, s.responses, s.own, list_sort(list(t.ms)) AS earlier
  FROM steps s JOIN timed t ON t.feed = s.feed AND t.requested_at >= s.window_start - INTERVAL 24 HOUR AND t.requested_at < s.window_start
  GROUP BY ALL
)
SELECT feed, window_start, responses, own[(950 * len(own) + 999) // 1000] AS p95_ms, earlier[(len(earlier) + 1) // 2] AS median_ms
FROM known WHERE p95_ms > 2 * median_ms
"""
