"""Rebuilds the target table as the hourly runs filled it, from the recorded answers.

Each run converts the ticks since the one before with the latest rate it has been
told of by then, and never returns to them. So a lost table can't be rebuilt with
today's rate history; it takes what was known at each run's start. All runs are
replayed in one pass: which run a tick belongs to follows from its time, and the
rates known by hour are a small table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas, session
from tickflow.functions.time import exact
from tickflow.operators import enrich, rates, ticks
from tickflow.plans import enrichment, incremental, ingest, inputs
from tickflow.plans.statements import FX_USABLE_CTE, RESPONSES_CTE, number
from tickflow.sources import files, tables
from tickflow.sources.targets import ParquetTarget

log = logging.getLogger("tickflow")

COLUMNS = ["run_at", *schemas.ENRICHED_COLUMNS]


def replay(spark: SparkSession, root: str, target, base: str) -> tuple[DataFrame, DataFrame]:
    """Replay every hourly run from the recorded answers into ``target``; safe to repeat.

    Appends the accepted answers to the raw log under ``base``, writes the enriched
    dataset there and loads the ticks that the target lacks. Returns the loaded
    rows with the start of their run, and how many rows each run read and loaded.
    Runs before the first that knows a rate fail, and leave their ticks to that one.
    """
    attempt = session.work_dir(spark, "replay").rsplit("/", 1)[1]
    ingest.append_to_log(spark, tables.responses(tables.table(spark, root, "price_responses")), f"{base}/log")
    logged = files.read_parquet(spark, f"{base}/log", ingest.LOG_SCHEMA).where(
        (F.col("feed") == schemas.CORE_FEED) & F.col("fetched_at").isNotNull())
    # Copies of a tick time are told apart by their place in the log, here the answer's id.
    core = ticks.core_ticks(logged.select(F.lit("").alias("log_file"), F.col("response_id").alias("line_no"), "line"))
    last = exact(logged.agg(F.max(rates.run_start(F.col("fetched_at")))).first()[0])
    known = files.saved(rates.known_rates(inputs.usable_fx(spark, root), F.lit(last).cast("timestamp")), f"{base}/known-rates/{attempt}")
    first = exact(known.agg(F.min("run_at")).first()[0])
    if first is None:
        log.warning("replay: no run knows a rate, nothing is loaded")
        core = core.limit(0)
    enrichment.write_enriched(enrich.with_known_rates(core, known, first), f"{base}/enriched")
    enriched = files.read_parquet(spark, f"{base}/enriched", f"{incremental.STAGED_SCHEMA}, tick_date date")
    _, loaded = incremental.load_batch(spark, enriched.drop("tick_date"), target, f"{base}/receipts/{attempt}")

    run_at = rates.run_start(F.col("timestamp"), F.lit(first).cast("timestamp")).alias("run_at")
    counts = enriched.select(run_at, F.lit(0).alias("loaded")).union(loaded.select(run_at, F.lit(1))).groupBy("run_at").agg(
        F.count_if(F.col("loaded") == 0).alias("rows_read"), F.sum("loaded").alias("rows_loaded"))
    report = files.saved(counts, f"{base}/reports/{attempt}")
    return loaded.select(run_at, *schemas.ENRICHED_COLUMNS), report


def run_replay_hourly_runs(spark: SparkSession, root: str) -> DataFrame:
    """The target table after replaying every run into an empty one, with the run that loaded each row."""
    base = session.work_dir(spark, "replayed")
    loaded, _ = replay(spark, root, ParquetTarget(f"{base}/target"), base)
    return loaded


REPLAYED_ROWS_SQL = f"""
WITH {RESPONSES_CTE}, {FX_USABLE_CTE},
ticks AS (
  SELECT DISTINCT ON (fetched_at) fetched_at AS "timestamp", {number('j', '$.bitcoin.usd')} AS BTC_usd, {number('j', '$.ethereum.usd')} AS ETH_usd
  FROM resp_checked WHERE reason = 'accepted' AND feed = 'core-usd' AND fetched_at IS NOT NULL
  ORDER BY fetched_at, response_id
),
told AS (SELECT m.*, d.fetched_at FROM usd_mad m JOIN fx_distinct d USING (fetch_id) WHERE d.fetched_at IS NOT NULL),
placed AS (
  SELECT greatest(date_trunc('hour', t."timestamp" - INTERVAL 1 MICROSECOND), f.first) + INTERVAL 1 HOUR AS run_at, t.*
  FROM ticks t, (SELECT min(date_trunc('hour', fetched_at - INTERVAL 1 MICROSECOND)) AS first FROM told) f
  WHERE f.first IS NOT NULL
),
known AS (
  SELECT r.run_at, max_by(rate, (published_at, fetch_id)) AS rate, max(CAST(timezone('UTC', published_at) AS DATE)) AS d
  FROM (SELECT DISTINCT run_at FROM placed) r JOIN told ON told.fetched_at <= r.run_at GROUP BY 1
)
SELECT p.run_at, p."timestamp", p.BTC_usd, p.ETH_usd, k.rate AS RATE, p.ETH_usd * k.rate AS ETH_MAD, p.BTC_usd * k.rate AS BTC_MAD,
       strftime(k.d, '%Y-%m-%d') AS EXCH_time
FROM placed p LEFT JOIN known k ON k.run_at = p.run_at AND k.d = CAST(timezone('UTC', p."timestamp") AS DATE)
"""
