"""Enrichment jobs: raw log plus exchange rates to the enriched tick dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow import schemas, session
from tickflow.functions.time import utc_date
from tickflow.operators import enrich, rates, ticks
from tickflow.plans import inputs
from tickflow.plans.statements import CORE_TICKS_CTE, FX_USABLE_CTE
from tickflow.sources import files, tables

log = logging.getLogger("tickflow")

COLUMNS = schemas.ENRICHED_COLUMNS
DATED_COLUMNS = ["tick_date", *COLUMNS]


def write_enriched(df: DataFrame, path: str, name: str = "enriched", deduplicated: bool = True) -> dict:
    """Replace the date-partitioned enriched dataset at ``path`` and return its counts.

    Rows are gathered by day before the write, and days larger than the
    session's advisory partition size are split over several tasks, so that
    the number of files follows the data. With ``deduplicated=False`` copies of
    a line are removed first, when its text is parsed and the row is short.
    Counts come from the write itself (an observation), not from an extra pass.
    """
    once = df if deduplicated else df.dropDuplicates(["log_file", "line_no"])
    spread = once.withColumn("tick_date", utc_date(F.col("timestamp"))).hint("rebalance", F.col("tick_date"))
    obs = Observation(name)
    observed = spread.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("RATE").isNotNull()).alias("rows_with_rate"),
        F.count_if(F.col("timestamp").isNull()).alias("rows_null_timestamp"),
    )
    files.write_parquet(observed.sortWithinPartitions("tick_date", "timestamp"), path, "tick_date")
    counts = dict(obs.get)
    log.info("%s: wrote %s rows to %s", name, counts, path)
    return counts


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def run_enrich_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: enrich the core feed with the latest rate and replace the enriched dataset."""
    out = session.work_dir(spark, "enriched")
    write_enriched(inputs.enriched_latest(spark, root, distinct=False), out, deduplicated=False)
    return read_enriched(spark, out).select(*COLUMNS)


def run_enrich_ticks_history(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every core tick with its own day's rate, written partitioned by tick date."""
    out = session.work_dir(spark, "enriched-history")
    write_enriched(inputs.enriched_history(spark, root, distinct=False), out, deduplicated=False)
    return read_enriched(spark, out).select(*COLUMNS)


def run_convert_with_last_known_rate(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every core tick with the latest MAD rate published at or before it."""
    pubs = rates.publications_of_pair(inputs.usable_fx(spark, root), "USD", schemas.CORE_TARGET)
    core = ticks.core_ticks(inputs.lines(spark, root, schemas.CORE_FEED))
    return enrich.with_last_known_rate(core, pubs).select(*COLUMNS)


def run_rate_staleness(spark: SparkSession, root: str, max_age: float = 86_400) -> DataFrame:
    """How old the exchange rate behind each core tick's conversion is under the last-known-rate rule."""
    pubs = rates.publications_of_pair(inputs.usable_fx(spark, root), "USD", schemas.CORE_TARGET)
    return enrich.rate_staleness(ticks.core_ticks(inputs.lines(spark, root, schemas.CORE_FEED)), pubs, max_age)


def run_preview_rate_day(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty enriched ticks of the rate's day, in time order, with their rank."""
    order = [F.col(c).asc_nulls_last() for c in ("timestamp", "BTC_usd", "ETH_usd")]
    usable = inputs.usable_fx(spark, root)
    rate_date, rate = inputs.latest_core_rate(usable)
    core = ticks.core_ticks(inputs.lines(spark, root, schemas.CORE_FEED))
    day = enrich.with_latest_rate(enrich.on_day(core, rate_date), rate_date, rate)
    top = day.orderBy(*order).limit(20)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *COLUMNS)


def run_enrich_multi_currency(spark: SparkSession, root: str, targets=("MAD", "EUR")) -> DataFrame:
    """Every quote of every feed converted into each target currency at its day's USD-based rates."""
    history = rates.latest_rate_per_day(inputs.usable_fx(spark, root)).where(F.col("base") == "USD")
    return enrich.multi_currency(inputs.quotes(spark, root), history, list(targets))


def run_export_enriched_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the enriched rows as JSON Lines and read them back with the declared schema."""
    out = session.work_dir(spark, "enriched-json")
    files.write_json(inputs.enriched_latest(spark, root).select(*COLUMNS), out)
    return files.read_json(spark, out, schemas.ENRICHED_SCHEMA)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_cols) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of its id.

    The decision depends only on the row's identity and the seed, not on how
    the data is split into files or partitions, so the same seed on the same
    input always gives the same sample, with no shuffle.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def run_sample_enriched_audit(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible random sample of the history-enriched rows for manual audit."""
    data = inputs.enriched_history(spark, root)
    return bernoulli_sample(data, fraction, seed, schemas.LINEAGE_COLUMNS).select(*COLUMNS)


def run_rate_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: core ticks, ticks with a day rate, and target rows with and without a rate."""
    src = inputs.enriched_history(spark, root).where(F.col("timestamp").isNotNull())
    s = src.groupBy(utc_date(F.col("timestamp")).alias("tick_date")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(F.col("RATE").isNotNull()).alias("ticks_with_rate")
    )
    tgt = tables.table(spark, root, "loaded_prices").where(F.col("timestamp").isNotNull())
    t = tgt.groupBy(utc_date(F.col("timestamp")).alias("tick_date")).agg(
        F.count(F.lit(1)).alias("target_rows"), F.count_if(F.col("RATE").isNull()).alias("target_rows_without_rate")
    )
    j = s.join(t, "tick_date", "full")
    return j.select(
        "tick_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("ticks", "ticks_with_rate", "target_rows", "target_rows_without_rate")],
    )


# DuckDB statements of what the enrichment jobs return (see statements).

ENRICHED_TICKS_LATEST_RATE_SQL = f"""
WITH {CORE_TICKS_CTE}, {FX_USABLE_CTE},
latest AS (
  SELECT rate, CAST(timezone('UTC', published_at) AS DATE) AS d
  FROM usd_mad ORDER BY published_at DESC, fetch_id DESC LIMIT 1
)
SELECT t."timestamp", t.BTC_usd, t.ETH_usd, l.rate AS RATE,
       t.ETH_usd * l.rate AS ETH_MAD, t.BTC_usd * l.rate AS BTC_MAD,
       strftime(l.d, '%Y-%m-%d') AS EXCH_time
FROM core_ticks t LEFT JOIN latest l ON CAST(timezone('UTC', t."timestamp") AS DATE) = l.d
"""

ENRICHED_TICKS_DAY_RATE_SQL = f"""
WITH {CORE_TICKS_CTE}, {FX_USABLE_CTE}
SELECT t."timestamp", t.BTC_usd, t.ETH_usd, r.rate AS RATE,
       t.ETH_usd * r.rate AS ETH_MAD, t.BTC_usd * r.rate AS BTC_MAD,
       strftime(r.rate_date, '%Y-%m-%d') AS EXCH_time
FROM core_ticks t LEFT JOIN usd_mad_day r ON CAST(timezone('UTC', t."timestamp") AS DATE) = r.rate_date
"""

ENRICHED_TICKS_LAST_KNOWN_RATE_SQL = f"""
WITH {CORE_TICKS_CTE}, {FX_USABLE_CTE},
pubs AS (SELECT published_at, arg_max(rate, fetch_id) AS rate FROM usd_mad GROUP BY 1),
as_of AS (
  SELECT t.*, p.rate, p.published_at
  FROM core_ticks t ASOF LEFT JOIN pubs p ON t."timestamp" >= p.published_at
)
SELECT "timestamp", BTC_usd, ETH_usd, rate AS RATE, ETH_usd * rate AS ETH_MAD, BTC_usd * rate AS BTC_MAD,
       strftime(CAST(timezone('UTC', published_at) AS DATE), '%Y-%m-%d') AS EXCH_time
FROM as_of
"""

RATE_COVERAGE_DAILY_SQL = f"""
WITH {CORE_TICKS_CTE}, {FX_USABLE_CTE},
src AS (
  SELECT CAST(timezone('UTC', t."timestamp") AS DATE) AS tick_date, count(*) AS ticks, count(r.rate) AS ticks_with_rate
  FROM core_ticks t LEFT JOIN usd_mad_day r ON CAST(timezone('UTC', t."timestamp") AS DATE) = r.rate_date
  WHERE t."timestamp" IS NOT NULL GROUP BY 1
),
tgt AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS tick_date, count(*) AS target_rows,
         count(*) FILTER (WHERE RATE IS NULL) AS target_rows_without_rate
  FROM loaded_prices WHERE "timestamp" IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.tick_date, t.tick_date) AS tick_date, coalesce(ticks, 0) AS ticks,
       coalesce(ticks_with_rate, 0) AS ticks_with_rate, coalesce(target_rows, 0) AS target_rows,
       coalesce(target_rows_without_rate, 0) AS target_rows_without_rate
FROM src s FULL JOIN tgt t ON s.tick_date = t.tick_date
"""

ENRICHED_TICKS_DAY_RATE_DATED_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS tick_date, *
FROM ({ENRICHED_TICKS_DAY_RATE_SQL})
"""

RATE_STALENESS_SQL = f"""
WITH {CORE_TICKS_CTE}, {FX_USABLE_CTE},
pubs AS (SELECT published_at, arg_max(rate, fetch_id) AS rate FROM usd_mad GROUP BY 1),
aged AS (
  SELECT t.log_file, t.line_no, t."timestamp", p.rate AS RATE, p.published_at,
         (epoch_us(t."timestamp") - epoch_us(p.published_at)) / 1000000.0 AS age_seconds
  FROM core_ticks t ASOF LEFT JOIN pubs p ON t."timestamp" >= p.published_at WHERE t."timestamp" IS NOT NULL
)
SELECT *, coalesce(age_seconds > 86400, false) AS stale,
       count(*) FILTER (WHERE age_seconds > 86400) OVER (PARTITION BY CAST(timezone('UTC', "timestamp") AS DATE)) AS stale_ticks_that_day
FROM aged
"""
