"""Layout jobs: rebuilding days of the enriched dataset and compacting the raw log."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas, session
from tickflow.functions.time import utc_date
from tickflow.operators import ticks
from tickflow.plans import enrichment, inputs
from tickflow.sources import catalog, files

log = logging.getLogger("tickflow")

COLUMNS = schemas.ENRICHED_COLUMNS
DATA_COLUMNS = [*COLUMNS, *schemas.LINEAGE_COLUMNS]


def _days(first_day: str, last_day: str) -> list[dt.date]:
    a, b = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def replace_day(rows: DataFrame, dataset: str, day: dt.date) -> None:
    """Replace one tick_date partition with ``rows`` (static overwrite of that folder; empty rows empty it)."""
    files.write_parquet(rows.select(*DATA_COLUMNS), f"{dataset}/tick_date={day.isoformat()}")


def backfill(spark: SparkSession, fresh: str, dataset: str, progress: str, first_day: str, last_day: str) -> None:
    """Copy days from ``fresh`` into ``dataset`` one partition per step, recording each finished day.

    ``fresh`` is a date-partitioned enriched dataset built in one pass. A
    stopped backfill re-run with the same ``progress`` folder resumes at the
    first day not yet recorded.
    """
    done_df = files.read_parquet_if_exists(spark, progress)
    done = set() if done_df is None else {r["day"] for r in done_df.select("day").distinct().collect()}
    src = spark.read.parquet(fresh)
    for day in _days(first_day, last_day):
        if day in done:
            continue
        replace_day(src.where(F.col("tick_date") == F.lit(day)), dataset, day)
        files.write_parquet(spark.createDataFrame([(day,)], "day date"), progress, mode="append")
        log.info("backfill: replaced %s", day)


def run_backfill_days(spark: SparkSession, root: str, first_day: str = "2024-01-01",
                      last_day: str = "2024-02-29") -> DataFrame:
    """Rebuild a range of days of the latest-rate enriched dataset with the rate history, day by day."""
    base = session.work_dir(spark, "backfill")
    dataset, fresh, progress = f"{base}/enriched", f"{base}/fresh", f"{base}/progress"
    enrichment.write_enriched(inputs.enriched_latest(spark, root), dataset)
    enrichment.write_enriched(inputs.enriched_history(spark, root), fresh)
    backfill(spark, fresh, dataset, progress, first_day, last_day)
    return spark.read.parquet(dataset).select("tick_date", *COLUMNS)


def rewrite_days(spark: SparkSession, rows: DataFrame, dataset: str, days: list[dt.date]) -> None:
    """Replace exactly the listed day partitions in one dynamic-overwrite write.

    A listed day without rows cannot be replaced by a dynamic overwrite, so
    such days are emptied with a static overwrite of their folder.
    """
    wanted = rows.withColumn("tick_date", utc_date(F.col("timestamp"))).where(F.col("tick_date").isin(days))
    files.write_parquet(wanted.select(*DATA_COLUMNS, "tick_date"), dataset, "tick_date", dynamic=True)
    written = {r["tick_date"] for r in spark.read.parquet(dataset).where(F.col("tick_date").isin(days))
               .select("tick_date").distinct().collect()}
    present = {r["tick_date"] for r in wanted.select("tick_date").distinct().collect()}
    for day in sorted(set(days) - present):
        if day in written:
            replace_day(wanted.limit(0), dataset, day)


def run_rewrite_enriched_days(spark: SparkSession, root: str, first_day: str = "2024-02-01",
                              last_day: str = "2024-02-07") -> DataFrame:
    """Replace chosen days of the date-partitioned enriched dataset with history-enriched rows."""
    dataset = session.work_dir(spark, "enriched")
    enrichment.write_enriched(inputs.enriched_latest(spark, root), dataset)
    rewrite_days(spark, inputs.enriched_history(spark, root), dataset, _days(first_day, last_day))
    return spark.read.parquet(dataset).select("tick_date", *COLUMNS)


def compacted(lines: DataFrame) -> DataFrame:
    """Distinct log lines with feed and the UTC tick day (NULL when the line has no valid time)."""
    parsed = ticks.parse_log(lines)
    return parsed.select("feed", utc_date(F.col("tick_time")).alias("tick_date"), "line", "log_file", "line_no")


def compact(spark: SparkSession, lines: DataFrame, view: str, root: str) -> str:
    """Rewrite the log as one file per feed and tick day beside the old layout, then switch ``view`` to it.

    The new layout is complete before the switch; a failed run leaves the
    view on the old layout, and its partial output is never read.
    """
    target = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df = compacted(lines).repartition("feed", "tick_date").sortWithinPartitions("log_file", "line_no")
    files.write_parquet(df, target, ["feed", "tick_date"], mode="errorifexists")
    catalog.switch_view(spark, view, target, ["feed", "tick_date", "line", "log_file", "line_no"])
    return target


def run_compact_raw_log(spark: SparkSession, root: str) -> DataFrame:
    """Compact the raw log into one file per feed and tick day and switch the log view to it."""
    base = session.work_dir(spark, "raw-log")
    view = f"raw_log_{uuid.uuid4().hex[:8]}"
    compact(spark, inputs.lines(spark, root), view, base)
    return spark.table(view).select("feed", "tick_date", "line")
