"""Ingest: validated, stamped price answers appended to the raw log table.

The raw log is a Parquet table of lines (response_id, feed, fetched_at,
line) partitioned by tick_date, the UTC day of receipt. Appends are
idempotent: a response already in the log is never written again, so a
re-run over the same answers appends nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow import session
from tickflow.operators import responses
from tickflow.sources import files, tables

log = logging.getLogger("tickflow")

LOG_COLUMNS = ["response_id", "feed", "fetched_at", "tick_date", "line"]
LOG_SCHEMA = "response_id long, feed string, fetched_at timestamp, tick_date date, line string"


def append_to_log(spark: SparkSession, answers: DataFrame, log_path: str) -> dict:
    """Append accepted answers not yet in the log; returns accepted/rejected/appended counts."""
    obs = Observation("ingest")
    classified = responses.classify(answers).observe(
        obs,
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    lines = responses.accepted_lines(classified.where(F.col("accepted")).drop("reason", "accepted"))
    existing = files.read_parquet_if_exists(spark, log_path, LOG_SCHEMA)
    if existing is not None:
        # A response is logged on the day of its receipt, so only the days of these answers are read.
        days = [row[0] for row in lines.select("tick_date").distinct().collect()]
        logged = existing.where(F.col("tick_date").isin(days)).select("response_id")
        lines = lines.join(logged, "response_id", "left_anti")
    appended = Observation("ingest-append")
    files.write_parquet(lines.observe(appended, F.count(F.lit(1)).alias("appended")), log_path,
                        partition_by="tick_date", mode="append")
    counts = {**dict(obs.get), **dict(appended.get)}
    log.info("ingest: %s", counts)
    return counts


def run_ingest_price_responses(spark: SparkSession, root: str) -> DataFrame:
    """Validate and stamp every distinct price answer, append accepted ones to a fresh log, read it back."""
    out = session.work_dir(spark, "raw-log")
    answers = tables.responses(tables.table(spark, root, "price_responses"))
    append_to_log(spark, answers, out)
    return files.read_parquet(spark, out, LOG_SCHEMA).select(*LOG_COLUMNS)
