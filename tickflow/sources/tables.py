"""Access to the pipeline's input tables stored as Parquet under one root folder.

Each table is ``<root>/<name>.parquet``. Readers dedupe on the promised key
where exact repeats exist (the same log line, response or fetch delivered
twice), so downstream operators see each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import session

# Largest row count a dimension table may have before it is joined without a
# broadcast hint; feed and asset configurations hold tens of rows.
DIMENSION_ROW_LIMIT = 100_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` in a UTC session."""
    session.configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def log_lines(tick_log: DataFrame) -> DataFrame:
    """One row per logged line: (log_file, line_no) identifies a line, and rows equal on it are copies."""
    return tick_log.dropDuplicates(["log_file", "line_no"])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a table over all cores, if it is read in fewer parts than there are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df._jdf.queryExecution().toRdd().getNumPartitions()
    return df.repartition(cores, *keys) if parts < cores else df


def responses(price_responses: DataFrame) -> DataFrame:
    """One row per price request: rows equal on response_id are copies."""
    return price_responses.dropDuplicates(["response_id"])


def fetches(fx_responses: DataFrame) -> DataFrame:
    """One row per exchange-rate fetch: rows equal on fetch_id are copies."""
    return fx_responses.dropDuplicates(["fetch_id"])


def dimension(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast a small configuration table after checking its size.

    A broadcast passes through the driver in any case, so the rows that were
    fetched to check their number are kept, and what they come from is computed
    once. Beyond the limit the table is returned unhinted and the planner picks
    a shuffle join.
    """
    rows = df.limit(max_rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if rows.num_rows <= max_rows else df


def feed_config(spark: SparkSession, root: str) -> DataFrame:
    """Feed configuration keyed by feed: its asset ids and quote currencies."""
    feeds = table(spark, root, "feeds").select(
        F.col("feed_id").alias("feed"),
        F.array_distinct("asset_ids").alias("asset_ids"),
        F.array_distinct("vs_currencies").alias("vs_currencies"),
        "poll_seconds",
    )
    return dimension(feeds)
