"""Maintenance of a target table held in the Spark catalog: dedupe and merge by key.

Each operation writes the new content beside the current one and switches
the table in one catalog update (``sources.catalog.replace_content``), so a
reader never sees a partial table and a repeated operation changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import target as target_ops
from tickflow.plans import incremental
from tickflow.sources import catalog

COLUMNS = schemas.ENRICHED_COLUMNS


def dedupe_table(spark: SparkSession, name: str, versions_root: str) -> DataFrame:
    """Replace table ``name`` with its distinct rows; returns the table after the switch."""
    catalog.replace_content(spark, name, target_ops.distinct_rows(spark.table(name)), versions_root)
    return spark.table(name)


def merged_by_key(source: DataFrame, current: DataFrame) -> DataFrame:
    """Target content after merging ``source`` by tick time.

    Source tick times take the source row (earliest logged line among
    differing rows); target-only tick times keep one target row, preferring
    one with a rate; target rows with a NULL tick time are kept as they are.
    """
    src = incremental.first_per_timestamp(source).select(*COLUMNS)
    value_cols = [c for c in COLUMNS if c != "timestamp"]
    pick = F.max(F.struct(F.col("RATE").isNotNull().alias("_has_rate"), *value_cols))
    kept = (
        current.where(F.col("timestamp").isNotNull())
        .groupBy("timestamp").agg(pick.alias("b"))
        .select("timestamp", *[F.col(f"b.{c}").alias(c) for c in value_cols])
        .join(src.select("timestamp"), "timestamp", "left_anti")
    )
    nulls = current.where(F.col("timestamp").isNull()).select(*COLUMNS)
    return src.unionByName(kept).unionByName(nulls)


def upsert_table(spark: SparkSession, name: str, source: DataFrame, versions_root: str) -> DataFrame:
    """Merge ``source`` into table ``name`` by tick time as one atomic switch; returns the new content."""
    catalog.replace_content(spark, name, merged_by_key(source, spark.table(name).select(*COLUMNS)), versions_root)
    return spark.table(name)
