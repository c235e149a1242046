"""Catalog tables whose content is replaced in one step.

A replacement is written beside the current data, then the table's location
is switched with one catalog update, so readers see either the old or the
new content, never a partial table. The previous folder is kept for rollback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickflow import session


def create_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a Parquet dataset at ``location`` as table ``name``."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def replace_content(spark: SparkSession, name: str, df: DataFrame, root: str, partition_by=None) -> str:
    """Write ``df`` as a new version under ``root`` and switch table ``name`` to it."""
    session.configure(spark)
    target = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return target


def switch_view(spark: SparkSession, name: str, path: str, columns: list[str]) -> None:
    """Point view ``name`` at the Parquet dataset at ``path`` in one catalog update.

    Used when a rewrite changes the layout (for instance new partition
    columns), which a table's fixed schema could not follow.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM parquet.`{path}`")
