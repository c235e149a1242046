"""Targets of incremental loads: anything with a timestamp key that can report
its mark, its keys in a range, and take appended rows.

``JdbcTarget`` (in ``sources.jdbc``) is the production target. ``ParquetTarget``
is a folder of Parquet files on shared storage, useful when the target is a
lake table rather than a database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources import files


@dataclass
class ParquetTarget:
    path: str
    key: str = "timestamp"

    def _df(self, spark: SparkSession):
        return files.read_parquet_if_exists(spark, self.path)

    def exists(self, spark: SparkSession) -> bool:
        return self._df(spark) is not None

    def read(self, spark: SparkSession, num_partitions: int = 1) -> DataFrame:
        return files.read_parquet(spark, self.path)

    def mark(self, spark: SparkSession):
        df = self._df(spark)
        return None if df is None else df.agg(F.max(self.key)).first()[0]

    def keys_between(self, spark: SparkSession, lo, hi, num_partitions: int = 1) -> DataFrame:
        k = F.col(self.key)
        return self.read(spark).select(self.key).where(k.between(F.lit(lo), F.lit(hi))).distinct()

    def append(self, df: DataFrame) -> None:
        files.write_parquet(df, self.path, mode="append")
