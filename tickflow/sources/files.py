"""Parquet and JSON datasets on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow import session


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite",
                  dynamic: bool = False) -> None:
    """Write Parquet with microsecond timestamps.

    ``dynamic=True`` replaces only the partitions present in ``df``; a static
    write makes or replaces the whole dataset and leaves an empty but readable
    dataset when ``df`` has no rows: a write by partition makes no file then,
    so one with nothing but the schema is added.
    """
    session.configure(df.sparkSession)
    rows = Observation()
    w = df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    if partition_by and mode != "append" and not dynamic and not rows.get["n"]:
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet dataset."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and go on from the written rows."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None):
    """Read a Parquet dataset, or return None when the path does not exist.

    Only the missing-path condition is treated as "no dataset"; any other
    error (permissions, a broken file system) propagates.
    """
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been finished, by the marker that Spark leaves."""
    return bool(matching(spark, f"{path}/_SUCCESS"))


def complete(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a glob pattern and whose write has been finished."""
    return [path.rsplit("/", 1)[0] for path in matching(spark, f"{pattern}/_SUCCESS")]


TIMESTAMP_JSON_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines with microsecond UTC timestamps and no offset."""
    session.configure(df.sparkSession)
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_JSON_FORMAT).json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines with a declared schema (omitted fields read as NULL)."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_JSON_FORMAT).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with the schema inferred from the data (one extra pass); malformed lines become NULL rows."""
    return spark.read.option("mode", "PERMISSIVE").json(path)
