"""Checks and repairs of the target table's content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions.time import utc_date
from tickflow.sources.tables import dimension

COLUMNS = schemas.ENRICHED_COLUMNS


def high_water_mark(target: DataFrame) -> DataFrame:
    """One row: greatest non-NULL tick time, row count and NULL-time count."""
    return target.agg(
        F.max("timestamp").alias("mark"),
        F.count(F.lit(1)).alias("target_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
    )


def duplicate_keys(target: DataFrame) -> DataFrame:
    """Tick times stored more than once: copies and distinct versions among them.

    Rows are first grouped on all columns (NULL equal to NULL), so versions
    is an exact count without collecting any group.
    """
    versions = target.where(F.col("timestamp").isNotNull()).groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    g = versions.groupBy("timestamp").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return g.where(F.col("copies") > 1).select("timestamp", F.col("copies").cast("bigint").alias("copies"), "versions")


def distinct_rows(target: DataFrame) -> DataFrame:
    """The target without repeated rows (all columns compared, NULL equal to NULL)."""
    return target.select(*COLUMNS).distinct()


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Tick times missing from, extra in, repeated in, or priced differently in the target."""
    s = source.where(F.col("timestamp").isNotNull())
    t = target.where(F.col("timestamp").isNotNull())
    sc = s.groupBy("timestamp").agg(F.count(F.lit(1)).alias("source_rows"))
    tc = t.groupBy("timestamp").agg(F.count(F.lit(1)).alias("target_rows"))
    sp = s.select("timestamp", "BTC_usd", "ETH_usd").distinct()
    tp = t.select(F.col("timestamp").alias("_t"), F.col("BTC_usd").alias("_b"), F.col("ETH_usd").alias("_e")).distinct()
    cond = (
        (sp["timestamp"] == tp["_t"]) & sp["BTC_usd"].eqNullSafe(tp["_b"]) & sp["ETH_usd"].eqNullSafe(tp["_e"])
    )
    matched = sp.join(tp, cond, "left_semi").select("timestamp").distinct().withColumn("matched", F.lit(True))
    j = sc.join(tc, "timestamp", "full").join(matched, "timestamp", "left")
    src = F.coalesce(F.col("source_rows"), F.lit(0))
    tgt = F.coalesce(F.col("target_rows"), F.lit(0))
    statuses = F.filter(
        F.array(
            F.when((src > 0) & (tgt == 0), F.lit("missing")),
            F.when((tgt > 0) & (src == 0), F.lit("extra")),
            F.when(tgt > 1, F.lit("repeated")),
            F.when((src > 0) & (tgt > 0) & F.col("matched").isNull(), F.lit("price_mismatch")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select(
        "timestamp", F.explode(statuses).alias("status"),
        src.cast("bigint").alias("source_rows"), tgt.cast("bigint").alias("target_rows"),
    )


def repair_conversions(target: DataFrame, day_rates: DataFrame, assets=schemas.CORE_ASSETS,
                       quote=schemas.CORE_QUOTE, to=schemas.CORE_TARGET) -> DataFrame:
    """Fill conversions of rows with NULL RATE whose day now has a rate; adds a ``repaired`` flag.

    Every other row, including one whose RATE differs from the history, is
    returned unchanged.
    """
    rates = dimension(day_rates.select(F.col("rate_date").alias("_d"), F.col("rate").alias("_r")))
    j = target.join(rates, utc_date(F.col("timestamp")) == F.col("_d"), "left")
    fix = F.col("RATE").isNull() & F.col("timestamp").isNotNull() & F.col("_r").isNotNull()
    cols = [F.col("timestamp")] + [F.col(f"{s}_{quote}") for _, s in assets]
    cols.append(F.when(fix, F.col("_r")).otherwise(F.col("RATE")).alias("RATE"))
    for _, s in reversed(assets):
        cols.append(F.when(fix, F.col(f"{s}_{quote}") * F.col("_r")).otherwise(F.col(f"{s}_{to}")).alias(f"{s}_{to}"))
    cols.append(F.when(fix, F.date_format("_d", "yyyy-MM-dd")).otherwise(F.col("EXCH_time")).alias("EXCH_time"))
    cols.append(fix.alias("repaired"))
    return j.select(*cols)
