"""The inputs every job starts from, read once per job from the table folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import enrich, rates, ticks
from tickflow.sources import tables

log = logging.getLogger("tickflow")


class NoUsableRate(RuntimeError):
    """Raised before any write when no exchange-rate answer can give the target rate."""


def lines(spark: SparkSession, root: str, feed: str | None = None, distinct: bool = True) -> DataFrame:
    """Log lines, optionally of one feed (the filter is pushed to the scan).

    With ``distinct=False`` repeated deliveries are kept, for a caller that
    removes them in a later shuffle of its own. A table that is read in fewer
    parts than the cluster has cores is spread first, as parsing costs more.
    """
    log_ = tables.table(spark, root, "tick_log")
    if feed is not None:
        log_ = log_.where(F.col("feed") == feed)
    return tables.log_lines(log_) if distinct else tables.spread(log_, "log_file", "line_no")


def fx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exchange-rate fetches with decoded bodies."""
    return rates.parse_fx(tables.fetches(tables.table(spark, root, "fx_responses")))


def usable_fx(spark: SparkSession, root: str) -> DataFrame:
    return rates.usable(fx(spark, root))


def latest_core_rate(usable: DataFrame, base: str = "USD", target: str = schemas.CORE_TARGET):
    """(rate_date, rate) of the latest usable publication; raises NoUsableRate if there is none."""
    row = rates.latest_rate(usable, base, target).first()
    if row is None or row["rate"] is None:
        raise NoUsableRate(f"no usable {base}/{target} exchange rate")
    return row["rate_date"], float(row["rate"])


def enriched_latest(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Core-feed ticks converted with the latest rate, for that rate's day only."""
    rate_date, rate = latest_core_rate(usable_fx(spark, root))
    log.info("latest USD/MAD rate %s of %s", rate, rate_date)
    core = ticks.core_ticks(lines(spark, root, schemas.CORE_FEED, distinct))
    return enrich.with_latest_rate(core, rate_date, rate)


def enriched_history(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Core-feed ticks converted with the rate of each tick's own UTC day."""
    day_rates = rates.day_rates(usable_fx(spark, root), "USD", schemas.CORE_TARGET)
    return enrich.with_day_rates(ticks.core_ticks(lines(spark, root, schemas.CORE_FEED, distinct)), day_rates)


def quotes(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Long-format quotes of every feed; ``distinct`` as for lines()."""
    return ticks.flatten_quotes_long(lines(spark, root, distinct=distinct), tables.feed_config(spark, root))


def counted_quotes(spark: SparkSession, root: str, counts=lambda q: q["price"].isNotNull(), span: str = "hour") -> DataFrame:
    """Quotes of every feed that count, each tick once; see ticks.counted_quotes()."""
    return ticks.counted_quotes(ticks.quote_lists(lines(spark, root, distinct=False), tables.feed_config(spark, root)), counts, span)
