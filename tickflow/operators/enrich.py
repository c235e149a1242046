"""Currency conversion of flat ticks.

Three rate rules are offered:

* latest rate: one rate (the latest publication) applies to ticks of that
  publication's UTC day only; every other tick keeps NULL conversions. This
  is the rule the hourly job has always used.
* day rate: each tick takes the latest publication dated its own UTC day
  (an equi-join on the day, so rebuilding history loses no day).
* last known rate: each tick takes the latest publication at or before it,
  carrying rates over days the publisher skipped.

A tick is converted even when it precedes its day's publication; there is no
carry-over from other days except under the last-known rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow import schemas
from tickflow.functions.time import utc_date
from tickflow.operators import sequences
from tickflow.operators.rates import run_start
from tickflow.sources.tables import dimension


def _convert(ticks: DataFrame, rate: Column, day: Column, assets, quote, target) -> DataFrame:
    keep = [c for c in schemas.LINEAGE_COLUMNS if c in ticks.columns]
    prices = [F.col(f"{s}_{quote}") for _, s in assets]
    converted = [(F.col(f"{s}_{quote}") * rate).alias(f"{s}_{target}") for _, s in reversed(assets)]
    return ticks.select(
        "timestamp", *prices, rate.alias("RATE"), *converted,
        F.date_format(day, "yyyy-MM-dd").alias("EXCH_time"), *keep,
    )


def with_latest_rate(ticks: DataFrame, rate_date, rate: float, assets=schemas.CORE_ASSETS,
                     quote=schemas.CORE_QUOTE, target=schemas.CORE_TARGET) -> DataFrame:
    """Convert ticks of ``rate_date`` with ``rate``; every other tick gets NULL conversions.

    The rate is a literal, so the plan is one projection with no join and the
    day test can be pushed to a Parquet scan.
    """
    same_day = utc_date(F.col("timestamp")) == F.lit(rate_date)
    return _convert(ticks, F.when(same_day, F.lit(float(rate))), F.when(same_day, F.lit(rate_date)),
                    assets, quote, target)


def on_day(ticks: DataFrame, day) -> DataFrame:
    """Ticks of one UTC day; on a date-partitioned dataset the test prunes partitions and row groups."""
    return ticks.where(utc_date(F.col("timestamp")) == F.lit(day))


def with_day_rates(ticks: DataFrame, day_rates: DataFrame, assets=schemas.CORE_ASSETS,
                   quote=schemas.CORE_QUOTE, target=schemas.CORE_TARGET) -> DataFrame:
    """Convert each tick with the rate of its own UTC day (left join on the day).

    The rate table has one row per published day; it is broadcast after a
    size check, so the ticks are never shuffled.
    """
    rates = dimension(day_rates.select(F.col("rate_date").alias("_day"), F.col("rate").alias("_rate")))
    joined = ticks.join(rates, utc_date(F.col("timestamp")) == F.col("_day"), "left")
    return _convert(joined, F.col("_rate"), F.col("_day"), assets, quote, target)


def with_known_rates(ticks: DataFrame, runs: DataFrame, first_run, assets=schemas.CORE_ASSETS,
                     quote=schemas.CORE_QUOTE, target=schemas.CORE_TARGET) -> DataFrame:
    """Convert each tick with the rate that its hourly run knew, if that is dated the tick's UTC day.

    ``runs`` is what ``rates.known_rates`` returns and ``first_run`` its first hour.
    """
    known = dimension(runs.select(F.col("run_at").alias("_run"), F.col("published_at").alias("_at"), F.col("rate").alias("_rate")))
    joined = ticks.join(known, F.col("_run") == run_start(F.col("timestamp"), F.lit(first_run)), "left")
    same_day = utc_date(F.col("_at")) == utc_date(F.col("timestamp"))
    return _convert(joined, F.when(same_day, F.col("_rate")), F.when(same_day, utc_date(F.col("_at"))), assets, quote, target)


def rate_calendar(publications: DataFrame) -> DataFrame:
    """One row per day from the first publication day to one day after the last.

    ``pubs`` holds that day's publications in time order, ``carry`` the last
    publication of any earlier day. The table grows by one row per calendar
    day, so it stays small for any history.
    """
    daily = publications.groupBy(utc_date(F.col("published_at")).alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("published_at", "fetch_id", "rate"))).alias("pubs")
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("day"))
    cal = days.join(daily, "day", "left").withColumn("pubs", F.coalesce("pubs", F.array()))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return cal.withColumn("carry", F.last(F.try_element_at(F.col("pubs"), F.lit(-1)), ignorenulls=True).over(w))


def last_known(ticks: DataFrame, publications: DataFrame) -> DataFrame:
    """Add ``_chosen``, the latest publication at or before each tick (an as-of lookup).

    The as-of join is an equi-join on the UTC day against ``rate_calendar``:
    the answer is the last same-day publication not after the tick, else the
    day's carried rate. Ticks after the calendar use its last day.
    """
    cal = rate_calendar(publications)
    last_day = cal.agg(F.max("day")).first()[0]
    if last_day is None:
        return ticks.withColumn("_chosen", F.lit(None).cast("struct<published_at:timestamp,fetch_id:bigint,rate:double>"))
    cal = dimension(cal.select(F.col("day").alias("_day"), F.col("pubs").alias("_pubs"), F.col("carry").alias("_carry")))
    lookup = F.when(F.col("timestamp").isNotNull(), F.least(utc_date(F.col("timestamp")), F.lit(last_day)))
    joined = ticks.join(cal, F.col("_day") == lookup, "left")
    same_day = F.filter(F.col("_pubs"), lambda p: p["published_at"] <= F.col("timestamp"))
    chosen = F.when(F.size(same_day) > 0, F.try_element_at(same_day, F.lit(-1))).otherwise(F.col("_carry"))
    return joined.withColumn("_chosen", chosen).drop("_day", "_pubs", "_carry")


def with_last_known_rate(ticks: DataFrame, publications: DataFrame, assets=schemas.CORE_ASSETS,
                         quote=schemas.CORE_QUOTE, target=schemas.CORE_TARGET) -> DataFrame:
    """Convert each tick with the latest publication at or before it."""
    joined = last_known(ticks, publications)
    return _convert(joined, F.col("_chosen.rate"), utc_date(F.col("_chosen.published_at")), assets, quote, target)


def rate_staleness(ticks: DataFrame, publications: DataFrame, max_age: float = 86_400) -> DataFrame:
    """How old the last known rate is at each tick, and how many ticks of that day relied on one older than ``max_age`` seconds."""
    dated = last_known(ticks.where(F.col("timestamp").isNotNull()), publications)
    published = F.col("_chosen.published_at")
    age = (F.unix_micros("timestamp") - F.unix_micros(published)) / F.lit(1e6)
    rows = sequences.materialize(dated.select(
        "log_file", "line_no", "timestamp", F.col("_chosen.rate").alias("RATE"), published.alias("published_at"), age.alias("age_seconds"),
        F.coalesce(age > max_age, F.lit(False)).alias("stale"), utc_date(F.col("timestamp")).alias("_date")))
    days = rows.groupBy("_date").agg(F.count_if("stale").alias("stale_ticks_that_day"))
    return rows.join(dimension(days), "_date").drop("_date")


def multi_currency(quotes: DataFrame, usd_history: DataFrame, targets) -> DataFrame:
    """Convert quotes into each target currency with USD-based rates of the tick's UTC day.

    converted = price * rate(target) / rate(quote currency), both rates from
    the same day; NULL when either is missing. The daily rate table is
    broadcast after a size check.
    """
    rates = dimension(usd_history.select(
        F.col("rate_date").alias("_d"), F.col("currency").alias("_c"), F.col("rate").alias("_r")
    ))
    q = quotes.withColumn("_day", utc_date(F.col("tick_time"))).withColumn(
        "target", F.explode(F.array(*[F.lit(t) for t in targets]))
    )
    qr = rates.select(F.col("_d").alias("_qd"), F.col("_c").alias("_qc"), F.col("_r").alias("_qr"))
    tr = rates.select(F.col("_d").alias("_td"), F.col("_c").alias("_tc"), F.col("_r").alias("_tr"))
    j = q.join(qr, (F.col("_qd") == F.col("_day")) & (F.col("_qc") == F.upper("currency")), "left").join(
        tr, (F.col("_td") == F.col("_day")) & (F.col("_tc") == F.col("target")), "left"
    )
    both = F.col("_qr").isNotNull() & F.col("_tr").isNotNull()
    return j.select(
        "log_file", "line_no", "feed", "tick_time", "asset_id", "currency", "price", "target",
        F.when(both, F.col("_day")).alias("rate_date"),
        F.when(both, F.try_divide(F.col("price") * F.col("_tr"), F.col("_qr"))).alias("converted"),
    )
