"""Exchange-rate answers to a daily rate history.

The publisher updates once a day soon after midnight, sometimes again around
noon with corrections, and sometimes skips a day. Every fetch returns the
latest publication, so many fetches repeat one body. A response is *usable*
when its body is a JSON object with ``result`` 'success', a ``base_code``, a
``rates`` object and a parseable ``time_last_update_utc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions import json as J
from tickflow.functions.time import parse_fx_time, utc_date

FX_REASONS = ["no_body", "not_json", "error_result", "bad_time", "missing_target"]


def parse_fx(fetches: DataFrame) -> DataFrame:
    """Decode each fetch body once into typed fields.

    Adds obj, result, base_code, published_at, next_update_at and ``rates``
    (numeric entries only, as map<string, double>).
    """
    parsed = J.with_object(fetches, "body", "_obj")

    def text(key):
        return F.try_variant_get(F.try_element_at(F.col("_obj"), F.lit(key)), "$", "string")

    rates_obj = J.as_object(F.try_element_at(F.col("_obj"), F.lit("rates")))
    return parsed.select(
        *[c for c in fetches.columns],
        F.col("_obj").isNotNull().alias("is_object"),
        text("result").alias("result"),
        text("base_code").alias("base_code"),
        parse_fx_time(text("time_last_update_utc")).alias("published_at"),
        parse_fx_time(text("time_next_update_utc")).alias("next_update_at"),
        J.numeric_entries(rates_obj).alias("rates"),
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Parsed fetches that can give rates."""
    return parsed.where(
        F.col("is_object")
        & (F.col("result") == "success")
        & F.col("base_code").isNotNull()
        & F.col("rates").isNotNull()
        & F.col("published_at").isNotNull()
    )


def quarantine_reason(parsed: DataFrame, target: str = "MAD") -> DataFrame:
    """Add ``reason``: the first check a fetch fails on the way to a ``target`` rate, NULL when sound."""
    return parsed.withColumn(
        "reason",
        F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("no_body"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.coalesce(F.col("result") != "success", F.lit(True)), F.lit("error_result"))
        .when(F.col("published_at").isNull(), F.lit("bad_time"))
        .when(F.try_element_at(F.col("rates"), F.lit(target)).isNull(), F.lit("missing_target")),
    )


def quarantine_fx(parsed: DataFrame, target: str = "MAD") -> DataFrame:
    """Fetches that cannot give a ``target`` rate, with the reason."""
    return (
        quarantine_reason(parsed, target)
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "base", "http_status", "reason")
    )


def rate_entries(usable_fetches: DataFrame) -> DataFrame:
    """One row per usable fetch and numeric currency entry."""
    return usable_fetches.select(
        F.col("base_code").alias("base"),
        "fetch_id",
        "published_at",
        "next_update_at",
        F.explode("rates").alias("currency", "rate"),
    )


def latest_rate_per_day(usable_fetches: DataFrame) -> DataFrame:
    """Rate of the day's latest publication per base, currency and UTC day.

    Ties on publication time go to the highest fetch_id. A currency missing
    from the latest publication falls back to the latest one that has it. The
    aggregate is a combinable max over a struct, so it reduces map-side.
    """
    entries = rate_entries(usable_fetches).withColumn("rate_date", utc_date(F.col("published_at")))
    best = F.max(F.struct("published_at", "fetch_id", "rate", "next_update_at"))
    return (
        entries.groupBy("base", "currency", "rate_date")
        .agg(best.alias("b"))
        .select(
            "base", "currency", "rate_date",
            F.col("b.rate").alias("rate"),
            F.col("b.published_at").alias("published_at"),
            F.col("b.next_update_at").alias("next_update_at"),
        )
    )


def day_rates(usable_fetches: DataFrame, base: str = "USD", currency: str = "MAD") -> DataFrame:
    """rate_date and rate of one pair: the day's latest publication holding it."""
    pair = usable_fetches.where(F.col("base_code") == base).select(
        "fetch_id", "published_at",
        F.try_element_at(F.col("rates"), F.lit(currency)).alias("rate"),
    ).where(F.col("rate").isNotNull())
    best = F.max(F.struct("published_at", "fetch_id", "rate"))
    return (
        pair.groupBy(utc_date(F.col("published_at")).alias("rate_date"))
        .agg(best.alias("b"))
        .select("rate_date", F.col("b.rate").alias("rate"), F.col("b.published_at").alias("published_at"))
    )


def publications_of_pair(usable_fetches: DataFrame, base: str = "USD", currency: str = "MAD") -> DataFrame:
    """Every usable publication instant of a pair with its rate (latest fetch wins per instant)."""
    pair = usable_fetches.where(F.col("base_code") == base).select(
        "fetch_id", "published_at",
        F.try_element_at(F.col("rates"), F.lit(currency)).alias("rate"),
    ).where(F.col("rate").isNotNull())
    best = F.max(F.struct("fetch_id", "rate"))
    return pair.groupBy("published_at").agg(best.alias("b")).select(
        "published_at", F.col("b.fetch_id").alias("fetch_id"), F.col("b.rate").alias("rate")
    )


def latest_rate(usable_fetches: DataFrame, base: str = "USD", currency: str = "MAD") -> DataFrame:
    """One row at most: the pair's latest publication overall (ties: highest fetch_id)."""
    pair = usable_fetches.where(F.col("base_code") == base).select(
        "fetch_id", "published_at",
        F.try_element_at(F.col("rates"), F.lit(currency)).alias("rate"),
    ).where(F.col("rate").isNotNull())
    best = F.max(F.struct("published_at", "fetch_id", "rate"))
    return pair.agg(best.alias("b")).where(F.col("b").isNotNull()).select(
        F.col("b.rate").alias("rate"),
        F.col("b.published_at").alias("published_at"),
        utc_date(F.col("b.published_at")).alias("rate_date"),
    )


def run_start(time: Column, first: Column | None = None) -> Column:
    """Start of the first hourly run at or after ``time``, and not before ``first``."""
    hour = F.date_trunc("hour", time - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 HOUR")
    return hour if first is None else F.greatest(hour, first)


def known_rates(usable_fetches: DataFrame, last_run: Column, base: str = "USD", currency: str = "MAD") -> DataFrame:
    """For each hourly run, the pair's latest publication among the answers received by its start.

    Covers the runs from the first that knows a rate to ``last_run``, or only the
    first if that comes later. One row for each hour, so the running maximum over
    all of them stays small.
    """
    pair = usable_fetches.where((F.col("base_code") == base) & F.col("fetched_at").isNotNull()).select(
        run_start(F.col("fetched_at")).alias("run_at"), "fetch_id", "published_at",
        F.try_element_at(F.col("rates"), F.lit(currency)).alias("rate"),
    ).where(F.col("rate").isNotNull())
    newest = pair.groupBy("run_at").agg(F.max(F.struct("published_at", "fetch_id", "rate")).alias("new"))
    bounds = newest.agg(F.min("run_at").alias("first")).where(F.col("first").isNotNull())
    last = F.greatest(F.col("first"), last_run)
    runs = bounds.select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 HOUR"))).alias("run_at"))
    known = F.max("new").over(Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.join(newest, "run_at", "left").select("run_at", known.alias("known")).select("run_at", "known.*")


def fx_publications(usable_fetches: DataFrame, target: str = "MAD") -> DataFrame:
    """The publisher's distinct publications, with how often each was fetched."""
    mad = F.try_element_at(F.col("rates"), F.lit(target))
    return (
        usable_fetches.groupBy(F.col("base_code").alias("base"), "published_at")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.size("rates")).cast("int").alias("currencies"),
            F.max(F.when(mad.isNotNull(), F.struct(F.col("fetch_id"), mad.alias("rate")))).alias("m"),
        )
        .select(
            "base", "published_at", "fetches", "first_fetched_at", "last_fetched_at", "currencies",
            F.col("m.rate").alias("mad_rate"),
        )
    )


def fx_missing_days(usable_fetches: DataFrame, fetches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Days in [first_day, last_day] on which a base has no usable publication dated that day.

    Per base, the dated days are collected as a set bounded by the calendar
    range, and the missing ones are the calendar minus that set.
    """
    start, end = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    pub_day = utc_date(F.col("published_at"))
    per_base = usable_fetches.groupBy(F.col("base_code").alias("base")).agg(
        F.collect_set(F.when(pub_day.between(start, end), pub_day)).alias("days")
    )
    missing = per_base.select(
        "base", F.explode(F.array_except(F.sequence(start, end), F.col("days"))).alias("missing_date")
    )
    counts = fetches.groupBy("base", utc_date(F.col("requested_at")).alias("missing_date")).agg(
        F.count_distinct("fetch_id").alias("fetches_that_day")
    )
    return missing.join(counts, ["base", "missing_date"], "left").select(
        "base", "missing_date", F.coalesce("fetches_that_day", F.lit(0)).cast("bigint").alias("fetches_that_day")
    )


def fx_rate_changes(history: DataFrame) -> DataFrame:
    """Each daily rate against the previous published day of the same base and currency."""
    w = Window.partitionBy("base", "currency").orderBy("rate_date")
    prev_date = F.lag("rate_date").over(w)
    prev_rate = F.lag("rate").over(w)
    out = history.select("base", "currency", "rate_date", "rate", prev_date.alias("prev_rate_date"), prev_rate.alias("prev_rate"))
    return out.select(
        "base", "currency", "rate_date", "rate", "prev_rate_date", "prev_rate",
        F.when(F.col("prev_rate") != 0, F.try_subtract(F.try_divide("rate", "prev_rate"), F.lit(1.0))).alias("change"),
        F.datediff("rate_date", "prev_rate_date").cast("int").alias("gap_days"),
    )


def cross_rates(history: DataFrame, base: str = "USD") -> DataFrame:
    """Every ordered currency pair per day from one base's daily rates.

    rate(a, b) = units of b per unit of a = rate_b / rate_a. The pairs are an
    equi-join on rate_date, so each day's work is bounded by the square of the
    number of currency codes the publisher lists (about sixty).
    """
    day = history.where(F.col("base") == base).select("rate_date", "currency", "rate")
    a = day.select("rate_date", F.col("currency").alias("from_currency"), F.col("rate").alias("from_rate"))
    b = day.select("rate_date", F.col("currency").alias("to_currency"), F.col("rate").alias("to_rate"))
    pairs = a.where(F.col("from_rate") != 0).join(b, "rate_date").where(F.col("from_currency") != F.col("to_currency"))
    return pairs.select(
        "rate_date", "from_currency", "to_currency", F.try_divide("to_rate", "from_rate").alias("rate")
    )


def fx_records(parsed: DataFrame, targets=("MAD",)) -> DataFrame:
    """One FX record per usable response and target currency.

    Columns: ``base/target`` (pair label such as 'USD/MAD'), rate (NULL when
    the target is missing), datetime and time_next_update (UTC, whole
    seconds, no zone), plus fetch_id.
    """
    from tickflow.functions.time import format_fx_time

    t = usable(parsed).withColumn("target", F.explode(F.array(*[F.lit(x) for x in targets])))
    return t.select(
        "fetch_id",
        F.concat_ws("/", F.col("base_code"), F.col("target")).alias("base/target"),
        F.try_element_at(F.col("rates"), F.col("target")).alias("rate"),
        format_fx_time(F.col("published_at")).alias("datetime"),
        format_fx_time(F.col("next_update_at")).alias("time_next_update"),
    )
