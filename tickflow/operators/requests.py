"""Reports over the price requests themselves: failures, streaks and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions.time import utc_date
from tickflow.operators import quantiles, responses, sequences


def error_breakdown(resp: DataFrame) -> DataFrame:
    """Answers per feed, request day, HTTP status and validation outcome."""
    return (
        responses.classify(resp)
        .groupBy("feed", utc_date(F.col("requested_at")).alias("request_date"), "http_status", "reason")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def error_streaks(resp: DataFrame, min_run: int = 3, chunk: str = "day") -> DataFrame:
    """Maximal runs of consecutive rejected answers per feed, of length >= min_run.

    Each failure is tagged with the last accepted answer before it (an
    anchor), so a run is a group of failures sharing one anchor.
    """
    c = sequences.materialize(
        responses.classify(resp).select("feed", "requested_at", "response_id", "accepted", "fetched_at")
    )
    tagged = sequences.last_marked(
        c, ["feed"], ["requested_at", "response_id"], F.col("accepted"), "requested_at", chunk
    )
    fails = tagged.where(~F.col("accepted"))
    runs = fails.groupBy("feed", "_anchor").agg(
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("fetched_at").isNull()).alias("timeouts"),
    )
    return runs.where(F.col("failures") >= min_run).select(
        "feed", "first_requested_at", "last_requested_at", "failures", "timeouts"
    )


def _with_latency(resp: DataFrame) -> DataFrame:
    """Add ``latency_ms`` from request to receipt, NULL for a request that timed out."""
    return resp.withColumn("latency_ms", (F.unix_micros("fetched_at") - F.unix_micros("requested_at")) / F.lit(1000.0))


def latency_daily(resp: DataFrame) -> DataFrame:
    """Per feed and request day: answered count, nearest-rank p50/p95, worst latency, timeouts."""
    keys = ["feed", "request_date"]
    dated = _with_latency(resp).withColumn("request_date", utc_date(F.col("requested_at")))
    timed = F.col("latency_ms").isNotNull()
    return quantiles.ranked(dated, keys, "latency_ms").groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(timed, F.col("n"))), F.lit(0)).alias("responses"),
        quantiles.nearest_rank("latency_ms", 500).alias("p50_ms"),
        quantiles.nearest_rank("latency_ms", 950).alias("p95_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.coalesce(F.sum(F.when(~timed, F.col("n"))), F.lit(0)).alias("timeouts"),
    )


#: Ten minutes in microseconds, and how many of them a day has.
STEP, STEPS_A_DAY = 600_000_000, 144


def latency_alerts(resp: DataFrame, factor: float = 2.0) -> DataFrame:
    """Ten-minute windows in which a feed's 95th percentile of latency is above ``factor`` times its median of the day before.

    The latencies of a window are one sorted array, limited by how often a feed is
    polled. A window's day before is put together from the arrays of its 144
    windows. For that, each array is dealt to its own day and the next, so that a
    task holds two days of one feed at most.
    """
    place = F.floor(F.unix_micros("requested_at") / STEP)
    timed = _with_latency(resp).where(F.col("latency_ms").isNotNull())
    steps = timed.groupBy("feed", place.alias("step")).agg(F.sort_array(F.collect_list("latency_ms")).alias("latencies"))
    own = F.floor(F.col("step") / STEPS_A_DAY)
    dealt = steps.select("*", F.explode(F.array(own, own + 1)).alias("day"))
    before = Window.partitionBy("feed", "day").orderBy("step").rangeBetween(-STEPS_A_DAY, -1)
    known = dealt.withColumn("before", F.flatten(F.collect_list("latencies").over(before))).where((F.col("day") == own) & (F.size("before") > 0))

    def at(values: Column, thousandths: int) -> Column:
        return F.element_at(values, ((F.size(values) * thousandths + 999) / 1000).cast("int"))

    return known.select(
        "feed", F.timestamp_micros(F.col("step") * STEP).alias("window_start"), F.size("latencies").cast("long").alias("responses"),
        at(F.col("latencies"), 950).alias("p95_ms"), at(F.sort_array("before"), 500).alias("median_ms"),
    ).where(F.col("p95_ms") > F.lit(factor) * F.col("median_ms"))
