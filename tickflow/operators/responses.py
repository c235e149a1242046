"""Validation and stamping of raw price answers before they enter the log.

An answer is accepted when its body is a JSON object without a top-level
"error" or "status" key, whatever their value; the HTTP status is not used.
An accepted answer becomes one log line: the body with "timestamp" set to the
time of receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions.time import format_tick_time, utc_date

REASONS = ["no_body", "not_object", "error_key", "status_key", "accepted"]


def rejection_reason(body: Column, obj: Column) -> Column:
    """First rule an answer body breaks, or 'accepted'; ``obj`` is the body as an object."""
    return (
        F.when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(obj.isNull(), F.lit("not_object"))
        .when(F.map_contains_key(obj, "error"), F.lit("error_key"))
        .when(F.map_contains_key(obj, "status"), F.lit("status_key"))
        .otherwise(F.lit("accepted"))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``reason`` and ``accepted`` to each response."""
    parsed = J.with_object(responses, "body", "_obj")
    return parsed.withColumn("reason", rejection_reason(F.col("body"), F.col("_obj"))).withColumn(
        "accepted", F.col("reason") == "accepted"
    ).drop("_obj")


def validate(responses: DataFrame) -> DataFrame:
    """response_id, feed, accepted and reason per distinct response."""
    return classify(responses).select("response_id", "feed", "accepted", "reason")


def accepted_lines(responses: DataFrame) -> DataFrame:
    """Log rows for accepted answers: response_id, feed, fetched_at, tick_date, line."""
    parsed = J.with_object(responses, "body", "_obj")
    ok = (
        parsed.where(F.col("_obj").isNotNull())
        .where(~F.map_contains_key("_obj", "error") & ~F.map_contains_key("_obj", "status"))
    )
    stamp = F.create_map(F.lit("timestamp"), format_tick_time(F.col("fetched_at")).cast("variant"))
    return ok.select(
        "response_id",
        "feed",
        "fetched_at",
        utc_date(F.col("fetched_at")).alias("tick_date"),
        F.to_json(F.map_concat(F.map_filter("_obj", lambda k, v: k != "timestamp"), stamp)).alias("line"),
    )
