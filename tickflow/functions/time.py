"""Time parsing and formatting as built-in column expressions.

Sessions run in UTC (see ``tickflow.session``), so a time without an offset is
read as UTC and ``to_date`` yields the UTC calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the loggers write it: 'T' or one space between date
# and time, whole seconds, an optional fraction of up to six digits, and an
# optional offset (Z, +hh, +hhmm or +hh:mm).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?\z"

# Publication times of the exchange-rate endpoint look like
# 'Tue, 02 Jan 2024 00:02:31 +0000'. Spark rejects the weekday field in parse
# patterns, so the English weekday prefix is checked and removed first.
FX_WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
FX_TIME_PATTERN = "dd MMM yyyy HH:mm:ss Z"

TICK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FX_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_tick_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; anything else, impossible dates included, gives NULL."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def parse_fx_time(text: Column) -> Column:
    """An RFC-1123 style publication time to a UTC timestamp, NULL when unparseable."""
    return F.when(
        text.rlike(FX_WEEKDAY_PREFIX),
        F.try_to_timestamp(F.regexp_replace(text, FX_WEEKDAY_PREFIX, ""), F.lit(FX_TIME_PATTERN)),
    )


def format_tick_time(ts: Column) -> Column:
    """A timestamp as the log writes it: UTC, microseconds, no offset."""
    return F.date_format(ts, TICK_TIME_FORMAT)


def format_fx_time(ts: Column) -> Column:
    """A timestamp to whole seconds with no zone, as FX records carry it."""
    return F.date_format(ts, FX_TIME_FORMAT)


def exact(local: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp with its zone.

    Spark hands timestamps to Python in the machine's local time without a zone.
    Where clocks go back, an hour then stands for two, so bounds must carry one
    before they are shifted or used in a filter.
    """
    return local and local.astimezone(dt.UTC)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(ts)
