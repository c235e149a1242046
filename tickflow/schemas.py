"""Declared schemas and column layouts of the pipeline's datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the enriched tick dataset and of the database target table, in
# the order the target table was created with.
ENRICHED_COLUMNS = ["timestamp", "BTC_usd", "ETH_usd", "RATE", "ETH_MAD", "BTC_MAD", "EXCH_time"]

ENRICHED_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("BTC_usd", T.DoubleType()),
    T.StructField("ETH_usd", T.DoubleType()),
    T.StructField("RATE", T.DoubleType()),
    T.StructField("ETH_MAD", T.DoubleType()),
    T.StructField("BTC_MAD", T.DoubleType()),
    T.StructField("EXCH_time", T.StringType()),
])

# Lineage columns carried next to enriched rows in the Parquet datasets, so a
# loader can pick the earliest logged line among rows that share a tick time.
LINEAGE_COLUMNS = ["log_file", "line_no"]

# Assets of the core feed: JSON key in the price answer and the ticker used in
# column names. The core feed quotes them in US dollars.
CORE_FEED = "core-usd"
CORE_ASSETS = [("bitcoin", "BTC"), ("ethereum", "ETH")]
CORE_QUOTE = "usd"
CORE_TARGET = "MAD"

TICK_LOG_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

PRICE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FX_RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("base", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def price_line_schema(assets=CORE_ASSETS, quote=CORE_QUOTE) -> T.StructType:
    """Declared schema of a raw log line for a wide flatten of fixed assets."""
    fields = [
        T.StructField(asset, T.StructType([T.StructField(quote, T.DoubleType())]))
        for asset, _ in assets
    ]
    fields.append(T.StructField("timestamp", T.StringType()))
    return T.StructType(fields)
