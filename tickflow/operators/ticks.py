"""Raw log lines to typed ticks.

A log line is one JSON object: asset keys holding ``{currency: price}``
objects, plus an ISO-8601 ``"timestamp"`` stamped at receipt. Lines may be
cut off, carry bad times, miss assets or repeat in retry files; every operator
here keeps one output row per logged line unless it states otherwise.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow import schemas
from tickflow.functions import json as J
from tickflow.functions.time import parse_tick_time, utc_date

_OBJECT_TEXT = r"^\s*\{"


def parse_log(lines: DataFrame) -> DataFrame:
    """Add ``obj`` (the line as map<string, variant>, NULL unless a JSON object) and ``tick_time``."""
    parsed = J.with_object(lines, "line", "obj")
    ts_text = F.try_variant_get(F.try_element_at("obj", F.lit("timestamp")), "$", "string")
    return parsed.withColumn(
        "tick_time", F.when(F.col("obj").isNotNull(), parse_tick_time(ts_text))
    )


def price_maps(obj: Column) -> Column:
    """map<asset, map<currency, double>> of every top-level object entry.

    Inner entries keep numbers (as DOUBLE) and JSON nulls (as NULL); text,
    booleans and nested structures are left out.
    """
    assets = F.map_filter(obj, lambda k, v: J.is_object(v))
    return F.transform_values(
        assets,
        lambda k, v: F.transform_values(
            F.map_filter(J.as_object(v), lambda c, p: J.is_number(p) | F.is_variant_null(p)),
            lambda c, p: F.try_variant_get(p, "$", "double"),
        ),
    )


def read_tick_log(lines: DataFrame) -> DataFrame:
    """Typed view of each line: validity, tick time and the nested price map."""
    parsed = parse_log(lines)
    return parsed.select(
        "log_file",
        "line_no",
        "feed",
        F.col("obj").isNotNull().alias("valid"),
        "tick_time",
        price_maps(F.col("obj")).alias("prices"),
    )


def core_ticks(lines: DataFrame, assets=schemas.CORE_ASSETS, quote: str = schemas.CORE_QUOTE) -> DataFrame:
    """Wide flatten with a declared schema: timestamp and one price column per asset.

    Columns are ``timestamp`` then ``<SYMBOL>_<quote>`` in asset order, with
    the lineage columns log_file and line_no in front. A line that is not a
    JSON object gives NULL in every column; a price that is not a number gives
    NULL in its own column only.
    """
    schema = schemas.price_line_schema(assets, quote)
    text = F.when(F.col("line").rlike(_OBJECT_TEXT) & J.parse(F.col("line")).isNotNull(), F.col("line"))
    rec = F.from_json(text, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    cols = [parse_tick_time(rec["timestamp"]).alias("timestamp")]
    cols += [rec[asset][quote].alias(f"{symbol}_{quote}") for asset, symbol in assets]
    return lines.select("log_file", "line_no", *cols)


#: What read_lines() finds in a line.
_READ = "struct<time:string,quotes:array<struct<asset_id:string,currency:string,price:double>>>"


def read_lines(lines: pa.Array, wanted: pa.Array) -> pa.Array:
    """The timestamp and the wanted quotes of each line, both NULL unless the line is a JSON object.

    ``wanted`` is the feed's asset_ids and vs_currencies as JSON. Lines are read by
    the rules of ``functions.json.parse``, but no VARIANT is made for each price.
    """
    configs: dict = {None: ([], [])}
    times, ends, assets, currencies, prices = [], [0], [], [], []
    for text, config in zip(lines.to_pylist(), wanted.to_pylist(), strict=True):
        found = J.read_object(text)
        if config not in configs:
            lists = json.loads(config)
            configs[config] = lists.get("asset_ids") or [], lists.get("vs_currencies") or []
        for asset in configs[config][0] if found else []:
            quoted = found.get(asset)
            if type(quoted) is dict:
                for currency in configs[config][1]:
                    if currency in quoted:
                        price = quoted[currency]
                        assets.append(asset)
                        currencies.append(currency)
                        prices.append(price + 0.0 if type(price) is float else None)
        time = found.get("timestamp") if found else None
        times.append(time if type(time) is str and time.isascii() else None)
        ends.append(None if found is None else len(prices))
    quotes = pa.StructArray.from_arrays(
        [pa.array(assets, pa.string()), pa.array(currencies, pa.string()), pa.array(prices, pa.float64())], ["asset_id", "currency", "price"])
    return pa.StructArray.from_arrays([pa.array(times, pa.string()), _lists(ends, quotes)], ["time", "quotes"])


def _lists(ends: list, values: pa.Array) -> pa.Array:
    """Cuts ``values`` into lists that end at ``ends``; there is no list where an end is missing."""
    offsets = []
    for end in ends:
        offsets.append(offsets[-1] if end is None else end)
    missing = pa.array([end is None for end in ends[1:]], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=missing)


def _unfolded(df: DataFrame, array: str | Column, *columns: str) -> DataFrame:
    """``columns`` and the fields of each element of ``array``, whose first field is never NULL.

    Spark would put a test for empty arrays before a plain ``inline``, and so
    work out the array twice for each row.
    """
    rows = df.select(*columns, F.inline_outer(array))
    return rows.where(F.col(rows.columns[len(columns)]).isNotNull())


def flatten_quotes_long(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per line, configured asset present in it, and configured currency present under it.

    ``feeds`` carries feed, asset_ids and vs_currencies (see
    ``sources.tables.feed_config``). Keys outside the feed's lists give no row;
    a JSON null price gives a row with NULL price.
    """
    return _unfolded(quote_lists(lines, feeds), "quotes", "log_file", "line_no", "feed", "tick_time")


def quote_lists(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per line that is a JSON object, with all its quotes in an array of (asset_id, currency, price).

    Lines of feeds without a configuration have no quotes.
    """
    wanted = feeds.select("feed", F.to_json(F.struct("asset_ids", "vs_currencies")).alias("wanted"))
    texts = lines.select("log_file", "line_no", "feed", "line").join(wanted, "feed", "left")
    # Out of a generator, what was read is not worked out again for each later filter and column.
    read = texts.select("log_file", "line_no", "feed", F.inline(F.array(F.arrow_udf(read_lines, _READ)("line", "wanted"))))
    return read.where(F.col("quotes").isNotNull()).select("log_file", "line_no", "feed", parse_tick_time(F.col("time")).alias("tick_time"), "quotes")


def counted_quotes(lists: DataFrame, counts: Callable[[Column], Column], span: str = "hour") -> DataFrame:
    """One quote per feed, asset, currency and tick time: of those that ``counts`` accepts, the one from the earliest log line.

    ``lists`` is what quote_lists() returns. A line crosses the shuffle once with
    all its quotes, dealt by feed and ``span``, the start of the hour or day. Steps
    that group the quotes by feed, span and more need no other shuffle.
    """
    timed = lists.where(F.col("tick_time").isNotNull()).withColumns({"quotes": F.filter("quotes", counts), "span": F.date_trunc(span, "tick_time")})
    same_tick = Window.partitionBy("tick_time", "feed", "span").orderBy("log_file", "line_no")
    series = F.transform("quotes", lambda q: F.struct(q["asset_id"], q["currency"]))
    earlier = F.collect_set(series).over(same_tick.rowsBetween(Window.unboundedPreceding, -1))
    dealt = timed.repartition("feed", "span").withColumn("earlier", earlier)
    new = F.filter("quotes", lambda q: ~F.exists("earlier", lambda told: F.array_contains(told, F.struct(q["asset_id"], q["currency"]))))
    first = F.when(F.size("earlier") == 0, F.col("quotes")).otherwise(new)
    return _unfolded(dealt, first, "feed", "span", "tick_time", "log_file", "line_no")


def streamed_quotes(lists: DataFrame) -> DataFrame:
    """One priced quote per feed, asset, currency and tick time, that of the earliest log line, in a stream.

    ``lists`` is what quote_lists() returns, with a watermark on tick_time. The state
    has one row for each tick with all its quotes, and not one for each quote.
    """
    line = F.struct("log_file", "line_no", F.filter("quotes", lambda q: q["price"].isNotNull()).alias("quotes"))
    by_tick = lists.groupBy("feed", "tick_time").agg(F.array_sort(F.collect_set(line)).alias("lines"))
    told = F.flatten(F.col("lines")["quotes"])
    by_tick = by_tick.select("feed", "tick_time", told.alias("quotes"), F.size("lines").alias("n"))
    series = F.transform("quotes", lambda q: F.struct(q["asset_id"], q["currency"]))
    first = F.filter("quotes", lambda q, i: F.array_position(series, F.struct(q["asset_id"], q["currency"])) == i + 1)
    return _unfolded(by_tick, F.when(F.col("n") == 1, F.col("quotes")).otherwise(first), "feed", "tick_time")


def currency_pairs(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each two quotes of one asset in one line: the codes in upper case and in order, and the implied rate between them.

    Pairs are formed inside the line, which holds few quotes, so nothing is joined.
    Only prices above 0 count, and copies of a line count once. Lines are dealt by
    feed and ``tick_date`` with all their quotes, so that steps that group the pairs
    by these and more need no other shuffle.
    """
    lists = quote_lists(lines, feeds).where(F.col("tick_time").isNotNull())
    sound = F.transform(F.filter("quotes", lambda q: q["price"] > 0), lambda q: F.struct(q["asset_id"], F.upper(q["currency"]).alias("code"), q["price"]))
    dealt = lists.select("feed", utc_date(F.col("tick_time")).alias("tick_date"), "log_file", "line_no", sound.alias("quotes")).repartition("feed", "tick_date")
    once = dealt.dropDuplicates(["feed", "tick_date", "log_file", "line_no"])

    def pairs(a: Column) -> Column:
        others = F.filter("quotes", lambda b: (b["asset_id"] == a["asset_id"]) & (b["code"] > a["code"]))
        return F.transform(others, lambda b: F.struct(
            a["code"].alias("from_currency"), b["code"].alias("to_currency"), (b["price"] / a["price"]).alias("rate")))

    return _unfolded(once, F.flatten(F.transform("quotes", pairs)), "feed", "tick_date")


def bad_line_reason(obj: Column, tick_time: Column) -> Column:
    """First reason a line cannot become a tick, NULL for a sound line."""
    has_prices = F.exists(
        F.map_values(obj),
        lambda v: J.is_object(v) & F.exists(F.map_values(J.as_object(v)), lambda p: J.is_number(p)),
    )
    return (
        F.when(obj.isNull(), F.lit("not_json"))
        .when(tick_time.isNull(), F.lit("bad_timestamp"))
        .when(~has_prices, F.lit("no_prices"))
    )


def with_line_status(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``reason``: NULL for sound lines, else why the line fails."""
    parsed = parse_log(lines)
    return parsed.withColumn("reason", bad_line_reason(F.col("obj"), F.col("tick_time")))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become ticks, each with the first failing rule and the text unchanged."""
    return (
        with_line_status(lines)
        .where(F.col("reason").isNotNull())
        .select("log_file", "line_no", "feed", "reason", "line")
    )


def dedupe_ticks(lines: DataFrame) -> DataFrame:
    """One row per feed and tick time, with how many lines carried it.

    The kept line is the one with the smallest log_file, then line_no. The
    grouping aggregates are all combinable, so repeats collapse map-side
    before the shuffle.
    """
    parsed = parse_log(lines).where(F.col("obj").isNotNull() & F.col("tick_time").isNotNull())
    first = F.min(F.struct("log_file", "line_no", "line"))
    return (
        parsed.groupBy("feed", "tick_time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("line").alias("distinct_texts"),
            first.alias("first"),
        )
        .select(
            "feed", "tick_time", "copies", "distinct_texts",
            F.col("first.log_file").alias("log_file"),
            F.col("first.line_no").alias("line_no"),
            F.col("first.line").alias("line"),
        )
    )


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects with a tick time, with their UTC ``tick_date``."""
    parsed = parse_log(lines).where(F.col("obj").isNotNull() & F.col("tick_time").isNotNull())
    return parsed.withColumn("tick_date", utc_date(F.col("tick_time")))
