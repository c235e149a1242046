"""Writes that follow the size of a day, streams with late files, and shuffles without line texts."""

import pytest
from pyspark.sql import functions as F

from tickflow import schemas, session
from tickflow.operators import ticks
from tickflow.plans import enrichment, reports


#: Reads even a small file in many parts.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1k"}


def test_a_large_day_is_written_by_many_tasks(spark):
    rows = spark.range(200_000).select(
        F.timestamp_seconds(F.col("id") % 86_000).alias("timestamp"), F.rand(1).alias("RATE"),
        F.lit("a").alias("log_file"), F.col("id").alias("line_no"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, out = spark.conf.get(size), session.work_dir(spark, "large-day")
    spark.conf.set(size, "256k")
    try:
        counts = enrichment.write_enriched(rows.union(rows.limit(10)), out, deduplicated=False)
    finally:
        spark.conf.set(size, before)
    assert counts["rows"] == 200_000
    assert len(spark.read.parquet(out).inputFiles()) > 2


def test_candles_shuffle_line_text_only_where_the_scan_has_few_parts(spark, small_root):
    def plan():
        return reports.run_hourly_candles(spark, small_root)._jdf.queryExecution().executedPlan().toString()

    assert "hashpartitioning(log_file" in plan()
    for name, value in SMALL_SPLITS.items():
        spark.conf.set(name, value)
    try:
        assert "hashpartitioning(log_file" not in plan()
    finally:
        for name in SMALL_SPLITS:
            spark.conf.unset(name)


@pytest.mark.parametrize("run", [reports.run_hourly_candles, reports.run_daily_return_volatility, reports.run_implied_rate_check])
def test_quotes_are_unfolded_after_their_lines_are_dealt(spark, small_root, run):
    """Only lines with all their quotes are shuffled, not each quote, and an array of quotes is worked out once."""
    plan = run(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(feed" not in plan[:plan.index("inline(")]
    assert "size(flatten" not in plan


def line(number: int, time: str, prices: str) -> tuple:
    """A log line made up for these tests."""
    return "a", number, "f", f'{{{prices}, "timestamp": "2024-01-0{time}"}}'


def test_streamed_quotes_count_from_the_earliest_line(spark):
    """A tick's state is one row, from which later lines fill in only what earlier ones lack."""
    lines = [line(2, "1T10:00:00", '"coin": {"usd": 2}, "gem": {"usd": 8}'), line(1, "1T10:00:00", '"coin": {"usd": 1}, "gem": {"usd": null}')]
    feeds = spark.createDataFrame([("f", ["coin", "gem"], ["usd"])], "feed string, asset_ids array<string>, vs_currencies array<string>")
    lists = ticks.quote_lists(ticks.parse_log(spark.createDataFrame(lines, schemas.TICK_LOG_SCHEMA)), feeds)
    assert {(r.asset_id, r.price) for r in ticks.streamed_quotes(lists).collect()} == {("coin", 1.0), ("gem", 8.0)}


def quotes_that_count(spark, lines: list[tuple]):
    feeds = spark.createDataFrame([("f", ["coin", "gem"], ["usd"])], "feed string, asset_ids array<string>, vs_currencies array<string>")
    parsed = ticks.parse_log(spark.createDataFrame(lines, schemas.TICK_LOG_SCHEMA))
    return ticks.counted_quotes(ticks.quote_lists(parsed, feeds), lambda q: q["price"].isNotNull())


def test_each_quote_counts_from_the_earliest_line_that_has_it(spark):
    lines = [line(2, "1T10:00:00", '"coin": {"usd": 2}, "gem": {"usd": 8}'), line(1, "1T10:00:00", '"coin": {"usd": 1}, "gem": {"usd": null}'),
             line(1, "1T10:00:00", '"coin": {"usd": 1}, "gem": {"usd": null}'), line(3, "1T10:00:00", '"coin": {"usd": "3"}, "gem": {"usd": 9}')]
    assert {(r.asset_id, r.line_no, r.price) for r in quotes_that_count(spark, lines).collect()} == {("coin", 1, 1.0), ("gem", 2, 8.0)}
