"""Replaying hourly runs with what each of them knew."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same, rows_of_spark
from tickflow import schemas, session
from tickflow.plans import replay
from tickflow.sources.targets import ParquetTarget


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_replay_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(replay.run_replay_hourly_runs(spark, folder), folder, replay.REPLAYED_ROWS_SQL)


def test_a_second_replay_adds_nothing(spark, small_root):
    base = session.work_dir(spark, "replayed-twice")
    target = ParquetTarget(f"{base}/target")
    loaded, report = replay.replay(spark, small_root, target, base)
    rows = rows_of_spark(loaded.select(*schemas.ENRICHED_COLUMNS))
    assert rows == rows_of_spark(target.read(spark)) != []
    assert report.groupBy().sum("rows_read", "rows_loaded").first()[:] == (len(rows), len(rows))
    again, report = replay.replay(spark, small_root, target, base)
    assert again.count() == 0 and len(rows) == target.read(spark).count()
    assert report.groupBy().sum("rows_loaded").first()[0] == 0


def made_up_tables(spark, folder: str, ticks: list[str], rates: list[tuple]) -> str:
    """Price answers at some times, and exchange-rate answers as (received, published day, rate)."""
    at = lambda text: dt.datetime.fromisoformat(f"2024-01-{text}+00:00")
    prices = [(k, schemas.CORE_FEED, at(time), at(time), 200, '{"bitcoin": {"usd": 2}, "ethereum": {"usd": null}}') for k, time in enumerate(ticks)]
    answers = [(k, "USD", at(time), at(time), 200, json.dumps({
        "result": "success", "base_code": "USD", "rates": {"MAD": rate}, "time_last_update_utc": f"Tue, {day:02} Jan 2024 00:00:01 +0000"}))
        for k, (time, day, rate) in enumerate(rates)]
    spark.createDataFrame(prices, schemas.PRICE_RESPONSE_SCHEMA).write.parquet(f"{folder}/price_responses.parquet")
    spark.createDataFrame(answers, schemas.FX_RESPONSE_SCHEMA).write.parquet(f"{folder}/fx_responses.parquet")
    return folder


def test_runs_use_only_what_they_know(spark, tmp_path):
    ticks = ["01T08:30:00", "02T10:00:00", "02T10:00:00.000001", "02T12:30:00", "03T01:10:00"]
    rates = [("01T09:30:00", 1, 5.0), ("02T10:00:00.000001", 2, 10.0), ("02T12:10:00", 1, 6.0), ("02T13:00:00", 2, 11.0)]
    found = replay.run_replay_hourly_runs(spark, made_up_tables(spark, str(tmp_path), ticks, rates)).orderBy("timestamp").collect()
    assert [(f"{r.run_at:%dT%H}", r.RATE, r.BTC_MAD, r.EXCH_time) for r in found] == [
        ("01T10", 5.0, 10.0, "2024-01-01"),   # the run at 9 knows no rate and fails
        ("02T10", None, None, None),          # the rate of the day is received just too late
        ("02T11", 10.0, 20.0, "2024-01-02"),
        ("02T13", 11.0, 22.0, "2024-01-02"),  # the latest publication, of two received since
        ("03T02", None, None, None)]


def test_without_a_rate_nothing_is_loaded(spark, tmp_path):
    assert replay.run_replay_hourly_runs(spark, made_up_tables(spark, str(tmp_path), ["01T08:30:00"], [])).count() == 0
