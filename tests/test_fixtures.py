"""Hand-written cases: FX records, the enrichment edge cases, and raw log files."""

import datetime as dt

from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import enrich, rates, ticks
from tickflow.plans import inputs
from tickflow.sources import files, growing

FX_SCHEMA = "fetch_id long, base string, requested_at timestamp, fetched_at timestamp, http_status int, body string"

# Made-up exchange-rate answer for the test.
FX_BODY = ('{"result": "success", "base_code": "USD", "time_last_update_utc": "Tue, 02 Jan 2024 00:02:31 +0000", '
           '"time_next_update_utc": "Wed, 03 Jan 2024 00:20:00 +0000", "rates": {"USD": 1, "MAD": 9.5, "EUR": 0.875}}')


def fx(spark, *bodies):
    return rates.parse_fx(spark.createDataFrame([(i, "USD", None, None, 200, b) for i, b in enumerate(bodies)], FX_SCHEMA))


def test_fx_record_fields(spark):
    rec = rates.fx_records(fx(spark, FX_BODY)).collect()[0]
    assert rec["base/target"] == "USD/MAD"
    assert isinstance(rec["rate"], float) and rec["rate"] == 9.5
    assert rec["datetime"] == "2024-01-02 00:02:31"
    assert rec["time_next_update"] == "2024-01-03 00:20:00"


def test_fx_offset_is_applied(spark):
    body = FX_BODY.replace("Tue, 02 Jan 2024 00:02:31 +0000", "Tue, 02 Jan 2024 00:30:00 +0100")
    assert rates.fx_records(fx(spark, body)).collect()[0]["datetime"] == "2024-01-01 23:30:00"


def test_fx_missing_target_gives_null_rate_and_no_usable_rate(spark):
    body = FX_BODY.replace(', "MAD": 9.5', "")
    parsed = fx(spark, body)
    assert rates.fx_records(parsed).collect()[0]["rate"] is None
    import pytest
    with pytest.raises(inputs.NoUsableRate):
        inputs.latest_core_rate(rates.usable(parsed))


# Made-up raw log lines covering each enrichment case.
LINES = [
    '{"bitcoin": {"usd": 42000}, "ethereum": {"usd": 2200.5}, "timestamp": "2024-01-01T23:59:59.999999"}',
    '{"bitcoin": {"usd": 42100}, "ethereum": {"usd": 2210.25}, "timestamp": "2024-01-02T00:00:00"}',
    '{"bitcoin": {"usd": 42200.5}, "timestamp": "2024-01-02T12:00:00.123456"}',
    '{"timestamp": "2024-01-02T13:00:00"}',
    '{"bitcoin": {"usd": 42300}, "ethereum": {"usd": 2230}, "timestamp": "2024-01-03T00:01:00"}',
    '{"bitcoin": {"usd": 42400}, "ethereum": {"usd": 2240}, "timestamp": "junk"}',
    '{"bitcoin": {"usd":',
]

WANT = [
    (dt.datetime(2024, 1, 1, 23, 59, 59, 999999), 42000.0, 2200.5, None, None, None, None),
    (dt.datetime(2024, 1, 2), 42100.0, 2210.25, 9.5, 20997.375, 399950.0, "2024-01-02"),
    (dt.datetime(2024, 1, 2, 12, 0, 0, 123456), 42200.5, None, 9.5, None, 400904.75, "2024-01-02"),
    (dt.datetime(2024, 1, 2, 13), None, None, 9.5, None, None, "2024-01-02"),
    (dt.datetime(2024, 1, 3, 0, 1), 42300.0, 2230.0, None, None, None, None),
    (None, 42400.0, 2240.0, None, None, None, None),
    (None, None, None, None, None, None, None),
]


def log_rows(spark):
    return spark.createDataFrame(
        [("raw/core-usd/dt=2024-01-02/w00-00.jsonl", i + 1, "core-usd", l) for i, l in enumerate(LINES)],
        "log_file string, line_no long, feed string, line string",
    )


def test_enrichment_edge_cases(spark):
    rate_date, rate = inputs.latest_core_rate(rates.usable(fx(spark, FX_BODY)))
    out = enrich.with_latest_rate(ticks.core_ticks(log_rows(spark)), rate_date, rate)
    got = [tuple(r) for r in out.orderBy("line_no").select(*schemas.ENRICHED_COLUMNS).collect()]
    assert got == WANT


def test_day_rate_with_one_rate_equals_latest_rate(spark):
    parsed = rates.usable(fx(spark, FX_BODY))
    core = ticks.core_ticks(log_rows(spark))
    a = enrich.with_day_rates(core, rates.day_rates(parsed)).orderBy("line_no").select(*schemas.ENRICHED_COLUMNS).collect()
    assert [tuple(r) for r in a] == WANT


def test_raw_log_files_round_trip(spark, tmp_path):
    folder = tmp_path / "raw" / "core-usd" / "dt=2024-01-02"
    folder.mkdir(parents=True)
    (folder / "w00-00.jsonl").write_text("\n".join(LINES) + "\n")
    back = growing.read_log_files(spark, str(tmp_path / "raw")).orderBy("line_no").collect()
    assert [r["line"] for r in back] == LINES
    assert [r["line_no"] for r in back] == list(range(1, len(LINES) + 1))
    assert {r["feed"] for r in back} == {"core-usd"}
    assert back[0]["log_file"] == "raw/core-usd/dt=2024-01-02/w00-00.jsonl"


def test_tick_time_forms(spark):
    from tickflow.functions.time import parse_tick_time
    cases = {
        "2024-01-05T13:04:05.123456": dt.datetime(2024, 1, 5, 13, 4, 5, 123456),
        "2024-01-05 13:04:05": dt.datetime(2024, 1, 5, 13, 4, 5),
        "2024-01-05T13:04:05+00:00": dt.datetime(2024, 1, 5, 13, 4, 5),
        "2024-01-05T13:04:05+0100": dt.datetime(2024, 1, 5, 12, 4, 5),
        "2024-01-05T13:04:05Z": dt.datetime(2024, 1, 5, 13, 4, 5),
        "2024-02-30T10:00:00": None, "junk": None, "": None, "2024-01-05": None,
        "2024-01-05T13:04:05.1234567": None, "NaN": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_tick_time(F.col("s")).alias("t")).collect()}
    assert got == cases
