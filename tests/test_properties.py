"""Property checks on randomly built log lines (made up for the test)."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickflow.operators import ticks

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")

prices = st.one_of(st.none(), st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False),
                   st.text(max_size=3), st.booleans())
times = st.one_of(
    st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 29)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.%f") if d.microsecond else d.strftime("%Y-%m-%dT%H:%M:%S")),
    st.sampled_from(["junk", "", "2024-02-30T10:00:00", "NaN"]),
    st.integers(0, 10),
)


@st.composite
def lines(draw):
    obj = {}
    for asset in ("bitcoin", "ethereum"):
        if draw(st.booleans()):
            obj[asset] = {"usd": draw(prices)}
    if draw(st.booleans()):
        obj["timestamp"] = draw(times)
    text = json.dumps(obj)
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, max(len(text) - 1, 0)))]
    return text


def expected(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None

    def num(a):
        v = obj.get(a, {}).get("usd") if isinstance(obj.get(a), dict) else None
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    ts = obj.get("timestamp")
    t = None
    if isinstance(ts, str) and ISO.match(ts):
        try:
            t = dt.datetime.fromisoformat(ts)
        except ValueError:
            t = None
    return t, num("bitcoin"), num("ethereum")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=1, max_size=40))
def test_core_ticks_agree_with_python_parse(spark, batch):
    df = spark.createDataFrame([("f", i + 1, "core-usd", l) for i, l in enumerate(batch)],
                               "log_file string, line_no long, feed string, line string")
    got = {r["line_no"]: (r["timestamp"], r["BTC_usd"], r["ETH_usd"]) for r in ticks.core_ticks(df).collect()}
    assert len(got) == len(batch)
    for i, text in enumerate(batch):
        assert got[i + 1] == expected(text), text
