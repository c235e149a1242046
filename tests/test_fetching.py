"""HTTP answers through the real transport, without a network, and records made of exchange-rate answers."""

import http.client
import io
import json
import urllib.error
from datetime import UTC
from email.utils import parsedate_to_datetime

import pandas as pd

from tickflow import session
from tickflow.plans import reports
from tickflow.sources import files
from tickflow.sources import http as fetching
from tickflow.sources import tables


class Answer(io.BytesIO):
    status = 200


class CutOff(Answer):
    def read(self, *_):
        raise http.client.IncompleteRead(b"{")


def open_recorded(request, timeout):
    """Made-up answers by the last part of the URL."""
    kind = request.full_url.rsplit("/", 1)[-1]
    if kind == "busy":
        raise urllib.error.HTTPError(request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))
    if kind == "slow":
        raise TimeoutError
    return CutOff() if kind == "cut" else Answer(b'{"a": 1}')


URLS = ["https://api.test/good", "https://api.test/busy", "https://api.test/slow", "https://api.test/cut", "no url", None]
EXPECTED = [(200, '{"a": 1}'), (429, "slow down"), *[(None, None)] * 4]


def test_every_outcome_gives_a_row(spark):
    found = fetching.HttpTransport(open_url=open_recorded)(pd.DataFrame({"url": URLS}))
    assert [(None if pd.isna(s) else s, b) for s, b in zip(found.http_status, found.body, strict=True)] == EXPECTED
    assert found.fetched_at.notna().tolist() == [True, True, False, False, False, False]
    requests = spark.createDataFrame(list(enumerate(URLS)), "request_id int, url string")
    rows = fetching.fetch(requests, fetching.HttpTransport(open_url=open_recorded)).orderBy("request_id").collect()
    assert [(r.http_status, r.body) for r in rows] == EXPECTED


def test_fx_records_match_their_answers(spark, small_root):
    records = {r.fetch_id: r for r in reports.run_fx_records(spark, small_root).collect()}
    answers = {r.fetch_id: r.body for r in tables.table(spark, small_root, "fx_responses").collect()}
    assert records
    for key, record in records.items():
        body = json.loads(answers[key])
        times = [parsedate_to_datetime(body[name]).astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S") for name in ("time_last_update_utc", "time_next_update_utc")]
        assert [record["base/target"], record.rate, record.datetime, record.time_next_update] == [
            f"{body['base_code']}/MAD", body["rates"].get("MAD"), *times]


def test_types_are_inferred_from_json_lines(spark):
    out = session.work_dir(spark, "json-lines")
    files.write_json(spark.createDataFrame([(1, 2.5, "x"), (2, None, None)], "a long, b double, c string"), out)
    found = files.read_json_inferred(spark, out)
    assert dict(found.dtypes) == {"a": "bigint", "b": "double", "c": "string"}
    assert sorted(map(tuple, found.select("a", "b", "c").collect())) == [(1, 2.5, "x"), (2, None, None)]
