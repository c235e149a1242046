"""Fetching endpoint answers for a table of requests, on the executors.

Requests are rows (request_id, url, ...). Each Arrow batch of rows is handed
to a *transport*, a callable taking and returning a pandas DataFrame, which
adds http_status, body and fetched_at. The default transport calls the URLs
over HTTP with a timeout; a timed-out or failed call gives NULL status,
body and receipt time, never an exception. The receipt time is stamped per
row on the worker, so rows fetched in one batch keep distinct times.

Fetching is not repeatable (Spark may re-run a task), so callers write the
result once and read it back before using it. ``max_parallel`` caps the
number of concurrent fetching tasks, since endpoints are rate limited.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

RESULT_FIELDS = "http_status int, body string, fetched_at timestamp"


class HttpTransport:
    """GET each row's ``url`` with a timeout; ``open_url`` is called as urlopen is."""

    def __init__(self, timeout: float = 10.0, headers: dict | None = None, open_url: Callable = urllib.request.urlopen):
        self.timeout = timeout
        self.headers = headers or {}
        self.open_url = open_url

    def _one(self, url: str):
        try:
            request = urllib.request.Request(url, headers=self.headers)
            try:
                answer = self.open_url(request, timeout=self.timeout)
            except urllib.error.HTTPError as refusal:
                answer = refusal  # has a status and a body too
            with answer:
                return answer.status, answer.read().decode("utf-8", errors="replace"), dt.datetime.now(dt.timezone.utc)
        except (http.client.HTTPException, OSError, ValueError):  # cut off or malformed, no connection, not a URL
            return None, None, None

    def __call__(self, pdf: pd.DataFrame) -> pd.DataFrame:
        out = [self._one(u) for u in pdf["url"]]
        pdf = pdf.copy()
        pdf["http_status"] = pd.array([o[0] for o in out], dtype="Int32")
        pdf["body"] = [o[1] for o in out]
        pdf["fetched_at"] = pd.to_datetime([o[2] for o in out], utc=True)
        return pdf


def fetch(requests: DataFrame, transport=None, max_parallel: int | None = None) -> DataFrame:
    """Answers for every request row: the request's columns plus http_status, body and fetched_at."""
    transport = transport or HttpTransport()
    # Ship this module and the transport's module by value, so executors need
    # neither installed.
    for name in {__name__, type(transport).__module__}:
        if name in sys.modules and name != "__main__":
            cloudpickle.register_pickle_by_value(sys.modules[name])
    if max_parallel is not None:
        requests = requests.repartition(max_parallel)
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields
         if f.name not in ("http_status", "body", "fetched_at")]
        + [RESULT_FIELDS]
    )
    cols = [f.name for f in requests.schema.fields if f.name not in ("http_status", "body", "fetched_at")]

    def run(batches):
        for pdf in batches:
            res = transport(pdf)
            yield res[cols + ["http_status", "body", "fetched_at"]]

    return requests.mapInPandas(run, schema)
