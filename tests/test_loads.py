"""Loads into a Parquet target from made-up ticks: empty inputs and loads that were stopped."""

import datetime as dt
import os

import pytest

from tickflow import schemas, session
from tickflow.plans import layout

START = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def test_an_empty_log_is_compacted_to_an_empty_view(spark):
    base = session.work_dir(spark, "empty-log")
    layout.compact(spark, spark.createDataFrame([], schemas.TICK_LOG_SCHEMA), "empty_log", base)
    assert spark.table("empty_log").count() == 0
