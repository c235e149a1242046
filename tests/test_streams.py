"""Streams over a few made-up log lines, in different orders of arrival."""

import itertools
import os
import random

import pytest
from tickflow.functions import json

FEEDS = "feed string, asset_ids array<string>, vs_currencies array<string>"


def tick(file: str, time: str, price: float) -> tuple:
    return file, 1, "f", f'{{"coin": {{"usd": {price}}}, "timestamp": "2024-01-0{time}"}}'


LINES = [tick("b", "1T10:00:00", 7.0), tick("a", "1T10:00:00", 5.0), tick("c", "1T10:30:00", 6.0), tick("d", "2T11:00:00", 4.0)]


def test_lines_are_read_by_one_rule(spark):
    """Python finds a JSON object in the same texts as Spark; these are made up, many of them damaged."""
    texts = ["{}", '{"a": 1, "a": 2}', '{"a": NaN}', '{"a": -Infinity}', '{"a": 01}', '{"a": .5}', '{"a": 1e999}', '{"a": 1} x', ' {"a": 1}\n', '\ufeff{"a": 1}',
             '{"a": "\\ud800"}', '{"a": "x\ty"}', "{'a': 1}", '{"a": 1,}', "[1]", "null", "", '{"a": 1}\0', '{"a": 1},{"b": 1}', '{"a": 1', None]
    lines = spark.createDataFrame(list(enumerate(texts)), "n int, line string")
    found = json.with_object(lines, "line", "obj").where("obj is not null").collect()
    assert sorted(r.n for r in found) == [n for n, text in enumerate(texts) if json.read_object(text) is not None]
