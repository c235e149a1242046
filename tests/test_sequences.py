import datetime as dt
import json
import random

from tickflow.operators import ticks
from tickflow.plans import inputs


def _expected_prices(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if isinstance(v, dict):
            out[k] = {c: (float(p) if p is not None else None) for c, p in v.items()
                      if p is None or (isinstance(p, (int, float)) and not isinstance(p, bool))}
    return out


def test_read_tick_log_against_python_parse(spark, odd_root):
    got = {(r["log_file"], r["line_no"]): r for r in ticks.read_tick_log(inputs.lines(spark, odd_root)).collect()}
    src = inputs.lines(spark, odd_root).collect()
    assert len(got) == len(src)
    for r in src:
        g = got[(r["log_file"], r["line_no"])]
        want = _expected_prices(r["line"])
        assert g["valid"] == (want is not None)
        if want is None:
            assert g["prices"] is None and g["tick_time"] is None
        else:
            assert {k: dict(v) for k, v in g["prices"].items()} == want
