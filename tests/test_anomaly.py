import datetime as dt
import math
import random

from tickflow.operators import anomaly


def test_flags_injected_spikes_and_spares_normal_moves(spark):
    # Made-up random-walk quotes for the test, with a few prices multiplied tenfold.
    rnd = random.Random(3)
    rows, spikes = [], set()
    t0 = dt.datetime(2024, 1, 1)
    for series in range(3):
        price = 100.0 * (series + 1)
        for i in range(600):
            price *= math.exp(rnd.gauss(0, 0.002))
            p = price
            if i > 400 and i % 50 == 0:
                p = price * 10
                spikes.add((series, i))
            rows.append((f"f{series}", f"raw/f{series}/dt=2024-01-01/w00-00.jsonl", i + 1, "coin", "usd",
                         t0 + dt.timedelta(minutes=i), p))
    quotes = spark.createDataFrame(rows, "feed string, log_file string, line_no long, asset_id string, currency string, tick_time timestamp, price double")
    rets = anomaly.returns(quotes)
    cut = t0 + dt.timedelta(minutes=400)
    model = anomaly.fit(rets.where(rets.tick_time < cut))
    scored = anomaly.score(rets.where(rets.tick_time >= cut), model).collect()
    flagged = {(int(r["feed"][1:]), r["line_no"] - 1) for r in scored if r["is_anomaly"]}
    assert spikes <= flagged
    assert len(flagged - spikes) <= len(spikes) + 3
    assert len(scored) == 3 * 200
