import datetime as dt
import math
import os
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from tests.compare import duck
from tickflow.operators import trading
from tickflow.plans import enrichment, reports
from tickflow.plans import trading as jobs


def gains(trades):
    """Trades (user, ts, event_id, type, value, buys, price, coins), matched one lot at a time."""
    lots, found = defaultdict(deque), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for user, ts, _, _, _, buys, price, coins in sorted(trades, key=lambda x: x[:5]):
        if buys:
            lots[user].append([coins, price])
            continue
        row = found[user, ts.date()]
        while coins and lots[user]:
            lot = lots[user][0]
            used = min(coins, lot[0])
            row[0], row[2], row[3] = row[0] + used, row[2] + used * price / 1e8, row[3] + used * lot[1] / 1e8
            lot[0], coins = lot[0] - used, coins - used
            if not lot[0]:
                lots[user].popleft()
        row[1] += coins
    return dict(found)


def assert_gains(df, want):
    got = {(r["user_id"], r["sale_date"]): list(r)[2:] for r in df.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] == row[:2]
        assert got[key][2:] == pytest.approx(row[2:], rel=1e-9)


@pytest.mark.parametrize("piece", [3, 100_000])
def test_gains_of_made_up_trades(spark, monkeypatch, piece):
    monkeypatch.setattr(trading, "TRADES_A_PIECE", piece)
    rnd = random.Random(5)
    rows = []
    for n in range(600):  # one customer has half of the trades; some trades have the same time, some no coins
        buys = rnd.random() < 0.5
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(200))
        rows.append((rnd.choice([1, 1, 1, 2, 3, 4]), at, n, "purchase" if buys else "click", 1.0, buys, float(rnd.randint(1, 9)), rnd.choice([0, 1, 5, 40, 1000])))
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, event_id long, event_type string, value double, buys boolean, price double, coins long")
    assert_gains(trading.realised_gains(df), gains(rows))
    assert trading.realised_gains(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_gains_of_logged_events(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(root)
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{root}/events.parquet')")
    enriched = enrichment.ENRICHED_TICKS_LAST_KNOWN_RATE_SQL.replace('SELECT "timestamp", BTC_usd', 'SELECT log_file, line_no, "timestamp", BTC_usd')
    rows = con.execute(f"""
        WITH prices AS (SELECT timezone('UTC', "timestamp") AS since, arg_min(BTC_MAD, (log_file, line_no)) AS price
                        FROM ({enriched}) WHERE BTC_MAD > 0 AND "timestamp" IS NOT NULL GROUP BY 1),
        trades AS (SELECT * FROM (SELECT DISTINCT * FROM events) WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value > 0 AND isfinite(value)
                   AND event_type IN ('purchase', 'click'))
        SELECT user_id, ts, event_id, event_type, value, event_type = 'purchase', price, CAST(floor(value / price * 100000000) AS BIGINT)
        FROM trades ASOF JOIN prices ON ts >= since""").fetchall()
    assert rows
    assert_gains(jobs.run_realised_gains_mad(spark, root), gains(rows))


def backtest(prices, short, long):
    """Trades, final wealth, wealth of holding and worst ratio, hour by hour."""
    wealth, peak, worst, trades, held = 1.0, 1.0, 1.0, 0, False
    for n in range(long - 1, len(prices)):
        if held:
            wealth *= prices[n] / prices[n - 1]
        rises = sum(prices[n + 1 - short:n + 1]) / short > sum(prices[n + 1 - long:n + 1]) / long * 1.001
        if n < len(prices) - 1 and rises != held:
            held, trades, wealth = rises, trades + 1, wealth * 0.999
        peak = max(peak, wealth)
        worst = min(worst, wealth / peak)
    return trades, wealth, prices[-1] / prices[long - 1], worst


def test_backtest_hour_by_hour(spark, small_root):
    prices = reports.run_reference_prices_hourly(spark, small_root).select("asset_id", "hour_start", "price_usd").toPandas()
    prices = {asset: rows.sort_values("hour_start").price_usd.tolist() for asset, rows in prices.groupby("asset_id")}
    lengths = (6, 12, 24, 48, 96, 168)
    want = {(asset, a, b): backtest(values, a, b) for asset, values in prices.items() for a in lengths for b in lengths if a < b and len(values) > b}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.run_backtest_crossovers(spark, small_root).collect()}
    assert got.keys() == want.keys()
    assert sum(row[0] for row in want.values()) > 0
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-9)


def test_bands_hold_nine_of_ten_closes(spark, root):
    rows = jobs.run_forecast_price_bands(spark, root).toPandas()
    assert len(rows) > 500
    assert ((rows.low > 0) & (rows.low <= rows.high)).all()
    closes = reports.run_daily_price_summary(spark, root).where("close > 0").select("asset_id", "trade_date", "close").toPandas().sort_values("trade_date")
    closes["last"] = closes.groupby("asset_id").close.shift()
    both = rows.merge(closes[["asset_id", "trade_date", "last"]], on=["asset_id", "trade_date"])
    assert len(both) == len(rows)
    assert np.log(both.high / both.low).mean() <= 5 * np.log(both.close / both["last"]).abs().mean()
    assert 0.85 <= ((rows.low <= rows.close) & (rows.close <= rows.high)).mean() <= 0.95


def test_bands_know_only_earlier_days(spark):
    rnd = random.Random(3)  # made-up prices of four assets; the fourth never moves
    start, rows = dt.date(2024, 1, 20), []
    for asset in range(4):
        price = 100.0
        for day in range(50):
            price *= math.exp(rnd.gauss(0, 0.01 * (asset + 1))) if asset < 3 else 1
            if rnd.random() < 0.9:
                rows.append((f"asset-{asset}", start + dt.timedelta(day), price))
    changed = dt.date(2024, 2, 25)
    other = [(a, day, price * 3 if day == changed else price) for a, day, price in rows]

    def bands(data):
        found = trading.price_bands(spark.createDataFrame(data, "asset_id string, trade_date date, close double"), "2024-02-11").collect()
        return {(r["asset_id"], r["trade_date"]): (r["low"], r["high"]) for r in found}

    one, two = bands(rows), bands(other)
    assert one.keys() == two.keys() and one
    assert all(one[key] == two[key] for key in one if key[1] <= changed)
    assert any(one[key] != two[key] for key in one if key[1] > changed)
    assert all(0 < low <= high for low, high in one.values())
