"""Jobs about trading: gains of customers, tests of trading rules and price forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import enrich, rates, ticks, trading
from tickflow.plans import inputs, reports
from tickflow.sources import tables


def run_realised_gains_mad(spark: SparkSession, root: str) -> DataFrame:
    """What each customer's bitcoin sales brought in and what the coins had cost, in dirham.

    Trades are read from ``events``: a purchase buys bitcoin for its value in
    dirham, a click sells. Copies of an event count once.
    """
    pubs = rates.publications_of_pair(inputs.usable_fx(spark, root), "USD", schemas.CORE_TARGET)
    core = enrich.with_last_known_rate(ticks.core_ticks(inputs.lines(spark, root, schemas.CORE_FEED)), pubs)
    events = tables.table(spark, root, "events").distinct()
    sound = (F.col("value") > 0) & (F.col("value") < float("inf"))
    trades = events.where(sound & F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin("purchase", "click")).select(
        "user_id", F.col("ts").cast("timestamp").alias("ts"), "event_id", "event_type", "value", (F.col("event_type") == "purchase").alias("buys"))
    prices = core.select("timestamp", "log_file", "line_no", F.col("BTC_MAD").alias("price"))
    return trading.realised_gains(trading.priced_trades(trades, prices))


def run_backtest_crossovers(spark: SparkSession, root: str, hours: Sequence[int] = (6, 12, 24, 48, 96, 168)) -> DataFrame:
    """How trading on two moving averages would have paid for every asset and pair of lengths."""
    return trading.backtest_crossovers(reports.run_reference_prices_hourly(spark, root), hours)


def run_forecast_price_bands(spark: SparkSession, root: str, first_day: str = "2024-02-11") -> DataFrame:
    """The band in which nine of ten daily closes should lie, forecast from earlier days."""
    return trading.price_bands(reports.run_daily_price_summary(spark, root).select("asset_id", "trade_date", "close"), first_day)
