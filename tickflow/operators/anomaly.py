"""A robust per-series model of tick-to-tick price moves, and scoring of new quotes.

For each feed, asset and currency the model holds the median and the median
absolute deviation (MAD) of log returns between consecutive ticks, learned
on a training period. A new quote's score is its log return's distance from
the median in robust standard deviations (1.4826 x MAD); quotes scoring above
a threshold are flagged. Medians are approximate (bounded rank error), and
every step is a grouped aggregate or a chunked sequence operation, so no
series is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.operators import market, sequences
from tickflow.sources.tables import dimension

SERIES = market.SERIES
MAD_SCALE = 1.4826


def returns(quotes: DataFrame) -> DataFrame:
    """Log return of each quote against the previous tick of its series (positive prices only)."""
    return returns_of(market.one_per_tick(quotes).withColumn("span", F.date_trunc("hour", "tick_time")))


def returns_of(once: DataFrame) -> DataFrame:
    """The same for quotes that each count; see ``ticks.counted_quotes``.

    The previous tick is looked for within each span of time. Only a span's first
    and last quotes of a series are then compared over all spans.
    """
    order = Window.partitionBy(*SERIES, "span").orderBy("tick_time")
    saved = sequences.materialize(once.where(F.col("price") > 0).select(
        *SERIES, "tick_time", "log_file", "line_no", "price",
        F.lag("price").over(order).alias("prev_price"), F.lead("price").over(order).isNull().alias("closes")))
    opens = F.col("prev_price").isNull()
    before = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("tick_time"))
    first = saved.where(opens | F.col("closes")).withColumn("before", before).where(opens).withColumn("prev_price", F.col("before"))
    both = saved.where(~opens).unionByName(first.drop("before")).drop("closes")
    return both.withColumn("log_return", F.log(F.col("price") / F.col("prev_price")))


def fit(train_returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per series: number of returns, median return and MAD of returns."""
    r = train_returns.where(F.col("log_return").isNotNull())
    med = r.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("log_return", 0.5, accuracy).alias("median_return")
    )
    med = dimension(med)
    dev = r.join(med, SERIES).withColumn("dev", F.abs(F.col("log_return") - F.col("median_return")))
    mad = dev.groupBy(*SERIES).agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad_return"))
    return med.join(mad, SERIES)


def score(test_returns: DataFrame, model: DataFrame, threshold: float = 8.0, min_train: int = 30) -> DataFrame:
    """Scored quotes: robust z-score of the log return and an anomaly flag.

    Series with fewer than ``min_train`` training returns, or a zero MAD,
    get a NULL score and are not flagged.
    """
    j = test_returns.join(dimension(model), SERIES, "left")
    scale = F.col("mad_return") * F.lit(MAD_SCALE)
    usable = (F.col("n") >= min_train) & (scale > 0)
    s = F.when(usable, F.abs(F.col("log_return") - F.col("median_return")) / scale)
    return j.select(
        "log_file", "line_no", *SERIES, "tick_time", "price", "prev_price", "log_return",
        s.alias("score"), F.coalesce(s > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
