"""Exact medians and percentiles of any group, from counts of its values.

Equal values are counted before the shuffle, and a running sum over the ordered
values finds the one at a rank. Sorting can spill, so no group has to fit in
memory, as it would for ``percentile`` and ``percentile_disc``.

    quantiles.ranked(df, ["feed"], "price").groupBy("feed").agg(quantiles.median("price"))
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ranked(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per group and value: ``n`` copies, the rank ``upto`` of the last and the group's ``total`` of non-NULL values."""
    group = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("*", upto.alias("upto"), F.sum(F.when(F.col(value).isNotNull(), F.col("n"))).over(group).alias("total"))


def _at(value: str, rank: str) -> Column:
    return F.min(F.when(F.col("upto") >= F.expr(rank), F.col(value)))


def nearest_rank(value: str, thousandths: int) -> Column:
    """Aggregate over ranked rows: the value at rank ceil(q * total), with q in thousandths."""
    return _at(value, f"({thousandths} * total + 999) div 1000")


def median(value: str) -> Column:
    """Aggregate over ranked rows: the middle value, or the mean of the two middle ones."""
    return (_at(value, "(total + 1) div 2") + _at(value, "total div 2 + 1")) / 2
