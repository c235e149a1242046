"""Empirical-Bayes shrinkage of failure rates, for groups of very different size.

The rate of a group is drawn towards the rate of what it belongs to. How far is
read from the data: if groups differ no more than chance explains, the prior is
strong; if they differ widely, each group's own count decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prior_strength(groups: DataFrame, n: str, failed: str, prior: str) -> float:
    """Weight of the prior in observations, by the moments of a beta-binomial.

    ``groups`` has a row for each group: ``n`` outcomes, ``failed`` of them bad,
    and ``prior``, the rate expected. Without rows the weight is 1.
    """
    spread = F.col(prior) * (1 - F.col(prior))
    distance = F.col(failed) / F.col(n) - F.col(prior)
    found = groups.filter(F.col(n) > 0).agg(
        F.sum(F.col(n) * distance * distance), F.sum(spread), F.sum(spread * (F.col(n) - 1))).first()
    if not found[2]:
        return 1.0
    correlation = min(max((found[0] - found[1]) / found[2], 0.001), 0.999)
    return 1 / correlation - 1


def posterior_mean(n: str, failed: str, prior: str, strength: float) -> Column:
    return (F.col(failed) + strength * F.col(prior)) / (F.col(n) + strength)


def lower_bound(mean: Column, n: str, strength: float, deviations: float) -> Column:
    """The posterior mean less some of its standard deviations."""
    return mean - deviations * F.sqrt(mean * (1 - mean) / (F.col(n) + strength + 1))
