"""URL filter by written rules and, where none fits, by the reputation of the host.

Labelled outcomes of pages give each host a failure rate. A host with few pages
says little, so its rate is shrunk towards its registered domain's, that one
towards its suffix's, and that one towards the overall rate. A host is blocked
only if even the lower bound of its rate is far above the overall rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shrinkage import lower_bound, posterior_mean, prior_strength

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: After the first "://": the host, and the path up to a query or fragment.
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Whole words in a host or path that stand for gambling, pills, adult pages, advertising and spam.
UNWANTED_WORDS = (
    r"(?i)(?<![a-z])(?:ads|adserver|adult(?!-?(?:care|education|learning|literacy))|bets?|betting|casinos?|cialis|escorts?|gambling"
    r"|jackpots?|phishing|pills|poker|porno?|sex|slots|spam|viagra|warez|xxx)(?![a-z])")


def has_unwanted_words(url: str) -> Column:
    """Whether the host or path in the column ``url`` has one of ``UNWANTED_WORDS``; false for null."""
    place = F.concat(*(F.regexp_extract(url, HOST_AND_PATH, k) for k in (1, 2)))
    return F.coalesce(place.rlike(UNWANTED_WORDS), F.lit(False))


@dataclass(frozen=True)
class Rule:
    """``place`` is a host, then a slash and the start of a path; it holds for subdomains too."""

    place: str
    verdict: str

    def fits(self) -> Column:
        host, _, path = self.place.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return own & F.col("path").startswith(f"/{path}")


def _levels(pages: DataFrame) -> DataFrame:
    """The registered domain is taken as the last two labels of a host, the suffix as the last."""
    return pages.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})


def host_rates(outcomes: DataFrame, deviations: float) -> DataFrame:
    """(host, pages, failure_rate, least_rate, overall_rate) from labelled pages (host, failed boolean).

    Rows without an outcome are left out. failure_rate is the shrunk rate,
    least_rate its lower bound, and overall_rate that of all pages.
    """
    hosts = _levels(outcomes.filter("failed is not null").groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("failed").cast("long")).alias("failures")))
    total = hosts.agg(F.sum("pages"), F.sum("failures")).first()
    overall = (total[1] + 1) / (total[0] + 2) if total[0] else 0.5
    above = None
    for level in ("suffix", "domain"):
        groups = hosts.groupBy("suffix", *{level} - {"suffix"}).agg(F.sum("pages").alias("n"), F.sum("failures").alias("bad"))
        groups = groups.withColumn("prior", F.lit(overall)) if above is None else groups.join(above, "suffix")
        strength = prior_strength(groups, "n", "bad", "prior")
        above = groups.select(level, posterior_mean("n", "bad", "prior", strength).alias("prior"))
    hosts = hosts.join(above, "domain")
    strength = prior_strength(hosts, "pages", "failures", "prior")
    rate = posterior_mean("pages", "failures", "prior", strength)
    return hosts.select("host", "pages", rate.alias("failure_rate"), lower_bound(rate, "pages", strength, deviations).alias("least_rate"),
                        F.lit(overall).alias("overall_rate"))


def judge(pages: DataFrame, failed: Column, rules: list[Rule], times: float = 2.0, most: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """(page_id, host, path, rule, verdict, failure_rate) for each row of ``pages`` (page_id, url, ...).

    The longest rule that fits decides; ``rule`` is its place, or null. Elsewhere a
    host is blocked if its rate exceeds ``times`` the overall rate, or ``most`` if
    that is less, by ``deviations`` standard deviations. ``failed`` labels a page from the columns of ``pages``; null is no
    label. A null url, or one without "://", has an empty host and path, and such
    urls count as one host. Repeated rows are judged and counted each.
    """
    parts = [F.coalesce(F.regexp_extract("url", HOST_AND_PATH, k), F.lit("")) for k in (1, 2)]
    placed = pages.select("page_id", F.translate(parts[0], CAPITALS, CAPITALS.lower()).alias("host"),
                          parts[1].alias("path"), failed.alias("failed"))
    rule = verdict = F.lit(None).cast("string")
    for one in sorted(rules, key=lambda x: len(x.place)):
        rule = F.when(one.fits(), one.place).otherwise(rule)
        verdict = F.when(one.fits(), one.verdict).otherwise(verdict)
    bound = F.least(F.lit(most), times * F.col("overall_rate"))
    reputed = F.when(F.col("least_rate") > bound, "block").otherwise("allow")
    return placed.join(host_rates(placed, deviations), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, reputed).alias("verdict"), "failure_rate")
