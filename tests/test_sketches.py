import math

from pyspark.sql import functions as F

from tickflow.plans import enrichment, inputs, reports
from tickflow.operators import ticks


def test_approx_distinct_within_five_percent(spark, root):
    got = {(r["feed"], r["tick_date"]): (r["lines"], r["approx_ticks"]) for r in reports.run_approx_distinct_ticks(spark, root).collect()}
    exact = ticks.dated_lines(inputs.lines(spark, root)).groupBy("feed", "tick_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("tick_time").alias("ticks")).collect()
    assert len(got) == len(exact)
    for r in exact:
        lines, approx = got[(r["feed"], r["tick_date"])]
        assert lines == r["lines"]
        assert abs(approx - r["ticks"]) <= max(0.05 * r["ticks"], 0.5)


def test_approx_quantiles_rank_error(spark, root):
    got = {(r["asset_id"], r["trade_date"]): r for r in reports.run_approx_daily_quantiles(spark, root).collect()}
    q = inputs.quotes(spark, root).where("currency = 'usd' AND tick_time IS NOT NULL AND price IS NOT NULL")
    groups = {}
    for r in q.select("asset_id", F.to_date("tick_time").alias("d"), "price").collect():
        groups.setdefault((r["asset_id"], r["d"]), []).append(r["price"])
    assert len(groups) == len(got)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[key]
        assert row["quotes"] == n
        for qv, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, (key, v)
            assert min(abs(r - qv * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_sub_multiset_of_right_size(spark, root):
    a = enrichment.run_sample_enriched_audit(spark, root, fraction=0.1, seed=7)
    b = enrichment.run_sample_enriched_audit(spark, root, fraction=0.1, seed=7)
    pop = enrichment.run_enrich_ticks_history(spark, root)
    n, p = pop.count(), 0.1
    got = a.collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert abs(len(got) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    from collections import Counter
    population = Counter(map(tuple, pop.collect()))
    sample = Counter(map(tuple, got))
    assert all(population[k] >= c for k, c in sample.items())


def test_approx_distinct_on_larger_and_odd_tables(spark, odd_root):
    import os
    for r in (odd_root, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")):
        got = {(x["feed"], x["tick_date"]): x["approx_ticks"] for x in reports.run_approx_distinct_ticks(spark, r).collect()}
        exact = ticks.dated_lines(inputs.lines(spark, r)).groupBy("feed", "tick_date").agg(
            F.count_distinct("tick_time").alias("ticks")).collect()
        bad = [(x["ticks"], got[(x["feed"], x["tick_date"])]) for x in exact
               if abs(got[(x["feed"], x["tick_date"])] - x["ticks"]) > max(0.05 * x["ticks"], 0.5)]
        assert not bad, bad[:5]
