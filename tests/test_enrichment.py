from pyspark.sql import functions as F

from tickflow.plans import enrichment
from tests.compare import assert_same


def test_enrich_ticks_matches_sql(spark, root):
    assert_same(enrichment.run_enrich_ticks(spark, root), root, enrichment.ENRICHED_TICKS_LATEST_RATE_SQL)


def test_enrich_history_matches_sql(spark, root):
    assert_same(enrichment.run_enrich_ticks_history(spark, root), root, enrichment.ENRICHED_TICKS_DAY_RATE_SQL)


def test_last_known_rate_matches_sql(spark, root):
    df = enrichment.run_convert_with_last_known_rate(spark, root)
    assert_same(df, root, enrichment.ENRICHED_TICKS_LAST_KNOWN_RATE_SQL)


def test_rate_staleness_matches_sql(spark, odd_root):
    assert_same(enrichment.run_rate_staleness(spark, odd_root), odd_root, enrichment.RATE_STALENESS_SQL)


def test_rate_coverage_matches_sql(spark, root):
    assert_same(enrichment.run_rate_coverage_daily(spark, root), root, enrichment.RATE_COVERAGE_DAILY_SQL)


def test_enrichment_keeps_one_row_per_line(spark, root):
    lines = spark.read.parquet(f"{root}/tick_log.parquet").where("feed = 'core-usd'").select("log_file", "line_no").distinct().count()
    assert enrichment.run_enrich_ticks(spark, root).count() == lines


def test_preview_is_first_twenty_of_rate_day(spark, root):
    prev = enrichment.run_preview_rate_day(spark, root).orderBy("rank").collect()
    day = [r for r in enrichment.run_enrich_ticks(spark, root).where(F.col("EXCH_time").isNotNull()).collect()]
    day.sort(key=lambda r: (r["timestamp"] is None, r["timestamp"], r["BTC_usd"] is None, r["BTC_usd"] or 0, r["ETH_usd"] is None, r["ETH_usd"] or 0))
    assert [r["rank"] for r in prev] == list(range(1, min(20, len(day)) + 1))
    assert [tuple(r)[1:] for r in prev] == [tuple(r) for r in day[:20]]


def test_export_json_round_trip(spark, root):
    back = enrichment.run_export_enriched_json(spark, root)
    assert_same(back, root, enrichment.ENRICHED_TICKS_LATEST_RATE_SQL)
