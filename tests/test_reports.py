import pytest

from tickflow.plans import reports
from tests.compare import assert_same

CASES = [
    ("run_validate_responses", "VALIDATED_RESPONSES_SQL"),
    ("run_error_response_breakdown", "ERROR_RESPONSE_BREAKDOWN_SQL"),
    ("run_latest_rate_per_day", "RATE_HISTORY_SQL"),
    ("run_fx_publications", "FX_PUBLICATIONS_SQL"),
    ("run_quarantine_fx_responses", "QUARANTINED_FX_SQL"),
    ("run_fx_missing_days", "FX_MISSING_DAYS_SQL"),
    ("run_fx_rate_changes", "FX_RATE_CHANGES_SQL"),
    ("run_cross_rates", "CROSS_RATES_SQL"),
    ("run_target_high_water_mark", "TARGET_HIGH_WATER_MARK_SQL"),
    ("run_target_duplicate_keys", "TARGET_DUPLICATE_KEYS_SQL"),
    ("run_flatten_quotes_long", "LONG_QUOTES_SQL"),
    ("run_dedupe_ticks", "DEDUPED_TICKS_SQL"),
    ("run_late_ticks", "LATE_LINES_SQL"),
    ("run_hourly_candles", "HOURLY_CANDLES_SQL"),
    ("run_daily_price_summary", "DAILY_PRICE_SUMMARY_SQL"),
    ("run_response_latency_daily", "RESPONSE_LATENCY_DAILY_SQL"),
    ("run_quarantine_bad_lines", "QUARANTINED_LINES_SQL"),
    ("run_feed_daily_stats", "FEED_DAILY_STATS_SQL"),
    ("run_duplicate_line_report", "DUPLICATE_LINE_REPORT_SQL"),
    ("run_feed_coverage", "FEED_COVERAGE_SQL"),
    ("run_schema_drift_report", "SCHEMA_DRIFT_SQL"),
    ("run_delisted_asset_quotes", "DELISTED_QUOTES_SQL"),
    ("run_infer_tick_schema", "INFERRED_SCHEMA_SQL"),
    ("run_cross_feed_divergence", "CROSS_FEED_DIVERGENCE_SQL"),
    ("run_poll_gaps", "POLL_GAPS_SQL"),
    ("run_feed_latency_alerts", "FEED_LATENCY_ALERTS_SQL"),
    ("run_reference_prices_hourly", "REFERENCE_PRICES_HOURLY_SQL"),
    ("run_daily_return_volatility", "DAILY_RETURN_VOLATILITY_SQL"),
    ("run_asset_correlations", "ASSET_CORRELATIONS_SQL"),
    ("run_implied_rate_check", "IMPLIED_RATE_CHECK_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_report_matches_sql(spark, root, job, sql):
    assert_same(getattr(reports, job)(spark, root), root, getattr(reports, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_report_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(getattr(reports, job)(spark, odd_root), odd_root, getattr(reports, sql))


def test_reconcile_matches_sql(spark, root):
    assert_same(reports.run_reconcile_target(spark, root), root, reports.RECONCILED_TARGET_SQL)


def test_repair_matches_sql(spark, root):
    assert_same(reports.run_repair_target_conversions(spark, root), root, reports.REPAIRED_TARGET_SQL)


def test_error_streaks_brute_force(spark, root):
    """Runs of length >= 2 against a direct scan of each feed's ordered answers."""
    from tickflow.operators import responses
    rows = responses.classify(spark.read.parquet(f"{root}/price_responses.parquet").dropDuplicates(["response_id"])) \
        .select("feed", "requested_at", "response_id", "accepted", "fetched_at").collect()
    by_feed = {}
    for r in sorted(rows, key=lambda r: (r["feed"], r["requested_at"], r["response_id"])):
        by_feed.setdefault(r["feed"], []).append(r)
    want = []
    for feed, rs in by_feed.items():
        run = []
        for r in rs + [None]:
            if r is not None and not r["accepted"]:
                run.append(r)
                continue
            if len(run) >= 2:
                want.append((feed, run[0]["requested_at"], run[-1]["requested_at"], len(run),
                             sum(1 for x in run if x["fetched_at"] is None)))
            run = []
    got = [tuple(r) for r in reports.run_error_streaks(spark, root, min_run=2).collect()]
    assert sorted(got) == sorted(want)
    assert want, "the data should hold at least one run of two failures"


def test_multi_currency_matches_sql(spark, root):
    from tickflow.plans import enrichment
    assert_same(enrichment.run_enrich_multi_currency(spark, root), root, reports.MULTI_CURRENCY_SQL)
