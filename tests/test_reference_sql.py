"""Each job against its plain-SQL statement, run in DuckDB over the same tables."""

import os

import pytest

from compare import data_root, diff, duck
from hitlake.plans import audits, gold, landing, layers, loads, maintenance
from hitlake.plans import reference_sql as ref

CASES = {
    "scan_landing": (landing.scan_landing, ref.SCAN_LANDING_SQL),
    "valid_hits": (layers.valid_hits, ref.VALID_HITS_SQL),
    "quarantined_hits": (layers.quarantined_hits, ref.QUARANTINED_HITS_SQL),
    "unrouted_hits": (layers.unrouted_hits, ref.UNROUTED_HITS_SQL),
    "normalize_text": (layers.normalize_text, ref.NORMALIZED_TEXT_SQL),
    "derive_domains": (layers.derive_domains, ref.DERIVED_DOMAINS_SQL),
    "clean_to_silver": (layers.clean_to_silver, ref.CLEAN_ROWS_SQL),
    "bronze_view": (layers.bronze_view, ref.BRONZE_VIEW_SQL),
    "latest_version": (layers.latest_version, ref.LATEST_VERSION_SQL),
    "latest_per_watch": (layers.latest_per_watch, ref.LATEST_PER_WATCH_SQL),
    "silver_view": (layers.silver_view, ref.SILVER_VIEW_SQL),
    "silver_compaction": (maintenance.silver_compaction, ref.SILVER_COMPACTION_SQL),
    "mart_refresh": (gold.mart_refresh, ref.MARKETING_MART_SQL),
    "mart_monthly_rollup": (gold.mart_monthly_rollup, ref.MONTHLY_ROLLUP_SQL),
    "top_campaigns_by_revenue": (gold.top_campaigns_by_revenue, ref.TOP_CAMPAIGNS_SQL),
    "source_medium_bounce": (gold.source_medium_bounce, ref.SOURCE_MEDIUM_BOUNCE_SQL),
    "top_referer_domains": (gold.top_referer_domains, ref.TOP_REFERER_DOMAINS_SQL),
    "top_search_phrases": (gold.top_search_phrases, ref.TOP_SEARCH_PHRASES_SQL),
    "url_domain_traffic": (gold.url_domain_traffic, ref.URL_DOMAIN_TRAFFIC_SQL),
    "device_mix_daily": (gold.device_mix_daily, ref.DEVICE_MIX_SQL),
    "region_traffic": (gold.region_traffic, ref.REGION_TRAFFIC_SQL),
    "heavy_users_top_k": (gold.heavy_users_top_k, ref.HEAVY_USERS_SQL),
    "order_revenue_once": (gold.order_revenue_once, ref.ORDER_REVENUE_ONCE_SQL),
    "goal_conversions": (gold.goal_conversions, ref.GOAL_CONVERSIONS_SQL),
    "campaign_daily_trend": (gold.campaign_daily_trend, ref.CAMPAIGN_DAILY_TREND_SQL),
    "traffic_source_mix": (gold.traffic_source_mix, ref.TRAFFIC_SOURCE_MIX_SQL),
    "check_unique": (layers.check_unique, ref.CHECK_UNIQUE_SQL),
    "check_not_null": (layers.check_not_null, ref.CHECK_NOT_NULL_SQL),
    "robot_leaks": (layers.robot_leaks, ref.ROBOT_LEAKS_SQL),
    "silver_data_tests": (layers.silver_data_tests, ref.SILVER_DATA_TESTS_SQL),
    "quality_gate": (audits.quality_gate, ref.QUALITY_GATE_SQL),
    "gate_failures": (audits.gate_failures, ref.GATE_FAILURES_SQL),
    "audit_run_history": (audits.audit_run_history, ref.AUDIT_RUN_HISTORY_SQL),
    "layer_counts": (audits.layer_counts, ref.LAYER_COUNTS_SQL),
    "layer_shares": (audits.layer_shares, ref.LAYER_SHARES_SQL),
    "daily_layer_reconciliation": (audits.daily_layer_reconciliation, ref.DAILY_LAYER_RECONCILIATION_SQL),
    "recent_rows": (layers.recent_rows, ref.RECENT_ROWS_SQL),
    "audit_metrics": (audits.audit_metrics, ref.AUDIT_METRICS_SQL),
    "landing_file_inventory": (landing.landing_file_inventory, ref.LANDING_INVENTORY_SQL),
    "robot_share_by_file": (landing.robot_share_by_file, ref.ROBOT_SHARE_SQL),
    "event_date_mismatch": (landing.event_date_mismatch, ref.EVENT_DATE_MISMATCH_SQL),
    "late_arrival_report": (landing.late_arrival_report, ref.LATE_ARRIVAL_SQL),
    "quarantine_rule_breakdown": (layers.quarantine_rule_breakdown, ref.QUARANTINE_RULE_BREAKDOWN_SQL),
    "retention_sweep": (maintenance.retention_sweep, ref.RETENTION_SWEEP_SQL),
    "bronze_backfill": (loads.bronze_backfill, ref.BRONZE_BACKFILL_SQL),
    "duplicate_load_report": (landing.duplicate_load_report, ref.DUPLICATE_LOAD_REPORT_SQL),
    "landing_null_profile": (landing.landing_null_profile, ref.LANDING_NULL_PROFILE_SQL),
    "watch_id_collisions": (landing.watch_id_collisions, ref.WATCH_ID_COLLISIONS_SQL),
    "landing_file_runs": (loads.landing_file_runs, ref.LANDING_FILE_RUNS_SQL),
    "order_attribution": (gold.order_attribution, ref.ORDER_ATTRIBUTION_SQL),
    "visitor_cohort_retention": (gold.visitor_cohort_retention, ref.COHORT_RETENTION_SQL),
    "robot_file_burst_features": (landing.robot_file_burst_features, ref.BURST_FEATURES_SQL),
    "upsert_match_report": (loads.upsert_match_report, ref.UPSERT_MATCH_REPORT_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    only_spark, only_sql, sample = diff(job(spark, sf001), con, sql)
    assert (only_spark, only_sql) == (0, 0), sample


ODD_CASES = [
    "order_attribution",
    "visitor_cohort_retention",
    "robot_file_burst_features",
    "silver_compaction",
    "retention_sweep",
    "mart_refresh",
    "silver_view",
    "quarantined_hits",
    "valid_hits",
    "late_arrival_report",
    "scan_landing",
    "duplicate_load_report",
    "landing_null_profile",
    "watch_id_collisions",
    "landing_file_runs",
    "upsert_match_report",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_reference_sql(spark, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    root = os.path.join(data_root(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables in the test data folder")
    job, sql = CASES[name]
    only_spark, only_sql, sample = diff(job(spark, root), duck(root), sql)
    assert (only_spark, only_sql) == (0, 0), sample
