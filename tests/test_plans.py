"""Plan guards for every batch job: no Python evaluation, no unpartitioned window directly
over a stored fact table, filters reaching the scans."""

import re

import pytest

from parcelflow.plans import changes, events, features, tables
from tests.support import folder

BATCH_JOBS = {
    **{n: getattr(events, n) for n in (
        "decoded_listings", "decoded_price_changes", "decoded_interactions", "decoded_market_events",
        "neighborhood_stats", "interaction_counts", "hot_properties", "market_trends",
        "significant_price_changes", "price_alerts", "report_lines", "market_event_daily_summary",
        "deduplicated_messages", "lateness_profile", "reject_summary", "decode_counts")},
    **{n: getattr(tables, n) for n in (
        "active_listings", "recent_price_changes", "type_market_summary", "hot_property_details",
        "price_alert_enrichment", "stale_active_listings", "reprice_listings", "listing_reconciliation",
        "user_activity_summary", "interaction_funnel", "session_summary",
        "price_change_reason_summary", "interaction_channel_mix", "price_change_continuity")},
    **{n: getattr(changes, n) for n in (
        "user_change_log", "normalized_changes", "change_rates", "audit_log", "current_state",
        "snapshot_changes", "price_history")},
    **{n: getattr(features, n) for n in (
        "price_features", "price_volatility", "market_position", "engagement_features",
        "listing_age_features", "neighborhood_market_metrics", "neighborhood_activity",
        "neighborhood_trends", "neighborhood_context", "composite_scores",
        "neighborhood_median_price_approx", "market_position_approx")},
}
FACT_TABLES = ("estate_messages", "change_messages", "price_changes", "property_interactions")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_stays_in_the_jvm(spark, name):
    plan = _plan(BATCH_JOBS[name](spark, folder("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    for m in re.finditer(r"Window \[[^\n]*?\], \[\]", plan):
        below = plan[m.end():m.end() + 2000]
        assert not any(f"{t}.parquet" in below.split("Exchange")[0] for t in FACT_TABLES), name


def test_time_filters_reach_the_scan(spark):
    plan = _plan(tables.stale_active_listings(spark, folder("sf0.001")))
    assert "GreaterThan(interaction_date" in plan and "EqualTo(is_active,true)" in plan
    plan = _plan(tables.recent_price_changes(spark, folder("sf0.001")))
    assert "GreaterThanOrEqual(change_date" in plan
