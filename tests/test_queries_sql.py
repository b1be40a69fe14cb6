"""Every query that SQL can state exactly, against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from clickspark import jobs
from clickspark.plans import audit, behavior, delivery, insights, reports, rollup, timeseries, visitors, workload
from tests.compare import as_rows, duck

CASES = {
    "landing_check": reports.LANDING_CHECK_SQL,
    "recent_events": reports.RECENT_EVENTS_SQL,
    "event_mix": reports.EVENT_MIX_SQL,
    "revenue_by_country": reports.REVENUE_BY_COUNTRY_SQL,
    "events_per_minute_last_hour": reports.EVENTS_PER_MINUTE_LAST_HOUR_SQL,
    "stage_reach": reports.STAGE_REACH_SQL,
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "price_quantiles_exact": reports.PRICE_QUANTILES_EXACT_SQL,
    "country_device_subtotals": reports.COUNTRY_DEVICE_SUBTOTALS_SQL,
    "busiest_sessions": reports.BUSIEST_SESSIONS_SQL,
    "top_pages_by_country": reports.TOP_PAGES_BY_COUNTRY_SQL,
    "daily_kpis": reports.DAILY_KPIS_SQL,
    "read_minute_rollup": rollup.READ_MINUTE_ROLLUP_SQL,
    "rollup_dashboard": rollup.ROLLUP_DASHBOARD_SQL,
    "raw_dashboard": rollup.RAW_DASHBOARD_SQL,
    "reconcile_minute_rollup": rollup.RECONCILE_MINUTE_ROLLUP_SQL,
    "reconcile_retained_minutes": rollup.RECONCILE_RETAINED_MINUTES_SQL,
    "rebuild_minute_rollup": rollup.RAW_MINUTE_ROLLUP_SQL,
    "compact_minute_rollup": rollup.READ_MINUTE_ROLLUP_SQL,
    "funnel_report": behavior.FUNNEL_REPORT_SQL,
    "funnel_report_one_day": behavior.FUNNEL_REPORT_ONE_DAY_SQL,
    "session_funnel_levels": behavior.SESSION_FUNNEL_LEVELS_SQL,
    "funnel_by_device": behavior.FUNNEL_BY_DEVICE_SQL,
    "view_then_purchase": behavior.VIEW_THEN_PURCHASE_SQL,
    "view_then_purchase_by_session": behavior.VIEW_THEN_PURCHASE_BY_SESSION_SQL,
    "retention_curve": behavior.RETENTION_CURVE_SQL,
    "user_active_days": behavior.USER_ACTIVE_DAYS_SQL,
    "session_steps": behavior.SESSION_STEPS_SQL,
    "session_timeline": behavior.SESSION_TIMELINE_SQL,
    "user_latest_state": behavior.USER_LATEST_STATE_SQL,
    "last_seen_users": behavior.LAST_SEEN_USERS_SQL,
    "conversion_by_device": insights.CONVERSION_BY_DEVICE_SQL,
    "channel_ranking": insights.CHANNEL_RANKING_SQL,
    "segment_conversion": insights.SEGMENT_CONVERSION_SQL,
    "purchases_by_hour": insights.PURCHASES_BY_HOUR_SQL,
    "daily_anomalies": insights.DAILY_ANOMALIES_SQL,
    "revenue_concentration": insights.REVENUE_CONCENTRATION_SQL,
    "audit_events": audit.AUDIT_EVENTS_SQL,
    "duplicate_event_ids": audit.DUPLICATE_EVENT_IDS_SQL,
    "minute_series_last_hour": timeseries.MINUTE_SERIES_LAST_HOUR_SQL,
    "daily_event_series": timeseries.DAILY_EVENT_SERIES_SQL,
    "workload_summary": workload.WORKLOAD_SUMMARY_SQL,
    "session_summary": behavior.SESSION_SUMMARY_SQL,
    "cohort_retention": behavior.COHORT_RETENTION_SQL,
    "redelivered_messages": delivery.REDELIVERED_MESSAGES_SQL,
    "offset_gaps": delivery.OFFSET_GAPS_SQL,
    "funnel_by_referrer": behavior.FUNNEL_BY_REFERRER_SQL,
    "hourly_rollup": rollup.HOURLY_ROLLUP_SQL,
    "cohort_conversion": behavior.COHORT_CONVERSION_SQL,
    "attribute_revenue": visitors.ATTRIBUTE_REVENUE_SQL,
    "rolling_active_users": visitors.ROLLING_ACTIVE_USERS_SQL,
    "page_flow": visitors.PAGE_FLOW_SQL,
    "find_automated_sessions": visitors.AUTOMATED_SESSIONS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data, name):
    path, con = data
    got = as_rows(getattr(jobs, name)(spark, path).collect())
    expected = as_rows(con.execute(CASES[name]).fetchall())
    assert got == expected
