"""Plan shape: JVM-side expressions only, one scan for the single-table aggregates, bounded estimates."""

import re

import pytest

from helpers import plan_text
from subtally import runs

# Jobs that only read and compute (the storing and streaming jobs run actions when called).
PURE_JOBS = [
    "active_user_summary", "case_status_recency", "churn_by_period", "churn_by_period_approx",
    "churn_by_period_history", "classify_coupon", "count_distinct_by_key", "coupon_active_approx",
    "coupon_conversion", "coupon_rate_check", "daily_snapshot", "date_epoch_ms", "date_report_label",
    "dimension_table", "feature_clicks_by_segment", "feature_group_clicks", "feature_group_clicks_daily",
    "filter_entity_range", "filter_key_suffix", "filter_known_identity", "filter_through_yesterday",
    "filter_trailing_period", "first_matching_coupon", "flatten_coupon_keys", "flatten_period_keys",
    "join_dimension_grid", "join_key_lookup", "metrics_day_over_day", "metrics_flatten",
    "metrics_from_documents", "metrics_json_roundtrip", "metrics_to_documents", "page_views_by_segment",
    "page_views_by_segment_daily", "payload_quarantine", "read_metrics_json", "report_message",
    "scan_table", "signups_by_coupon_daily", "signups_by_coupon_history", "signups_by_coupon_period",
    "sum_events", "unpivot_row",
]


@pytest.mark.parametrize("job", PURE_JOBS)
def test_no_python_evaluation_or_cartesian_product(spark, sf0001, job):
    plan = plan_text(getattr(runs, job)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("job,table", [("churn_by_period", "signup_churn"),
                                       ("signups_by_coupon_period", "trial_signups"),
                                       ("churn_by_period_approx", "signup_churn")])
def test_single_scan(spark, sf0001, job, table):
    plan = plan_text(getattr(runs, job)(spark, sf0001))
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, re.M)
    assert len(scans) == 1 and table in plan
    assert "Expand" not in plan


def test_usage_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(runs.page_views_by_segment(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    event_schema = [s for s in schemas if "num_events" in s][0]
    assert "user_agent" not in event_schema and "account_id" not in event_schema


def test_coupon_estimate_within_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in runs.count_distinct_by_key(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in runs.coupon_active_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for code, value in exact.items():
        assert abs(approx[code] - value) <= max(0.05 * value, 3), code


@pytest.mark.parametrize("job", ["metrics_from_documents", "payload_quarantine", "report_message"])
def test_payloads_are_not_parsed_inside_filters(spark, sf0001, job):
    plan = getattr(runs, job)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "parse" in line.lower() and "json" in line.lower()]
    assert parsing and all("Generate explode" in line for line in parsing)
