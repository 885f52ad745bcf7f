"""Reference SQL for the jobs, for DuckDB over the input tables registered as views.

The statements live as ``.sql`` files in ``operators/sql``, each named for what it
computes. A statement may embed another as ``{name}`` and the job parameters as
``{as_of}``, ``{start}``, ``{end}``, ``{first}`` and ``{last}``. Jobs whose output is
free-form text (JSON documents and chat payloads) or approximate have no entry:
their tests compare parsed values or error bounds instead.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

SQL_PACKAGE = "subtally.operators.sql"

# Job name -> the statement that states its result.
JOB_STATEMENTS = {
    "daily_metrics_extract": "daily_metrics",
    "daily_report_notify": "covered_report_lines",
    "usage_summary_extract": "usage_summary_rows",
    "metrics_backfill": "metrics_history",
    "metrics_document_upsert": "latest_document_metrics",
    "payload_quarantine": "quarantined_payloads",
    "scan_table": "status_records",
    "read_metrics_json": "payload_validity",
    "daily_snapshot": "snapshot_row",
    "churn_by_period": "churn_counts",
    "coupon_conversion": "coupon_conversion_rows",
    "signups_by_coupon_period": "signup_periods",
    "metrics_flatten": "daily_metrics",
    "metrics_from_documents": "document_members",
    "metrics_json_roundtrip": "daily_metrics",
    "active_user_summary": "active_user_rollup",
    "report_message": "report_lines",
    "filter_key_suffix": "coupon_key_codes",
    "join_key_lookup": "coupon_trial_lookup",
    "first_matching_coupon": "no_coupon_pick",
    "churn_by_period_history": "churn_history",
    "signups_by_coupon_daily": "signups_per_day",
    "page_views_by_segment_daily": "segment_page_views_daily",
    "feature_group_clicks_daily": "segment_group_clicks_daily",
    "page_views_by_segment_stream": "segment_page_views",
    "feature_group_clicks_stream": "segment_group_clicks",
    "churn_by_period_stream": "churn_counts",
    "signups_by_coupon_stream": "signup_periods",
    "filter_known_identity": "known_identity_records",
    "filter_trailing_period": "trailing_period_records",
    "filter_through_yesterday": "signups_through_yesterday",
    "case_status_recency": "status_recency_emails",
    "classify_coupon": "signup_coupon_flags",
    "count_distinct_by_key": "coupon_active_counts",
    "flatten_coupon_keys": "coupon_metric_keys",
    "flatten_period_keys": "signup_period_keys",
    "unpivot_row": "snapshot_keys",
    "date_report_label": "report_date_labels",
    "page_views_by_segment": "segment_page_views",
    "feature_clicks_by_segment": "segment_feature_clicks",
    "feature_group_clicks": "segment_group_clicks",
    "scan_usage_events": "usage_fact_rows",
    "dimension_table": "feature_group_entries",
    "filter_entity_range": "configured_page_events",
    "join_segment_members": "page_events_with_segments",
    "join_dimension_grid": "segment_page_grid",
    "sum_events": "segment_page_totals",
    "date_epoch_ms": "event_day_epochs",
    "signups_by_coupon_history": "signup_period_history",
    "metrics_document_upsert_stream": "latest_document_metrics",
    "coupon_rate_check": "coupon_rate_agreement",
    "coupon_conversion_history": "coupon_conversion_history",
    "metrics_backfill_as_of": "metrics_history_as_of",
    "coupon_rates_rebuild": "coupon_rate_table",
    "trial_cohort_outcomes": "trial_cohorts",
    "usage_summary_history": "usage_summary_weeks",
    "daily_report_sections": "report_section_figures",
    "report_message_stream": "covered_report_lines",
    "daily_metrics_stream": "metrics_history",
    "metrics_day_over_day": "metric_changes",
    "stats_daily_rebuild": "lifetime_totals",
    "subscriber_movements": "monthly_movements",
    "subscriber_profiles": "mailbox_profiles",
    "coupon_conversion_curve": "coupon_conversion_shares",
    "usage_retention_by_segment": "segment_retention",
    "usage_restatements": "usage_restated",
    "extract_input_audit": "input_issues",
}


def statement_text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


class _Rendered(dict):
    """Parameters plus every statement, rendered on first use."""

    def __missing__(self, key: str) -> str:
        value = render(key, self)
        self[key] = value
        return value


def render(name: str, params: dict) -> str:
    """Statement ``name`` with its parameters and embedded statements filled in."""
    scope = params if isinstance(params, _Rendered) else _Rendered(
        {k: v.isoformat() if isinstance(v, dt.date) else v for k, v in params.items()})
    return statement_text(name).format_map(scope).strip().rstrip(";")


def job_sql(params: dict) -> dict[str, str]:
    """DuckDB SQL per job name, for the given parameter values."""
    return {job: render(stmt, params) for job, stmt in JOB_STATEMENTS.items()}
