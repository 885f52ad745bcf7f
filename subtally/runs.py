"""Ready-to-run jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one ``<table>.parquet`` per input table. Parameters have
defaults so that every job can run as is; pass other dates to report on other
days. Jobs that store results write under a new folder inside the session's
shared folder (``spark.checkpoint.dir``) unless ``store_dir`` is given, and
return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.functions.dates import report_label, run_dates
from subtally.operators import churn as churn_ops
from subtally.operators import audit, cohorts
from subtally.operators import coupons as coupon_ops
from subtally.operators import metrics as metric_ops
from subtally.operators import report as report_ops
from subtally.operators import signups as signup_ops
from subtally.operators import snapshot as snapshot_ops
from subtally.operators import subscribers
from subtally.operators import usage as usage_ops
from subtally.plans import extract, notify
from subtally.session import fresh_dir
from subtally.sources import sinks
from subtally.sources.tables import HISTORY_TABLES, SUBSCRIPTION_TABLES, read_table, read_tables
from subtally.streaming import incremental, jobs as stream_jobs

# Default run date, usage range and history range.
RUN_DATE = dt.date(2026, 3, 31)
USAGE_START = dt.date(2026, 2, 1)
USAGE_END = dt.date(2026, 3, 31)
HISTORY_FIRST = dt.date(2026, 3, 1)
HISTORY_LAST = dt.date(2026, 3, 31)
SKETCH_LG_K = 14


def _store(spark: SparkSession, name: str, store_dir: str | None) -> str:
    return store_dir or fresh_dir(spark, name)


def _usage(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, *notify.USAGE_TABLES)


def _upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.metrics_document_upsert(read_table(spark, tables_dir, "metric_payloads"))


# --- entry points ------------------------------------------------------------------

def daily_metrics_extract(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                          store_dir: str | None = None) -> DataFrame:
    """Store run date ``as_of``'s metrics and JSON document; return the stored metrics rows."""
    return extract.daily_metrics_extract(spark, tables_dir, as_of,
                                         _store(spark, "metrics-extract", store_dir))


def daily_report_notify(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                        end: dt.date = USAGE_END, store_dir: str | None = None) -> DataFrame:
    """Import received documents, store usage summary and reports; return each covered date's message."""
    store = _store(spark, "report-notify", store_dir)
    return notify.daily_report_notify(spark, tables_dir, start, end, store)


def usage_summary_extract(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                          end: dt.date = USAGE_END, store_dir: str | None = None) -> DataFrame:
    """Store and return views per segment and page plus clicks per segment and feature group."""
    return notify.usage_summary_extract(spark, tables_dir, start, end,
                                        _store(spark, "usage-summary", store_dir))


def metrics_backfill(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                     last: dt.date = HISTORY_LAST, store_dir: str | None = None) -> DataFrame:
    """Store the metrics of every run date from ``first`` to ``last``, skipping dates already stored."""
    return extract.metrics_backfill(spark, tables_dir, first, last,
                                    _store(spark, "metrics-backfill", store_dir))


def metrics_document_upsert(spark: SparkSession, tables_dir: str,
                            store_dir: str | None = None) -> DataFrame:
    """Merge received documents into stored metrics; return the latest document's metrics per date."""
    store = _store(spark, "document-upsert", store_dir)
    notify.upsert_documents(spark, read_table(spark, tables_dir, "metric_payloads"), store)
    return notify.received_metrics(spark, store)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received documents that cannot be imported, with the first check each fails."""
    return metric_ops.payload_quarantine(read_table(spark, tables_dir, "metric_payloads"))


# --- sources and sinks -------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status records as stored, read with the declared schema."""
    return read_table(spark, tables_dir, "signup_churn")


def write_metrics_json(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                       store_dir: str | None = None) -> DataFrame:
    """Store run date ``as_of``'s metric document as JSON Lines; return what is read back."""
    path = os.path.join(_store(spark, "metrics-json", store_dir), "documents")
    tables = read_tables(spark, tables_dir, *SUBSCRIPTION_TABLES)
    sinks.write_metrics_json(metric_ops.metrics_to_documents(extract.metrics_at(tables, as_of)), path)
    return sinks.read_metrics_json(spark, path)


def read_metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received document: importable or not, its report date and number of metric keys."""
    return metric_ops.read_metrics_json(read_table(spark, tables_dir, "metric_payloads"))


def write_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store each report date's message as a chat payload; return what is read back."""
    path = os.path.join(_store(spark, "report", store_dir), "reports")
    summary = report_ops.active_user_summary(_upserted(spark, tables_dir))
    sinks.write_report(report_ops.report_message(summary), path)
    return sinks.read_report(spark, path)


def scan_usage_events(spark: SparkSession, tables_dir: str,
                      store_dir: str | None = None) -> DataFrame:
    """Store page and feature events as one usage fact partitioned by day; return what is read back."""
    path = os.path.join(_store(spark, "usage-fact", store_dir), "usage_fact")
    fact = usage_ops.usage_fact(read_table(spark, tables_dir, "page_events"),
                                read_table(spark, tables_dir, "feature_events"))
    sinks.write_partitions(fact, path, "day")
    return sinks.read_partitions(spark, path, sinks.USAGE_FACT_SCHEMA).select(
        "kind", "visitor_id", "item_id", "day", "num_events", "loaded_at")


# --- subscription jobs -------------------------------------------------------------

def daily_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The precomputed lifetime totals labelled with the report date (the day before ``as_of``)."""
    return snapshot_ops.daily_snapshot(read_table(spark, tables_dir, "stats_daily"), as_of)


def churn_by_period(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Distinct emails per status and recency over all time, the last week and the last month."""
    return churn_ops.churn_by_period(read_table(spark, tables_dir, "signup_churn"), as_of)


def churn_by_period_approx(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                           lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """The churn counts from HyperLogLog sketches, for very large histories."""
    return churn_ops.churn_by_period_approx(read_table(spark, tables_dir, "signup_churn"), as_of,
                                            lg_config_k)


def churn_by_period_history(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                            last: dt.date = HISTORY_LAST) -> DataFrame:
    """The churn counts for every run date from ``first`` to ``last``."""
    return churn_ops.churn_by_period_history(read_table(spark, tables_dir, "signup_churn"),
                                             first, last)


def coupon_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active emails per coupon code beside every rate row of that code."""
    return coupon_ops.coupon_conversion(read_table(spark, tables_dir, "coupon_activity"),
                                        read_table(spark, tables_dir, "coupon_rates"))


def coupon_active_approx(spark: SparkSession, tables_dir: str,
                         lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Active emails per coupon code from HyperLogLog sketches."""
    return coupon_ops.coupon_active_approx(read_table(spark, tables_dir, "coupon_activity"),
                                           lg_config_k)


def signups_by_coupon_period(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = RUN_DATE) -> DataFrame:
    """Signups without and with a coupon through yesterday, last week and last month."""
    return signup_ops.signups_by_coupon_period(read_table(spark, tables_dir, "trial_signups"), as_of)


def signups_by_coupon_history(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                              last: dt.date = HISTORY_LAST) -> DataFrame:
    """The signup splits for every run date from ``first`` to ``last``."""
    return signup_ops.signups_by_coupon_history(read_table(spark, tables_dir, "trial_signups"),
                                                first, last)


def signups_by_coupon_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signups per calendar day, without and with a coupon."""
    return signup_ops.signups_by_coupon_daily(read_table(spark, tables_dir, "trial_signups"))


def metrics_flatten(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Run date ``as_of``'s snapshot, churn, coupon and signup figures as one key/value set."""
    return extract.metrics_at(read_tables(spark, tables_dir, *SUBSCRIPTION_TABLES), as_of)


def metrics_to_documents(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Run date ``as_of``'s metrics as one flat JSON document per report date."""
    return metric_ops.metrics_to_documents(metrics_flatten(spark, tables_dir, as_of))


def metrics_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every importable received document, typed as longs or rate doubles."""
    return metric_ops.metrics_from_documents(read_table(spark, tables_dir, "metric_payloads"))


def metrics_json_roundtrip(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Run date ``as_of``'s metrics exported as documents and imported back."""
    return metric_ops.documents_to_metrics(metrics_to_documents(spark, tables_dir, as_of))


# --- report jobs -------------------------------------------------------------------

def active_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date: lifetime total, active users over coupons, trials without and with a coupon."""
    return report_ops.active_user_summary(_upserted(spark, tables_dir))


def report_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-line report text per report date."""
    return report_ops.report_message(active_user_summary(spark, tables_dir))


def filter_key_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon keys of each report date with the coupon code they name."""
    return report_ops.filter_key_suffix(_upserted(spark, tables_dir))


def join_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each coupon key, whether its trial key exists and its value."""
    return report_ops.join_key_lookup(_upserted(spark, tables_dir))


def first_matching_coupon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the no-coupon spelling that counts and its trial figure."""
    return report_ops.first_matching_coupon(_upserted(spark, tables_dir))


# --- building blocks ---------------------------------------------------------------

def filter_known_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status records that carry an email."""
    return churn_ops.filter_known_identity(read_table(spark, tables_dir, "signup_churn"))


def filter_trailing_period(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Status records tagged with each trailing period before ``as_of`` they fall in."""
    return churn_ops.filter_trailing_period(read_table(spark, tables_dir, "signup_churn"), as_of)


def case_status_recency(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Per status record, the email under each counted status and under recent activity."""
    return churn_ops.case_status_recency(read_table(spark, tables_dir, "signup_churn"), as_of)


def filter_through_yesterday(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = RUN_DATE) -> DataFrame:
    """Signups dated on or before the day before ``as_of``."""
    return signup_ops.filter_through_yesterday(read_table(spark, tables_dir, "trial_signups"), as_of)


def classify_coupon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signup with whether it used a coupon."""
    return signup_ops.classify_coupon(read_table(spark, tables_dir, "trial_signups"))


def count_distinct_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL emails per coupon code."""
    return coupon_ops.count_distinct_by_key(read_table(spark, tables_dir, "coupon_activity"))


def flatten_coupon_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four metric keys per coupon code from its greatest rate row."""
    return coupon_ops.flatten_coupon_keys(coupon_conversion(spark, tables_dir))


def flatten_period_keys(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The nine signup metric keys at ``as_of``."""
    return signup_ops.flatten_period_keys(signups_by_coupon_period(spark, tables_dir, as_of))


def unpivot_row(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The snapshot row as one key/value row per metric."""
    return snapshot_ops.unpivot_row(daily_snapshot(spark, tables_dir, as_of))


def date_report_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct status date with its MM/DD/YYYY label."""
    days = read_table(spark, tables_dir, "signup_churn").select("status_date").where(
        F.col("status_date").isNotNull()).distinct()
    return days.select("status_date", report_label(F.col("status_date")).alias("label"))


# --- usage jobs --------------------------------------------------------------------

def page_views_by_segment(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                          end: dt.date = USAGE_END) -> DataFrame:
    """Views per configured segment and page from ``start`` to ``end``, zero-filled."""
    t = _usage(spark, tables_dir)
    return usage_ops.page_views_by_segment(t["page_events"], t["segment_members"],
                                           t["audience_segments"], t["app_pages"], start, end)


def page_views_by_segment_daily(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                                end: dt.date = USAGE_END) -> DataFrame:
    """Views per configured segment, page and day, zero-filled."""
    t = _usage(spark, tables_dir)
    return usage_ops.page_views_by_segment(t["page_events"], t["segment_members"],
                                           t["audience_segments"], t["app_pages"], start, end,
                                           by_day=True)


def feature_clicks_by_segment(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                              end: dt.date = USAGE_END) -> DataFrame:
    """Clicks per configured segment and each feature id named in a group, zero-filled."""
    t = _usage(spark, tables_dir)
    return usage_ops.feature_clicks_by_segment(t["feature_events"], t["segment_members"],
                                               t["audience_segments"], t["feature_groups"], start, end)


def feature_group_clicks(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                         end: dt.date = USAGE_END) -> DataFrame:
    """Clicks per configured segment and feature group, summed over the group's entries."""
    t = _usage(spark, tables_dir)
    return usage_ops.feature_group_clicks(t["feature_events"], t["segment_members"],
                                          t["audience_segments"], t["feature_groups"], start, end)


def feature_group_clicks_daily(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                               end: dt.date = USAGE_END) -> DataFrame:
    """Clicks per configured segment, feature group and day, zero-filled."""
    t = _usage(spark, tables_dir)
    return usage_ops.feature_group_clicks(t["feature_events"], t["segment_members"],
                                          t["audience_segments"], t["feature_groups"], start, end,
                                          by_day=True)


def dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of each feature group's list, with its position."""
    return usage_ops.dimension_table(read_table(spark, tables_dir, "feature_groups"))


def filter_entity_range(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                        end: dt.date = USAGE_END) -> DataFrame:
    """Page events of configured pages from ``start`` to ``end``."""
    return usage_ops.filter_entity_range(read_table(spark, tables_dir, "page_events"),
                                         read_table(spark, tables_dir, "app_pages"), start, end)


def join_segment_members(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                         end: dt.date = USAGE_END) -> DataFrame:
    """Page events from ``start`` to ``end``, one row per segment listing the visitor."""
    return usage_ops.join_segment_members(read_table(spark, tables_dir, "page_events"),
                                          read_table(spark, tables_dir, "segment_members"), start, end)


def join_dimension_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured segment with every configured page."""
    return usage_ops.join_dimension_grid(read_table(spark, tables_dir, "audience_segments"),
                                         read_table(spark, tables_dir, "app_pages"))


def sum_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per segment id and page id over all days."""
    return usage_ops.sum_events(read_table(spark, tables_dir, "page_events"),
                                read_table(spark, tables_dir, "segment_members"))


def date_epoch_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page-event day with its UTC midnight in epoch milliseconds."""
    return usage_ops.date_epoch_ms(read_table(spark, tables_dir, "page_events"))


# --- figures over time -------------------------------------------------------------

def coupon_conversion_history(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                              last: dt.date = HISTORY_LAST) -> DataFrame:
    """The coupon conversion rows as they stood on every run date from ``first`` to ``last``."""
    first_days = coupon_ops.first_activity_days(read_table(spark, tables_dir, "coupon_activity_history"))
    return coupon_ops.coupon_conversion_at_dates(first_days, read_table(spark, tables_dir, "coupon_rates_history"),
                                                 run_dates(first, last))


def metrics_backfill_as_of(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                           last: dt.date = HISTORY_LAST, store_dir: str | None = None) -> DataFrame:
    """As ``metrics_backfill``, with the snapshot and coupon figures as they stood on each run date."""
    return extract.metrics_backfill(spark, tables_dir, first, last, _store(spark, "metrics-backfill-as-of", store_dir),
                                    figures=extract.PastFigures)


def metrics_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received figure that differs from the one recomputed for its date."""
    return extract.metrics_reconcile(read_table(spark, tables_dir, "metric_payloads"),
                                     read_tables(spark, tables_dir, *HISTORY_TABLES))


def coupon_rates_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-time conversion table per coupon, built from signups and status records."""
    return coupon_ops.coupon_rates_rebuild(read_table(spark, tables_dir, "trial_signups"),
                                           read_table(spark, tables_dir, "signup_churn"))


def trial_cohort_outcomes(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Conversions and cancellations of each month's new subscribers by every later month."""
    return cohorts.trial_cohort_outcomes(read_table(spark, tables_dir, "trial_signups"),
                                         read_table(spark, tables_dir, "signup_churn"), as_of)


def usage_summary_history(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                          end: dt.date = USAGE_END) -> DataFrame:
    """Views and clicks per segment for every seven days from ``start``."""
    return usage_ops.usage_summary_history(*_usage(spark, tables_dir).values(), start, end)


def daily_report_sections(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START) -> DataFrame:
    """Churn, downloads, coupons, page views and feature clicks of every received report date."""
    return notify.daily_report_sections(read_table(spark, tables_dir, "metric_payloads"), _usage(spark, tables_dir), start)


def stats_daily_rebuild(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                        last: dt.date = HISTORY_LAST) -> DataFrame:
    """The lifetime subscriber totals of every day from ``first`` to ``last``, built from signups and status records."""
    return subscribers.lifetime_totals(read_table(spark, tables_dir, "trial_signups"),
                                       read_table(spark, tables_dir, "signup_churn"), run_dates(first, last))


def subscriber_movements(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                         last: dt.date = HISTORY_LAST) -> DataFrame:
    """Subscribers gained, won back and lost in every month from that of ``first`` to that of ``last``."""
    return subscribers.subscriber_movements(read_table(spark, tables_dir, "signup_churn"), first, last)


def subscriber_profiles(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """One row per mailbox with its signups, coupons and latest status."""
    return subscribers.subscriber_profiles(
        *read_tables(spark, tables_dir, "trial_signups", "signup_churn", "coupon_activity_history").values(), as_of)


def coupon_conversion_curve(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The share of each coupon's trials converted within so many days of signup."""
    return cohorts.coupon_conversion_curve(read_table(spark, tables_dir, "trial_signups"),
                                           read_table(spark, tables_dir, "signup_churn"), as_of)


def usage_retention_by_segment(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                               end: dt.date = USAGE_END) -> DataFrame:
    """How many of each week's new visitors came back in each later week, per segment."""
    t = _usage(spark, tables_dir)
    return usage_ops.usage_retention_by_segment(t["page_events"], t["feature_events"], t["segment_members"],
                                                t["audience_segments"], start, end)


def usage_restatements(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START, first: dt.date = HISTORY_FIRST,
                       last: dt.date = HISTORY_LAST) -> DataFrame:
    """How far late events have changed the usage of every report from ``first`` to ``last``."""
    return usage_ops.usage_restatements(*_usage(spark, tables_dir).values(), start, run_dates(first, last))


def extract_input_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Rows of the daily extract's inputs that its figures would drop, misfile or count twice."""
    return audit.extract_input_audit(*read_tables(spark, tables_dir, *SUBSCRIPTION_TABLES).values(), as_of)


# --- streaming jobs ----------------------------------------------------------------

def page_views_by_segment_stream(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                                 end: dt.date = USAGE_END, state_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Page views per segment and page, kept current from streamed page events."""
    t = _usage(spark, tables_dir)
    events = incremental.stream_table(spark, tables_dir, "page_events", files_per_batch)
    return stream_jobs.page_views_stream(spark, events, t["segment_members"], t["audience_segments"],
                                         t["app_pages"], start, end,
                                         _store(spark, "page-views-stream", state_dir))


def feature_group_clicks_stream(spark: SparkSession, tables_dir: str, start: dt.date = USAGE_START,
                                end: dt.date = USAGE_END, state_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Clicks per segment and feature group, kept current from streamed feature events."""
    t = _usage(spark, tables_dir)
    events = incremental.stream_table(spark, tables_dir, "feature_events", files_per_batch)
    return stream_jobs.feature_group_clicks_stream(
        spark, events, t["segment_members"], t["audience_segments"], t["feature_groups"], start, end,
        _store(spark, "group-clicks-stream", state_dir))


def churn_by_period_stream(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                           state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """The churn counts, kept current from streamed status records."""
    records = incremental.stream_table(spark, tables_dir, "signup_churn", files_per_batch)
    return stream_jobs.churn_stream(spark, records, as_of, _store(spark, "churn-stream", state_dir))


def signups_by_coupon_stream(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                             state_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """The signup splits, kept current from streamed signups."""
    signups = incremental.stream_table(spark, tables_dir, "trial_signups", files_per_batch)
    return stream_jobs.signups_stream(spark, signups, as_of, _store(spark, "signups-stream", state_dir))


def metrics_document_upsert_stream(spark: SparkSession, tables_dir: str,
                                   store_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Received documents merged batch by batch from a stream; returns the stored metrics."""
    payloads = incremental.stream_table(spark, tables_dir, "metric_payloads", files_per_batch)
    return stream_jobs.upsert_stream(spark, payloads, _store(spark, "document-upsert-stream", store_dir))


def coupon_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coupon rate row with whether its stored percentage agrees with its counts."""
    return coupon_ops.coupon_rate_check(read_table(spark, tables_dir, "coupon_rates"))


def metrics_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received metric beside its previous report date's value and the change."""
    return report_ops.metrics_day_over_day(_upserted(spark, tables_dir))


def report_message_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The daily reports, kept current from streamed metric payloads."""
    payloads = incremental.stream_table(spark, tables_dir, "metric_payloads", files_per_batch)
    return stream_jobs.report_stream(spark, payloads, _store(spark, "report-stream", store_dir))


def daily_metrics_stream(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_FIRST,
                         last: dt.date = HISTORY_LAST, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The metrics of every run date of a range, kept current from streamed records, activity and signups."""
    state = stream_jobs.DailyMetricsState(spark, _store(spark, "metrics-stream", state_dir))
    state.store(**{name: incremental.stream_table(spark, tables_dir, table, files_per_batch) for name, table in (
        ("records", "signup_churn"), ("activity", "coupon_activity"), ("signups", "trial_signups"))})
    state.compact()
    return state.metrics_at(read_table(spark, tables_dir, "stats_daily"), read_table(spark, tables_dir, "coupon_rates"),
                            run_dates(first, last))
