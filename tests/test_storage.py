"""Stored outputs: reruns replace only their dates, restarts neither lose nor repeat rows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from helpers import as_multiset, rows_of
from subtally import runs
from subtally.operators import metrics as M
from subtally.operators.churn import churn_deltas
from subtally.plans import extract, notify
from subtally.sources import sinks
from subtally.sources.tables import SUBSCRIPTION_TABLES, read_table, read_tables
from subtally.streaming import incremental, jobs


def test_extract_rerun_keeps_one_copy_and_other_dates(spark, sf0001, scratch):
    first = extract.daily_metrics_extract(spark, sf0001, dt.date(2026, 3, 31), scratch)
    n = first.count()
    extract.daily_metrics_extract(spark, sf0001, dt.date(2026, 3, 30), scratch)
    again = extract.daily_metrics_extract(spark, sf0001, dt.date(2026, 3, 31), scratch)
    stored = sinks.read_metrics(spark, os.path.join(scratch, "metrics"))
    assert again.count() == n
    assert stored.groupBy("report_date", "key").count().where("count > 1").count() == 0
    assert {r[0] for r in stored.select("report_date").distinct().collect()} == {
        dt.date(2026, 3, 30), dt.date(2026, 3, 29)}
    docs = rows_of(sinks.read_metrics_json(spark, os.path.join(scratch, "documents")))
    assert len(docs) == 2
    assert all(len(json.loads(r["json"])) == n + 1 for r in docs if r["report_date"] == dt.date(2026, 3, 30))


def test_backfill_resumes_after_a_stop(spark, sf0001, scratch):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 12)
    whole = os.path.join(scratch, "whole")
    expected = as_multiset(extract.metrics_backfill(spark, sf0001, first, last, whole).collect())
    resumed = os.path.join(scratch, "resumed")
    # A run that stopped after storing some dates, then a restart of the whole range.
    extract.metrics_backfill(spark, sf0001, dt.date(2026, 3, 3), dt.date(2026, 3, 6), resumed, days_per_job=2)
    got = extract.metrics_backfill(spark, sf0001, first, last, resumed, days_per_job=5)
    assert as_multiset(got.collect()) == expected
    assert got.groupBy("report_date", "key").count().where("count > 1").count() == 0


def test_backfill_of_an_empty_range_returns_no_rows(spark, sf0001, scratch):
    assert extract.metrics_backfill(spark, sf0001, dt.date(2026, 3, 5), dt.date(2026, 3, 4), scratch).count() == 0


def test_churn_deltas_hold_one_row_per_measure_and_day(spark, sf0001):
    deltas = churn_deltas(read_tables(spark, sf0001, "signup_churn")["signup_churn"])
    assert deltas.count() == deltas.select("name", "at").distinct().count() > 0


def test_backfill_equals_daily_extract(spark, sf0001, scratch):
    tables = read_tables(spark, sf0001, *SUBSCRIPTION_TABLES)
    stored = extract.metrics_backfill(spark, sf0001, dt.date(2026, 2, 27), dt.date(2026, 3, 2), scratch)
    for day in [dt.date(2026, 2, 27), dt.date(2026, 3, 1), dt.date(2026, 3, 2)]:
        one = stored.where(F.col("report_date") == day - dt.timedelta(days=1))
        assert as_multiset(one.collect()) == as_multiset(extract.metrics_at(tables, day).collect())


def test_documents_roundtrip_on_tables(spark, sf001):
    tables = read_tables(spark, sf001, *SUBSCRIPTION_TABLES)
    metrics = extract.metrics_at(tables, runs.RUN_DATE)
    back = M.documents_to_metrics(M.metrics_to_documents(metrics))
    assert as_multiset(back.collect()) == as_multiset(metrics.collect())


def test_write_metrics_json_rewrites_its_date(spark, sf0001, scratch):
    a = rows_of(runs.write_metrics_json(spark, sf0001, store_dir=scratch))
    b = rows_of(runs.write_metrics_json(spark, sf0001, store_dir=scratch))
    assert len(a) == len(b) == 1 and json.loads(a[0]["json"]) == json.loads(b[0]["json"])


def test_report_payload_keeps_the_text(spark, sf001, scratch):
    stored = {r["report_date"]: json.loads(r["payload"])["text"] for r in
              rows_of(runs.write_report(spark, sf001, store_dir=scratch))}
    messages = {r["report_date"]: r["message"] for r in rows_of(runs.report_message(spark, sf001))}
    assert stored == messages and all(m.count("\n") == 5 for m in messages.values())


def test_upsert_in_batches_equals_one_merge(spark, sf001, scratch):
    payloads = read_table(spark, sf001, "metric_payloads")
    expected = as_multiset(M.metrics_document_upsert(payloads).collect())
    ordered = sorted(payloads.collect(), key=lambda r: r["received_at"])
    store = os.path.join(scratch, "batches")
    for i in range(0, len(ordered), 5):
        notify.upsert_documents(spark, spark.createDataFrame(ordered[i:i + 5], payloads.schema), store)
    notify.upsert_documents(spark, spark.createDataFrame(ordered[:7], payloads.schema), store)
    assert as_multiset(notify.received_metrics(spark, store).collect()) == expected
    quarantined = sinks.read_partitions(spark, os.path.join(store, "quarantine"), sinks.QUARANTINE_SCHEMA)
    assert as_multiset(quarantined.select("payload_id", "received_at", "reason").collect()) == as_multiset(
        M.payload_quarantine(payloads).collect())


def split_into_files(spark, sf, table, folder, parts):
    """Copy a table into ``parts`` files that a stream picks up oldest first."""
    rows = read_table(spark, sf, table).collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * step:(i + 1) * step], read_table(spark, sf, table).schema)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
        for name in os.listdir(os.path.join(folder, f"part{i:03d}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, f"part{i:03d}", name), os.path.join(folder, f"{table}-{i:03d}.parquet"))


def test_stream_restart_counts_every_row_once(spark, sf0001, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    split_into_files(spark, sf0001, "page_events", source, 3)
    usage = read_tables(spark, sf0001, *notify.USAGE_TABLES)
    state = os.path.join(scratch, "state")
    args = (usage["segment_members"], usage["audience_segments"], usage["app_pages"],
            runs.USAGE_START, runs.USAGE_END, state)
    jobs.page_views_stream(spark, incremental.read_stream(spark, source, "page_events", "*.parquet", 1), *args)
    # More files arrive; the restarted stream resumes from its checkpoint.
    split_into_files(spark, sf0001, "page_events", os.path.join(scratch, "late"), 2)
    for name in os.listdir(os.path.join(scratch, "late")):
        if name.endswith(".parquet"):
            os.replace(os.path.join(scratch, "late", name), os.path.join(source, "late-" + name))
    got = jobs.page_views_stream(spark, incremental.read_stream(spark, source, "page_events", "*.parquet", 1), *args)
    batch = runs.page_views_by_segment(spark, sf0001)
    doubled = {(r["segment"], r["page"]): 2 * r["views"] for r in rows_of(batch)}
    assert {(r["segment"], r["page"]): r["views"] for r in rows_of(got)} == doubled


def test_churn_and_signup_streams_equal_batch(spark, sf0001, scratch):
    for table, job, batch in [("signup_churn", jobs.churn_stream, runs.churn_by_period),
                              ("trial_signups", jobs.signups_stream, runs.signups_by_coupon_period)]:
        source = os.path.join(scratch, table)
        os.makedirs(source)
        split_into_files(spark, sf0001, table, source, 4)
        stream = incremental.read_stream(spark, source, table, "*.parquet", 1)
        got = job(spark, stream, runs.RUN_DATE, os.path.join(scratch, table + "-state"))
        assert as_multiset(got.collect()) == as_multiset(batch(spark, sf0001).collect())


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    """Each table lies in several files; one state folder answers for two run dates or ranges."""
    for table in ("page_events", "feature_events", "signup_churn", "trial_signups", "metric_payloads",
                  "segment_members", "audience_segments", "app_pages", "feature_groups"):
        read_table(spark, sf0001, table).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    for job, batch, options in [
            (runs.page_views_by_segment_stream, runs.page_views_by_segment,
             [{}, {"start": dt.date(2025, 11, 1), "end": dt.date(2025, 11, 30)}]),
            (runs.feature_group_clicks_stream, runs.feature_group_clicks,
             [{}, {"start": dt.date(2025, 11, 1), "end": dt.date(2025, 11, 30)}]),
            (runs.churn_by_period_stream, runs.churn_by_period, [{}, {"as_of": dt.date(2025, 12, 31)}]),
            (runs.signups_by_coupon_stream, runs.signups_by_coupon_period, [{}, {"as_of": dt.date(2025, 12, 31)}])]:
        state = os.path.join(scratch, job.__name__)
        for chosen in options:
            got = job(spark, scratch, **chosen, state_dir=state, files_per_batch=1)
            assert as_multiset(got.collect()) == as_multiset(batch(spark, sf0001, **chosen).collect()), job.__name__
    got = runs.metrics_document_upsert_stream(spark, scratch, files_per_batch=2)
    assert as_multiset(got.collect()) == as_multiset(runs.metrics_document_upsert(spark, sf0001).collect())


def test_notify_rerun_replaces_only_covered_dates(spark, sf001, scratch):
    first = rows_of(runs.daily_report_notify(spark, sf001, store_dir=scratch))
    again = rows_of(runs.daily_report_notify(spark, sf001, store_dir=scratch))
    assert sorted(first, key=str) == sorted(again, key=str)
    quarantined = sinks.read_partitions(spark, os.path.join(scratch, "quarantine"), sinks.QUARANTINE_SCHEMA)
    assert quarantined.count() == runs.payload_quarantine(spark, sf001).count()


def test_empty_document_replaces_its_date_and_still_reports(spark, scratch):
    from helpers import frame, ts

    # Made-up payloads: a full document, then a newer one for the same date with no metrics.
    first = frame(spark, "metric_payloads", [
        (1, ts("2024-04-01 01:00:00"), '{"report_date": "03/30/2024", "total": 5, "total_x": null}')])
    newer = frame(spark, "metric_payloads", [(2, ts("2024-04-01 02:00:00"), '{"report_date": "03/30/2024"}')])
    older = frame(spark, "metric_payloads", [
        (3, ts("2024-03-31 23:00:00"), '{"report_date": "03/30/2024", "total": 9}')])
    notify.upsert_documents(spark, first, scratch)
    assert notify.received_metrics(spark, scratch).count() == 2
    notify.upsert_documents(spark, newer, scratch)
    assert notify.received_metrics(spark, scratch).count() == 0
    notify.upsert_documents(spark, older, scratch)
    assert notify.received_metrics(spark, scratch).count() == 0


def test_notify_reports_null_total_and_empty_documents(spark, scratch):
    from helpers import frame, ts

    tables = os.path.join(scratch, "tables")
    for name in notify.USAGE_TABLES:
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name).write.parquet(
            os.path.join(tables, f"{name}.parquet"))
    # Made-up payloads: a null total on one date, a document without metrics on another.
    frame(spark, "metric_payloads", [
        (1, ts("2024-04-01 01:00:00"), '{"report_date": "03/30/2024", "total": null}'),
        (2, ts("2024-04-02 01:00:00"), '{"report_date": "03/31/2024"}')]).write.parquet(
        os.path.join(tables, "metric_payloads.parquet"))
    got = {r["report_date"]: r["message"].split("\n")[1] for r in
           rows_of(notify.daily_report_notify(spark, tables, runs.USAGE_START, runs.USAGE_END,
                                              os.path.join(scratch, "store")))}
    assert got == {dt.date(2024, 3, 30): "•  Lifetime user total: None",
                   dt.date(2024, 3, 31): "•  Lifetime user total: 0"}


def test_streamed_merge_restarts_without_loss(spark, sf001, scratch):
    source = os.path.join(scratch, "payloads")
    os.makedirs(source)
    split_into_files(spark, sf001, "metric_payloads", os.path.join(scratch, "split"), 4)
    files = sorted(f for f in os.listdir(os.path.join(scratch, "split")) if f.endswith(".parquet"))
    for name in files[:2]:
        os.replace(os.path.join(scratch, "split", name), os.path.join(source, name))
    store = os.path.join(scratch, "store")
    stream = incremental.read_stream(spark, source, "metric_payloads", "*.parquet", 1)
    jobs.upsert_stream(spark, stream, store)
    # The remaining files arrive; the restarted stream resumes from its checkpoint.
    for name in files[2:]:
        os.replace(os.path.join(scratch, "split", name), os.path.join(source, name))
    got = jobs.upsert_stream(spark, incremental.read_stream(spark, source, "metric_payloads", "*.parquet", 1),
                             store)
    payloads = read_table(spark, sf001, "metric_payloads")
    assert as_multiset(got.collect()) == as_multiset(M.metrics_document_upsert(payloads).collect())
    quarantined = sinks.read_partitions(spark, os.path.join(store, "quarantine"), sinks.QUARANTINE_SCHEMA)
    assert as_multiset(quarantined.select("payload_id", "received_at", "reason").collect()) == as_multiset(
        M.payload_quarantine(payloads).collect())
