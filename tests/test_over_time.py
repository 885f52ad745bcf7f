"""Figures as they stood on past dates, their audit, and stores that survive a stop. All rows are made up."""

import datetime as dt
import json
import os

import duckdb
import pytest

from helpers import as_multiset, d, dec, frame, rows_of, ts
from subtally import runs
from subtally.functions.dates import day_array, run_dates
from subtally.operators import cohorts, coupons
from subtally.operators import metrics as M
from subtally.oracles import render
from subtally.plans import extract, notify
from subtally.sources.tables import HISTORY_TABLES, read_table, read_tables
from subtally.streaming import incremental
from subtally.streaming.jobs import DailyMetricsState


def test_conversion_history_uses_first_days_and_latest_rates(spark):
    activity = frame(spark, "coupon_activity_history", [
        ("A", "x", d("2026-01-02")), ("A", "x", d("2026-01-01")), ("A", "y", d("2026-01-03")), ("A", None, d("2026-01-01")),
        ("A", "z", None), (None, "x", d("2026-01-01")), ("B", "x", d("2026-01-01"))])
    rates = frame(spark, "coupon_rates_history", [
        (d("2026-01-01"), "A", 5, 1, dec("20.00")), (d("2026-01-01"), "A", 5, 1, dec("20.00")),
        (d("2026-01-03"), "A", None, 2, None), (None, "A", 9, 9, dec("100.00")), (d("2026-01-01"), None, 1, 1, dec("100.00"))])
    days = [(d(day) - dt.date(1970, 1, 1)).days for day in ("2026-01-01", "2026-01-02", "2026-01-04", "2029-01-01")]
    got = coupons.coupon_conversion_at_dates(coupons.first_activity_days(activity), rates, day_array(days))
    assert as_multiset(got.collect()) == as_multiset([
        (d("2026-01-02"), "A", 1, 5, 1, 20.0), (d("2026-01-02"), "A", 1, 5, 1, 20.0),
        (d("2026-01-04"), "A", 2, None, 2, None), (d("2029-01-01"), "A", 2, None, 2, None)])


def test_rates_round_half_up(spark):
    signups = frame(spark, "trial_signups", [(k, f"e{k}", None if k % 2 else "A", None) for k in range(64)] * 2)
    churn = frame(spark, "signup_churn", [("e0", "Conversion", None), ("e0", "Conversion", d("2026-01-01")), ("e1", "conversion", None)])
    assert as_multiset(coupons.coupon_rates_rebuild(signups, churn).collect()) == as_multiset([("A", 32, 1, 3.13), (None, 32, 0, 0.0)])


def test_cohorts_follow_a_subscriber_from_the_first_signup(spark):
    signups = frame(spark, "trial_signups", [(1, "x", None, ts("2026-02-10 10:00:00")), (2, "x", None, ts("2026-01-31 23:59:59")),
                                             (3, "y", None, ts("2026-01-05 00:00:00")), (4, "z", None, ts("2026-04-01 00:00:00"))])
    churn = frame(spark, "signup_churn", [("x", "Conversion", d("2026-01-30")), ("x", "Conversion", d("2026-02-28")),
                                          ("x", "Conversion", d("2026-03-01")), ("y", "Canceled", d("2026-01-05")), ("y", "Conversion", None)])
    got = cohorts.trial_cohort_outcomes(signups, churn, "2026-04-01")
    assert as_multiset(got.collect()) == as_multiset([(d("2026-01-01"), 0, 2, 0, 1), (d("2026-01-01"), 1, 2, 1, 1), (d("2026-01-01"), 2, 2, 1, 1)])


def test_reconcile_equals_a_recomputation_date_by_date(spark, sf0001):
    con = duckdb.connect()
    for name in os.listdir(sf0001):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{sf0001}/{name}')")
    received = {(r["report_date"], r["key"]): (r["value_long"], r["value_double"])
                for r in rows_of(M.metrics_document_upsert(read_table(spark, sf0001, "metric_payloads")))}
    recomputed = {}
    for day in {day for day, _ in received}:
        run = day + dt.timedelta(days=1)
        for row in con.execute(render("metrics_history_as_of", {"first": run, "last": run, "as_of": run})).fetchall():
            recomputed[row[:2]] = row[2:]
    expected = []
    for key in received.keys() | recomputed.keys():
        a, b = received.get(key), recomputed.get(key)
        if a != b:
            kind = "not_received" if a is None else "not_recomputed" if b is None else "changed"
            expected.append((*key, kind, *(a or (None, None)), *(b or (None, None))))
    assert expected and as_multiset(runs.metrics_reconcile(spark, sf0001).collect()) == as_multiset(expected)


def test_a_document_of_the_recomputed_figures_shows_no_difference(spark, sf0001):
    tables = read_tables(spark, sf0001, *HISTORY_TABLES)
    days = [(d(day) - dt.date(1970, 1, 1)).days for day in ("2025-06-01", "2026-03-15")]
    documents = M.metrics_to_documents(extract.PastFigures(tables).metrics_at(day_array(days))).collect()
    payloads = frame(spark, "metric_payloads", [(k, ts("2026-04-01 00:00:00"), row["json"]) for k, row in enumerate(documents)])
    assert len(documents) == 2 and extract.metrics_reconcile(payloads, tables).collect() == []


def test_backfill_of_past_figures_resumes(spark, sf0001, scratch):
    part = runs.metrics_backfill_as_of(spark, sf0001, d("2026-03-30"), d("2026-03-31"), os.path.join(scratch, "a")).collect()
    whole = runs.metrics_backfill_as_of(spark, sf0001, d("2026-03-28"), d("2026-03-31"), os.path.join(scratch, "a"))
    once = runs.metrics_backfill_as_of(spark, sf0001, d("2026-03-28"), d("2026-03-31"), os.path.join(scratch, "b"))
    assert part and as_multiset(whole.collect()) == as_multiset(once.collect())


def payload(day, total, received):
    return json.dumps({"report_date": day, "total": total}), ts(received)


def test_quarantine_keeps_every_payload_once_across_a_stop(spark, scratch, monkeypatch):
    batches = [[(1, ts("2026-03-01 10:00:00"), "{"), (2, ts("2026-03-02 10:00:00"), "[]")],
               [(3, ts("2026-03-01 11:00:00"), ""), (4, ts("2026-03-03 10:00:00"), "null"), (5, ts("2026-03-02 12:00:00"), "{")]]
    first, second = (frame(spark, "metric_payloads", rows) for rows in batches)
    notify.upsert_documents(spark, first, scratch)
    notify.quarantine_payloads(spark, M.parse_documents(second).where("payload_id = 3"), scratch)  # stopped half-way
    for _ in range(2):
        notify.upsert_documents(spark, second, scratch)
    stored = notify.quarantined(spark, scratch)
    assert sorted(row["payload_id"] for row in stored.collect()) == [1, 2, 3, 4, 5]


def test_no_report_stays_behind_its_document_after_a_stop(spark, scratch, monkeypatch):
    tables = os.path.join(scratch, "tables")
    bodies = [payload("03/01/2026", 1, "2026-03-02 00:00:00"), payload("03/02/2026", 2, "2026-03-03 00:00:00")]
    frame(spark, "metric_payloads", [(k, at, body) for k, (body, at) in enumerate(bodies)]).coalesce(1).write.parquet(f"{tables}/metric_payloads.parquet")
    store = os.path.join(scratch, "store")
    runs.report_message_stream(spark, tables, store)
    newer = payload("03/01/2026", 10, "2026-03-05 00:00:00")
    frame(spark, "metric_payloads", [(7, newer[1], newer[0])]).write.mode("append").parquet(f"{tables}/metric_payloads.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(notify, "store_reports", lambda *_: 1 / 0)  # stopped between the two stores
        with pytest.raises(Exception):
            runs.report_message_stream(spark, tables, store)
    got = {row["report_date"]: row["message"].splitlines()[1] for row in runs.report_message_stream(spark, tables, store).collect()}
    assert got == {d("2026-03-01"): "•  Lifetime user total: 10", d("2026-03-02"): "•  Lifetime user total: 2"}


def test_metrics_stream_survives_stops_and_answers_later_dates(spark, sf0001, scratch, monkeypatch):
    tables, state_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    names = {"records": "signup_churn", "activity": "coupon_activity", "signups": "trial_signups"}
    state = DailyMetricsState(spark, state_dir)
    stats, rates = (read_table(spark, sf0001, name) for name in ("stats_daily", "coupon_rates"))

    def take(part):
        for name in names.values():
            rows = read_table(spark, sf0001, name)
            own = rows.where(f"pmod(hash({', '.join(rows.columns)}), 3) = {part}").coalesce(1)
            own.write.mode("append").parquet(f"{tables}/{name}.parquet")
        state.store(**{key: incremental.stream_table(spark, tables, name, 1) for key, name in names.items()})

    take(0)
    take(1)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_note_compaction", lambda *_: 1 / 0)  # stopped before the compaction counts
        with pytest.raises(ZeroDivisionError):
            state.compact()
    take(2)
    dates = run_dates("2026-03-30", "2026-03-31")
    expected = as_multiset(extract.CurrentFigures(read_tables(spark, sf0001, *extract.SUBSCRIPTION_TABLES)).metrics_at(dates).collect())
    assert as_multiset(state.metrics_at(stats, rates, dates).collect()) == expected
    for _ in range(2):
        state.compact()
        assert as_multiset(state.metrics_at(stats, rates, dates).collect()) == expected
