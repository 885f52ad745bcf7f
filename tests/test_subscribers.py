"""Subscriber totals, movements, profiles, coupon curves, usage by load date and the input audit. All rows are made up."""

import pytest

from helpers import as_multiset, d, frame, rows_of, ts
from subtally import runs
from subtally.functions.dates import run_dates
from subtally.operators import audit, cohorts, subscribers, usage
from subtally.oracles import render
from test_oracle import connect

RECORDS = [("x", "Conversion", d("2026-01-05")), ("x", "Canceled", d("2026-01-05")), ("x", "Past Due", d("2026-03-01")),
           ("y", "Canceled", d("2026-01-31")), ("y", "Conversion", d("2026-02-10")), ("y", "Canceled", d("2026-03-31")),
           ("z", "New Signup", d("2026-01-01")), ("z", "Conversion", None), (None, "Conversion", d("2026-01-01"))]


def test_totals_follow_the_latest_standing(spark):
    signups = frame(spark, "trial_signups", [(1, "w", None, ts("2026-01-06 23:59:59")), (2, None, None, ts("2026-01-01 00:00:00")), (3, "v", None, None)])
    churn = frame(spark, "signup_churn", RECORDS * 2)
    got = {row["snapshot_date"]: tuple(row[name] for name in subscribers.LIFETIME_TOTALS)
           for row in rows_of(subscribers.lifetime_totals(signups, churn, run_dates("2025-12-31", "2026-03-31")))}
    assert len(got) == 91
    assert got[d("2025-12-31")] == (0, 0, 0, 0, 0, 0, 0)
    assert got[d("2026-01-05")] == (2, 0, 0, 0, 1, 1, 0)
    assert got[d("2026-01-31")] == (4, 1, 0, 0, 2, 1, 1)
    assert got[d("2026-03-01")] == (4, 1, 1, 1, 0, 0, 0)
    assert got[d("2026-03-31")] == (4, 1, 0, 1, 1, 1, 0)


def test_movements_tell_gained_from_won_back(spark):
    churn = frame(spark, "signup_churn", RECORDS * 2)
    got = subscribers.subscriber_movements(churn, "2026-01-15", "2026-04-02").collect()
    assert as_multiset(got) == as_multiset([
        (d("2026-01-01"), 0, 0, 0, 0, 0, None), (d("2026-02-01"), 0, 1, 0, 0, 1, None),
        (d("2026-03-01"), 1, 0, 1, 1, 1, 1.0), (d("2026-04-01"), 1, 0, 0, 0, 1, 0.0)])


@pytest.mark.parametrize("job, statement", [("subscriber_movements", "monthly_movements"), ("stats_daily_rebuild", "lifetime_totals")])
def test_a_year_equals_a_count_from_all_rows(spark, sf0001, job, statement):
    got = getattr(runs, job)(spark, sf0001, d("2025-03-15"), d("2026-05-15")).collect()
    expected = connect(sf0001).execute(render(statement, {"first": "2025-03-15", "last": "2026-05-15"})).fetchall()
    assert len(got) > 12 and as_multiset(got) == as_multiset(expected)


def test_spellings_of_a_mailbox_share_a_profile(spark):
    signups = frame(spark, "trial_signups", [(5, " Ann@x ", "B", ts("2026-01-02 10:00:00")), (4, "ann@x", None, ts("2026-01-02 10:00:00")),
                                             (6, "  ", "B", ts("2026-01-02 10:00:00")), (7, "ann@x", "C", ts("2026-03-31 00:00:00"))])
    churn = frame(spark, "signup_churn", [("ANN@x", " CONVERSION", d("2026-02-01")), ("ann@x", "Canceled ", d("2026-02-03")),
                                          ("ann@x", "None", d("2026-02-03")), ("ann@x", None, d("2026-02-04")), ("Émile", "None", None)])
    activity = frame(spark, "coupon_activity_history", [("B", "ann@x", d("2026-01-01")), ("b", "ann@x", d("2026-01-01")), (None, "É", d("2026-01-01"))])
    assert as_multiset(subscribers.subscriber_profiles(signups, churn, activity, "2026-03-31").collect()) == as_multiset([
        ("ann@x", 3, 2, d("2026-01-02"), None, 2, "canceled", d("2026-02-03"), d("2026-02-01")), ("É", 1, 0, None, None, 0, None, None, None)])


def test_young_trials_do_not_lower_the_converted_share(spark):
    signups = frame(spark, "trial_signups", [(k, email, "A", ts(f"{day} 12:00:00")) for k, (email, day) in enumerate(
        [("p", "2026-01-01"), ("q", "2026-01-01"), ("r", "2026-01-01"), ("r", "2026-01-04"), ("s", "2026-01-09")])])
    churn = frame(spark, "signup_churn", [("p", "Conversion", d("2026-01-01")), ("q", "Conversion", d("2026-01-05")), ("r", "Conversion", d("2025-12-31"))])
    got = cohorts.coupon_conversion_curve(signups, churn, "2026-01-11")
    assert as_multiset(got.collect()) == as_multiset([("A", 0, 4, 1, 0.25), ("A", 4, 2, 1, 0.625)])


def test_late_events_count_only_in_later_reports(spark):
    def event(item, day, n, loaded):
        return 1, item, d(day), n, None, None, None, ts(loaded)

    views = frame(spark, "page_events", [event("p", "2026-01-01", 1, "2026-01-02 23:00:00"), event("p", "2026-01-01", 2, "2026-01-03 00:00:00"),
                                         event("p", "2026-01-02", 4, "2026-02-01 00:00:00"), event("p", "2025-12-31", 8, "2026-01-01 00:00:00")])
    tables = [views, frame(spark, "feature_events", []), frame(spark, "segment_members", [("s", 1), ("s", 1)]),
              frame(spark, "audience_segments", [("S", "s")]), frame(spark, "app_pages", [("P", "p")]), frame(spark, "feature_groups", [("G", ["f"])])]
    got = usage.usage_restatements(*tables, "2026-01-01", run_dates("2025-12-31", "2026-01-02"))
    assert as_multiset(got.collect()) == as_multiset([
        (d("2025-12-31"), "S", "views", "P", 0, 0, 0), (d("2026-01-01"), "S", "views", "P", 1, 3, 2), (d("2026-01-02"), "S", "views", "P", 3, 7, 4),
        *[(d(day), "S", "clicks", "G", 0, 0, 0) for day in ("2025-12-31", "2026-01-01", "2026-01-02")]])


def test_a_range_without_a_whole_week_has_no_cohorts(spark, sf0001):
    assert runs.usage_retention_by_segment(spark, sf0001, d("2026-01-01"), d("2026-01-06")).collect() == []


def test_empty_inputs_are_audited_with_zeros(spark):
    tables = [frame(spark, name, []) for name in ("stats_daily", "signup_churn", "coupon_activity", "coupon_rates", "trial_signups")]
    got = audit.extract_input_audit(*tables, "2026-03-31").collect()
    assert len(got) == 17 and {(row["affected"], row["total_rows"]) for row in got} == {(0, 0)}
