"""Churn counts on a small hand-checked table, and their invariants."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from helpers import d, frame, plan_text, rows_of
from subtally.operators import churn as C

AS_OF = d("2024-03-31")   # week [03-24, 03-31), month [02-29, 03-31)

STATUS_ROWS = [
    ("a", "Conversion", d("2024-03-30")),
    ("a", "Conversion", d("2024-03-24")),
    ("a", "Canceled", d("2024-03-23")),
    ("b", "None", d("2024-02-29")),
    ("c", "New Signup", d("2024-02-28")),
    ("d", "New Signup", d("2024-03-31")),
    ("e", "Canceled", None),
    ("f", None, d("2024-03-24")),
    (None, "Conversion", d("2024-03-30")),
    ("g", "conversion", d("2024-04-02")),
]

EXPECTED = {
    "all": (1, 2, 1, 2, 4),
    "week": (1, 0, 0, 0, 2),
    "month": (1, 1, 1, 0, 3),
}


def expected_row():
    labels = ["conversion", "canceled", "none", "new_signup", "past_due"]
    return {f"churn_{label}_{p}": EXPECTED[p][i] for p in EXPECTED for i, label in enumerate(labels)}


@pytest.fixture()
def records(spark):
    return frame(spark, "signup_churn", STATUS_ROWS)


def test_counts_follow_statuses_and_periods(records):
    got = rows_of(C.churn_by_period(records, AS_OF))
    assert got == [expected_row()]
    assert list(C.churn_by_period(records, AS_OF).columns) == C.churn_columns()


def test_repeated_records_change_nothing(records):
    assert rows_of(C.churn_by_period(records.union(records), AS_OF)) == [expected_row()]


def test_empty_input_gives_zeros(spark):
    empty = frame(spark, "signup_churn", [])
    assert rows_of(C.churn_by_period(empty, AS_OF)) == [{n: 0 for n in C.churn_columns()}]


def test_email_text_is_not_normalised(spark):
    rows = [("a@x", "Conversion", None), ("A@x", "Conversion", None), (" a@x", "Conversion", None)]
    got = rows_of(C.churn_by_period(frame(spark, "signup_churn", rows), AS_OF))[0]
    assert got["churn_conversion_all"] == 3


def test_week_within_month_within_all(spark, sf001):
    from subtally.sources.tables import read_table
    row = rows_of(C.churn_by_period(read_table(spark, sf001, "signup_churn"), dt.date(2026, 3, 31)))[0]
    for label in ["conversion", "canceled", "none", "new_signup"]:
        assert row[f"churn_{label}_week"] <= row[f"churn_{label}_month"] <= row[f"churn_{label}_all"]


def test_filters_and_tags(records):
    known = C.filter_known_identity(records)
    assert known.count() == 9
    tags = rows_of(C.filter_trailing_period(records, AS_OF))
    weeks = sorted((r["email"] or "", r["status_date"]) for r in tags if r["period"] == "week")
    months = [r for r in tags if r["period"] == "month"]
    assert weeks == [("", d("2024-03-30")), ("a", d("2024-03-24")), ("a", d("2024-03-30")),
                     ("f", d("2024-03-24"))]
    assert len(months) == 6


def test_case_status_recency(records):
    got = {(r["email"], r["status"], r["status_date"]): r for r in
           rows_of(C.case_status_recency(records, AS_OF))}
    assert len(got) == 9
    row = got[("a", "Canceled", d("2024-03-23"))]
    assert row["canceled_email"] == "a" and row["recent_email"] is None
    assert got[("g", "conversion", d("2024-04-02"))]["conversion_email"] is None
    assert got[("g", "conversion", d("2024-04-02"))]["recent_email"] == "g"
    assert got[("e", "Canceled", None)]["recent_email"] is None


def test_month_clamps_to_month_end(spark):
    rows = [("x", "Canceled", d("2024-02-29")), ("y", "Canceled", d("2024-02-28"))]
    got = rows_of(C.churn_by_period(frame(spark, "signup_churn", rows), AS_OF))[0]
    assert got["churn_canceled_month"] == 1


def brute_force(records, as_of):
    """Per-run-date counts computed directly from the rows, for comparison."""
    def month_start(day):
        import calendar
        y, m = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
        return dt.date(y, m, min(day.day, calendar.monthrange(y, m)[1]))
    week_lo, month_lo = as_of - dt.timedelta(days=7), month_start(as_of)
    sets = {n: set() for n in C.churn_columns()}
    for email, status, day in records:
        if email is None:
            continue
        for label, text in C.COUNTED_STATUSES:
            if status == text:
                sets[f"churn_{label}_all"].add(email)
                if day is not None and week_lo <= day < as_of:
                    sets[f"churn_{label}_week"].add(email)
                if day is not None and month_lo <= day < as_of:
                    sets[f"churn_{label}_month"].add(email)
        if day is not None and day >= week_lo:
            sets["churn_past_due_all"].add(email)
        if day is not None and week_lo <= day < as_of:
            sets["churn_past_due_week"].add(email)
        if day is not None and month_lo <= day < as_of:
            sets["churn_past_due_month"].add(email)
    return {n: len(s) for n, s in sets.items()}


def test_history_equals_each_run_date(spark):
    # Made-up records around month ends, with gaps of exactly 7 and 8 days.
    days = ["2024-01-29", "2024-01-30", "2024-01-31", "2024-02-07", "2024-02-15", "2024-02-28",
            "2024-02-29", "2024-03-01", "2024-03-08", "2024-03-16", "2024-03-31", "2024-04-30"]
    rows = []
    for i, day in enumerate(days):
        for j, (label, text) in enumerate(C.COUNTED_STATUSES + (("other", "Past Due"),)):
            if (i + j) % 2 == 0:
                rows.append((f"u{(i * 3 + j) % 5}", text, d(day)))
    rows += [("u9", "None", None), ("u1", None, d("2024-03-02")), (None, "Canceled", d("2024-03-05"))]
    records = frame(spark, "signup_churn", rows)
    first, last = d("2024-01-25"), d("2024-05-05")
    history = {r["as_of"]: r for r in rows_of(C.churn_by_period_history(records, first, last))}
    assert len(history) == (last - first).days + 1
    for offset in range((last - first).days + 1):
        day = first + dt.timedelta(days=offset)
        got = {k: v for k, v in history[day].items() if k != "as_of"}
        assert got == brute_force(rows, day), day


def test_approx_within_bounds(spark, sf001):
    from subtally.sources.tables import read_table
    records = read_table(spark, sf001, "signup_churn")
    exact = rows_of(C.churn_by_period(records, dt.date(2026, 3, 31)))[0]
    approx = rows_of(C.churn_by_period_approx(records.union(records), dt.date(2026, 3, 31)))[0]
    for name, value in exact.items():
        assert abs(approx[name] - value) <= max(0.05 * value, 3), name
        if value == 0:
            assert approx[name] == 0


def test_plan_groups_by_email_once_without_expand(spark, sf001):
    from subtally.sources.tables import read_table
    plan = plan_text(C.churn_by_period(read_table(spark, sf001, "signup_churn"), AS_OF))
    assert "Expand" not in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "PushedFilters: [IsNotNull(email)]" in plan
