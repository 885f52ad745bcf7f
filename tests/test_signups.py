"""Signup splits per period on a small hand-checked table."""

import datetime as dt

import pytest

from helpers import d, frame, rows_of, ts
from subtally.operators import signups as S

SIGNUP_ROWS = [
    (1, "a", None, ts("2024-03-30 23:59:59")),
    (2, "b", "No Coupon Code", ts("2024-03-24 00:00:00")),
    (3, "c", "no coupon code", ts("2024-03-23 23:59:59")),
    (4, "d", "", ts("2024-02-29 00:00:00")),
    (5, "e", "SAVE", ts("2024-02-28 12:00:00")),
    (6, "f", "SAVE", ts("2024-03-31 00:00:00")),
    (7, "g", "SAVE", None),
]


@pytest.fixture()
def signups(spark):
    return frame(spark, "trial_signups", SIGNUP_ROWS)


def by_period(df):
    return {r["period"]: (r["new_signups_without_coupon"], r["new_signups_with_coupon"],
                          r["total_new_signups"]) for r in rows_of(df)}


def test_periods_at_month_end(signups):
    assert by_period(S.signups_by_coupon_period(signups, d("2024-03-31"))) == {
        "all": (2, 3, 5), "last_week": (2, 0, 2), "last_month": (2, 2, 4)}


def test_empty_periods_give_null_splits(signups):
    assert by_period(S.signups_by_coupon_period(signups, d("2024-06-30"))) == {
        "all": (2, 4, 6), "last_week": (None, None, 0), "last_month": (None, None, 0)}


def test_repeated_rows_count_each_time(signups):
    got = by_period(S.signups_by_coupon_period(signups.union(signups), d("2024-03-31")))
    assert got["all"] == (4, 6, 10)


def test_through_yesterday_keeps_last_microsecond(spark):
    rows = [(1, None, None, ts("2024-03-30 23:59:59.999999")), (2, None, None, ts("2024-03-31 00:00:00")),
            (3, None, None, None)]
    kept = rows_of(S.filter_through_yesterday(frame(spark, "trial_signups", rows), d("2024-03-31")))
    assert [r["signup_id"] for r in kept] == [1]


def test_classify_coupon(signups):
    flags = {r["signup_id"]: r["with_coupon"] for r in rows_of(S.classify_coupon(signups))}
    assert flags == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True}


def test_daily_sums_to_cumulative(signups):
    daily = rows_of(S.signups_by_coupon_daily(signups))
    upto = sum(r["total"] for r in daily if r["signup_day"] <= d("2024-03-30"))
    assert upto == 5
    assert all(r["without_coupon"] + r["with_coupon"] == r["total"] for r in daily)


def test_history_equals_each_run_date(signups):
    first, last = d("2024-02-20"), d("2024-04-05")
    history = {}
    for r in rows_of(S.signups_by_coupon_history(signups, first, last)):
        history.setdefault(r["as_of"], {})[r["period"]] = (
            r["new_signups_without_coupon"], r["new_signups_with_coupon"], r["total_new_signups"])
    for offset in range((last - first).days + 1):
        day = first + dt.timedelta(days=offset)
        assert history[day] == by_period(S.signups_by_coupon_period(signups, day)), day


def test_period_keys(signups):
    keys = {r["key"]: r["value_long"] for r in
            rows_of(S.flatten_period_keys(S.signups_by_coupon_period(signups, d("2024-06-30"))))}
    assert len(keys) == 9
    assert keys["last_week_new_signups_with_coupon"] is None
    assert keys["all_total_new_signups"] == 6
