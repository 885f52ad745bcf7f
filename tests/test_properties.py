"""Random small tables (odd rows included) against plain-Python statements of the rules."""

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import frame, rows_of
from subtally.operators import churn as C
from subtally.operators import report as R
from subtally.operators import signups as S
from test_churn import brute_force

AS_OF = dt.date(2024, 3, 31)
DAYS = st.one_of(st.none(), st.dates(dt.date(2024, 1, 25), dt.date(2024, 4, 5)))
EMAILS = st.sampled_from([None, "a", "A", " a", "b", "c", ""])
STATUSES = st.sampled_from([None, "Conversion", "conversion", "Canceled", "None", " None",
                            "New Signup", "New Signup ", "Past Due"])
CODES = st.sampled_from([None, "", "No Coupon Code", "no coupon code", "SAVE", "SAVE ", "ÉTÉ"])
RUN_DATES = st.dates(dt.date(2024, 2, 1), dt.date(2024, 4, 30))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def month_start(day: dt.date) -> dt.date:
    y, m = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    return dt.date(y, m, min(day.day, calendar.monthrange(y, m)[1]))


@SETTINGS
@given(rows=st.lists(st.tuples(EMAILS, STATUSES, DAYS), max_size=25), run=RUN_DATES)
def test_churn_counts(spark, rows, run):
    got = rows_of(C.churn_by_period(frame(spark, "signup_churn", rows), run))[0]
    assert got == brute_force(rows, run)


@SETTINGS
@given(rows=st.lists(st.tuples(CODES, st.one_of(st.none(), st.datetimes(
    dt.datetime(2024, 1, 20), dt.datetime(2024, 4, 10)))), max_size=25), run=RUN_DATES)
def test_signup_splits(spark, rows, run):
    table = frame(spark, "trial_signups", [(i, None, c, t) for i, (c, t) in enumerate(rows)])
    got = {r["period"]: (r["new_signups_without_coupon"], r["new_signups_with_coupon"],
                         r["total_new_signups"]) for r in rows_of(S.signups_by_coupon_period(table, run))}
    bounds = {"all": (dt.date.min, run), "last_week": (run - dt.timedelta(days=7), run),
              "last_month": (month_start(run), run)}
    for period, (lo, hi) in bounds.items():
        inside = [c for c, t in rows if t is not None and lo <= t.date() < hi]
        without = sum(1 for c in inside if c is None or c == "No Coupon Code")
        expected = (without, len(inside) - without, len(inside)) if inside else (None, None, 0)
        assert got[period] == expected, period


KEYS = st.sampled_from(["total", "SAVE_coupon_active_subscriptions", "SAVE_total_trials",
                        "No Coupon Code_coupon_active_subscriptions", "No Coupon Code_total_trials",
                        "no coupon code_coupon_active_subscriptions", "no coupon code_total_trials",
                        "X_coupon_active_subscriptions_coupon_active_subscriptions",
                        "X_coupon_active_subscriptions_total_trials", "Y_total_trials", "other"])


def summary_by_rules(doc: dict) -> tuple:
    suffix, trials = "_coupon_active_subscriptions", "_total_trials"
    codes = [k[: -len(suffix)] for k in doc if k.endswith(suffix)]
    active = sum(doc[c + suffix] for c in codes if doc[c + suffix] is not None)
    spellings = sorted(c for c in codes if c.lower() == "no coupon code")
    without = doc.get(spellings[0] + trials, 0) if spellings else 0
    with_ = sum(doc[c + trials] for c in codes
                if c.lower() != "no coupon code" and doc.get(c + trials) is not None)
    return doc.get("total", 0), active, without, with_


@SETTINGS
@given(doc=st.dictionaries(KEYS, st.one_of(st.none(), st.integers(0, 50)), max_size=11))
def test_report_rollup(spark, doc):
    day = dt.date(2024, 3, 30)
    metrics = spark.createDataFrame([(day, k, v, None) for k, v in doc.items()] or [(day, "other", 1, None)],
                                    "report_date date, key string, value_long bigint, value_double double")
    if not doc:
        doc = {"other": 1}
    got = rows_of(R.active_user_summary(metrics))[0]
    assert (got["total"], got["total_active_users"], got["trials_without_coupon"],
            got["trials_with_coupon"]) == summary_by_rules(doc)
