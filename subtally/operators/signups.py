"""Trial signups with and without a coupon, per trailing period and per day.

A signup is without a coupon when its code is NULL or exactly
``No Coupon Code``; ``''`` and other spellings count as with a coupon. The
periods use the calendar date of ``signup_date``:

* ``all``: every day up to and including the day before the run date D.
* ``last_week``: ``D - 7 days <= d < D``.
* ``last_month``: ``add_months(D, -1) <= d < D``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import (day_lit, in_period, last_run_in_month, month_start,
                                      report_date, run_dates, week_start)
from subtally.functions.keys import without_coupon
from subtally.operators.calendar import running_totals_at

SIGNUP_PERIODS = ("all", "last_week", "last_month")
SIGNUP_MEASURES = ("new_signups_without_coupon", "new_signups_with_coupon", "total_new_signups")


def signup_day() -> Column:
    return F.col("signup_date").cast("date")


def classify_coupon(signups: DataFrame) -> DataFrame:
    """Every signup with ``with_coupon``, repeats kept."""
    return signups.select("signup_id", "coupon_code",
                          (~without_coupon(F.col("coupon_code"))).alias("with_coupon"))


def filter_through_yesterday(signups: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Signups dated on or before the day before the run date; NULL dates dropped."""
    return signups.where(signup_day() <= report_date(day_lit(as_of)))


def period_conditions(as_of: dt.date | str) -> dict[str, Column]:
    run = day_lit(as_of)
    d = signup_day()
    return {"all": d <= report_date(run),
            "last_week": in_period(d, week_start(run), run),
            "last_month": in_period(d, month_start(run), run)}


def period_row(period: str, without: Column, with_: Column, total: Column) -> Column:
    """A period row; both splits are NULL when the period has no signups."""
    empty = total == 0
    return F.struct(F.lit(period).alias("period"),
                    F.when(~empty, without).alias(SIGNUP_MEASURES[0]),
                    F.when(~empty, with_).alias(SIGNUP_MEASURES[1]),
                    total.alias(SIGNUP_MEASURES[2]))


def signups_by_coupon_period(signups: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Three rows, ``all``, ``last_week`` and ``last_month``, from one scan of the signups."""
    conds = period_conditions(as_of)
    without = without_coupon(F.col("coupon_code"))
    sums = []
    for p in SIGNUP_PERIODS:
        c = F.coalesce(conds[p], F.lit(False))
        sums += [F.count_if(c & without).alias(f"{p}_w"), F.count_if(c & ~without).alias(f"{p}_c"),
                 F.count_if(c).alias(f"{p}_t")]
    totals = signups.agg(*sums)
    rows = F.array(*[period_row(p, F.col(f"{p}_w"), F.col(f"{p}_c"), F.col(f"{p}_t"))
                     for p in SIGNUP_PERIODS])
    return totals.select(F.inline(rows))


def signups_by_coupon_daily(signups: DataFrame) -> DataFrame:
    """Signups per calendar day of ``signup_date``, split by coupon; days without signups absent."""
    without = without_coupon(F.col("coupon_code"))
    return (signups.where(F.col("signup_date").isNotNull())
            .groupBy(signup_day().alias("signup_day"))
            .agg(F.count_if(without).alias("without_coupon"),
                 F.count_if(~without).alias("with_coupon"),
                 F.count(F.lit(1)).alias("total")))


def flatten_period_keys(periods: DataFrame, ids: tuple[str, ...] = ()) -> DataFrame:
    """Nine ``{period}_{measure}`` metric keys from the three period rows, NULLs kept.

    ``ids`` columns (a run date, say) are carried along.
    """
    long = periods.unpivot([*ids, "period"], list(SIGNUP_MEASURES), "measure", "value_long")
    return long.select(*ids, F.concat_ws("_", "period", "measure").alias("key"),
                       F.col("value_long").cast("long"))


_SPLITS = ("w", "c", "t")


def signup_deltas(daily: DataFrame) -> DataFrame:
    """Interval deltas ``(name, at, delta)`` whose running sums give the period splits per run date.

    ``daily`` is the output of ``signups_by_coupon_daily``; a day may have
    several rows. A day d counts for run dates from d + 1 on (``all``),
    ``d+1 .. d+7`` (``last_week``) and ``d+1 .. last_run_in_month(d)``
    (``last_month``).
    """
    d = F.col("signup_day")
    start = F.date_add(d, 1)
    ends = {"all": None, "last_week": F.date_add(d, 8),
            "last_month": F.date_add(last_run_in_month(d), 1)}
    parts = dict(zip(_SPLITS, (F.col("without_coupon"), F.col("with_coupon"), F.col("total"))))
    events = []
    for p in SIGNUP_PERIODS:
        for tag, amount in parts.items():
            name = F.lit(f"{p}_{tag}")
            events.append(F.struct(name.alias("name"), start.alias("at"), amount.alias("delta")))
            if ends[p] is not None:
                events.append(F.struct(name.alias("name"), ends[p].alias("at"),
                                       (-amount).alias("delta")))
    return daily.select(F.inline(F.array(*events)))


def signups_at_dates(deltas: DataFrame, dates: Column) -> DataFrame:
    """Per run date of the constant array ``dates`` the three period rows, from the output of ``signup_deltas``."""
    names = [f"{p}_{tag}" for p in SIGNUP_PERIODS for tag in _SPLITS]
    totals = running_totals_at(deltas, dates, names)
    rows = F.array(*[period_row(p, F.col(f"{p}_w"), F.col(f"{p}_c"), F.col(f"{p}_t"))
                     for p in SIGNUP_PERIODS])
    return totals.select("as_of", F.inline(rows))


def signups_by_coupon_history(signups: DataFrame, first: dt.date | str,
                              last: dt.date | str) -> DataFrame:
    """``signups_by_coupon_period`` for every run date from ``first`` to ``last``.

    Returns ``as_of`` and the three period rows' columns.
    """
    return signups_at_dates(signup_deltas(signups_by_coupon_daily(signups)), run_dates(first, last))
