"""Churn counts: distinct subscriber emails per status and recency period.

Status records ``(email, status, status_date)`` are counted for a run date D:

* ``churn_<status>_all``: emails with any record of that status, dated or not.
* ``churn_<status>_week`` / ``_month``: emails with a record of that status
  dated in the trailing week or calendar month before D.
* ``churn_past_due_all``: emails with any record dated on or after D - 7 days.
* ``churn_past_due_week`` / ``_month``: emails with any record in the period.

Statuses compare exactly and case-sensitively; the text ``None`` is a status,
not NULL. Records without an email are ignored and an email may count in
several columns.

The exact counts group once by email, computing a flag per column with
``bool_or`` and then counting flags, instead of fifteen ``COUNT(DISTINCT)``
aggregates that would expand every row fifteen times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import (day_lit, in_period, last_run_in_month, month_start,
                                      run_dates, week_start)
from subtally.operators.calendar import running_totals_at

# Column label and exact status text of each counted status.
COUNTED_STATUSES: tuple[tuple[str, str], ...] = (
    ("conversion", "Conversion"),
    ("canceled", "Canceled"),
    ("none", "None"),
    ("new_signup", "New Signup"),
)
RECENT_LABEL = "past_due"
PERIODS = ("all", "week", "month")


def churn_columns(statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> list[str]:
    """The output columns, period by period: every status label, then ``past_due``."""
    labels = [label for label, _ in statuses] + [RECENT_LABEL]
    return [f"churn_{label}_{period}" for period in PERIODS for label in labels]


def filter_known_identity(churn: DataFrame) -> DataFrame:
    """Status records that carry an email; blank emails are kept as they are."""
    return churn.where(F.col("email").isNotNull())


def churn_conditions(as_of: dt.date | str, statuses: Sequence[tuple[str, str]]) -> dict[str, Column]:
    run = day_lit(as_of)
    d, status = F.col("status_date"), F.col("status")
    week = in_period(d, week_start(run), run)
    month = in_period(d, month_start(run), run)
    conds: dict[str, Column] = {}
    for label, text in statuses:
        match = status == F.lit(text)
        conds[f"churn_{label}_all"] = match
        conds[f"churn_{label}_week"] = match & week
        conds[f"churn_{label}_month"] = match & month
    conds[f"churn_{RECENT_LABEL}_all"] = d >= week_start(run)
    conds[f"churn_{RECENT_LABEL}_week"] = week
    conds[f"churn_{RECENT_LABEL}_month"] = month
    return conds


def filter_trailing_period(churn: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each record once per trailing period it falls in, tagged ``week`` or ``month``."""
    run = day_lit(as_of)
    d = F.col("status_date")
    tags = F.array(F.when(in_period(d, week_start(run), run), F.lit("week")),
                   F.when(in_period(d, month_start(run), run), F.lit("month")))
    in_reach = churn.where((d >= F.least(week_start(run), month_start(run))) & (d < run))
    return in_reach.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("period"),
                        "email", "status", "status_date")


def case_status_recency(churn: DataFrame, as_of: dt.date | str,
                        statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> DataFrame:
    """Per record with an email: the email under each counted status and under recent activity."""
    run = day_lit(as_of)
    email = F.col("email")
    per_status = [F.when(F.col("status") == F.lit(text), email).alias(f"{label}_email")
                  for label, text in statuses]
    recent = F.when(F.col("status_date") >= week_start(run), email).alias("recent_email")
    return filter_known_identity(churn).select("email", "status", "status_date", *per_status, recent)


def churn_by_period(churn: DataFrame, as_of: dt.date | str,
                    statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> DataFrame:
    """The one-row table of exact churn counts at run date ``as_of``."""
    conds = churn_conditions(as_of, statuses)
    names = churn_columns(statuses)
    flags = (filter_known_identity(churn)
             .groupBy("email")
             .agg(*[F.bool_or(conds[n]).alias(n) for n in names]))
    return flags.agg(*[F.count_if(F.col(n)).alias(n) for n in names])


def churn_by_period_approx(churn: DataFrame, as_of: dt.date | str, lg_config_k: int = 14,
                           statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> DataFrame:
    """Churn counts from mergeable HyperLogLog sketches, one per column.

    One scan with a partial sketch per task and no shuffle by email, for
    histories too large to group by email. ``lg_config_k`` = 14 gives a
    relative standard error near 0.8%. Emails that match no condition add
    nothing, so an exact 0 stays 0, and a repeated record does not change a
    sketch.
    """
    conds = churn_conditions(as_of, statuses)
    email = F.col("email")
    names = churn_columns(statuses)
    sketches = filter_known_identity(churn).agg(*[
        F.hll_sketch_agg(F.when(conds[n], email), lg_config_k).alias(n) for n in names])
    return sketches.select(*[F.hll_sketch_estimate(n).alias(n) for n in names])


def _status_label(statuses: Sequence[tuple[str, str]]) -> Column:
    label = F.lit(None).cast("string")
    for name, text in reversed(statuses):
        label = F.when(F.col("status") == F.lit(text), F.lit(name)).otherwise(label)
    return label


def churn_deltas(churn: DataFrame, statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> DataFrame:
    """Interval deltas ``(name, at, delta)`` whose running sum over run dates gives the churn counts.

    Per email and measure (a counted status, or ``past_due`` for any dated
    record) the distinct days are gathered once. A day d counts for run dates
    ``d+1 .. d+7`` in the week column and ``d+1 .. last_run_in_month(d)`` in
    the month column; overlapping ranges of one email merge, so the email is
    counted once per run date. Status ``_all`` columns hold from the start and
    ``past_due_all`` until the email's last day plus 7. Gathering days per
    email is bounded by the calendar, however many records an email has. The
    deltas of all emails are summed, so the result has one row per name and day.
    """
    d = F.col("status_date")
    entries = F.array(
        F.when(_status_label(statuses).isNotNull(),
               F.struct(_status_label(statuses).alias("measure"), d.alias("day"))),
        F.when(d.isNotNull(), F.struct(F.lit(RECENT_LABEL).alias("measure"), d.alias("day"))))
    per_measure = (filter_known_identity(churn)
                   .select("email", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
                   .groupBy("email", F.col("e.measure").alias("measure"))
                   .agg(F.array_sort(F.collect_set("e.day")).alias("days")))

    measure, days = F.col("measure"), F.col("days")
    n = F.size(days)
    week_name = F.concat(F.lit("churn_"), measure, F.lit("_week"))
    month_name = F.concat(F.lit("churn_"), measure, F.lit("_month"))
    all_name = F.concat(F.lit("churn_"), measure, F.lit("_all"))
    far_past = F.to_date(F.lit("0001-01-01"))

    def delta(name: Column, at: Column, amount: int) -> Column:
        return F.struct(name.alias("name"), at.alias("at"), F.lit(amount).alias("delta"))

    def per_day(x: Column, i: Column) -> Column:
        prev, nxt = F.get(days, i - 1), F.get(days, i + 1)   # NULL outside the array
        has_prev, has_next = i > 0, i < n - 1
        return F.array(
            F.when(~has_prev | (F.datediff(x, prev) > 7), delta(week_name, F.date_add(x, 1), 1)),
            F.when(~has_next | (F.datediff(nxt, x) > 7), delta(week_name, F.date_add(x, 8), -1)),
            F.when(~has_prev | (x > last_run_in_month(prev)), delta(month_name, F.date_add(x, 1), 1)),
            F.when(~has_next | (nxt > last_run_in_month(x)),
                   delta(month_name, F.date_add(last_run_in_month(x), 1), -1)))

    is_recent = measure == F.lit(RECENT_LABEL)
    whole_history = F.array(
        delta(all_name, far_past, 1),
        F.when(is_recent, delta(all_name, F.date_add(F.element_at(days, -1), 8), -1)))
    events = F.filter(F.concat(whole_history, F.flatten(F.transform(days, per_day))),
                      lambda e: e.isNotNull())
    return per_measure.select(F.inline(events)).groupBy("name", "at").agg(F.sum("delta").alias("delta"))


def churn_at_dates(deltas: DataFrame, dates: Column,
                   statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> DataFrame:
    """Churn counts per run date of the constant array ``dates``, from the output of ``churn_deltas``."""
    return running_totals_at(deltas, dates, churn_columns(statuses))


def churn_by_period_history(churn: DataFrame, first: dt.date | str, last: dt.date | str,
                            statuses: Sequence[tuple[str, str]] = COUNTED_STATUSES) -> DataFrame:
    """``churn_by_period`` for every run date from ``first`` to ``last``, one row per ``as_of``."""
    return churn_at_dates(churn_deltas(churn, statuses), run_dates(first, last), statuses)
