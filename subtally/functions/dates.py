"""Run-date arithmetic and date formats.

The run date ``as_of`` (called D) is always an explicit parameter; no job reads
the clock. Periods are half-open and end before D:

* week:  ``D - 7 days <= d < D``
* month: ``add_months(D, -1) <= d < D`` - a calendar month, the day clamped to
  the month end, so 2024-03-31 starts at 2024-02-29.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def to_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_lit(value: dt.date | str) -> Column:
    return F.lit(to_date(value))


def report_date(as_of: Column) -> Column:
    """The report date of a run: the day before the run date."""
    return F.date_sub(as_of, 1)


def week_start(as_of: Column) -> Column:
    return F.date_sub(as_of, 7)


def month_start(as_of: Column) -> Column:
    return F.add_months(as_of, -1)


def in_period(d: Column, start: Column, as_of: Column) -> Column:
    """``start <= d < as_of``; NULL when ``d`` is NULL."""
    return (d >= start) & (d < as_of)


def last_run_in_month(d: Column) -> Column:
    """The last run date D whose trailing calendar month still contains day ``d``.

    ``add_months(D, -1)`` never decreases as D grows, so the run dates whose
    month period contains ``d`` form the range ``d + 1 .. last_run_in_month(d)``.
    A month-end day stays inside until the end of the next month.
    """
    return F.when(d == F.last_day(d), F.last_day(F.add_months(d, 1))).otherwise(F.add_months(d, 1))


def report_label(d: Column) -> Column:
    """MM/DD/YYYY with day of month, as the report prints dates."""
    return F.date_format(d, "MM/dd/yyyy")


def parse_report_label(text: Column) -> Column:
    """Inverse of ``report_label``: NULL unless the text is exactly MM/DD/YYYY naming a real date (year 1 or later)."""
    shaped = text.rlike(r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}$")
    return F.when(shaped, F.try_to_date(text, "MM/dd/yyyy"))


def parse_config_date(text: Column) -> Column:
    """A configured ``YYYY-M-D`` date, with or without zero padding; NULL when it is not a date."""
    return F.try_to_date(text, "yyyy-M-d")


def epoch_ms(day: Column) -> Column:
    """Milliseconds from 1970-01-01T00:00:00Z to 00:00 UTC of ``day``."""
    return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY)


def run_dates(first: dt.date | str, last: dt.date | str) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive (empty when first > last)."""
    lo, hi = day_lit(first), day_lit(last)
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def day_array(days: list[int]) -> Column:
    """A constant array of the dates that lie so many days after 1970-01-01."""
    return F.array(*[F.date_from_unix_date(F.lit(day)) for day in sorted(days)]).cast("array<date>")
