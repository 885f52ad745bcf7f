"""What became of trial subscribers after they signed up, by month of signup and by coupon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit, report_date

OUTCOMES = {"converted": "Conversion", "canceled": "Canceled"}


def trial_cohort_outcomes(signups: DataFrame, churn: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per month of first signup and number of months since, how many subscribers had converted or canceled by then.

    Records dated before the run date count, NULL dates never. An outcome is a
    subscriber's first record of the status on or after their first signup; it
    counts from its calendar month on, up to the month before the run date.

    Signups and status records meet in one grouping by email. It gathers
    distinct days, whose number the calendar bounds, so repeated records change
    nothing.
    """
    run = day_lit(as_of)
    day, none = F.col("day"), F.lit(None).cast("string")
    events = signups.select("email", none.alias("status"), F.col("signup_date").cast("date").alias("day")).unionByName(
        churn.where(F.col("status").isin(*OUTCOMES.values())).select("email", "status", F.col("status_date").alias("day")))
    days = {name: F.collect_set(F.when(F.col("status") == status, day)).alias(name) for name, status in OUTCOMES.items()}
    people = events.where(F.col("email").isNotNull() & (day < run)).groupBy("email").agg(
        F.min(F.when(F.col("status").isNull(), day)).alias("start"), *days.values()).where(F.col("start").isNotNull())

    cohort = F.trunc("start", "MM")
    months = {name: _months(cohort, F.array_min(F.filter(name, lambda d: d >= F.col("start")))) for name in OUTCOMES}
    counts = people.select(cohort.alias("cohort_month"), F.explode(F.array(
        F.struct(F.lit(0).alias("months_since"), F.lit("subscribers").alias("what")),
        *[F.struct(after.alias("months_since"), F.lit(name).alias("what")) for name, after in months.items()])).alias("e"))
    names = ("subscribers", *OUTCOMES)
    counts = counts.where(F.col("e.months_since").isNotNull()).groupBy("cohort_month", F.col("e.months_since").alias("months_since")).agg(
        *[F.count_if(F.col("e.what") == name).alias(name) for name in names])

    # A small triangle: a row per cohort and month up to the one before the run date.
    cohorts = counts.where("subscribers > 0").select("cohort_month")
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), _months(F.col("cohort_month"), report_date(run)))))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])


def coupon_conversion_curve(signups: DataFrame, churn: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per coupon and number of days after signup, the estimated share of trials converted by then.

    A trial is a subscriber's use of a coupon code, from their first signup
    with it to their next conversion. Trials that have not converted are
    followed up to the day before the run date and count as at risk until then
    (the Kaplan-Meier estimate), so young trials do not lower the share. Only
    lengths at which a trial converted have a row.
    """
    run = day_lit(as_of)
    start = F.col("signup_date").cast("date")
    trials = signups.where(F.col("email").isNotNull() & (start < run)).groupBy("coupon_code", "email").agg(F.min(start).alias("start"))
    conversions = churn.where((F.col("status") == OUTCOMES["converted"]) & F.col("email").isNotNull() & (F.col("status_date") < run)).groupBy(
        "email").agg(F.collect_set("status_date").alias("converted"))  # distinct days, bounded by the calendar
    followed = trials.join(conversions, "email", "left").withColumn(
        "converted", F.array_min(F.filter("converted", lambda d: d >= F.col("start"))))
    lengths = followed.groupBy("coupon_code", F.datediff(F.coalesce("converted", report_date(run)), "start").alias("days")).agg(
        F.count("*").alias("trials"), F.count("converted").alias("conversions"))
    by_length = Window.partitionBy("coupon_code")
    at_risk = lengths.withColumn("at_risk", F.sum("trials").over(by_length.orderBy(F.desc("days")))).where("conversions > 0")
    left = F.product(1 - F.col("conversions") / F.col("at_risk")).over(by_length.orderBy("days"))
    return at_risk.select("coupon_code", "days", "at_risk", "conversions", (1 - left).alias("converted_share"))


def _months(first: Column, then: Column) -> Column:
    """Calendar months from the month of one date to that of another."""
    return (F.year(then) - F.year(first)) * 12 + F.month(then) - F.month(first)
