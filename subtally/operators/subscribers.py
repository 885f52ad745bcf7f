"""Subscribers over time: lifetime totals, monthly movements and one profile per mailbox.

A subscriber's standing is the status of their latest record among
``STANDINGS``; of several on one day the later one in that order counts. All
jobs first reduce the records to one row per subscriber and period, so that
neither repeated records nor a subscriber with very many of them matter.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit
from subtally.operators.calendar import running_totals_at

STANDINGS = ("Conversion", "Past Due", "Canceled")
CANCELED = STANDINGS.index("Canceled") + 1
LIFETIME_TOTALS = ("total", "trials", "active_subscriptions", "past_due_subscriptions", "cancelled_subscriptions",
                   "cancel_after_trial", "cancel_during_trial")


def _standing(status: Column) -> Column:
    """The place of a status in ``STANDINGS`` from 1; NULL for other statuses."""
    return F.nullif(F.array_position(F.array(*map(F.lit, STANDINGS)), status), F.lit(0))


def lifetime_totals(signups: DataFrame, churn: DataFrame, dates: Column) -> DataFrame:
    """The subscriber totals at the end of each day of the constant array ``dates``.

    Every subscriber is in some of the totals after each day with records. Only
    the changes from one such day to the next are counted, and running sums
    carry them on, so the number of days asked for costs next to nothing.
    """
    events = signups.select("email", F.col("signup_date").cast("date").alias("day"), F.lit(True).alias("trial"),
                            F.lit(None).cast("long").alias("standing")).unionByName(
        churn.select("email", F.col("status_date").alias("day"), F.lit(False).alias("trial"), _standing(F.col("status")).alias("standing")))
    days = events.where("email is not null and day is not null").groupBy("email", "day").agg(
        F.bool_or("trial").alias("trial"), F.max("standing").alias("standing"), F.bool_or(F.col("standing") == 1).alias("converted"))

    by_day = Window.partitionBy("email").orderBy("day")
    so_far = days.select("email", "day", F.bool_or("trial").over(by_day).alias("trial"),
                         F.last("standing", ignorenulls=True).over(by_day).alias("standing"),
                         F.coalesce(F.bool_or("converted").over(by_day), F.lit(False)).alias("converted"))
    canceled, none = F.col("standing") == CANCELED, F.array().cast("array<string>")
    member_of = {"total": F.lit(True), "trials": F.col("trial"), "active_subscriptions": F.col("standing") == 1,
                 "past_due_subscriptions": F.col("standing") == 2, "cancelled_subscriptions": canceled,
                 "cancel_after_trial": canceled & F.col("converted"), "cancel_during_trial": canceled & ~F.col("converted")}
    counted = F.array_compact(F.array(*[F.when(member_of[name], F.lit(name)) for name in LIFETIME_TOTALS]))
    changes = so_far.select("email", "day", counted.alias("now")).withColumn("before", F.coalesce(F.lag("now").over(by_day), none))

    def moved(names: Column, by: int) -> Column:
        return F.transform(names, lambda name: F.struct(name.alias("name"), F.lit(by).alias("delta")))

    deltas = changes.select(F.col("day").alias("at"), F.inline(F.concat(
        moved(F.array_except("now", "before"), 1), moved(F.array_except("before", "now"), -1))))
    return running_totals_at(deltas, dates, LIFETIME_TOTALS).withColumnRenamed("as_of", "snapshot_date")


def subscriber_movements(churn: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Per calendar month: subscribed at the start, gained, won back, lost, subscribed at the end, and the share lost.

    A subscriber is subscribed while their standing is not ``Canceled``. Those
    who come back after an earlier subscription are won back, others gained.
    """
    month, standing = F.trunc("status_date", "MM"), _standing(F.col("status"))
    known = churn.where(F.col("email").isNotNull() & F.col("status_date").isNotNull() & standing.isNotNull())
    months = known.groupBy("email", month.alias("month")).agg(
        (F.max(F.struct("status_date", standing.alias("standing")))["standing"] != CANCELED).alias("after"),
        F.bool_or(standing != CANCELED).alias("active"))
    by_month = Window.partitionBy("email").orderBy("month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    moves = months.select("month", "after", F.coalesce(F.lag("after").over(by_month), F.lit(False)).alias("before"),
                          F.coalesce(F.bool_or("active").over(earlier), F.lit(False)).alias("known"))
    per_month = moves.groupBy("month").agg(
        F.count_if(F.expr("after and not before and not known")).alias("gained"), F.count_if(F.expr("after and not before and known")).alias("won_back"),
        F.count_if(F.expr("before and not after")).alias("lost"))

    lo, hi = F.trunc(day_lit(first), "MM"), F.trunc(day_lit(last), "MM")
    wanted = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    grid = churn.sparkSession.range(1).select(F.explode(wanted).alias("month"))
    upto = Window.orderBy("month")  # one row per calendar month
    moved = ("gained", "won_back", "lost")
    balance = grid.join(per_month, "month", "full").na.fill(0, list(moved)).withColumn(
        "closing", F.sum(F.col("gained") + F.col("won_back") - F.col("lost")).over(upto)).withColumn(
        "opening", F.col("closing") - F.col("gained") - F.col("won_back") + F.col("lost"))
    return balance.where((F.col("month") >= lo) & (F.col("month") <= hi)).select(
        "month", "opening", *moved, "closing", F.try_divide("lost", "opening").alias("churn_rate"))


def cleaned(text: Column) -> Column:
    """``text`` without spaces at either end and with A-Z in lower case; other letters stay as stored."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def subscriber_profiles(signups: DataFrame, churn: DataFrame, activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per mailbox with its signups, coupons and latest status before the run date.

    Emails that differ only in the case of A-Z or in outer spaces name the same
    mailbox. The three tables meet in one grouping. Its distinct counts are
    taken by mailbox and value first, which spreads a mailbox with very many
    rows over tasks.
    """
    status = cleaned(F.col("status"))
    signup = F.struct("signup_date", "signup_id", "coupon_code").alias("signup")
    # The days since a status count down, so that the smallest is the latest status.
    record = F.when(status.isNotNull(), F.struct((-F.unix_date("status_date")).alias("back"), status.alias("status"))).alias("record")
    events = signups.select("email", F.col("signup_date").cast("date").alias("day"), "signup_id", signup).unionByName(
        churn.select("email", F.col("status_date").alias("day"), record), allowMissingColumns=True).unionByName(
        activity.select("email", F.col("activity_date").alias("day"), F.col("coupon_code").alias("coupon")), allowMissingColumns=True)
    people = events.where(F.col("day") < day_lit(as_of)).withColumn("mailbox", cleaned(F.col("email"))).where("mailbox != ''")
    found = people.groupBy("mailbox").agg(
        F.count_distinct("email").alias("spellings"), F.count_distinct("signup_id").alias("signups"), F.min("signup").alias("first"),
        F.count_distinct("coupon").alias("coupons"), F.min("record").alias("latest"),
        F.min(F.when(F.col("record.status") == "conversion", F.col("day"))).alias("converted_on"))
    return found.select("mailbox", "spellings", "signups", F.col("first.signup_date").cast("date").alias("first_signup"),
                        F.col("first.coupon_code").alias("first_coupon"), "coupons", F.col("latest.status").alias("latest_status"),
                        F.date_from_unix_date(-F.col("latest.back")).alias("latest_status_date"), "converted_on")
