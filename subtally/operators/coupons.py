"""Coupon figures: distinct active emails per code beside the code's all-time rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.keys import ACTIVE_SUFFIX, CONVERSIONS_SUFFIX, RATE_SUFFIX, TRIALS_SUFFIX
from subtally.operators.calendar import latest_before

CONVERSION_COLUMNS = ("coupon_code", "coupon_active_subscriptions", "total_trials",
                      "total_conversions", "percent_converted")


def count_distinct_by_key(activity: DataFrame) -> DataFrame:
    """Distinct non-NULL emails per coupon code; the NULL code is a group of its own.

    Spark plans the distinct count as a de-duplication of ``(code, email)``
    followed by a count per code, each with a map-side partial aggregate, so a
    code holding most of the rows is still spread over many tasks.
    """
    return (activity.where(F.col("email").isNotNull())
            .groupBy("coupon_code")
            .agg(F.count_distinct("email").alias("coupon_active_subscriptions")))


def coupon_active_approx(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``count_distinct_by_key`` from a HyperLogLog sketch per code (about 0.8% error at k = 14).

    Sketches merge map-side, so only one small sketch per code and task is
    shuffled, whatever the number of activity rows.
    """
    return (activity.where(F.col("email").isNotNull())
            .groupBy("coupon_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("email", lg_config_k))
                 .alias("coupon_active_subscriptions")))


def coupon_conversion(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Each counted code paired with every rate row of exactly that code.

    A code with two rate rows gives two rows; codes on one side only and NULL
    codes give none. The rate is read as stored, never recomputed. The counts
    are reduced before the join, so the join sees one row per code.
    """
    counts = count_distinct_by_key(activity).where(F.col("coupon_code").isNotNull())
    return counts.join(rates, "coupon_code", "inner").select(*CONVERSION_COLUMNS)


def first_activity_days(activity: DataFrame) -> DataFrame:
    """Per coupon code and day, how many emails were first active with the code on that day.

    Emails are first reduced to their first day with each code, so repeated
    activity changes nothing and a code that holds most rows is spread over
    many tasks. NULL codes, emails and days are left out.
    """
    known = activity.where(F.col("coupon_code").isNotNull() & F.col("email").isNotNull() & F.col("activity_date").isNotNull())
    firsts = known.groupBy("coupon_code", "email").agg(F.min("activity_date").alias("first_day"))
    return firsts.groupBy("coupon_code", "first_day").agg(F.count(F.lit(1)).alias("emails"))


def coupon_conversion_at_dates(first_days: DataFrame, rates: DataFrame, dates: Column) -> DataFrame:
    """The coupon conversion rows as they stood before each run date of the constant array ``dates``.

    ``first_days`` is the output of ``first_activity_days``; ``rates`` holds
    rate rows with the ``as_of_date`` they were stored for. A code's count is
    the running sum of its new emails, and it meets the code's latest rate rows
    before the run date, each of them, repeats included. Codes without activity
    or rates by then are absent.
    """
    starts = first_days.select("coupon_code", "emails", F.get(
        F.filter(dates, lambda d: d > F.col("first_day")), F.lit(0)).alias("start")).where(F.col("start").isNotNull())
    by_code = Window.partitionBy("coupon_code").orderBy("start")
    counts = starts.groupBy("coupon_code", "start").agg(F.sum("emails").alias("emails")).select(
        "coupon_code", "start", F.sum("emails").over(by_code).alias("coupon_active_subscriptions"),
        F.lead("start").over(by_code).alias("next_start"))
    held = F.filter(dates, lambda d: (d >= F.col("start")) & (F.col("next_start").isNull() | (d < F.col("next_start"))))
    counts = counts.select(F.explode(held).alias("as_of"), "coupon_code", "coupon_active_subscriptions")
    found = latest_before(rates.where(F.col("coupon_code").isNotNull()), "as_of_date", dates, ["coupon_code"])
    return counts.join(found, ["as_of", "coupon_code"]).select("as_of", *CONVERSION_COLUMNS)


def coupon_rates_rebuild(signups: DataFrame, churn: DataFrame) -> DataFrame:
    """The all-time conversion table per coupon code, from trial signups and status records.

    A trial is a distinct email that signed up under the code, dated or not,
    and it converted if the email has any ``Conversion`` record. The NULL code
    has a row of its own. The percentage is exact, rounded half up to two
    decimals. Emails are reduced before they are joined, so a code that holds
    most signups is spread over many tasks.
    """
    trials = signups.where(F.col("email").isNotNull()).select("coupon_code", "email").distinct()
    converted = churn.where(F.col("status") == "Conversion").select("email").distinct().withColumn("converted", F.lit(1))
    counts = trials.join(converted, "email", "left").groupBy("coupon_code").agg(
        F.count(F.lit(1)).alias("total_trials"), F.count("converted").alias("total_conversions"))
    hundredths = F.expr("(20000 * total_conversions + total_trials) div (2 * total_trials)")
    return counts.withColumn("percent_converted", (hundredths / 100).cast("decimal(5,2)"))


def best_rate_per_code(conversion: DataFrame, ids: tuple[str, ...] = ()) -> DataFrame:
    """One row per code (and ``ids``): the row greatest by (total_trials, total_conversions, percent_converted).

    Struct comparison orders field by field with NULL lowest, so the choice
    does not depend on the order rows arrive in.
    """
    best = F.max(F.struct("total_trials", "total_conversions", "percent_converted",
                          "coupon_active_subscriptions")).alias("best")
    return conversion.groupBy(*ids, "coupon_code").agg(best).select(*ids, "coupon_code", "best.*").select(
        *ids, *CONVERSION_COLUMNS)


def flatten_coupon_keys(conversion: DataFrame, ids: tuple[str, ...] = ()) -> DataFrame:
    """Four metric keys per code, ``{code}_coupon_active_subscriptions`` and siblings.

    ``ids`` columns (a run date, say) are carried along.
    The rate becomes ``value_double``; the counts are ``value_long``. Codes
    enter the key exactly as stored.
    """
    code = F.col("coupon_code")

    def key(suffix: str, long_value, double_value):
        return F.struct(F.concat(code, F.lit(suffix)).alias("key"),
                        long_value.cast("long").alias("value_long"),
                        double_value.cast("double").alias("value_double"))

    none = F.lit(None)
    rows = F.array(
        key(ACTIVE_SUFFIX, F.col("coupon_active_subscriptions"), none),
        key(TRIALS_SUFFIX, F.col("total_trials"), none),
        key(CONVERSIONS_SUFFIX, F.col("total_conversions"), none),
        key(RATE_SUFFIX, none, F.col("percent_converted")))
    return best_rate_per_code(conversion, ids).select(*ids, F.inline(rows))


def coupon_rate_check(rates: DataFrame) -> DataFrame:
    """Each rate row with ``agrees``: whether its stored percentage matches its own counts.

    The stored ``percent_converted`` agrees when it is within half a hundredth
    of ``100 * total_conversions / total_trials``, tested exactly in integers
    as ``2 * |100 * percent * trials - 10000 * conversions| <= trials``.
    ``agrees`` is NULL when a figure is missing or there are no trials.
    """
    trials, conversions = F.col("total_trials"), F.col("total_conversions")
    hundredths = (F.col("percent_converted") * 100).cast("long")
    gap = F.abs(hundredths * trials - conversions * 10000)
    agrees = F.when(trials > 0, gap * 2 <= trials)
    return rates.select("coupon_code", "total_trials", "total_conversions", "percent_converted",
                        agrees.alias("agrees"))
