"""Report roll-ups over a metrics table and the six-line daily report text.

Per report date:

* ``total``: the ``total`` key; 0 when absent, NULL when present with NULL.
* coupon codes C: every key ending exactly in ``_coupon_active_subscriptions``,
  with that one trailing suffix removed.
* ``total_active_users``: the sum of those keys (a user with two coupons
  counts twice); NULL values skipped, 0 when there are none.
* the no-coupon code: the smallest code in C whose lower case is
  ``no coupon code``; ``trials_without_coupon`` is its ``_total_trials`` key
  (0 when missing, NULL when null).
* ``trials_with_coupon``: the ``_total_trials`` keys of every other code in
  C, summed. Other no-coupon spellings count in neither.

Keys are looked up by grouping on ``(report_date, coupon code)`` rather than by
a self-join on constructed keys: each key belongs to at most one code and
role, so one shuffle of the metrics table answers every lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import report_date, report_label
from subtally.functions.keys import (ACTIVE_SUFFIX, CONVERSIONS_SUFFIX, RATE_SUFFIX, TRIALS_SUFFIX, is_no_coupon_spelling,
                                     strip_suffix)
from subtally.operators.churn import churn_columns

SUMMARY_COLUMNS = ("report_date", "total", "total_active_users", "trials_without_coupon",
                   "trials_with_coupon")
TOTAL_KEY = "total"
DOWNLOAD_METRICS = ("ios_first_time_downloads", "ios_total_downloads", "google_play_active_installs")


def filter_key_suffix(metrics: DataFrame) -> DataFrame:
    """The coupon keys of each date with their codes: ``report_date, key, coupon_code, value_long``."""
    code = strip_suffix(F.col("key"), ACTIVE_SUFFIX)
    return metrics.where(code.isNotNull()).select("report_date", "key", code.alias("coupon_code"),
                                                  "value_long")


def _per_code(metrics: DataFrame) -> DataFrame:
    """Per ``(report_date, code)``: the coupon key's value and the sibling trial key.

    Rows with neither suffix form the date's NULL-code group, which carries
    the ``total`` key, so every report date keeps a row.
    """
    key = F.col("key")
    active_code, trials_code = strip_suffix(key, ACTIVE_SUFFIX), strip_suffix(key, TRIALS_SUFFIX)
    is_active, is_trials = active_code.isNotNull(), trials_code.isNotNull()
    value = F.col("value_long")
    return (metrics.groupBy("report_date", F.coalesce(active_code, trials_code).alias("coupon_code"))
            .agg(F.bool_or(is_active).alias("is_coupon"),
                 F.max(F.when(is_active, value)).alias("active"),
                 F.bool_or(is_trials).alias("trials_present"),
                 F.max(F.when(is_trials, value)).alias("total_trials"),
                 F.bool_or(key == F.lit(TOTAL_KEY)).alias("total_present"),
                 F.max(F.when(key == F.lit(TOTAL_KEY), value)).alias("total")))


def join_key_lookup(metrics: DataFrame) -> DataFrame:
    """For each coupon key: whether ``{code}_total_trials`` exists for that date, and its value."""
    return (_per_code(metrics).where(F.col("is_coupon"))
            .select("report_date", "coupon_code", "trials_present", "total_trials"))


def _no_coupon_pick():
    """The smallest no-coupon spelling among the coupon codes, with its trial figure."""
    code = F.col("coupon_code")
    candidate = F.col("is_coupon") & F.coalesce(is_no_coupon_spelling(code), F.lit(False))
    return F.min(F.when(candidate, F.struct(code.alias("code"), "trials_present", "total_trials")))


def _trials_of(pick):
    return (F.when(pick.isNull() | ~pick["trials_present"], F.lit(0))
            .otherwise(pick["total_trials"]))


def first_matching_coupon(metrics: DataFrame) -> DataFrame:
    """Per report date: the no-coupon code that counts (or NULL) and its trial figure."""
    per_date = _per_code(metrics).groupBy("report_date").agg(_no_coupon_pick().alias("p"))
    return per_date.select("report_date", F.col("p.code").alias("no_coupon_code"),
                           _trials_of(F.col("p")).cast("long").alias("trials_without_coupon"))


def active_user_summary(metrics: DataFrame) -> DataFrame:
    """One row per report date with the four report figures.

    Columns: ``total``, ``total_active_users``, ``trials_without_coupon``, ``trials_with_coupon``.
    """
    per_code = _per_code(metrics)
    code, is_coupon = F.col("coupon_code"), F.col("is_coupon")
    with_coupon = is_coupon & ~F.coalesce(is_no_coupon_spelling(code), F.lit(True))
    per_date = per_code.groupBy("report_date").agg(
        F.bool_or("total_present").alias("total_present"),
        F.max("total").alias("total"),
        F.sum(F.when(is_coupon, F.col("active"))).alias("active"),
        _no_coupon_pick().alias("pick"),
        F.sum(F.when(with_coupon, F.col("total_trials"))).alias("with"))
    return per_date.select(
        "report_date",
        F.when(F.col("total_present"), F.col("total")).otherwise(F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("total_active_users"),
        _trials_of(F.col("pick")).cast("long").alias("trials_without_coupon"),
        F.coalesce(F.col("with"), F.lit(0)).cast("long").alias("trials_with_coupon"))


def _shown(value) -> F.Column:
    """A figure as the report prints it: plain decimal digits, ``None`` for NULL."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def report_message(summary: DataFrame) -> DataFrame:
    """The six-line report per report date, lines joined by a single line feed."""
    lines = [
        F.concat(F.lit("Stats for "), report_label(F.col("report_date"))),
        F.concat(F.lit("•  Lifetime user total: "), _shown(F.col("total"))),
        F.lit("•  Active snapshot stats :"),
        F.concat(F.lit("   ○  Total Active Users: "), _shown(F.col("total_active_users"))),
        F.concat(F.lit("   ○  Total Active Trial Users without a coupon: "),
                 _shown(F.col("trials_without_coupon"))),
        F.concat(F.lit("   ○  Total Active Trial Users with a coupon: "),
                 _shown(F.col("trials_with_coupon"))),
    ]
    return summary.select("report_date", F.concat_ws("\n", *lines).alias("message"))


def metrics_day_over_day(metrics: DataFrame) -> DataFrame:
    """Each metric beside its value on the previous report date that has the same key.

    ``change_long`` and ``change_double`` are the differences (NULL on a key's
    first date or when either value is NULL). The window is per key, so it
    holds one row per report date of that key.
    """
    w = Window.partitionBy("key").orderBy("report_date")
    prev_long, prev_double = F.lag("value_long").over(w), F.lag("value_double").over(w)
    return metrics.select(
        "report_date", "key", "value_long", "value_double",
        F.lag("report_date").over(w).alias("previous_report_date"),
        (F.col("value_long") - prev_long).alias("change_long"),
        (F.col("value_double") - prev_double).alias("change_double"))


def report_sections(metrics: DataFrame, usage: DataFrame) -> DataFrame:
    """The figures behind the full report: ``report_date, section, segment, item, value_long, value_double``.

    ``metrics`` are the received metrics, of which the churn, download and
    coupon keys make a section each. ``usage`` is the output of
    ``usage_until_dates`` and gives the sections of page views and feature clicks.
    """
    key = F.col("key")
    is_coupon = key.endswith(ACTIVE_SUFFIX) | key.endswith(TRIALS_SUFFIX) | key.endswith(CONVERSIONS_SUFFIX) | key.endswith(RATE_SUFFIX)
    section = (F.when(key.isin(*churn_columns()), "churn").when(key.isin(*DOWNLOAD_METRICS), "downloads").when(is_coupon, "coupons"))
    figures = metrics.select("report_date", section.alias("section"), F.lit("").alias("segment"), key.alias("item"),
                             "value_long", "value_double").where(F.col("section").isNotNull())
    return figures.unionByName(usage.select(
        report_date(F.col("as_of")).alias("report_date"),
        F.when(F.col("measure") == "views", "page_views").otherwise("feature_clicks").alias("section"), "segment", "item",
        F.col("value").alias("value_long"), F.lit(None).cast("double").alias("value_double")))
