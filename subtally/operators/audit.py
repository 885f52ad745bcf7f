"""Rows of the daily extract's inputs that its figures would drop, misfile or count twice."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit
from subtally.functions.keys import NO_COUPON_CODE, NO_COUPON_LOWER
from subtally.operators.churn import COUNTED_STATUSES


def extract_input_audit(stats: DataFrame, churn: DataFrame, activity: DataFrame, rates: DataFrame, signups: DataFrame,
                        as_of: dt.date | str) -> DataFrame:
    """Per input table and issue: the rows affected and all rows, 0 where there are none.

    Each table is read once. Coupon activity and rates are summed by code
    before they meet, and signups by id, so no row is compared with others.
    """
    run = day_lit(as_of)
    status, signup_day = F.col("status"), F.col("signup_date").cast("date")
    any_null = reduce(Column.__or__, [F.col(name).isNull() for name in stats.columns])
    snapshot = _issues("stats_daily", stats, F.count("*"), {
        "surplus_row": F.greatest(F.count("*") - 1, F.lit(0)), "null_metric": F.count_if(any_null)})
    records = _issues("signup_churn", churn, F.count("*"), {
        "null_email": F.count_if(F.col("email").isNull()), "null_date": F.count_if(F.col("status_date").isNull()),
        "future_date": F.count_if(F.col("status_date") >= run),
        "uncounted_status": F.count_if(status.isNull() | ~status.isin(*[text for _, text in COUNTED_STATUSES]))})

    used = activity.groupBy("coupon_code").agg(F.count("*").alias("used"), F.count("email").alias("with_email"))
    figures = reduce(Column.__or__, [F.col(name).isNull() for name in rates.columns if name != "coupon_code"])
    rated = rates.groupBy("coupon_code").agg(F.count("*").alias("rated"), F.count_if(figures).alias("null_figures"))
    codes = used.join(rated, "coupon_code", "full").na.fill(0, ["used", "with_email", "rated", "null_figures"])
    no_code = F.col("coupon_code").isNull()
    coupons = _issues("coupon_activity", codes, F.sum("used"), {
        "null_email": F.sum(F.col("used") - F.col("with_email")), "null_code": F.sum(F.when(no_code, F.col("used"))),
        "missing_rate": F.sum(F.when(~no_code & (F.col("rated") == 0), F.col("used")))}).unionByName(
        _issues("coupon_rates", codes, F.sum("rated"), {
            "null_code": F.sum(F.when(no_code, F.col("rated"))), "null_figure": F.sum("null_figures"),
            "repeated_code": F.sum(F.when(~no_code & (F.col("rated") > 1), F.col("rated"))),
            "missing_activity": F.sum(F.when(~no_code & (F.col("with_email") == 0), F.col("rated")))}))

    code = F.col("coupon_code")
    misspelt = (code != NO_COUPON_CODE) & (F.lower(F.trim(code)) == NO_COUPON_LOWER)
    by_id = signups.groupBy("signup_id").agg(
        F.count("*").alias("n"), F.count_if(signup_day.isNull()).alias("undated"), F.count_if(signup_day >= run).alias("future"),
        F.count_if(misspelt).alias("misspelt"))
    trials = _issues("trial_signups", by_id, F.sum("n"), {
        "null_date": F.sum("undated"), "future_date": F.sum("future"), "repeated_row": F.sum(F.col("n") - 1),
        "misspelt_no_coupon": F.sum("misspelt")})
    return reduce(DataFrame.unionByName, [snapshot, records, coupons, trials])


def _issues(source: str, rows: DataFrame, total: Column, issues: dict[str, Column]) -> DataFrame:
    counts = rows.agg(total.alias("total"), *[count.alias(issue) for issue, count in issues.items()]).na.fill(0)
    return counts.select(F.lit(source).alias("source"), F.inline(F.array(*[
        F.struct(F.lit(issue).alias("issue"), F.col(issue).cast("long").alias("affected"), F.col("total").cast("long").alias("total_rows"))
        for issue in issues])))
