"""Coupon tests and metric key construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The coupon code that the warehouse uses for "no coupon". The signup split
# compares it exactly; the report matches any letter case.
NO_COUPON_CODE = "No Coupon Code"
NO_COUPON_LOWER = "no coupon code"

# Metric key suffixes per coupon code.
ACTIVE_SUFFIX = "_coupon_active_subscriptions"
TRIALS_SUFFIX = "_total_trials"
CONVERSIONS_SUFFIX = "_total_conversions"
RATE_SUFFIX = "_conversion_rate"


def without_coupon(code: Column) -> Column:
    """True when the code is NULL or exactly the no-coupon code (case-sensitive, untrimmed)."""
    return F.coalesce(code == F.lit(NO_COUPON_CODE), F.lit(True))


def is_no_coupon_spelling(code: Column) -> Column:
    """Case-insensitive no-coupon test used by the report."""
    return F.lower(code) == F.lit(NO_COUPON_LOWER)


def strip_suffix(text: Column, suffix: str) -> Column:
    """``text`` without one trailing ``suffix``; NULL when it does not end with it.

    ``endswith`` compares literally, unlike ``LIKE`` where ``_`` is a wildcard,
    and only the last occurrence is removed.
    """
    return F.when(text.endswith(suffix), F.left(text, F.length(text) - F.lit(len(suffix))))
