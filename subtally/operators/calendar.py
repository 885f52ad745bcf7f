"""Counts over many run dates at once from interval deltas.

A measure that holds for a run date D exactly when D lies in some interval
``[start, end]`` can be counted for every D of a range by emitting ``+1`` at
each interval start and ``-1`` the day after its end, then summing the deltas
in date order. The work is proportional to the number of intervals, not to
intervals times run dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals_at(deltas: DataFrame, dates: Column, names: Sequence[str]) -> DataFrame:
    """Per run date of ``dates``: the sum of each measure's deltas ``(name, at, delta)`` dated on or before it.

    ``dates`` is a constant array of ascending dates, however far apart. A
    delta counts from the first of them that it is not after, so only the
    wanted dates are summed over. The result has ``as_of`` plus one LONG column
    per name, 0 where nothing applies.
    """
    first_at = F.get(F.filter(dates, lambda d: d >= F.col("at")), F.lit(0))
    moved = deltas.select("name", first_at.alias("at"), F.col("delta").cast("long").alias("delta")).where(F.col("at").isNotNull())
    grid = deltas.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("name"), F.explode(dates).alias("at"), F.lit(0).cast("long").alias("delta"))
    per_day = moved.unionByName(grid).groupBy("at").agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == n, F.col("delta"))), F.lit(0)).alias(n)
        for n in names])
    # One row per wanted run date, however large the input tables are.
    upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(F.col("at").alias("as_of"),
                          *[F.sum(n).over(upto).alias(n) for n in names])


def latest_before(rows: DataFrame, date_col: str, dates: Column, keys: Sequence[str] = ()) -> DataFrame:
    """For each run date of ``dates``, the rows of the greatest ``date_col`` before it, per ``keys``.

    Each row holds until the next date found for its keys, that date
    included, so it is laid over the run dates in between: no row is compared
    with others date by date. Several rows of one date all stay; rows without
    a date are never used. Adds the column ``as_of``.
    """
    day = F.unix_date(date_col)
    later = Window.partitionBy(*keys).orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    until = rows.where(F.col(date_col).isNotNull()).withColumn("until", F.min(date_col).over(later))
    held = F.filter(dates, lambda d: (d > F.col(date_col)) & (F.col("until").isNull() | (d <= F.col("until"))))
    return until.select(F.explode(held).alias("as_of"), *rows.columns)
