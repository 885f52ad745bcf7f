"""The precomputed lifetime totals, labelled with the report date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit, report_date
from subtally.operators.calendar import latest_before
from subtally.sources.tables import SNAPSHOT_METRICS


def daily_snapshot(stats: DataFrame, as_of: dt.date | str,
                   metrics: Sequence[str] = SNAPSHOT_METRICS) -> DataFrame:
    """At most one row: ``report_date`` (the day before ``as_of``) and the metric columns.

    The totals table carries no date and is expected to hold one row. When it
    holds more, the row that sorts first by the metrics in order, each
    ascending with NULL after every value, is taken, so the choice is
    deterministic; equal sort keys mean equal rows. No rows give no row.
    """
    first = stats.orderBy(*_order(metrics)).limit(1)
    return first.select(report_date(day_lit(as_of)).alias("report_date"), *metrics)


def _order(metrics: Sequence[str]) -> list[Column]:
    return [F.col(m).asc_nulls_last() for m in metrics]


def snapshot_keys_at_dates(history: DataFrame, dates: Column, metrics: Sequence[str] = SNAPSHOT_METRICS) -> DataFrame:
    """``as_of, key, value_long``: the totals as they stood before each run date of the constant array ``dates``.

    ``history`` holds the totals with their ``snapshot_date``. Of several rows
    of one day the one that ``daily_snapshot`` would take counts. Run dates
    before the first snapshot have no rows.
    """
    place = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*_order(metrics)))
    one_a_day = history.withColumn("place", place).where("place = 1").drop("place")
    found = latest_before(one_a_day, "snapshot_date", dates)
    return found.unpivot(["as_of"], list(metrics), "key", "value_long")


def unpivot_row(snapshot: DataFrame, metrics: Sequence[str] = SNAPSHOT_METRICS) -> DataFrame:
    """One ``(key, value_long)`` row per metric column of the snapshot row, NULLs kept."""
    return snapshot.unpivot(["report_date"], list(metrics), "key", "value_long").select(
        "key", F.col("value_long").cast("long"))
