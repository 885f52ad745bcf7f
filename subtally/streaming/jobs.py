"""Streaming jobs whose final results equal the batch jobs over the same rows.

Each job has a ``partial`` function for one micro-batch and a ``merge``
function over the stored partials; ``store_partials`` runs them. Partials hold
days, not periods, so one state folder answers for any run date or date range.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtally.functions.dates import day_lit
from subtally.operators.churn import churn_at_dates, churn_by_period, churn_deltas, filter_known_identity
from subtally.operators.coupons import coupon_conversion, flatten_coupon_keys
from subtally.operators.metrics import metrics_flatten_dated, on_every_date
from subtally.operators.signups import (SIGNUP_PERIODS, period_conditions, period_row, signup_deltas,
                                        signups_at_dates, signups_by_coupon_daily)
from subtally.operators.snapshot import daily_snapshot, unpivot_row
from subtally.operators.usage import (dimension_table, join_dimension_grid, segment_item_totals)
from subtally.sources.tables import SCHEMAS
from subtally.streaming.incremental import compact_partials, read_partials, store_partials

_SIGNUP_COUNTS = ("without_coupon", "with_coupon", "total")
_SIGNUP_DAYS = T.StructType([T.StructField("signup_day", T.DateType())] + [T.StructField(n, T.LongType()) for n in _SIGNUP_COUNTS])
_CELL = T.StructType([T.StructField("segment_id", T.StringType()),
                      T.StructField("item", T.StringType()), T.StructField("day", T.DateType()),
                      T.StructField("n", T.LongType())])


def _cell_partial(members: DataFrame, segments: DataFrame, items: DataFrame, item_col: str):
    def partial(batch: DataFrame) -> DataFrame:
        totals = segment_item_totals(batch, members, item_col, items, segments, by_day=True)
        return totals.select("segment_id", F.col(item_col).alias("item"), "day", F.col("n").cast("long"))
    return partial


def _cell_totals(spark: SparkSession, state_dir: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    in_range = F.col("day").between(day_lit(start), day_lit(end))
    return read_partials(spark, state_dir, _CELL).where(in_range).groupBy("segment_id", "item").agg(
        F.sum("n").alias("n"))


def page_views_stream(spark: SparkSession, page_events: DataFrame, members: DataFrame,
                      segments: DataFrame, pages: DataFrame, start: dt.date | str,
                      end: dt.date | str, state_dir: str) -> DataFrame:
    """Page views per configured segment and page from streamed page events, zero-filled."""
    store_partials(page_events,
                   _cell_partial(members, segments, pages.select("page_id"), "page_id"),
                   state_dir)
    totals = _cell_totals(spark, state_dir, start, end).withColumnRenamed("item", "page_id")
    return (join_dimension_grid(segments, pages).join(totals, ["segment_id", "page_id"], "left")
            .select("segment", "page", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("views")))


def feature_group_clicks_stream(spark: SparkSession, feature_events: DataFrame,
                                members: DataFrame, segments: DataFrame, groups: DataFrame,
                                start: dt.date | str, end: dt.date | str,
                                state_dir: str) -> DataFrame:
    """Clicks per configured segment and feature group from streamed feature events."""
    entries = dimension_table(groups).select("feature_group", "feature_id")
    store_partials(feature_events,
                   _cell_partial(members, segments, entries.select("feature_id"),
                                 "feature_id"),
                   state_dir)
    totals = _cell_totals(spark, state_dir, start, end).withColumnRenamed("item", "feature_id")
    per_group = (totals.join(entries, "feature_id", "inner")
                 .groupBy("segment_id", "feature_group").agg(F.sum("n").alias("n")))
    grid = segments.select("segment", "segment_id").crossJoin(groups.select("feature_group"))
    return (grid.join(per_group, ["segment_id", "feature_group"], "left")
            .select("segment", "feature_group",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("clicks")))


def _distinct_records(batch: DataFrame) -> DataFrame:
    return filter_known_identity(batch).select("email", "status", "status_date").distinct()


def churn_stream(spark: SparkSession, status_records: DataFrame, as_of: dt.date | str,
                 state_dir: str) -> DataFrame:
    """Exact churn counts from streamed status records.

    A batch stores its distinct records, so a record repeated in later batches
    still counts once.
    """
    store_partials(status_records, _distinct_records, state_dir)
    return churn_by_period(read_partials(spark, state_dir, SCHEMAS["signup_churn"]), as_of)


def signups_stream(spark: SparkSession, signups: DataFrame, as_of: dt.date | str,
                   state_dir: str) -> DataFrame:
    """Signup counts by coupon and period from streamed trial signups; every row counts."""
    store_partials(signups, signups_by_coupon_daily, state_dir)
    days = read_partials(spark, state_dir, _SIGNUP_DAYS).withColumnRenamed("signup_day", "signup_date")
    sums = {(p, n): F.coalesce(F.sum(F.when(inside, F.col(n))), F.lit(0)).cast("long")
            for p, inside in period_conditions(as_of).items() for n in _SIGNUP_COUNTS}
    totals = days.agg(*[total.alias(f"{p}_{n}") for (p, n), total in sums.items()])
    rows = F.array(*[period_row(p, F.col(f"{p}_without_coupon"), F.col(f"{p}_with_coupon"), F.col(f"{p}_total"))
                     for p in SIGNUP_PERIODS])
    return totals.select(F.inline(rows))


def upsert_stream(spark: SparkSession, payloads: DataFrame, store_dir: str) -> DataFrame:
    """Merge streamed metric payloads into ``received_metrics`` batch by batch.

    The merge keeps the latest document per date whatever the batch
    boundaries, and replaying a batch changes nothing.
    """
    from subtally.plans.notify import received_metrics, upsert_documents

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_documents(spark, batch, store_dir)

    (payloads.writeStream.foreachBatch(merge_batch)
     .option("checkpointLocation", os.path.join(store_dir, "payload_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return received_metrics(spark, store_dir)


def report_stream(spark: SparkSession, payloads: DataFrame, store_dir: str) -> DataFrame:
    """The report of every date with a valid document, kept current while payloads arrive.

    A batch is merged into the stored documents, then the reports of all dates
    that its documents name are written from what is stored. A batch that
    is replayed after a stop between the two names the same dates, so no stored
    report stays behind its document.
    """
    from subtally.plans.notify import store_reports, stored_reports, upsert_documents

    def report_batch(batch: DataFrame, batch_id: int) -> None:
        store_reports(spark, upsert_documents(spark, batch, store_dir), store_dir)

    (payloads.writeStream.foreachBatch(report_batch)
     .option("checkpointLocation", os.path.join(store_dir, "payload_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return stored_reports(spark, store_dir)


class DailyMetricsState:
    """What is kept of streamed status records, coupon activity and signups to answer for any run date.

    Kept are distinct status records with an email, distinct pairs of coupon
    code and email, and signups per day, so no run date needs old input again.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._parts = {
            "records": (SCHEMAS["signup_churn"], _distinct_records, _distinct_records),
            "activity": (SCHEMAS["coupon_activity"], DataFrame.distinct, DataFrame.distinct),
            "signups": (_SIGNUP_DAYS, signups_by_coupon_daily, lambda days: days.groupBy("signup_day").agg(
                *[F.sum(n).alias(n) for n in _SIGNUP_COUNTS]))}
        self._dirs = {name: os.path.join(state_dir, name) for name in self._parts}

    def store(self, **streams: DataFrame) -> None:
        """Take in what ``records``, ``activity`` and ``signups`` have to offer since the last call."""
        for name, stream in streams.items():
            store_partials(stream, self._parts[name][1], self._dirs[name])

    def compact(self) -> None:
        for name, (schema, _, merge) in self._parts.items():
            compact_partials(self._spark, self._dirs[name], schema, merge)

    def metrics_at(self, stats: DataFrame, rates: DataFrame, dates: Column) -> DataFrame:
        """The metrics of every run date of the constant array ``dates``."""
        records, activity, signups = (read_partials(self._spark, self._dirs[name], schema)
                                      for name, (schema, *_) in self._parts.items())
        snapshot_keys = unpivot_row(daily_snapshot(stats, "1970-01-01"))
        coupon_keys = flatten_coupon_keys(coupon_conversion(activity, rates))
        return metrics_flatten_dated(on_every_date(snapshot_keys, dates), churn_at_dates(churn_deltas(records), dates),
                                     on_every_date(coupon_keys, dates), signups_at_dates(signup_deltas(signups), dates))
