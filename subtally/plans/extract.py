"""The metrics extract: subscription tables in, one dated metrics partition and document out.

Stored layout under ``store_dir``:

* ``metrics/report_date=<date>/`` - the metrics rows (Parquet).
* ``documents/report_date=<date>/`` - the date's flat JSON document (JSON Lines).

Each run replaces only the dates it computes, so a rerun, or a run restarted
after a stop, leaves exactly one copy of every date.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.functions.dates import day_array, day_lit, report_date, run_dates, to_date
from subtally.operators.churn import churn_at_dates, churn_by_period, churn_deltas
from subtally.operators.coupons import (coupon_conversion, coupon_conversion_at_dates, first_activity_days,
                                        flatten_coupon_keys)
from subtally.operators.metrics import (document_rows, latest_documents, metrics_flatten, metrics_flatten_dated,
                                        metrics_to_documents, on_every_date, parse_documents)
from subtally.operators.metrics import metrics_reconcile as reconcile
from subtally.operators.signups import (signup_deltas, signups_at_dates, signups_by_coupon_daily,
                                        signups_by_coupon_period)
from subtally.operators.snapshot import daily_snapshot, snapshot_keys_at_dates, unpivot_row
from subtally.session import shared_dir
from subtally.sources.sinks import (read_metrics, stored_dates, write_metrics,
                                    write_metrics_json)
from subtally.sources.tables import HISTORY_TABLES, SUBSCRIPTION_TABLES, read_tables


def metrics_at(tables: dict[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """The metrics of run date ``as_of`` from the five subscription tables."""
    return metrics_flatten(
        unpivot_row(daily_snapshot(tables["stats_daily"], as_of)),
        churn_by_period(tables["signup_churn"], as_of),
        coupon_conversion(tables["coupon_activity"], tables["coupon_rates"]),
        signups_by_coupon_period(tables["trial_signups"], as_of),
        as_of)


class CurrentFigures:
    """What the metrics of many run dates are computed from, prepared once.

    The snapshot and coupon keys carry no date, so today's repeat on every run
    date. The interval deltas cover every run date. With ``materialise`` all of
    it is checkpointed, and each set of run dates then only sums deltas.
    """

    tables = SUBSCRIPTION_TABLES

    def __init__(self, tables: dict[str, DataFrame], materialise: bool = False):
        self.keep = (lambda df: df.checkpoint()) if materialise else (lambda df: df)
        self.churn_deltas = self.keep(churn_deltas(tables["signup_churn"]))
        self.signup_deltas = self.keep(signup_deltas(signups_by_coupon_daily(tables["trial_signups"])))
        self.prepare(tables)

    def prepare(self, tables: dict[str, DataFrame]) -> None:
        # The run date only labels the snapshot; its keys are dated later.
        self.snapshot_keys = self.keep(unpivot_row(daily_snapshot(tables["stats_daily"], "1970-01-01")))
        self.coupon_keys = self.keep(flatten_coupon_keys(coupon_conversion(tables["coupon_activity"], tables["coupon_rates"])))

    def undated(self, dates: Column) -> tuple[DataFrame, DataFrame]:
        """Snapshot and coupon keys with their run date, ``as_of``."""
        return on_every_date(self.snapshot_keys, dates), on_every_date(self.coupon_keys, dates)

    def metrics_at(self, dates: Column) -> DataFrame:
        """The metrics of every run date in the constant array ``dates``."""
        snapshot_keys, coupon_keys = self.undated(dates)
        return metrics_flatten_dated(snapshot_keys, churn_at_dates(self.churn_deltas, dates), coupon_keys,
                                     signups_at_dates(self.signup_deltas, dates))


class PastFigures(CurrentFigures):
    """As ``CurrentFigures``, with the snapshot and coupon figures as they stood on each run date."""

    tables = HISTORY_TABLES

    def prepare(self, tables: dict[str, DataFrame]) -> None:
        self.snapshots, self.rates = tables["stats_daily_history"], tables["coupon_rates_history"]
        self.first_days = self.keep(first_activity_days(tables["coupon_activity_history"]))

    def undated(self, dates: Column) -> tuple[DataFrame, DataFrame]:
        conversion = coupon_conversion_at_dates(self.first_days, self.rates, dates)
        return snapshot_keys_at_dates(self.snapshots, dates), flatten_coupon_keys(conversion, ("as_of",))


def daily_metrics_extract(spark: SparkSession, tables_dir: str, as_of: dt.date | str,
                          store_dir: str) -> DataFrame:
    """Compute run date D's metrics, store them and their document; return the stored partition.

    The document is built from the stored metrics rather than by computing
    them a second time.
    """
    tables = read_tables(spark, tables_dir, *SUBSCRIPTION_TABLES)
    metrics_path = os.path.join(store_dir, "metrics")
    write_metrics(metrics_at(tables, as_of), metrics_path)
    stored = read_metrics(spark, metrics_path).where(
        F.col("report_date") == report_date(day_lit(as_of)))
    write_metrics_json(metrics_to_documents(stored), os.path.join(store_dir, "documents"))
    return stored


def _runs(days: list[dt.date], limit: int) -> Iterator[tuple[dt.date, dt.date]]:
    """Split sorted dates into ranges of consecutive days, each at most ``limit`` long."""
    start = prev = None
    for day in days:
        if start is not None and (day - prev).days == 1 and (day - start).days < limit:
            prev = day
            continue
        if start is not None:
            yield start, prev
        start = prev = day
    if start is not None:
        yield start, prev


def metrics_backfill(spark: SparkSession, tables_dir: str, first: dt.date | str,
                     last: dt.date | str, store_dir: str, days_per_job: int = 31,
                     figures: type[CurrentFigures] = CurrentFigures) -> DataFrame:
    """Store the metrics of every run date from ``first`` to ``last``; resumable.

    Run dates whose report date is already stored are skipped, and the rest
    are computed in jobs of up to ``days_per_job`` consecutive dates, each
    committing its partitions. A stopped backfill restarts where it stopped
    and never stores a date twice. ``figures`` tells whether today's snapshot
    and coupon figures repeat on every date or past ones are looked up.
    Returns the stored rows of the range.
    """
    lo, hi = to_date(first), to_date(last)
    metrics_path = os.path.join(store_dir, "metrics")
    done = stored_dates(spark, metrics_path)
    wanted = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    todo = [d for d in wanted if d - dt.timedelta(days=1) not in done]
    if todo:
        shared_dir(spark)
        inputs = figures(read_tables(spark, tables_dir, *figures.tables), materialise=True)
        for run_first, run_last in _runs(todo, days_per_job):
            write_metrics(inputs.metrics_at(run_dates(run_first, run_last)), metrics_path)
    return read_metrics(spark, metrics_path).where(
        F.col("report_date").between(day_lit(lo - dt.timedelta(days=1)),
                                     day_lit(hi - dt.timedelta(days=1))))


def metrics_reconcile(payloads: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every received figure that differs from the one recomputed for its date from ``HISTORY_TABLES``.

    Only the report dates that a valid document covers are recomputed, however
    far apart they lie. Their number is bounded by the calendar.
    """
    latest = latest_documents(parse_documents(payloads))
    dates = covered_run_dates(latest)
    return reconcile(document_rows(latest, keep=()), PastFigures(tables).metrics_at(dates))


def covered_run_dates(documents: DataFrame) -> Column:
    """The run dates of the ``report_date``s found, as a constant array."""
    return day_array([row[0] for row in documents.select(F.unix_date("report_date") + 1).distinct().collect()])
