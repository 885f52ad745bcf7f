"""The report side: received metric documents in, usage summary and daily reports out.

Stored layout under ``store_dir``:

* ``quarantine/received_day=<day>/`` - payloads that cannot be imported, with the reason.
* ``received_metrics/report_date=<date>/`` - the metrics of the winning document of
  each date (the one received last), with its ``payload_id`` and ``received_at``, plus
  one row with a NULL key that records the winner even when it holds no metrics.
* ``usage_summary/range_start=<day>/range_end=<day>/`` - the usage summary of a range.
* ``reports/report_date=<date>/`` - the chat payload ``{"text": message}``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit
from subtally.operators.metrics import METRIC_COLUMNS, document_rows, latest_documents, parse_documents
from subtally.operators.report import active_user_summary, report_message, report_sections
from subtally.operators.usage import usage_summary, usage_until_dates
from subtally.plans.extract import covered_run_dates
from subtally.session import shared_dir
from subtally.sources.sinks import (QUARANTINE_SCHEMA, RECEIVED_METRICS_SCHEMA,
                                    REPORT_SCHEMA, USAGE_SUMMARY_SCHEMA, read_partitions,
                                    stored_or_empty, write_partitions, write_report)
from subtally.sources.tables import read_table, read_tables

USAGE_TABLES = ("page_events", "feature_events", "segment_members", "audience_segments",
                "app_pages", "feature_groups")


def quarantine_payloads(spark: SparkSession, parsed: DataFrame, store_dir: str) -> None:
    """Keep the payloads that fail a check aside, with the reason, by day received.

    Rows are only ever added, and only those of payloads not stored yet, so a
    stop at any point loses nothing and a replayed batch adds what is missing.
    """
    path = os.path.join(store_dir, "quarantine")
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "payload_id", "received_at", "reason",
        F.col("received_at").cast("date").alias("received_day"))
    known = stored_or_empty(spark, path, QUARANTINE_SCHEMA).select("payload_id")
    bad.join(known, "payload_id", "left_anti").write.mode("append").partitionBy("received_day").parquet(path)


def quarantined(spark: SparkSession, store_dir: str) -> DataFrame:
    """The payloads kept aside, once each: ``payload_id, received_at, reason``."""
    rows = stored_or_empty(spark, os.path.join(store_dir, "quarantine"), QUARANTINE_SCHEMA)
    return rows.select("payload_id", "received_at", "reason").distinct()


def upsert_documents(spark: SparkSession, payloads: DataFrame, store_dir: str) -> DataFrame:
    """Merge received payloads into ``received_metrics``; return the report dates they cover.

    Per report date the document received last wins (ties to the larger
    ``payload_id``), whether it arrived in this call or an earlier one, and
    it replaces every key of its date. Only dates whose winner arrives in this
    call are rewritten. Running the same payloads again changes nothing, so
    the merge can be replayed after a stop and fed in batches of any size.
    Payloads that fail a check are stored in ``quarantine`` with the reason.
    """
    shared_dir(spark)
    path = os.path.join(store_dir, "received_metrics")
    # Parsed once: the checks, the winners and the rows all read this result.
    parsed = parse_documents(payloads).persist()
    try:
        quarantine_payloads(spark, parsed, store_dir)
        valid = parsed.where(F.col("reason").isNull())
        order = F.struct("received_at", "payload_id")
        incoming = valid.groupBy("report_date").agg(F.max(order).alias("w"))
        stored = (stored_or_empty(spark, path, RECEIVED_METRICS_SCHEMA)
                  .join(incoming.select("report_date"), "report_date", "left_semi")
                  .groupBy("report_date").agg(F.max(order).alias("s")))
        # One row per covered date, materialised in the shared checkpoint
        # folder, so the write below does not read the table it replaces.
        decided = incoming.join(stored, "report_date", "left").select(
            "report_date", F.col("w.payload_id").alias("payload_id"),
            (F.col("s").isNull() | (F.col("w") > F.col("s"))).alias("rewrite")).checkpoint()
        winners = decided.where("rewrite").select("report_date", "payload_id")
        if winners.isEmpty():
            return decided.select("report_date")
        won = valid.join(winners, ["report_date", "payload_id"], "left_semi")
        rows = document_rows(won, keep=("payload_id", "received_at"))
        # One marker row (NULL key) per winning document, so a document with no
        # metric members still replaces its date and records the winner.
        markers = won.select("payload_id", "received_at", "report_date",
                             F.lit(None).cast("string").alias("key"),
                             F.lit(None).cast("long").alias("value_long"),
                             F.lit(None).cast("double").alias("value_double"))
        write_partitions(rows.unionByName(markers).select(
            "key", "value_long", "value_double", "payload_id", "received_at", "report_date"),
            path, "report_date")
    finally:
        parsed.unpersist()
    return decided.select("report_date")


def received_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored metrics of the winning document of every report date."""
    stored = stored_or_empty(spark, os.path.join(store_dir, "received_metrics"),
                              RECEIVED_METRICS_SCHEMA)
    return stored.where(F.col("key").isNotNull()).select(*METRIC_COLUMNS)


def usage_summary_extract(spark: SparkSession, tables_dir: str, start: dt.date | str,
                          end: dt.date | str, store_dir: str) -> DataFrame:
    """Store and return the usage summary of ``start..end``; a rerun replaces that range only."""
    t = read_tables(spark, tables_dir, *USAGE_TABLES)
    summary = usage_summary(t["page_events"], t["feature_events"], t["segment_members"],
                            t["audience_segments"], t["app_pages"], t["feature_groups"], start, end)
    path = os.path.join(store_dir, "usage_summary")
    write_partitions(summary.select("*", day_lit(start).alias("range_start"),
                                    day_lit(end).alias("range_end")),
                     path, ["range_start", "range_end"])
    return (read_partitions(spark, path, USAGE_SUMMARY_SCHEMA)
            .where((F.col("range_start") == day_lit(start)) & (F.col("range_end") == day_lit(end)))
            .select("segment", "measure", "item", "value"))


def daily_report_notify(spark: SparkSession, tables_dir: str, start: dt.date | str,
                        end: dt.date | str, store_dir: str) -> DataFrame:
    """Import received documents, store the usage summary and one report per covered date.

    Returns ``report_date, message`` for every date that has an importable
    document in ``metric_payloads``; the message is read back from the
    stored chat payload.
    """
    covered = upsert_documents(spark, read_table(spark, tables_dir, "metric_payloads"), store_dir)
    usage_summary_extract(spark, tables_dir, start, end, store_dir)
    return store_reports(spark, covered, store_dir).join(covered, "report_date", "left_semi")


def store_reports(spark: SparkSession, covered: DataFrame, store_dir: str) -> DataFrame:
    """Write the reports of the ``covered`` report dates from the stored metrics; return all stored reports."""
    metrics = received_metrics(spark, store_dir).join(covered, "report_date", "left_semi")
    # A covered date whose document holds no metrics still gets a report, all figures 0.
    found = active_user_summary(metrics).withColumn("found", F.lit(True))
    figures = ("total", "total_active_users", "trials_without_coupon", "trials_with_coupon")
    missing = F.col("found").isNull()
    summary = covered.join(found, "report_date", "left").select(
        "report_date",
        *[F.when(missing, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c) for c in figures])
    write_report(report_message(summary), os.path.join(store_dir, "reports"))
    return stored_reports(spark, store_dir)


def stored_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """``report_date, message`` of every stored report."""
    return stored_or_empty(spark, os.path.join(store_dir, "reports"), REPORT_SCHEMA).select(
        "report_date", F.get_json_object("payload", "$.text").alias("message"))


def daily_report_sections(payloads: DataFrame, usage_tables: dict[str, DataFrame], start: dt.date | str) -> DataFrame:
    """The figures behind the full report of every date with a valid document; usage counts from ``start`` through the run date."""
    latest = latest_documents(parse_documents(payloads))
    usage = usage_until_dates(*[usage_tables[name] for name in USAGE_TABLES], start, covered_run_dates(latest))
    return report_sections(document_rows(latest, keep=()), usage)
