"""Stored outputs: every table is Parquet or JSON Lines partitioned by its date column.

Writes use dynamic partition overwrite: a run replaces exactly the partitions
(dates) present in what it writes and leaves every other date untouched. The
files of a write become visible only when its job commits, so a run that
stops part-way leaves the previous contents in place and a rerun simply
writes the same partitions again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value_long", T.LongType()),
    T.StructField("value_double", T.DoubleType()), T.StructField("report_date", T.DateType())])


def write_partitions(df: DataFrame, path: str, partition_cols: str | list[str],
                     fmt: str = "parquet") -> None:
    """Replace the partitions that ``df`` holds; keep all others.

    The ``rebalance`` hint clusters rows by partition before writing, so a
    date is written by few tasks into few files, while adaptive execution
    still splits a date that holds far more rows than the others.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (df.hint("rebalance", *cols).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).save(path))


def read_partitions(spark: SparkSession, path: str, schema: T.StructType | str,
                    fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table with its declared schema (partition column included)."""
    return spark.read.format(fmt).schema(schema).load(path)


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; an empty one when nothing is stored there yet. Other errors are raised."""
    try:
        return read_partitions(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Store metrics rows, one partition per report date."""
    write_partitions(metrics.select("key", "value_long", "value_double", "report_date"), path,
                     "report_date")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return stored_or_empty(spark, path, METRICS_SCHEMA).select(
        "report_date", "key", "value_long", "value_double")


def write_metrics_json(docs: DataFrame, path: str) -> None:
    """Store each report date's document as one JSON line under ``report_date=<date>/``."""
    write_partitions(docs.select("json", "report_date"), path, "report_date", fmt="text")


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as ``(report_date, json)``."""
    return read_partitions(spark, path, "value string, report_date date", fmt="text").select(
        "report_date", "value").withColumnRenamed("value", "json")


def stored_dates(spark: SparkSession, path: str, schema: T.StructType = METRICS_SCHEMA,
                 partition_col: str = "report_date") -> set:
    """Dates already stored under ``path``; empty when nothing is stored yet.

    Used to plan a resumed run. The answer is bounded by the number of stored
    dates, and only the partition column is read.
    """
    return {row[0] for row in stored_or_empty(spark, path, schema).select(partition_col).distinct().collect()}


RECEIVED_METRICS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value_long", T.LongType()),
    T.StructField("value_double", T.DoubleType()), T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("report_date", T.DateType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()), T.StructField("received_day", T.DateType())])

REPORT_SCHEMA = T.StructType([T.StructField("payload", T.StringType()),
                              T.StructField("report_date", T.DateType())])

USAGE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("item", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("range_start", T.DateType()), T.StructField("range_end", T.DateType())])

USAGE_FACT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("visitor_id", T.LongType()),
    T.StructField("item_id", T.StringType()), T.StructField("num_events", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("day", T.DateType())])


def write_report(reports: DataFrame, path: str) -> None:
    """Store each report date's message as the chat payload ``{"text": message}``."""
    payload = F.to_json(F.struct(F.col("message").alias("text")))
    write_partitions(reports.select(payload.alias("payload"), "report_date"), path, "report_date")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, REPORT_SCHEMA).select("report_date", "payload")
