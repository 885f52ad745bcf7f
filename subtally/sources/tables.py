"""Declared schemas of the input tables and a reader that applies them.

Every input is read with its declared schema instead of an inferred one, so a
file with an unexpected type fails at the scan rather than deep in a job, and
Parquet column pruning and filter pushdown see exactly the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Names of the precomputed lifetime totals in ``stats_daily``, in report order.
SNAPSHOT_METRICS = (
    "total", "trials", "campaign2025_trials", "revenue30_trials",
    "active_subscriptions", "past_due_subscriptions", "yearly_subscriptions",
    "cancelled_subscriptions", "cancel_after_trial", "cancel_during_trial",
    "ios_first_time_downloads", "ios_total_downloads", "google_play_active_installs",
)

_EVENT_TAIL = (("day", D), ("num_events", L), ("num_minutes", L), ("account_id", S),
               ("user_agent", S), ("loaded_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "stats_daily": _schema(*((name, L) for name in SNAPSHOT_METRICS)),
    "signup_churn": _schema(("email", S), ("status", S), ("status_date", D)),
    "coupon_activity": _schema(("coupon_code", S), ("email", S)),
    "coupon_rates": _schema(("coupon_code", S), ("total_trials", L), ("total_conversions", L),
                            ("percent_converted", T.DecimalType(5, 2))),
    "trial_signups": _schema(("signup_id", L), ("email", S), ("coupon_code", S),
                             ("signup_date", TS)),
    "page_events": _schema(("visitor_id", L), ("page_id", S), *_EVENT_TAIL),
    "feature_events": _schema(("visitor_id", L), ("feature_id", S), *_EVENT_TAIL),
    "segment_members": _schema(("segment_id", S), ("visitor_id", L)),
    "audience_segments": _schema(("segment", S), ("segment_id", S)),
    "app_pages": _schema(("page", S), ("page_id", S)),
    "feature_groups": _schema(("feature_group", S), ("feature_ids", T.ArrayType(S))),
    "metric_payloads": _schema(("payload_id", L), ("received_at", TS), ("body", S)),
}

# Figures as they stood on past days: the tables they come from, with a date.
SCHEMAS["stats_daily_history"] = _schema(("snapshot_date", D), *((name, L) for name in SNAPSHOT_METRICS))
SCHEMAS["coupon_activity_history"] = _schema(("coupon_code", S), ("email", S), ("activity_date", D))
SCHEMAS["coupon_rates_history"] = _schema(("as_of_date", D), *((f.name, f.dataType) for f in SCHEMAS["coupon_rates"].fields))

HISTORY_TABLES = ("stats_daily_history", "signup_churn", "coupon_activity_history", "coupon_rates_history",
                  "trial_signups")
SUBSCRIPTION_TABLES = ("stats_daily", "signup_churn", "coupon_activity", "coupon_rates",
                       "trial_signups")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema, every stored row as stored.

    ``fmt`` is any file source Spark reads with a schema (``parquet``,
    ``json`` for JSON Lines exports, ``orc``); the table is then
    ``<tables_dir>/<name>.<fmt>``.
    """
    path = os.path.join(tables_dir, f"{name}.{fmt}")
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(path)


def read_warehouse_table(spark: SparkSession, url: str, name: str, relation: str,
                         partition_column: str | None = None, lower_bound: int | None = None,
                         upper_bound: int | None = None, num_partitions: int = 1,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` from a JDBC warehouse relation, typed by its declared schema.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that executors run in parallel; the
    declared schema is applied with ``customSchema`` and then selected, so a
    job sees the same columns and types as from files.
    """
    schema = SCHEMAS[name]
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", relation)
              .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                for f in schema.fields)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    table = reader.load()
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
