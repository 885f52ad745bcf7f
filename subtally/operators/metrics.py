"""The dated key/value metrics set and its flat JSON documents.

``metrics`` is a long table ``(report_date, key, value_long, value_double)``,
unique on ``(report_date, key)``. Rates (keys ending ``_conversion_rate``) use
``value_double``, every other figure ``value_long``; a row with both NULL is
a key present with a null value, which differs from a missing key.

A document is one flat JSON object per report date: ``report_date`` as
``MM/DD/YYYY`` plus one member per key, written as an integer, a number or
``null``. Documents are built with Spark's variant type, which keeps the
number kind of every member and writes nulls instead of dropping them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit, parse_report_label, report_date, report_label
from subtally.functions.keys import RATE_SUFFIX
from subtally.operators.churn import churn_columns
from subtally.operators.coupons import flatten_coupon_keys
from subtally.operators.signups import flatten_period_keys

METRIC_COLUMNS = ("report_date", "key", "value_long", "value_double")
REPORT_DATE_MEMBER = "report_date"


def _long_rows(df: DataFrame, source_rank: int) -> DataFrame:
    cols = df.columns
    return df.select(
        "report_date", "key",
        (F.col("value_long") if "value_long" in cols else F.lit(None)).cast("long").alias("value_long"),
        (F.col("value_double") if "value_double" in cols else F.lit(None)).cast("double").alias(
            "value_double"),
        F.lit(source_rank).alias("source_rank"))


def churn_keys(churn: DataFrame, ids: tuple[str, ...] = ()) -> DataFrame:
    """Churn count columns as ``(key, value_long)`` rows, keeping the ``ids`` columns."""
    return churn.unpivot(list(ids), churn_columns(), "key", "value_long")


def merge_metric_sources(*sources: DataFrame) -> DataFrame:
    """Stack dated key/value sources; for a repeated ``(report_date, key)`` the later source wins."""
    stacked = None
    for rank, source in enumerate(sources):
        rows = _long_rows(source, rank)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    best = F.max_by(F.struct("value_long", "value_double"), F.col("source_rank")).alias("v")
    return (stacked.groupBy("report_date", "key").agg(best)
            .select("report_date", "key", "v.value_long", "v.value_double"))


def metrics_flatten(snapshot_keys: DataFrame, churn: DataFrame, conversion: DataFrame,
                    periods: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Merge snapshot keys, the churn row, coupon conversion rows and signup periods for run date D.

    Every row is dated D - 1 day. Gives 37 + 4 keys per coupon code, or 24 +
    4 per code when the snapshot has no row.
    """
    day = report_date(day_lit(as_of))

    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn("report_date", day)

    return merge_metric_sources(dated(snapshot_keys), dated(churn_keys(churn)),
                                dated(flatten_coupon_keys(conversion)),
                                dated(flatten_period_keys(periods)))


def metrics_flatten_dated(snapshot_keys: DataFrame, churn_history: DataFrame,
                          coupon_keys: DataFrame, period_history: DataFrame) -> DataFrame:
    """``metrics_flatten`` for many run dates at once; every source carries its run date as ``as_of``."""
    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn("report_date", report_date(F.col("as_of"))).drop("as_of")

    return merge_metric_sources(dated(snapshot_keys), dated(churn_keys(churn_history, ("as_of",))), dated(coupon_keys),
                                dated(flatten_period_keys(period_history, ids=("as_of",))))


def on_every_date(keys: DataFrame, dates: Column) -> DataFrame:
    """Keys that carry no date, repeated for each run date of the constant array ``dates``."""
    return keys.select(F.explode(dates).alias("as_of"), *keys.columns)


def metrics_reconcile(received: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every figure on which two sets of metrics disagree, with both values.

    ``difference`` is ``not_received`` or ``not_recomputed`` for a key that one
    side lacks, else ``changed``. NULL equals NULL and differs from every
    number.
    """
    keys = ["report_date", "key"]
    sides = {"received": received, "recomputed": recomputed}
    a, b = (side.select(*keys, F.col("value_long").alias(f"{name}_long"), F.col("value_double").alias(f"{name}_double"),
                        F.lit(True).alias(f"in_{name}")) for name, side in sides.items())
    changed = ~(F.col("received_long").eqNullSafe(F.col("recomputed_long")) & F.col("received_double").eqNullSafe(F.col("recomputed_double")))
    difference = (F.when(F.col("in_received").isNull(), "not_received").when(F.col("in_recomputed").isNull(), "not_recomputed")
                  .when(changed, "changed"))
    return a.join(b, keys, "full").withColumn("difference", difference).where(F.col("difference").isNotNull()).select(
        *keys, "difference", "received_long", "received_double", "recomputed_long", "recomputed_double")


def metric_value(value_long: Column, value_double: Column) -> Column:
    """A metric as a variant: the long, else the double, else a JSON null."""
    return F.coalesce(value_long.cast("variant"), value_double.cast("variant"),
                      F.parse_json(F.lit("null")))


def metrics_to_documents(metrics: DataFrame) -> DataFrame:
    """One ``(report_date, json)`` row per report date.

    The keys of one date are gathered into one map; their number is bounded
    by the metric names and coupon codes, not by the input tables.
    """
    member = F.struct("key", metric_value(F.col("value_long"), F.col("value_double")))
    head = F.create_map(F.lit(REPORT_DATE_MEMBER),
                        report_label(F.col("report_date")).cast("variant"))
    return (metrics.groupBy("report_date")
            .agg(F.map_from_entries(F.collect_list(member)).alias("members"))
            .select("report_date", F.to_json(F.map_concat(head, "members")).alias("json")))


# --- reading documents -------------------------------------------------------------

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL(")


def _is_int64(value: Column, kind: Column) -> Column:
    as_long = F.try_variant_get(value, "$", "bigint")
    as_double = F.try_variant_get(value, "$", "double")
    whole = (kind.isin(*_INTEGRAL)
             | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))
             | (kind.isin("DOUBLE", "FLOAT") & (F.floor(as_double) == as_double)))
    return as_long.isNotNull() & whole


def _value_fails(key: Column, value: Column) -> Column:
    kind = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    finite = ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    allowed = F.when(key.endswith(RATE_SUFFIX), _is_number(kind) & finite).otherwise(
        _is_int64(value, kind))
    return ~(F.is_variant_null(value) | F.coalesce(allowed, F.lit(False)))


def parse_documents(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Payloads with ``members`` (map of key to variant), ``report_date`` and ``reason``.

    ``reason`` is NULL for an importable document, else the first failing check:

    * ``malformed`` - the body is not one complete JSON object;
    * ``missing_report_date`` - no ``report_date`` member, or it is null;
    * ``bad_report_date`` - not a MM/DD/YYYY string naming a real date;
    * ``bad_value`` - another member is neither a number nor null, or is not a
      64-bit integer under a key that does not end in ``_conversion_rate``.

    The body is parsed with a trailing ``,0`` inside a JSON array, and again
    inside an object. Text after the body, which a lenient parser would skip,
    breaks one of the two.
    """
    body = F.col(body_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    enclosed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')))
    members = F.when((F.size(items) == 2) & enclosed.isNotNull(), F.try_variant_get(F.get(items, 0), "$", "map<string,variant>"))
    # A generator, unlike a projection, is not copied into later filters, so each body is parsed once.
    parsed = payloads.withColumn("members", F.explode(F.array(members)))
    rd_value = F.col("members")[REPORT_DATE_MEMBER]
    rd_text = F.when(F.schema_of_variant(rd_value) == "STRING",
                     F.try_variant_get(rd_value, "$", "string"))
    others = F.map_filter("members", lambda k, v: k != F.lit(REPORT_DATE_MEMBER))
    bad_value = F.exists(F.map_entries(others), lambda e: _value_fails(e["key"], e["value"]))
    parsed = parsed.withColumn("report_date", parse_report_label(rd_text))
    reason = (F.when(F.col("members").isNull(), F.lit("malformed"))
              .when(rd_value.isNull() | F.is_variant_null(rd_value), F.lit("missing_report_date"))
              .when(F.col("report_date").isNull(), F.lit("bad_report_date"))
              .when(bad_value, F.lit("bad_value")))
    return (parsed.withColumn("reason", reason)
            .withColumn("members", F.when(F.col("reason").isNull(), others))
            .withColumn("report_date", F.when(F.col("reason").isNull(), F.col("report_date"))))


def document_rows(parsed: DataFrame, keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """Members of importable documents as ``(..., report_date, key, value_long, value_double)``."""
    value = F.col("value")
    is_rate = F.col("key").endswith(RATE_SUFFIX)
    return (parsed.where(F.col("reason").isNull())
            .select(*keep, "report_date", F.explode("members").alias("key", "value"))
            .select(*keep, "report_date", "key",
                    F.when(~is_rate, F.try_variant_get(value, "$", "bigint")).alias("value_long"),
                    F.when(is_rate, F.try_variant_get(value, "$", "double")).alias("value_double")))


def metrics_from_documents(payloads: DataFrame) -> DataFrame:
    """Members of every importable payload.

    Columns: ``payload_id``, ``report_date``, ``key``, ``value_long``, ``value_double``.
    """
    return document_rows(parse_documents(payloads))


def read_metrics_json(payloads: DataFrame) -> DataFrame:
    """Per payload: ``valid``, and for valid ones the report date and number of metric keys."""
    parsed = parse_documents(payloads)
    valid = F.col("reason").isNull()
    return parsed.select("payload_id", valid.alias("valid"), "report_date",
                         F.when(valid, F.size("members")).cast("int").alias("n_keys"))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be imported, with the first reason each fails."""
    return parse_documents(payloads).where(F.col("reason").isNotNull()).select(
        "payload_id", "received_at", "reason")


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Per report date the importable payload received last, ties to the larger ``payload_id``.

    The documents are read once, and each task passes on one document per date.
    """
    valid = parsed.where(F.col("reason").isNull())
    latest = F.max_by(F.struct("payload_id", "received_at", "members", "reason"), F.struct("received_at", "payload_id"))
    return valid.groupBy("report_date").agg(latest.alias("latest")).select("report_date", "latest.*")


def metrics_document_upsert(payloads: DataFrame) -> DataFrame:
    """The metrics of the latest importable document of every report date."""
    return document_rows(latest_documents(parse_documents(payloads)), keep=()).select(*METRIC_COLUMNS)


def documents_to_metrics(docs: DataFrame) -> DataFrame:
    """Parse exported ``(report_date, json)`` documents back into metrics rows."""
    parsed = parse_documents(docs.withColumnRenamed("report_date", "exported_date"), "json")
    return document_rows(parsed, keep=()).select(*METRIC_COLUMNS)
