import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subtally.sources.tables import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[tuple], columns: list[str] | None = None) -> DataFrame:
    """A small input table with the declared schema of ``table`` (or a subset of its columns)."""
    schema = SCHEMAS[table]
    if columns:
        schema = T.StructType([schema[c] for c in columns])
    return spark.createDataFrame(rows, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)


def rows_of(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
