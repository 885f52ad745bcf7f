"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtally.session import fresh_dir

_made: set[str] = set()  # folders that this process has written and not deleted
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    This computes an intermediate result once, cuts its lineage, and keeps it
    available when executors are lost. The shuffle files behind it are deleted
    as soon as it is written, so that only one step's files fill the disks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_path = path
    _made.add(path)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``stored`` once all that is computed from them is stored itself."""
    for table in tables:
        path = table.stored_path
        if path in _made:
            _made.remove(path)
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
