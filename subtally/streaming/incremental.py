"""Exactly-once incremental aggregation with ``foreachBatch``.

Each micro-batch is reduced to a small partial result (per segment, item and
day, per distinct record, or per day) and stored under ``batch_id=<n>`` with dynamic
partition overwrite. The stream's checkpoint records which input files make up
each batch, so a batch replayed after a stop is the same input and simply
rewrites its own partition: nothing is lost and nothing counts twice. The
current result is the merge of all stored partials, and late or back-filled
rows are counted whenever they arrive, because no watermark drops them.

Inside ``foreachBatch`` a micro-batch is an ordinary DataFrame, so adaptive
execution and the batch plans of the operators apply to it unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtally.sources.sinks import stored_or_empty, write_partitions
from subtally.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, name: str, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``source_dir`` with the declared schema of table ``name``.

    Files are taken oldest first. ``file_glob`` keeps only matching file
    names, so one table can be streamed from a folder that holds several.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``tables_dir``, whether ``<name>.parquet`` is a folder of files or one file.

    The path is a pattern that only the table matches, since Spark takes a plain path for a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{tables_dir}/{name}.parque[t]")


def store_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], state_dir: str,
                   until_caught_up: bool = True) -> None:
    """Run ``stream`` and store ``partial(batch)`` of every micro-batch under ``state_dir``.

    ``state_dir`` holds ``checkpoint/`` and ``partials/``. With
    ``until_caught_up`` the query processes everything available and stops;
    otherwise it keeps running and the call returns at once.
    """
    partials = os.path.join(state_dir, "partials")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_partitions(partial(batch).withColumn("batch_id", F.lit(batch_id).cast("long")),
                         partials, "batch_id")

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    if until_caught_up:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def read_partials(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """All that is stored of the partials; an empty table before the first batch has been stored.

    After a compaction these are the compacted rows and the partials of later batches.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    partials = stored_or_empty(spark, os.path.join(state_dir, "partials"), full)
    through = _compacted_through(spark, state_dir)
    if through is None:
        return partials
    compacted = stored_or_empty(spark, os.path.join(state_dir, "compacted"), full)
    return compacted.where(F.col("batch_id") == through).unionByName(partials.where(F.col("batch_id") > through))


def compact_partials(spark: SparkSession, state_dir: str, schema: T.StructType,
                     merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``merge`` of everything kept so far; later reads take it in place of the partials it holds.

    The merged rows are stored under the number of the last batch in them, and
    count only once that number is noted. A stop before that leaves all reads
    as they were, and the next compaction replaces what is unfinished. A batch
    that is replayed afterwards is already in the merged rows and is not
    read again. The partials stay in place.
    """
    kept = read_partials(spark, state_dir, schema)
    last = kept.agg(F.max("batch_id")).first()[0]
    if last is None or last == _compacted_through(spark, state_dir):
        return
    merged = merge(kept.drop("batch_id")).select(*schema.fieldNames())
    write_partitions(merged.withColumn("batch_id", F.lit(last).cast("long")), os.path.join(state_dir, "compacted"), "batch_id")
    _note_compaction(spark, state_dir, last)


_NOTES = T.StructType([T.StructField("through", T.LongType())])


def _note_compaction(spark: SparkSession, state_dir: str, through: int) -> None:
    spark.range(1).select(F.lit(through).cast("long").alias("through")).write.mode("append").parquet(
        os.path.join(state_dir, "compactions"))


def _compacted_through(spark: SparkSession, state_dir: str) -> int | None:
    """The last batch of the newest finished compaction."""
    return stored_or_empty(spark, os.path.join(state_dir, "compactions"), _NOTES).agg(F.max("through")).first()[0]
