"""Binary files that tasks write and read directly, in any store that pyarrow reaches by URI."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def opened(path: str, write: bool = False) -> pa.NativeFile:
    """Open a file; a new one gets its folders too."""
    store, name = fs.FileSystem.from_uri(path)
    if not write:
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def read_files(spark: SparkSession, paths: list[str], read: Callable[[int, str], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``read(number, path)`` yields, with a task for each file."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield from read(number, paths[number])
    return spark.range(0, len(paths), 1, max(1, len(paths))).mapInArrow(rows, schema)
