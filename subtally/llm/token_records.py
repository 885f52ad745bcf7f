"""Token ids in length-delimited binary files, with an index for reading records in any order.

A record is framed by its length (8 bytes), a masked CRC-32 of the length (4),
the data, and a masked CRC-32 of the data (4), all little-endian. The data is
the ``doc_id`` (8 bytes), the width of an id (1), and the ids. A checksum is
masked by rotating it by 15 bits and adding a constant, so that a checksum
over data that holds checksums stays useful.

The index is a Parquet table next to the files. It names only files whose task
has finished, so what a lost task has left behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.llm.files import opened, read_files
from subtally.llm.hashing import small
from subtally.llm.tokens import encoder, with_end

_DATA, _DATA_BYTES = "<qB", 9
_MASK = 0xA282EAD8
_NO_ID = -(1 << 63)
_INDEX = "doc_id long, file string, part int, offset long, n_tokens long"
_BATCH_BYTES = 1 << 24


def masked_checksum(data: bytes) -> int:
    code = zlib.crc32(data)
    return ((code >> 15 | code << 17) + _MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked_checksum(length)) + data + struct.pack("<I", masked_checksum(data))


def unframe(source: pa.NativeFile) -> bytes | None:
    """The data of the next record, or None at the end of the file."""
    head = source.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.pack("<I", masked_checksum(head[:8])) != head[8:]:
        raise ValueError("damaged record length")
    size = struct.unpack_from("<Q", head)[0]
    data = source.read(size + 4)
    if len(data) != size + 4 or struct.pack("<I", masked_checksum(data[:size])) != data[size:]:
        raise ValueError("damaged record")
    return data[:size]


def write_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, add ``end_id``, and write the records under ``path`` in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty, and a row without an id comes first. ``tokenizer`` is the
    file of a byte-level tokenizer that every worker can read.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_written(path, tokenizer, end_id), _INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record begins: ``doc_id``, ``file``, ``part``, ``offset``, ``n_tokens``."""
    return spark.read.schema(_INDEX).parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All records: ``doc_id``, ``start`` (the ids before it in all files), ``ids`` (little-endian unsigned 32-bit).

    A damaged record fails the job with ``ValueError``.
    """
    parts = read_index(spark, path).groupBy("part", "file").agg(F.sum("n_tokens").alias("n_tokens")).orderBy("part").collect()
    before = np.cumsum([0] + [part["n_tokens"] for part in parts]).tolist()

    def read(number: int, file: str) -> Iterator[pa.RecordBatch]:
        start, rows, size = before[number], [], 0
        with opened(file) as source:
            while (data := unframe(source)) is not None:
                doc_id, width = struct.unpack_from(_DATA, data)
                ids = np.frombuffer(data, f"<u{width}", offset=_DATA_BYTES)
                rows.append((None if doc_id == _NO_ID else doc_id, start, ids.astype("<u4").tobytes()))
                start, size = start + len(ids), size + 4 * len(ids)
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)
    return read_files(spark, [part["file"] for part in parts], read, "doc_id long, start long, ids binary")


def read_record(file: str, offset: int) -> tuple[int, np.ndarray]:
    """One record by its place in the index, for shuffled reads: its ``doc_id`` and ids."""
    with opened(file) as source:
        source.seek(offset)
        data = unframe(source)
    doc_id, width = struct.unpack_from(_DATA, data)
    return doc_id, np.frombuffer(data, f"<u{width}", offset=_DATA_BYTES)


def _batch(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def _written(path: str, tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset, target = TaskContext.get().partitionId(), 0, None
        file = f"{path}/data/part-{part:05d}-{uuid.uuid4().hex}.records"
        for batch in small(batches):
            if target is None:
                target = opened(file, write=True)
            offsets = []
            ids, at = with_end(*encoder(tokenizer).encode(batch["text"]), end_id)
            for doc_id, lo, hi in zip(batch["doc_id"].to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                tokens = ids[lo:hi]
                width = 2 if tokens.max() < 1 << 16 else 4
                record = frame(struct.pack(_DATA, _NO_ID if doc_id is None else doc_id, width) + tokens.astype(f"<u{width}").tobytes())
                target.write(record)
                offsets.append(offset)
                offset += len(record)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "file": pa.array([file] * len(batch), pa.string()), "part": pa.array([part] * len(batch), pa.int32()),
                "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(np.diff(at))})
        if target is not None:
            target.close()
    return written
