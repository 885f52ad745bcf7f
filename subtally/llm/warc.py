"""Web archives (WARC 1.1, a gzip member per record): a writer that stores equal payloads once, and a reader that
recovers what follows a damaged record.

The reader checks each record's framing and payload digest. After a failed
check it looks for the next gzip member or version line that begins a valid
record, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.llm.files import opened, read_files
from subtally.llm.storage import stored

_ID = "urn:record:"
_CHUNK = 1 << 16
_BATCH_BYTES = 1 << 24
_BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
RECORDS = pa.schema([
    ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("target_uri", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("file", pa.string()), ("offset", pa.int64()), ("end", pa.int64()), ("problem", pa.string())])
_SCHEMA = ("record_id long, record_type string, refers_to long, target_uri string, payload binary, payload_bytes long,"
           " payload_digest string, file string, offset long, end long, problem string")


def write_archives(records: DataFrame, path: str, smallest_shared: int = 0) -> list[str]:
    """Write ``record_id`` (long), ``target_uri``, ``payload`` (binary) as archives under ``path``; returns the files.

    Of equal payloads of at least ``smallest_shared`` bytes, the record with the
    largest id is a response and the others are revisits of it. Other columns
    are ignored, a null payload is empty, and a null address is left out. Rows
    with the same id and payload are each written. Rows without an id are
    written as responses without a number.
    """
    rows = records.select("record_id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = stored(rows.where(F.octet_length("payload") >= smallest_shared).groupBy("digest").agg(
        F.max("record_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "originals")
    refers_to = F.when(F.col("record_id") != F.col("original"), F.col("original"))
    written = stored(rows.join(shared, "digest", "left").select(
        "record_id", "target_uri", F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        F.octet_length("payload").alias("payload_bytes"), "digest", refers_to.alias("refers_to")).mapInArrow(
        lambda batches: _written(batches, path), "file string"), "archives")
    return [row["file"] for row in written.collect()]


def read_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of ``files`` and the stretches of bytes that hold none.

    A record has a null ``problem``. A gap has only ``file``, ``offset``, ``end`` and ``problem``.
    """
    return read_files(spark, files, lambda _, file: _read(file), _SCHEMA)


def record(record_id: int | None, target_uri: str | None, payload: bytes | None, payload_bytes: int, digest: str,
           refers_to: int | None) -> bytes:
    """One record as a gzip member. The HTTP header keeps the length of a payload that is not repeated."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{'' if record_id is None else record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    if target_uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", target_uri))
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _written(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    target, file = None, f"{path}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
    for batch in batches:
        if target is None:
            target = opened(file, write=True)
        for row in batch.to_pylist():
            digest = base64.b32encode(bytes.fromhex(row.pop("digest"))).decode()
            target.write(record(digest=digest, **row))
    if target is not None:
        target.close()
        yield pa.RecordBatch.from_pydict({"file": [file]})


class _Damaged(Exception):
    pass


def _member(source: pa.NativeFile, offset: int) -> tuple[bytes, int]:
    """The bytes of the record at ``offset``, packed or plain, and where it ends."""
    source.seek(offset)
    start = source.read(_CHUNK)
    if start[:3] == b"\x1f\x8b\x08":
        unpack, out, data, end = zlib.decompressobj(31), [], start, offset
        while not unpack.eof:
            if not data:
                raise _Damaged("cut off")
            try:
                out.append(unpack.decompress(data))
            except zlib.error as error:
                raise _Damaged("bad compression") from error
            end += len(data) - len(unpack.unused_data)
            data = b"" if unpack.eof else source.read(_CHUNK)
            if not out[0].startswith(b"WARC/1."[:len(out[0])]):
                raise _Damaged("no version line")
        return b"".join(out), end
    while (head := start.find(b"\r\n\r\n")) < 0 and start.startswith(b"WARC/1.") and (more := source.read(_CHUNK)):
        start += more
    if not start.startswith(b"WARC/1.") or head < 0:
        raise _Damaged("no record begins here")
    if _runs_on(start[:head]):
        raise _Damaged("bad framing")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)\r\n", start[:head + 2])
    length = head + 8 + int(size[1]) if size else 0
    start += source.read(max(0, length - len(start)))
    return start[:length], offset + length


def _runs_on(head: bytes) -> bool:
    """Whether a plain header was cut off and goes on with the next record's. An address may hold a version's text itself."""
    rest = re.sub(rb"(?im)^warc-target-uri:.*$", b"", head)
    return b"WARC/1." in rest[1:] or len(re.findall(rb"(?im)^warc-type:", rest)) > 1


def _parsed(data: bytes) -> dict[str, object]:
    head, _, block = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/1.") or not length.isdecimal() or block[int(length):] != b"\r\n\r\n":
        raise _Damaged("bad framing")
    http, _, payload = block[:int(length)].partition(b"\r\n\r\n")
    if not http.startswith(b"HTTP/"):
        http, payload = b"", block[:int(length)]
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-type")
    whole = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if kind != "revisit" and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise _Damaged("payload digest differs")
    number = {name: re.fullmatch(rf"<{_ID}(-?\d+)>", fields.get(name, "")) for name in ("warc-record-id", "warc-refers-to")}
    record_id, refers_to = (int(found[1]) if found else None for found in number.values())
    return {"record_id": record_id, "record_type": kind, "refers_to": refers_to, "target_uri": fields.get("warc-target-uri"),
            "payload": None if kind == "revisit" else payload, "payload_digest": digest or None,
            "payload_bytes": int(whole[1]) if whole and kind == "revisit" else len(payload)}


def _candidates(source: pa.NativeFile, offset: int, size: int) -> Iterator[int]:
    """``offset``, then the places after it that look like the beginning of a record."""
    yield offset
    offset += 1
    while offset < size:
        source.seek(offset)
        data = source.read(_CHUNK + 6)
        for found in _BEGINNING.finditer(data):
            if found.start() < _CHUNK:
                yield offset + found.start()
        offset += _CHUNK


def _read(file: str) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    with opened(file) as source:
        size, offset = source.size(), 0
        while offset < size:
            problem, gap = None, offset
            for at in _candidates(source, offset, size):
                try:
                    data, end = _member(source, at)
                    found = _parsed(data) | {"file": file, "offset": at, "end": end}
                except _Damaged as error:
                    problem = problem or str(error)
                    continue
                break
            else:
                found, at, end = None, size, size
            if at > gap:
                rows.append({"file": file, "offset": gap, "end": at, "problem": problem})
            if found:
                rows.append(found)
                held += len(data)
            offset = end
            if held > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS)
                rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS)
