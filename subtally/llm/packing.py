"""Best-fit packing of documents into training sequences of a fixed length.

The plan is made from the number of pieces of each length, not from the pieces
themselves: longest first, each length fills the open sequences that leave the
least room. It is exactly the best-fit-decreasing packing, worked out for whole
groups of equal sequences at once. Pieces then take the planned places of
their length by their rank within it.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import small
from subtally.llm.storage import stored
from subtally.llm.tokens import encoder, stretches, with_end

SEQUENCE_TOKENS = 4096
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each document's tokens go: a row per piece, ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every
    row is packed, also repeated ones and those without an id. A null text is
    empty and takes the place of its end id. Only a document of more than
    ``capacity`` tokens is cut. ``tokenizer`` is a file that every worker can
    read, of a kind that ignores white space.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, end_id, capacity), _PIECES), "pieces")
    return place(pieces, capacity)


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that are ranked within their task and length.

    A frequent length is ranked by many tasks, so none has to hold all of it.
    """
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = F.expr("sum(pieces) over (partition by length order by task) - pieces")
    ranked = pieces.join(by_task.withColumn("before", before).drop("pieces"), ["length", "task"])
    counts = {row["length"]: row["pieces"] for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    ranked = ranked.withColumn("rank", F.col("before") + F.col("rank_in_task")).drop("before", "rank_in_task", "task")
    columns = [c for c in pieces.columns if c not in ("task", "rank_in_task")]
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.select(*columns).dtypes)
    return ranked.select(*columns, "rank").mapInArrow(_placed(plan(counts, capacity)), f"{schema}, sequence_id long, offset long")


def plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Best-fit-decreasing over counts.

    Returns, for each length, rows of (first rank, first sequence, pieces per
    sequence, first offset): from that rank on, pieces fill one sequence after
    another with so many pieces each. There are at most ``capacity`` lengths,
    and each adds a few rows, so the plan does not grow with the corpus.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence and number of sequences
    rooms: list[int] = []
    places, sequences = {}, 0

    def leave(room: int, first: int, number: int) -> None:
        if number and room:
            if not groups[room]:
                bisect.insort(rooms, room)
            groups[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank, rows = counts[length], 0, []
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(room // length, left)
            full = min(number, left // each)
            rows.append((rank, first, each, capacity - room))
            leave(room - each * length, first, full)
            left, rank = left - full * each, rank + full * each
            if full < number and left and left < each:  # the last one is filled in part
                rows.append((rank, first + full, left, capacity - room))
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, number - full)
        places[length] = np.array(rows, np.int64)
    return places


def _pieces(tokenizer: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in small(batches):
            ids, at = with_end(*encoder(tokenizer).encode(batch["text"]), end_id)
            number = -(-np.diff(at) // capacity)
            doc = np.repeat(np.arange(len(batch)), number)
            piece = stretches(np.zeros(len(batch), np.int64), number)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(at)[doc] - start)
            data = memoryview(ids.astype("<u4").tobytes())
            first = 4 * (at[doc] + start)
            codes = [zlib.crc32(data[lo:hi]) for lo, hi in zip(first.tolist(), (first + 4 * length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.searchsorted(length[order], length[order])
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(codes, pa.int64()), pa.array(np.full(len(doc), task, np.int32)), pa.array(rank)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"])
    return pieces


def _placed(places: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(rows):
                    planned = places[int(length[rows[0]])]
                    first_rank, first, each, start = planned[np.searchsorted(planned[:, 0], rank[rows], "right") - 1].T
                    sequence[rows] = first + (rank[rows] - first_rank) // each
                    offset[rows] = start + (rank[rows] - first_rank) % each * length[rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])
    return placed
