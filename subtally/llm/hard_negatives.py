"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are scored against all anchors, a block of rows against a block of anchors
at a time, and each pair of blocks keeps only the rows that can still count:
the best positives, and for each positive the best negatives in its window.
What is left is shuffled by anchor and sorted within partitions by (anchor,
descending score, id). One pass over that stream opens a window at each
positive and emits the negatives that fall into open windows, so no anchor's
rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from subtally.llm.files import opened
from subtally.llm.storage import stored

ROWS_AT_ONCE, ANCHORS_AT_ONCE, ANCHORS_PER_FILE = 1 << 15, 1 << 7, 1 << 16
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor_id long, score long, vec_id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` rows of other labels.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored. ``is_anchor`` tells which rows are
    anchors. A score is the inner product of vectors whose components are
    ``floor(scale * x)``, so it is an exact integer, which has to fit a long.
    Higher scores come first, then smaller ids. A negative's score is at most
    the positive's and at least ``least_percent`` percent of it.

    Rows with a null id, label, vector or component, or with a component that is
    not finite, take no part. Of rows with the same id one counts, the least by
    label and vector. Missing components of shorter vectors are zeros. Anchors
    without positives or negatives have no rows in the result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    levels = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), levels.alias("levels"), is_anchor.alias("anchor"))
    rows = stored(known.groupBy("vec_id").agg(F.min(F.struct("label", "levels", "anchor")).alias("row")).select(
        "vec_id", "row.*"), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    files = 1 + anchors.count() // ANCHORS_PER_FILE
    best = W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = _scored(rows, stored(anchors.coalesce(files), "anchors"), positives, None)
    found = stored(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("scores"))
    near = _scored(rows, stored(anchors.join(wanted, "vec_id").coalesce(files), "anchors"), negatives, least_percent)

    keys = found.withColumn("negative", F.lit(0)).unionByName(near.withColumn("negative", F.lit(1)))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.rdd.map(lambda row: ((row.anchor_id, -row.score, row.negative, row.vec_id), None)).repartitionAndSortWithinPartitions(
        partitions, lambda key: portable_hash(key[0]))
    emitted = in_order.mapPartitions(lambda part: emit((key for key, _ in part), negatives, least_percent))
    return vectors.sparkSession.createDataFrame(emitted, _RESULT, verifySchema=False)


def emit(keys: Iterator[tuple[int, int, int, int]], negatives: int, least_percent: int) -> Iterator[tuple[int, ...]]:
    """Negatives of each positive from keys (anchor, minus score, 0 for a positive or 1 for a negative, id) in ascending order.

    At equal scores positives come first, so that their windows are open.
    """
    for anchor, stream in groupby(keys, lambda key: key[0]):
        windows: list[list[int]] = []  # id, score and number of negatives so far
        for _, below, negative, row in stream:
            if not negative:
                windows.append([row, -below, 0])
                continue
            windows = [window for window in windows if window[2] < negatives and -100 * below >= least_percent * window[1]]
            for window in windows:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], -below


def _scored(rows: DataFrame, anchors: DataFrame, count: int, least_percent: int | None) -> DataFrame:
    """The best ``count`` rows for each anchor in each block of rows.

    These are positives or, with ``least_percent``, the negatives in the
    window of each of the anchor's ``scores``. Each task reads the stored
    anchors block by block, so its memory does not depend on their number.
    """
    files = anchors.inputFiles()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ids, order = np.unique(block["vec_id"].to_numpy(), return_index=True)
            labels, levels = block["label"].to_numpy()[order], _matrix(block["levels"])[order]
            for file in files:
                for some in pq.ParquetFile(opened(file)).iter_batches(ANCHORS_AT_ONCE):
                    own = some["vec_id"].to_numpy()
                    scores = inner_products(_matrix(some["levels"]), levels)
                    same = some["label"].to_numpy()[:, None] == labels
                    if least_percent is None:
                        row, column = first_places(scores, same & (own[:, None] != ids), count)
                    else:
                        row, column = _in_windows(scores, ~same, some["scores"].to_pylist(), count, least_percent)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[row]), pa.array(scores[row, column]), pa.array(ids[column])], ["anchor_id", "score", "vec_id"])
    return rows.select("vec_id", "label", "levels").mapInArrow(scored, _FOUND)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(levels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    if isinstance(levels, pa.ChunkedArray):
        levels = levels.combine_chunks()
    sizes = np.diff(levels.offsets.to_numpy())
    out = np.zeros((len(levels), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = levels.flatten().to_numpy()
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two integer matrices, in floating point where that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)


def first_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first ``count`` allowed places of each row, by descending score, then column."""
    if scores.shape[1] > count:
        least = np.partition(np.where(allowed, scores, _NONE), -count, 1)[:, -count, None]
        allowed = allowed & (scores >= least)
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, ~scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _in_windows(scores: np.ndarray, allowed: np.ndarray, tops: list[list[int]], count: int, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that come first in any window: at most a top, and at least ``least_percent`` percent of it."""
    found = []
    for k in range(max(map(len, tops), default=0)):
        some = np.array([at for at, own in enumerate(tops) if k < len(own)])
        top = np.array([tops[at][k] for at in some])
        least = np.array([-(-least_percent * int(score) // 100) for score in top])
        part = scores[some]
        row, column = first_places(part, allowed[some] & (part <= top[:, None]) & (part >= least[:, None]), count)
        found.append(some[row] * scores.shape[1] + column)
    places = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
    return np.divmod(places, scores.shape[1])
