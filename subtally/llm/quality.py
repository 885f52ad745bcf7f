"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
documents labelled good (the target), one over the whole corpus (the raw text).
The logarithm of their ratio, taken per word and word pair so that length does
not decide, is a document's weight. Gumbel noise is added to the weights and
the k largest are kept, which samples without replacement in proportion to the
weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import mix, small, windows, words
from subtally.llm.storage import stored

LABELLED_ROWS = 20_000
SHARPNESS = 1000.0
SMOOTHING_TERMS = 10
_SLOTS = 1 << 16
_REPEAT = _SLOTS  # a word that follows itself
_BINS = 4096


@dataclass(frozen=True)
class Resampler:
    """``log_ratio`` by hash slot, and the smallest noisy weight that is kept."""

    log_ratio: np.ndarray
    smallest: float

    def weights(self, texts: pa.Array) -> np.ndarray:
        """``SHARPNESS`` times the mean log ratio of each text's terms; 0 for a text without words."""
        slots, at = _terms(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.log_ratio[slots])])
        return SHARPNESS * (sums[at[1:]] - sums[at[:-1]]) / (at[1:] - at[:-1] + SMOOTHING_TERMS)


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> tuple[Resampler, DataFrame]:
    """Fit the models and choose the sample; also returns ``doc_id``, ``log_weight``, ``noisy_weight`` of every row.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 is good). At most ``labelled_rows`` labels are used, picked by
    hash; the raw model counts the whole corpus. Half of the labels make the
    target model. k is the number of documents on the good side of the weight
    that best divides the other half. Without both good and bad labels there,
    everything is kept.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows).withColumn(
        "fitted", F.expr("xxhash64(doc_id, 1) % 2 = 0"))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    counts = np.zeros((_SLOTS + 1, 2))
    for slot, raw, target in marked.mapInArrow(_counts, "slot int, raw long, target long").groupBy("slot").agg(
            F.sum("raw"), F.sum("target")).collect():
        counts[slot] = raw, target
    smoothed = np.log((counts + 1) / (counts.sum(0) + _SLOTS + 1))
    model = Resampler((smoothed[:, 1] - smoothed[:, 0]).astype(np.float32), -np.inf)
    weights = stored(marked.mapInArrow(
        _weighed(model), "doc_id long, quality int, fitted boolean, log_weight double, noisy_weight double"), "weights")
    labelled = np.array(weights.where("not fitted").select("quality", "log_weight").collect(), float).reshape(-1, 2)
    k = weights.where(F.col("log_weight") >= _dividing_weight(labelled)).count()
    return Resampler(model.log_ratio, kth_largest(weights, "noisy_weight", k)), weights.drop("quality", "fitted")


def select(docs: DataFrame, model: Resampler) -> DataFrame:
    """The rows of ``docs`` that the sample holds, with all their columns. A null or empty text has weight 0."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            noisy = model.weights(batch["text"]) + gumbel(batch["doc_id"])
            yield batch.filter(pa.array(noisy >= model.smallest))
    return docs.mapInArrow(kept, docs.schema)


def gumbel(doc_ids: pa.Array) -> np.ndarray:
    """Standard Gumbel noise that depends on the id only, so a task that runs again draws the same."""
    ids = doc_ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    unit = (mix(ids + np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(12)).astype(np.float64) + 0.5
    return -np.log(-np.log(unit / (1 << 52)))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """A value that k rows reach (more only if equal values meet there), found by narrowing a histogram."""
    value = F.col(column)
    low, high, number = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if k >= number:
        return -np.inf
    if k <= 0:
        return np.inf
    above = 0  # rows over high
    while True:
        slot = F.floor((value - F.lit(low)) / F.lit((high - low) / _BINS or 1.0))
        bins = rows.where(value.between(low, high)).groupBy(slot.alias("slot")).agg(
            F.min(value), F.max(value), F.count(value)).orderBy(F.desc("slot")).collect()
        for _, low, high, number in bins:
            if above + number >= k:
                break
            above += number
        if above + number == k or low == high:
            return low


def _dividing_weight(labelled: np.ndarray) -> float:
    """The weight that divides good from bad labels with the best mean of both rates."""
    ordered = labelled[np.argsort(labelled[:, 1], kind="stable")]
    good, bad = (ordered[:, 0] == 1).sum(initial=0), (ordered[:, 0] != 1).sum(initial=0)
    if not good or not bad:
        return -np.inf
    kept_good = 1 - (np.cumsum(ordered[:, 0] == 1) - (ordered[:, 0] == 1)) / good
    left_bad = (np.cumsum(ordered[:, 0] != 1) - (ordered[:, 0] != 1)) / bad
    return float(ordered[np.argmax(kept_good + left_bad), 1])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of each text's words and word pairs, and where each text's slots start, with the end."""
    codes, at = words(texts, fold=False, only_space=True)
    slots = np.empty((len(codes), 2), np.int64)
    mask = np.uint64(_SLOTS - 1)
    slots[:, 0] = codes & mask
    slots[1:, 1] = windows(codes, 2) & mask
    slots[1:, 1][codes[1:] == codes[:-1]] = _REPEAT
    slots[at[:-1][at[:-1] < len(codes)], 1] = slots[at[:-1][at[:-1] < len(codes)], 0]  # a first word has none before it
    return slots.reshape(-1), 2 * at


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(_SLOTS + 1, np.int64), np.zeros(_SLOTS + 1, np.int64)
    for batch in small(batches):
        slots, at = _terms(batch["text"])
        good = (batch["quality"].fill_null(0).to_numpy() == 1) & batch["fitted"].fill_null(False).to_numpy(zero_copy_only=False)
        raw += np.bincount(slots, minlength=_SLOTS + 1)
        target += np.bincount(slots[np.repeat(good, np.diff(at))], minlength=_SLOTS + 1)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "raw": raw[used], "target": target[used]})


def _weighed(model: Resampler) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            weight = model.weights(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], batch["fitted"], pa.array(weight), pa.array(weight + gumbel(batch["doc_id"]))],
                ["doc_id", "quality", "fitted", "log_weight", "noisy_weight"])
    return weighed
