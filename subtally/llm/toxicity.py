"""Toxicity scores from subword embeddings.

A passage of a few words is the mean of the vectors of all its character
n-grams, and a linear softmax over that mean tells whether it is toxic. The
vectors and the softmax are trained together. As vectors belong to n-grams, a
misspelt or unseen word is judged by the parts that it shares with known ones.
A document is as toxic as its worst passage, so its length does not dilute the
score.

Labels can also be given the other way round, so that passages mark the
documents with label 0 and those with label 1 are the ones without any. If the
first reading tells little about documents that it has not seen, this one is
trained too, and taken if it clearly fits them better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import small, subwords
from subtally.llm.storage import stored

TRAINING_ROWS = 3000
PASSAGE_WORDS = 4
_SIZES = range(3, 8)
_SLOTS = 1 << 16  # n-grams are kept as 16-bit numbers
_AT_ONCE = 1 << 16
_DIMENSIONS = 8
_LEAST_SLOPE = 0.1  # of the logit of a probability, for one standard deviation of a document's logit
_EPOCHS, _RATE, _BATCH = 8, 0.3, 1024


@dataclass(frozen=True)
class Classifier:
    """``ngram`` holds the share of each n-gram in the logit of a passage.

    ``scale`` and ``shift`` turn a document's largest logit into the logit of its
    probability. ``scale`` is negative if passages mark the documents that are not toxic.
    """

    ngram: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The largest logit of any passage of each text; minus infinity without words."""
        found, at = subwords(texts, _SIZES)
        sums, counts = np.zeros(at[-1] + 1), np.zeros(at[-1] + 1)
        for word, code in found:
            slot = (code & np.uint64(_SLOTS - 1)).astype(np.int64)
            if len(word):
                lo = word[0]
                number = np.bincount(word - lo)
                counts[lo + 1:lo + 1 + len(number)] += number
                sums[lo + 1:lo + 1 + len(number)] += np.bincount(word - lo, self.ngram[slot])
        sums, counts = np.cumsum(sums), np.cumsum(counts)
        first = np.arange(at[-1])
        last = np.minimum(first + PASSAGE_WORDS, np.repeat(at[1:], np.diff(at)))
        first = np.maximum(np.minimum(first, last - PASSAGE_WORDS), np.repeat(at[:-1], np.diff(at)))
        logit = (sums[last] - sums[first]) / np.maximum(1, counts[last] - counts[first])
        out = np.full(len(texts), -np.inf)
        some = np.flatnonzero(np.diff(at))
        if len(some):
            out[some] = np.maximum.reduceat(logit, at[some])
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic.

        A text without words has no passage that marks it: it gets the lowest
        probability, or the highest if passages mark the others.
        """
        logits = self.logits(texts)
        some = np.isfinite(logits)
        without = float(self.scale < 0) if self.scale else _sigmoid(self.shift)
        return np.where(some, _sigmoid(self.scale * np.where(some, logits, 0) + self.shift), without)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Train on at most ``rows`` toxic and as many other documents, picked by hash.

    What one kind leaves free goes to the other. Scores are probabilities at
    the share of toxic ones among all labelled documents.
    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1). Null labels and texts are left out. Without both kinds
    of labels, every score is the share of toxic ones (0 without labels).
    """
    usable = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    known = stored(usable.select("doc_id").join(known, "doc_id").distinct(), "labelled")
    number = {0: 0, 1: 0} | dict(known.groupBy("toxic").count().collect())
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max(rows, 2 * rows - number[1 - kind])) for kind in (1, 0)]
    texts = usable.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sample = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows).select("text", "toxic").toArrow().combine_chunks()
    toxic = sample["toxic"].to_numpy().astype(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return Classifier(np.zeros(_SLOTS), 0.0, 30.0 if toxic.sum() else -30.0)
    model = fit(pa.concat_arrays(sample["text"].chunks), toxic)
    odds, drawn = number[1] / number[0], toxic.sum() / (len(toxic) - toxic.sum())
    return replace(model, shift=model.shift + np.log(odds / drawn))


def fit(texts: pa.Array, toxic: np.ndarray) -> Classifier:
    """Train on texts in memory; the last quarter sets which label passages mark, and how logits become probabilities."""
    cut = len(texts) * 3 // 4
    passages = _Passages(texts[:cut])

    def reading(marked: int) -> tuple[float, Classifier]:
        ngram = _trained(passages, toxic[:cut] == marked)
        logit = np.maximum(Classifier(ngram).logits(texts[cut:]), -50)
        scale, shift = _calibrated(logit, toxic[cut:] == marked)
        sign = 1 if marked else -1
        return _loss(scale * logit + shift, toxic[cut:] == marked), Classifier(ngram, sign * scale, sign * shift)

    loss, model = reading(1)
    share = np.clip(toxic[cut:].mean(), 1e-9, 1 - 1e-9)
    if loss < _loss(np.full(len(texts) - cut, np.log(share / (1 - share))), toxic[cut:] == 1) / 2:  # than without looking at the texts
        return model
    other_loss, other = reading(0)
    return other if other_loss < loss - 1 else model


def _trained(passages: _Passages, marked: np.ndarray) -> np.ndarray:
    """The share of each n-gram in the logit of a passage, where the ``marked`` texts hold a passage that others do not."""
    draws = np.random.default_rng(11)
    vectors = draws.normal(0, 0.1, (_SLOTS, _DIMENSIONS))
    softmax = draws.normal(0, 1, _DIMENSIONS)
    bias, moved = 0.0, np.full(_SLOTS, 1e-12)
    for epoch in range(_EPOCHS):
        target, weight = passages.targets(marked, vectors @ softmax, epoch)
        used = draws.permutation(np.flatnonzero(weight))
        for lo in range(0, len(used), _BATCH):
            some = used[lo:lo + _BATCH]
            slots, owner, share = passages.ngrams(some)
            logit = np.bincount(owner, (vectors @ softmax)[slots] * share, len(some)) + bias
            wrong = (_sigmoid(logit) - target[some]) * weight[some] / weight[some].sum()
            pull = np.bincount(slots, wrong[owner] * share, _SLOTS)
            moved += pull * pull  # rare n-grams take larger steps
            step = vectors.T @ pull
            vectors -= np.outer(_RATE * pull / np.sqrt(moved), softmax)
            softmax = softmax - _RATE * step
            bias -= _RATE * wrong.sum()
    return vectors @ softmax


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every row of ``docs``, null and empty texts too."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "toxicity"])
    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, toxicity double")


class _Passages:
    """The n-grams of the training texts by passage. A passage belongs to one text."""

    def __init__(self, texts: pa.Array):
        text_of, sizes, slots, before = [], [], [], 0
        for some in small([pa.RecordBatch.from_arrays([texts], ["text"])]):  # only two bytes an n-gram are kept
            found, at = subwords(some["text"], _SIZES)
            text = np.repeat(np.arange(len(some)), np.diff(at))
            within = (np.arange(at[-1]) - at[:-1][text]) // PASSAGE_WORDS
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (within[1:] != within[:-1])
            passage = (np.cumsum(new) - 1).astype(np.int32)
            pairs = [(passage[word], code.astype(np.uint16)) for word, code in found]
            if pairs:
                owner, codes = (np.concatenate(part) for part in zip(*pairs, strict=True))
                slots.append(codes[np.argsort(owner, kind="stable")])
                sizes.append(np.bincount(owner, minlength=int(new.sum())))
                text_of.append(text[new] + before)
            before += len(some)
        self._text, sizes = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (text_of, sizes))
        self._slots = np.concatenate([np.zeros(0, np.uint16), *slots])
        self._at = np.concatenate([[0], np.cumsum(sizes)])

    def _logits(self, ngram: np.ndarray) -> np.ndarray:
        """The mean over the n-grams of each passage."""
        out = np.zeros(len(self._text))
        for lo in range(0, len(out), _AT_ONCE):
            edges = self._at[lo:lo + _AT_ONCE + 1]
            values = ngram[self._slots[edges[0]:edges[-1]]]
            out[lo:lo + _AT_ONCE] = np.add.reduceat(values, edges[:-1] - edges[0]) / np.diff(edges)
        return out

    def ngrams(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots of the passages' n-grams, the place of their passage in ``passages``, and their share of it."""
        size = self._at[passages + 1] - self._at[passages]
        owner = np.repeat(np.arange(len(passages)), size)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        return self._slots[self._at[passages][owner] + inner], owner, 1 / size[owner]

    def targets(self, marked: np.ndarray, ngram: np.ndarray, epoch: int) -> tuple[np.ndarray, np.ndarray]:
        """A label and a weight for each passage.

        A marked text is known to hold a passage that marks it, not which one. At
        first all of its passages count a little; later only the one with the
        largest logit does, as the vectors then see it.
        """
        inside = marked[self._text]
        weight = np.ones(len(self._text))
        if epoch >= 3:
            order = np.lexsort((-self._logits(ngram), self._text))
            largest = order[np.flatnonzero(np.diff(self._text[order], prepend=-1))]
            weight[inside] = 0
            weight[largest[inside[largest]]] = 1
        weight[inside] *= (~inside).sum() / max(1.0, weight[inside].sum())
        return inside.astype(np.float64), weight


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _loss(logit: np.ndarray, labels: np.ndarray) -> float:
    """How badly the logits predict the labels: the negative log-likelihood."""
    return float(np.logaddexp(0, np.where(labels, -logit, logit)).sum())


def _calibrated(logit: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on one number, by Newton's method, with a little shrinkage.

    A few labels can happen to go against the number. The slope stays above zero
    then, so that the probabilities still rank the texts.
    """
    middle, spread = logit.mean(), logit.std() or 1.0
    inputs = np.stack([(logit - middle) / spread, np.ones(len(logit))], 1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        chance = _sigmoid(inputs @ found)
        slope = inputs.T @ (chance - labels) + 0.1 * found
        found = found - np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2), slope)
    slope = max(found[0], _LEAST_SLOPE) / spread
    return slope, found[1] - slope * middle
