"""Remove passages that repeat an earlier document, by relative Lempel-Ziv parsing.

Each document is parsed greedily into factors that were copied from documents
with smaller ids. All documents are the reference, cut into overlapping blocks
around anchors: runs of a few words that have the smallest hash nearby, so
equal passages have equal anchors and blocks wherever they stand. The index
holds the first document of every block and of every anchor.

A block that is found in an earlier document is a factor as a whole. At the
ends of a copied passage blocks are only partly equal. There, the windows
around an anchor that other documents share are looked up one by one, which
finds the exact edges of each factor and windows that cross from one factor
into the next. Factors of at least ``window`` words are removed.

A block or window is compared by two independent 64-bit hashes. All lookups
are grouped before they are joined, so a passage that very many documents
share costs one row per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtally.llm.hashing import Block, mix, small, spaced_words
from subtally.llm.storage import stored

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
_BLOCKS = "doc_id long, text_key long, anchor long, place int, first int, last int, code long, check long"
_WINDOWS = "doc_id long, text_key long, first int, code long, check long"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words that some earlier document also has in a run of at least ``window`` words.

    Words are what stands between ASCII white space, compared as they are.
    Every word goes that is covered by ``window`` successive words which also
    occur in a document with a smaller ``doc_id``, whether or not they stay
    there. ``text`` becomes the words left, joined by one space, and the new
    columns ``n_words`` and ``n_removed`` count all and removed words; a column
    of such a name in ``docs`` is replaced. A null text stays null and has no
    words. Rows without a ``doc_id`` lose no words and take none from others,
    and rows that share one are not compared with each other.
    """
    spans = stored(repeated_spans(docs, window), "spans")
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    others = F.struct(*[c for c in columns if c != "text"]).alias("row")
    rows = docs.select(others, "doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = rows.join(spans, ["doc_id", "text_key"], "left").select("row", "text", "spans")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cut = rows.mapInArrow(_cut, schema)
    return cut.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns], "n_words", "n_removed")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The factors of each document that has any: ``doc_id``, ``text_key`` (hash of the text), and ``spans``.

    ``spans`` lists first and last word places (the last one exclusive) one
    after another; spans may overlap.
    """
    known = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    blocks = stored(known.mapInArrow(_blocks(window), _BLOCKS), "blocks")
    earliest = blocks.groupBy("code", "check").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    known_blocks = stored(blocks.join(earliest.where("earliest < latest").drop("latest"), ["code", "check"], "left").select(
        "doc_id", "text_key", "anchor", "place", "first", "last",
        F.coalesce(F.col("earliest") < F.col("doc_id"), F.lit(False)).alias("copied")), "known-blocks")
    shared = blocks.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    factors = known_blocks.where("copied").select("doc_id", "text_key", F.array("first", "last").alias("span"), F.lit(None).cast("int").alias("place"))
    edges = known_blocks.where("not copied").join(shared, "anchor").select("doc_id", "text_key", F.lit(None).alias("span"), "place")
    parsed = stored(factors.unionByName(edges).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("span")).alias("found"), F.collect_list("place").alias("open")), "parsed")
    unsure = known.join(parsed.where(F.size("open") > 0), ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "found", "open")
    windows = stored(unsure.mapInArrow(_windows(window), _WINDOWS), "windows")
    earliest = windows.groupBy("code", "check").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    edges = windows.join(earliest.where("earliest < latest"), ["code", "check"]).where("earliest < doc_id").select(
        "doc_id", "text_key", F.array(F.col("first"), F.col("first") + window).alias("span"))
    whole = parsed.where(F.size("found") > 0).select("doc_id", "text_key", F.col("found").alias("span"))
    return whole.unionByName(edges).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("span")).alias("spans"))


def anchors(codes: np.ndarray, at: np.ndarray, window: int, length: int) -> np.ndarray:
    """Places where a run of ``length`` words has the smallest hash of all runs in some window within a text.

    ``at`` tells where the texts start in ``codes``, with the end. Every window
    of a text holds at least one anchor, and equal windows hold the same ones.
    """
    n = len(codes) - length + 1
    if len(codes) < window:
        return np.zeros(0, np.int64)
    runs = Block(codes).hashes(np.arange(n), np.arange(n) + length) | np.uint64(1)
    least = _over_runs(runs, window - length + 1, np.minimum)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    least = np.where(text[:len(least)] == text[window - 1:], least, np.uint64(0))  # other windows would leave their text
    padding = np.zeros(window - length, np.uint64)
    return np.flatnonzero(_over_runs(np.concatenate([padding, least, padding]), window - length + 1, np.maximum) == runs)


def _over_runs(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``length`` successive values."""
    done, size = values, 1
    while size < length:
        step = min(size, length - size)
        done = pick(done[:len(done) - step], done[step:])
        size += step
    return done


def _codes(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Two hashes of each stretch of words."""
    return tuple(pa.array(Block(part).hashes(first, last).view(np.int64)) for part in (codes, mix(codes + np.uint64(1))))


def _blocks(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The anchors of each text, and the block around each: all windows that hold the anchor."""
    length = min(ANCHOR_WORDS, window)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            codes, at = spaced_words(batch["text"])
            places = anchors(codes, at, window, length)
            text = np.searchsorted(at, places, "right") - 1
            first = np.maximum(at[text], places - (window - length))
            last = np.minimum(at[text + 1], places + window)
            names = Block(codes).hashes(places, places + length).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), batch["text_key"].take(pa.array(text)), pa.array(names),
                 *[pa.array((part - at[text]).astype(np.int32)) for part in (places, first, last)], *_codes(codes, first, last)],
                ["doc_id", "text_key", "anchor", "place", "first", "last", "code", "check"])
    return blocks


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows that hold one of the anchors in ``open`` and lie in no span of ``found``."""
    length = min(ANCHOR_WORDS, window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            codes, at = spaced_words(batch["text"])
            wanted = np.zeros(len(codes) + 1, np.int32)
            text, places = _places(batch["open"], at)
            np.add.at(wanted, np.maximum(at[text], places - (window - length)), 1)
            np.add.at(wanted, np.minimum(places, at[text + 1] - window) + 1, -1)
            text, edges = _places(batch["found"], at)
            known = np.zeros(len(codes) + 1, np.int32)
            np.add.at(known, edges[::2], 1)
            np.add.at(known, edges[1::2] - window + 1, -1)
            first = np.flatnonzero((np.cumsum(wanted) > 0) & (np.cumsum(known) == 0))
            text = np.searchsorted(at, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), batch["text_key"].take(pa.array(text)),
                 pa.array((first - at[text]).astype(np.int32)), *_codes(codes, first, first + window)],
                ["doc_id", "text_key", "first", "code", "check"])
    return windows


def _places(lists: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each listed place, and the place among the words of all texts."""
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return text, lists.flatten().to_numpy().astype(np.int64) + at[text]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        texts, total, removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = (text or "").encode().split()  # bytes are split at ASCII white space only
            total.append(len(words))
            if spans:
                gone = np.zeros(len(words) + 1, np.int32)
                np.add.at(gone, spans[::2], 1)
                np.add.at(gone, spans[1::2], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
            removed.append(total[-1] - len(words))
            texts.append(None if text is None else b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["row", "text", "n_words", "n_removed"])
