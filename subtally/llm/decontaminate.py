"""Benchmark decontamination: find test items in documents, also when a few of their words were changed.

An item may differ by ``error_rate`` of its words. It is split into one more
piece than that many errors, so at least one piece is left whole wherever the
item occurs. The pieces found in a document are extended to the item's length
and checked with Myers' bit-parallel edit distance, with words for letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import small, windows, words

ERROR_RATE = 0.1
BLOCK_WORDS = 1_000_000
_ANCHOR_WORDS = 3
_SLOTS = 1 << 20
_UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
             r"|[\x{3000}-\x{303F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")
_MATCHES = "doc_id long, item_id long, start_word long, n_words int, errors int"


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
               min_item_words: int = 1) -> DataFrame:
    """Test items found in documents: ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``errors``.

    There is one row for each document and item, for the closest occurrence
    (the first of several). ``docs`` needs ``doc_id`` and ``text``, ``items``
    needs ``item_id`` and ``text``; other columns are ignored, and null texts
    hold nothing. Case and punctuation don't count. In scripts without spaces,
    each character is a word. Items too short for an error are found where
    they stand word for word. Ordinary text can hold an item of a few words by
    chance; ``min_item_words`` leaves out items of fewer words. The items are sent to all tasks in blocks of at most
    ``BLOCK_WORDS`` words (or one item), with a pass over the documents for each.
    """
    found = docs.sparkSession.createDataFrame([], _MATCHES)
    for block in _blocks(items, min_item_words):
        found = found.union(docs.select("doc_id", "text").mapInArrow(_matches(block, error_rate), _MATCHES))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                      min_item_words: int = 1) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with all their columns."""
    for block in _blocks(items, min_item_words):
        docs = docs.mapInArrow(_clean(block, error_rate), docs.schema)
    return docs


def _blocks(items: DataFrame, min_item_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for item_id, text in items.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        codes, _ = _words(pa.array([text]))
        if len(codes) < max(1, min_item_words):
            continue
        if block and size + len(codes) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, codes))
        size += len(codes)
    if block:
        yield block


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``hashing.words``, with each character of a script without spaces as a word."""
    return words(pc.replace_substring_regex(texts, _UNSPACED, r" \1 "))


def pieces(length: int, errors: int) -> list[tuple[int, int]]:
    """Start and end of ``errors + 1`` pieces of nearly equal length."""
    edges = [length * k // (errors + 1) for k in range(errors + 2)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def allowed_errors(n_words: int, error_rate: float) -> int:
    """The error budget, small enough that every piece keeps the words it is looked up by."""
    return max(0, min(int(n_words * error_rate), n_words // _ANCHOR_WORDS - 1))


class _Item:
    def __init__(self, item_id: int, codes: np.ndarray, errors: int):
        self.item_id, self.codes, self.errors = item_id, codes, errors
        self.places: dict[int, int] = defaultdict(int)
        for at, code in enumerate(codes.tolist()):
            self.places[code] |= 1 << at

    def closest(self, text: list[int]) -> tuple[int, int]:
        """Myers' algorithm: the fewest errors of the item anywhere in ``text``, and where it ends."""
        size = len(self.codes)
        every, last = (1 << size) - 1, 1 << (size - 1)
        up, down, errors, best = every, 0, size, (size, 0)
        for at, code in enumerate(text):
            same = self.places.get(code, 0)
            vertical = same | down
            across = (((same & up) + up) ^ up) | same
            plus, minus = down | ~(across | up) & every, up & across
            errors += bool(plus & last) - bool(minus & last)
            plus, minus = plus << 1, minus << 1
            up, down = (minus | ~(vertical | plus)) & every, plus & vertical & every
            if errors < best[0]:
                best = errors, at + 1
        return best


class _Finder:
    """Finds the items of one block in texts."""

    def __init__(self, block: list[tuple[int, np.ndarray]], error_rate: float):
        self._by_anchor: dict[int, dict[int, list[tuple[_Item, int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, codes in block:
            item = _Item(item_id, codes, allowed_errors(len(codes), error_rate))
            length = min(len(codes), _ANCHOR_WORDS)
            anchors = windows(codes, length).tolist()
            for start, end in pieces(len(codes), item.errors):
                self._by_anchor[length][anchors[start]].append((item, start, end))
        self._looked_up = {length: np.zeros(_SLOTS, bool) for length in self._by_anchor}
        for length, known in self._by_anchor.items():
            self._looked_up[length][self._slots(np.array(list(known), np.uint64))] = True

    @staticmethod
    def _slots(anchors: np.ndarray) -> np.ndarray:
        return (anchors & np.uint64(_SLOTS - 1)).astype(np.int64)

    def find(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int, int]]:
        """By the number of the text and the item's id: errors, first word and number of words of the closest occurrence."""
        codes, at = _words(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for length, known in self._by_anchor.items():
            anchors = windows(codes, length)
            hits = np.flatnonzero(self._looked_up[length][self._slots(anchors)])
            for hit, doc in zip(hits.tolist(), (np.searchsorted(at, hits, "right") - 1).tolist(), strict=True):
                for item, start, end in known.get(int(anchors[hit]), ()):
                    stop = hit + end - start
                    if stop > at[doc + 1] or not np.array_equal(codes[hit:stop], item.codes[start:end]):
                        continue
                    if not item.errors:  # the piece is the whole item
                        best.setdefault((doc, item.item_id), (0, hit - int(at[doc]), len(item.codes)))
                        continue
                    lo = max(int(at[doc]), hit - start - item.errors)
                    hi = min(int(at[doc + 1]), hit - start + len(item.codes) + item.errors)
                    errors, stop = item.closest(codes[lo:hi].tolist())
                    row = errors, max(lo, lo + stop - len(item.codes)) - int(at[doc]), len(item.codes)
                    if errors <= item.errors:
                        best[doc, item.item_id] = min(row, best.get((doc, item.item_id), row))
        return best


def _matches(block: list[tuple[int, np.ndarray]], error_rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(block, error_rate)
        for batch in small(batches):
            doc_ids = batch["doc_id"].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc_ids[doc], "item_id": item_id, "start_word": start, "n_words": size, "errors": errors}
                 for (doc, item_id), (errors, start, size) in finder.find(batch["text"]).items()],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()),
                           ("n_words", pa.int32()), ("errors", pa.int32())]))
    return matches


def _clean(block: list[tuple[int, np.ndarray]], error_rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(block, error_rate)
        for batch in small(batches):
            kept = np.ones(len(batch), bool)
            kept[[doc for doc, _ in finder.find(batch["text"])]] = False
            yield batch.filter(pa.array(kept))
    return clean
