"""Hashes of the words and byte n-grams in a batch of texts, computed with numpy over the UTF-8 bytes.

A byte b at position i adds b * P**i to a running sum modulo 2**64. The hash of
the bytes s..e is the difference of two sums, times P**-s, so it does not
depend on where the bytes stand. No string objects are made for the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
BATCH_BYTES = 1 << 21
_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)


def _separators(only_space: bool) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    values = np.arange(256)
    if only_space:
        return values > 32
    letters = [chr(v).isalnum() for v in range(128)]
    return np.array(letters + [True] * 128)


_NOT_WHITE_SPACE = np.array([v not in b" \t\n\v\f\r" for v in range(256)])
_IN_WORD = {False: _separators(False), True: _separators(True)}
_LOWER = np.array([ord(chr(v).lower()) if v < 128 else v for v in range(256)], np.uint8)


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can pick a bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def small(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, since hashes take several times the room of their text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // BATCH_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and where each starts, with the end. Null is empty."""
    texts = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), *pa.array(["", "\n"], pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def folded(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for the accented letters of Latin-1."""
    lower = _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    lower[upper] += 0x20
    return lower


class Block:
    """Some of the bytes, with hashes of any stretch of them."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(17, int(len(data)).bit_length())
        self._inverse = _powers(_P_INVERSE, size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_P, size)[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def words(texts: pa.Array, fold: bool = True, only_space: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start, with the end.

    Words are runs of letters and digits, in lower case with ``fold``; with
    ``only_space`` they are what stands between white space.
    """
    return _hashed(texts, fold, _IN_WORD[only_space])


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``words``, for what stands between ASCII white space, in its own case."""
    return _hashed(texts, False, _NOT_WHITE_SPACE)


def _hashed(texts: pa.Array, fold: bool, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    found, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, part, starts, ends in _blocks(data, in_word):
        found.append(Block(folded(part) if fold else part).hashes(starts, ends))
        starts_at.append(starts + lo)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets)


def subwords(texts: pa.Array, sizes: range) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The byte n-grams of all words, with a mark at both ends of a word.

    Returns pairs of arrays (the number of the word, the hash of the n-gram),
    some words at a time, and where each text's words start, with the end.
    """
    data, offsets = text_bytes(texts)
    in_word = _IN_WORD[False]
    blocks = [(lo, part, starts, ends) for lo, part, starts, ends in _blocks(data, in_word)]
    at = np.searchsorted(np.concatenate([np.zeros(0, np.int64)] + [starts + lo for lo, _, starts, _ in blocks]), offsets)

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        before = 0
        for _, part, starts, ends in blocks:
            marked = np.full(len(part) + 1, 32, np.uint8)
            marked[1:] = np.where(in_word[part], folded(part), 32)
            block = Block(marked)
            for size in sizes:
                number = np.maximum(0, ends - starts + 3 - size)  # the word and its marks hold so many
                word = np.repeat(np.arange(len(starts)), number)
                first = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(number) - number, number)
                yield word + before, block.hashes(first, first + size)
            before += len(starts)
    return found(), at


def _blocks(data: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of about BLOCK_BYTES that cut no word: where they start, their bytes, and the starts and ends of words."""
    lo, size = 0, len(data)
    while lo < size:
        hi = min(size, lo + BLOCK_BYTES)
        while in_word[data[hi - 1]]:
            gaps = np.flatnonzero(~in_word[data[hi:hi + 4096]])
            hi = hi + int(gaps[0]) + 1 if len(gaps) else hi + 4096
        part = data[lo:hi]
        inside = np.zeros(len(part) + 1, np.int8)
        inside[1:] = in_word[part]
        edges = inside[1:] - inside[:-1]
        yield lo, part, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        lo = hi


def windows(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` codes that follow one another."""
    out = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for k in range(length):
        out = out * np.uint64(_P) + codes[k:k + len(out)]
    return mix(out)
