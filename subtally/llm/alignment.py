"""Align the tokens that two tokenizers make of the same texts.

A token is known by the byte at which it ends. Where tokens of both kinds end
together, a group of tokens ends. Most groups hold one token of each kind, and
as long as they do, the place of a token in one list of ends differs from that
of its partner by the same shift. Such stretches are jumped over: steps of 1,
2, 4 and so on tokens are compared at the current shift, then shorter steps
again, which finds the end of a stretch by few comparisons. The group that
breaks it is resolved token by token and gives the next shift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import small
from subtally.llm.tokens import TextEncoder, encoder, stretches

_ID_BITS = 20
_ALIGNED = ("doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, "
            "pairs array<long>, links array<int>")


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """The tokens of each text under two tokenizers, and which of them belong together.

    Returns ``doc_id``, the ids ``a_ids`` and ``b_ids``, the number of tokens of
    each kind in each group, ``a_sizes`` and ``b_sizes``, and the pairs of ids
    whose tokens share bytes: ``pairs`` (``pair_of``) and ``links``, how often.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every
    row has a result. The first tokenizer is a byte-level one that gets a space
    in front of the text; the second is a sentencepiece model, which adds that
    space itself. Special tokens in a text are plain text. Texts that are null or
    empty, or that the tokens of one tokenizer do not spell byte for byte, have
    empty lists.
    """
    return docs.select("doc_id", "text").mapInArrow(aligner(byte_tokenizer, piece_tokenizer), _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``pair``, ``count``, and ``best``, whether no id of the first
    tokenizer is linked more often with that id of the second."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "links")).alias("one")).groupBy(F.col("one.pairs").alias("pair")).agg(
        F.sum("one.links").alias("count"))
    highest = F.expr(f"max(count) over (partition by pair & {(1 << _ID_BITS) - 1})")
    return pairs.select("pair", "count", (F.col("count") == highest).alias("best"))


def pair_of(a_id: np.ndarray, b_id: np.ndarray) -> np.ndarray:
    """One number for a pair of ids: the first id in the upper bits, the second in the lower ``_ID_BITS``."""
    return a_id.astype(np.int64) << _ID_BITS | b_id


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of tokens given by their ascending ends; the last ends are equal.

    Returns the number of tokens of both kinds in each group, and the places of
    both tokens of each link, in no particular order.
    """
    a, b, n = a_ends.tolist(), b_ends.tolist(), len(a_ends)
    runs, a_groups, b_groups, a_linked, b_linked = [], [], [], [], []
    i = shift = 0
    while True:
        start, step, longer = i, 1, True
        while step:
            if i + step <= n and a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
            else:
                longer = False
            step = step * 2 if longer else step // 2
        runs.append(i - start)
        if i == n:
            break
        start, j = i, i + shift
        while a[i] != b[j]:
            a_linked.append(i)
            b_linked.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        a_linked.append(i)
        b_linked.append(j)
        i += 1
        a_groups.append(i - start)
        b_groups.append(j + 1 - start - shift)
        shift = j + 1 - i
    irregular = np.cumsum(runs[:-1], dtype=np.int64) + np.arange(len(a_groups))
    a_sizes, b_sizes = (np.ones(sum(runs) + len(a_groups), np.int32) for _ in range(2))
    a_sizes[irregular], b_sizes[irregular] = a_groups, b_groups
    regular = np.ones(len(a_sizes), bool)
    regular[irregular] = False
    one_to_one = [(np.cumsum(sizes, dtype=np.int64) - 1)[regular] for sizes in (a_sizes, b_sizes)]
    return (a_sizes, b_sizes, np.concatenate([one_to_one[0], np.array(a_linked, np.int64)]),
            np.concatenate([one_to_one[1], np.array(b_linked, np.int64)]))


class _Spelling:
    """The bytes of all ids of a tokenizer."""

    def __init__(self, source: TextEncoder):
        pieces = source.vocabulary()
        self.sizes = np.array([len(piece) for piece in pieces])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(pieces), np.uint8)

    def matches(self, ids: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the ids of each text spell it."""
        spelt = np.concatenate([[0], np.cumsum(self.sizes[ids])])[at]
        right = np.diff(spelt) == np.diff(offsets)
        some = ids[np.repeat(right, np.diff(at))]
        same = self._data[stretches(self._starts[some], self.sizes[some])] == data[np.repeat(right, np.diff(offsets))]
        right[np.searchsorted(np.cumsum(np.diff(offsets) * right), np.flatnonzero(~same), "right")] = False
        return right


def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The work of ``align_documents`` within a task, for jobs that sum up its results before they leave the task."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = encoder(byte_tokenizer, True), encoder(piece_tokenizer)
        spellings = [_Spelling(one) for one in encoders]
        for batch in small(batches):
            texts = pc.binary_join_element_wise("", batch["text"].fill_null(""), " ").cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            tokens = [one.encode(texts) for one in encoders]
            used = np.diff(offsets) > 1
            for (ids, at), spelling in zip(tokens, spellings, strict=True):
                used &= spelling.matches(ids, at, data, offsets - offsets[0])
            kept = [ids[np.repeat(used, np.diff(at))].astype(np.int32) for ids, at in tokens]
            a_at, b_at = (np.concatenate([[0], np.cumsum(np.diff(at) * used)]) for _, at in tokens)
            a_sizes, b_sizes, a, b = align(*(np.cumsum(spelling.sizes[ids]) for ids, spelling in zip(kept, spellings, strict=True)))
            group_at = np.searchsorted(np.cumsum(a_sizes), a_at, "right")
            group_at[-1] = len(a_sizes)
            text = np.searchsorted(a_at, a, "right") - 1
            codes = np.sort(text << 2 * _ID_BITS | pair_of(kept[0][a], kept[1][b]))
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            pair_at = np.searchsorted(codes[first], np.arange(len(batch) + 1) << 2 * _ID_BITS)
            columns = [(a_at, kept[0]), (b_at, kept[1]), (group_at, a_sizes), (group_at, b_sizes),
                       (pair_at, codes[first] & (1 << 2 * _ID_BITS) - 1), (pair_at, np.diff(first, append=len(codes)).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values)) for at, values in columns)],
                ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes", "pairs", "links"])
    return aligned


def spelt_groups(aligned: pa.RecordBatch) -> Iterator[str]:
    """The groups of each text in the form ``a1,a2|b1;a3|b2,b3``, with ids in decimal digits."""
    parts = []
    for ids, sizes, mark in (("a_ids", "a_sizes", "|"), ("b_ids", "b_sizes", ";")):
        last = np.cumsum(aligned[sizes].flatten().to_numpy()) - 1
        parts.append((aligned[ids].flatten().to_numpy(), aligned[sizes].flatten().to_numpy(), last, mark))
    (a, a_sizes, a_last, _), (b, b_sizes, b_last, _) = parts
    # Tokens of the first kind stand after all earlier tokens of the second kind, and the other way round.
    a_place = np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)
    b_place = np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[a_place], codes[b_place] = a * 3, b * 3
    codes[a_place[a_last]] += 1
    codes[b_place[b_last]] += 2
    different, which = np.unique(codes, return_inverse=True)
    words = [f"{code // 3}{',|;'[code % 3]}" for code in different.tolist()]
    spelt = [words[k] for k in which.tolist()]
    at = aligned["a_ids"].offsets.to_numpy().astype(np.int64) + aligned["b_ids"].offsets.to_numpy()
    for lo, hi in zip((at[:-1] - at[0]).tolist(), (at[1:] - at[0]).tolist(), strict=True):
        yield "".join(spelt[lo:hi])[:-1]
