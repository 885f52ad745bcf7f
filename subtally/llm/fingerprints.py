"""Document fingerprints whose rate of agreement is the generalised Jaccard similarity of the texts.

The terms of a document are its pairs of neighbouring words, weighted by their
counts, and consistent weighted sampling takes ``SAMPLES`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import small, windows, words
from subtally.llm.sampling import sampler

SAMPLES = 128
_DIGITS = 4


def fingerprints(texts: pa.Array) -> pa.Array:
    """A string of ``SAMPLES`` groups of four hexadecimal digits for each text. All texts without words get the same."""
    samples = sampler(SAMPLES)
    codes, at = words(texts)
    pairs = windows(codes, 2)
    out = []
    for lo, hi in zip(at[:-1], at[1:], strict=True):
        terms, counts = np.unique(pairs[lo:hi - 1] if hi - lo > 1 else codes[lo:hi], return_counts=True)
        if len(terms):
            taken = samples.sample(terms, None if counts.max() == 1 else counts)
        else:
            taken = np.zeros(SAMPLES, np.uint64)
        out.append((taken >> np.uint64(48)).astype(">u2").tobytes().hex())
    return pa.array(out, pa.string())


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with fingerprints of text columns in place of the texts: ``columns`` maps a text column to a new name.

    A null text counts as empty. All other columns stay.
    """
    kept = [name for name in docs.columns if name not in columns]
    schema = ", ".join([f"`{name}` {kind}" for name, kind in docs.select(*kept).dtypes] + [f"{new} string" for new in columns.values()])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, next(iter(columns))):
            yield pa.RecordBatch.from_arrays(
                [batch[name] for name in kept] + [fingerprints(batch[name]) for name in columns], kept + list(columns.values()))
    return docs.mapInArrow(added, schema)


def likeness(a: str, b: str) -> Column:
    """The share of samples in which two fingerprint columns agree, from 0 to 1."""
    same = [(F.substring(a, k, _DIGITS) == F.substring(b, k, _DIGITS)).cast("int") for k in range(1, SAMPLES * _DIGITS, _DIGITS)]
    total = same[0]
    for one in same[1:]:
        total = total + one
    return total / F.lit(SAMPLES)
