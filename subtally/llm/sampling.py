"""Consistent weighted sampling of the terms of a document.

For each of ``size`` samples every term draws r and c from Gamma(2, 1) and b
from the unit interval, always the same ones for the same term. A term of
weight w gets the level t = floor(ln w / r + b) and the key
ln c - r * (t - b + 1), and the term with the smallest key is taken with its
level. Two documents take the same term and level with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.

The draws are kept in a table of ``TERM_SLOTS`` rows that terms reach by their
hash. A sample still names the whole hash, so terms that share a row are never
taken for one another.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np

from subtally.llm.hashing import mix

TERM_SLOTS = 1 << 15
_ROWS_AT_ONCE = 2048


class WeightedSampler:
    def __init__(self, size: int, seed: int = 7):
        draws = np.random.Generator(np.random.PCG64(seed))
        shape = (TERM_SLOTS, size)
        self.size = size
        self._r = draws.standard_gamma(2.0, shape, np.float32) + np.float32(1e-6)
        self._log_c = np.log(draws.standard_gamma(2.0, shape, np.float32) + np.float32(1e-30))
        self._b = draws.random(shape, np.float32)

    @cached_property
    def _unit(self) -> np.ndarray:
        """The keys at weight 1, whose level is 0."""
        return self._log_c - self._r * (1 - self._b)

    def sample(self, terms: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """One 64-bit value per sample for distinct ``terms`` in ascending order; ``weights`` are 1 if left out."""
        best = np.full(self.size, np.inf, np.float32)
        taken = np.zeros(self.size, np.int64)
        level = np.zeros(self.size, np.float32)
        each = np.arange(self.size)
        for lo in range(0, len(terms), _ROWS_AT_ONCE):
            slots = (terms[lo:lo + _ROWS_AT_ONCE] & np.uint64(TERM_SLOTS - 1)).astype(np.int64)
            if weights is None:
                keys, levels = self._unit.take(slots, 0), None
            else:
                r, b = self._r.take(slots, 0), self._b.take(slots, 0)
                levels = np.log(weights[lo:lo + _ROWS_AT_ONCE].astype(np.float32))[:, None] / r
                levels += b
                np.floor(levels, out=levels)
                b -= levels
                b -= 1
                b *= r
                b += self._log_c.take(slots, 0)
                keys = b
            rows = keys.argmin(0)
            smallest = keys[rows, each]
            better = smallest < best
            best[better] = smallest[better]
            taken[better] = rows[better] + lo
            if levels is not None:
                level[better] = levels[rows, each][better]
        return mix(terms[taken] + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def sampler(size: int) -> WeightedSampler:
    """The sampler of this process; its tables are built once per worker."""
    return WeightedSampler(size)
