"""Language identification by compression.

Each language has a dictionary of raw text. A passage compresses best with the
dictionary whose words and endings it shares, so the language that gives the
fewest bytes over all passages of a text is chosen. Where the second best comes
close, the choice is marked as unreliable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.hashing import small

SAMPLE_ROWS = 400
SAMPLE_CHARS = 400
PASSAGE_BYTES = 4096
MIN_MARGIN = 0.02
UNDETERMINED = "und"
# Short matches count, as texts are short and words recur in parts.
_SEARCH = {"min_match": 4, "strategy": zstandard.STRATEGY_LAZY, "search_log": 4, "hash_log": 17, "chain_log": 17, "window_log": 19}


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """A dictionary for each ``lang``, of a stretch of text from about ``sample_rows`` documents each.

    ``docs`` needs ``doc_id`` (only to pick rows), ``text`` and ``lang``. Null
    texts and languages are left out.
    """
    known = docs.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, number in counts.items() for x in (lang, sample_rows / number)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    stretches = defaultdict(set)
    middle = F.greatest(F.lit(1), (F.length("text") - SAMPLE_CHARS) / 2 + 1).cast("int")
    for lang, text in known.where(drawn < share[F.col("lang")]).select("lang", F.lower(F.substr("text", middle, F.lit(SAMPLE_CHARS)))).collect():
        stretches[lang].add(text)
    return {lang: "\n".join(sorted(texts)).encode() for lang, texts in sorted(stretches.items())}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id``, ``lang`` (the best), ``score`` (0 to 1) and ``reliable`` for every row of ``docs``.

    The score grows with the margin, the share of bytes that the best language
    saves over the second best. A margin under ``min_margin`` is not reliable. A
    text that is null or has no letter is ``und`` with score 0. Equal sizes go
    to the first language by name.
    """
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = list(dictionaries)
        compressors = [_compressor(dictionaries[lang]) for lang in langs]
        for batch in small(batches):
            found, margins = [], []
            for text in batch["text"].to_pylist():
                if not langs or not text or not any(map(str.isalpha, text)):
                    found.append(UNDETERMINED)
                    margins.append(0.0)
                    continue
                sizes = _sizes(text.lower().encode(), compressors)
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min(initial=np.inf)
                found.append(langs[best])
                margins.append(1.0 if second == np.inf else 1 - sizes[best] / second)
            margin = np.array(margins)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(margin / (margin + min_margin)), pa.array(margin >= min_margin)],
                ["doc_id", "lang", "score", "reliable"])
    return docs.select("doc_id", "text").mapInArrow(identified, "doc_id long, lang string, score double, reliable boolean")


@lru_cache(maxsize=256)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(write_content_size=False, **_SEARCH)
    raw.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)


def _sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Compressed bytes of the whole text by language, passage by passage, so that it can't serve as its own dictionary."""
    passages = [text[at:at + PASSAGE_BYTES] for at in range(0, len(text), PASSAGE_BYTES)]
    return np.array([sum(len(one.compress(passage)) for passage in passages) for one in compressors], float)
