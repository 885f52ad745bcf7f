"""Token ids of whole texts, with repeated words encoded once per worker.

Texts are cut in front of white space, where no token of the supported
tokenizers can begin earlier and reach across. The pieces are told apart by a
hash, only the different ones are encoded, and numpy puts their ids together.
The tests compare the ids with those of whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from subtally.llm.hashing import Block

KEPT_WORDS = 1 << 21
_PART_BYTES = 1 << 20
_WHITE = np.array([v in b" \t\n\v\f\r" for v in range(256)])
# White space outside ASCII, as the last two or three bytes before a cut.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_TWO, _THREE = (np.array([int.from_bytes(c) for c in _WIDE_SPACES if len(c) == size]) for size in (2, 3))


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all stretches of a flat array, one stretch after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class TextEncoder:
    """Encodes with a ``tokenizers`` file, or with a sentencepiece file if its name ends in ``.model``.

    The first kind has to split words at white space, and the second may not
    hold pieces with a space after a letter. Special tokens in a text count as
    such, or as ordinary text with ``plain``. Texts for a sentencepiece model
    have to begin with the space that its library otherwise puts in front.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self._model = SentencePieceProcessor(model_file=path)
            self._white, space = _WHITE & (np.arange(256) == ord(" ")), [self._model.piece_to_id("\u2581")]
            self._encoded = lambda texts: [ids or space for ids in self._model.encode([text[1:] for text in texts], num_threads=1)]
        else:
            from tokenizers import Tokenizer

            self._model = Tokenizer.from_file(path)
            self._model.encode_special_tokens = plain
            self._white = _WHITE
            self._encoded = lambda texts: [one.ids for one in self._model.encode_batch_fast(texts, add_special_tokens=False)]
        self._codes = np.zeros(0, np.uint64)  # known pieces in ascending order, with their place in the ids
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids start, with the end. Null is an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        cuts = _cuts(data, offsets, self._white)
        ends = np.append(cuts[1:], len(data))
        edges = [0, *(np.flatnonzero(np.diff(cuts // _PART_BYTES)) + 1).tolist(), len(cuts)]
        found = [self._part(data[cuts[lo]:ends[hi - 1]], cuts[lo:hi] - cuts[lo], ends[lo:hi] - cuts[lo])
                 for lo, hi in zip(edges[:-1], edges[1:], strict=True) if hi > lo]
        ids, sizes = ([np.zeros(0, kind), *(one[k] for one in found)] for k, kind in enumerate((np.uint32, np.int64)))
        at = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.concatenate(ids), at[np.searchsorted(cuts, offsets)]

    def vocabulary(self) -> list[bytes]:
        """The bytes that each id stands for, for byte-level and sentencepiece vocabularies."""
        if hasattr(self._model, "id_to_token"):
            visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves
            others = [value for value in range(256) if value not in visible]
            byte = {chr(value): value for value in visible} | {chr(256 + k): value for k, value in enumerate(others)}
            pieces = map(self._model.id_to_token, range(self._model.get_vocab_size()))
            return [bytes(byte.get(char, 63) for char in piece or "") for piece in pieces]
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if self._model.is_byte(k) else piece.replace("\u2581", " ").encode() for k, piece in enumerate(pieces)]

    def _part(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, and how many each has."""
        codes, first, inverse = np.unique(Block(data).hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._codes, codes)
        known = np.zeros(len(codes), bool)
        known[at < len(self._codes)] = self._codes[at[at < len(self._codes)]] == codes[at < len(self._codes)]
        text, new = data.tobytes(), first[~known]
        encoded = self._encoded([text[lo:hi].decode() for lo, hi in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        ids = np.concatenate([self._ids, np.array([one for ids in encoded for one in ids], np.uint32)])
        piece_start, piece_size = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        piece_start[known], piece_size[known] = self._starts[at[known]], self._sizes[at[known]]
        piece_start[~known], piece_size[~known] = len(self._ids) + np.cumsum(sizes) - sizes, sizes
        if len(self._codes) + len(new) <= KEPT_WORDS:  # the words met first are the frequent ones and stay
            self._codes = np.insert(self._codes, at[~known], codes[~known])
            self._starts = np.insert(self._starts, at[~known], piece_start[~known])
            self._sizes = np.insert(self._sizes, at[~known], sizes)
            self._ids = ids
        return ids[stretches(piece_start[inverse], piece_size[inverse])], piece_size[inverse]


def _cuts(data: np.ndarray, offsets: np.ndarray, is_white: np.ndarray) -> np.ndarray:
    """Where the pieces start: at each text that is not empty, and where white space follows something else."""
    white = is_white[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = white[1:] & ~white[:-1]
    after = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1  # is it white space too that ends there?
    last = data[after - 1] | data[after - 2].astype(np.int64) << 8
    cut[after[np.isin(last, _TWO) | np.isin(last | data[after - 3].astype(np.int64) << 16, _THREE)]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids as ``encode`` returns them, with an end id after each text."""
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder of this process; the file is read once per worker."""
    return TextEncoder(path, plain)
