"""Split Arrow texts into words by byte classes, with A-Z in lower case.

Every separator is an ASCII character, so a UTF-8 buffer can be split byte by
byte as one array operation over all texts of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD, GAP, BREAK = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_classes(gaps: bytes, breaks: bytes) -> np.ndarray:
    """Class of every byte value: ``gaps`` part words, ``breaks`` also end a phrase."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


@dataclass
class PhraseWords:
    """Words of several texts: ``codes`` index ``vocabulary`` in byte order; words of one phrase share ``phrase``."""

    codes: np.ndarray
    vocabulary: pa.Array
    text_of: np.ndarray
    phrase: np.ndarray


def phrase_words(texts: pa.Array, kinds: np.ndarray) -> PhraseWords:
    """All words of ``texts``, which holds no nulls, in order."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return PhraseWords(none, pa.array([], pa.string()), none, none)
    ends = offsets[1:].astype(np.int64) - offsets[0]
    kind = kinds[raw]
    inside = kind == WORD
    opens = np.zeros(len(raw) + 1, bool)  # first bytes of texts
    opens[np.concatenate([[0], ends])] = True
    opens = opens[:-1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | opens[1:]
    starts = np.flatnonzero(first)
    phrase = np.cumsum(opens | (kind == BREAK), dtype=np.int32)[starts]
    lengths = np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int32)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw[inside]]))
    coded = words.dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    by = np.asarray(pc.sort_indices(coded.dictionary))
    rank[by] = np.arange(len(by))
    codes = rank[coded.indices.to_numpy(zero_copy_only=False)] if len(starts) else np.zeros(0, np.int64)
    return PhraseWords(codes, coded.dictionary.take(pa.array(by)), np.searchsorted(ends, starts, side="right"), phrase)
