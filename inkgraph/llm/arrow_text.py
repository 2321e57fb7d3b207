"""Vectorised splitting of Arrow string columns into words.

Python tasks in this package receive Arrow batches. The helpers here cut a
batch into slices of bounded text size, so memory in a task does not depend on
how long the documents are (a single document is always kept whole), and turn
the texts of a slice into one flat array of word codes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
LARGE_SLICE_BYTES = 4_000_000  # for work done once per distinct word of a slice


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` per slice; rows stay whole and in order."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the Python worker lives on after the task


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column with null texts as empty strings."""
    return pc.fill_null(batch.column(column), "")


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)


@dataclass
class Words:
    """Words of several texts: ``codes`` index ``vocabulary``, ``counts`` has the words per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a per-vocabulary figure over the words of each text."""
        running = np.concatenate([[0], np.cumsum(per_word[self.codes])]) if len(self.codes) else np.zeros(1, np.int64)
        ends = np.cumsum(self.counts)
        return running[ends] - running[ends - self.counts]


def split_words(texts: pa.Array) -> Words:
    """Maximal runs of characters other than space and U+0009 to U+000D."""
    parts = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty < 0:
        return Words(codes, coded.dictionary, sizes)
    kept = codes != empty
    text_of = np.repeat(np.arange(len(sizes)), sizes)[kept]
    return Words(codes[kept], coded.dictionary, np.bincount(text_of, minlength=len(sizes)))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the position of its first word."""
    hashes = hash_words(words.vocabulary)[words.codes]
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[k : k + n]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    text_of = words.text_of
    at = np.flatnonzero(text_of[:n] == text_of[size - 1 :])
    return mixed[at], at
