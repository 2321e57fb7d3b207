"""Pack tokenised documents into fixed-length training sequences.

A sequence has several capacities at once: tokens, number of document pieces
and attention cost (the sum of squared piece lengths). Each piece goes to the
open sequence that it fits under every capacity and that it fills best, judged
by the weighted norm of what would be left, or by the weighted dot product of
piece and free space.

Each task packs the documents of its own partition as they stream through, so
nothing is shuffled and no group of documents has to meet in one task. Only the
free capacities of open sequences stay in memory. A partition leaves a few
sequences partly filled; with the usual partition sizes that is far below one
percent of all sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm.arrow_text import slices, texts_of
from inkgraph.llm.wordwise import SLICE_BYTES, load_tokenizer
from inkgraph.session import table


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence. The defaults let only the token limit bind."""

    tokens: int = 1024
    pieces: int = 1024
    attention: int = 1024 * 1024
    rule: str = "norm"  # or "dot"
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)


class VectorBestFit:
    """Open sequences of one partition and the choice among them."""

    def __init__(self, capacity: Capacity, first_id: int):
        self.full = np.array([capacity.tokens, capacity.pieces, capacity.attention], np.int64)
        self.scale = np.sqrt(np.array(capacity.weights)) / self.full
        self.rule = capacity.rule
        self.free = np.zeros((64, 3), np.int64)
        self.ids = np.zeros(64, np.int64)
        self.n = 0
        self.next_id = first_id

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of ``length`` tokens."""
        item = np.array([length, 1, length * length], np.int64)
        if (item > self.full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        left = self.free[: self.n] - item
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if self.rule == "norm":
                score = ((left[fits] * self.scale) ** 2).sum(axis=1)
            else:
                score = -((self.free[fits] * self.scale) @ (item * self.scale))
            at = int(fits[np.argmin(score)])
        else:
            if self.n == len(self.ids):
                self.free, self.ids = np.concatenate([self.free, self.free * 0]), np.concatenate([self.ids, self.ids * 0])
            at = self.n
            self.free[at], self.ids[at] = self.full, self.next_id
            self.n, self.next_id = self.n + 1, self.next_id + 1
        sequence, offset = int(self.ids[at]), int(self.full[0] - self.free[at, 0])
        self.free[at] -= item
        if not self.free[at].all():  # full: the last open sequence takes its place
            self.n -= 1
            self.free[at], self.ids[at] = self.free[self.n], self.ids[self.n]
        return sequence, offset


def cut(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of ``counts`` tokens into pieces: document, start in it, length.

    A document of up to ``size`` tokens is one piece. Of a longer one, all
    pieces but the first have ``size`` tokens. A document without tokens has none.
    """
    pieces = -(-counts // size)
    doc = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = counts - (pieces - 1) * size
    start = np.where(number == 0, 0, first[doc] + (number - 1) * size)
    return doc, start, np.where(number == 0, first[doc], size)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: Capacity = Capacity(), text: str = "text", key: str = "doc_id", low_memory: bool = False) -> DataFrame:
    """One row per piece: ``key``, piece, start, length, ids, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers. Every document ends in ``end_id``, so an empty or null text is a
    piece of one token. Repeated rows are packed once each. Other columns of
    ``docs`` are ignored. Sequence ids are unique but not consecutive.
    ``low_memory`` takes smaller slices of text and frees the tokenizer's word
    cache after each task, for sessions whose other jobs need that memory.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids binary, sequence_id long, offset long"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        open_sequences = VectorBestFit(capacity, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, text, SLICE_BYTES // 4 if low_memory else SLICE_BYTES):
            ids, counts = tokenizer.encode(texts_of(batch, text), end_id)
            doc, start, length = cut(counts, capacity.tokens)
            sequence, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
            for i in np.argsort(-length, kind="stable"):
                sequence[i], offset[i] = open_sequences.place(int(length[i]))
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            blobs = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            number = np.arange(len(doc)) - np.searchsorted(doc, doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), blobs, pa.array(sequence), pa.array(offset)],
                [key, "piece", "start", "length", "ids", "sequence_id", "offset"],
            )
        if low_memory:
            tokenizer.forget()

    return docs.select(key, text).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file, end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
