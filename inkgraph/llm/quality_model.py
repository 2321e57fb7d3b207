"""Document quality scores from random-indexing word vectors.

Every word has a fixed sparse random vector derived from its hash. The vector
learned for a word is the sum of the random vectors around its occurrences, so
learning is one pass of additions. A document is the mean of its words'
learned vectors, together with the same for the words' shapes (case, digits and
marks). A two-layer network scores it, and a temperature fitted on rows held
back from training turns the output into a probability.

The vectors are summed over all documents. The network is fitted on at most
``max_rows`` labelled ones, chosen by hash; every document is scored on its whole
text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from inkgraph.llm.arrow_text import LARGE_SLICE_BYTES, Words, hash_words, slices, split_words, texts_of
from inkgraph.session import cut_lineage, table

SLOTS = 1 << 14  # words share a slot by hash; shapes have as many slots of their own
SIZE = 32
REACH = 2
BLOCKS = 16  # parts in which the sums of all tasks are added up


def random_vectors() -> np.ndarray:
    """A fixed sparse vector of four signs per slot."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((2 * SLOTS, SIZE), np.float32)
    rows = np.arange(2 * SLOTS)[:, None]
    vectors[rows, rng.integers(0, SIZE, (2 * SLOTS, 4))] = rng.choice([-0.5, 0.5], (2 * SLOTS, 4))
    return vectors


def word_slots(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word's letters and slot of its shape."""
    letters = pc.utf8_lower(pc.replace_substring_regex(vocabulary, r"[^\p{L}\p{N}]+", ""))
    shape = vocabulary
    for pattern, mark in ((r"\p{Lu}{2,}", "AA"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, mark)
    slot = lambda words: (hash_words(words) >> np.uint64(20)).astype(np.int64) % SLOTS
    return slot(letters), SLOTS + slot(shape)


def context_sums(words: Words) -> np.ndarray:
    """Per slot, the sum of the random vectors of neighbouring words and shapes."""
    index, owner = random_vectors(), words.text_of
    columns = np.argsort(index == 0, axis=1, kind="stable")[:, :4]  # where the signs of a slot stand
    signs = np.take_along_axis(index, columns, axis=1)
    sums = np.zeros(2 * SLOTS * SIZE)
    for slots in word_slots(words.vocabulary):
        at = slots[words.codes]
        for step in range(1, REACH + 1):
            same = owner[step:] == owner[:-step]
            left, right = at[:-step][same], at[step:][same]
            for word, other in ((left, right), (right, left)):
                for k in range(4):
                    sums += np.bincount(word * SIZE + columns[other, k], weights=signs[other, k], minlength=len(sums))
    return sums.reshape(-1, SIZE).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean learned vectors of a text's words and shapes, the share of distinct words and the log length."""
    words, n = split_words(texts), len(texts)
    filled = np.flatnonzero(words.counts)
    out = np.zeros((n, 2 * SIZE + 2), np.float32)
    if len(filled):
        starts = (np.cumsum(words.counts) - words.counts)[filled]
        for part, slots in enumerate(word_slots(words.vocabulary)):
            per_word = vectors[slots]
            for first in range(0, SIZE, 8):  # a few columns at a time keep the gathered block small
                picked = per_word[:, first : first + 8][words.codes]
                out[filled, part * SIZE + first : part * SIZE + first + 8] = np.add.reduceat(picked, starts)
        out[:, : 2 * SIZE] /= np.maximum(words.counts, 1)[:, None]
        distinct = np.unique(words.text_of * len(words.vocabulary) + words.codes) // len(words.vocabulary)
        out[:, -2] = np.bincount(distinct, minlength=n) / np.maximum(words.counts, 1) ** 0.9
        out[:, -1] = np.log1p(words.counts)
    return out


class TwoLayerNetwork:
    """One hidden layer, trained by Adam on the log loss; ``score`` gives calibrated probabilities."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = features.mean(0), features.std(0) + 1e-6
        self.temperature = 1.0
        n_in = features.shape[1]
        self.weights = [rng.normal(0, n_in**-0.5, (n_in, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        order = rng.permutation(len(labels))
        held, used = order[: len(order) // 5], order[len(order) // 5 :]
        x, y = (features - self.mean) / self.spread, labels.astype(float)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(epochs):
            used = rng.permutation(used)
            for at in range(0, len(used), 64):
                rows, step = used[at : at + 64], step + 1
                w1, b1, w2, b2 = self.weights
                h = np.maximum(x[rows] @ w1 + b1, 0)
                error = (_sigmoid(h @ w2 + b2) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (h > 0)
                for w, g, (m, v) in zip(self.weights, (x[rows].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits = self._logits(features[held])
            losses = {t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).sum() for t in np.geomspace(0.25, 16, 49)}
            self.temperature = min(losses, key=losses.get)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(features) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled keys, chosen by the hash of the key.

    Keys with conflicting labels take the larger one; null labels are ignored.
    """
    chosen = labels.where(usable & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(max_rows)
    # At most max_rows keys of a few bytes.
    found = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key)
    return cut_lineage(found.dropDuplicates([key]).select("text", "label"))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Learned vector of every slot, from the words of all ``docs``.

    Each task sends one table of sums, whatever its share of the corpus, and each
    part of these tables is added up in a task of its own.
    """
    part_rows = 2 * SLOTS // BLOCKS

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * SLOTS, SIZE), np.float32)
        for batch in slices(batches, "text", LARGE_SLICE_BYTES):
            total += context_sums(split_words(texts_of(batch, "text")))
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(total, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
                part = np.frombuffer(zlib.decompress(sums.as_py()), np.float32)
                totals[block] = totals.get(block, np.zeros(len(part))) + part
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "sums"])

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(summed, "block int, sums binary")
    vectors = np.zeros((BLOCKS, part_rows, SIZE))
    for row in parts.repartition(BLOCKS, "block").mapInArrow(added, "block int, sums binary").collect():
        vectors[row.block] = np.frombuffer(row.sums).reshape(part_rows, SIZE)
    vectors = vectors.reshape(2 * SLOTS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def fit(sample: DataFrame, vectors: np.ndarray) -> TwoLayerNetwork:
    """The network for (text, label) rows."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [r.tobytes() for r in document_vectors(batch.column("text"), vectors)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], ["features", "label"])

    # A few hundred bytes for each of the sampled documents.
    rows = sample.mapInArrow(described, "features binary, label int").orderBy("features").collect()
    if not rows:
        rows = [{"features": np.zeros(2 * SIZE + 2, np.float32).tobytes(), "label": k} for k in (0, 1)]
    features = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    return TwoLayerNetwork(features, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", key: str = "doc_id", text: str = "text", max_rows: int = 12_000) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) of every row of ``docs``.

    Only labels of rows where ``usable`` (over the columns of ``labels``) holds
    are learned. Null texts count as empty; both get a score. Without any
    labels the score says nothing but stays within 0 and 1.
    """
    vectors = word_vectors(docs, text)
    network = fit(labelled_sample(docs, labels, label, usable, max_rows, key, text), vectors)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, LARGE_SLICE_BYTES):
            score = network.score(document_vectors(texts_of(batch, text), vectors))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(score.astype(np.float64))], [key, "score"])

    schema = StructType([StructField(key, docs.schema[key].dataType), StructField("score", DoubleType())])
    return docs.select(key, text).mapInArrow(scored, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the keys is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
