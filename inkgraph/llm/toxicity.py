"""Toxicity scores from a bidirectional recurrent network over text windows.

Each word enters as the mean of learned vectors of its character trigrams, plus
a learned vector of its own and the evidence for it, if it is frequent enough in
the training rows. The evidence is how far its share among documents of either
label differs, in standard errors beyond what chance gives some word of a large
vocabulary. It lets the network learn from few labelled documents.
Gated recurrent units read a window of words in both directions, attention
pools their states, and the pooled state gives the window's logit. A document
scores as its worst window, over all overlapping windows of the whole text.

Training takes at most ``max_rows`` labelled documents, chosen by hash. Labels
belong to documents, so each round trains on the worst window of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from inkgraph.llm.arrow_text import LARGE_SLICE_BYTES, hash_words, slices, split_words, texts_of
from inkgraph.llm.quality_model import labelled_sample
from inkgraph.session import table

WINDOW, STRIDE = 32, 16
INPUT, HIDDEN = 8, 8
TRIGRAMS = 1 << 12
MIN_DOCUMENTS = 4


@dataclass
class Inputs:
    """Texts of a slice as network inputs."""

    codes: np.ndarray  # vocabulary index per word
    counts: np.ndarray  # words per text
    hashes: np.ndarray  # hash per vocabulary entry
    ids: np.ndarray  # known-word id per vocabulary entry, 0 if unknown
    trigrams: np.ndarray  # trigram ids of all vocabulary entries, one after the other
    ends: np.ndarray  # where each entry's trigrams end


def prepare(texts: pa.Array, known: np.ndarray) -> Inputs:
    """Split texts into lower-case words without marks; ``known`` has the sorted hashes of known words."""
    words = split_words(pc.utf8_lower(texts))
    bare = pc.replace_substring_regex(words.vocabulary, r"[^\p{L}\p{N}]+", "").dictionary_encode()
    codes = bare.indices.to_numpy(zero_copy_only=False)[words.codes] if len(words.codes) else words.codes
    hashes = hash_words(bare.dictionary)
    ids = np.zeros(len(hashes), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        ids = np.where(known[at] == hashes, at + 1, 0)
    data = "\n\n".join(["", *bare.dictionary.to_pylist(), ""]).encode()
    letters = np.frombuffer(data, np.uint8).astype(np.int64)
    trigrams = (letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) % TRIGRAMS
    sizes = pc.binary_length(bare.dictionary).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    ends = np.cumsum(sizes)
    return Inputs(codes, words.counts, hashes, ids, trigrams[: ends[-1] if len(ends) else 0], ends)


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window; a text without words has none."""
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    return text, (np.cumsum(counts) - counts)[text] + at, np.minimum(WINDOW, counts[text] - at)


def trigrams_of(x: Inputs, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``x.trigrams`` for vocabulary entries, and how many each has."""
    sizes = np.diff(x.ends, prepend=0)[entries]
    first = x.ends[entries] - sizes
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()), sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class RecurrentNetwork:
    def __init__(self, evidence: np.ndarray, seed: int = 0):
        """``evidence`` has a figure for each known word, in the order of their ids."""
        self.evidence = np.concatenate([[0], evidence]).astype(np.float32)
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5 if len(shape) > 1 else 0.3, shape).astype(np.float32)
        self.w = {
            "word": np.zeros((len(self.evidence), INPUT), np.float32),
            "trigram": rng.normal(0, 0.1, (TRIGRAMS, INPUT)).astype(np.float32), "evidence": draw(INPUT) * 3,
            "forward_in": draw(INPUT, 3 * HIDDEN), "backward_in": draw(INPUT, 3 * HIDDEN),
            "forward": draw(HIDDEN, 3 * HIDDEN), "backward": draw(HIDDEN, 3 * HIDDEN),
            "attention": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.array([-1.0], np.float32),
        }
        self.slope, self.offset = 1.0, 0.0

    def vectors(self, x: Inputs, entries: np.ndarray | None = None) -> np.ndarray:
        """Input vectors of the given vocabulary entries (default: all)."""
        entries = np.arange(len(x.ends)) if entries is None else entries
        if not len(entries):
            return np.zeros((0, INPUT), np.float32)
        at, sizes = trigrams_of(x, entries)
        letters = np.add.reduceat(self.w["trigram"][x.trigrams[at]], np.cumsum(sizes) - sizes) / sizes[:, None]
        ids = x.ids[entries]
        return letters.astype(np.float32) + self.w["word"][ids] + np.outer(self.evidence[ids], self.w["evidence"])

    def _read(self, gates: np.ndarray, recurrent: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each step; ``gates`` is (steps, windows, 3 * HIDDEN)."""
        h, states, saved = np.zeros((gates.shape[1], HIDDEN), np.float32), np.empty((*gates.shape[:2], HIDDEN), np.float32), []
        for t, g in enumerate(gates):
            inner = h @ recurrent
            zr = _sigmoid(g[:, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(g[:, 2 * HIDDEN :] + r * inner[:, 2 * HIDDEN :])
            z = np.where(mask[t][:, None], z, 1)  # past the end of a text the state stays
            if keep:
                saved.append((h, z, r, n, inner[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states, saved

    def _back(self, grads: np.ndarray, saved: list, recurrent: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gate inputs and of the recurrent weights."""
        d_recurrent, dh = np.zeros_like(recurrent), np.zeros_like(grads[0])
        d_gates = np.empty((*grads.shape[:2], 3 * HIDDEN), np.float32)
        for t in range(len(grads) - 1, -1, -1):
            h, z, r, n, inner = saved[t]
            dh = dh + grads[t]
            dn = dh * (1 - z) * (1 - n * n)
            dz = dh * (h - n) * z * (1 - z) * mask[t][:, None]
            dr = dn * inner * r * (1 - r)
            d_gates[t] = np.concatenate([dz, dr, dn], 1)
            d_inner = np.concatenate([dz, dr, dn * r], 1)
            d_recurrent += h.T @ d_inner
            dh = dh * z + d_inner @ recurrent.T
        return d_gates, d_recurrent

    def run(self, vectors: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray | None = None):
        """Logit of each window; with ``labels`` also the gradients of the log loss."""
        w, keep = self.w, labels is not None
        steps = np.arange(WINDOW)[:, None]
        mask = steps < lengths
        words = codes[np.minimum(starts + steps, len(codes) - 1)]
        forward, saved_f = self._read((vectors @ w["forward_in"])[words], w["forward"], mask, keep)
        backward, saved_b = self._read((vectors @ w["backward_in"])[words[::-1]], w["backward"], mask[::-1], keep)
        states = np.concatenate([forward, backward[::-1]], 2)
        share = np.where(mask, states @ w["attention"], -1e9)
        share = np.exp(share - share.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        logits = pooled @ w["out"] + w["bias"]
        if not keep:
            return logits
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_pooled = np.outer(error, w["out"])
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(0))
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * w["attention"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", d_score, states)}
        gates_f, grads["forward"] = self._back(d_states[:, :, :HIDDEN], saved_f, w["forward"], mask)
        gates_b, grads["backward"] = self._back(d_states[::-1, :, HIDDEN:], saved_b, w["backward"], mask[::-1])
        flat, gates_f, gates_b = words[mask], gates_f[mask], gates_b[::-1][mask]
        grads["forward_in"], grads["backward_in"] = vectors[flat].T @ gates_f, vectors[flat].T @ gates_b
        return logits, grads, flat, gates_f @ w["forward_in"].T + gates_b @ w["backward_in"].T

    def worst_windows(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: highest window logit, and that window's start and length (length 0: no words)."""
        text, starts, lengths = windows_of(x.counts)
        vectors, logits = self.vectors(x), np.empty(len(text), np.float32)
        for at in range(0, len(text), 4096):
            part = slice(at, at + 4096)
            logits[part] = self.run(vectors, x.codes, starts[part], lengths[part])
        best, first, size = np.full(len(x.counts), -8, np.float32), np.zeros(len(x.counts), np.int64), np.zeros(len(x.counts), np.int64)
        order = np.lexsort((logits, text))
        last = order[np.flatnonzero(np.diff(text[order], append=-1))]
        best[text[last]], first[text[last]], size[text[last]] = logits[last], starts[last], lengths[last]
        return best, first, size

    def score(self, x: Inputs) -> np.ndarray:
        return _sigmoid(self.slope * self.worst_windows(x)[0].astype(np.float64) + self.offset)

    def train(self, x: Inputs, labels: np.ndarray, rounds: int = 4, updates: int = 80, seed: int = 0) -> None:
        """Adam steps on balanced batches of each document's currently worst window."""
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        sides = [np.flatnonzero((labels == k) & (x.counts > 0)) for k in (0, 1)]
        if not all(map(len, sides)):
            return
        for _ in range(rounds):
            _, first, size = self.worst_windows(x)
            for _ in range(updates):
                rows, step = np.concatenate([rng.choice(s, 48) for s in sides]), step + 1
                words = x.codes[np.minimum(first[rows][:, None] + np.arange(WINDOW), len(x.codes) - 1)]
                used, codes = np.unique(words, return_inverse=True)
                starts = np.arange(len(rows)) * WINDOW
                _, grads, place, d_vectors = self.run(self.vectors(x, used), codes.ravel(), starts, size[rows], labels[rows])
                d_used = np.zeros((len(used), INPUT), np.float32)
                np.add.at(d_used, place, d_vectors)
                grads["word"], grads["trigram"] = np.zeros_like(self.w["word"]), np.zeros_like(self.w["trigram"])
                np.add.at(grads["word"], x.ids[used], d_used)
                grads["word"][0] = 0  # unknown words have only their letters
                grads["evidence"] = self.evidence[x.ids[used]] @ d_used
                at, sizes = trigrams_of(x, used)
                np.add.at(grads["trigram"], x.trigrams[at], np.repeat(d_used / sizes[:, None], sizes, 0))
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    rate = 0.0005 if k in ("word", "trigram") else 0.01  # these could learn single documents by heart
                    self.w[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        self.calibrate(self.worst_windows(x)[0].astype(np.float64), labels)

    def calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        """Fit slope and offset of the final probability by Newton steps on the log loss."""
        inputs, fit = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
        for _ in range(25):
            p = _sigmoid(inputs @ fit)
            slope = inputs.T @ (p - labels) + 1e-2 * (fit - [1, 0])
            fit -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2), slope)
        if np.isfinite(fit).all() and fit[0] > 0:
            self.slope, self.offset = fit


def known_words(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words in at least ``MIN_DOCUMENTS`` texts, and the evidence for each."""
    x = prepare(texts, np.zeros(0, np.uint64))
    if not len(x.codes):
        return np.zeros(0, np.uint64), np.zeros(0)
    size = len(x.ends)
    pairs = np.unique(np.repeat(np.arange(len(x.counts)), x.counts) * size + x.codes)
    seen = np.bincount(pairs % size, minlength=size)
    toxic = np.bincount(pairs % size, weights=labels[pairs // size], minlength=size)
    share = labels.mean()
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    excess = (toxic - seen * share) / spread
    evidence = np.sign(excess) * np.maximum(0, np.abs(excess) - np.sqrt(2 * np.log(size + 1))) / 4
    kept = np.flatnonzero(seen >= MIN_DOCUMENTS)
    hashes, first = np.unique(x.hashes[kept], return_index=True)
    return hashes, np.clip(evidence[kept][first], -2, 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", key: str = "doc_id", text: str = "text", max_rows: int = 6_000) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) of every row of ``docs``.

    Only labels of rows where ``usable`` (over the columns of ``labels``) holds
    are learned. Null texts and texts without words get the lowest score that
    the network gives. With labels of one kind only, the network stays untrained.
    """
    rows = labelled_sample(docs, labels, label, usable, max_rows, key, text).orderBy("text").toArrow().combine_chunks()
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    kinds = rows.column("label").to_numpy() if rows.num_rows else np.zeros(0, np.int64)
    known, evidence = known_words(texts, kinds)
    network = RecurrentNetwork(evidence)
    if rows.num_rows:
        network.train(prepare(texts, known), kinds)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, LARGE_SLICE_BYTES):
            score = network.score(prepare(texts_of(batch, text), known))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(score)], [key, "score"])

    schema = StructType([StructField(key, docs.schema[key].dataType), StructField("score", DoubleType())])
    return docs.select(key, text).mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the keys is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
