"""Near-duplicate documents by Jaccard similarity of word shingles.

Each document is the set of its distinct five-word shingles. A global order of
all shingles gives every document a first shingle; two similar documents often
share it, dissimilar ones rarely do. Candidates must share the first shingle
under every one of ``ORDERS`` independent orders at once, in at least one of
``TRIALS`` such groups of orders. A pair exactly at the similarity of 0.8 passes
a group with probability ``0.8 ** 4`` and is missed by all of them with
probability below 1e-11. Every candidate is then verified on the full texts.

Documents with equal shingle sets are one class from the start. Among classes,
links are found in two steps so that a large group of near copies never expands
into all its pairs. First every class is compared with the centre of each group
of candidates it is in, the class that shares the most first shingles with
others. What links to a centre is in its component. A class that does not link
can still link to other candidates around that centre, but not if too many of
its shingles occur in none of them; so only the few classes that pass this
exact count are compared with the others around their centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm.arrow_text import hash_words, slices, split_words, texts_of, window_hashes
from inkgraph.llm.columns import filtered_aside
from inkgraph.session import cut_lineage, table

SHINGLE = 5
ORDERS, TRIALS = 4, 48
PERCENT = 80
_SEEDS = np.random.default_rng(20).integers(1, 2**32, (TRIALS, ORDERS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and their number per text.

    Words are runs of non-white-space with A-Z in lower case. A text of one to
    four words has one shingle, the whole sequence; a text without words none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, at = window_hashes(words, SHINGLE)
    owner = words.text_of[at] if len(at) else at
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        starts = np.cumsum(words.counts) - words.counts
        spelled = [" ".join(words.vocabulary.take(pa.array(words.codes[starts[i] : starts[i] + words.counts[i]])).to_pylist()) for i in short]
        hashes, owner = np.concatenate([hashes, hash_words(pa.array(spelled))]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def first_shingles(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and trial: its first shingles under the trial's orders."""
    filled = counts > 0
    keys = np.zeros((len(counts), TRIALS), np.uint64)
    if not len(hashes):
        return keys
    starts = (np.cumsum(counts) - counts)[filled]
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for trial, seeds in enumerate(_SEEDS):
        key = np.full(len(starts), trial + 1, np.uint64)
        for seed in seeds:
            rank = (low * seed) ^ high
            rank *= np.uint32(0x85EBCA6B)
            rank ^= rank >> np.uint32(15)
            rank *= seed
            first = np.minimum.reduceat(rank, starts).astype(np.uint64)
            key = (key ^ first) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        keys[filled, trial] = key
    return keys


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, text_a and text_b (identity of the text), set_a and set_b (of the shingle set), n_shingles, keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, counts = shingle_sets(texts_of(batch, text))
            keys, n = first_shingles(hashes, counts).astype(np.int64), len(counts)
            sums = np.zeros((2, n), np.uint64)
            filled = np.flatnonzero(counts)
            if len(filled):
                starts = (np.cumsum(counts) - counts)[filled]
                sums[0, filled] = np.add.reduceat(hashes, starts)
                sums[1, filled] = np.add.reduceat((hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB), starts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * TRIALS, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("text_a"), batch.column("text_b"), *map(pa.array, sums.astype(np.int64)), pa.array(counts.astype(np.int64)), lists],
                [key, "text_a", "text_b", "set_a", "set_b", "n_shingles", "keys"],
            )

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, text_a long, text_b long, set_a long, set_b long, n_shingles long, keys array<long>"
    return _with_identity(docs.select(key, text), text).mapInArrow(sketched, schema)


def _with_identity(docs: DataFrame, text: str) -> DataFrame:
    """Add two independent 64-bit hashes that together identify a text."""
    return docs.withColumn("text_a", F.xxhash64(text)).withColumn("text_b", F.xxhash64(F.lit(1), F.reverse(text)))


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare pairs (a, b) of classes: linked, size (of b) and own (shingles of b that a lacks)."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "other"):
            sets = []
            for column in ("text", "other"):
                coded = batch.column(column).dictionary_encode()
                hashes, counts = shingle_sets(coded.dictionary)
                ends = np.cumsum(counts)
                each = [hashes[e - c : e] for e, c in zip(ends, counts)]
                sets.append([each[i] for i in coded.indices.to_pylist()])
            own = [np.setdiff1d(y, x, assume_unique=True) for x, y in zip(*sets)]
            sizes = [(len(x), len(y), len(y) - len(o)) for x, y, o in zip(*sets, own)]
            linked = [100 * both >= PERCENT * (x + y - both) for x, y, both in sizes]
            ends = np.concatenate([[0], np.cumsum([len(o) for o in own])])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked), pa.array([y for _, y, _ in sizes], pa.int64()), lists], ["a", "b", "linked", "size", "own"])

    with_a = pairs.join(texts.select(F.col("class").alias("a"), "text"), "a")
    both = with_a.join(texts.select(F.col("class").alias("b"), F.col("text").alias("other")), "b")
    return both.select("a", "b", "text", "other").mapInArrow(compared, "a long, b long, linked boolean, size long, own array<long>")


def connect(links: DataFrame) -> DataFrame:
    """(class, root) for every class in ``links`` (a, b): root is the smallest class it is connected to.

    Each round points every root at the smallest neighbouring root and then
    shortens the chains, so the rounds grow with the logarithm of a component's
    width.
    """
    state = cut_lineage(links.select(F.col("a").alias("class")).union(links.select("b")).distinct().withColumn("root", F.col("class")))
    both = cut_lineage(links.union(links.select("b", "a")).toDF("class", "neighbour"))
    while True:
        seen = both.join(state.withColumnsRenamed({"class": "neighbour", "root": "offer"}), "neighbour").groupBy("class").agg(F.min("offer").alias("offer"))
        offers = state.join(seen, "class").where("offer < root").groupBy("root").agg(F.min("offer").alias("lower"))
        offers = cut_lineage(offers)
        if offers.isEmpty():
            return state
        moved = state.join(offers, "root", "left").select("class", F.coalesce("lower", "root").alias("root"))
        jump = moved.select(F.col("class").alias("root"), F.col("root").alias("next"))
        state = cut_lineage(moved.join(jump, "root", "left").select("class", F.coalesce("next", "root").alias("root")))


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of similarity 0.8
    or more, the row's own included. Null texts and texts without words have no
    shingles and no links. Repeated rows each get a row; rows with a null key
    take part, and a component of only such rows has a null id.
    """
    sketches = cut_lineage(_sketches(docs, key, text))
    joined = sketches.select(key, "set_a", "set_b", "n_shingles").join(_labels(sketches, docs, key, text), ["set_a", "set_b"], "left")
    return joined.select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))


def _labels(sketches: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """(set_a, set_b, root, component_id) of every shingle set; root tells components apart whose smallest keys are equal."""
    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min(key).alias("first_key"), F.min(F.struct("text_a", "text_b", "keys")).alias("sample"))
    classes = cut_lineage(classes.select("set_a", "set_b", F.xxhash64("set_a", "set_b", "n_shingles").alias("class"), "first_key", "sample.*"))
    found = _class_components(classes, docs, text)
    roots = classes.join(found, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = roots.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return cut_lineage(roots.select("set_a", "set_b", "root").join(smallest, "root"))


def _class_components(classes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(class, root) for all classes that have a link."""
    postings = classes.select("class", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(postings.join(shared, "key"))
    popular = members.groupBy("class").agg(F.sum("n").alias("weight"))
    centres = members.join(popular, "class").groupBy("key").agg(F.max(F.struct("weight", "class")).getField("class").alias("a"))
    pairs = cut_lineage(members.join(centres, "key").where("class != a").select("a", F.col("class").alias("b")).distinct())
    needed = popular.select("class").join(classes.select("class", "text_a", "text_b"), "class")
    texts = _with_identity(docs.select(F.col(text).alias("text")), "text").join(needed, ["text_a", "text_b"])
    texts = cut_lineage(texts.groupBy("class").agg(F.first("text").alias("text")))
    star = cut_lineage(_compare(pairs, texts))
    links = star.where("linked").select("a", "b")
    roots = connect(links)
    more = cut_lineage(_compare(_open_pairs(star, roots), texts).where("linked").select("a", "b"))
    return roots if more.isEmpty() else connect(links.union(more))


def _open_pairs(star: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs around one centre that may be linked although not both link to the centre."""
    around = star.groupBy("a").agg(F.count(F.when(~F.col("linked"), 1)).alias("unlinked"), F.count(F.lit(1)).alias("n"))
    star = star.join(around.where("unlinked > 0 and n > 1").select("a"), "a", "left_semi")
    # A shingle that one class alone has, around its centre, is in no intersection there.
    own = star.select("a", "b", F.explode("own").alias("shingle"))
    alone = own.groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("n"), F.first("b").alias("b")).where("n = 1").groupBy("a", "b").agg(F.count(F.lit(1)).alias("alone"))
    star = star.join(alone, ["a", "b"], "left").join(roots.select(F.col("class").alias("b"), "root"), "b", "left")
    within = F.col("size") - F.size("own")
    star = cut_lineage(star.select("a", "b", "linked", "size", F.coalesce("root", "b").alias("root"), within.alias("within"), (F.size("own") - F.coalesce("alone", F.lit(0))).alias("beside")))
    x = star.where("not linked").select("a", *[F.col(c).alias(f"x_{c}") for c in star.columns[1:]])
    y = star.select("a", *[F.col(c).alias(f"y_{c}") for c in star.columns[1:]])
    # What two sets share lies within the centre or beside it; neither part exceeds the smaller side's.
    most = "least(x_within, y_within) + least(x_beside, y_beside)"
    across = x.join(y, "a").where(f"x_root != y_root and (y_linked or x_b < y_b) and 9 * ({most}) >= 4 * (x_size + y_size)")
    return across.select(F.least("x_b", "y_b").alias("a"), F.greatest("x_b", "y_b").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component, with the smallest key; all columns are kept.

    A null key comes after all others. Different texts may share a key: each
    stays or goes with its own component. Of rows with equal key and text one
    stays. Rows without words all stay.
    """
    return filtered_aside(docs, ("_key", "_text"), (key, text), _one_of_each)


def _one_of_each(docs: DataFrame, key: str, text: str) -> DataFrame:
    sketches = cut_lineage(_sketches(docs, key, text))
    labels = _labels(sketches, docs, key, text).select("set_a", "set_b", "root")
    rows = sketches.where("n_shingles > 0").groupBy(F.col(key).alias("_key"), F.col("text_a").alias("_text"), "set_a", "set_b").agg(F.count(F.lit(1)).alias("n"))
    rows = cut_lineage(rows.join(labels, ["set_a", "set_b"]).select("root", F.struct(F.col("_key").isNull().alias("missing"), "_key", "_text").alias("row"), "n"))
    groups = rows.groupBy("root").agg(F.min("row").alias("first"), F.sum("n").alias("total")).where("total > 1")
    rows = cut_lineage(rows.join(groups, "root").select("row._key", "row._text", (F.col("row") != F.col("first")).alias("gone"), "n"))
    same = F.col(f"`{key}`").eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_text"))
    kept = docs.join(rows.where("gone").select("_key", "_text"), same, "left_anti")
    repeated = rows.where("not gone and n > 1").select("_key", "_text")
    if not repeated.isEmpty():
        once = kept.join(repeated, same, "left_semi").withColumn("_text", F.xxhash64(text)).dropDuplicates([key, "_text"]).drop("_text")
        kept = kept.join(repeated, same, "left_anti").union(once)
    return kept.select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_components(table(spark, tables_dir, "documents"))
