"""Passages of a benchmark inside training documents, despite replaced words.

A spaced seed is a mask over a window of words that ignores some positions, so
a window still hits when the words there differ. All benchmark windows and all
document windows are hashed under each mask and joined. All aligned stretches
around every hit are then compared, and the pair counts as a leak if enough of
their words agree. Everything here is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm.columns import filtered_aside
from inkgraph.session import cut_lineage, table

# Offsets of the words that count. However a quarter of the words is replaced in a
# stretch of 10 to 16 words, one of these masks fits between the replaced ones.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 4))
SHORTEST = 4  # words of an item; fewer are in many texts by chance
TOLERANT = 10  # words from which an item may have replaced words
OVERLAP = 16  # aligned words compared in one stretch
AGREE_PERCENT = 75
BROADCAST_ROWS = 200_000


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def _seeds(words: str) -> Column:
    """Hash of every window under every mask: position * number of masks + mask is the index."""
    masks = ", ".join(f"xxhash64({m}, " + ", ".join(f"get({words}, i + {o})" for o in mask) + ")" for m, mask in enumerate(MASKS))
    return F.expr(f"flatten(transform(sequence(0, greatest(size({words}) - {SHORTEST}, 0)), i -> array({masks})))")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per (``key``, ``item``) where the document holds a passage of the item.

    Returns also ``word`` (where in the document the compared stretch starts),
    ``n_compared`` and ``n_equal`` of the best stretch. A stretch has ``OVERLAP``
    words, or the whole item if that is shorter, and is found whenever
    ``AGREE_PERCENT`` of them agree. Items under ``TOLERANT`` words must agree in
    all words; those under ``SHORTEST`` words, empty and null ones never match.
    Repeated rows give one result.
    """
    best = _leaks(docs, benchmark, key, text, item, item_text).groupBy("key", "item").agg(F.max("best").alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), (-F.col("best.before")).cast("long").alias("word"), F.col("best.n").cast("long").alias("n_compared"), F.col("best.equal").cast("long").alias("n_equal"))


def _leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, text_hash, item, best) of every stretch that counts as a leak."""
    items = benchmark.select(F.col(item).alias("item"), words_of(item_text).alias("item_words")).where(f"size(item_words) >= {SHORTEST}").distinct()
    items = cut_lineage(items)
    seeds = items.select("item", F.posexplode(_seeds("item_words")).alias("at", "seed"))
    seeds = cut_lineage(seeds.select("seed", "item", F.expr(f"at div {len(MASKS)}").alias("item_at")))
    # A table under a fixed number of rows is small enough for every task; a larger one is shuffled.
    small = seeds.count() <= BROADCAST_ROWS
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(text).alias("text_hash"), words_of(text).alias("words"))
    windows = rows.select("key", "text_hash", F.posexplode(_seeds("words")).alias("at", "seed"))
    hits = windows.join(F.broadcast(seeds) if small else seeds, "seed")
    # Neighbouring hits on one diagonal lie in the same stretches.
    hits = hits.select("key", "text_hash", "item", F.expr(f"at div {len(MASKS)} - item_at").alias("shift"), F.expr(f"item_at div {OVERLAP} * {OVERLAP}").alias("near")).distinct()
    hits = cut_lineage(hits)
    marked = cut_lineage(hits.select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).distinct())
    if marked.count() <= BROADCAST_ROWS:
        marked = F.broadcast(marked)
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    texts = texts.join(marked, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")), "left_semi").dropDuplicates(["key", "text_hash"])
    found = hits.join(items.withColumnRenamed("item", "_item"), F.col("item") == F.col("_item"))
    t = texts.select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), words_of("text").alias("words"))
    found = found.join(t, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")))
    found = found.withColumn("n", F.least(F.lit(OVERLAP), F.size("item_words")))
    # Every stretch that can hold a hit near here starts from first to last.
    found = found.withColumn("last", F.expr(f"least(near + {OVERLAP - 1}, size(item_words) - n)")).withColumn("first", F.expr(f"least(greatest(near - {OVERLAP - 1}, 0), last)"))
    same = "array_join(transform(sequence(first, last + n - 1), i -> if(get(item_words, cast(i as int)) = get(words, cast(i + shift as int)), '1', '0')), '')"
    stretches = "transform(sequence(first, last), i -> struct(length(replace(substr(same, cast(i - first + 1 as int), n), '0', '')) as equal, -i - shift as before, n))"
    # As an argument, the comparison is evaluated once for all stretches.
    found = found.select("key", "text_hash", "item", F.expr(f"transform(array({same}), same -> array_max({stretches}))[0]").alias("best"))
    return found.where(f"100 * best.equal >= if(best.n < {TOLERANT}, 100, {AGREE_PERCENT}) * best.n")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has no leak, with all columns; keys may be null or shared by different texts."""
    gone = cut_lineage(_leaks(docs, benchmark, key, text).select(F.col("key").alias("_key"), F.col("text_hash").alias("_text")).distinct())

    def kept(rows: DataFrame, key: str, text: str) -> DataFrame:
        return rows.join(gone, F.col(f"`{key}`").eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_text")), "left_anti")

    return filtered_aside(docs, gone.columns, (key, text), kept)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
