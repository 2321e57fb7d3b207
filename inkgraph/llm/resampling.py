"""Draw the documents that look most like a target text collection.

Words are hashed into buckets. How much more often the target uses a bucket than
the corpus does is that bucket's gain; a document's weight is the sum of the
gains of its words. Adding a fixed random number per document to the weights and
taking the highest sums draws documents without replacement, in proportion to
their importance.

The cut between drawn and undrawn is found without sorting the corpus: each round
takes a few random keys among those still in question and counts exactly how many
keys lie below, at and above each of them, which narrows the range around the
wanted place. Only the drawn documents are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm.columns import make_room
from inkgraph.operators.numbering import number_sorted
from inkgraph.session import cut_lineage, table

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
DRAW_PERCENT = 10
PIVOTS = 15
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_buckets(text: str, buckets: int = BUCKETS) -> Column:
    """Bucket of every word of a text; words are digits, letters and all non-ASCII characters."""
    words = F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), NOT_WORD)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: (F.crc32(w) % buckets).cast("int"))


def bucket_counts(docs: DataFrame, text: str, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): words of all texts per bucket."""
    return docs.select(F.explode(word_buckets(text, buckets)).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str, target_text: str, buckets: int = BUCKETS) -> list[int]:
    """Gain of every bucket in thousandths: the logarithm of its smoothed share in the target over that in ``docs``."""
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(bucket_counts(docs, text, buckets).withColumnRenamed("n", "s"), "bucket", "left")
    counts = counts.join(bucket_counts(target, target_text, buckets).withColumnRenamed("n", "t"), "bucket", "left").fillna(0)
    counts = cut_lineage(counts)
    sums = counts.agg((F.sum("s") + buckets).cast("double").alias("s"), (F.sum("t") + buckets).cast("double").alias("t")).first()
    ratio = (F.col("t") + 1.0) * F.lit(sums.s) / ((F.col("s") + 1.0) * F.lit(sums.t))
    return [r.gain for r in counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).orderBy("bucket").collect()]


def random_part(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_key(keys: DataFrame, k: int) -> Row | None:
    """The ``k``-th smallest value (from 1) of the struct column ``key``; None if there are fewer."""
    kind, low, high, seed = keys.schema["key"].dataType, None, None, 0

    def literal(row: Row) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, kind.fields)])

    while k > 0:
        seed += 1
        open_ = keys if low is None else keys.where(F.col("key") > literal(low))
        open_ = open_ if high is None else open_.where(F.col("key") < literal(high))
        drawn = open_.select("key").orderBy(F.xxhash64("key", F.lit(seed))).limit(PIVOTS).distinct().collect()
        if not drawn:
            return None
        compared = [F.count(F.when(c, 1)) for r in drawn for c in (F.col("key") < literal(r.key), F.col("key") == literal(r.key))]
        counts = open_.agg(*compared).first()
        passed = 0
        for below, equal, pivot in sorted(zip(counts[0::2], counts[1::2], [r.key for r in drawn]), key=lambda p: p[0]):
            if k <= below:
                high = pivot
                break
            if k <= below + equal:
                return pivot
            low, passed = pivot, below + equal
        k -= passed
    return None


def importance_sample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """All columns of ``docs`` but the text, with n_features, weight, score and rank.

    ``percent`` of the documents of ``min_words`` or more are drawn; ``rank`` counts
    them from 1 by falling score, ties to the smaller key, and is null for all
    others. A null text has no words and weight 0. A null key sorts first. Rows
    that repeat key and score are drawn in any order. Columns named like an added
    one get an underscore.
    """
    gains = bucket_gains(docs, target, text, target_text)
    named = make_room(docs, "n_features", "weight", "score", "rank", "words", "key")
    key, text = (named.columns[docs.columns.index(c)] for c in (key, text))
    others = [f"`{c}`" for c in named.columns if c != text]
    # As an argument, the list of buckets is made once for both figures.
    summed = f"aggregate(b, 0L, (sum, x) -> sum + get(array({', '.join(f'{g}L' for g in gains)}), x))"
    features = named.select(*others, word_buckets(text).alias("words"))
    weighed = features.select(*others, F.expr(f"transform(array(words), b -> struct(cast(size(b) as long) as n_features, {summed} as weight))[0]").alias("words"))
    scored = weighed.select(*others, "words.*").withColumn("score", F.col("weight") + random_part(key, seed))
    scored = cut_lineage(scored.withColumn("key", F.struct((-F.col("score")).alias("score"), F.col(f"`{key}`").alias("id"))))
    eligible = scored.where(F.col("n_features") >= min_words)
    k = eligible.count() * percent // 100
    last = kth_key(eligible.select("key"), k)
    if last is None:
        return scored.drop("key").withColumn("rank", F.lit(None).cast("long"))
    fields = scored.schema["key"].dataType.fields
    limit = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(last, fields)])
    inside = (F.col("n_features") >= min_words) & (F.col("key") <= limit)
    drawn = number_sorted(scored.where(inside), "key", name="rank").withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.union(scored.where(~inside).withColumn("rank", F.lit(None).cast("long"))).drop("key")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenth of the documents drawn for their likeness to the benchmark's texts, with every document's score."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return importance_sample(docs, table(spark, tables_dir, "benchmark"))
