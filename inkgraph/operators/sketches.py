"""Approximate corpus statistics with bounded memory per task.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
  sketches are merged across tasks, and copies of a line never change them,
  so no de-duplication shuffle is needed.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``.
* Heavy hitters are counted with partial aggregation before the shuffle, which
  costs one row per distinct word and map task and makes the counts exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.operators.counts import line_size, word_count
from inkgraph.operators.tokens import bigrams, tokenize


def approx_distinct_tokens(lines: DataFrame, mode: str = "whitespace", rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: HyperLogLog++ estimate of the distinct tokens."""
    words = tokenize(lines.select("line"), mode)
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_distinct_bigrams(lines: DataFrame, mode: str = "whitespace", rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_bigrams``: HyperLogLog++ estimate of the distinct bigrams."""
    pairs = bigrams(lines.select("line"), mode)
    return pairs.agg(F.approx_count_distinct("bigram", rsd).cast("double").alias("distinct_bigrams"))


def token_count_quantiles(
    lines: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000, mode: str = "whitespace"
) -> DataFrame:
    """``(p, n_tokens)``: approximate quantiles of tokens per line.

    The rank error is at most ``1 / accuracy`` of the number of lines, and
    every answer is a value some line has.
    """
    n = line_size(lines, mode)
    ps = [float(p) for p in probabilities]
    values = lines.agg(F.percentile_approx(n, ps, accuracy).alias("_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("n_tokens"))
    return values.select(F.inline(zipped)).select("p", F.col("n_tokens").cast("long"))


def heavy_hitters(lines: DataFrame, support: float = 0.001, mode: str = "whitespace") -> DataFrame:
    """Words with at least ``support`` of all tokens, ``(word, estimated_count)``."""
    counts = word_count(lines, mode).withColumnRenamed("count", "estimated_count")
    total = counts.agg(F.sum("estimated_count").cast("double")).scalar()
    return counts.where(F.col("estimated_count") >= F.lit(support) * total)
