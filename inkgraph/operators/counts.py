"""Counting operators over corpus lines: words, totals, bigrams, documents.

Every count is a ``groupBy`` whose partial aggregate runs before the shuffle,
so a very frequent word costs one row per map task, not one per occurrence.
Totals are global aggregates and always return exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.functions.tokenize import tokens as token_array
from inkgraph.operators.skew import join_totals, key_totals
from inkgraph.operators.tokens import adjacent_pairs, bigrams, tokenize

# Label of the extra row that carries the number of lines. It contains a
# space, so no whitespace token can equal it.
LINE_TOTAL_LABEL = "<line count>"


def word_count(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(word, count)``: occurrences of each token over all lines."""
    return tokenize(lines.select("line"), mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_space(lines: DataFrame) -> DataFrame:
    """Word count over single-space tokens; the empty string is a word."""
    return word_count(lines, mode="space")


def word_count_ascending(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Word counts sorted by word in ascending UTF-8 byte order."""
    return word_count(lines, mode).orderBy(F.col("word").asc())


def word_count_descending(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Word counts sorted by word in descending UTF-8 byte order."""
    return word_count(lines, mode).orderBy(F.col("word").desc())


def line_size(lines: DataFrame, mode: str) -> Column:
    """Tokens of a line: the column ``n_tokens`` where the lines have it, else counted from ``line``."""
    return F.col("n_tokens") if "n_tokens" in lines.columns else F.size(token_array("line", mode)).cast("long")


def corpus_stats(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """One row ``(line_count, token_count)``; both 0 on empty input."""
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(line_size(lines, mode)), F.lit(0).cast("long")).alias("token_count"),
    )


def word_count_with_line_total(lines: DataFrame, label: str = LINE_TOTAL_LABEL, mode: str = "whitespace") -> DataFrame:
    """Word counts plus one row ``(label, number of lines)``, in one pass.

    Each line emits its tokens and the label once, so the line total travels
    through the same aggregation as the words. A zero-weight label row keeps
    the total present (as 0) on empty input.
    """
    emitted = lines.select(
        F.explode(F.array_append(token_array("line", mode), F.lit(label))).alias("word"),
        F.lit(1).cast("long").alias("_w"),
    )
    identity = lines.sparkSession.range(1).select(F.lit(label).alias("word"), F.lit(0).cast("long").alias("_w"))
    return emitted.unionByName(identity).groupBy("word").agg(F.sum("_w").alias("count"))


def bigram_totals(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """One row ``(bigram_count, line_count)`` over lines with two or more tokens."""
    n = line_size(lines, mode)
    qualifies = n >= 2
    return lines.agg(
        F.coalesce(F.sum(F.when(qualifies, n - 1)).cast("long"), F.lit(0).cast("long")).alias("bigram_count"),
        F.count(F.when(qualifies, F.lit(1))).alias("line_count"),
    )


def bigram_counts(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(bigram, count)``: occurrences of each distinct space-joined bigram."""
    return bigrams(lines.select("line"), mode).groupBy("bigram").agg(F.count(F.lit(1)).alias("count"))


def next_word_probability(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(word, next_word, count, probability)`` from adjacent token pairs.

    The per-word total comes from the pair counts (one row per word) and is
    joined back, with the pairs of very frequent words spread over several tasks.
    """
    counts = (
        adjacent_pairs(lines.select("line"), mode)
        .groupBy("word", "next_word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    totals = key_totals(counts, "word", _total=F.sum("count"))
    return join_totals(counts, totals, "word").select(
        "word", "next_word", "count", (F.col("count") / F.col("_total")).alias("probability")
    )


def top_words(lines: DataFrame, k: int = 100, mode: str = "whitespace") -> DataFrame:
    """The ``k`` most frequent words, ``(rank, word, count)``.

    Ties on count go to the smaller word in byte order. The limit runs as a
    per-partition top-k followed by a merge of ``k`` rows per partition, so
    ranking never gathers the whole vocabulary in one task.
    """
    top = word_count(lines, mode).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).alias("rank"), "word", "count")


def top_words_per_document(lines: DataFrame, k: int = 10, mode: str = "whitespace") -> DataFrame:
    """Per document, its ``k`` most frequent words: ``(doc, rank, word, count)``.

    The rank filter lets Spark apply a per-group limit before the window's
    shuffle, so a document with a huge vocabulary ships only its top rows.
    """
    counts = term_frequencies(lines, mode)
    order = Window.partitionBy("doc").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("doc", "rank", "word", "count")


def term_frequencies(lines: DataFrame, mode: str = "space") -> DataFrame:
    """``(word, doc, count)``: occurrences of each token in each document."""
    return (
        tokenize(lines.select("doc", "line"), mode)
        .groupBy("word", "doc")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_corpus_stats(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Per document: ``line_count``, ``token_count`` and ``distinct_words``.

    Line and token totals come from one aggregation over lines; distinct words
    from pre-aggregated ``(doc, word)`` rows, joined on the document.
    """
    per_line = lines.select("doc", F.size(token_array("line", mode)).cast("long").alias("_n"))
    totals = per_line.groupBy("doc").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("_n").alias("token_count")
    )
    distinct = (
        tokenize(lines.select("doc", "line"), mode)
        .select("doc", "word")
        .distinct()
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return totals.join(distinct, "doc", "left").select(
        "doc", "line_count", "token_count", F.coalesce("distinct_words", F.lit(0).cast("long")).alias("distinct_words")
    )


def document_bigram_totals(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Per document: ``bigram_count`` and the ``line_count`` of lines with a pair."""
    n = line_size(lines, mode)
    qualifies = n >= 2
    return lines.groupBy("doc").agg(
        F.coalesce(F.sum(F.when(qualifies, n - 1)).cast("long"), F.lit(0).cast("long")).alias("bigram_count"),
        F.count(F.when(qualifies, F.lit(1))).alias("line_count"),
    )


def document_frequency(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(word, df)``: the number of documents that contain each word."""
    return term_frequencies(lines, mode).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
