"""Likely typing errors among the words of a corpus.

Two words are one error apart if inserting, deleting or replacing one character
turns one into the other. Both then read the same before and after one place, where
each has one character or none. Every word is listed under all such places, so the
words of one place are all one error apart from each other. There are at most as
many as there are characters, and a word only needs the most frequent of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_PART = 32  # characters from which a part of a word is compared by its digest


def _part(text: Column) -> Column:
    return F.when(F.length(text) > LONG_PART, F.sha2(text, 256)).otherwise(text)


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``(word, count, suggestion, suggestion_count)`` for each word that has a more frequent one an error away.

    ``counts`` holds ``(word, count)``, each word once. The suggestion is the most
    frequent such word, the smallest in byte order among equals. The work for a word
    grows with the square of its length.
    """
    size = F.length("word")
    places = counts.select("word", "count", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    places = places.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("gap")).where(F.col("at") + F.col("gap") <= size)
    before, after = F.substr("word", F.lit(1), F.col("at")), F.substr("word", F.col("at") + F.col("gap") + 1, size)
    keyed = places.select("word", "count", "at", _part(before).alias("before"), _part(after).alias("after"))
    best = F.min(F.struct((-F.col("count")).alias("rank"), F.col("word").alias("suggestion"))).over(Window.partitionBy("at", "before", "after"))
    better = keyed.select("word", "count", best.alias("best")).where(-F.col("best.rank") > F.col("count"))
    return better.groupBy("word", "count").agg(F.min("best").alias("best")).select("word", "count", "best.suggestion", (-F.col("best.rank")).alias("suggestion_count"))
