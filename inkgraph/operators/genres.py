"""What sets genres apart, and how well their model predicts them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.operators.learning import resolve_labels
from inkgraph.operators.skew import join_spread
from inkgraph.operators.tokens import tokenize
from inkgraph.session import cut_lineage


def _file_words(lines: DataFrame, resolved: DataFrame, mode: str) -> DataFrame:
    """``(path, genre, word, n)`` of the labelled files."""
    counts = tokenize(lines.select("path", "line"), mode).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    return cut_lineage(counts.join(resolved, "path").select("path", "genre", "word", "n"))


def genre_keywords(lines: DataFrame, labels: DataFrame, k: int = 20, mode: str = "whitespace") -> DataFrame:
    """``(genre, rank, word, score)``: the ``k`` words most characteristic of each genre.

    The score is the log-likelihood ratio of a word's counts inside and outside
    the genre against an even spread (Dunning, 1993). Only words that the genre
    uses more often than the others compete. Ties go to the smaller word.
    """
    words = _file_words(lines, resolve_labels(labels), mode).groupBy("genre", "word").agg(F.sum("n").alias("a"))
    words = cut_lineage(words)
    both = words.groupBy("word").agg(F.sum("a").alias("both"))
    sizes = words.groupBy("genre").agg(F.sum("a").alias("size_a"))
    total = words.agg(F.sum("a")).scalar()
    counts = words.join(both, "word").join(sizes, "genre").withColumn("b", F.col("both") - F.col("a")).withColumn("size_b", total - F.col("size_a"))
    share = F.col("both") / (F.col("size_a") + F.col("size_b"))
    inside = F.col("a") * F.log(F.col("a") / (F.col("size_a") * share))
    outside = F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (F.col("size_b") * share))).otherwise(0.0)
    scored = counts.where(F.col("a") * F.col("size_b") > F.col("b") * F.col("size_a")).select("genre", "word", (2 * (inside + outside)).alias("score"))
    best = Window.partitionBy("genre").orderBy(F.col("score").desc(), F.col("word"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("genre", "rank", "word", "score")


def evaluate_genre_model(lines: DataFrame, labels: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(path, genre, predicted)`` of every labelled file with lines, predicted from all other labelled files.

    Nothing is trained again. The model of the other files is the model of all
    files less this one's counts: its own genre loses the file, its tokens and
    their counts, and words that no other file has leave the vocabulary. Genres
    that no other file carries do not compete; if none is left, ``predicted`` is
    NULL. Ties go to the smaller genre.
    """
    resolved = cut_lineage(resolve_labels(labels))
    words = _file_words(lines, resolved, mode)
    genre_words = cut_lineage(words.groupBy("genre", "word").agg(F.sum("n").alias("c")))
    by_word = genre_words.groupBy("word").agg(F.sum("c").alias("total"), F.collect_list(F.struct("genre", "c")).alias("uses"))
    vocabulary = genre_words.select("word").distinct().count()
    genres = resolved.groupBy("genre").agg(F.count(F.lit(1)).alias("files")).join(genre_words.groupBy("genre").agg(F.sum("c").alias("t")), "genre", "left")
    genres = genres.select(F.col("genre").alias("g"), "files", F.coalesce("t", F.lit(0).cast("long")).alias("t"))
    n_files = resolved.count()

    met = cut_lineage(join_spread(words, by_word, "word", "path"))
    known = F.col("total") > F.col("n")
    files = met.groupBy("path").agg(F.sum("n").alias("tokens"), F.sum(F.when(known, F.col("n"))).alias("n_known"), F.count(F.when(~known, 1)).alias("alone"))
    used = met.where(known).select("path", "genre", "n", F.inline("uses").alias("g", "c"))
    left = F.col("c") - F.when(F.col("g") == F.col("genre"), F.col("n")).otherwise(0)
    evidence = used.groupBy("path", "g").agg(F.sum(F.col("n") * F.log(left + 1.0)).alias("evidence"))

    labelled = lines.select("path").distinct().join(resolved, "path").join(files, "path", "left").fillna(0, ["tokens", "n_known", "alone"])
    genre_table = genres.agg(F.collect_list(F.struct("g", "files", "t"))).scalar()
    each = labelled.select("*", F.inline(genre_table)).join(evidence, ["path", "g"], "left").fillna(0.0, ["evidence"])
    own = (F.col("g") == F.col("genre")).cast("long")
    others = F.col("files") - own
    size = F.col("t") - own * F.col("tokens") + vocabulary - F.col("alone")
    smoothing = F.when(F.col("n_known") > 0, F.col("n_known") * F.log(size.cast("double"))).otherwise(0.0)
    score = F.when(others > 0, F.log(others / F.lit(float(max(n_files - 1, 1)))) + F.col("evidence") - smoothing)
    best = Window.partitionBy("path").orderBy(score.desc_nulls_last(), F.col("g"))
    ranked = each.withColumn("score", score).withColumn("place", F.row_number().over(best)).where("place = 1")
    return ranked.select("path", "genre", F.when(F.col("score").isNotNull(), F.col("g")).alias("predicted"))
