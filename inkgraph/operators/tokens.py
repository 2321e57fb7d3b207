"""Row generators over corpus lines: tokens, bigrams and neighbour pairs.

All generators stay inside one line, so none of them shuffles: a line is
tokenised once into an array column and exploded in the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.functions.tokenize import tokens as token_array

def _passthrough(lines: DataFrame, exclude: tuple[str, ...] = ("line",)) -> list[str]:
    return [c for c in lines.columns if c not in exclude]


def tokenize(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """One row per token occurrence: the line's other columns, ``pos`` and ``word``.

    ``pos`` is the 0-based index of the token among its line's tokens.
    """
    keep = _passthrough(lines)
    return lines.select(*keep, F.posexplode(token_array("line", mode)).alias("pos", "word"))


def with_tokens(lines: DataFrame, mode: str = "whitespace", name: str = "tokens") -> DataFrame:
    """Add the token array of each line as a column."""
    return lines.withColumn(name, token_array("line", mode))


def filter_min_tokens(lines: DataFrame, mode: str = "whitespace", min_tokens: int = 2) -> DataFrame:
    """Lines with at least ``min_tokens`` tokens, plus their count ``n_tokens``.

    In ``word_chars`` mode emptied tokens count, as they hold a position.
    """
    counted = lines.withColumn("n_tokens", F.size(token_array("line", mode)))
    return counted.where(F.col("n_tokens") >= min_tokens)


def _shifted_pairs(t: Column, d: int) -> Column:
    """Array of ``(pos, neighbor_pos, word, neighbor)`` for every ``i`` with ``i+d`` on the line.

    Built from two slices of the token array, so each line costs time linear
    in its length and no exploded row carries the whole array.
    """
    n = F.size(t)
    length = n - abs(d)
    first = 0 if d > 0 else -d
    centres = F.slice(t, first + 1, length)
    others = F.slice(t, first + d + 1, length)
    positions = F.sequence(F.lit(first), F.lit(first) + length - 1)
    zipped = F.arrays_zip(
        positions.alias("pos"),
        F.sequence(F.lit(first + d), F.lit(first + d) + length - 1).alias("neighbor_pos"),
        centres.alias("word"),
        others.alias("neighbor"),
    )
    empty = F.array().cast("array<struct<pos:int,neighbor_pos:int,word:string,neighbor:string>>")
    return F.when(length > 0, zipped).otherwise(empty)


def bigrams(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Adjacent token pairs of each line joined by a space: ``pos`` and ``bigram``.

    ``pos`` is the index of the pair's first token. Pairs never cross lines.
    """
    keep = _passthrough(lines)
    toks = lines.select(*keep, token_array("line", mode).alias("_t"))
    pairs = toks.select(*keep, F.inline(_shifted_pairs(F.col("_t"), 1)))
    return pairs.select(*keep, "pos", F.concat_ws(" ", "word", "neighbor").alias("bigram"))


def adjacent_pairs(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Adjacent token pairs as ``(word, next_word)`` rows."""
    toks = lines.select(token_array("line", mode).alias("_t"))
    pairs = toks.select(F.inline(_shifted_pairs(F.col("_t"), 1)))
    return pairs.select("word", F.col("neighbor").alias("next_word"))


def neighbor_pairs(lines: DataFrame, neighbors: int = 2, mode: str = "word_chars", once: bool = False) -> DataFrame:
    """Each non-empty token paired with every token within ``neighbors`` positions.

    Rows carry ``pos``, ``neighbor_pos``, ``word`` and ``neighbor``; the
    neighbour may be empty or equal to the word. Every offset contributes
    one sliced array per line, and one generator turns them into rows.

    Every two tokens meet twice, once from each side. With ``once``, only the pair
    whose ``word`` stands first is made; either of the two may then be empty.
    """
    keep = _passthrough(lines)
    toks = lines.select(*keep, token_array("line", mode).alias("_t"))
    offsets = [d for d in range(1 if once else -neighbors, neighbors + 1) if d != 0]
    all_pairs = F.concat(*[_shifted_pairs(F.col("_t"), d) for d in offsets])
    pairs = toks.select(*keep, F.inline(all_pairs))
    kept = pairs if once else pairs.where(F.col("word") != "")
    return kept.select(*keep, "pos", "neighbor_pos", "word", "neighbor")


def neighbor_slots(lines: DataFrame, neighbors: int = 2, mode: str = "word_chars") -> DataFrame:
    """Per non-empty token occurrence, the number of neighbour positions on its line.

    For token ``i`` of ``n`` that is ``min(i+k, n-1) - max(i-k, 0)``; one-token
    lines contribute zero.
    """
    keep = _passthrough(lines)
    toks = lines.select(*keep, token_array("line", mode).alias("_t"))
    centres = toks.select(*keep, F.size("_t").alias("_n"), F.posexplode("_t").alias("pos", "word"))
    slots = F.least(F.col("pos") + neighbors, F.col("_n") - 1) - F.greatest(F.col("pos") - neighbors, F.lit(0))
    return centres.where(F.col("word") != "").select(*keep, "pos", "word", slots.cast("long").alias("slots"))
