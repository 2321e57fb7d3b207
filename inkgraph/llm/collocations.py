"""Collocations: phrases whose words keep company more often than chance has it.

Phrases are counted as sorted streams. Each slice of text becomes one stream of
counts in prefix order, a context of up to two words with the word after it.
Streams of a context meet in one task, which adds them up and passes on only
frequent phrases. The counts of a phrase's parts then come from merging sorted
streams in lockstep: in prefix order a phrase meets its first words, in suffix
order its last words and, the other way round, a short phrase meets the longer
ones that contain it. No task holds a vocabulary or a table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkgraph.llm.arrow_text import slices, texts_of
from inkgraph.llm.byte_words import byte_classes, phrase_words
from inkgraph.operators.skew import shuffle_partitions
from inkgraph.session import cut_lineage, table

KINDS = byte_classes(gaps=b" \t", breaks=b".,;:!?\n\v\f\r")
SLICE_BYTES = 5_000_000
MIN_COUNT = 10
ABSORB_PERCENT = 50
TOP = 2000
SCALE = 1_000_000
NO_LANGUAGE = "und"


def _slice_counts(texts: pa.Array, langs: pa.Array) -> Iterator[pa.RecordBatch]:
    """Counts of one slice per language, in prefix order: context, word, n.

    A context is a language, a tab and up to two words. Without words it counts all
    words, with one word its occurrences, and with two theirs by the word that
    follows in the phrase (null: none).
    """
    found = phrase_words(texts, KINDS)
    coded = langs.dictionary_encode()
    lang_of = coded.indices.to_numpy(zero_copy_only=False)[found.text_of]
    size = len(found.vocabulary) + 1
    # The next word's code plus one, or zero where the phrase ends.
    after = [np.zeros(len(found.codes), np.int64) for _ in range(2)]
    for k, column in enumerate(after, 1):
        same = found.phrase[k:] == found.phrase[:-k]
        column[:-k][same] = found.codes[k:][same] + 1
    for code, lang in enumerate(coded.dictionary.to_pylist()):
        mine = lang_of == code
        words = np.bincount(found.codes[mine], minlength=size - 1)
        seen = np.flatnonzero(words)
        if not len(seen):
            continue
        mine &= after[0] > 0
        pairs, pair_of = np.unique(found.codes[mine] * size + after[0][mine], return_inverse=True)
        grams, n = np.unique(pair_of * size + after[1][mine], return_counts=True)
        context, last = pairs[grams // size], grams % size
        spelled = pc.binary_join_element_wise(found.vocabulary.take(pa.array(context // size)), found.vocabulary.take(pa.array(context % size - 1)), " ")
        contexts = pa.concat_arrays([pa.array([""]), found.vocabulary.take(pa.array(seen)), spelled])
        follows = pa.array(last - 1, mask=last == 0)
        word = pa.concat_arrays([pa.nulls(1 + len(seen), pa.string()), found.vocabulary.take(follows)])
        counts = np.concatenate([[words.sum()], words[seen], n])
        yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, contexts, "\t"), word, pa.array(counts)], ["context", "word", "n"])


def count_stream(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(context, word, n) of every slice of ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            yield from _slice_counts(texts_of(batch, "text"), batch.column("lang"))

    rows = docs.select(F.col(text).alias("text"), F.url_encode(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE))).alias("lang"))
    return rows.mapInArrow(counted, "context string, word string, n long")


def frequent_contexts(stream: DataFrame, min_count: int) -> DataFrame:
    """(lang, context, n, next): contexts found ``min_count`` times, with the words that follow them as often.

    The row of the empty context, a language's number of words, always stays.
    """
    together = stream.repartition(shuffle_partitions(stream), "context")
    each = together.groupBy("context", "word").agg(F.sum("n").alias("n"))
    frequent = F.when(F.col("word").isNotNull() & (F.col("n") >= min_count), F.struct("word", "n"))
    whole = each.groupBy("context").agg(F.sum("n").alias("n"), F.collect_list(frequent).alias("next"))
    whole = whole.where((F.col("n") >= min_count) | F.col("context").endswith("\t"))
    return whole.select(F.url_decode(F.substring_index("context", "\t", 1)).alias("lang"), F.substring_index("context", "\t", -1).alias("context"), "n", "next")


def _merge(stream: DataFrame, counts: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join two streams by merging them in the order of ``keys``."""
    return stream.join(counts.hint("merge"), ["lang", *keys], how)


def _score(a: str, left: str, right: str) -> str:
    """floor(SCALE * a * a / (left * right)) in whole numbers of up to 38 digits."""
    return f"cast({a} as decimal(18,0)) * {a} * {SCALE} div (cast({left} as decimal(18,0)) * {right})"


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of two or three words per language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased in A-Z and cut into phrases at punctuation and line
    ends. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language. A phrase is left out if one that contains it
    is at least half as frequent. Null texts are empty, a null language is
    ``und``; repeated rows count each time; ties go to the smaller phrase.
    """
    contexts = cut_lineage(frequent_contexts(count_stream(docs, text, lang), min_count))
    totals = contexts.where("context = ''").select("lang", F.col("n").alias("total"))
    single = contexts.where("context != '' and not contains(context, ' ')").select("lang", F.col("context").alias("word"), "n")
    pairs = contexts.where("contains(context, ' ')").select("lang", F.split("context", " ").alias("w"), "n", "next")
    pairs = pairs.select("lang", F.col("w")[0].alias("first"), F.col("w")[1].alias("second"), F.col("n").alias("a"), "next")
    pairs = _merge(pairs, single.withColumnsRenamed({"word": "first", "n": "n_first"}), "first")
    pairs = cut_lineage(_merge(pairs, single.withColumnsRenamed({"word": "second", "n": "n_second"}), "second"))

    # In suffix order a phrase of three words meets its last two.
    triples = pairs.select("lang", F.col("first").alias("w1"), F.col("second").alias("first"), F.col("a").alias("head"), F.col("n_first").alias("n1"), F.inline("next"))
    triples = triples.withColumnsRenamed({"word": "second", "n": "a3"})
    ends = pairs.select("lang", "first", "second", F.col("a").alias("tail"), F.col("n_second").alias("n3"))
    triples = cut_lineage(_merge(triples, ends, "first", "second"))
    extended = triples.groupBy("lang", "first", "second").agg(F.max("a3").alias("before"))
    pairs = _merge(pairs, extended, "first", "second", how="left")
    longest = F.greatest(F.array_max(F.transform("next", lambda x: x["n"])), "before", F.lit(0))
    two = pairs.where(100 * longest < ABSORB_PERCENT * F.col("a")).select(
        "lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", F.col("n_first").alias("l"), F.col("n_second").alias("r"), F.expr(_score("a", "n_first", "n_second")).alias("score"))
    three = triples.select(
        "lang", F.concat_ws(" ", "w1", "first", "second").alias("phrase"), F.col("a3").alias("a"),
        F.expr(f"array_min(array(struct({_score('a3', 'n1', 'tail')} as score, 1 as k, n1 as l, tail as r), struct({_score('a3', 'head', 'n3')} as score, 2 as k, head as l, n3 as r)))").alias("cut"))
    three = three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = (F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    found = two.union(three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs))))
    # Every part of a language passes on its best, so that no task ranks a whole language.
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return found.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the documents."""
    return find_collocations(table(spark, tables_dir, "documents"))
