"""Text jobs over a table of corpus lines.

Each job takes ``(spark, tables_dir)`` and reads ``text_lines`` from
``<tables_dir>/text_lines.parquet``: ``path``, ``byte_offset`` and ``line``,
with NULL lines dropped and repeated ``(path, byte_offset)`` rows counted once.
The document of a line is its file's base name.

Report jobs also write their text output. They take an ``output_dir``; when
none is given, a fresh folder under the shared checkpoint folder is used.
Results that are written are first materialised there too, so the files and
the returned DataFrame come from one computation.

The ``*_SQL`` constants state each job's result in DuckDB SQL over the same
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.operators import cooccurrence, counts, index, passages, similar, spelling, tokens
from inkgraph.operators import phrases as position_index
from inkgraph.session import cut_lineage, scratch_path, table
from inkgraph.sources import sinks
from inkgraph.sources.text import corpus_line_sizes, corpus_lines


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL corpus lines ``(path, byte_offset, doc, line)``."""
    return corpus_lines(table(spark, tables_dir, "text_lines"))


def load_line_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens per distinct corpus line, without shuffling the text."""
    return corpus_line_sizes(table(spark, tables_dir, "text_lines"))


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_path(spark, name)


# Distinct non-NULL lines of the corpus, with the document (base name).
LINES_SQL = (
    "SELECT DISTINCT path, byte_offset, regexp_replace(path, '^.*/', '') AS doc, line "
    "FROM text_lines WHERE line IS NOT NULL"
)
# Whitespace tokens of a line.
_WS_TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
# Single-space tokens of a line, trailing empties dropped.
_SPACE_TOKENS_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
# Word-character tokens of a line.
_WORD_CHAR_TOKENS_SQL = (
    "list_transform(CASE WHEN line = '' THEN [''] "
    r"WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] "
    r"ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END, "
    "lambda x: regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))"
)


def _tokens_sql(tokens_expr: str) -> str:
    return (
        f"WITH l AS ({LINES_SQL}), t AS (SELECT path, byte_offset, doc, {tokens_expr} AS t FROM l) "
        "SELECT path, byte_offset, doc, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS word FROM t"
    )


# ---------------------------------------------------------------- lines and tokens


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line: ``(path, byte_offset, doc, line)``."""
    return load_lines(spark, tables_dir)


DOCUMENT_LINES_SQL = f"SELECT path, byte_offset, doc, line FROM ({LINES_SQL})"


def tokens_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens with positions: ``(path, byte_offset, pos, word)``."""
    return tokens.tokenize(load_lines(spark, tables_dir).drop("doc"), "whitespace")


TOKENS_WHITESPACE_SQL = f"SELECT path, byte_offset, pos, word FROM ({_tokens_sql(_WS_TOKENS_SQL)})"


def tokens_single_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens with positions, inner empties kept."""
    return tokens.tokenize(load_lines(spark, tables_dir).drop("doc"), "space")


TOKENS_SINGLE_SPACE_SQL = f"SELECT path, byte_offset, pos, word FROM ({_tokens_sql(_SPACE_TOKENS_SQL)})"


def tokens_word_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-character tokens with positions, emptied tokens kept in place."""
    return tokens.tokenize(load_lines(spark, tables_dir).drop("doc"), "word_chars")


TOKENS_WORD_CHARS_SQL = f"SELECT path, byte_offset, pos, word FROM ({_tokens_sql(_WORD_CHAR_TOKENS_SQL)})"


def multi_token_lines(spark: SparkSession, tables_dir: str, min_tokens: int = 2) -> DataFrame:
    """Lines with at least ``min_tokens`` whitespace tokens and their count."""
    lines = load_lines(spark, tables_dir).drop("doc")
    return tokens.filter_min_tokens(lines, "whitespace", min_tokens).select(
        "path", "byte_offset", "line", F.col("n_tokens").cast("int").alias("n_tokens")
    )


MULTI_TOKEN_LINES_SQL = (
    f"SELECT path, byte_offset, line, len({_WS_TOKENS_SQL})::INTEGER AS n_tokens "
    f"FROM ({LINES_SQL}) WHERE len({_WS_TOKENS_SQL}) >= 2"
)


def bigram_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacent token pair per line: ``(path, byte_offset, pos, bigram)``."""
    return tokens.bigrams(load_lines(spark, tables_dir).drop("doc"), "whitespace")


_BIGRAMS_SQL = (
    f"WITH l AS ({LINES_SQL}), t AS (SELECT path, byte_offset, doc, {_WS_TOKENS_SQL} AS t FROM l WHERE len({_WS_TOKENS_SQL}) >= 2), "
    "p AS (SELECT path, byte_offset, doc, t, unnest(range(len(t) - 1)) AS i FROM t) "
    "SELECT path, byte_offset, doc, i::INTEGER AS pos, t[i + 1] AS w1, t[i + 2] AS w2, t[i + 1] || ' ' || t[i + 2] AS bigram FROM p"
)
BIGRAM_OCCURRENCES_SQL = f"SELECT path, byte_offset, pos, bigram FROM ({_BIGRAMS_SQL})"


def neighbor_pairs(spark: SparkSession, tables_dir: str, neighbors: int = 2) -> DataFrame:
    """Each non-empty word-character token with every token within two positions."""
    return tokens.neighbor_pairs(load_lines(spark, tables_dir).drop("doc"), neighbors, "word_chars")


_PAIRS_SQL = (
    f"WITH l AS ({LINES_SQL}), t AS (SELECT path, byte_offset, {_WORD_CHAR_TOKENS_SQL} AS t FROM l), "
    "c AS (SELECT path, byte_offset, t, unnest(range(len(t))) AS i FROM t), "
    "o AS (SELECT path, byte_offset, t, i, unnest([-2, -1, 1, 2]) AS d FROM c WHERE t[i + 1] <> '') "
    "SELECT path, byte_offset, i::INTEGER AS pos, (i + d)::INTEGER AS neighbor_pos, t[i + 1] AS word, t[i + d + 1] AS neighbor "
    "FROM o WHERE i + d >= 0 AND i + d < len(t)"
)
NEIGHBOR_PAIRS_SQL = _PAIRS_SQL


# ---------------------------------------------------------------- counts


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``line_count`` and whitespace ``token_count``."""
    return counts.corpus_stats(load_line_sizes(spark, tables_dir))


CORPUS_STATS_SQL = (
    f"SELECT count(*)::BIGINT AS line_count, coalesce(sum(len({_WS_TOKENS_SQL})), 0)::BIGINT AS token_count "
    f"FROM ({LINES_SQL})"
)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` over whitespace tokens."""
    return counts.word_count(load_lines(spark, tables_dir), "whitespace")


WORD_COUNT_SQL = (
    f"SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest({_WS_TOKENS_SQL}) AS word FROM ({LINES_SQL})) GROUP BY word"
)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the most frequent of the more frequent words one typing error away."""
    return spelling.spelling_suggestions(word_count(spark, tables_dir))


SPELLING_SUGGESTIONS_SQL = (
    f"WITH c AS ({WORD_COUNT_SQL}), p AS (SELECT *, unnest(range(0, length(word) + 1)) AS p FROM c), g AS (SELECT *, unnest([0, 1]) AS gap FROM p), "
    "k AS (SELECT word, count, p, left(word, p) AS a, substring(word, p + gap + 1) AS b FROM g WHERE p + gap <= length(word)), "
    "s AS (SELECT DISTINCT x.word, x.count, y.word AS suggestion, y.count AS suggestion_count FROM k x JOIN k y USING (p, a, b) WHERE y.count > x.count) "
    "SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY word ORDER BY suggestion_count DESC, suggestion) = 1"
)


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` over single-space tokens."""
    return counts.word_count(load_lines(spark, tables_dir), "space")


WORD_COUNT_SPACE_SQL = (
    f"SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM ({LINES_SQL})) GROUP BY word"
)


def word_count_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts written as ``word<TAB>count`` in ascending byte order, plus totals.

    Writes ``<output_dir>/counts`` (sorted text) and ``<output_dir>/totals``
    (``line_count<TAB>n`` and ``token_count<TAB>n``). The line total travels
    through the word aggregation under a label no token can equal, so one
    pass over the corpus yields both.
    """
    out = _out(spark, output_dir, "word_count_report")
    label = counts.LINE_TOTAL_LABEL
    combined = cut_lineage(counts.word_count_with_line_total(load_lines(spark, tables_dir), label))
    words = combined.where(F.col("word") != label)
    sinks.write_key_value_text(words.orderBy("word"), f"{out}/counts", "word", "count")
    totals = combined.agg(
        F.sum(F.when(F.col("word") == label, F.col("count"))).alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("word") != label, F.col("count"))), F.lit(0)).alias("token_count"),
    )
    stacked = totals.select(F.explode(F.array(
        F.struct(F.lit("line_count").alias("k"), F.col("line_count").alias("v")),
        F.struct(F.lit("token_count").alias("k"), F.col("token_count").alias("v")),
    )).alias("r")).select("r.k", "r.v")
    sinks.write_key_value_text(stacked.coalesce(1), f"{out}/totals", "k", "v")
    return words


WORD_COUNT_REPORT_SQL = WORD_COUNT_SQL


def word_count_line_total_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts plus a ``<line count>`` row, written as ``word<TAB>count``."""
    out = _out(spark, output_dir, "word_count_line_total_report")
    result = cut_lineage(counts.word_count_with_line_total(load_lines(spark, tables_dir)))
    sinks.write_key_value_text(result, out, "word", "count")
    return result


WORD_COUNT_LINE_TOTAL_REPORT_SQL = (
    f"{WORD_COUNT_SQL} UNION ALL SELECT '<line count>' AS word, count(*)::BIGINT AS count FROM ({LINES_SQL})"
)


def word_count_descending_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts written in descending byte order of the word."""
    out = _out(spark, output_dir, "word_count_descending_report")
    result = cut_lineage(counts.word_count(load_lines(spark, tables_dir)))
    sinks.write_key_value_text(result.orderBy(F.col("word").desc()), out, "word", "count")
    return result


WORD_COUNT_DESCENDING_REPORT_SQL = WORD_COUNT_SQL


def phrase_search(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = ("of the", "said the", "the and of"), output_dir: str | None = None) -> DataFrame:
    """Places of the given phrases, answered from a positional index written to ``output_dir``."""
    out = _out(spark, output_dir, "phrase_search")
    position_index.write_position_index(load_lines(spark, tables_dir), out)
    return position_index.find_phrases(spark, out, phrases)


PHRASE_SEARCH_SQL = (
    f"WITH t AS (SELECT path, byte_offset, {_SPACE_TOKENS_SQL} AS t FROM ({LINES_SQL})), "
    "p AS (SELECT phrase, string_split(phrase, ' ') AS w FROM (SELECT unnest(['of the', 'said the', 'the and of']) AS phrase)), "
    "s AS (SELECT path, byte_offset, t, unnest(range(len(t))) AS pos FROM t) "
    "SELECT phrase, path, byte_offset, pos::INTEGER AS pos FROM s JOIN p ON t[pos + 1] = w[1] AND t[pos + 1:pos + len(w)] = w"
)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest word sequences that occur more than once."""
    return passages.repeated_passages(load_lines(spark, tables_dir))


# Repeated sequences grow by one word at a time; those inside a longer one are left out.
REPEATED_PASSAGES_SQL = (
    f"WITH RECURSIVE t AS MATERIALIZED (SELECT path, row_number() OVER () AS id, {_WS_TOKENS_SQL} AS t FROM ({LINES_SQL})), "
    "b AS (SELECT id, path, unnest(range(1, len(t))) AS i, t FROM t), "
    "g AS (SELECT id, path, i, p FROM (SELECT id, path, i, t[i:i + 1] AS p FROM b) QUALIFY count(*) OVER (PARTITION BY p) > 1 UNION ALL "
    "SELECT id, path, i, p FROM (SELECT g.id, g.path, i, t[i:i + len(p)] AS p FROM g JOIN t ON t.id = g.id WHERE i + len(p) <= len(t)) "
    "QUALIFY count(*) OVER (PARTITION BY p) > 1), "
    "r AS (SELECT p, count(*) AS n, count(DISTINCT path) AS files FROM g GROUP BY p) "
    "SELECT array_to_string(p, ' ') AS passage, len(p)::INTEGER AS words, n AS occurrences, files FROM r "
    "ANTI JOIN (SELECT p[1:len(p) - 1] AS p FROM r UNION SELECT p[2:] FROM r) USING (p)"
)


def space_word_count_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Single-space word counts written as ``(word,count)`` tuples."""
    out = _out(spark, output_dir, "space_word_count_report")
    result = cut_lineage(counts.word_count(load_lines(spark, tables_dir), "space"))
    sinks.write_tuple_text(result, out, "word", "count")
    return result


SPACE_WORD_COUNT_REPORT_SQL = WORD_COUNT_SPACE_SQL


def bigram_totals_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row ``(bigram_count, line_count)``, also written as two labelled lines."""
    out = _out(spark, output_dir, "bigram_totals_report")
    result = cut_lineage(counts.bigram_totals(load_line_sizes(spark, tables_dir)))
    stacked = result.select(F.explode(F.array(
        F.struct(F.lit("bigrams").alias("k"), F.col("bigram_count").alias("v")),
        F.struct(F.lit("lines with a bigram").alias("k"), F.col("line_count").alias("v")),
    )).alias("r")).select("r.k", "r.v")
    sinks.write_key_value_text(stacked.coalesce(1), out, "k", "v")
    return result


BIGRAM_TOTALS_REPORT_SQL = (
    f"SELECT coalesce(sum(len(t) - 1) FILTER (WHERE len(t) >= 2), 0)::BIGINT AS bigram_count, "
    f"count(*) FILTER (WHERE len(t) >= 2)::BIGINT AS line_count FROM (SELECT {_WS_TOKENS_SQL} AS t FROM ({LINES_SQL}))"
)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(bigram, count)`` over adjacent whitespace tokens."""
    return counts.bigram_counts(load_lines(spark, tables_dir))


BIGRAM_COUNTS_SQL = f"SELECT bigram, count(*)::BIGINT AS count FROM ({_BIGRAMS_SQL}) GROUP BY bigram"


def bigram_next_word_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, next_word, count, probability)`` from bigram counts."""
    return counts.next_word_probability(load_lines(spark, tables_dir))


BIGRAM_NEXT_WORD_PROBABILITY_SQL = (
    f"WITH c AS (SELECT w1 AS word, w2 AS next_word, count(*)::BIGINT AS count FROM ({_BIGRAMS_SQL}) GROUP BY ALL) "
    "SELECT word, next_word, count, count / sum(count) OVER (PARTITION BY word) AS probability FROM c"
)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace words, ``(rank, word, count)``."""
    return counts.top_words(load_lines(spark, tables_dir), k)


TOP_WORDS_SQL = (
    f"SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count FROM ({WORD_COUNT_SQL}) "
    "ORDER BY count DESC, word LIMIT 100"
)


def top_words_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per document its ``k`` most frequent whitespace words."""
    return counts.top_words_per_document(load_lines(spark, tables_dir), k)


_DOC_WORD_COUNTS_SQL = (
    f"SELECT word, doc, count(*)::BIGINT AS count FROM (SELECT doc, unnest({_WS_TOKENS_SQL}) AS word FROM ({LINES_SQL})) GROUP BY word, doc"
)
TOP_WORDS_PER_DOCUMENT_SQL = (
    "SELECT doc, rank, word, count FROM (SELECT doc, word, count, "
    f"(row_number() OVER (PARTITION BY doc ORDER BY count DESC, word))::INTEGER AS rank FROM ({_DOC_WORD_COUNTS_SQL})) WHERE rank <= 10"
)


def document_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, whitespace tokens and distinct words."""
    return counts.document_corpus_stats(load_lines(spark, tables_dir))


DOCUMENT_CORPUS_STATS_SQL = (
    f"WITH l AS ({LINES_SQL}), a AS (SELECT doc, count(*)::BIGINT AS line_count, sum(len({_WS_TOKENS_SQL}))::BIGINT AS token_count FROM l GROUP BY doc), "
    f"d AS (SELECT doc, count(DISTINCT word)::BIGINT AS distinct_words FROM (SELECT doc, unnest({_WS_TOKENS_SQL}) AS word FROM l) GROUP BY doc) "
    "SELECT a.doc, line_count, token_count, coalesce(distinct_words, 0)::BIGINT AS distinct_words FROM a LEFT JOIN d USING (doc)"
)


def document_bigram_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: adjacent pairs and lines holding one."""
    return counts.document_bigram_totals(load_line_sizes(spark, tables_dir))


DOCUMENT_BIGRAM_TOTALS_SQL = (
    f"SELECT doc, coalesce(sum(len(t) - 1) FILTER (WHERE len(t) >= 2), 0)::BIGINT AS bigram_count, "
    f"count(*) FILTER (WHERE len(t) >= 2)::BIGINT AS line_count FROM (SELECT doc, {_WS_TOKENS_SQL} AS t FROM ({LINES_SQL})) GROUP BY doc"
)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, df)``: documents containing each whitespace word."""
    return counts.document_frequency(load_lines(spark, tables_dir), "whitespace")


DOCUMENT_FREQUENCY_SQL = f"SELECT word, count(*)::BIGINT AS df FROM ({_DOC_WORD_COUNTS_SQL}) GROUP BY word"


# ---------------------------------------------------------------- co-occurrence


def cooccurrence_counts(spark: SparkSession, tables_dir: str, neighbors: int = 2) -> DataFrame:
    """``(word, neighbor, count)`` within two positions, word-character tokens."""
    return cooccurrence.cooccurrence_counts(load_lines(spark, tables_dir), neighbors)


COOCCURRENCE_COUNTS_SQL = f"SELECT word, neighbor, count(*)::BIGINT AS count FROM ({_PAIRS_SQL}) GROUP BY word, neighbor"


def word_marginals(spark: SparkSession, tables_dir: str, neighbors: int = 2) -> DataFrame:
    """``(word, total)``: neighbour slots per word."""
    return cooccurrence.word_marginals(load_lines(spark, tables_dir), neighbors)


WORD_MARGINALS_SQL = f"SELECT word, count(*)::BIGINT AS total FROM ({_PAIRS_SQL}) GROUP BY word"


def relative_frequency(spark: SparkSession, tables_dir: str, neighbors: int = 2) -> DataFrame:
    """``(word, neighbor, rel_freq)``."""
    return cooccurrence.relative_frequency(load_lines(spark, tables_dir), neighbors)


RELATIVE_FREQUENCY_SQL = (
    f"SELECT word, neighbor, count / sum(count) OVER (PARTITION BY word) AS rel_freq FROM ({COOCCURRENCE_COUNTS_SQL})"
)


def relative_frequency_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, shards: int = 3, neighbors: int = 2
) -> DataFrame:
    """Relative frequencies written as ``{word=[w] neighbor=[n]}<TAB>rel_freq``.

    The files are sharded by word (``shards`` files, every row of a word in
    one file) and sorted by word and neighbour inside each file.
    """
    out = _out(spark, output_dir, "relative_frequency_report")
    result = cut_lineage(cooccurrence.relative_frequency(load_lines(spark, tables_dir), neighbors))
    lines = result.select(
        "word", "neighbor", F.concat(sinks.pair_text(), F.lit("\t"), F.col("rel_freq").cast("string")).alias("value")
    )
    sinks.write_sharded(lines, out, by=["word"], order=["word", "neighbor"], shards=shards)
    return result


RELATIVE_FREQUENCY_REPORT_SQL = RELATIVE_FREQUENCY_SQL


def pairs_with_marginals(spark: SparkSession, tables_dir: str, output_dir: str | None = None, neighbors: int = 2) -> DataFrame:
    """Pair counts with a subtotal row per word, written ``word neighbor<TAB>count``.

    The subtotal is shown as ``*`` and sorts before every neighbour.
    """
    out = _out(spark, output_dir, "pairs_with_marginals")
    result = cut_lineage(cooccurrence.pairs_with_marginals(load_lines(spark, tables_dir), neighbors))
    key = F.concat(F.col("word"), F.lit(" "), F.coalesce(F.col("neighbor"), F.lit("*")))
    sinks.write_key_value_text(result, out, key, "count")
    return result


PAIRS_WITH_MARGINALS_SQL = (
    f"SELECT word, neighbor, count FROM ({COOCCURRENCE_COUNTS_SQL}) "
    f"UNION ALL SELECT word, NULL AS neighbor, sum(count)::BIGINT AS count FROM ({COOCCURRENCE_COUNTS_SQL}) GROUP BY word"
)


def top_neighbors_per_word(spark: SparkSession, tables_dir: str, k: int = 5, neighbors: int = 2) -> DataFrame:
    """Per word its ``k`` neighbours of highest relative frequency."""
    return cooccurrence.top_neighbors(load_lines(spark, tables_dir), k, neighbors)


TOP_NEIGHBORS_PER_WORD_SQL = (
    "SELECT word, rank, neighbor, rel_freq FROM (SELECT word, neighbor, count / sum(count) OVER (PARTITION BY word) AS rel_freq, "
    f"(row_number() OVER (PARTITION BY word ORDER BY count DESC, neighbor))::INTEGER AS rank FROM ({COOCCURRENCE_COUNTS_SQL})) WHERE rank <= 5"
)


def pair_pmi(spark: SparkSession, tables_dir: str, neighbors: int = 2) -> DataFrame:
    """``(word, neighbor, count, pmi)`` for neighbour pairs."""
    return cooccurrence.pair_pmi(load_lines(spark, tables_dir), neighbors)


PAIR_PMI_SQL = (
    f"WITH c AS ({COOCCURRENCE_COUNTS_SQL}) SELECT word, neighbor, count, "
    "ln(count::DOUBLE * (SELECT sum(count) FROM c)::DOUBLE / ((sum(count) OVER (PARTITION BY word))::DOUBLE * (sum(count) OVER (PARTITION BY neighbor))::DOUBLE)) AS pmi FROM c"
)


# ---------------------------------------------------------------- index


def line_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag of single-space words per line: ``(doc, path, byte_offset, word, count)``."""
    return index.line_term_counts(load_lines(spark, tables_dir))


LINE_TERM_COUNTS_SQL = (
    f"SELECT doc, path, byte_offset, word, count(*)::BIGINT AS count FROM "
    f"(SELECT doc, path, byte_offset, unnest({_SPACE_TOKENS_SQL}) AS word FROM ({LINES_SQL})) GROUP BY ALL"
)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, doc, count)`` over single-space tokens."""
    return counts.term_frequencies(load_lines(spark, tables_dir), "space")


TERM_FREQUENCIES_SQL = (
    f"SELECT word, doc, count(*)::BIGINT AS count FROM (SELECT doc, unnest({_SPACE_TOKENS_SQL}) AS word FROM ({LINES_SQL})) GROUP BY word, doc"
)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, postings)`` over single-space tokens, postings by doc."""
    return index.inverted_index(load_lines(spark, tables_dir))


INVERTED_INDEX_SQL = (
    "SELECT word, list({'doc': doc, 'count': count} ORDER BY doc) AS postings "
    f"FROM ({TERM_FREQUENCIES_SQL}) GROUP BY word"
)


def inverted_index_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The inverted index written as ``word<TAB>doc := n;doc := n;``, one line per word."""
    out = _out(spark, output_dir, "inverted_index_report")
    result = cut_lineage(index.inverted_index(load_lines(spark, tables_dir)))
    sinks.write_key_value_text(result, out, "word", index.postings_text())
    return result


INVERTED_INDEX_REPORT_SQL = INVERTED_INDEX_SQL


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, doc, tf, df, tfidf)`` with natural-log IDF over whitespace tokens."""
    return index.tfidf(load_lines(spark, tables_dir), "whitespace")


TFIDF_SCORES_SQL = (
    f"WITH tf AS ({_DOC_WORD_COUNTS_SQL}), n AS (SELECT count(DISTINCT doc)::DOUBLE AS n FROM ({LINES_SQL})), "
    "df AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY word) "
    "SELECT word, doc, count AS tf, df, count * ln((SELECT n FROM n) / df::DOUBLE) AS tfidf FROM tf JOIN df USING (word)"
)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten documents per document that are most like it by their weighted words, as further reading."""
    return similar.similar_documents(cut_lineage(tfidf_scores(spark, tables_dir)))


SIMILAR_DOCUMENTS_SQL = (
    f"WITH t AS ({TFIDF_SCORES_SQL}), l AS (SELECT doc, sqrt(sum(tfidf * tfidf)) AS length FROM t GROUP BY doc), "
    "w AS (SELECT word, doc, tfidf / length AS w FROM t JOIN l USING (doc) WHERE tfidf > 0), "
    's AS (SELECT a.doc, b.doc AS "similar", least(sum(a.w * b.w), 1) AS similarity FROM w a JOIN w b ON a.word = b.word AND a.doc <> b.doc GROUP BY ALL), '
    'r AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(similarity, 9) DESC, "similar") AS rank, "similar", similarity FROM s) '
    'SELECT doc, rank::INTEGER AS rank, "similar", similarity FROM r WHERE rank <= 10'
)


def conjunctive_index_lookup(spark: SparkSession, tables_dir: str, query: Sequence[str] = ("upon", "said")) -> DataFrame:
    """Documents containing every query word, with the words' total occurrences."""
    return index.conjunctive_lookup(load_lines(spark, tables_dir), query)


CONJUNCTIVE_INDEX_LOOKUP_SQL = (
    f"SELECT doc, sum(count)::BIGINT AS matches FROM ({TERM_FREQUENCIES_SQL}) WHERE word IN ('upon', 'said') "
    "GROUP BY doc HAVING count(DISTINCT word) = 2"
)


# ---------------------------------------------------------------- arrival audit


def late_arrival_audit(spark: SparkSession, tables_dir: str, threshold_seconds: int = 86400) -> DataFrame:
    """Files whose first line arrived more than ``threshold_seconds`` after writing.

    ``(path, written_ts, first_read_ts, delay_seconds, lines)``; NULL lines
    count, a path without any write time is left out.
    """
    rows = table(spark, tables_dir, "text_lines")
    per_path = rows.groupBy("path").agg(
        F.min("written_ts").alias("written_ts"),
        F.min("read_ts").alias("first_read_ts"),
        F.count_distinct("byte_offset").alias("lines"),
    )
    micros = F.unix_micros("first_read_ts") - F.unix_micros("written_ts")
    with_delay = per_path.where(F.col("written_ts").isNotNull()).withColumn(
        "delay_seconds", F.floor(micros / F.lit(1_000_000)).cast("long")
    )
    return with_delay.where(F.col("delay_seconds") > threshold_seconds).select(
        "path", "written_ts", "first_read_ts", "delay_seconds", "lines"
    )


LATE_ARRIVAL_AUDIT_SQL = (
    "SELECT path, written_ts, first_read_ts, delay_seconds, lines FROM (SELECT path, min(written_ts) AS written_ts, "
    "min(read_ts) AS first_read_ts, floor((epoch_us(min(read_ts)) - epoch_us(min(written_ts))) / 1000000)::BIGINT AS delay_seconds, "
    "count(DISTINCT byte_offset)::BIGINT AS lines FROM text_lines GROUP BY path) WHERE written_ts IS NOT NULL AND delay_seconds > 86400"
)



# ---------------------------------------------------------------- building blocks as jobs


def word_count_with_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts plus the ``<line count>`` row, without writing files."""
    return counts.word_count_with_line_total(load_lines(spark, tables_dir))


WORD_COUNT_WITH_LINE_TOTAL_SQL = WORD_COUNT_LINE_TOTAL_REPORT_SQL


def bigram_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(bigram_count, line_count)``, without writing files."""
    return counts.bigram_totals(load_line_sizes(spark, tables_dir))


BIGRAM_TOTALS_SQL = BIGRAM_TOTALS_REPORT_SQL


def word_count_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts sorted by word in ascending byte order."""
    return counts.word_count_ascending(load_lines(spark, tables_dir))


WORD_COUNT_ASCENDING_SQL = WORD_COUNT_SQL


def word_count_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts sorted by word in descending byte order."""
    return counts.word_count_descending(load_lines(spark, tables_dir))


WORD_COUNT_DESCENDING_SQL = WORD_COUNT_SQL


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def key_value_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts written as ``word<TAB>count`` lines and read back: ``(line)``."""
    out = _out(spark, output_dir, "key_value_text")
    sinks.write_key_value_text(counts.word_count(load_lines(spark, tables_dir)), out, "word", "count")
    return _read_back(spark, out)


KEY_VALUE_TEXT_SQL = f"SELECT word || chr(9) || count::VARCHAR AS line FROM ({WORD_COUNT_SQL})"


def tuple_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Single-space word counts written as ``(word,count)`` lines and read back: ``(line)``."""
    out = _out(spark, output_dir, "tuple_text")
    sinks.write_tuple_text(counts.word_count(load_lines(spark, tables_dir), "space"), out, "word", "count")
    return _read_back(spark, out)


TUPLE_TEXT_SQL = f"SELECT '(' || word || ',' || count::VARCHAR || ')' AS line FROM ({WORD_COUNT_SPACE_SQL})"


def sharded_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None, shards: int = 3) -> DataFrame:
    """Pair counts written as ``{word=[w] neighbor=[n]}<TAB>count`` in ``shards`` sorted files.

    Every word's lines sit in one file, sorted by word and neighbour; the
    lines are read back as ``(line)``.
    """
    out = _out(spark, output_dir, "sharded_text")
    pairs = cooccurrence.cooccurrence_counts(load_lines(spark, tables_dir))
    lines = pairs.select(
        "word", "neighbor", F.concat(sinks.pair_text(), F.lit("\t"), F.col("count").cast("string")).alias("value")
    )
    sinks.write_sharded(lines, out, by=["word"], order=["word", "neighbor"], shards=shards)
    return _read_back(spark, out)


SHARDED_TEXT_SQL = (
    "SELECT '{word=[' || word || '] neighbor=[' || neighbor || ']}' || chr(9) || count::VARCHAR AS line "
    f"FROM ({COOCCURRENCE_COUNTS_SQL})"
)
