"""Rule-based document filter with a ledger of rule failures.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is only a mask over those bits: a new
policy version, or the effect of leaving out one rule, needs no second look at
the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from inkgraph.llm.arrow_text import slices, split_words, texts_of, window_hashes
from inkgraph.llm.columns import free_name
from inkgraph.session import table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_shouts", "n_stutters")

# Bit position = place in this mapping. A rule fails where its condition holds;
# conditions use only integer arithmetic on the measurements.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "upper_case": "10 * n_upper_words > 5 * n_words",
    "shouting": "10 * n_shouts > 3 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "stuttering": "10 * n_stutters > 3 * n_words",
}

# Each policy version names the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "strict": tuple(RULES),
}


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text; words are runs of non-white-space (ASCII)."""
    words = split_words(texts)
    vocabulary, n = words.vocabulary, len(texts)
    total = lambda column: words.totals(column.to_numpy(zero_copy_only=False).astype(np.int64))
    hashes, at = window_hashes(words, 5)
    # A window is repeated if another window of the same text has its hash.
    owner = words.text_of[at] if len(at) else at
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(edges, at[repeated], 1)
    np.add.at(edges, at[repeated] + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    ends = np.cumsum(words.counts)

    parts = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    lines = parts.flatten().dictionary_encode()
    filled = pc.match_substring_regex(lines.dictionary, r"[^ \x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    line_owner, has_word = np.repeat(np.arange(n), sizes), filled[codes]
    line_owner, codes = line_owner[has_word], codes[has_word]
    n_lines = np.bincount(line_owner, minlength=n)
    distinct = np.unique(line_owner * max(1, len(lines.dictionary)) + codes) // max(1, len(lines.dictionary))

    upper = pc.and_(pc.equal(pc.utf8_upper(vocabulary), vocabulary), pc.match_substring_regex(vocabulary, r"\p{Lu}\p{Lu}"))
    stutter = np.zeros(len(words.codes), np.int64)
    stutter[1:] = (words.codes[1:] == words.codes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    stutters = np.concatenate([[0], np.cumsum(stutter)])
    return {
        "n_words": words.counts,
        "word_chars": total(pc.utf8_length(vocabulary)),
        "n_symbols": total(pc.count_substring_regex(vocabulary, r"[#*$%&|<>]")),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=n),
        "n_repeat_words": covered[ends] - covered[ends - words.counts],
        "n_lines": n_lines,
        "n_upper_words": total(upper),
        "n_shouts": total(pc.match_substring_regex(vocabulary, r"!!|\?\?|\?!|!\?")),
        "n_stutters": stutters[ends] - stutters[ends - words.counts],
    }


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejects(policy: str, failed: str | Column = "failed_rules") -> Column:
    """True where a ledger row breaks a rule of the policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) != 0


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Every row of ``docs`` with a struct column named ``ledger``.

    It has the measurements and ``failed_rules``, whose bit ``i`` is set if rule
    ``i`` of ``RULES`` fails. A null text counts as a text without words. Other
    columns pass through; repeated rows each get their own entry. ``ledger`` must
    not be a column of ``docs`` already.
    """
    if ledger in docs.columns:
        raise ValueError(f"the documents already have a column {ledger!r}; choose another name")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure_texts(texts_of(batch, text))
            struct = pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, ledger])

    struct = StructType([StructField(m, LongType()) for m in MEASURES])
    rows = docs.mapInArrow(measured, StructType([*docs.schema.fields, StructField(ledger, struct)]))
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        failed = F.expr(re.sub(r"[a-z]\w*", lambda name: f"`{ledger}`.{name[0]}", condition))
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return rows.withColumn(ledger, F.col(ledger).withField("failed_rules", bits))


def apply_policy(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that a policy version keeps, with their columns unchanged."""
    entry = free_name(docs.columns, "rule_ledger")
    return rule_ledger(docs, text, entry).where(~rejects(policy, F.col(f"{entry}.failed_rules"))).drop(entry)


def ablations(rows: DataFrame, policy: str, ledger: str = "ledger") -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only it rejects.

    Reads the stored bits alone. One row per rule, also for an empty ledger.
    """
    mask, names = policy_mask(policy), list(RULES)
    failed = F.col(f"`{ledger}`.failed_rules").bitwiseAND(F.lit(mask))
    counts = rows.agg(*[
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(F.when(failed.bitwiseAND(F.lit(1 << names.index(rule))) != 0, 1)).alias("n_failed"),
            F.count(F.when(failed == F.lit(1 << names.index(rule)), 1)).alias("n_only_this"),
        ).alias(rule)
        for rule in POLICIES[policy]
    ])
    return counts.select(F.inline(F.array(*[F.col(rule) for rule in POLICIES[policy]])))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the strict policy for every document."""
    ledger = rule_ledger(table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = F.col("ledger.failed_rules")
    return ledger.select(
        "doc_id",
        *[F.col(f"ledger.{m}").alias(m) for m in MEASURES[:5]],
        rejects("base", failed).alias("base_failed"),
        (~rejects("strict", failed)).alias("kept"),
        failed.alias("failed_rules"),
    )
