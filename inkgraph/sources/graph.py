"""Graph sources: edge lists and adjacency records stored one text line each.

Formats:

* edge list: ``src dst`` separated by one space; further fields are ignored.
* unweighted adjacency: ``id<ws>dst,dst,...|distance|COLOR``.
* weighted adjacency: ``id<ws>dst,dst,...|w,w,...|distance|COLOR``; the i-th
  weight belongs to the i-th target, a short list repeats its last weight and
  an empty one gives 0, extra weights are dropped.

``<ws>`` is one or more spaces or tabs; empty list items are skipped; the
distance ``Integer.MAX_VALUE`` means unreached and becomes NULL; ``COLOR`` is
exactly ``WHITE``, ``GRAY`` or ``BLACK``. Empty lines are skipped. Every other
line that does not fit is *malformed*: it is kept aside, with its file name,
instead of failing the job.

Parsing is pure column expressions, so it runs inside the scan's stage.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.functions.tokenize import space_tokens

# Text of an unreached distance in adjacency records.
INFINITY = "Integer.MAX_VALUE"
# Search colours, lightest to darkest.
COLORS = ("WHITE", "GRAY", "BLACK")

_ID = r"([0-9]+)"
_WS = r"[ \t]+"
_FIELD = r"([^|]*)"
_TARGET_LIST = r"\A[0-9,]*\z"
_WEIGHT_LIST = r"\A[-0-9,]*\z"
_DISTANCE = r"\A(-?[0-9]+|Integer\.MAX_VALUE)\z"


class Parsed(NamedTuple):
    """Result of a line parser: the valid rows and the quarantined lines."""

    valid: DataFrame
    malformed: DataFrame


def _source_columns(df: DataFrame) -> list[str]:
    return [c for c in ("file_name",) if c in df.columns]


def parse_edge_list(link_lines: DataFrame) -> Parsed:
    """Parse ``src dst`` lines into ``(src, dst)`` string pairs.

    The line is split at single spaces with trailing empties dropped, so a
    trailing space adds no field. Fewer than two fields, or an empty first or
    second field (a leading space, two spaces, a tab), is malformed.
    """
    fields = space_tokens("line")
    parsed = link_lines.select(
        *_source_columns(link_lines),
        "line",
        F.get(fields, 0).alias("src"),
        F.get(fields, 1).alias("dst"),
    )
    ok = F.coalesce((F.col("src") != "") & (F.col("dst") != ""), F.lit(False))
    nonblank = F.col("line") != ""
    valid = parsed.where(nonblank & ok).select("src", "dst")
    malformed = parsed.where(nonblank & ~ok).select(*_source_columns(link_lines), "line")
    return Parsed(valid, malformed)


def _integer_list(text: Column) -> Column:
    items = F.filter(F.split(text, ",", -1), lambda x: x != "")
    return F.transform(items, lambda x: x.try_cast("bigint"))


def _all_present(arr: Column) -> Column:
    return F.forall(arr, lambda x: x.isNotNull())


def _parse_adjacency(node_lines: DataFrame, weighted: bool) -> Parsed:
    n_fields = 4 if weighted else 3
    pattern = r"\A" + _ID + _WS + r"\|".join([_FIELD] * n_fields) + r"\z"
    line = F.col("line")

    def group(i: int) -> Column:
        return F.regexp_extract(line, pattern, i)

    raw = node_lines.select(
        *_source_columns(node_lines),
        "line",
        line.rlike(pattern).alias("_shape"),
        group(1).try_cast("bigint").alias("id"),
        group(2).alias("_targets"),
        (group(3) if weighted else F.lit("")).alias("_weights"),
        group(n_fields).alias("_distance"),
        group(n_fields + 1).alias("color"),
    )
    targets = _integer_list(F.col("_targets"))
    weights = _integer_list(F.col("_weights"))
    distance = F.when(F.col("_distance") == INFINITY, F.lit(None).cast("bigint")).otherwise(
        F.col("_distance").try_cast("bigint")
    )
    typed = raw.select(
        *_source_columns(node_lines),
        "line",
        "_shape",
        "id",
        targets.alias("targets"),
        weights.alias("_wlist"),
        distance.alias("distance"),
        "color",
        F.col("_targets").rlike(_TARGET_LIST).alias("_t_ok"),
        F.col("_weights").rlike(_WEIGHT_LIST).alias("_w_ok"),
        F.col("_distance").rlike(_DISTANCE).alias("_d_ok"),
        F.col("_distance"),
    )
    ok = (
        F.col("_shape")
        & F.col("id").isNotNull()
        & F.col("_t_ok")
        & F.col("_w_ok")
        & F.col("_d_ok")
        & (F.col("distance").isNotNull() | (F.col("_distance") == INFINITY))
        & F.col("color").isin(*COLORS)
        & _all_present(F.col("targets"))
        & _all_present(F.col("_wlist"))
    )
    nonblank = F.col("line") != ""
    typed = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    cols = ["id", "targets"]
    if weighted:
        aligned = F.transform(
            F.col("targets"),
            lambda _, i: F.coalesce(F.get(F.col("_wlist"), i), F.try_element_at(F.col("_wlist"), F.lit(-1)), F.lit(0).cast("bigint")),
        )
        typed = typed.withColumn("weights", aligned)
        cols.append("weights")
    valid = typed.where(nonblank & F.col("_ok")).select(*cols, "distance", "color")
    malformed = typed.where(nonblank & ~F.col("_ok")).select(*_source_columns(node_lines), "line")
    return Parsed(valid, malformed)


def parse_hop_records(node_lines: DataFrame) -> Parsed:
    """Parse unweighted adjacency lines: ``(id, targets, distance, color)``."""
    return _parse_adjacency(node_lines, weighted=False)


def parse_weighted_records(node_lines: DataFrame) -> Parsed:
    """Parse weighted adjacency lines: ``(id, targets, weights, distance, color)``."""
    return _parse_adjacency(node_lines, weighted=True)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file_name, line)``, for the parsers above."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def read_edge_list(spark: SparkSession, path: str) -> Parsed:
    """Read an edge-list text file or folder."""
    return parse_edge_list(read_text_table(spark, path))


def read_graph(spark: SparkSession, path: str) -> Parsed:
    """Read unweighted adjacency text files."""
    return parse_hop_records(read_text_table(spark, path))


def read_weighted_graph(spark: SparkSession, path: str) -> Parsed:
    """Read weighted adjacency text files."""
    return parse_weighted_records(read_text_table(spark, path))
