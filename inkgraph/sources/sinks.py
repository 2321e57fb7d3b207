"""Text sinks: key-value lines, tuples, sharded sorted files and adjacency records.

Values are rendered with Spark's own string casts and written with
``write.text``, which neither quotes nor trims, so keys with spaces, tabs or
empty strings reach the file exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.sources.graph import INFINITY


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``key<TAB>value`` as a single ``value`` column."""
    return df.select(F.concat(_c(key), F.lit("\t"), _c(value).cast("string")).alias("value"))


def tuple_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``(key,value)`` as a single ``value`` column."""
    return df.select(F.concat(F.lit("("), _c(key), F.lit(","), _c(value).cast("string"), F.lit(")")).alias("value"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column DataFrame of text lines to a new folder."""
    lines.write.mode("errorifexists").text(path)
    return path


def write_key_value_text(df: DataFrame, path: str, key: str | Column, value: str | Column) -> str:
    """Write ``key<TAB>value`` lines, keeping the DataFrame's order."""
    return write_lines(key_value_lines(df, key, value), path)


def write_tuple_text(df: DataFrame, path: str, key: str | Column, value: str | Column) -> str:
    """Write ``(key,value)`` lines in no particular order."""
    return write_lines(tuple_lines(df, key, value), path)


def write_sharded(lines: DataFrame, path: str, by: Sequence[str], order: Sequence[str], shards: int = 3) -> str:
    """Write ``value`` lines into ``shards`` files, all rows of a key in one file, sorted.

    ``lines`` must carry the ``by`` and ``order`` columns next to ``value``.
    """
    sharded = lines.repartition(shards, *[F.col(c) for c in by]).sortWithinPartitions(*order)
    return write_lines(sharded.select("value"), path)


def pair_text(word: str | Column = "word", neighbor: str | Column = "neighbor") -> Column:
    """``{word=[w] neighbor=[n]}``, the key format of word pairs."""
    return F.concat(F.lit("{word=["), _c(word), F.lit("] neighbor=["), _c(neighbor), F.lit("]}"))


def adjacency_text(edges: DataFrame, weighted: bool) -> DataFrame:
    """Per source, its list fields as written: ``(id, lists)``.

    ``lists`` is ``dst,dst,|`` or ``dst,dst,|w,w,|``: every item is followed
    by a comma and edges are ordered by target, then weight. It does not
    depend on search state, so an iterative job builds it once.
    """
    item = F.struct(F.col("dst"), F.col("weight")) if weighted else F.struct(F.col("dst"))
    grouped = edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list(item)).alias("_e"))
    parts = [_list_text("dst")]
    if weighted:
        parts.append(_list_text("weight"))
    return grouped.select("id", F.concat(*[F.concat(p, F.lit("|")) for p in parts]).alias("lists"))


def record_lines(nodes: DataFrame, lists: DataFrame, weighted: bool) -> DataFrame:
    """Join node states to :func:`adjacency_text`: ``(id, line)``.

    ``id<TAB>lists distance|COLOR``; a NULL distance is written as
    ``Integer.MAX_VALUE`` and nodes without edges get empty lists.
    """
    empty = "||" if weighted else "|"
    joined = nodes.join(lists, "id", "left")
    line = F.concat(
        F.col("id").cast("string"),
        F.lit("\t"),
        F.coalesce(F.col("lists"), F.lit(empty)),
        F.coalesce(F.col("distance").cast("string"), F.lit(INFINITY)),
        F.lit("|"),
        F.col("color"),
    )
    return joined.select("id", line.alias("line"))


def adjacency_lines(nodes: DataFrame, edges: DataFrame, weighted: bool) -> DataFrame:
    """One record line per node: ``(id, line)``.

    ``id<TAB>dst,dst,|[w,w,|]distance|COLOR``: every list item is followed by a
    comma, edges are ordered by target then weight, and a NULL distance is
    written as ``Integer.MAX_VALUE``. Nodes without edges get empty lists.
    """
    return record_lines(nodes, adjacency_text(edges, weighted), weighted)


def _list_text(field: str) -> Column:
    rendered = F.transform("_e", lambda x: F.concat(x[field].cast("string"), F.lit(",")))
    return F.coalesce(F.array_join(rendered, ""), F.lit(""))


def write_graph(nodes: DataFrame, edges: DataFrame, path: str, weighted: bool) -> str:
    """Write nodes and edges in the adjacency record format."""
    return write_lines(adjacency_lines(nodes, edges, weighted).select(F.col("line").alias("value")), path)


def write_records(nodes: DataFrame, lists: DataFrame, path: str, weighted: bool) -> str:
    """Write node states with prebuilt :func:`adjacency_text` lists."""
    return write_lines(record_lines(nodes, lists, weighted).select(F.col("line").alias("value")), path)
