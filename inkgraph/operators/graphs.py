"""Merging adjacency records into flat node and edge tables.

Graph algorithms work on flat tables only: ``nodes(id, distance, color)`` and
``edges(src, dst[, weight])``. Lists per node appear only at the file
boundary, so no hub's links ever need to fit in one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.sources.graph import COLORS


class Graph(NamedTuple):
    """A directed graph with per-node search state."""

    nodes: DataFrame  # id, distance, color
    edges: DataFrame  # src, dst[, weight]


def color_rank(color: str | Column) -> Column:
    """0, 1, 2 for WHITE, GRAY, BLACK."""
    col = F.col(color) if isinstance(color, str) else color
    return (F.array_position(F.array(*[F.lit(c) for c in COLORS]), col) - 1).cast("int")


def color_name(rank: str | Column) -> Column:
    """Inverse of :func:`color_rank`."""
    col = F.col(rank) if isinstance(rank, str) else rank
    return F.element_at(F.array(*[F.lit(c) for c in COLORS]), col + 1)


def record_edges(records: DataFrame) -> DataFrame:
    """Flat edges of parsed records: ``(src, dst[, weight])``, repeats kept."""
    if "weights" in records.columns:
        pairs = F.arrays_zip(F.col("targets").alias("dst"), F.col("weights").alias("weight"))
        return records.select(F.col("id").alias("src"), F.inline(pairs))
    return records.select(F.col("id").alias("src"), F.explode("targets").alias("dst"))


def merge_records(records: DataFrame) -> DataFrame:
    """One state per record id: ``(id, records, distance, color, out_edges)``.

    ``distance`` is the minimum listed (NULL if none), ``color`` the darkest
    and ``out_edges`` the number of distinct targets (or ``(dst, weight)``
    pairs for weighted records).
    """
    states = records.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("distance").alias("distance"),
        color_name(F.max(color_rank("color"))).alias("color"),
    )
    edges = record_edges(records).distinct()
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_edges"))
    return states.join(out, states["id"] == out["src"], "left").select(
        "id", "records", "distance", "color", F.coalesce("out_edges", F.lit(0).cast("long")).alias("out_edges")
    )


def build_graph(records: DataFrame) -> Graph:
    """Merge records into a :class:`Graph`; nodes include targets without records.

    Edges are the distinct ``(src, dst[, weight])`` rows over all records of a
    node. A node named only as a target is WHITE with a NULL distance.
    """
    edges = record_edges(records).distinct()
    states = records.groupBy("id").agg(
        F.min("distance").alias("distance"),
        F.max(color_rank("color")).alias("_c"),
    )
    targets = edges.select(F.col("dst").alias("id")).distinct()
    ids = states.select("id").unionByName(targets).distinct()
    nodes = ids.join(states, "id", "left").select(
        "id", "distance", color_name(F.coalesce("_c", F.lit(0))).alias("color")
    )
    return Graph(nodes, edges)


def search_start(nodes: DataFrame) -> DataFrame:
    """Initial search state: GRAY nodes with a distance are sources, the rest unreached."""
    is_source = (F.col("color") == "GRAY") & F.col("distance").isNotNull()
    return nodes.select(
        "id",
        F.when(is_source, F.col("distance")).alias("distance"),
        F.when(is_source, F.lit("GRAY")).otherwise(F.lit("WHITE")).alias("color"),
    )
