"""Weakly connected components by alternating large-star and small-star steps.

The method is the one of Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond" (SoCC 2014).
Undirected edges are kept once, as ``(hi, lo)`` with ``hi > lo``.

* Large-star: every node ``v`` links each larger neighbour to ``m(v)``, the
  smallest of ``v`` and its neighbours.
* Small-star: every node ``v`` links itself and each smaller neighbour to
  the smallest of them.

Both steps are one aggregation (the minimum smaller neighbour per node) and
one join, and they finish in a logarithmic number of rounds in practice,
unlike label propagation, whose rounds grow with the graph's diameter. At
the fixed point every component is a star around its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    pairs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return pairs.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct()


def _smallest_lower(star: DataFrame) -> DataFrame:
    return star.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def _large_star(star: DataFrame) -> DataFrame:
    # For an edge (u > v): link u to m(v), the minimum of v and v's lower neighbours.
    m = _smallest_lower(star)
    joined = star.join(m, star["lo"] == m["node"], "left")
    return joined.select(F.col("hi"), F.coalesce(F.col("m"), F.col("lo")).alias("lo")).distinct()


def _small_star(star: DataFrame) -> DataFrame:
    # For node v with lower neighbours N: link v and every u in N to min(N).
    m = _smallest_lower(star)
    joined = star.join(m, star["hi"] == m["node"])
    lowered = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centres = m.select(F.col("node").alias("hi"), F.col("m").alias("lo"))
    return lowered.unionByName(centres).distinct()


def _is_star_forest(star: DataFrame) -> bool:
    # Converged when every edge's low end is a root (never a high end)
    # and every high end has exactly one edge.
    roots_are_low = star.join(star.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi").isEmpty()
    if not roots_are_low:
        return False
    return star.groupBy("hi").count().where(F.col("count") > 1).isEmpty()


def weak_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: each node labelled with the smallest id of its component.

    ``nodes`` holds every node id (isolated ones included); ``edges`` has
    ``src`` and ``dst`` and is read without direction.
    """
    star = cut_lineage(_undirected(edges).repartition("hi"))
    while not _is_star_forest(star):
        star = cut_lineage(_small_star(cut_lineage(_large_star(star))))
    ids = nodes.select("id").distinct()
    return ids.join(star, ids["id"] == star["hi"], "left").select(
        "id", F.coalesce(F.col("lo"), F.col("id")).alias("component")
    )
