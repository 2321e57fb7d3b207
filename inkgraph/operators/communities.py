"""Group pages into communities that link far more among themselves than to others.

The measure is modularity: the share of links inside communities, less the share
that pages of the same degrees would have there by chance. Pages move to the
neighbouring community that gains most, a changing half of them at a time, since
two neighbours that move at once can just trade places. When moving gains nothing
more, each community becomes one node and the moving starts again among those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.session import cut_lineage

LEAST_GAIN = 1e-4  # of modularity, for another round


def _options(links: DataFrame, state: DataFrame) -> DataFrame:
    """(id, community, w, inside, now, degree): the weight from each node to each community around it; ``inside`` counts self-links too."""
    near = links.join(state.select(F.col("id").alias("neighbour"), "community"), "neighbour")
    to = near.select("id", "community", F.when(F.col("id") != F.col("neighbour"), F.col("w")).otherwise(0).alias("w"), F.col("w").alias("inside"))
    stay = state.select("id", "community", F.lit(0).cast("long").alias("w"), F.lit(0).cast("long").alias("inside"))
    options = to.unionByName(stay).groupBy("id", "community").agg(F.sum("w").alias("w"), F.sum("inside").alias("inside"))
    return cut_lineage(options.join(state.select("id", F.col("community").alias("now"), "degree"), "id"))


def _move(options: DataFrame, sizes: DataFrame, total: int, turn: int) -> DataFrame:
    """(id, community, degree) after half of the nodes went where they gain most; ties stay, then go to the smaller name."""
    leaves = F.col("community") != F.col("now")
    may = ~leaves | (F.pmod(F.xxhash64("id", F.lit(turn // 2)), F.lit(2)) == turn % 2)
    others = F.col("size") - F.when(leaves, 0).otherwise(F.col("degree"))
    loss = F.col("degree") * others / F.lit(float(total)) - F.col("w")
    best = F.min(F.struct(loss.alias("loss"), leaves.alias("leaves"), "community")).getField("community")
    return cut_lineage(options.where(may).join(sizes, "community").groupBy("id").agg(best.alias("community"), F.first("degree").alias("degree")))


def _settle(links: DataFrame) -> tuple[DataFrame, bool]:
    """Communities (id, community, degree) of the nodes of ``links``, and whether they are better than single nodes.

    All joins are between stored tables, so adaptive execution can split a hub or a large community.
    """
    state = cut_lineage(links.groupBy("id").agg(F.sum("w").alias("degree")).select("id", F.col("id").alias("community"), "degree"))
    total = state.agg(F.sum("degree")).first()[0]
    best, reached, turn = None, 0.0, 0
    while True:
        options = _options(links, state)
        sizes = cut_lineage(state.groupBy("community").agg(F.sum("degree").alias("size")))
        if turn % 2 == 0:  # every node had its turn
            inside = options.where("community = now").agg(F.sum("inside")).first()[0]
            modularity = inside / total - sizes.agg(F.sum(F.pow(F.col("size") / F.lit(total), F.lit(2)))).first()[0]
            if best is not None and modularity <= reached + LEAST_GAIN:
                return best, turn > 2
            best, reached = state, modularity
        state, turn = _move(options, sizes, total, turn), turn + 1


def link_communities(edges: DataFrame) -> DataFrame:
    """``(id, community)`` of every page in ``edges`` (src, dst), named by the community's smallest page.

    Links count in either direction, repeated ones once and self-links not at all; a
    page without other links is alone in its community.
    """
    pages = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    distinct = edges.where("src != dst").select("src", "dst").distinct()
    both = distinct.union(distinct.select("dst", "src")).toDF("id", "neighbour")
    links = cut_lineage(both.groupBy("id", "neighbour").agg(F.count(F.lit(1)).alias("w")))
    members = cut_lineage(pages.withColumn("node", F.col("id")))
    while not links.isEmpty():
        state, better = _settle(links)
        if not better:
            break
        found = state.select(F.col("id").alias("node"), "community")
        members = cut_lineage(members.join(found, "node", "left").select("id", F.coalesce("community", "node").alias("node")))
        met = cut_lineage(links.join(found.toDF("neighbour", "to"), "neighbour").groupBy("id", "to").agg(F.sum("w").alias("w")))
        links = cut_lineage(met.join(found.toDF("id", "from"), "id").groupBy("from", "to").agg(F.sum("w").alias("w")).toDF("id", "neighbour", "w"))
    names = cut_lineage(members.groupBy("node").agg(F.min("id").alias("community")))
    return members.join(names, "node").select("id", "community")
