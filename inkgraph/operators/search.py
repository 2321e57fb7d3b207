"""Frontier graph search: breadth-first search and weighted shortest paths.

The state is a flat ``(id, distance, color)`` table: WHITE is unreached,
GRAY is the frontier and BLACK is expanded. One round is

1. the frontier (GRAY nodes) joined to its out-edges, each edge offering
   ``distance + weight`` (``+ 1`` without weights) to its target;
2. the offers reduced to one minimum per target (partial aggregation before
   the shuffle, so a hub receiving many offers costs one row per map task);
3. the state left-joined to the minima on the node id.

Edges are hash-partitioned once by source (hot sources spread over salt
buckets) and checkpointed; the state is hash-partitioned by node id and
every round's state is checkpointed in the shared checkpoint folder with
that partitioning kept. A round therefore shuffles only the frontier rows
and the pre-aggregated offers, never the edges or the whole state, and a
lost executor costs at most one round.

With ``reopen`` (weighted search) a node whose distance strictly falls
becomes GRAY again, so after ``k`` rounds a distance is the cheapest path of
at most ``k`` edges (frontier Bellman-Ford). Without it (breadth-first
search) only unreached nodes join the frontier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.operators.graphs import color_name, color_rank
from inkgraph.operators.skew import hot_keys, join_spread, repeat_for_salts, salt_rows, shuffle_partitions
from inkgraph.session import cut_lineage, cut_lineage_partitioned


class PreparedEdges(NamedTuple):
    """Search edges ``(src, dst, weight[, salt])`` and the hot sources.

    Without hot sources the edges are partitioned by ``src`` alone, so the
    frontier (a filter of the state, partitioned by id) meets them without
    a shuffle; with hot sources they are partitioned by ``(src, salt)``.
    """

    edges: DataFrame
    hot: DataFrame
    salted: bool


def search_edges(edges: DataFrame, weighted: bool) -> PreparedEdges:
    """Edges as the search uses them, one row per ``(src, dst)``.

    Parallel edges only matter through their cheapest weight. Without
    weights every edge costs 1. Edges with a NULL endpoint or weight are
    ignored.
    """
    valid = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if weighted:
        valid = valid.where(F.col("weight").isNotNull())
        flat = valid.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    else:
        flat = valid.select("src", "dst").distinct().withColumn("weight", F.lit(1).cast("long"))
    return spread_edges(flat)


def spread_edges(edges: DataFrame) -> PreparedEdges:
    """Edges ``(src, dst, ...)`` stored where rows of their sources can meet them.

    A source holding more than an average partition's share of the edges has
    them spread over several salt buckets, so no task carries a hub's whole
    adjacency. The edges are checkpointed with their hash partitioning.
    """
    flat = cut_lineage(edges)
    hot = cut_lineage(hot_keys(flat, "src", shuffle_partitions(flat)))
    if hot.isEmpty():
        partitioned = flat.repartition("src").sortWithinPartitions("src")
        return PreparedEdges(cut_lineage_partitioned(partitioned), hot, False)
    salted = salt_rows(flat, "src", "dst", hot)
    partitioned = salted.repartition("src", "salt").sortWithinPartitions("src", "salt")
    return PreparedEdges(cut_lineage_partitioned(partitioned), hot, True)


def along_edges(frontier: DataFrame, prepared: PreparedEdges) -> DataFrame:
    """Join rows ``(src, ...)`` to their out-edges, repeating hot sources per salt."""
    if not prepared.salted:
        return frontier.join(prepared.edges, "src")
    spread = repeat_for_salts(frontier, "src", prepared.hot)
    return spread.join(prepared.edges, ["src", "salt"])


def expand_frontier(nodes: DataFrame, edges: DataFrame, weighted: bool = True) -> DataFrame:
    """One expansion as a multiset of candidate states ``(id, distance, color)``.

    Every node is emitted with GRAY turned BLACK; each GRAY node also sends
    ``(target, distance + weight, GRAY)`` along each of its edges.
    """
    own = nodes.select(
        "id", "distance", F.when(F.col("color") == "GRAY", F.lit("BLACK")).otherwise(F.col("color")).alias("color")
    )
    cost = F.col("weight") if weighted else F.lit(1).cast("long")
    frontier = nodes.where(F.col("color") == "GRAY").select(F.col("id").alias("src"), F.col("distance").alias("_d"))
    offers = join_spread(edges, frontier, "src", "dst").select(
        F.col("dst").alias("id"), (F.col("_d") + cost).alias("distance"), F.lit("GRAY").alias("color")
    )
    return own.unionByName(offers)


def merge_node_states(candidates: DataFrame, reopen: bool = True) -> DataFrame:
    """Reduce candidate states to one per node.

    The distance is the minimum; the colour is the darkest, except that an
    offer (a GRAY candidate) makes an unreached node GRAY and, with
    ``reopen``, also a reached node whose distance it strictly lowers.
    """
    is_offer = F.col("color") == "GRAY"
    merged = candidates.groupBy("id").agg(
        F.min(F.when(~is_offer, F.col("distance"))).alias("_own"),
        F.min(F.when(is_offer, F.col("distance"))).alias("_offer"),
        F.max(F.when(~is_offer, color_rank("color"))).alias("_c"),
    )
    return _merged(merged, reopen)


def _merged(merged: DataFrame, reopen: bool) -> DataFrame:
    own, offer = F.col("_own"), F.col("_offer")
    if reopen:
        gray = offer.isNotNull() & (own.isNull() | (offer < own))
    else:
        gray = offer.isNotNull() & own.isNull()
    return merged.select(
        "id",
        F.least(own, offer).alias("distance"),
        F.when(gray, F.lit("GRAY")).otherwise(color_name(F.coalesce("_c", F.lit(0)))).alias("color"),
    )


def search_round(state: DataFrame, edges: PreparedEdges, reopen: bool) -> DataFrame:
    """One round over a state partitioned by id and edges from :func:`search_edges`."""
    frontier = state.where(F.col("color") == "GRAY").select(F.col("id").alias("src"), F.col("distance").alias("_d"))
    offers = (
        along_edges(frontier, edges)
        .select(F.col("dst").alias("id"), (F.col("_d") + F.col("weight")).alias("_offer"))
        .groupBy("id")
        .agg(F.min("_offer").alias("_offer"))
    )
    expanded = state.select(
        "id",
        F.col("distance").alias("_own"),
        color_rank(F.when(F.col("color") == "GRAY", F.lit("BLACK")).otherwise(F.col("color"))).alias("_c"),
    )
    return _merged(expanded.join(offers, "id", "left"), reopen)


def search_rounds(
    nodes: DataFrame, edges: PreparedEdges, iterations: int | None, reopen: bool
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(round, state)`` for round 0 and each later round.

    ``iterations=None`` runs until no node is GRAY (for non-negative
    weights that is the fixed point). Stopping early once the frontier is
    empty does not change any later state, so the state is repeated then.
    """
    state = cut_lineage_partitioned(nodes.select("id", "distance", "color").repartition("id").sortWithinPartitions("id"))
    yield 0, state
    r = 0
    active = not state.where(F.col("color") == "GRAY").isEmpty()
    while iterations is None or r < iterations:
        if not active and iterations is None:
            return
        r += 1
        if active:
            state = cut_lineage_partitioned(search_round(state, edges, reopen))
            active = not state.where(F.col("color") == "GRAY").isEmpty()
        yield r, state


def run_search(nodes: DataFrame, edges: DataFrame, iterations: int | None = 4, weighted: bool = True, reopen: bool | None = None) -> DataFrame:
    """Final state after ``iterations`` rounds (``None``: until no frontier remains)."""
    reopen = weighted if reopen is None else reopen
    prepared = search_edges(edges, weighted)
    state = None
    for _, state in search_rounds(nodes, prepared, iterations, reopen):
        pass
    return state


def search_history(nodes: DataFrame, edges: DataFrame, iterations: int = 4, weighted: bool = True) -> DataFrame:
    """State after every round 0..iterations: ``(iteration, id, distance, color)``."""
    prepared = search_edges(edges, weighted)
    states = [
        state.select(F.lit(r).alias("iteration"), "id", "distance", "color")
        for r, state in search_rounds(nodes, prepared, iterations, reopen=weighted)
    ]
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return out


def bfs(nodes: DataFrame, edges: DataFrame, iterations: int | None = 4) -> DataFrame:
    """Breadth-first search: hop distances, no reopening."""
    return run_search(nodes, edges, iterations, weighted=False, reopen=False)


def shortest_paths(nodes: DataFrame, edges: DataFrame, iterations: int | None = 4) -> DataFrame:
    """Weighted frontier Bellman-Ford; ``None`` runs to the fixed point."""
    return run_search(nodes, edges, iterations, weighted=True, reopen=True)


def converged_distances(nodes: DataFrame, edges: DataFrame, weighted: bool) -> DataFrame:
    """Final distances from the GRAY sources: BLACK if reached, WHITE if not.

    Runs with reopening even without weights, so sources at different
    distances still give each node its true minimum.
    """
    final = run_search(nodes, edges, None, weighted=weighted, reopen=True)
    return final.select(
        "id",
        "distance",
        F.when(F.col("distance").isNotNull(), F.lit("BLACK")).otherwise(F.lit("WHITE")).alias("color"),
    )


def distances_from(edges: DataFrame, starts: Iterable[str]) -> DataFrame:
    """``(id, distance, color)``: links from the nearest of ``starts`` to every node of ``edges``.

    Starts that no edge names are ignored.
    """
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    is_start = F.col("id").isin(list(starts))
    nodes = ids.select("id", F.when(is_start, F.lit(0)).cast("long").alias("distance"), F.when(is_start, F.lit("GRAY")).otherwise(F.lit("WHITE")).alias("color"))
    return converged_distances(nodes, edges, weighted=False)


def nearest_source(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each reached node, the closest GRAY source and its distance.

    The label ``(distance, source)`` is relaxed lexicographically, so ties
    on distance go to the smallest source id. Runs until no label improves.
    """
    prepared = search_edges(edges, weighted=True)
    is_source = (F.col("color") == "GRAY") & F.col("distance").isNotNull()
    state = nodes.select(
        "id",
        F.when(is_source, F.col("distance")).alias("distance"),
        F.when(is_source, F.col("id")).alias("source"),
        is_source.alias("_active"),
    )
    state = cut_lineage_partitioned(state.repartition("id").sortWithinPartitions("id"))
    while not state.where(F.col("_active")).isEmpty():
        frontier = state.where(F.col("_active")).select(
            F.col("id").alias("src"), F.col("distance").alias("_d"), F.col("source").alias("_s")
        )
        offers = (
            along_edges(frontier, prepared)
            .select(F.col("dst").alias("id"), F.struct((F.col("_d") + F.col("weight")).alias("d"), F.col("_s").alias("s")).alias("_o"))
            .groupBy("id")
            .agg(F.min("_o").alias("_o"))
        )
        joined = state.join(offers, "id", "left")
        better = F.col("_o").isNotNull() & (
            F.col("distance").isNull()
            | (F.col("_o.d") < F.col("distance"))
            | ((F.col("_o.d") == F.col("distance")) & (F.col("_o.s") < F.col("source")))
        )
        state = cut_lineage_partitioned(
            joined.select(
                "id",
                F.when(better, F.col("_o.d")).otherwise(F.col("distance")).alias("distance"),
                F.when(better, F.col("_o.s")).otherwise(F.col("source")).alias("source"),
                better.alias("_active"),
            )
        )
    return state.where(F.col("distance").isNotNull()).select("id", "source", "distance")


def hop_distance_histogram(distances: DataFrame) -> DataFrame:
    """``(distance, nodes)``: nodes per final distance, NULL for unreached."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("nodes"))


def cheapest_routes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, distance, hops, previous)`` of every node that a route from a GRAY source reaches.

    The best routes of a node are the shortest and, among those, the ones with
    the fewest edges; ``previous`` is the smallest node right before it on any of
    them, NULL for a source that is its own best route. Since each step adds an
    edge, a cycle of weight 0 never improves a label, and following ``previous``
    always ends at a source. Edges of negative weight are ignored.
    """
    prepared = search_edges(edges.where(F.col("weight") >= 0), weighted=True)
    start = F.struct(F.col("distance"), F.lit(0).cast("long").alias("hops"))
    is_source = (F.col("color") == "GRAY") & F.col("distance").isNotNull()
    state = nodes.select("id", F.when(is_source, start).alias("best"), is_source.alias("changed"))
    state = cut_lineage_partitioned(state.repartition("id").sortWithinPartitions("id"))
    step = F.struct((F.col("best.distance") + F.col("weight")).alias("distance"), (F.col("best.hops") + 1).alias("hops"))
    while not state.where("changed").isEmpty():
        frontier = state.where("changed").select(F.col("id").alias("src"), "best")
        offers = along_edges(frontier, prepared).groupBy(F.col("dst").alias("id")).agg(F.min(step).alias("offer"))
        better = F.col("offer").isNotNull() & (F.col("best").isNull() | (F.col("offer") < F.col("best")))
        state = cut_lineage_partitioned(
            state.join(offers, "id", "left").select("id", F.when(better, F.col("offer")).otherwise(F.col("best")).alias("best"), better.alias("changed"))
        )
    reached = state.where(F.col("best").isNotNull())
    last = F.struct(step.alias("best"), F.col("src").alias("previous"))
    before = along_edges(reached.select(F.col("id").alias("src"), "best"), prepared).groupBy(F.col("dst").alias("id")).agg(F.min(last).alias("last"))
    on_route = (F.col("best.hops") > 0) & (F.col("last.best") == F.col("best"))
    return reached.join(before, "id", "left").select("id", "best.distance", "best.hops", F.when(on_route, F.col("last.previous")).alias("previous"))
