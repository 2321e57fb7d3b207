"""Graph jobs over line-based graph tables.

Each job takes ``(spark, tables_dir)`` and reads one of

* ``link_lines(file_name, line)``: an edge list of page names, ``src dst``;
* ``hop_node_lines(file_name, line)``: unweighted adjacency records;
* ``weighted_node_lines(file_name, line)``: weighted adjacency records.

Parsing jobs set malformed lines aside in a quarantine folder (Parquet,
``file_name`` and ``line``); other jobs ignore them. Iterative jobs cut their
lineage every round in the shared checkpoint folder. Jobs that write take an
``output_dir``; when none is given a fresh folder under the checkpoint folder
is used.

The ``*_SQL`` constants state results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.operators import components, graphs, ranking, search
from inkgraph.session import cut_lineage, cut_lineage_partitioned, scratch_path, table
from inkgraph.sources import graph as graph_io
from inkgraph.sources import sinks


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_path(spark, name)


def _quarantine(malformed: DataFrame, path: str) -> None:
    malformed.write.mode("errorifexists").parquet(path)


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``(src, dst)`` rows of ``link_lines``; malformed lines ignored."""
    return graph_io.parse_edge_list(table(spark, tables_dir, "link_lines")).valid


def weighted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid parsed records of ``weighted_node_lines``."""
    return graph_io.parse_weighted_records(table(spark, tables_dir, "weighted_node_lines")).valid


def hop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid parsed records of ``hop_node_lines``."""
    return graph_io.parse_hop_records(table(spark, tables_dir, "hop_node_lines")).valid


# Valid edge-list rows: blank lines skipped, split at single spaces.
LINKS_SQL = (
    "SELECT f[1] AS src, f[2] AS dst FROM (SELECT CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM link_lines WHERE line <> '') "
    "WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''"
)
_DISTINCT_LINKS_SQL = f"SELECT DISTINCT src, dst FROM ({LINKS_SQL})"

_ADJ = r"([0-9]+)[ \t]+([^|]*)\|([^|]*)\|([^|]*)"
_INT_ITEMS = "list_transform(list_filter(string_split({f}, ','), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT))"


def _records_sql(table_name: str, weighted: bool) -> str:
    pattern = _ADJ + (r"\|([^|]*)" if weighted else "")
    names = "['id', 't', 'w', 'd', 'c']" if weighted else "['id', 't', 'd', 'c']"
    w_check = (
        r"AND regexp_full_match(g.w, '[-0-9,]*') "
        f"AND coalesce(list_bool_and(list_transform({_INT_ITEMS.format(f='g.w')}, lambda x: x IS NOT NULL)), true) "
        if weighted
        else ""
    )
    weights = (
        f", list_transform(range(len(tg)), lambda i: coalesce(wl[i + 1], wl[-1], 0)) AS weights"
        if weighted
        else ""
    )
    wl = f", {_INT_ITEMS.format(f='g.w')} AS wl" if weighted else ""
    return (
        f"SELECT id, tg AS targets{weights}, distance, color FROM ("
        f"SELECT TRY_CAST(g.id AS BIGINT) AS id, {_INT_ITEMS.format(f='g.t')} AS tg{wl}, "
        "CASE WHEN g.d = 'Integer.MAX_VALUE' THEN NULL ELSE TRY_CAST(g.d AS BIGINT) END AS distance, g.c AS color "
        f"FROM (SELECT regexp_extract(line, '^{pattern}$', {names}) AS g FROM {table_name} "
        f"WHERE regexp_full_match(line, '{pattern}')) "
        "WHERE TRY_CAST(g.id AS BIGINT) IS NOT NULL AND regexp_full_match(g.t, '[0-9,]*') "
        f"AND coalesce(list_bool_and(list_transform({_INT_ITEMS.format(f='g.t')}, lambda x: x IS NOT NULL)), true) {w_check}"
        r"AND regexp_full_match(g.d, '-?[0-9]+|Integer\.MAX_VALUE') "
        "AND (g.d = 'Integer.MAX_VALUE' OR TRY_CAST(g.d AS BIGINT) IS NOT NULL) AND g.c IN ('WHITE', 'GRAY', 'BLACK'))"
    )


WEIGHTED_RECORDS_SQL = _records_sql("weighted_node_lines", weighted=True)
HOP_RECORDS_SQL = _records_sql("hop_node_lines", weighted=False)


# ---------------------------------------------------------------- parsing


def edge_list_parse(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid ``(src, dst)`` rows; malformed lines go to ``quarantine_dir``."""
    parsed = graph_io.parse_edge_list(table(spark, tables_dir, "link_lines"))
    _quarantine(parsed.malformed, _out(spark, quarantine_dir, "edge_list_malformed"))
    return parsed.valid


EDGE_LIST_PARSE_SQL = LINKS_SQL


def hop_graph_parse(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid unweighted records ``(id, targets, distance, color)``."""
    parsed = graph_io.parse_hop_records(table(spark, tables_dir, "hop_node_lines"))
    _quarantine(parsed.malformed, _out(spark, quarantine_dir, "hop_graph_malformed"))
    return parsed.valid


HOP_GRAPH_PARSE_SQL = HOP_RECORDS_SQL


def weighted_graph_parse(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid weighted records ``(id, targets, weights, distance, color)``."""
    parsed = graph_io.parse_weighted_records(table(spark, tables_dir, "weighted_node_lines"))
    _quarantine(parsed.malformed, _out(spark, quarantine_dir, "weighted_graph_malformed"))
    return parsed.valid


WEIGHTED_GRAPH_PARSE_SQL = WEIGHTED_RECORDS_SQL

_WEIGHTED_EDGES_SQL = (
    f"SELECT DISTINCT id AS src, unnest(targets) AS dst, unnest(weights) AS weight FROM ({WEIGHTED_RECORDS_SQL})"
)
_WEIGHTED_STATES_SQL = (
    f"SELECT id, count(*)::BIGINT AS records, min(distance) AS distance, "
    "['WHITE', 'GRAY', 'BLACK'][max(CASE color WHEN 'WHITE' THEN 1 WHEN 'GRAY' THEN 2 ELSE 3 END)] AS color "
    f"FROM ({WEIGHTED_RECORDS_SQL}) GROUP BY id"
)


def weighted_graph_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The merged weighted graph as record lines ``(id, line)``, also written as text."""
    g = _weighted_graph(spark, tables_dir)
    result = cut_lineage(sinks.adjacency_lines(g.nodes, g.edges, weighted=True))
    sinks.write_lines(result.select(F.col("line").alias("value")), _out(spark, output_dir, "weighted_graph_export"))
    return result


WEIGHTED_GRAPH_EXPORT_SQL = (
    f"WITH e AS ({_WEIGHTED_EDGES_SQL}), s AS ({_WEIGHTED_STATES_SQL}), "
    "n AS (SELECT id FROM s UNION SELECT dst FROM e), "
    "l AS (SELECT src, string_agg(dst::VARCHAR || ',', '' ORDER BY dst, weight) AS t, "
    "string_agg(weight::VARCHAR || ',', '' ORDER BY dst, weight) AS w FROM e GROUP BY src) "
    "SELECT n.id, n.id::VARCHAR || chr(9) || coalesce(l.t, '') || '|' || coalesce(l.w, '') || '|' || "
    "coalesce(s.distance::VARCHAR, 'Integer.MAX_VALUE') || '|' || coalesce(s.color, 'WHITE') AS line "
    "FROM n LEFT JOIN s USING (id) LEFT JOIN l ON l.src = n.id"
)


def merge_node_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record id: ``(id, records, distance, color, out_edges)``."""
    return graphs.merge_records(weighted_records(spark, tables_dir))


MERGE_NODE_RECORDS_SQL = (
    f"WITH e AS ({_WEIGHTED_EDGES_SQL}), s AS ({_WEIGHTED_STATES_SQL}) "
    "SELECT s.id, s.records, s.distance, s.color, coalesce(o.n, 0)::BIGINT AS out_edges FROM s "
    "LEFT JOIN (SELECT src, count(*) AS n FROM e GROUP BY src) o ON o.src = s.id"
)


def frontier_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One expansion step of the weighted search over the merged records."""
    records = cut_lineage(weighted_records(spark, tables_dir))
    states = graphs.merge_records(records).select("id", "distance", "color")
    edges = graphs.record_edges(records).distinct()
    return search.expand_frontier(states, edges, weighted=True)


FRONTIER_EXPANSION_SQL = (
    f"WITH e AS ({_WEIGHTED_EDGES_SQL}), s AS ({_WEIGHTED_STATES_SQL}) "
    "SELECT id, distance, CASE WHEN color = 'GRAY' THEN 'BLACK' ELSE color END AS color FROM s "
    "UNION ALL SELECT e.dst AS id, s.distance + e.weight AS distance, 'GRAY' AS color FROM s JOIN e ON e.src = s.id WHERE s.color = 'GRAY'"
)


# ---------------------------------------------------------------- link graph


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of the edge list."""
    return ranking.distinct_edges(links(spark, tables_dir))


DISTINCT_LINKS_SQL = _DISTINCT_LINKS_SQL


def link_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, neighbors, out_degree)`` for every page with out-links."""
    return ranking.adjacency_lists(links(spark, tables_dir))


LINK_ADJACENCY_SQL = (
    f"SELECT src, list(dst ORDER BY dst) AS neighbors, count(*)::BIGINT AS out_degree FROM ({_DISTINCT_LINKS_SQL}) GROUP BY src"
)


def link_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, out_degree, in_degree)`` over distinct links."""
    return ranking.link_degrees(links(spark, tables_dir))


LINK_DEGREES_SQL = (
    f"WITH l AS ({_DISTINCT_LINKS_SQL}), o AS (SELECT src AS id, count(*) AS o FROM l GROUP BY src), "
    "i AS (SELECT dst AS id, count(*) AS i FROM l GROUP BY dst) "
    "SELECT coalesce(o.id, i.id) AS id, coalesce(o.o, 0)::BIGINT AS out_degree, coalesce(i.i, 0)::BIGINT AS in_degree "
    "FROM o FULL OUTER JOIN i ON o.id = i.id"
)


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round contributions ``(src, dst, contribution)``."""
    weighted = cut_lineage(ranking.weighted_links(links(spark, tables_dir)))
    return ranking.rank_contributions(weighted, ranking.initial_ranks(weighted))


RANK_CONTRIBUTIONS_SQL = (
    f"WITH l AS ({_DISTINCT_LINKS_SQL}) SELECT src, dst, 1.0::DOUBLE / (count(*) OVER (PARTITION BY src))::DOUBLE AS contribution FROM l"
)


def rank_update(spark: SparkSession, tables_dir: str, damping: float = 0.9) -> DataFrame:
    """Ranks after one PageRank round."""
    weighted = cut_lineage(ranking.weighted_links(links(spark, tables_dir)))
    return ranking.update_ranks(ranking.rank_contributions(weighted, ranking.initial_ranks(weighted)), damping)


def _pagerank_sql(rounds: int, history: bool = False) -> str:
    ctes = [
        f"l AS (SELECT src, dst, (count(*) OVER (PARTITION BY src))::DOUBLE AS out FROM ({_DISTINCT_LINKS_SQL}))",
        "r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM l)",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"r{r} AS (SELECT l.dst AS id, 0.1::DOUBLE + 0.9::DOUBLE * sum(r{r - 1}.rank / l.out) AS rank "
            f"FROM r{r - 1} JOIN l ON l.src = r{r - 1}.id GROUP BY l.dst)"
        )
    head = "WITH " + ", ".join(ctes) + " "
    if history:
        return head + " UNION ALL ".join(f"SELECT {r}::INTEGER AS iteration, id, rank FROM r{r}" for r in range(rounds + 1))
    return head + f"SELECT id, rank FROM r{rounds}"


RANK_UPDATE_SQL = _pagerank_sql(1)


def pagerank_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, iterations: int = 10, damping: float = 0.9) -> DataFrame:
    """Ten PageRank rounds over the edge list, written as ``(id,rank)`` lines.

    Writes ``<output_dir>/ranks`` and the malformed lines to
    ``<output_dir>/malformed``.
    """
    out = _out(spark, output_dir, "pagerank_report")
    parsed = graph_io.parse_edge_list(table(spark, tables_dir, "link_lines"))
    _quarantine(parsed.malformed, f"{out}/malformed")
    ranks = ranking.pagerank(parsed.valid, iterations, damping)
    sinks.write_tuple_text(ranks, f"{out}/ranks", "id", "rank")
    return ranks


PAGERANK_REPORT_SQL = _pagerank_sql(10)


def pagerank_history(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """``(iteration, id, rank)`` for rounds 0..10."""
    return ranking.pagerank_history(links(spark, tables_dir), iterations)


PAGERANK_HISTORY_SQL = _pagerank_sql(10, history=True)


def pagerank_to_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank iterated to its fixed point."""
    return ranking.pagerank(links(spark, tables_dir), None)


def pagerank_normalised(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Textbook PageRank, whose ranks add up to 1, after ten rounds."""
    return ranking.normalised_pagerank(links(spark, tables_dir), iterations)


def _normalised_sql(rounds: int) -> str:
    steps = [
        f"l AS (SELECT src, dst, (count(*) OVER (PARTITION BY src))::DOUBLE AS out FROM ({_DISTINCT_LINKS_SQL}))",
        "p AS (SELECT src AS id FROM l UNION SELECT dst FROM l)",
        "n AS (SELECT count(*)::DOUBLE AS n FROM p)",
        "r0 AS (SELECT id, 1 / n AS rank FROM p, n)",
    ]
    for r in range(1, rounds + 1):
        steps.append(
            f"r{r} AS MATERIALIZED (SELECT p.id, 0.1::DOUBLE / n + 0.9::DOUBLE * (coalesce(c.rank, 0) + d.rank / n) AS rank FROM p CROSS JOIN n "
            f"CROSS JOIN (SELECT coalesce(sum(rank), 0) AS rank FROM r{r - 1} WHERE id NOT IN (SELECT src FROM l)) d "
            f"LEFT JOIN (SELECT dst, sum(rank / out) AS rank FROM r{r - 1} JOIN l ON src = id GROUP BY dst) c ON c.dst = p.id)"
        )
    return f"WITH {', '.join(steps)} SELECT id, rank FROM r{rounds}"


PAGERANK_NORMALISED_SQL = _normalised_sql(10)


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after ten rounds."""
    return ranking.top_ranked(ranking.pagerank(links(spark, tables_dir), 10), k)


# ---------------------------------------------------------------- searches


def _weighted_graph(spark: SparkSession, tables_dir: str) -> graphs.Graph:
    # The parsed records feed node states, edges and targets: parse them once.
    return graphs.build_graph(cut_lineage(weighted_records(spark, tables_dir)))


def _hop_graph(spark: SparkSession, tables_dir: str) -> graphs.Graph:
    return graphs.build_graph(cut_lineage(hop_records(spark, tables_dir)))


def _search_job(
    spark: SparkSession,
    records: graph_io.Parsed,
    weighted: bool,
    out: str,
    iterations: int,
    resume_dir: str | None,
    resume_round: int,
) -> DataFrame:
    _quarantine(records.malformed, f"{out}/malformed")
    if resume_dir is None:
        g = graphs.build_graph(cut_lineage(records.valid))
        nodes, first = graphs.search_start(g.nodes) if weighted else g.nodes, 0
    else:
        saved = graph_io.read_weighted_graph(spark, resume_dir) if weighted else graph_io.read_graph(spark, resume_dir)
        g = graphs.build_graph(cut_lineage(saved.valid))
        nodes, first = g.nodes, resume_round
    lists = cut_lineage_partitioned(sinks.adjacency_text(g.edges, weighted).repartition("id"))
    prepared = search.search_edges(g.edges, weighted)
    state = None
    for r, state in search.search_rounds(nodes, prepared, iterations - first, reopen=weighted):
        if r > 0:
            sinks.write_records(state, lists, f"{out}/round_{first + r:03d}", weighted)
    return state


def bfs_search_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    iterations: int = 4,
    resume_dir: str | None = None,
    resume_round: int = 0,
) -> DataFrame:
    """Breadth-first search writing the node records after every round.

    Round ``r`` goes to ``<output_dir>/round_<r>`` in the input record format,
    so any round's folder can be passed back as ``resume_dir`` (with
    ``resume_round=r``) to continue to the same final state.
    """
    out = _out(spark, output_dir, "bfs_search_job")
    parsed = graph_io.parse_hop_records(table(spark, tables_dir, "hop_node_lines"))
    return _search_job(spark, parsed, False, out, iterations, resume_dir, resume_round)


def shortest_paths_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    iterations: int = 4,
    resume_dir: str | None = None,
    resume_round: int = 0,
) -> DataFrame:
    """Weighted shortest-path search writing the node records after every round."""
    out = _out(spark, output_dir, "shortest_paths_job")
    parsed = graph_io.parse_weighted_records(table(spark, tables_dir, "weighted_node_lines"))
    return _search_job(spark, parsed, True, out, iterations, resume_dir, resume_round)


def search_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None, iterations: int = 4) -> DataFrame:
    """State of the weighted search after rounds 0..4, written partitioned by iteration."""
    g = _weighted_graph(spark, tables_dir)
    history = cut_lineage(search.search_history(graphs.search_start(g.nodes), g.edges, iterations, weighted=True))
    history.write.partitionBy("iteration").parquet(_out(spark, output_dir, "search_history"))
    return history


def search_history_resume(spark: SparkSession, tables_dir: str, output_dir: str | None = None, saved_round: int = 2, iterations: int = 4) -> DataFrame:
    """States of the weighted search after ``saved_round``, continued from that round's folder alone.

    The same rounds of an uninterrupted run are compared with them. Rows that only one
    of the two runs has go to ``<output_dir>/differences``, which is empty if resuming is safe.
    """
    out = _out(spark, output_dir, "search_history_resume")
    shortest_paths_job(spark, tables_dir, f"{out}/saved", saved_round)
    saved = graph_io.read_weighted_graph(spark, f"{out}/saved/round_{saved_round:03d}")
    g = graphs.build_graph(cut_lineage(saved.valid))
    later = search.search_history(g.nodes, g.edges, iterations - saved_round).where("iteration > 0")
    resumed = cut_lineage(later.withColumn("iteration", F.col("iteration") + saved_round))
    whole = search_history(spark, tables_dir, f"{out}/whole", iterations).where(F.col("iteration") > saved_round)
    only = [a.exceptAll(b).withColumn("run", F.lit(run)) for a, b, run in ((resumed, whole, "resumed"), (whole, resumed, "whole"))]
    only[0].unionByName(only[1]).write.parquet(f"{out}/differences")
    return resumed


def link_search_from_pages(spark: SparkSession, tables_dir: str, start_pages: Sequence[str] = ("hub-00", "hub-01")) -> DataFrame:
    """Hop distance of every page of the link graph from the nearest of ``start_pages``."""
    return search.distances_from(cut_lineage(links(spark, tables_dir).distinct()), start_pages)


def bfs_to_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hop distances from the GRAY sources of the unweighted graph."""
    g = _hop_graph(spark, tables_dir)
    return search.converged_distances(graphs.search_start(g.nodes), g.edges, weighted=False)


def shortest_paths_to_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final weighted distances from the GRAY sources."""
    g = _weighted_graph(spark, tables_dir)
    return search.converged_distances(graphs.search_start(g.nodes), g.edges, weighted=True)


def nearest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, source, distance)``: the closest GRAY source of each reached node."""
    g = _weighted_graph(spark, tables_dir)
    return search.nearest_source(g.nodes, g.edges)


def hop_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(distance, nodes)`` over final hop distances, NULL for unreached."""
    return search.hop_distance_histogram(bfs_to_convergence(spark, tables_dir))


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, component)`` of the weighted graph, read without direction."""
    g = _weighted_graph(spark, tables_dir)
    return components.weak_components(g.nodes, g.edges)


# ---------------------------------------------------------------- search statements

_HOP_EDGES_SQL = f"SELECT DISTINCT id AS src, unnest(targets) AS dst, 1::BIGINT AS weight FROM ({HOP_RECORDS_SQL})"
_HOP_STATES_SQL = (
    "SELECT id, min(distance) AS distance, "
    "['WHITE', 'GRAY', 'BLACK'][max(CASE color WHEN 'WHITE' THEN 1 WHEN 'GRAY' THEN 2 ELSE 3 END)] AS color "
    f"FROM ({HOP_RECORDS_SQL}) GROUP BY id"
)


def _graph_ctes(edges_sql: str, states_sql: str) -> str:
    # Cheapest edge per pair, merged states, all nodes, and the GRAY sources.
    return (
        f"e AS (SELECT src, dst, min(weight) AS w FROM ({edges_sql}) GROUP BY src, dst), "
        f"s AS ({states_sql}), "
        "nodes AS (SELECT id FROM s UNION SELECT dst FROM e), "
        "sources AS (SELECT id, distance FROM s WHERE color = 'GRAY' AND distance IS NOT NULL)"
    )


def _rounds_sql(edges_sql: str, states_sql: str, rounds: int) -> str:
    """State after every round 0..rounds: cheapest walk of at most r edges, GRAY if it improved at r."""
    return (
        f"WITH RECURSIVE {_graph_ctes(edges_sql, states_sql)}, "
        "walk(id, d, hops) AS (SELECT id, distance, 0 FROM sources UNION ALL "
        f"SELECT e.dst, min(walk.d + e.w), walk.hops + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.hops < {rounds} "
        "GROUP BY e.dst, walk.hops), "
        f"rounds AS (SELECT unnest(range({rounds + 1})) AS r), "
        "b AS (SELECT rounds.r, walk.id, min(walk.d) AS d FROM rounds JOIN walk ON walk.hops <= rounds.r GROUP BY rounds.r, walk.id), "
        "st AS (SELECT g.r, g.id, b.d, lag(b.d) OVER (PARTITION BY g.id ORDER BY g.r) AS prev "
        "FROM (SELECT rounds.r, nodes.id FROM rounds JOIN nodes ON true) g LEFT JOIN b ON b.r = g.r AND b.id = g.id) "
        "SELECT r::INTEGER AS iteration, id, d AS distance, CASE WHEN d IS NULL THEN 'WHITE' WHEN r = 0 THEN 'GRAY' "
        "WHEN prev IS NULL OR d < prev THEN 'GRAY' ELSE 'BLACK' END AS color FROM st"
    )


def _converged_sql(edges_sql: str, states_sql: str) -> str:
    """Final distances from the sources, relaxed until no distance improves."""
    return (
        f"WITH RECURSIVE {_graph_ctes(edges_sql, states_sql)}, "
        "sp(id, d) USING KEY (id) AS (SELECT id, distance FROM sources UNION "
        "SELECT n.id, n.d FROM (SELECT e.dst AS id, min(sp.d + e.w) AS d FROM sp JOIN e ON e.src = sp.id GROUP BY e.dst) n "
        "LEFT JOIN recurring.sp r ON r.id = n.id WHERE r.d IS NULL OR n.d < r.d) "
        "SELECT nodes.id, sp.d AS distance, CASE WHEN sp.d IS NULL THEN 'WHITE' ELSE 'BLACK' END AS color "
        "FROM nodes LEFT JOIN sp ON sp.id = nodes.id"
    )


SEARCH_HISTORY_SQL = _rounds_sql(_WEIGHTED_EDGES_SQL, _WEIGHTED_STATES_SQL, 4)
SHORTEST_PATHS_JOB_SQL = f"SELECT id, distance, color FROM ({SEARCH_HISTORY_SQL}) WHERE iteration = 4"
SEARCH_HISTORY_RESUME_SQL = f"SELECT * FROM ({SEARCH_HISTORY_SQL}) WHERE iteration > 2"
BFS_SEARCH_JOB_SQL = (
    f"SELECT id, distance, color FROM ({_rounds_sql(_HOP_EDGES_SQL, _HOP_STATES_SQL, 4)}) WHERE iteration = 4"
)
SHORTEST_PATHS_TO_CONVERGENCE_SQL = _converged_sql(_WEIGHTED_EDGES_SQL, _WEIGHTED_STATES_SQL)
BFS_TO_CONVERGENCE_SQL = _converged_sql(_HOP_EDGES_SQL, _HOP_STATES_SQL)
LINK_SEARCH_FROM_PAGES_SQL = _converged_sql(
    f"SELECT src, dst, 1::BIGINT AS weight FROM ({_DISTINCT_LINKS_SQL})",
    "SELECT id, 0::BIGINT AS distance, CASE WHEN id IN ('hub-00', 'hub-01') THEN 'GRAY' ELSE 'WHITE' END AS color "
    f"FROM (SELECT src AS id FROM ({LINKS_SQL}) UNION SELECT dst FROM ({LINKS_SQL}))",
)
HOP_DISTANCE_HISTOGRAM_SQL = f"SELECT distance, count(*)::BIGINT AS nodes FROM ({BFS_TO_CONVERGENCE_SQL}) GROUP BY distance"
NEAREST_SOURCE_SQL = (
    f"WITH RECURSIVE {_graph_ctes(_WEIGHTED_EDGES_SQL, _WEIGHTED_STATES_SQL)}, "
    "sp(id, d, s) USING KEY (id) AS (SELECT id, distance, id FROM sources UNION "
    "SELECT n.id, n.o.d, n.o.s FROM (SELECT e.dst AS id, min({'d': sp.d + e.w, 's': sp.s}) AS o "
    "FROM sp JOIN e ON e.src = sp.id GROUP BY e.dst) n LEFT JOIN recurring.sp r ON r.id = n.id "
    "WHERE r.d IS NULL OR n.o.d < r.d OR (n.o.d = r.d AND n.o.s < r.s)) "
    "SELECT id, s AS source, d AS distance FROM sp"
)
TOP_RANKED_PAGES_SQL = (
    f"SELECT (row_number() OVER (ORDER BY rank DESC, id))::INTEGER AS position, id, rank FROM ({PAGERANK_REPORT_SQL}) "
    "ORDER BY rank DESC, id LIMIT 100"
)
WEAK_COMPONENTS_SQL = (
    f"WITH RECURSIVE {_graph_ctes(_WEIGHTED_EDGES_SQL, _WEIGHTED_STATES_SQL)}, "
    "u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e), "
    "cc(id, c) USING KEY (id) AS (SELECT id, id FROM nodes UNION "
    "SELECT n.id, n.c FROM (SELECT u.b AS id, min(cc.c) AS c FROM cc JOIN u ON u.a = cc.id GROUP BY u.b) n "
    "JOIN recurring.cc r ON r.id = n.id WHERE n.c < r.c) "
    "SELECT id, c AS component FROM cc"
)


# ---------------------------------------------------------------- building blocks as jobs


def merge_node_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One expansion of the weighted records merged back into one state per node."""
    return search.merge_node_states(frontier_expansion(spark, tables_dir), reopen=True)


MERGE_NODE_STATES_SQL = (
    "SELECT id, CASE WHEN own IS NULL THEN offer WHEN offer IS NULL THEN own ELSE least(own, offer) END AS distance, "
    "CASE WHEN offer IS NOT NULL AND (own IS NULL OR offer < own) THEN 'GRAY' "
    "ELSE ['WHITE', 'GRAY', 'BLACK'][coalesce(c, 0) + 1] END AS color FROM ("
    "SELECT id, min(distance) FILTER (WHERE color <> 'GRAY') AS own, min(distance) FILTER (WHERE color = 'GRAY') AS offer, "
    "max(CASE color WHEN 'WHITE' THEN 0 WHEN 'GRAY' THEN 1 WHEN 'BLACK' THEN 2 END) FILTER (WHERE color <> 'GRAY') AS c "
    f"FROM ({FRONTIER_EXPANSION_SQL}) GROUP BY id)"
)


def bfs(spark: SparkSession, tables_dir: str, iterations: int = 4) -> DataFrame:
    """Breadth-first search over the unweighted records for ``iterations`` rounds."""
    g = _hop_graph(spark, tables_dir)
    return search.bfs(g.nodes, g.edges, iterations)


BFS_SQL = BFS_SEARCH_JOB_SQL


def shortest_paths(spark: SparkSession, tables_dir: str, iterations: int = 4) -> DataFrame:
    """Weighted frontier search for ``iterations`` rounds."""
    g = _weighted_graph(spark, tables_dir)
    return search.shortest_paths(graphs.search_start(g.nodes), g.edges, iterations)


SHORTEST_PATHS_SQL = SHORTEST_PATHS_JOB_SQL


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Ranks after ``iterations`` PageRank rounds over the edge list."""
    return ranking.pagerank(links(spark, tables_dir), iterations)


PAGERANK_SQL = PAGERANK_REPORT_SQL


def graph_records_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The merged weighted graph written as record lines and read back: ``(line)``."""
    out = _out(spark, output_dir, "graph_records_text")
    g = graphs.build_graph(weighted_records(spark, tables_dir))
    sinks.write_graph(g.nodes, g.edges, out, weighted=True)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


GRAPH_RECORDS_TEXT_SQL = f"SELECT line FROM ({WEIGHTED_GRAPH_EXPORT_SQL})"
