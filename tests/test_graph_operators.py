import heapq

from inkgraph.operators import components, graphs, search
from inkgraph.sources import graph as graph_io
from inkgraph.sources import sinks

# A chain 1->...->9 with a back edge 9->8 (weight 1) and a shortcut 1->6 (weight 10).
CHAIN = ["1\t2,6,|1,10,|0|GRAY"] + [f"{i}\t{i + 1},|1,|Integer.MAX_VALUE|WHITE" for i in range(2, 9)] + [
    "9\t8,|1,|Integer.MAX_VALUE|WHITE"
]
TRACE = [
    "0* - - - - - - - -",
    "0 1* - - - 10* - - -",
    "0 1 2* - - 10 11* - -",
    "0 1 2 3* - 10 11 12* -",
    "0 1 2 3 4* 10 11 12 13*",
    "0 1 2 3 4 5* 11 12 13",
    "0 1 2 3 4 5 6* 12 13",
    "0 1 2 3 4 5 6 7* 13",
    "0 1 2 3 4 5 6 7 8*",
    "0 1 2 3 4 5 6 7 8",
]


def _node_lines(spark, lines):
    return spark.createDataFrame([("f", line) for line in lines], "file_name string, line string")


def _render(rows):
    by_id = {r.id: r for r in rows}
    out = []
    for i in range(1, 10):
        r = by_id[i]
        if r.color == "WHITE":
            out.append("-")
        else:
            out.append(f"{r.distance}{'*' if r.color == 'GRAY' else ''}")
    return " ".join(out)


def test_weighted_search_trace(spark):
    g = graphs.build_graph(graph_io.parse_weighted_records(_node_lines(spark, CHAIN)).valid)
    hist = search.search_history(graphs.search_start(g.nodes), g.edges, 9, weighted=True).collect()
    for r, expected in enumerate(TRACE):
        assert _render([x for x in hist if x.iteration == r]) == expected


def test_bfs_four_rounds(spark):
    g = graphs.build_graph(graph_io.parse_weighted_records(_node_lines(spark, CHAIN)).valid)
    state = search.bfs(graphs.search_start(g.nodes), g.edges, 4).collect()
    assert _render(state) == "0 1 2 3 4* 1 2 3 4*"


def test_rounds_compose(spark):
    g = graphs.build_graph(graph_io.parse_weighted_records(_node_lines(spark, CHAIN)).valid)
    start = graphs.search_start(g.nodes)
    two = search.shortest_paths(start, g.edges, 2)
    then_three = search.shortest_paths(two, g.edges, 3)
    five = search.shortest_paths(start, g.edges, 5)
    assert sorted(map(tuple, then_three.collect())) == sorted(map(tuple, five.collect()))


def _dijkstra(edges, sources):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    best = {}
    heap = [(d0, s, s) for s, d0 in sources.items()]
    heapq.heapify(heap)
    while heap:
        d, src, v = heapq.heappop(heap)
        if v in best:
            continue
        best[v] = (d, src)
        for u, w in adj.get(v, []):
            if u not in best:
                heapq.heappush(heap, (d + w, src, u))
    return best


def test_convergence_and_nearest_source_against_dijkstra(spark):
    # Made-up graph for the test: two sources, an unreachable node, parallel edges.
    lines = [
        "1\t2,3,|4,1,|0|GRAY",
        "3\t2,4,|1,7,|Integer.MAX_VALUE|WHITE",
        "2\t4,4|5,2|Integer.MAX_VALUE|WHITE",
        "7\t4,8,|1,|0|GRAY",
        "9\t||Integer.MAX_VALUE|WHITE",
        "10\t1,|3,|Integer.MAX_VALUE|WHITE",
    ]
    g = graphs.build_graph(graph_io.parse_weighted_records(_node_lines(spark, lines)).valid)
    edges = [tuple(r) for r in g.edges.collect()]
    best = _dijkstra(edges, {1: 0, 7: 0})
    final = {r.id: (r.distance, r.color) for r in search.converged_distances(graphs.search_start(g.nodes), g.edges, True).collect()}
    for node, (dist, color) in final.items():
        if node in best:
            assert (dist, color) == (best[node][0], "BLACK")
        else:
            assert (dist, color) == (None, "WHITE")
    near = {r.id: (r.source, r.distance) for r in search.nearest_source(g.nodes, g.edges).collect()}
    assert near == {v: (s, d) for v, (d, s) in best.items()}


def test_components_against_union_find(spark):
    pairs = [(5, 3), (3, 9), (9, 1), (2, 4), (7, 7), (8, 10), (10, 6), (12, 13), (13, 12)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 15)], "id long")
    edges = spark.createDataFrame(pairs, "src long, dst long")
    parent = {i: i for i in range(1, 15)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = {r.id: r.component for r in components.weak_components(nodes, edges).collect()}
    members = {}
    for i in range(1, 15):
        members.setdefault(find(i), []).append(i)
    assert got == {i: min(members[find(i)]) for i in range(1, 15)}


def test_parsers_quarantine_malformed_lines(spark):
    # Made-up malformed lines for the test.
    lines = ["1\t2,,3,|5|0|GRAY", "", "x1\t2|1|0|GRAY", "2\t3|inf|WHITE", "3\t4|1|0|white", "4 5,|9,8,7|2|BLACK", "5\t6"]
    parsed = graph_io.parse_weighted_records(_node_lines(spark, lines))
    assert sorted((r.id, r.targets, r.weights, r.distance, r.color) for r in parsed.valid.collect()) == [
        (1, [2, 3], [5, 5], 0, "GRAY"),
        (4, [5], [9], 2, "BLACK"),
    ]
    assert parsed.malformed.count() == 4
    links = spark.createDataFrame(
        [("f", t) for t in ["a b", "a b c", "a b ", "", "a", " a b", "a  b", "a\tb", "A b"]], "file_name string, line string"
    )
    edge = graph_io.parse_edge_list(links)
    assert sorted(map(tuple, edge.valid.collect())) == [("A", "b"), ("a", "b"), ("a", "b"), ("a", "b")]
    assert edge.malformed.count() == 4


def test_graph_export_round_trip(spark, scratch):
    lines = CHAIN + ["10\t11,|3|Integer.MAX_VALUE|WHITE", "10\t12,11,|4,3,|5|BLACK"]
    g = graphs.build_graph(graph_io.parse_weighted_records(_node_lines(spark, lines)).valid)
    exported = sinks.adjacency_lines(g.nodes, g.edges, weighted=True)
    rows = {r.id: r.line for r in exported.collect()}
    assert rows[1] == "1\t2,6,|1,10,|0|GRAY"
    assert rows[10] == "10\t11,12,|3,4,|5|BLACK"
    assert rows[12] == "12\t||Integer.MAX_VALUE|WHITE"
    path = sinks.write_graph(g.nodes, g.edges, f"{scratch}/graph", weighted=True)
    back = graphs.build_graph(graph_io.read_weighted_graph(spark, path).valid)
    assert sorted(map(tuple, back.nodes.collect())) == sorted(map(tuple, g.nodes.collect()))
    assert sorted(map(tuple, back.edges.collect())) == sorted(map(tuple, g.edges.collect()))


def test_unit_weight_search_equals_bfs(spark):
    import random

    rng = random.Random(3)
    # Made-up random graph for the test: 60 nodes, three sources at distance 0.
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(150)}
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src long, dst long, weight long")
    nodes = spark.createDataFrame(
        [(i, 0 if i in (0, 1, 2) else None, "GRAY" if i in (0, 1, 2) else "WHITE") for i in range(60)],
        "id long, distance long, color string",
    )
    for rounds in (1, 3, 6):
        weighted = sorted(map(tuple, search.shortest_paths(nodes, edges, rounds).collect()))
        hops = sorted(map(tuple, search.bfs(nodes, edges.drop("weight"), rounds).collect()))
        assert weighted == hops
