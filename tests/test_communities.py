"""Communities of small graphs whose best grouping is known."""

import random

from inkgraph.operators.communities import link_communities


def groups(spark, edges):
    return {r.id: r.community for r in link_communities(spark.createDataFrame(edges, "src string, dst string")).collect()}


def test_cliques_in_a_ring(spark):
    names = [[f"{c}{i}" for i in range(6)] for c in "abcd"]
    edges = [(x, y) for clique in names for x in clique for y in clique if x < y]
    edges += [(names[i][0], names[(i + 1) % 4][1]) for i in range(4)] + [("a0", "a1"), ("b2", "b2"), ("z", "z")]
    want = {x: clique[0] for clique in names for x in clique} | {"z": "z"}
    assert groups(spark, edges) == want
    assert groups(spark, [(y, x) for x, y in edges]) == want


def test_planted_groups_around_a_hub(spark):
    rng = random.Random(3)
    nodes = [f"n{i:02}" for i in range(60)]
    edges = [(x, y) for i, x in enumerate(nodes) for j, y in enumerate(nodes[:i]) if rng.random() < (0.5 if i % 3 == j % 3 else 0.02)]
    edges += [("hub", x) for x in nodes]
    found = groups(spark, edges)
    assert all(found[x] == found[nodes[i % 3]] for i, x in enumerate(nodes)) and len({found[x] for x in nodes}) == 3


def test_no_links(spark):
    assert groups(spark, []) == {}
    assert groups(spark, [("a", "a")]) == {"a": "a"}
