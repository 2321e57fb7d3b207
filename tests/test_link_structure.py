"""Structure of small random graphs against brute-force versions."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from inkgraph.operators import  search


def random_links(seed, nodes, links, hub=False):
    rng = random.Random(seed)
    name = lambda: rng.choice("abcXYZ") + str(rng.randrange(nodes))
    found = [(name(), name()) for _ in range(links)]
    found += found[:5] + [("a0", "a0"), ("lone", "lone")]
    return found + [("hub", b) for _, b in found[: links // 2]] if hub else found


def frame(spark, links):
    return spark.createDataFrame(links, "src string, dst string")


def reachable(links):
    after = defaultdict(set)
    for a, b in links:
        after[a].add(b)
    nodes = {x for link in links for x in link}
    levels = {}
    for start in nodes:
        seen, edge, sizes = {start}, {start}, [1]
        while edge:
            edge = {b for a in edge for b in after[a]} - seen
            seen |= edge
            sizes.append(len(seen))
        levels[start] = (seen, sizes)
    return levels


def test_cheapest_routes_with_cycles_of_no_weight(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(40), rng.randrange(40), rng.choice([0, 0, 1, 2, 5])) for _ in range(120)] + [(0, 1, 0), (1, 0, 0), (3, 3, 0), (0, 5, -4)]
    nodes = [(i, {0: 2, 7: 0, 9: 50}.get(i), "GRAY" if i in (0, 7, 9, 11) else "WHITE") for i in range(41)]
    best = {i: (d, 0) for i, d, c in nodes if c == "GRAY" and d is not None}
    valid = [e for e in edges if e[2] >= 0]
    for _ in range(60):
        for a, b, w in valid:
            if a in best:
                best[b] = min(best.get(b, (10**9, 0)), (best[a][0] + w, best[a][1] + 1))
    want = {}
    for i, (d, h) in best.items():
        before = [a for a, b, w in valid if b == i and a in best and (best[a][0] + w, best[a][1] + 1) == (d, h)]
        want[i] = (d, h, min(before) if h else None)
    found = search.cheapest_routes(spark.createDataFrame(nodes, "id long, distance long, color string"), spark.createDataFrame(edges, "src long, dst long, weight long"))
    assert {r.id: (r.distance, r.hops, r.previous) for r in found.collect()} == want


def test_breadth_first_search_keeps_known_distances(spark):
    nodes = spark.createDataFrame([(1, 0, "GRAY"), (2, None, "WHITE"), (3, 5, "BLACK"), (4, 1, "BLACK")], "id long, distance long, color string")
    edges = spark.createDataFrame([(1, 2), (2, 4), (3, 1)], "src long, dst long")
    got = {r.id: (r.distance, r.color) for r in search.bfs(nodes, edges, 4).collect()}
    assert got == {1: (0, "BLACK"), 2: (1, "BLACK"), 3: (5, "BLACK"), 4: (1, "BLACK")}
