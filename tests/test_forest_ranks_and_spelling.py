"""Spanning forests, normalised ranks, searches from pages and spelling suggestions on small random input."""

import os
import random

import pytest
from pyspark.sql import functions as F

from inkgraph.operators import  search, spelling
from inkgraph.plans import graph_jobs


def kruskal(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    chosen = []
    for w, low, high in sorted((w, min(a, b), max(a, b)) for a, b, w in edges if a is not None and b is not None and w is not None and a != b):
        if find(low) != find(high):
            root[find(low)] = find(high)
            chosen.append((low, high, w))
    return sorted(chosen)


def test_search_from_pages(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("x", "c"), ("y", "y"), ("A", "b")], "src string, dst string")
    found = {r.id: (r.distance, r.color) for r in search.distances_from(edges, ["a", "x", "a", "nowhere"]).collect()}
    white = (None, "WHITE")
    assert found == {"a": (0, "BLACK"), "b": (1, "BLACK"), "c": (1, "BLACK"), "x": (0, "BLACK"), "y": white, "A": white}
    assert {r.color for r in search.distances_from(edges, []).collect()} == {"WHITE"}


@pytest.mark.parametrize("saved_round", [1, 3])
def test_resumed_search_equals_the_whole_run(spark, tables_root, scratch, saved_round):
    tables = os.path.join(tables_root, "sf0.001")
    resumed = graph_jobs.search_history_resume(spark, tables, scratch, saved_round)
    assert {r.iteration for r in resumed.select("iteration").distinct().collect()} == set(range(saved_round + 1, 5))
    assert spark.read.parquet(f"{scratch}/differences").isEmpty()


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_suggestions(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 5))): rng.randrange(1, 6) for _ in range(150)}
    # Long made-up words that differ in one place, near either end or in the middle.
    long = "".join(rng.choice("xyz") for _ in range(90))
    words |= {long: 9, long[1:]: 3, long[:45] + "q" + long[45:]: 4, long[:-1] + "q": 9, "q" + long: 1}
    want = set()
    for word, n in words.items():
        better = [(-m, other) for other, m in words.items() if m > n and one_error_apart(word, other)]
        if better:
            m, other = min(better, key=lambda x: (x[0], x[1].encode()))
            want.add((word, n, other, -m))
    counts = spark.createDataFrame(list(words.items()), "word string, count long")
    assert set(map(tuple, spelling.spelling_suggestions(counts).collect())) == want
    assert spelling.spelling_suggestions(counts.where(F.lit(False))).count() == 0
