"""Collocations, resampling and sharding against brute-force versions on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkgraph.llm import collocations, resampling, sharding

ODD = [None, "", " \t", ".,;", "one", "A.b c", "Ünï İ 東京 naïve", "a\x00b \x1f c", "word " * 500, "x\ny x\ny"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(seed, n, vocabulary=12):
    rng = random.Random(seed)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(vocabulary)]
    return [" ".join(rng.choice(words[: rng.randint(2, vocabulary)]) + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def plain_collocations(rows, min_count, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in candidates.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(p) == 2):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(c for p, c in f.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_plain_counts(spark, top):
    rows = [(t, [None, "en", "de a/\t"][i % 3], i) for i, t in enumerate(ODD + texts(1, 150))]
    docs = spark.createDataFrame(rows + rows[:30], "text string, lang string, word int").repartition(5)
    got = sorted(map(tuple, collocations.find_collocations(docs, top=top).collect()))
    want = plain_collocations([r[:2] for r in rows + rows[:30]], collocations.MIN_COUNT, top)
    assert got == want and len(got) > 20
    assert collocations.find_collocations(docs.limit(0)).collect() == []


def test_collocation_scores_beyond_64_bits(spark):
    a, left, right = 3_000_000_000, 3_000_000_001, 7_000_000_003
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(F.expr(collocations._score("a", "l", "r"))).first()
    assert row[0] == 1000000 * a * a // (left * right)


def plain_sample(rows, targets):
    def features(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def buckets(all_texts):
        return Counter(zlib.crc32(w.encode()) % 10000 for t in all_texts for w in features(t))

    s, t = buckets(r[1] for r in rows), buckets(targets)
    n_s, n_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    scored = []
    for key, text in rows:
        words = features(text)
        weight = sum(gain(zlib.crc32(w.encode()) % 10000) for w in words)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(fit[: len(fit) * 10 // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in scored)


def test_importance_sample_equals_plain_version(spark):
    rows = list(enumerate(ODD + texts(2, 400)))
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, Rank int").repartition(7)
    target = spark.createDataFrame([(t,) for t in texts(3, 20, 5) + [None]], "text string")
    got = resampling.importance_sample(docs, target)
    assert got.columns == ["doc_id", "Rank_", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.drop("Rank_").collect())) == plain_sample(rows, [r.text for r in target.collect()])
    assert resampling.importance_sample(docs.limit(0), target).collect() == []
    assert resampling.importance_sample(docs, target.limit(0)).count() == docs.count()


def test_importance_sample_with_null_and_repeated_keys(spark):
    long_text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, long_text)] * 25 + [(1, long_text)] * 25, "doc_id long, text string")
    got = resampling.importance_sample(docs, docs.limit(1)).collect()
    assert len(got) == 50 and sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("k", [1, 2, 57, 199, 200, 201, 0])
def test_kth_key_among_ties(spark, k):
    rng = random.Random(k)
    values = [(rng.randrange(9), rng.choice([None, *range(9)])) for _ in range(200)]
    keys = spark.createDataFrame(values, "a int, b int").select(F.struct("a", "b").alias("key"))
    ordered = sorted(values, key=lambda v: (v[0], v[1] is not None, v[1] or 0))
    found = resampling.kth_key(keys, k)
    assert (tuple(found) if found else None) == (ordered[k - 1] if 0 < k <= 200 else None)


def test_rebalanced_shards_are_even():
    rng = np.random.default_rng(1)
    size = rng.pareto(1.5, 4096).astype(np.int64) * 100
    first = sharding.even_map(24, 4096)
    second = sharding.rebalance(first, size, 24)
    load = np.bincount(second, weights=size)
    smallest = min(size[(second == load.argmax()) & (size > 0)])
    assert load.max() - load.min() <= max(smallest, size.max() - load.min())
    grown = sharding.rebalance(second, size, 25)
    assert np.bincount(grown, weights=size, minlength=25)[24] > 0
    assert (grown != second).mean() < 0.1  # growing leaves most slots where they are


def test_shards_hold_every_row_once(spark, scratch):
    rows = list(enumerate(ODD + texts(4, 300))) + [(None, t) for t in ODD] + [(5, "again")] * 3
    docs = spark.createDataFrame([(k, t, 0, "s") for k, t in rows], "doc_id long, text string, place int, Shard string")
    size, n = sharding.slot_loads(docs)
    assert size.sum() == sum(len((t or "").encode()) + 8 for _, t in rows) and n.sum() == len(rows)
    sharding.save_map(spark, f"{scratch}/maps", 1, sharding.even_map(6))
    sharding.save_map(spark, f"{scratch}/maps", 2, sharding.rebalance(sharding.even_map(6), size, 6))
    newest = sharding.load_map(spark, f"{scratch}/maps")
    assert (sharding.load_map(spark, f"{scratch}/maps", 1) == sharding.even_map(6)).all()
    sharding.write_shards(docs, newest, n, f"{scratch}/shards")
    got = spark.read.parquet(f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    places = defaultdict(list)
    for r in got:
        assert newest[r.virtual_slot] == r.shard and r.place_ == 0 and r.Shard_ == "s"
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    sharding.write_shards(docs.limit(0), newest, n * 0, f"{scratch}/none")
