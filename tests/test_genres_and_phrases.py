"""Leave-one-out evaluation, genre keywords and phrase search against brute-force versions."""

import math
import random
from collections import Counter, defaultdict

from inkgraph.operators import genres, phrases

WORDS = ["the", "of", "sea", "king", "fox", "", "of", "the"]


def corpus(seed, files, lines=4):
    rng = random.Random(seed)
    return [(f"/c/{f}", i, f"{f}", " ".join(rng.choice(WORDS[f % 3 :]) for _ in range(rng.randrange(9)))) for f in range(files) for i in range(lines)]


def frames(spark, rows, labels):
    lines = spark.createDataFrame(rows, "path string, byte_offset long, doc string, line string")
    return lines, spark.createDataFrame(labels, "path string, genre string").selectExpr("*", "timestamp'2026-01-01' as labeled_ts")


def plain_prediction(counts, labels, path):
    others = {p: g for p, g in labels.items() if p != path}
    totals, words = defaultdict(Counter), set()
    for p, g in others.items():
        totals[g] += counts.get(p, Counter())
        words |= set(counts.get(p, ()))
    scores = []
    for g, n in Counter(others.values()).items():
        size = sum(totals[g].values()) + len(words)
        score = math.log(n / len(others)) + sum(k * math.log((totals[g][w] + 1) / size) for w, k in counts[path].items() if w in words)
        scores.append((-round(score, 9), g))
    return min(scores)[1] if scores else None


def test_files_are_predicted_from_all_others(spark):
    rows = corpus(1, 14) + [("/c/alone", 0, "alone", "unheard words only"), ("/c/none", 0, "none", " ")]
    labels = {f"/c/{f}": "abca"[f % 4] for f in range(12)} | {"/c/alone": "d", "/c/none": "b", "/c/no-lines": "c"}
    lines, frame = frames(spark, rows, list(labels.items()))
    counts = defaultdict(Counter)
    for path, _, _, line in rows:
        counts[path].update(line.split())
    got = {r.path: r.predicted for r in genres.evaluate_genre_model(lines, frame).collect()}
    assert got == {p: plain_prediction(counts, labels, p) for p in labels if p in counts}
    only = frame.where("path = '/c/1'")
    assert [tuple(r) for r in genres.evaluate_genre_model(lines, only).collect()] == [("/c/1", "b", None)]
    assert genres.evaluate_genre_model(lines, frame.limit(0)).collect() == []
    assert genres.genre_keywords(lines, only).collect() == [] == genres.genre_keywords(lines, frame.limit(0)).collect()


def test_phrases_are_found_from_the_index(spark, scratch):
    rows = corpus(2, 9, 12)
    asked = ["of the", "the", "the the", "", "   ", " the", "sea  king", "of the", "absent", "fox "]
    want = Counter()
    split = lambda text: text.rstrip(" ").split(" ") if text.rstrip(" ") or not text else []
    for path, at, _, line in rows:
        found = split(line)
        for phrase in set(asked):
            words = split(phrase)
            want.update((phrase, path, at, i) for i in range(len(found)) if words and found[i : i + len(words)] == words)
    lines, _ = frames(spark, rows, [("", "")])
    phrases.write_position_index(lines, f"{scratch}/index", block_lines=10)
    assert Counter(map(tuple, phrases.find_phrases(spark, f"{scratch}/index", asked).collect())) == want
    places = spark.read.parquet(f"{scratch}/index/places").where("word = 'the'")
    assert places.count() > 5  # a frequent word's places span several rows
    assert phrases.find_phrases(spark, f"{scratch}/index", []).collect() == []
    phrases.write_position_index(lines.limit(0), f"{scratch}/none")
    assert phrases.find_phrases(spark, f"{scratch}/none", ["the"]).collect() == []
