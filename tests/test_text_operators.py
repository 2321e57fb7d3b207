from pyspark.sql import functions as F

from conftest import lines_df
from inkgraph.operators import counts, sketches, tokens

FOUR_LINES = ["a b, a c", "x -- y", "solo", " lead"]


def test_totals(spark):
    lines = lines_df(spark, FOUR_LINES)
    assert counts.corpus_stats(lines).collect()[0].asDict() == {"line_count": 4, "token_count": 9}
    assert counts.bigram_totals(lines).collect()[0].asDict() == {"bigram_count": 5, "line_count": 2}


def test_totals_on_empty_input_are_zero(spark):
    empty = lines_df(spark, []).where(F.lit(False))
    assert counts.corpus_stats(empty).collect()[0].asDict() == {"line_count": 0, "token_count": 0}
    assert counts.bigram_totals(empty).collect()[0].asDict() == {"bigram_count": 0, "line_count": 0}
    assert [tuple(r) for r in counts.word_count_with_line_total(empty).collect()] == [("<line count>", 0)]


def test_word_count_laws(spark):
    lines = lines_df(spark, FOUR_LINES + ["the The the", "", "  "])
    wc = {r.word: r["count"] for r in counts.word_count(lines).collect()}
    assert wc["the"] == 2 and wc["The"] == 1
    total = counts.corpus_stats(lines).collect()[0].token_count
    assert sum(wc.values()) == total
    with_total = {r.word: r["count"] for r in counts.word_count_with_line_total(lines).collect()}
    assert with_total.pop("<line count>") == 7
    assert with_total == wc


def test_neighbor_pairs_against_brute_force(spark):
    texts = ["one two three four five six", "a", "", "  lead  x y ", "p -- q !! r"]
    lines = lines_df(spark, texts)
    got = sorted((r.byte_offset, r.pos, r.neighbor_pos, r.word, r.neighbor) for r in tokens.neighbor_pairs(lines).collect())
    tok = {r.byte_offset: r.t for r in lines.select("byte_offset", tokens.token_array("line", "word_chars").alias("t")).collect()}
    expected = sorted(
        (b, i, j, t[i], t[j])
        for b, t in tok.items()
        for i in range(len(t))
        for j in range(max(0, i - 2), min(len(t), i + 3))
        if j != i and t[i] != ""
    )
    assert got == expected


def test_bigrams_law(spark):
    texts = ["a b c", "x", "", "p  q", "long " * 50]
    lines = lines_df(spark, texts)
    n = tokens.bigrams(lines).count()
    assert n == 2 + 0 + 0 + 1 + 49
    assert [r.bigram for r in tokens.bigrams(lines).where("byte_offset = 0").orderBy("pos").collect()] == ["a b", "b c"]


def test_heavy_hitters_bounds(spark):
    texts = [("w%d " % (i % 7)) * 3 + "common " * 5 + " ".join(f"rare{i}_{k}" for k in range(3)) for i in range(400)]
    lines = lines_df(spark, texts)
    exact = {r.word: r["count"] for r in counts.word_count(lines).collect()}
    total = sum(exact.values())
    got = {r.word: r.estimated_count for r in sketches.heavy_hitters(lines).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * total


def test_quantiles_are_observed_values(spark):
    lines = lines_df(spark, [" ".join(["t"] * (i % 13)) for i in range(1000)])
    got = {r.p: r.n_tokens for r in sketches.token_count_quantiles(lines).collect()}
    sizes = sorted(i % 13 for i in range(1000))
    for p, v in got.items():
        below = sum(1 for s in sizes if s < v)
        upto = sum(1 for s in sizes if s <= v)
        assert below <= p * 1000 + 1 and upto >= p * 1000 - 1


def test_generators_plan_without_shuffle_or_python(spark):
    lines = lines_df(spark, FOUR_LINES)
    plans = [
        tokens.tokenize(lines, "whitespace"),
        tokens.tokenize(lines, "space"),
        tokens.tokenize(lines, "word_chars"),
        tokens.filter_min_tokens(lines),
        tokens.bigrams(lines),
        tokens.neighbor_pairs(lines),
        tokens.neighbor_slots(lines),
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "CartesianProduct" not in plan


def test_approximate_distinct_counts(spark):
    lines = lines_df(spark, [f"w{i} w{i + 1}" for i in range(3000)])
    assert abs(sketches.approx_distinct_tokens(lines).first()[0] - 3001) < 0.05 * 3001
    assert abs(sketches.approx_distinct_bigrams(lines).first()[0] - 3000) < 0.05 * 3000
