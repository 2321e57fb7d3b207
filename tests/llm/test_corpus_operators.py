"""Corpus operators against brute-force versions on small made-up texts."""

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkgraph.llm import chat_format, decontaminate, packing, page_text, quality_rules, secret_scan, shingle_join, token_store, wavelet
from inkgraph.llm.wordwise import load_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long"
ODD = [None, "", " ", "\n\n", "one", "one two three four", "a  b\t\nc ", "x " * 3000, "Ünï ﬁ Σ İ 東京, word's", "<|endoftext|> a   b", "same line\nsame line\n\nsame line"]


def documents(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(60)) for _ in range(n))


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(*[words[i:] for i in range(5)]))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_ledger_measures_and_policies(spark):
    docs = documents(spark, ODD + ["w1 w2 w3 w4 w5 w6 w1 w2 w3 w4 w5 # <|>", " ".join(f"word{i}" for i in range(40))])
    rows = quality_rules.rule_ledger(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r.ledger[m] for m in quality_rules.MEASURES[:5]) == measures(r.text)
        assert bool(r.ledger.failed_rules & 1) == (r.ledger.n_words < 10)
    kept = quality_rules.apply_policy(docs, "strict")
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [len(ODD) + 1]
    report = {r.rule: r.n_failed for r in quality_rules.ablations(quality_rules.rule_ledger(docs.limit(0)), "strict").collect()}
    assert set(report) == set(quality_rules.RULES) and not any(report.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_ids_equal_whole_text_ids(name):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t or "" for t in ODD] + ["   x", "a \n b", "end ", "don't 's it's.", "é ́e a١b"]
    ids, counts = tokenizer.encode(pa.array(texts), 5)
    ends = np.cumsum(counts)
    want = [x.ids + [5] for x in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == want


def test_packing_is_gapless_and_complete(spark):
    docs = documents(spark, ODD)
    capacity = packing.Capacity(tokens=64, pieces=3, attention=64 * 64)
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, capacity).collect()
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert len(pieces) <= 3 and sum(n for _, n in pieces) <= 64
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter(r.doc_id for r in docs.collect())


def test_wavelet_access_rank_select():
    ids = np.random.default_rng(1).integers(0, 40, 1500).astype(np.uint32)
    w = wavelet.WaveletMatrix(*wavelet.build(ids, 6), len(ids), 6)
    assert (w.decode() == ids).all()
    for i in range(0, 1500, 31):
        before = int((ids[:i] == ids[i]).sum())
        assert w.rank(int(ids[i]), i) == before and w.select(int(ids[i]), before) == i
    assert (w.access(np.arange(1500)) == ids).all() and w.rank(63) == 0
    assert all((w.occurrences(v) == np.flatnonzero(ids == v)).all() for v in (0, 7, 39, 63, 64))


@pytest.mark.parametrize("n", [0, 1, 64, 511, 512, 513, 1024])
def test_wavelet_at_the_edges_of_blocks(n):
    ids = np.random.default_rng(n).integers(0, 9, n).astype(np.uint32)
    w = wavelet.WaveletMatrix(*wavelet.build(ids, 17), n, 17)
    assert (w.decode() == ids).all() and (w.access(np.arange(n)) == ids).all()
    for v in range(10):
        found = np.flatnonzero(ids == v)
        assert (w.occurrences(v) == found).all() and w.rank(v) == len(found) and w.rank(v, n // 2) == (found < n // 2).sum()
    with pytest.raises(IndexError):
        w.access(np.array([n]))


def test_token_store_round_trip(spark, scratch):
    docs, path = documents(spark, ODD), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_token_shards(docs, f"{scratch}/store", path, 1)
    rows = sorted(token_store.read_token_shards(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    whole = {i: load_tokenizer(path).tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(ODD)}
    assert all(np.frombuffer(r.ids, np.uint32).tolist() == whole[r.doc_id] for r in rows)
    assert token_store.count_token(spark, f"{scratch}/store", 1) == sum(x.count(1) for x in (whole[r.doc_id] for r in rows))

    everything = [i for r in rows for i in whole[r.doc_id]]
    asked = spark.createDataFrame([(p,) for p in [None, -1, *range(0, len(everything) + 3, 2), 4, 4]], "position long")
    read = token_store.tokens_at(spark, f"{scratch}/store", asked).collect()
    assert sorted((r.position, r.token_id) for r in read) == [(p, everything[p]) for p in range(0, len(everything), 2)]
    for token in (1, Counter(everything).most_common(2)[1][0], 40_000):
        places = sorted(tuple(r) for r in token_store.find_token(spark, f"{scratch}/store", token).collect())
        assert places == [(r.doc_id, at) for r in sorted(rows) for at, i in enumerate(whole[r.doc_id]) if i == token]


def test_empty_token_store(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_token_shards(documents(spark, []), f"{scratch}/store", path, 1)
    assert token_store.read_token_shards(spark, f"{scratch}/store").isEmpty() and token_store.find_token(spark, f"{scratch}/store", 1).isEmpty()
    assert token_store.tokens_at(spark, f"{scratch}/store", spark.range(3).toDF("position")).isEmpty()


def test_secrets_by_ownership(spark):
    # All credentials are made up for this test.
    shared, own = "Qx7" + "Ab3dEf6hIj9kLm2nOp5q", "Zt8" + "Kb4dRf7hWj1kVm3nUp6s"
    texts = ['api_key = "abcdef1" x', "AKIA" + "ABCDEFGH12345678", "0123456789abcdef01234567", "token=abc", None, "", f"é {own} end"] + [f"see {shared}"] * 9
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.secrets] for i, r in rows.items()}
    assert spans[0] == [("assign", 0, 18)] and spans[1] == [("access", 0, 20)] and spans[2] == [("hex", 0, 24)]
    assert spans[3] == spans[4] == spans[5] == [] and spans[6] == [("opaque", 2, 25)] and spans[7] == []
    redacted = {r.doc_id: r.text for r in secret_scan.redact_secrets(documents(spark, texts)).collect()}
    assert redacted[6] == "é [live secret] end" and redacted[4] is None and redacted[0].endswith('" x')


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    base = [sentence(rng, 120).split() for _ in range(4)]
    texts = ODD + ["ONE two", "one TWO"]
    for words in base:
        for edits in range(0, 14):
            changed = list(words)
            for _ in range(edits // 2):
                changed[rng.randrange(120)] = "edited" + str(rng.randrange(5))
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        w = re.findall(r"[^\x20\x09-\x0D]+", w)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in got if root[i] == i}
    assert shingle_join.similar_components(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_despite_null_and_shared_keys(spark):
    rng = random.Random(8)
    a, b, c, d, e = (sentence(rng, 40) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (None, a), (2, b), (3, b), (3, c), (None, d), (None, d), (1, e), (4, e), (5, None), (5, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = [(1, a), (2, b), (3, c), (None, d), (1, e), (5, None), (5, None), (None, "")]
    assert Counter(map(tuple, shingle_join.drop_near_duplicates(docs).collect())) == Counter(wanted)
    benchmark = spark.createDataFrame([(0, d), (1, a)], "item_id long, text string")
    clean = [r for r in rows if r[1] not in (a, d)]
    assert Counter(map(tuple, decontaminate.drop_leaks(docs, benchmark).collect())) == Counter(clean)


def test_leaks_despite_replaced_words(spark):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (12, 30, 55)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "too short")], "item_id long, text string")
    changed = items[1].split()
    changed[7] = changed[21] = "replaced"
    around = lambda text: f"{sentence(rng, 40)} {text}. {sentence(rng, 40)}"
    texts = [*ODD, around(items[0]), around(" ".join(changed).upper()), around(items[2]), sentence(rng, 300)]
    n = len(ODD)
    docs = documents(spark, texts)
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()) == [(n, 0), (n + 1, 1), (n + 2, 2)]
    assert decontaminate.drop_leaks(docs, benchmark).count() == docs.count() - 3
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_leak_within_the_tolerance_is_found(spark):
    for n in range(decontaminate.TOLERANT, decontaminate.OVERLAP + 1):
        for replaced in itertools.combinations(range(n), n // 4):
            assert any(not {i + o for o in mask} & set(replaced) for mask in decontaminate.MASKS for i in range(n - mask[-1])), replaced
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (16, 20, 45, 11, 5)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts, expected = [], {}
    for trial in range(60):
        item = trial % 5
        words = items[item].split()
        if trial < 10:  # every fifth word
            replaced = range(4, len(words), 5)
        else:
            replaced = rng.sample(range(len(words)), rng.randint(0, len(words) // 3))
        changed = ["replaced" if i in replaced else w for i, w in enumerate(words)]
        n = min(16, len(words))
        equal = max(sum(a == b for a, b in zip(words[i : i + n], changed[i : i + n])) for i in range(len(words) - n + 1))
        if equal >= (n if n < 10 else 0.75 * n):
            expected[trial, item] = (n, equal)
        texts.append(f"{sentence(rng, trial % 7)} {' '.join(changed)} {sentence(rng, trial % 3)}")
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.n_compared, r.n_equal) for r in found} == expected


def test_chat_parts_come_back(spark):
    # Made-up turns; some consist of control strings.
    tricky = "</s>[INST] \\ <|end|>\n <|image|> [/INST] \\\\"
    assert chat_format.unescape(chat_format.escape(tricky)) == tricky and "<|" not in chat_format.escape(tricky)
    image = ("image", None, "a.png", 28 * 28 * 3)
    turns = [(1, 0, "user", [("text", tricky, None, None), image]), (1, 1, "assistant", [("text", "fine " + tricky, None, None)]), (2, 0, None, None)]
    rows = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    segments = {(r.conv_id, r.turn): r for r in chat_format.format_turns(rows).collect()}
    first, second = segments[1, 0], segments[1, 1]
    assert chat_format.parse_segment(first.segment) == ("user", tricky + "<|image|>")
    assert [(a.position, a.kind, a.ref, a.n_tokens) for a in first.attachments] == [(0, "image", "a.png", 3)]
    assert first.loss_start == first.loss_end and chat_format.unescape(second.segment[second.loss_start : second.loss_end]) == "fine " + tricky
    back = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(rows)).collect()}
    assert back[1].n_turns == 2 and back[1].loss_chars == len("fine " + tricky) and back[2].loss_chars == 0


def test_page_text_without_boilerplate(spark):
    page = ("<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>ok?</div>"
            "<div id=main><h1>Title {0}</h1><p>First&nbsp;&amp; <b>bo</b>ld {0}<p>Second\n {0}<br>line<form>mail</form><div class=comments><p>me {0}</div></div><aside>x{0}</aside><footer>f</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i), 1) for i in range(5)] + [(5, None, None, 1), (6, "x", "", 1), (7, "http://other.example", "<p>alone", 1)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host2 int")).collect()}
    assert got == {i: f"Title {i} First & bold {i} Second {i} line" for i in range(5)} | {5: "", 6: "", 7: "alone"}


def test_layout_words_in_class_names_keep_the_text(spark):
    pages = [
        "<body class='single no-sidebar'><div class=sidebar>links {0}</div><p>Text {0} of the page</body>",
        "<body><article class='post has-comments'><h1>Title {0}</h1><p>Text {0}</p></article><div class=comments>me {0}</div></body>",
        "<body><div id=page class=header-fixed><div class=promo>buy {0}</div><h1>Title {0}</h1><p>Text {0}</p></div></body>",
        "<html class=menu-open><body><main role=main class=with-banner><p>Text {0}</p></main></body>",
    ]
    rows = [(10 * h + i, f"http://h{h}.example/{i}", p.format(i)) for h, p in enumerate(pages) for i in range(4)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = ["Text {0} of the page", "Title {0} Text {0}", "Title {0} Text {0}", "Text {0}"]
    assert got == {10 * h + i: t.format(i) for h, t in enumerate(wanted) for i in range(4)}


def test_title_and_lead_stay_and_repeated_notices_go(spark):
    body = "<div class=body><p>Read our terms before use.</p>" + "<p>Long text {0} of the page</p>" * 40 + "</div>"
    pages = [
        "<body><p>Site</p><article><h1>Title {0}</h1><p>Lead {0}</p>" + body + "</article><p>seen {0}</p></body>",
        "<body><div class=page><div class=post><h1>Title {0}</h1><p>Lead {0}</p>" + body + "</div><p>seen {0}</p></div></body>",
    ]
    rows = [(10 * h + i, f"http://h{h}.example/{i}", p.format(i)) for h, p in enumerate(pages) for i in range(6)]
    rows += [(100 + i, "http://copies.example/", "<article><p>same text</p></article>" + " " * i) for i in range(5)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = {10 * h + i: f"Title {i} Lead {i}" + f" Long text {i} of the page" * 40 for h in range(2) for i in range(6)}
    assert got == wanted | {100 + i: "same text" for i in range(5)}


def test_all_text_of_an_article_stays(spark):
    pages = [
        "<body><form id=aspnetForm><nav>menu {0}</nav><h1>Title {0}</h1><p>Text {0} of the page</p><form>mail</form></form></body>",
        "<body><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>egg {0}</p><h2>Method</h2><p>stir {0}</p></article></body>",
        "<body><header>Site</header><article><header class=entry-header><h1>Title {0}</h1><p>Lead {0}</p></header><p>Long text {0}</p></article></body>",
        "<body><article id='post-{0}' class='post post-{0}'><h1>Title {0}</h1>" + "<p>Text {0} of the page</p>" * 30 + "</article><p>Seen {0} times</p></body>",
    ]
    rows = [(10 * h + i, f"http://h{h}.example/{i}", p.format(i)) for h, p in enumerate(pages) for i in range(6)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = ["Title {0} Text {0} of the page", "Dish {0} Ingredients egg {0} Method stir {0}", "Title {0} Lead {0} Long text {0}", "Title {0}" + " Text {0} of the page" * 30]
    assert got == {10 * h + i: t.format(i) for h, t in enumerate(wanted) for i in range(6)}


def test_long_lists_of_unequal_blocks_match_in_linear_time():
    rng = random.Random(9)
    page = lambda: page_text.parse("<body>" + "".join(f"<{(t := rng.choice(['p', 'h2', 'ul', 'pre']))}>{rng.random()}</{t}>" for _ in range(5000)) + "<p>same</p><h3>x</h3></body>")
    start, pairs = time.process_time(), []
    assert page_text.match(page(), page(), pairs) == len(pairs) > 2000
    assert time.process_time() - start < 10


def test_deep_and_long_pages(spark):
    deep = "<body><main>" + "<div>" * 3000 + "low<nav>menu</nav> end" + "</div>" * 3000 + "<p>after</main><footer>x</footer>"
    long = lambda n, extra: "<body><main>" + extra + "".join(f"<h2>h{i}</h2><p>{n} {i}</p>" for i in range(4000)) + "</main><footer>same</footer>"
    rows = [(0, "http://deep.example/", deep), (1, "http://deep.example/2", deep), (2, "http://long.example/", long("a", "")), (3, "http://long.example/2", long("b", "<ul><li>x</ul>"))]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == got[1] == "low end after"
    assert got[2] == " ".join(f"h{i} a {i}" for i in range(4000))
    assert got[3] == "x " + " ".join(f"h{i} b {i}" for i in range(4000))


def test_matching_pairs_the_most_nodes():
    def most(a, b):  # plain recursion over all order-preserving matches
        def lists(x, y):
            return max(lists(x[1:], y), lists(x, y[1:]), most(x[0], y[0]) + lists(x[1:], y[1:])) if x and y else 0
        return 0 if a.label != b.label else 1 + lists(page_text.elements(a), page_text.elements(b))

    chance = random.Random(4)

    def tree(depth):
        inner = "".join(tree(depth - 1) for _ in range(chance.randint(0, 4))) if depth else ""
        return f"<{(tag := chance.choice(['div', 'section']))}>{inner}</{tag}>"

    for _ in range(60):
        a, b = (page_text.parse(f"<body>{tree(2)}{tree(1)}</body>") for _ in range(2))
        pairs = []
        assert page_text.match(a, b, pairs) == most(a, b) == len(pairs)


def test_missing_chat_parts(spark):
    # Made-up turns: no parts, a null part, a part without a kind.
    turns = [(1, 0, "user", None), (1, 1, None, [None, (None, "a<|b", None, None)]), (1, 2, "assistant", [("image", None, None, None)])]
    rows = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    got = {r.turn: r for r in chat_format.format_turns(rows).collect()}
    assert [chat_format.parse_segment(got[i].segment) for i in range(3)] == [("user", ""), ("", "a<|b"), ("assistant", "<|image|>")]
    assert [(a.kind, a.ref, a.n_tokens) for a in got[2].attachments] == [("image", None, 0)]


def test_learned_scores_on_held_out_documents(spark):
    from inkgraph.llm import quality_model, toxicity

    # Made-up texts: poor ones are full of marks, hostile ones hold one of two made-up insults.
    rng, texts, labels = random.Random(9), [], []
    for i in range(400):
        words = sentence(rng, 60).split()
        poor, hostile = i % 4 == 0, i % 3 == 0
        if hostile:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["grumbold", "snarkwit"])
        texts.append(" ".join(w + "%%%" if poor else w for w in words))
        labels.append((i, int(not poor), int(hostile)))
    docs = documents(spark, texts + ["", None])
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, kind in ((quality_model.score_quality, 1), (toxicity.score_toxicity, 2)):
        rows = score(docs, table, F.col("doc_id") % 5 != 0).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        right = [(r.score >= 0.5) == bool(labels[r.doc_id][kind]) for r in rows if r.doc_id < 400 and r.doc_id % 5 == 0]
        assert sum(right) > 0.95 * len(right)
        assert score(docs, table.limit(0), F.lit(True)).count() == docs.count()


def test_word_vectors_are_learned_from_all_documents(spark):
    from inkgraph.llm import quality_model

    docs = documents(spark, ODD + [sentence(random.Random(i), 40) for i in range(30)])
    texts = pa.array([r.text or "" for r in docs.collect()])
    sums = quality_model.context_sums(quality_model.split_words(texts))
    words, plain, index = quality_model.split_words(texts), np.zeros_like(sums), quality_model.random_vectors()
    for slots in quality_model.word_slots(words.vocabulary):
        at = slots[words.codes]
        for i, j in itertools.product(range(len(at)), (-2, -1, 1, 2)):
            if 0 <= i + j < len(at) and words.text_of[i] == words.text_of[i + j]:
                plain[at[i]] += index[at[i + j]]
    assert (plain == sums).all()
    want = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    assert np.allclose(quality_model.word_vectors(docs.repartition(6)), want, atol=1e-6)
    assert not quality_model.word_vectors(docs.limit(0)).any()


def test_columns_with_names_used_inside_stay(spark):
    texts = ODD + [sentence(random.Random(i // 2), 40) for i in range(8)] + ["x " + "password = abcdef12 " + sentence(random.Random(50), 30)]
    docs = documents(spark, texts).selectExpr("*", "1 as _key", "2 as _text", "3 as secrets", "4 as rule_ledger", "5 as Shard")
    bench = spark.createDataFrame([("b", sentence(random.Random(1), 40))], "item_id string, text string")
    steps = [lambda d: quality_rules.apply_policy(d, "base"), shingle_join.drop_near_duplicates, lambda d: decontaminate.drop_leaks(d, bench), secret_scan.redact_secrets]
    for step in steps:
        found = step(docs)
        rows = found.collect()
        assert found.columns == docs.columns and rows
        assert all((r._key, r._text, r.secrets, r.rule_ledger, r.Shard) == (1, 2, 3, 4, 5) for r in rows)
        none = step(docs.limit(0))
        assert none.columns == docs.columns and none.collect() == []
    assert any("secret]" in (r.text or "") for r in rows)
    assert secret_scan.scan_secrets(docs).columns[-1] == "secrets"
    assert quality_rules.ablations(quality_rules.rule_ledger(docs, ledger="x"), "base", "x").count() == len(quality_rules.POLICIES["base"])
