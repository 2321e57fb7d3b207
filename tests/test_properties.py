import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from inkgraph.functions.tokenize import tokens
from inkgraph.operators import counts

ALPHABET = [" ", " ", "\t", "\x0b", "\xa0", "\f", "\r", "a", "b", "Z", "_", "1", "ü", "-", "!", "東"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def _drop_trailing_empty(parts):
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def split_whitespace(s):
    return [p for p in re.split(r"[ \t\n\r\f]+", s) if p]


def split_space(s):
    return [""] if s == "" else _drop_trailing_empty(s.split(" "))


def split_word_chars(s):
    if s == "":
        return [""]
    parts = _drop_trailing_empty(re.split(r"[ \t\n\x0b\f\r]+", s))
    return [re.sub(r"[^A-Za-z0-9_]", "", p) for p in parts]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_tokenizers_follow_the_split_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    rows = df.select("i", tokens("line", "whitespace").alias("w"), tokens("line", "space").alias("s"),
                     tokens("line", "word_chars").alias("c")).orderBy("i").collect()
    for r, text in zip(rows, texts):
        assert r.w == split_whitespace(text)
        assert r.s == split_space(text)
        assert r.c == split_word_chars(text)
