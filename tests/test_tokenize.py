import pytest
from pyspark.sql import functions as F

from inkgraph.functions.tokenize import tokens

CASES = [
    ("", [], [""], [""]),
    ("   ", [], [], []),
    (" a", ["a"], ["", "a"], ["", "a"]),
    ("a  b ", ["a", "b"], ["a", "", "b"], ["a", "b"]),
    ("a\tb", ["a", "b"], ["a\tb"], ["a", "b"]),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"], ["a", "b"]),
    ("a b", ["a b"], ["a b"], ["ab"]),
    ("Für -- x_1!", ["Für", "--", "x_1!"], ["Für", "--", "x_1!"], ["Fr", "", "x_1"]),
    ("a\r\nb\f", ["a", "b"], ["a\r\nb\f"], ["a", "b"]),
    ("東 word", ["東", "word"], ["東", "word"], ["", "word"]),
    ("\u0001a b", ["\u0001a", "b"], ["\u0001a", "b"], ["a", "b"]),
    ("-- x", ["--", "x"], ["--", "x"], ["", "x"]),
    ("x --", ["x", "--"], ["x", "--"], ["x", ""]),
]


@pytest.mark.parametrize("mode,column", [("whitespace", 1), ("space", 2), ("word_chars", 3)])
def test_tokenizers_match_the_split_rules(spark, mode, column):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    got = [r[0] for r in df.select(tokens("line", mode)).collect()]
    assert got == [c[column] for c in CASES]


def test_word_characters_are_ascii_letters_digits_and_underscore(spark):
    characters = [chr(c) for c in [*range(0x250), 0x660, 0x6771, 0x1F600] if chr(c) not in " \t\n\x0b\f\r"]
    df = spark.createDataFrame([(i, f"x{c}y {c}{c}") for i, c in enumerate(characters)], "i int, line string")
    got = {r[0]: r[1] for r in df.select("i", tokens("line", "word_chars")).collect()}
    kept = lambda c: c if c.isascii() and (c.isalnum() or c == "_") else ""
    assert got == {i: [f"x{kept(c)}y", 2 * kept(c)] for i, c in enumerate(characters)}


def test_null_line_gives_null_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.size(tokens("line", "whitespace"))).collect()[0][0] in (None, -1)


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError):
        tokens("line", "bogus")
