"""Tokenizer column expressions.

Three tokenizers are supported, all case-sensitive and without stemming:

* ``whitespace``: maximal runs of characters other than space, tab, LF, CR and
  form feed. No empty tokens; punctuation, U+000B and U+00A0 stay inside.
* ``space``: split at every single space (U+0020). Leading and inner empty
  tokens are kept, trailing ones dropped; an empty line gives one empty token
  and a line of spaces gives none.
* ``word_chars``: split on runs of ASCII whitespace (U+000B included), keep one
  leading empty piece after leading whitespace, drop trailing empty pieces,
  then delete every character outside ``[A-Za-z0-9_]`` from each piece. Pieces
  that become empty keep their position.

Each function returns an ``array<string>`` column evaluated JVM-side, so a
line is tokenised once and the array is reused by every later expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator class of the whitespace tokenizer: space, tab, LF, CR, form feed.
WHITESPACE_SEPARATORS = r"[ \t\n\r\f]+"
# Separator class of the word-character tokenizer: the above plus U+000B.
WORD_CHAR_SEPARATORS = r"[ \t\n\x0B\f\r]+"
# Characters kept in a word-character token.
NON_WORD_CHARACTER = r"[^A-Za-z0-9_]"

MODES = ("whitespace", "space", "word_chars")


def _col(line: str | Column) -> Column:
    return F.col(line) if isinstance(line, str) else line


def _empty_array() -> Column:
    return F.array().cast("array<string>")


def whitespace_tokens(line: str | Column) -> Column:
    """Tokens separated by runs of space, tab, LF, CR or form feed."""
    return F.array_remove(F.split(_col(line), WHITESPACE_SEPARATORS, -1), "")


def _split_dropping_trailing(line: Column, separator: str, trailing: str) -> Column:
    """Split like ``java.lang.String.split``: trailing empty pieces are dropped.

    ``trailing`` matches a run of separators; it is stripped from the end first,
    because Spark's ``split`` keeps trailing empty pieces.
    """
    stripped = F.regexp_replace(line, trailing + r"\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", _empty_array())
        .otherwise(F.split(stripped, separator, -1))
    )


def space_tokens(line: str | Column) -> Column:
    """Tokens split at each single space, keeping leading and inner empties."""
    return _split_dropping_trailing(_col(line), " ", " +")


def word_char_tokens(line: str | Column) -> Column:
    """Whitespace pieces with every non-word character deleted, kept in place.

    Works on the whole line instead of element by element: whitespace runs
    become one U+0001 marker, every character that is neither a word
    character nor the marker is deleted, and the line is split at each
    marker. A piece that loses all its characters stays as an empty token
    between two markers. U+0001 already in the text is not a word character,
    so it is replaced by one beforehand.
    """
    col = _col(line)
    stripped = F.regexp_replace(col, WORD_CHAR_SEPARATORS + r"\z", "")
    marked = F.regexp_replace(F.replace(stripped, F.lit("\u0001"), F.lit("#")), WORD_CHAR_SEPARATORS, "\u0001")
    # \w is [A-Za-z0-9_] here too, but tested by one look-up per character instead of one per range.
    cleaned = F.regexp_replace(marked, r"[^\w\x01]+", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", _empty_array())
        .otherwise(F.split(cleaned, "\u0001", -1))
    )


def tokens(line: str | Column, mode: str = "whitespace") -> Column:
    """Token array of ``line`` for one of :data:`MODES`."""
    if mode == "whitespace":
        return whitespace_tokens(line)
    if mode == "space":
        return space_tokens(line)
    if mode == "word_chars":
        return word_char_tokens(line)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
