"""Encode texts with a public tokenizer file, one distinct word at a time.

Both kinds of pre-tokenizer supported here split a text at single spaces, so
the ids of a text are the ids of its space-separated pieces joined together.
A natural text repeats most of its words, so each distinct piece is encoded
once by the ``tokenizers`` library and kept in a bounded cache; everything
else is array work. Texts in which a run of white space makes that split
unsafe are encoded whole.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space with white space (or the edge of the text) on both sides.
WIDE_GAP = r"(^|[\s\p{Z}\x{85}\x0b]) ([\s\p{Z}\x{85}\x0b]|$)"
CACHED_PIECES = 300_000
SLICE_BYTES = 8_000_000  # larger slices of text repeat more of their pieces
MARKS = ".,;:!?|#*$%&"


def byte_letters() -> dict[int, int]:
    """Character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordwiseTokenizer:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.tails: dict[str, bytes] = {}
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def forget(self) -> None:
        """Empty the cache."""
        self.tails, self.young, self.old = {}, {}, {}

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of pieces that are letters only, after at most one space."""
        normalizer, letters, merge = self.tokenizer.normalizer, self.letters, self.model.tokenize
        plain = normalizer.normalize_str(" ".join(words)).split(" ") if normalizer else words
        mapped = "\n".join(plain).encode().decode("latin-1").translate(letters).split(chr(letters[10]))
        made = [array("I", [t.id for t in merge(w)]).tobytes() for w in mapped]
        if normalizer:
            for i, w in enumerate(plain):
                if not w.isalpha():  # lower case of a few letters ends in a combining mark
                    made[i] = self._whole([words[i]])[0]
        return made

    def _fresh(self, pieces: list[str]) -> list[bytes]:
        stems = [p.rstrip(MARKS) for p in pieces]
        plain = [s.lstrip(" ").isalpha() for s in stems]
        words = iter(self._merge([s for s, ok in zip(stems, plain) if ok]) if any(plain) else ())
        rest = iter(self._whole([p for p, ok in zip(pieces, plain) if not ok]))
        made = [next(words) if ok else next(rest) for ok in plain]
        for i, (piece, stem, ok) in enumerate(zip(pieces, stems, plain)):
            if ok and len(piece) > len(stem):
                made[i] += self._tail(piece[len(stem) :])
        return made

    def _fresh_words(self, words: list[str]) -> list[bytes]:
        """Ids of pieces without marks after them, A-Z in lower case, for a tokenizer that drops spaces."""
        merge = self.model.tokenize
        simple = [w.isascii() and w.isalpha() for w in words]
        rest = iter(self._fresh([w for w, ok in zip(words, simple) if not ok]))
        return [array("I", [t.id for t in merge(w)]).tobytes() if ok else next(rest) for w, ok in zip(words, simple)]

    def _tail(self, marks: str) -> bytes:
        if marks not in self.tails:
            self.tails = {} if len(self.tails) > 10_000 else self.tails
            self.tails[marks] = self._whole([marks])[0]
        return self.tails[marks]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self.young) > CACHED_PIECES:
            self.young, self.old = {}, self.young
        found = list(map(self.young.get, pieces))
        holes = [i for i, ids in enumerate(found) if ids is None]
        missing = [pieces[i] for i in holes]
        again = list(map(self.old.get, missing))
        fresh = [p for p, ids in zip(missing, again) if ids is None]
        made = iter(self._fresh(fresh) if self.keeps_spaces else self._fresh_words(fresh))
        again = [next(made) if ids is None else ids for ids in again]
        self.young.update(zip(missing, again))
        for i, ids in zip(holes, again):
            found[i] = ids
        return found

    def _words_and_marks(self, pieces: pa.Array) -> tuple[list[bytes], np.ndarray]:
        """Ids of the pieces of a tokenizer that drops spaces: blobs, and per piece the place of its word and of the marks after it.

        Such a tokenizer gives a word the same ids in any case and before any
        mark, so far fewer words than pieces have to be encoded.
        """
        stems = pc.ascii_rtrim(pieces, characters=MARKS)
        plain = pc.utf8_is_alpha(stems)
        words = pc.if_else(plain, pc.ascii_lower(stems), pieces).dictionary_encode()
        left = pc.subtract(pc.binary_length(pieces), pc.binary_length(stems)).to_numpy(zero_copy_only=False)
        left = np.where(plain.to_numpy(zero_copy_only=False), left, 0)
        ends = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset + 1 : pieces.offset + len(pieces) + 1]
        bounds = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
        places = np.arange(bounds[-1]) + np.repeat(ends - left - bounds[:-1], left)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[places]
        marks = pa.StringArray.from_buffers(len(pieces), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        blobs = self._pieces(words.dictionary.to_pylist())
        places = [words.indices.to_numpy(zero_copy_only=False), marks.indices.to_numpy(zero_copy_only=False) + len(blobs)]
        return blobs + list(map(self._tail, marks.dictionary.to_pylist())), np.stack(places, axis=1)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order as ``uint32``, and the number of ids of each text.

        ``texts`` holds no nulls. ``end_id``, if given, closes every text.
        """
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        whole = np.zeros(len(texts), bool)
        if self.keeps_spaces:
            whole = pc.match_substring_regex(texts, WIDE_GAP).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).copy()
        if not self.keeps_spaces:
            blobs, places = self._words_and_marks(coded.dictionary)
            codes, sizes = places[codes].ravel(), 2 * sizes
        firsts = np.cumsum(sizes) - sizes
        if self.keeps_spaces:
            pieces = coded.dictionary.to_pylist()
            # The first piece of a text has no space before it, the others do.
            opening, place = np.unique(codes[firsts], return_inverse=True)
            codes[firsts] = len(pieces) + place
            blobs = self._pieces([" " + p for p in pieces] + [pieces[i] for i in opening])
        if whole.any():
            rows = np.flatnonzero(whole)
            codes[firsts[rows]] = len(blobs) + np.arange(len(rows))
            blobs = blobs + self._whole(texts.take(pa.array(rows)).to_pylist())
        if end_id is not None:
            codes = np.insert(codes, firsts + sizes, len(blobs))
            blobs = blobs + [np.array([end_id], np.uint32).tobytes()]
            firsts = firsts + np.arange(len(texts))
        lengths = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        counts = np.add.reduceat(lengths[codes], firsts)
        joined = pa.array(blobs, pa.binary()).take(pa.array(codes))
        return np.frombuffer(joined.buffers()[2], np.uint32, counts.sum()), counts


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer per file and Python process."""
    return WordwiseTokenizer(path)
