"""Chat turns with typed content parts as one training text per conversation.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens it into text with ordered placeholders, records what each placeholder
refers to and how many tokens it will expand to. The template marks turns with
control strings; control strings inside a text are escaped by a backslash, so
the original comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkgraph.llm.arrow_text import slices

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>\n"
# Openings of this template's and other common chat templates' control strings.
CONTROL = re.compile(r"([<\[])(\||/?s>|/?INST\]|/?SYS>)|\\")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
SEGMENT = re.compile(r"<\|turn\|>(.*?)<\|body\|>(.*?)<\|end\|>\n", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")
PARTS = "array<struct<kind:string,text:string,ref:string,size:long>>"
ATTACHMENTS = "array<struct<position:int,kind:string,ref:string,n_tokens:long>>"


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: f"{m[1]}\\{m[2]}" if m[1] else "\\\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn, in order.

    ``size`` of a part is pixels for images, milliseconds for audio and pages
    for documents; the expansion rates below turn it into tokens.
    """

    PIXELS_PER_TOKEN = 28 * 28
    MILLISECONDS_PER_TOKEN = 40
    TOKENS_PER_PAGE = 512

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, -(-(part["size"] or 0) // self.PIXELS_PER_TOKEN))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, -(-(part["size"] or 0) // self.MILLISECONDS_PER_TOKEN))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["size"] or 0) * self.TOKENS_PER_PAGE)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']!r}")

    def _attach(self, part: dict, n_tokens: int) -> None:
        self.attachments.append({"position": len(self.attachments), "kind": part["kind"], "ref": part["ref"], "n_tokens": n_tokens})
        self.pieces.append(f"<|{part['kind']}|>")


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per turn: its formatted segment and loss span; segments in ``turn`` order make the text.

    ``loss_start`` and ``loss_end`` (code points in the segment) cover the
    content of assistant turns and are equal for others. A null role or text is
    empty, a null or empty list of parts gives an empty turn. A null part is
    skipped, and a part without a kind is text. Repeated rows are repeated
    turns. Other columns are ignored.
    """
    keys = [turns.schema[conversation], turns.schema[turn]]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys) + f", segment string, loss_start int, loss_end int, attachments {ATTACHMENTS}"
    attached = pa.list_(pa.struct([("position", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("n_tokens", pa.int64())]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, starts, ends, attachments = [], [], [], []
            for who, content in zip(batch.column(role).to_pylist(), batch.column(parts).to_pylist()):
                visitor = PartVisitor()
                for part in content or ():
                    if part is not None:
                        visitor.visit(part)
                body, head = "".join(visitor.pieces), TURN + escape(who or "") + BODY
                segments.append(head + body + END)
                starts.append(len(head))
                ends.append(len(head) + (len(body) if who == "assistant" else 0))
                attachments.append(visitor.attachments)
            columns = [batch.column(conversation), batch.column(turn), pa.array(segments, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(attachments, attached)]
            yield pa.RecordBatch.from_arrays(columns, [conversation, turn, "segment", "loss_start", "loss_end", "attachments"])

    return turns.select(conversation, turn, role, parts).mapInArrow(formatted, schema)


def parse_segment(segment: str) -> tuple[str, str]:
    """Role and flattened content of a formatted turn; placeholders stay as they are."""
    role, body = SEGMENT.fullmatch(segment).groups()
    return unescape(role), unescape(body)


class _Digest:
    def __init__(self) -> None:
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, start: int, end: int) -> None:
        role, body = parse_segment(segment)
        learned = unescape(segment[start:end])
        self.turns.update(f"{role}\n{body}\n".encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.formatted_chars += len(segment)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def read_back(segments: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Digests of each conversation, parsed from its formatted segments.

    The segments of a conversation stream through one task in turn order (ties
    by segment), so a conversation of any length needs no more memory than one batch.
    """
    kind = segments.schema[conversation].dataType.simpleString()
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        rows: list[tuple] = []
        for batch in slices(batches, "segment"):
            ids = batch.column(conversation)
            key_type = ids.type
            for key, *turn_ in zip(ids.to_pylist(), *(batch.column(c).to_pylist() for c in ("segment", "loss_start", "loss_end"))):
                if digest is None or key != current:
                    if digest:
                        rows.append((current, *digest.row()))
                    current, digest = key, _Digest()
                digest.add(*turn_)
            if rows:
                yield _table(rows, names, key_type)
                rows = []
        if digest:
            yield _table([(current, *digest.row())], names, key_type)

    ordered = segments.repartition(conversation).sortWithinPartitions(conversation, turn, "segment")
    schema = f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select(conversation, "segment", "loss_start", "loss_end").mapInArrow(digested, schema)


def _table(rows: Iterable[tuple], names: list[str], key_type: pa.DataType) -> pa.RecordBatch:
    types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def text_turns(conversations: DataFrame) -> DataFrame:
    """Plain chat rows with their text as a single text part."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("size"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return, per conversation, what the formatted text gives back."""
    return read_back(format_turns(text_turns(conversations)))
