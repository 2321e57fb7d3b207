"""Credentials in texts, told apart by how many owners share them.

Three kinds are always reported: assignments to secret-looking names, cloud
access keys and long hexadecimal strings. A fourth kind, ``opaque``, takes any
other long random-looking string, but only if its value belongs to very few
owners across the whole corpus: a value that many owners have is an example
copied from documentation, a value that one owner has may be live.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from inkgraph.llm.arrow_text import slices, texts_of
from inkgraph.llm.columns import filtered_aside, make_room
from inkgraph.operators.skew import hot_keys, repeat_for_salts, salt_rows, shuffle_partitions
from inkgraph.session import cut_lineage, table

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a maximal run, so the same as any run filtered by length
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
CLASSES = (re.compile(r"[a-z]"), re.compile(r"[A-Z]"), re.compile(r"[0-9].*[0-9].*[0-9]"))
SPANS = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long").add("value_hash", "string"))


def find_candidates(text: str) -> list[dict]:
    """Candidate spans by start, then kind; ``end`` is exclusive, both in code points."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    starts, reach = [], []  # spans by start, and how far any span up to there extends
    for start, end in sorted((start, end) for _, start, end, _ in found):
        starts.append(start)
        reach.append(max(end, reach[-1]) if reach else end)
    for m in OPAQUE.finditer(text):
        before = bisect_left(starts, m.end())
        overlaps = before > 0 and reach[before - 1] > m.start()
        if not overlaps and all(c.search(m[0]) for c in CLASSES):
            found.append(("opaque", m.start(), m.end(), m[0]))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [{"kind": k, "start": a, "end": b, "value_hash": hashlib.sha256(v.encode()).hexdigest()} for k, a, b, v in found]


def scan_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", max_owners: int = 2, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``, an array of spans with the ownership of each value.

    Each span has kind, start, end, value_hash, n_repositories, n_owners and
    ``live``: true if at most ``max_owners`` owners have the value. Spans of
    kind ``opaque`` are kept only if live. A null text has no spans; null
    repositories and owners each count as one. Repeated rows each keep their
    own entry but count once in the frequencies. A column of ``docs`` named
    ``secrets`` gets an underscore. With ``keep_text=False`` the text column is left
    out, and the job stores no texts between its steps.
    """
    named = make_room(docs, "secrets")
    text, repository, owner = (named.columns[docs.columns.index(c)] for c in (text, repository, owner))
    docs = named

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_hash", pa.string())]))
        for batch in slices(batches, text):
            spans = pa.array([find_candidates(t) for t in texts_of(batch, text).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], spans], [*kept, "secrets"])

    kept = [c for c in docs.columns if keep_text or c != text]
    fields = [*[docs.schema[c] for c in kept], StructField("secrets", SPANS)]
    return _judge(docs.mapInArrow(scanned, StructType(fields)), repository, owner, max_owners)


def _judge(rows: DataFrame, repository: str, owner: str, max_owners: int) -> DataFrame:
    """Attach ownership frequencies to the candidates of already scanned rows."""
    columns = [c for c in rows.columns if c != "secrets"]
    rows = cut_lineage(rows.select(F.struct(*[rows[f"`{c}`"] for c in columns]).alias("row"), "secrets"))
    judged = "array<struct<kind:string,start:long,end:long,value_hash:string,n_repositories:long,n_owners:long,live:boolean>>"
    clean = rows.where(F.size("secrets") == 0).select("row", F.array().cast(judged).alias("secrets"))
    # The rows are stored now, so their numbers stay the same in every later read.
    marked = rows.where(F.size("secrets") > 0).withColumn("n", F.monotonically_increasing_id())
    each = marked.select("n", F.col(f"row.`{repository}`").alias("repository"), F.col(f"row.`{owner}`").alias("owner"), F.inline("secrets"))
    per_owner = each.groupBy("value_hash", "owner", "repository").agg(F.count(F.lit(1)).alias("copies"))
    per_owner = per_owner.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("held"))
    # A repository belongs to one owner, so its counts add up over owners.
    frequency = per_owner.groupBy("value_hash").agg(F.sum("held").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))
    spans = each.select("n", "kind", "start", "end", "value_hash")
    hot = cut_lineage(hot_keys(spans, "value_hash", shuffle_partitions(rows)))
    spans = salt_rows(spans, "value_hash", "n", hot).join(repeat_for_salts(frequency, "value_hash", hot), ["value_hash", "salt"])
    spans = spans.withColumn("live", F.col("n_owners") <= max_owners).where("live or kind != 'opaque'")
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    entry = F.struct("start", order.alias("place"), "kind", "end", "value_hash", "n_repositories", "n_owners", "live")
    lists = spans.groupBy("n").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    fields = "x -> struct(x.kind, x.start, x.end, x.value_hash, x.n_repositories, x.n_owners, x.live)"
    found = marked.select("n", "row").join(lists, "n", "left").select("row", F.coalesce(F.expr(f"transform(found, {fields})"), F.array()).cast(judged).alias("secrets"))
    return clean.unionByName(found).select(*[F.col(f"row.`{c}`").alias(c) for c in columns], "secrets")


def redact_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", max_owners: int = 2) -> DataFrame:
    """``docs`` with every reported span replaced by ``[live secret]`` or ``[example secret]``.

    Overlapping spans are replaced as one. All rows and columns stay; texts
    without spans, and null texts, are unchanged.
    """
    return filtered_aside(docs, ["secrets"], (text, repository, owner), lambda rows, *columns: _redacted(rows, *columns, max_owners))


def _redacted(docs: DataFrame, text: str, repository: str, owner: str, max_owners: int) -> DataFrame:
    found = scan_secrets(docs, text, repository, owner, max_owners)
    step = """aggregate(secrets, struct(0L as at, '' as done),
      (s, x) -> struct(greatest(s.at, x.end) as at,
        if(x.start >= s.at,
           concat(s.done, substring({t}, cast(s.at + 1 as int), cast(x.start - s.at as int)), if(x.live, '[live secret]', '[example secret]')),
           s.done) as done),
      s -> concat(s.done, substring({t}, cast(s.at + 1 as int))))""".format(t=f"`{text}`")
    return found.withColumn(text, F.when(F.size("secrets") > 0, F.expr(step)).otherwise(F.col(f"`{text}`"))).select(*[f"`{c}`" for c in docs.columns])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed kinds, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = scan_secrets(docs, keep_text=False)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s.kind != "opaque")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
    )
