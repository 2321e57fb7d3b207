"""Token ids of a corpus as compressed wavelet-matrix shards in document order.

The store is a Parquet folder. Each row is one self-contained shard: the keys
and token counts of consecutive documents, the bit planes of all their ids and
the running counts that rank and select need (see ``wavelet``). A task holds one shard at a time. Shards of earlier tasks
hold smaller keys, so the place of a document among all ids follows from the
shard totals alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm import wavelet
from inkgraph.llm.arrow_text import slices, texts_of
from inkgraph.llm.wordwise import SLICE_BYTES, load_tokenizer
from inkgraph.session import scratch_path, table

SPAN = 1 << 20  # positions and shards meet by stretches of so many ids


def write_token_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, n_bits: int = 16, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every row of ``docs`` in ascending ``key`` order to a new ``folder``.

    Each document ends in ``end_id``; a null text is empty. Null keys come
    first, rows with equal keys lie in the order of their texts. Only ``key``
    and ``text`` are read. Ids must fit in ``n_bits`` bits.
    """
    schema = f"part int, shard int, part_start long, n_tokens long, keys array<{docs.schema[key].dataType.simpleString()}>, counts array<long>, planes binary, before binary"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = load_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        for number, batch in enumerate(slices(batches, text, SLICE_BYTES)):
            ids, counts = tokenizer.encode(texts_of(batch, text), end_id)
            if int(ids.max()) >> n_bits:
                raise ValueError(f"token id {int(ids.max())} does not fit in {n_bits} bits")
            keys = batch.column(key)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            planes, before = wavelet.build(ids, n_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([start]), pa.array([len(ids)]), one(keys), one(pa.array(counts)), pa.array([planes], pa.binary()), pa.array([before], pa.binary())],
                ["part", "shard", "part_start", "n_tokens", "keys", "counts", "planes", "before"],
            )
            start += len(ids)

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(encoded, schema).write.option("compression", "zstd").parquet(folder)


def shard_starts(shards: DataFrame) -> DataFrame:
    """``shards`` with ``start``, the number of ids in all shards before each one.

    Only one total per writing task reaches the driver.
    """
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [r.n for r in totals]).tolist()
    starts = shards.sparkSession.createDataFrame([(r.part, n) for r, n in zip(totals, before)], "part int, before_part long")
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("before_part") + F.col("part_start"))


def read_token_shards(spark: SparkSession, folder: str, n_bits: int = 16, key: str = "doc_id") -> DataFrame:
    """One row per stored document: ``key``, start, n_tokens, ids (little-endian unsigned 32-bit)."""
    shards = shard_starts(spark.read.parquet(folder))
    kind = shards.schema["keys"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = batch.column("keys")[row].values, batch.column("counts")[row].values.to_numpy()
                n = int(batch.column("n_tokens")[row].as_py())
                ids = wavelet.WaveletMatrix(batch.column("planes")[row].as_py(), None, n, n_bits).decode()
                ends = np.concatenate([[0], np.cumsum(counts)])
                blobs = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                start = pa.array(ends[:-1] + batch.column("start")[row].as_py())
                yield pa.RecordBatch.from_arrays([keys, start, pa.array(counts), blobs], [key, "start", "n_tokens", "ids"])

    return shards.select("start", "n_tokens", "keys", "counts", "planes").mapInArrow(decoded, f"`{key}` {kind}, start long, n_tokens long, ids binary")


def _matrices(batch: pa.RecordBatch, n_bits: int) -> Iterator[wavelet.WaveletMatrix]:
    for planes, before, n in zip(*(batch.column(c) for c in ("planes", "before", "n_tokens"))):
        yield wavelet.WaveletMatrix(planes.as_py(), before.as_py(), n.as_py(), n_bits)


def count_token(spark: SparkSession, folder: str, token_id: int, n_bits: int = 16) -> int:
    """Occurrences of a token in the whole store, by one rank per shard."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w.rank(token_id) for w in _matrices(batch, n_bits)], pa.int64())], ["n"])

    found = spark.read.parquet(folder).select("planes", "before", "n_tokens").mapInArrow(counted, "n long")
    return found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def find_token(spark: SparkSession, folder: str, token_id: int, n_bits: int = 16, key: str = "doc_id") -> DataFrame:
    """One row per occurrence of a token: ``key`` of its document and ``offset``, its place there from 0."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(_matrices(batch, n_bits)):
                ends = np.cumsum(batch.column("counts")[row].values.to_numpy())
                at = shard.occurrences(token_id)
                doc = np.searchsorted(ends, at, side="right")
                offset = at - np.concatenate([[0], ends])[doc]
                yield pa.RecordBatch.from_arrays([batch.column("keys")[row].values.take(pa.array(doc)), pa.array(offset, pa.int64())], [key, "offset"])

    shards = spark.read.parquet(folder).select("n_tokens", "keys", "counts", "planes", "before")
    return shards.mapInArrow(found, f"`{key}` {shards.schema['keys'].dataType.elementType.simpleString()}, offset long")


def tokens_at(spark: SparkSession, folder: str, positions: DataFrame, n_bits: int = 16) -> DataFrame:
    """``position`` and ``token_id`` for the distinct values of ``positions.position``.

    Positions count all ids of the store from 0; a null or one outside the
    store gives no row. Only positions travel to find their shards, and each
    shard reads just the ids asked for.
    """
    shards = spark.read.parquet(folder)
    places = shard_starts(shards.select("part", "shard", "part_start", "n_tokens")).select("part", "shard", "start", (F.col("start") + F.col("n_tokens")).alias("end"))
    reach = places.withColumn("span", F.explode(F.expr(f"sequence(start div {SPAN}, (end - 1) div {SPAN})")))
    wanted = positions.select(F.col("position").cast("long")).distinct().withColumn("span", F.expr(f"position div {SPAN}"))
    asked = wanted.join(reach, "span").where("position >= start and position < end")
    asked = asked.groupBy("part", "shard", "start").agg(F.collect_list(F.col("position") - F.col("start")).alias("places"))  # at most n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(_matrices(batch, n_bits)):
                at = batch.column("places")[row].values.to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(at + batch.column("start")[row].as_py()), pa.array(shard.access(at).astype(np.int64))], ["position", "token_id"])

    found = shards.select("part", "shard", "n_tokens", "planes", "before").join(asked, ["part", "shard"])
    return found.select("start", "places", "n_tokens", "planes", "before").mapInArrow(read, "position long, token_id long")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a store, then read place, count and checksum back from it."""
    folder = scratch_path(spark, "token-store")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_shards(table(spark, tables_dir, "documents"), folder, tokenizer_file, end_id=1)
    return read_token_shards(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
