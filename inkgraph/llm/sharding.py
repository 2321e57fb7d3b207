"""Shards of a corpus by way of fixed virtual slots.

Every record belongs to one of ``SLOTS`` slots for good: the hash of its key says
which. A slot map says which shard holds each slot, and is all that changes when
shards have become uneven or their number grows. Each edit of the map is stored
as a new version, so earlier layouts stay readable and two versions tell exactly
which slots have to be copied. The map has one row per slot, however large the
corpus is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkgraph.llm.columns import free_name, make_room
from inkgraph.session import scratch_path, table

SLOTS = 16_384
ROW_BYTES = 8  # what a record costs besides its text
SHARDS = 24


def virtual_slot(key: str, text: str, slots: int = SLOTS) -> Column:
    """Slot of a record: by its key, or by its text if the key is null."""
    return F.pmod(F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(key)), F.xxhash64(text)), F.lit(slots)).cast("int")


def record_bytes(text: str) -> Column:
    """UTF-8 bytes of a text (null: none) plus ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def slot_loads(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of every slot, two arrays of ``slots`` numbers."""
    sized = docs.select(virtual_slot(key, text, slots).alias("slot"), record_bytes(text).alias("size"))
    found = sized.groupBy("slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toPandas()
    size, rows = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    size[found["slot"]], rows[found["slot"]] = found["size"], found["n"]
    return size, rows


def even_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """The first map: equal runs of slots for every shard."""
    return np.arange(slots) * shards // slots


def rebalance(shard_of: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """An edited copy of a map in which shards hold nearly equal bytes.

    The fullest shard hands the emptiest one the slot that comes closest to
    levelling the two, until no such move is left. Then no shard exceeds the
    emptiest by more than its own smallest slot. Shards beyond those of
    ``shard_of`` start empty, so a larger number of shards spreads the load.
    """
    shard_of, open_ = shard_of.copy(), np.ones(shards, bool)
    load = np.bincount(shard_of, weights=size, minlength=shards).astype(np.int64)
    while open_.any():
        full, empty = int(np.where(open_, load, -1).argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        movable = np.flatnonzero((shard_of == full) & (size > 0) & (size < gap))
        if not len(movable):
            open_[full] = False
            continue
        slot = movable[np.abs(2 * size[movable] - gap).argmin()]
        shard_of[slot] = empty
        load[full] -= size[slot]
        load[empty] += size[slot]
    return shard_of


def save_map(spark: SparkSession, folder: str, version: int, shard_of: np.ndarray) -> None:
    """Store a map as a new version in ``folder``; an existing version is never replaced."""
    rows = list(enumerate(shard_of.tolist()))
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> np.ndarray:
    """Shard of every slot, by the given version or the newest."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).scalar()
    found = maps.where(F.col("version") == version).toPandas()
    return found.sort_values("slot")["shard"].to_numpy()


def write_shards(docs: DataFrame, shard_of: np.ndarray, rows: np.ndarray, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to a new ``folder`` with one subfolder ``shard=N`` per shard.

    ``rows`` are the slots' row counts from :func:`slot_loads`. Adds the columns
    ``virtual_slot`` and ``place``, which counts a shard's rows from 0 without
    gaps; columns of these names get an underscore. A shard is written by as many
    tasks as its size asks for. Null and repeated keys, null texts and repeated
    rows are kept; rows that repeat a key lie in one slot, those without a key
    are dealt by their text.
    """
    starts = np.zeros(len(rows), np.int64)
    for shard in np.unique(shard_of):
        mine = np.flatnonzero(shard_of == shard)
        starts[mine] = np.cumsum(rows[mine]) - rows[mine]
    named = make_room(docs, "shard", "virtual_slot", "place")
    key, text = (named.columns[docs.columns.index(c)] for c in (key, text))
    start = free_name(named.columns, "start")
    # One row per slot: small enough for every task, whatever the corpus.
    slots = docs.sparkSession.createDataFrame(list(zip(range(len(rows)), shard_of.tolist(), starts.tolist())), f"virtual_slot int, shard int, {start} long")
    dealt = named.withColumn("virtual_slot", virtual_slot(key, text, len(rows))).join(F.broadcast(slots), "virtual_slot")
    dealt = dealt.repartitionByRange("shard", "virtual_slot")
    within = Window.partitionBy("shard", "virtual_slot").orderBy(key, F.xxhash64(text))
    placed = dealt.withColumn("place", F.col(start) + F.row_number().over(within) - 1)
    placed.select(*[f"`{c}`" for c in named.columns], "virtual_slot", "place", "shard").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to 24 shards of nearly equal bytes, then read each one's place back from the files."""
    docs, maps, folder = table(spark, tables_dir, "documents"), scratch_path(spark, "slot-map"), scratch_path(spark, "shards")
    size, rows = slot_loads(docs)
    save_map(spark, maps, 1, even_map(SHARDS))
    save_map(spark, maps, 2, rebalance(load_map(spark, maps), size, SHARDS))
    write_shards(docs, load_map(spark, maps), rows, folder)
    written = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, virtual_slot int, place long, shard int").parquet(folder)
    return written.select(
        "doc_id",
        record_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
