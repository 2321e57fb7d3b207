"""Joins whose hot keys are spread over several tasks.

Adaptive execution splits a skewed partition only when both sides of a join
come straight from a shuffle. Here one side is usually an aggregate, so hot keys
are handled explicitly.

A key holding more than ``1 / partitions`` of all rows would make one task
process more than an average partition. Such a key gets ``ceil(rows *
partitions / total)`` salt buckets, and its rows are spread over them by a
hash of another column. The other side of the join repeats each row of a hot
key once per bucket, so the join stays exact.

At most ``partitions`` keys can be hot (their shares add up to at most one),
so the table of hot keys has a proven size bound and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """``(key, salts)`` for keys above ``1 / partitions`` of the rows; at most ``partitions`` rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    share = F.col("_n") * F.lit(partitions)
    return per_key.where(share > total).select(key, F.ceil(share / total).cast("int").alias("salts"))


def salt_rows(df: DataFrame, key: str, spread_by: str | Column, hot: DataFrame) -> DataFrame:
    """Add ``salt``: a bucket in ``[0, salts)`` for rows of hot keys, else 0."""
    by = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    joined = df.join(F.broadcast(hot), key, "left")
    salt = F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(by), F.col("salts")).cast("int"))
    return joined.withColumn("salt", salt).drop("salts")


def repeat_for_salts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Repeat each row of a hot key once per salt bucket, adding ``salt``."""
    joined = df.join(F.broadcast(hot), key, "left")
    buckets = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
    return joined.withColumn("salt", F.explode(buckets)).drop("salts")


def join_spread(many: DataFrame, few: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``few`` onto ``many`` by ``key``, spreading the hot keys of ``many``.

    ``many`` is read twice, so it should be stored or cheap to compute.
    """
    hot = hot_keys(many, key, shuffle_partitions(many))
    salted = salt_rows(many, key, spread_by, hot)
    return salted.join(repeat_for_salts(few, key, hot), [key, "salt"], how).drop("salt")


def key_totals(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """One row per key: the named aggregates, and ``_rows``, its number of rows."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[c.alias(name) for name, c in totals.items()])


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join the result of :func:`key_totals` back onto ``rows``.

    The totals of hot keys are broadcast, so their rows stay where they are;
    all other rows meet their totals by a shuffle. Every branch reads the
    same columns of ``rows``, which lets Spark reuse the shuffle behind them.
    """
    names = [c for c in totals.columns if c not in (key, "_rows")]
    whole = totals.agg(F.struct(F.sum("_rows").cast("double").alias("_rows"), *[F.max(c).alias(c) for c in names])).scalar()
    hot = totals.where(F.col("_rows") * shuffle_partitions(rows) > whole["_rows"])
    hot = hot.withColumnsRenamed({c: f"_hot_{c}" for c in names})
    tagged = rows.join(F.broadcast(hot), key, "left")
    met = tagged.where(F.col("_rows").isNotNull()).select(*rows.columns, *[F.col(f"_hot_{c}").alias(c) for c in names])
    rest = tagged.where(F.col("_rows").isNull()).drop("_rows").join(totals.drop("_rows"), key)
    return met.unionByName(rest.select(*rows.columns, *[F.coalesce(f"_hot_{c}", c).alias(c) for c in names]))
