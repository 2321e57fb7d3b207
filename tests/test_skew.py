"""Joins on keys that hold most of the rows."""

from pyspark.sql import functions as F
from inkgraph.operators import components, counts
from inkgraph.operators.skew import join_spread, join_totals, key_totals


def _skewed(spark):
    # Made-up rows for the test: one key has nine tenths of them.
    return spark.range(2000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 70).otherwise(7).cast("string").alias("k"), F.col("id").alias("v"))


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_of_a_hot_key_meet_their_totals_in_several_tasks(spark):
    # The way large tables are joined: no broadcasts chosen by size, no merging of small partitions.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in large.items():
        spark.conf.set(key, value)
    try:
        rows = _skewed(spark).repartition(4)
        joined = join_totals(rows, key_totals(rows, "k", total=F.sum("v")), "k")
        spread = join_spread(rows, rows.groupBy("k").agg(F.sum("v").alias("total")), "k", "v")
        want = sorted(map(tuple, rows.join(rows.groupBy("k").agg(F.sum("v").alias("total")), "k").collect()))
        for got in (joined, spread):
            assert sorted(map(tuple, got.select("k", "v", "total").collect())) == want
            assert _largest_task(got) < 1000
    finally:
        for key in large:
            spark.conf.unset(key)


def test_component_around_one_hub(spark):
    # A star whose centre is in every edge, plus a separate pair.
    edges = spark.range(1, 500).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    edges = edges.union(spark.createDataFrame([(1001, 1000)], "src long, dst long"))
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    got = {r.id: r.component for r in components.weak_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(500)}, 1000: 1000, 1001: 1000}
