"""Consecutive numbers for the rows of a sorted table, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.session import cut_lineage


def number_sorted(df: DataFrame, *order: str | Column, name: str = "number") -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on in the given order; equal rows get different numbers.

    The rows are range-partitioned, sorted and stored, so that each keeps its
    place in its partition. The partitions' row counts, one number each, then
    say how many rows lie before it. Rows equal in ``order`` share a partition.
    """
    stored = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    # The identifier of a row holds its partition above bit 33 and its place in it below.
    placed = stored.withColumn(name, F.monotonically_increasing_id())
    part = F.shiftright(name, 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()
    before, starts = 0, {}
    for row in sorted(counts):
        starts[row.part] = before - (row.part << 33) + 1
        before += row.n
    if not starts:
        return placed
    shift = F.expr(f"element_at(map_from_arrays(array({', '.join(map(str, starts))}), array({', '.join(f'{s}L' for s in starts.values())})), shiftright({name}, 33))")
    return placed.withColumn(name, F.col(name) + shift)
