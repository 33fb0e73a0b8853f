"""Consecutive positions over a total order, computed without a single-partition window.

The rows are range-partitioned on the order and sorted within each partition, so a
partition holds one contiguous slice. The sliced rows are written once to the
cluster's shared checkpoint folder and read back, so the rows are computed once, the
numbering is fixed, and lineage is cut. A small table of per-partition counts (one row per
partition and group) gives each slice its offset; a row's position is its offset
plus its place inside the slice. The work is one shuffle, one write and a join with
about one row per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1, 2, ... along ``order``, restarting for each value of ``within``, null included.

    ``order`` must be a total order (end it with a unique key) for the result to be
    deterministic. ``within`` should have few distinct values (app types, say).
    """
    within = list(within)
    keys = [F.col(c).asc() for c in within] + list(order)
    sliced = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id()),
        "positions",
    )
    counts = sliced.groupBy("_slice", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Without groups the offsets have one row per partition and are broadcast; with
    # groups they have about one row per partition plus one per group (each range
    # partition holds a contiguous run of groups), and the planner sizes the join.
    if within:
        # Null is a group like any other.
        offsets = offsets.select(*[F.col(c).alias(f"_of_{c}") for c in ["_slice", *within]], "_first", "_offset")
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in within]
        joined = sliced.join(offsets, [F.col("_slice") == F.col("_of__slice"), *same]).drop(*[f"_of_{c}" for c in ["_slice", *within]])
    else:
        joined = sliced.join(F.broadcast(offsets), "_slice")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint")).drop(
        "_slice", "_rid", "_first", "_offset"
    )
