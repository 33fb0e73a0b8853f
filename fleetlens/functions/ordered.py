"""The last known and next known value along an order, for series of any length.

A window over a whole series would put the series into one task. Here the rows are
range-partitioned and written in sorted slices once; windows run inside a slice only, and one row
for each slice and series carries values over the slices' ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize


def sorted_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``slice``: the rows of each slice lie together along ``keys`` and ``order`` (ascending)."""
    by = [*keys, *order]
    return materialize(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("slice", F.spark_partition_id()), "slices")


def neighbours(slices: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column) -> DataFrame:
    """Add ``before`` and ``after``: the nearest non-null ``value`` in the rows of the same keys before and after each row.

    ``slices`` comes from :func:`sorted_slices` with the same ``keys`` (never null) and ``order``. Null
    where there is no such value. Rows that are equal in ``order`` stand in any sequence.
    """
    keys, place = list(keys), F.struct(*order)
    inside = Window.partitionBy("slice", *keys).orderBy(*order)
    known = slices.withColumn("_value", value)
    ends = known.groupBy("slice", *keys).agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), place)).alias("_last"), F.min_by("_value", F.when(F.col("_value").isNotNull(), place)).alias("_first"))
    # One row for each slice and series: a series reaches over few slices, unless it is very long.
    over = Window.partitionBy(*keys).orderBy("slice")
    carried = ends.select(
        "slice", *keys,
        F.last("_last", ignorenulls=True).over(over.rowsBetween(Window.unboundedPreceding, -1)).alias("_from_before"),
        F.first("_first", ignorenulls=True).over(over.rowsBetween(1, Window.unboundedFollowing)).alias("_from_after"),
    )
    near = known.withColumns({
        "_before": F.last("_value", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)),
        "_after": F.first("_value", ignorenulls=True).over(inside.rowsBetween(1, Window.unboundedFollowing)),
    })
    return near.join(carried, ["slice", *keys]).select(
        *slices.columns, F.coalesce("_before", "_from_before").alias("before"), F.coalesce("_after", "_from_after").alias("after"))
