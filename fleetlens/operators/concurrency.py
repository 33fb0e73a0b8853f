"""How many queries ran at once in each resource pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def pool_concurrency(docs: DataFrame) -> DataFrame:
    """Per queue: its queries, the most that ran at once and since when, busy time and summed run time.

    A query runs from startTime up to but not including finishedTime. Starts and ends are added
    up in order of time, first between hours and then inside each hour, so that a pool with most
    of the queries is the work of many tasks. A null queue is a pool of its own.
    """
    begin, end = F.unix_micros("startTime"), F.unix_micros("finishedTime")
    changes = docs.distinct().filter(F.col("finishedTime") > F.col("startTime")).select("queue", F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started"), (end - begin).alias("length")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"), F.lit(0).cast("bigint").alias("length")),
    )))
    moments = changes.groupBy("queue", "at").agg(*[F.sum(c).alias(c) for c in ("change", "started", "length")]).withColumn(
        "hour", F.floor(F.col("at") / HOUR_MICROS))
    by_hour = Window.partitionBy("queue").orderBy("hour")
    hours = moments.groupBy("queue", "hour").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        F.col("queue").alias("pool"), F.col("hour").alias("in_hour"),
        F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(by_hour).alias("next_hour"),
    )
    inside = Window.partitionBy("queue", "hour").orderBy("at")
    counted = moments.join(hours, F.col("queue").eqNullSafe(F.col("pool")) & (F.col("hour") == F.col("in_hour"))).select(
        "queue", "at", "started", "length",
        (F.col("before") + F.sum("change").over(inside)).alias("running"),
        F.coalesce(F.lead("at").over(inside), F.col("next_hour")).alias("until"),
    )
    peak = F.max(F.struct("running", (-F.col("at")).alias("back")))
    busy = F.sum(F.when(F.col("running") > 0, F.col("until") - F.col("at")).otherwise(0))
    return counted.groupBy("queue").agg(
        F.sum("started").alias("queries"), peak.alias("peak"), (busy / 1e6).alias("busy_seconds"), (F.sum("length") / 1e6).alias("query_seconds"),
    ).select("queue", "queries", F.col("peak.running").alias("peak"), F.timestamp_micros(-F.col("peak.back")).alias("peak_start"),
             "busy_seconds", "query_seconds")
