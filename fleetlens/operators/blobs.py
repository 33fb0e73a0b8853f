"""Stored blobs: decoding, Spark settings and Tez resource figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.blobs import inflate_base64_gzip
from fleetlens.functions.json_text import strict_json

# The Spark settings tuning looks at, in the order the reports list them.
SPARK_CONF_KEYS = [
    "spark.app.name", "spark.executor.memory", "spark.driver.memory", "spark.executor.cores",
    "spark.driver.cores", "spark.yarn.driver.memoryOverhead", "spark.yarn.am.memoryOverhead",
    "spark.yarn.executor.memoryOverhead", "spark.default.parallelism", "spark.executor.instances",
    "spark.dynamicAllocation.enabled", "spark.dynamicAllocation.minExecutors",
    "spark.dynamicAllocation.initialExecutors", "spark.shuffle.service.enabled",
    "spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold",
]


def decode_blobs(blobs: DataFrame) -> DataFrame:
    """One row per blob: ``detail`` is the decoded text of base64-of-gzip blobs, else the stored text.

    The decoded text comes out of a one-element ``explode``: predicates on it then
    stay above the Python step instead of being pushed below it and evaluating the
    decoder a second time. Predicates on the stored columns still reach the scan.
    """
    inflated = inflate_base64_gzip(F.col("detail1"))
    return blobs.select("seq", "entity_id", "entity_type", "d1", "detail1",
                        F.explode(F.array(inflated)).alias("_t")).select(
        "seq", "entity_id", "entity_type", "d1",
        F.coalesce(F.col("_t"), F.col("detail1")).alias("detail"),
        F.col("_t").isNotNull().alias("encoded"),
    )


def spark_app_conf(decoded: DataFrame) -> DataFrame:
    """Per Spark app, the tuned settings merged over its ``conf`` blobs; the newest blob wins per key.

    Only the listed keys are kept before the shuffle, so each app moves at most
    sixteen (key, value) candidates per map task.
    """
    keys = F.array(*[F.lit(k) for k in SPARK_CONF_KEYS])
    entries = (
        decoded.filter((F.col("entity_type") == "conf") & (F.col("d1") == "app"))
        .select("entity_id", "seq", strict_json(F.col("detail"), "map<string,string>").alias("m"))
        .filter(F.col("m").isNotNull())
        .select("entity_id", "seq", F.explode(F.map_filter("m", lambda k, v: F.array_contains(keys, k))).alias("k", "v"))
    )
    latest = entries.groupBy("entity_id", "k").agg(F.max_by("v", "seq").alias("v"))
    return latest.groupBy("entity_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v")))).alias("conf")
    ).select(F.col("entity_id").alias("id"), "conf")
