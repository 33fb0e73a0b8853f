"""SQL query screening: scope, typed metrics, the nine limit rules, reasons and report columns.

Everything here is row-local (filters and projections) except the removal of
identical repeated documents, so screening is one scan and one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_text import strict_json
from fleetlens.functions.numeric_text import decimal_text_to_long
from fleetlens.functions.sizes import readable_size
from fleetlens.params import QueryThresholds, TimeWindow

QUERY_DOC_COLUMNS = [
    "id", "type", "kind", "clusterUid", "clusterId", "userName", "user", "queue", "startTimeInDate", "startTime",
    "finishedTime", "duration", "cpuTime", "memorySeconds", "totalProcessingTime", "storageWaitTime", "metrics",
]
# Numeric rule inputs read from a query's metrics text.
NUMERIC_METRICS = [
    "memory_spilled", "estimated_per_node_peak_memory", "memory_per_node_peak", "rows_produced",
    "memory_aggregate_peak", "admission_wait", "hdfs_bytes_read_remote",
]
# The nine rules in order: rule input and the reason printed when it fires.
RULES = [
    ("memory_spilled", "memory_spilled was breached"),
    ("estimated_per_node_peak_memory", "estimated_per_node_peak_memory was breached"),
    ("memory_per_node_peak", "memory_per_node_peak was breached"),
    ("duration", "Query Duration was breached"),
    ("rows_produced", "rows_produced was breached"),
    ("memory_aggregate_peak", "memory_aggregate_peak was breached"),
    ("admission_wait", "admission_wait was breached"),
    ("hdfs_bytes_read_remote", "hdfs_bytes_read_remote was breached"),
    ("stats_corrupt", "stats_corrupt was breached"),
]
# Detail page of a query: base URL, query id and cluster id.
DEFAULT_LINK_TEMPLATE = "%s/#/app/application/impala?execId=%s&clusterUid=%s"

FLAGGED_COLUMNS = [
    "queryId", "link", "kind", "clusterId", "userName", "queue", "user", "cpuTime", "startTime", "finishedTime",
    "duration", "memorySeconds", "totalProcessingTime", "storageWaitTime", "message", "memorySpilled",
    "rowsProduced", "estPerNodePeakMemory", "perNodePeakMemory", "aggregatePeakMemory", "admissionWaitTime",
    "hdfsRemoteBytesRead", "statisticsCorruptOrMissing",
]


def query_scope(docs: DataFrame, window: TimeWindow, users: Sequence[str] | None = None,
                queues: Sequence[str] | None = None) -> DataFrame:
    """Impala query documents whose ``startTimeInDate`` lies in the closed window, within the allow-lists."""
    cond = (
        (F.col("type") == "QUERY") & (F.col("kind") == "impala")
        & (F.col("startTimeInDate") >= F.lit(window.start))
        & (F.col("startTimeInDate") <= F.lit(window.end))
    )
    if users is not None:
        cond &= F.col("userName").isin(list(users))
    if queues is not None:
        cond &= F.col("queue").isin(list(queues))
    return docs.select(*QUERY_DOC_COLUMNS).filter(cond)


def with_metrics(docs: DataFrame) -> DataFrame:
    """Add ``valid`` and the typed rule inputs, parsing each metrics text once.

    The parsed map comes out of a one-element ``explode``, which the optimizer does
    not inline into later filters, so the nine rules share one parse.
    """
    parsed = docs.select("*", F.explode(F.array(strict_json(F.col("metrics"), "map<string,string>"))).alias("_m"))
    m = F.col("_m")
    cols = {"valid": m.isNotNull()}
    for key in NUMERIC_METRICS:
        cols[key] = decimal_text_to_long(m[key])
    cols["stats_corrupt"] = m["stats_corrupt"]
    return parsed.withColumns(cols).drop("_m")


def _limit(value: float | None) -> int | None:
    return None if value is None else math.trunc(value)


def rule_flags(th: QueryThresholds) -> list[Column]:
    """One boolean per rule, null-safe: a missing input never fires."""
    flags = []
    for name, _ in RULES:
        limit = getattr(th, name)
        if limit is None:
            flags.append(F.lit(False))
        elif name == "stats_corrupt":
            flags.append(F.coalesce(F.col("stats_corrupt") == F.lit(str(limit)), F.lit(False)))
        else:
            flags.append(F.coalesce(F.col(name) >= F.lit(_limit(limit)), F.lit(False)))
    return flags


def screened(docs: DataFrame) -> DataFrame:
    """Scoped documents that can be screened: id, cluster, duration and valid metrics present.

    Repeated documents stay; callers remove them after their own filters, so that only the
    rows a rule caught are shuffled.
    """
    return with_metrics(docs).filter(
        F.col("duration").isNotNull() & F.col("id").isNotNull() & F.col("clusterUid").isNotNull() & F.col("valid")
    )


def with_rules(rows: DataFrame, th: QueryThresholds) -> DataFrame:
    """Add ``rule_1`` .. ``rule_9``, ``breached`` and the ``message`` naming the fired rules in order."""
    flags = rule_flags(th)
    cols = {f"rule_{i + 1}": f for i, f in enumerate(flags)}
    rows = rows.withColumns(cols)
    fired = [F.when(F.col(f"rule_{i + 1}"), F.lit(reason)) for i, (_, reason) in enumerate(RULES)]
    return rows.withColumns({
        "breached": F.greatest(*[F.col(f"rule_{i + 1}") for i in range(len(RULES))]),
        "message": F.concat_ws(", ", *fired),
    })


def flagged_queries(scoped: DataFrame, th: QueryThresholds = QueryThresholds(),
                    base_url: str = "", link_template: str = DEFAULT_LINK_TEMPLATE, keep_rules: bool = False) -> DataFrame:
    """Queries that broke any limit, with reasons, readable byte metrics and a detail link."""
    rows = with_rules(screened(scoped), th).filter(F.col("breached"))
    rows = rows.dropDuplicates(QUERY_DOC_COLUMNS)
    out = rows.select(
        F.col("id").alias("queryId"),
        F.format_string(link_template, F.lit(base_url), F.col("id"), F.col("clusterUid")).alias("link"),
        "kind", "clusterId", "userName", "queue", "user", "cpuTime", "startTime", "finishedTime", "duration",
        "memorySeconds", "totalProcessingTime", "storageWaitTime", "message",
        readable_size(F.col("memory_spilled")).alias("memorySpilled"),
        F.col("rows_produced").cast("string").alias("rowsProduced"),
        readable_size(F.col("estimated_per_node_peak_memory")).alias("estPerNodePeakMemory"),
        readable_size(F.col("memory_per_node_peak")).alias("perNodePeakMemory"),
        readable_size(F.col("memory_aggregate_peak")).alias("aggregatePeakMemory"),
        F.col("admission_wait").cast("string").alias("admissionWaitTime"),
        readable_size(F.col("hdfs_bytes_read_remote")).alias("hdfsRemoteBytesRead"),
        F.col("stats_corrupt").alias("statisticsCorruptOrMissing"),
        *([F.col(f"rule_{i + 1}") for i in range(len(RULES))] if keep_rules else []),
    )
    return out


def heavy_queries(scoped: DataFrame, th: QueryThresholds = QueryThresholds()) -> DataFrame:
    """Unchanged documents meeting all of rules 1-4; a missing value or limit passes its rule."""
    rows = with_metrics(scoped).filter(F.col("valid"))
    cond = F.lit(True)
    for name, _ in RULES[:4]:
        limit = getattr(th, name)
        if limit is not None:
            cond &= F.coalesce(F.col(name) >= F.lit(_limit(limit)), F.lit(True))
    return rows.filter(cond).select(*QUERY_DOC_COLUMNS).distinct()


def query_metrics(docs: DataFrame) -> DataFrame:
    """Typed rule inputs of every distinct document; all null when the metrics are invalid."""
    rows = with_metrics(docs.select(*QUERY_DOC_COLUMNS).distinct())
    return rows.select("id", "startTime", "valid", *NUMERIC_METRICS, "stats_corrupt")


def readable_sizes(docs: DataFrame) -> DataFrame:
    """Byte metrics of distinct documents with valid metrics, in base-1024 units."""
    rows = with_metrics(docs.select(*QUERY_DOC_COLUMNS).distinct()).filter(F.col("valid"))
    return rows.select(
        "id", "startTime",
        readable_size(F.col("memory_spilled")).alias("memorySpilled"),
        readable_size(F.col("estimated_per_node_peak_memory")).alias("estPerNodePeakMemory"),
        readable_size(F.col("memory_per_node_peak")).alias("perNodePeakMemory"),
        readable_size(F.col("memory_aggregate_peak")).alias("aggregatePeakMemory"),
        readable_size(F.col("hdfs_bytes_read_remote")).alias("hdfsRemoteBytesRead"),
    )


def query_doc_dedup(docs: DataFrame) -> DataFrame:
    """One row per distinct document (nulls compare equal), with how many copies it had."""
    return docs.select(*QUERY_DOC_COLUMNS).groupBy(*QUERY_DOC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def breach_rule_counts(flagged_with_rules: DataFrame) -> DataFrame:
    """How many flagged queries each rule caught (0 when none)."""
    sums = flagged_with_rules.agg(*[
        F.coalesce(F.sum(F.col(f"rule_{i + 1}").cast("bigint")), F.lit(0)).alias(f"n{i + 1}") for i in range(len(RULES))
    ])
    pairs = ", ".join(f"{i + 1}, '{name}', n{i + 1}" for i, (name, _) in enumerate(RULES))
    return sums.selectExpr(f"stack({len(RULES)}, {pairs}) as (rule, input, queries)").select(
        F.col("rule").cast("int"), "input", F.col("queries").cast("bigint"))


def breaches_by_queue_day(scoped: DataFrame, th: QueryThresholds = QueryThresholds()) -> DataFrame:
    """Per queue and UTC day: screened queries, flagged queries and the flagged share."""
    rows = with_rules(screened(scoped.distinct()), th)
    return rows.groupBy("queue", F.to_date("startTimeInDate").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.col("breached").cast("bigint")).alias("flagged"),
    ).withColumn("flagged_share", F.col("flagged") / F.col("queries"))


def top_breaching_users(flagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most flagged queries; the limit is the report's size."""
    from pyspark.sql import Window

    per_user = flagged.filter(F.col("userName").isNotNull()).groupBy("userName").agg(
        F.count(F.lit(1)).alias("flagged"), F.sum("duration").cast("bigint").alias("total_duration"))
    top = per_user.orderBy(F.col("flagged").desc(), F.col("userName").asc()).limit(k)
    w = Window.orderBy(F.col("flagged").desc(), F.col("userName").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "userName", "flagged", "total_duration")
