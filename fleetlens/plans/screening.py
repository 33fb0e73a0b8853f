"""Query screening jobs over the query index export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import concurrency
from fleetlens.operators import screening as sc
from fleetlens.params import QueryThresholds, TimeWindow
from fleetlens.plans.sqltext import AS_OF, MONTH_BEFORE, decimal_text_to_long, readable_size
from fleetlens.sources.files import CSV_MISSING, write_csv
from fleetlens.sources.tables import read_table


def _scoped(spark, data_dir, start=None, end=None, days=30, now=None, users: Sequence[str] | None = None,
            queues: Sequence[str] | None = None) -> DataFrame:
    window = TimeWindow.resolve(start, end, days, now)
    return sc.query_scope(read_table(spark, data_dir, "query_docs"), window, users, queues)


def query_scope(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Impala query documents of a window (default the last 30 days) and optional allow-lists."""
    return _scoped(spark, data_dir, **opts)


def flagged_queries(spark: SparkSession, data_dir: str, thresholds: QueryThresholds = QueryThresholds(),
                    base_url: str = "", link_template: str = sc.DEFAULT_LINK_TEMPLATE, csv_out: str | None = None,
                    **opts) -> DataFrame:
    """Queries that broke any of the nine limits, with reasons; optionally written as CSV with N/A for nulls."""
    result = sc.flagged_queries(_scoped(spark, data_dir, **opts), thresholds, base_url, link_template)
    if csv_out is not None:
        write_csv(result, csv_out, missing=CSV_MISSING)
    return result


def heavy_queries(spark: SparkSession, data_dir: str, thresholds: QueryThresholds = QueryThresholds(), **opts) -> DataFrame:
    """Unchanged documents of queries meeting all four heavy-use limits."""
    return sc.heavy_queries(_scoped(spark, data_dir, **opts), thresholds)


def query_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rule inputs of every distinct query document."""
    return sc.query_metrics(read_table(spark, data_dir, "query_docs"))


def readable_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte metrics of every distinct query document in base-1024 units."""
    return sc.readable_sizes(read_table(spark, data_dir, "query_docs"))


def query_doc_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query export collapsed to distinct documents with their number of copies."""
    return sc.query_doc_dedup(read_table(spark, data_dir, "query_docs"))


def breach_rule_counts(spark: SparkSession, data_dir: str, thresholds: QueryThresholds = QueryThresholds(), **opts) -> DataFrame:
    """Flagged queries caught by each rule in a window."""
    flagged = sc.flagged_queries(_scoped(spark, data_dir, **opts), thresholds, keep_rules=True)
    return sc.breach_rule_counts(flagged)


def breaches_by_queue_day(spark: SparkSession, data_dir: str, thresholds: QueryThresholds = QueryThresholds(),
                          **opts) -> DataFrame:
    """Daily screened and flagged queries per resource pool."""
    return sc.breaches_by_queue_day(_scoped(spark, data_dir, **opts), thresholds)


def top_breaching_users(spark: SparkSession, data_dir: str, k: int = 10, thresholds: QueryThresholds = QueryThresholds(),
                        **opts) -> DataFrame:
    """The ``k`` users flagged most often in a window."""
    return sc.top_breaching_users(sc.flagged_queries(_scoped(spark, data_dir, **opts), thresholds), k)


def pool_concurrency(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Per resource pool, how many queries ran at once at the peak, and when, to set admission limits."""
    return concurrency.pool_concurrency(_scoped(spark, data_dir, **opts))


# Reference SQL (DuckDB, tables registered as views) for the default parameters:
# the 30 days before the close of the reporting period, no allow-lists, shipped limits.
_DOC_COLS = ", ".join(f'"{c}"' for c in sc.QUERY_DOC_COLUMNS)
_WINDOW = f"startTimeInDate BETWEEN {MONTH_BEFORE} AND {AS_OF}"


def _metric(key: str) -> str:
    return decimal_text_to_long(f"json_extract_string(m, '$.\"{key}\"')")


_PARSED = (
    "SELECT *, "
    + ", ".join(f"CASE WHEN valid THEN {_metric(k)} END AS {k}" for k in sc.NUMERIC_METRICS)
    + ", CASE WHEN valid THEN json_extract_string(m, '$.stats_corrupt') END AS stats_corrupt "
    "FROM (SELECT *, CASE WHEN valid THEN metrics ELSE '{}' END AS m FROM "
    "(SELECT *, CASE WHEN json_valid(metrics) THEN json_type(metrics) = 'OBJECT' ELSE false END AS valid FROM d))"
)
_RULES = (
    "SELECT *, coalesce(memory_spilled >= 0, false) AS r1, coalesce(estimated_per_node_peak_memory >= 2726, false) AS r2, "
    "coalesce(memory_per_node_peak >= 491, false) AS r3, coalesce(duration >= 66, false) AS r4, "
    "coalesce(rows_produced >= 10, false) AS r5, coalesce(memory_aggregate_peak >= 491, false) AS r6, "
    "coalesce(admission_wait >= 1, false) AS r7, coalesce(hdfs_bytes_read_remote >= 0, false) AS r8, "
    "coalesce(stats_corrupt = 'false', false) AS r9 FROM p "
    "WHERE duration IS NOT NULL AND id IS NOT NULL AND clusterUid IS NOT NULL AND valid"
)
_SCOPED = f"SELECT DISTINCT {_DOC_COLS} FROM query_docs WHERE type = 'QUERY' AND kind = 'impala' AND {_WINDOW}"
_FLAGGED_BASE = f"WITH d AS ({_SCOPED}), p AS ({_PARSED}), r AS ({_RULES}) "
_MESSAGE = "concat_ws(', ', " + ", ".join(
    f"CASE WHEN r{i + 1} THEN '{reason}' END" for i, (_, reason) in enumerate(sc.RULES)) + ")"

QUERY_SCOPE_SQL = f"SELECT {_DOC_COLS} FROM query_docs WHERE type = 'QUERY' AND kind = 'impala' AND {_WINDOW}"

QUERY_DOC_DEDUP_SQL = f"SELECT {_DOC_COLS}, count(*) AS copies FROM query_docs GROUP BY ALL"

QUERY_METRICS_SQL = (
    f"WITH d AS (SELECT DISTINCT {_DOC_COLS} FROM query_docs), p AS ({_PARSED}) "
    f"SELECT id, startTime, valid, {', '.join(sc.NUMERIC_METRICS)}, stats_corrupt FROM p"
)

READABLE_SIZES_SQL = (
    f"WITH d AS (SELECT DISTINCT {_DOC_COLS} FROM query_docs), p AS ({_PARSED}) "
    f"SELECT id, startTime, {readable_size('memory_spilled')} AS memorySpilled, "
    f"{readable_size('estimated_per_node_peak_memory')} AS estPerNodePeakMemory, "
    f"{readable_size('memory_per_node_peak')} AS perNodePeakMemory, "
    f"{readable_size('memory_aggregate_peak')} AS aggregatePeakMemory, "
    f"{readable_size('hdfs_bytes_read_remote')} AS hdfsRemoteBytesRead FROM p WHERE valid"
)

FLAGGED_QUERIES_SQL = (
    _FLAGGED_BASE
    + "SELECT id AS queryId, format('{}/#/app/application/impala?execId={}&clusterUid={}', '', id, clusterUid) AS link, "
    "kind, clusterId, userName, queue, \"user\", cpuTime, startTime, finishedTime, duration, memorySeconds, "
    f"totalProcessingTime, storageWaitTime, {_MESSAGE} AS message, {readable_size('memory_spilled')} AS memorySpilled, "
    f"CAST(rows_produced AS VARCHAR) AS rowsProduced, {readable_size('estimated_per_node_peak_memory')} AS estPerNodePeakMemory, "
    f"{readable_size('memory_per_node_peak')} AS perNodePeakMemory, {readable_size('memory_aggregate_peak')} AS aggregatePeakMemory, "
    f"CAST(admission_wait AS VARCHAR) AS admissionWaitTime, {readable_size('hdfs_bytes_read_remote')} AS hdfsRemoteBytesRead, "
    "stats_corrupt AS statisticsCorruptOrMissing FROM r WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9"
)

HEAVY_QUERIES_SQL = (
    f"WITH d AS ({_SCOPED}), p AS ({_PARSED}) SELECT {_DOC_COLS} FROM p WHERE valid "
    "AND coalesce(memory_spilled >= 0, true) AND coalesce(estimated_per_node_peak_memory >= 2726, true) "
    "AND coalesce(memory_per_node_peak >= 491, true) AND coalesce(duration >= 66, true)"
)

BREACH_RULE_COUNTS_SQL = (
    _FLAGGED_BASE
    + ", f AS (SELECT * FROM r WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9) "
    + " UNION ALL ".join(
        f"SELECT CAST({i + 1} AS INTEGER) AS rule, '{name}' AS input, CAST(count(*) FILTER (WHERE r{i + 1}) AS BIGINT) AS queries FROM f"
        for i, (name, _) in enumerate(sc.RULES))
)

BREACHES_BY_QUEUE_DAY_SQL = (
    _FLAGGED_BASE
    + "SELECT queue, CAST(timezone('UTC', startTimeInDate) AS DATE) AS day, count(*) AS queries, "
    "CAST(count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9) AS BIGINT) AS flagged, "
    "count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9) / count(*) AS flagged_share "
    "FROM r GROUP BY ALL"
)

TOP_BREACHING_USERS_SQL = (
    _FLAGGED_BASE
    + ", u AS (SELECT userName, count(*) AS flagged, CAST(sum(duration) AS BIGINT) AS total_duration FROM r "
    "WHERE (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9) AND userName IS NOT NULL GROUP BY userName) "
    "SELECT CAST(row_number() OVER (ORDER BY flagged DESC, userName) AS INTEGER) AS position, userName, flagged, "
    "total_duration FROM u ORDER BY flagged DESC, userName LIMIT 10"
)
