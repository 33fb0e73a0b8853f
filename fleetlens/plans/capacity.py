"""Capacity jobs: host selection, headroom, savings, percentiles, rollups, reports and responses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity as cap
from fleetlens.operators import history, planning
from fleetlens.operators import reports as rep
from fleetlens.params import DEFAULT_BUFFER, DEFAULT_ROLE, REPORT_AS_OF, TimeWindow
from fleetlens.plans.sqltext import AS_OF, MONTH_BEFORE, readable_size
from fleetlens.session import run_folder
from fleetlens.sources.tables import read_table


def _window(start=None, end=None, days=30, now=None) -> TimeWindow:
    return TimeWindow.resolve(start, end, days, now)


def _samples(spark, data_dir, **window) -> DataFrame:
    return cap.in_window(read_table(spark, data_dir, "host_samples"), _window(**window))


def _hosts(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "host_specs")


def _kept_headroom(spark, data_dir, role, mode, **window) -> DataFrame:
    headroom = cap.host_headroom(_samples(spark, data_dir, **window))
    kept = cap.select_hosts(_hosts(spark, data_dir), role, mode).select("host").distinct()
    return headroom.join(kept, "host", "left_semi")


def hosts_without_role(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Hosts that do not carry ``role``."""
    return cap.hosts_without_role(_hosts(spark, data_dir), role).select("host", "roles")


def hosts_not_only_role(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Hosts except those whose sole role is ``role``."""
    return cap.hosts_not_only_role(_hosts(spark, data_dir), role).select("host", "roles")


def host_headroom(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Peak use, mean capacity and free capacity per host and resource in a window."""
    return cap.host_headroom(_samples(spark, data_dir, **window))


def peak_time(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """When each host first reached its peak use of each resource."""
    return cap.peak_time(_samples(spark, data_dir, **window))


def buffered_savings(spark: SparkSession, data_dir: str, buffer: float = DEFAULT_BUFFER, role: str | None = None,
                     mode: str = cap.MODE_WITHOUT, **window) -> DataFrame:
    """Mean free capacity per selected host and resource, less a safety buffer."""
    return cap.buffered_savings(_kept_headroom(spark, data_dir, role, mode, **window), buffer)


def savings_by_cluster(spark: SparkSession, data_dir: str, buffer: float = DEFAULT_BUFFER, role: str | None = None,
                       mode: str = cap.MODE_WITHOUT, **window) -> DataFrame:
    """Per cluster and resource: the selected hosts with samples, their total and mean free
    capacity, and the mean less a safety buffer, from the long sample table.

    Each cluster's give-back is reported in one job; per-host figures aggregate
    partially before the shuffle on (cluster, resource).
    """
    hosts = cap.select_hosts(_hosts(spark, data_dir), role, mode).select("host", "cluster").distinct()
    headroom = cap.host_headroom(_samples(spark, data_dir, **window)).join(hosts, "host")
    return cap.buffered_savings(headroom, buffer, by=["cluster"])


def cpu_percent_savings(spark: SparkSession, data_dir: str, buffer: float = DEFAULT_BUFFER, role: str | None = None,
                        mode: str = cap.MODE_WITHOUT, **window) -> DataFrame:
    """Whole-percent CPU the selected hosts could free, buffer taken once from the sum."""
    kept = cap.select_hosts(_hosts(spark, data_dir), role, mode).select("host").distinct()
    peaks = cap.cpu_percent_peaks(_samples(spark, data_dir, **window)).join(kept, "host", "left_semi")
    return cap.percent_savings_table(peaks, buffer)


def memory_savings(spark: SparkSession, data_dir: str, role: str | None = None, mode: str = cap.MODE_WITHOUT,
                   **window) -> DataFrame:
    """Mean free memory bytes per selected host, with no buffer."""
    frees = _kept_headroom(spark, data_dir, role, mode, **window).filter(F.col("resource") == "RAM")
    return cap.memory_savings(frees)


def usage_percentiles(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Exact 80th-100th percentiles of use per host and resource."""
    return cap.usage_percentiles(_samples(spark, data_dir, **window))


def approx_usage_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000, **window) -> DataFrame:
    """Sketch-based percentiles for very long series; p100 exact."""
    return cap.approx_usage_percentiles(_samples(spark, data_dir, **window), accuracy)


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean use and capacity per host and resource over the whole table."""
    return cap.hourly_rollup(read_table(spark, data_dir, "host_samples"))


def usage_vs_spec(spark: SparkSession, data_dir: str, percentile: int = 100, role: str | None = DEFAULT_ROLE,
                  **window) -> DataFrame:
    """Used cores and memory at a percentile against each kept host's installed specs."""
    hosts = cap.select_hosts(_hosts(spark, data_dir), role)
    return cap.usage_vs_spec(hosts, _samples(spark, data_dir, **window), percentile)


def host_retirement_plan(spark: SparkSession, data_dir: str, buffer: float = DEFAULT_BUFFER, role: str | None = None,
                         mode: str = cap.MODE_WITHOUT, **window) -> DataFrame:
    """Per cluster, which hosts could be retired while the rest still carry the peak hour with a safety buffer."""
    hosts = cap.select_hosts(_hosts(spark, data_dir), role, mode)
    return planning.retirement_plan(hosts, cap.hourly_rollup(_samples(spark, data_dir, **window)), buffer)


def capacity_forecast(spark: SparkSession, data_dir: str, limit: float = 100 - DEFAULT_BUFFER) -> DataFrame:
    """Per cluster and resource, the trend of daily utilization and the days left until it reaches ``limit`` percent."""
    return planning.capacity_forecast(_hosts(spark, data_dir), read_table(spark, data_dir, "host_samples"), limit)


def stored_usage_percentiles(spark: SparkSession, data_dir: str, end: dt.date = REPORT_AS_OF.date(), windows: Sequence[int] = (7, 30, 90),
                             table: str | None = None) -> DataFrame:
    """Usage percentiles of the last days before ``end`` from one stored summary per host, resource and day.

    The samples are summarised into the table at ``table`` (default: one for this run), where later days
    can be added on their own; every window is then answered without the samples.
    """
    stored = history.summary_table(spark, table or f"{run_folder(spark, 'usage')}/summaries")
    stored.upsert(history.daily_summaries(read_table(spark, data_dir, "host_samples")))
    return history.percentiles_of_summaries(stored.read(), end, windows)


def reporting_spans(spark: SparkSession, data_dir: str, max_gap: float = 3600) -> DataFrame:
    """When each host reported samples without a break, and how long it was silent in between."""
    return history.reporting_spans(read_table(spark, data_dir, "host_samples"), max_gap)


def unusual_hours(spark: SparkSession, data_dir: str, threshold: float = 5) -> DataFrame:
    """Hours in which a host used far more than is usual for that hour of the week."""
    return history.unusual_hours(hourly_rollup(spark, data_dir), threshold)


def utilization_shifts(spark: SparkSession, data_dir: str, min_days: int = 7, penalty: float = 100) -> DataFrame:
    """When each cluster's utilization jumped to another level or trend."""
    daily = planning.daily_utilization(_hosts(spark, data_dir), read_table(spark, data_dir, "host_samples"))
    return history.utilization_shifts(daily, min_days, penalty)


def nearest_memory_pairs(spark: SparkSession, data_dir: str, tolerance: float = 3600) -> DataFrame:
    """Each host's used memory with the total reported nearest in time, at most ``tolerance`` seconds away."""
    return rep.nearest_memory_pairs(rep.series_points(read_table(spark, data_dir, "metric_responses")), tolerance)


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved metric responses flattened to one row per point."""
    return rep.series_points(read_table(spark, data_dir, "metric_responses"))


def memory_used_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used and total memory of each host paired by time."""
    return rep.memory_used_and_total(rep.series_points(read_table(spark, data_dir, "metric_responses")))


def utilization_report(spark: SparkSession, data_dir: str, role: str | None = DEFAULT_ROLE, mode: str = cap.MODE_WITHOUT,
                       buffer: float = DEFAULT_BUFFER) -> DataFrame:
    """CPU percent and memory bytes the selected hosts could give back, from saved hourly responses."""
    points = rep.series_points(read_table(spark, data_dir, "metric_responses"))
    return rep.utilization_report(_hosts(spark, data_dir), points, role, mode, buffer)


def _parsed(spark, data_dir) -> DataFrame:
    return rep.parsed_reports(read_table(spark, data_dir, "report_tasks"), read_table(spark, data_dir, "reports"))


def completed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful report requests resolved to their stored reports."""
    return rep.completed_reports(read_table(spark, data_dir, "report_tasks"), read_table(spark, data_dir, "reports"))


def report_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host inventory of every completed discovery report."""
    return rep.report_hosts(_parsed(spark, data_dir))


def report_host_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host CPU and RAM series of every completed report as long rows."""
    return rep.report_host_series(_parsed(spark, data_dir))


def cluster_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster attributes of every completed report as label and value rows."""
    return rep.cluster_identity(_parsed(spark, data_dir))


def fleet_summary(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Per report, hosts without ``role`` with total and mean cores, memory and disk."""
    return rep.fleet_summary(rep.report_hosts(_parsed(spark, data_dir)), role)


def cluster_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-wide CPU and memory capacity and use over time, per report."""
    return rep.cluster_trend(_parsed(spark, data_dir))


def headroom_report(spark: SparkSession, data_dir: str, role: str | None = DEFAULT_ROLE, mode: str = cap.MODE_WITHOUT,
                    buffer: float = DEFAULT_BUFFER) -> DataFrame:
    """Per report, cores and memory the selected hosts could give back after a safety buffer."""
    parsed = _parsed(spark, data_dir)
    return rep.headroom_report(rep.report_hosts(parsed), rep.report_host_series(parsed), role, mode, buffer)


def sizing_report(spark: SparkSession, data_dir: str, percentile: int = 100, role: str = DEFAULT_ROLE,
                  **window) -> DataFrame:
    """The sizing job as one long text table of sections.

    ``identity`` (per report, cluster attributes), ``fleet`` (per report, hosts without
    the role and their totals and means), ``usage`` (per report host that the
    inventory knows, use at the percentile against specs) and ``series`` (per report host, hourly points).
    Columns: report_instance_id, section, host, ts, label, value.
    """
    parsed = _parsed(spark, data_dir)
    identity = rep.cluster_identity(parsed).select(
        "report_instance_id", F.lit("identity").alias("section"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("timestamp").alias("ts"), "label", "value")
    fleet_cols = ["hosts", "total_cores", "total_memory", "total_disk", "avg_cores", "avg_memory", "avg_disk"]
    fleet = rep.fleet_summary(rep.report_hosts(parsed), role)
    fleet_rows = fleet.selectExpr(
        "report_instance_id",
        f"stack({len(fleet_cols)}, " + ", ".join(f"'{c}', cast({c} as string)" for c in fleet_cols) + ") as (label, value)",
    ).select("report_instance_id", F.lit("fleet").alias("section"), F.lit(None).cast("string").alias("host"),
             F.lit(None).cast("timestamp").alias("ts"), "label", "value")
    usage_cols = ["cores_used", "memory_used", "disk_used", "spec_cores", "spec_memory", "spec_disk"]
    usage = usage_vs_spec(spark, data_dir, percentile, role, **window)
    listed = rep.report_hosts(parsed).select("report_instance_id", "host").distinct()
    usage_rows = usage.join(listed, "host").selectExpr(
        "report_instance_id", "host", f"stack({len(usage_cols)}, " + ", ".join(f"'{c}', cast({c} as string)" for c in usage_cols) + ") as (label, value)",
    ).select("report_instance_id", F.lit("usage").alias("section"), "host",
             F.lit(None).cast("timestamp").alias("ts"), "label", "value")
    series = rep.report_host_series(parsed).selectExpr(
        "report_instance_id", "'series' as section", "host", "ts",
        "stack(2, concat(resource, ' capacity'), cast(capacity as string), concat(resource, ' used'), cast(used as string)) as (label, value)")
    return identity.unionByName(fleet_rows).unionByName(usage_rows).unionByName(series)


# Reference SQL (DuckDB, tables registered as views) for the default parameters: the
# 30 days before the close of the reporting period, edge-node role, 20% buffer.
_IN_WINDOW = f"ts >= {MONTH_BEFORE} AND ts < {AS_OF}"
_DISTINCT = f"SELECT DISTINCT host, resource, ts, capacity, used FROM host_samples WHERE {_IN_WINDOW}"
_HEADROOM = (
    f"SELECT host, resource, max(used) AS peak, avg(capacity) AS capacity, avg(capacity) - max(used) AS free, "
    f"count(*) AS samples FROM ({_DISTINCT}) GROUP BY host, resource"
)
_ROLE = DEFAULT_ROLE

HOSTS_WITHOUT_ROLE_SQL = f"SELECT host, roles FROM host_specs WHERE NOT coalesce(list_contains(roles, '{_ROLE}'), false)"

HOSTS_NOT_ONLY_ROLE_SQL = (
    f"SELECT host, roles FROM host_specs WHERE NOT coalesce(len(roles) = 1 AND roles[1] = '{_ROLE}', false)"
)

HOST_HEADROOM_SQL = _HEADROOM

PEAK_TIME_SQL = (
    f"WITH s AS (SELECT * FROM host_samples WHERE {_IN_WINDOW} AND used IS NOT NULL), "
    "m AS (SELECT host, resource, max(used) AS peak FROM s GROUP BY host, resource) "
    "SELECT m.host, m.resource, m.peak, min(s.ts) AS peak_time FROM m JOIN s "
    "ON s.host = m.host AND s.resource = m.resource AND s.used = m.peak GROUP BY m.host, m.resource, m.peak"
)

BUFFERED_SAVINGS_SQL = (
    f"SELECT resource, count(*) AS hosts, sum(free) AS total_free, sum(free) / count(*) AS mean_free, "
    f"sum(free) / count(*) * (1 - {float(DEFAULT_BUFFER)} / 100) AS savings FROM ({_HEADROOM}) "
    "WHERE free IS NOT NULL AND host IN (SELECT host FROM host_specs) GROUP BY resource"
)

SAVINGS_BY_CLUSTER_SQL = (
    "SELECT s.cluster, h.resource, count(*) AS hosts, sum(h.free) AS total_free, sum(h.free) / count(*) AS mean_free, "
    f"sum(h.free) / count(*) * (1 - {float(DEFAULT_BUFFER)} / 100) AS savings FROM ({_HEADROOM}) h "
    "JOIN (SELECT DISTINCT host, cluster FROM host_specs) s ON h.host = s.host "
    "WHERE h.free IS NOT NULL GROUP BY s.cluster, h.resource"
)

CPU_PERCENT_SAVINGS_SQL = (
    f"WITH p AS (SELECT host, max(CASE WHEN capacity <> 0 THEN 100.0 * used / capacity END) AS peak FROM host_samples "
    f"WHERE {_IN_WINDOW} AND resource = 'CPU' AND host IN (SELECT host FROM host_specs) GROUP BY host), "
    "h AS (SELECT 'host' AS row_kind, host, peak, CAST(round_even(100.0 - peak, 0) AS BIGINT) AS free FROM p WHERE peak IS NOT NULL) "
    "SELECT * FROM h UNION ALL SELECT 'total', NULL, NULL, "
    f"CAST(round_even((sum(free) - {float(DEFAULT_BUFFER)}) / count(*), 0) AS BIGINT) FROM h HAVING count(*) > 0"
)

MEMORY_SAVINGS_SQL = (
    f"WITH f AS (SELECT free FROM ({_HEADROOM}) WHERE resource = 'RAM' AND free IS NOT NULL "
    "AND host IN (SELECT host FROM host_specs)), "
    "a AS (SELECT count(*) AS hosts, CASE WHEN count(*) > 0 THEN "
    "CAST(round_even(sum(round_even(free, 0)) / count(*), 0) AS BIGINT) END AS savings FROM f) "
    f"SELECT hosts, savings, {readable_size('savings')} AS savings_text FROM a"
)

USAGE_PERCENTILES_SQL = (
    "SELECT host, resource, q[1] AS p80, q[2] AS p85, q[3] AS p90, q[4] AS p95, q[5] AS p99, q[6] AS p100 FROM ("
    "SELECT host, resource, quantile_cont(used, [0.8, 0.85, 0.9, 0.95, 0.99, 1.0]) AS q "
    f"FROM ({_DISTINCT}) WHERE used IS NOT NULL GROUP BY host, resource)"
)

HOURLY_ROLLUP_SQL = (
    "SELECT host, resource, date_trunc('hour', ts) AS hour, avg(used) AS used, avg(capacity) AS capacity, "
    "count(*) AS samples FROM (SELECT DISTINCT host, resource, ts, capacity, used FROM host_samples) "
    "GROUP BY host, resource, date_trunc('hour', ts)"
)

USAGE_VS_SPEC_SQL = (
    f"WITH u AS (SELECT host, max(CASE WHEN resource = 'CPU' THEN used END) AS cpu, "
    f"max(CASE WHEN resource = 'RAM' THEN used END) AS ram FROM ({_DISTINCT}) WHERE used IS NOT NULL GROUP BY host) "
    "SELECT h.host, h.cluster, h.roles, round_even(u.cpu, 0) AS cores_used, u.ram AS memory_used, "
    "CAST(NULL AS DOUBLE) AS disk_used, h.cores AS spec_cores, h.memory_bytes AS spec_memory, h.disk_bytes AS spec_disk "
    f"FROM host_specs h JOIN u ON h.host = u.host WHERE NOT coalesce(list_contains(h.roles, '{_ROLE}'), false)"
)

_POINTS = (
    "WITH i AS (SELECT host, resource, unnest(items) AS item FROM metric_responses), "
    "s AS (SELECT host, resource, item, unnest(range(len(item.timeSeries))) AS series FROM i), "
    "p AS (SELECT host, resource, series, unnest(item.timeSeries[series + 1].data) AS d FROM s), "
    "pts AS (SELECT host, resource, CAST(series AS INTEGER) AS series, TRY_CAST(d.timestamp AS TIMESTAMPTZ) AS ts, "
    "d.value AS value FROM p WHERE TRY_CAST(d.timestamp AS TIMESTAMPTZ) IS NOT NULL)"
)
_PAIRS = (
    ", pairs AS (SELECT host, ts, avg(value) FILTER (WHERE series = 0) AS used, avg(value) FILTER (WHERE series = 1) AS total "
    "FROM pts WHERE resource = 'memory' GROUP BY host, ts "
    "HAVING count(*) FILTER (WHERE series = 0) > 0 AND count(*) FILTER (WHERE series = 1) > 0)"
)

SERIES_POINTS_SQL = _POINTS + " SELECT host, resource, series, ts, value FROM pts"

MEMORY_USED_AND_TOTAL_SQL = _POINTS + _PAIRS + " SELECT host, ts, used, total FROM pairs"

UTILIZATION_REPORT_SQL = (
    _POINTS + _PAIRS
    + f", kept AS (SELECT host FROM host_specs WHERE NOT coalesce(list_contains(roles, '{_ROLE}'), false)), "
    "c AS (SELECT host, max(value) AS peak FROM pts WHERE resource = 'cpu' AND host IN (SELECT host FROM kept) GROUP BY host "
    "HAVING max(value) IS NOT NULL), "
    "m AS (SELECT host, max(used) AS peak, avg(total) - max(used) AS free FROM pairs WHERE host IN (SELECT host FROM kept) "
    "GROUP BY host HAVING avg(total) - max(used) IS NOT NULL) "
    "SELECT 'cpu' AS resource, 'host' AS row_kind, host, peak, round_even(100.0 - peak, 0) AS free FROM c "
    f"UNION ALL SELECT 'cpu', 'total', NULL, NULL, round_even((sum(round_even(100.0 - peak, 0)) - {float(DEFAULT_BUFFER)}) / count(*), 0) "
    "FROM c HAVING count(*) > 0 "
    "UNION ALL SELECT 'memory', 'host', host, peak, free FROM m "
    "UNION ALL SELECT 'memory', 'total', NULL, NULL, round_even(sum(round_even(free, 0)) / count(*), 0) FROM m HAVING count(*) > 0"
)

# Series 0 of a memory response is used bytes, series 1 total bytes; pairs lie at most an hour apart.
NEAREST_MEMORY_PAIRS_SQL = (
    _POINTS + ", m AS (SELECT host, ts, series, avg(value) AS v FROM pts WHERE resource = 'memory' AND value IS NOT NULL GROUP BY host, ts, series) "
    "SELECT u.host, u.ts, u.v AS used, t.ts AS total_ts, t.v AS total FROM m u JOIN m t ON u.host = t.host AND u.series = 0 AND t.series = 1 "
    "AND abs(epoch_us(u.ts) - epoch_us(t.ts)) <= 3600000000 "
    "QUALIFY row_number() OVER (PARTITION BY u.host, u.ts ORDER BY abs(epoch_us(u.ts) - epoch_us(t.ts)), t.ts) = 1"
)

REPORTING_SPANS_SQL = (
    "WITH t AS (SELECT DISTINCT host, resource, ts FROM host_samples), "
    "g AS (SELECT *, lead(ts) OVER w AS after, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 3600000000 THEN 0 ELSE 1 END AS begins "
    "FROM t WINDOW w AS (PARTITION BY host, resource ORDER BY ts)), "
    "s AS (SELECT *, sum(begins) OVER (PARTITION BY host, resource ORDER BY ts) AS span FROM g) "
    "SELECT host, resource, min(ts) AS span_start, max(ts) AS span_end, count(*) AS samples, "
    "(epoch_us(nullif(max(after), max(ts))) - epoch_us(max(ts))) / 1e6 AS gap_seconds FROM s GROUP BY host, resource, span"
)

UNUSUAL_HOURS_SQL = (
    f"WITH h AS (SELECT * FROM ({HOURLY_ROLLUP_SQL}) WHERE used IS NOT NULL), "
    "u AS (SELECT *, median(used) OVER (PARTITION BY host, resource, isodow(hour), date_part('hour', hour)) AS usual FROM h), "
    "s AS (SELECT *, median(abs(used - usual)) OVER (PARTITION BY host, resource) AS spread FROM u) "
    "SELECT host, resource, hour, used, capacity, usual, spread FROM s "
    "WHERE used - usual - 5 * spread > 1e-9 * greatest(abs(used), abs(usual + 5 * spread))"
)

_COMPLETED = (
    "SELECT t.task_id, t.entity_id AS report_instance_id, t.created_at AS task_created_at, r.created_at AS report_created_at "
    "FROM report_tasks t JOIN reports r ON t.entity_id = r.report_instance_id WHERE t.task_status = 'SUCCESS'"
)
_REPORT_HOSTS = (
    f"WITH c AS ({_COMPLETED}), r AS (SELECT report_instance_id, output_json FROM reports "
    "WHERE report_instance_id IN (SELECT report_instance_id FROM c) AND json_valid(output_json)), "
    "h AS (SELECT report_instance_id, unnest(CAST(json_extract(output_json, '$.hosts') AS JSON[])) AS h FROM r), "
    "rh AS (SELECT report_instance_id, json_extract_string(h, '$.instance_id') AS host, "
    "coalesce(CAST(json_extract(h, '$.roles') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS roles, "
    "CAST(json_extract(h, '$.cores') AS DOUBLE) AS cores, CAST(json_extract(h, '$.memory_bytes') AS BIGINT) AS memory_bytes, "
    "CAST(json_extract(h, '$.disk_bytes') AS BIGINT) AS disk_bytes FROM h)"
)

COMPLETED_REPORTS_SQL = _COMPLETED

REPORT_HOSTS_SQL = _REPORT_HOSTS + " SELECT * FROM rh"

_REPORTS = (
    f"WITH c AS ({_COMPLETED}), r AS (SELECT report_instance_id, output_json, json_valid(output_json) AS ok FROM reports "
    "WHERE report_instance_id IN (SELECT report_instance_id FROM c))"
)

# Eight label and value rows per completed report, in the identity table's order.
CLUSTER_IDENTITY_SQL = (
    _REPORTS + ", v AS (SELECT * FROM (VALUES (1, 'Cluster Name', 'cluster_name'), (2, 'Stack Type', 'stack_type'), "
    "(3, 'Stack Version', 'stack_version'), (4, 'Build Version', 'cluster_stack_build_version'), "
    "(5, 'Kerberos', 'is_kerberized'), (6, 'High Availability', 'is_ha'), (7, 'Services', 'services'), "
    "(8, 'Workflow Schedulers', 'workflow_schedulers')) AS t(ordinal, label, k)) "
    "SELECT report_instance_id, CAST(ordinal AS INTEGER) AS ordinal, label, "
    "CASE WHEN NOT ok THEN NULL WHEN json_type(output_json, '/cluster_summary/' || k) = 'VARCHAR' "
    "THEN json_extract_string(output_json, '/cluster_summary/' || k) "
    "WHEN json_type(output_json, '/cluster_summary/' || k) = 'NULL' THEN NULL "
    "ELSE CAST(json_extract(output_json, '/cluster_summary/' || k) AS VARCHAR) END AS value FROM r, v"
)

_HOST_SERIES = (
    _REPORTS + ", m AS (SELECT * FROM (VALUES ('CPU', 0), ('RAM', 1)) AS t(resource, i)), "
    "k AS (SELECT report_instance_id, output_json, resource, i, "
    "unnest(json_keys(output_json, '/host_level_metrics/' || i || '/' || resource)) AS host FROM r, m "
    "WHERE ok AND json_type(output_json, '/host_level_metrics/' || i || '/' || resource) = 'OBJECT'), "
    "p AS (SELECT report_instance_id, host, resource, unnest(CAST(json_extract(output_json, '/host_level_metrics/' || i || '/' "
    "|| resource || '/' || replace(replace(host, '~', '~0'), '/', '~1') || '/metrics') AS DOUBLE[][])) AS p FROM k), "
    "pts AS (SELECT report_instance_id, host, resource, epoch_ms(CAST(p[1] AS BIGINT)) AS ts, p[2] AS capacity, "
    "p[3] AS used FROM p)"
)

# Per-host CPU and RAM points of every completed report.
REPORT_HOST_SERIES_SQL = _HOST_SERIES + " SELECT * FROM pts"

# Cluster-wide capacity and use over time; series 0 is CPU, later ones memory.
CLUSTER_TREND_SQL = (
    _REPORTS + ", m AS (SELECT report_instance_id, "
    "unnest(CAST(json_extract(output_json, '$.mean.metrics_summary.metrics') AS JSON[])) AS m, "
    "unnest(range(CAST(json_array_length(output_json, '$.mean.metrics_summary.metrics') AS BIGINT))) AS series FROM r "
    "WHERE ok AND json_type(output_json, '$.mean.metrics_summary.metrics') = 'ARRAY'), "
    "d AS (SELECT report_instance_id, series, unnest(CAST(json_extract(m, '$.data') AS JSON[])) AS d FROM m "
    "WHERE json_type(m, '$.data') = 'ARRAY') "
    "SELECT report_instance_id, CAST(series AS INTEGER) AS series, CASE WHEN series = 0 THEN 'CPU' ELSE 'MEMORY' END AS resource, "
    "epoch_ms(CAST(json_extract(d, '$.date') AS BIGINT)) AS ts, CAST(json_extract(d, '$.capacity') AS DOUBLE) AS capacity, "
    "CAST(json_extract(d, '$.used') AS DOUBLE) AS used FROM d"
)

# Headroom of the hosts without the default role: host rows, the per-host mean and the mean less the buffer.
HEADROOM_REPORT_SQL = (
    _HOST_SERIES + ", hs AS (" + _REPORT_HOSTS.replace("WITH c AS", "WITH c2 AS").replace(
        "FROM c)", "FROM c2)") + " SELECT DISTINCT report_instance_id, host FROM rh "
    f"WHERE NOT coalesce(list_contains(roles, '{DEFAULT_ROLE}'), false)), "
    "ph AS (SELECT pts.report_instance_id, resource, pts.host, max(used) AS peak, "
    "arg_min(ts, (-used, ts)) FILTER (WHERE used IS NOT NULL) AS peak_time, avg(capacity) AS capacity "
    "FROM pts JOIN hs ON pts.report_instance_id = hs.report_instance_id AND pts.host = hs.host "
    "GROUP BY pts.report_instance_id, resource, pts.host), "
    "hr AS (SELECT report_instance_id, resource, 'host' AS row_kind, host, peak, peak_time, capacity, "
    "capacity - peak AS free FROM ph), "
    "t AS (SELECT report_instance_id, resource, sum(capacity - peak) / count(*) AS t FROM ph GROUP BY report_instance_id, resource) "
    "SELECT * FROM hr UNION ALL SELECT report_instance_id, resource, 'total', NULL, NULL, NULL, NULL, t FROM t "
    f"UNION ALL SELECT report_instance_id, resource, 'after_buffer', NULL, NULL, NULL, NULL, t * (1 - {float(DEFAULT_BUFFER)} / 100) FROM t"
)

FLEET_SUMMARY_SQL = (
    _REPORT_HOSTS
    + " SELECT report_instance_id, count(*) AS hosts, CAST(sum(cores) AS DOUBLE) AS total_cores, "
    "CAST(sum(memory_bytes) AS BIGINT) AS total_memory, CAST(sum(disk_bytes) AS BIGINT) AS total_disk, "
    "sum(cores) / count(*) AS avg_cores, sum(memory_bytes) / count(*) AS avg_memory, sum(disk_bytes) / count(*) AS avg_disk "
    f"FROM rh WHERE NOT coalesce(list_contains(roles, '{_ROLE}'), false) GROUP BY report_instance_id"
)
