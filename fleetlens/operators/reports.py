"""Cluster discovery reports and saved metric responses, unnested into long tables.

A report is one JSON text of up to a few megabytes; it is parsed once per report
with a declared schema, and the exploded rows are spread over the cluster by the
following aggregation's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_text import strict_json
from fleetlens.functions.ordered import neighbours, sorted_slices
from fleetlens.operators.capacity import select_hosts

REPORT_SCHEMA = (
    "struct<cluster_summary: map<string,string>, "
    "hosts: array<struct<instance_id: string, roles: array<string>, cores: double, memory_bytes: bigint, disk_bytes: bigint>>, "
    "host_level_metrics: array<map<string, map<string, struct<metrics: array<array<double>>>>>>, "
    "mean: struct<metrics_summary: struct<metrics: array<struct<data: array<struct<date: bigint, capacity: double, used: double>>>>>>>"
)
# Cluster attributes listed by the identity table: label and the summary key it shows.
CLUSTER_IDENTITY = [
    ("Cluster Name", "cluster_name"),
    ("Stack Type", "stack_type"),
    ("Stack Version", "stack_version"),
    ("Build Version", "cluster_stack_build_version"),
    ("Kerberos", "is_kerberized"),
    ("High Availability", "is_ha"),
    ("Services", "services"),
    ("Workflow Schedulers", "workflow_schedulers"),
]


def completed_reports(tasks: DataFrame, reports: DataFrame) -> DataFrame:
    """Successful report requests joined to the stored report they name."""
    ok = tasks.filter(F.col("task_status") == "SUCCESS").select(
        "task_id", F.col("entity_id").alias("report_instance_id"), F.col("created_at").alias("task_created_at"))
    stored = reports.select("report_instance_id", F.col("created_at").alias("report_created_at"))
    return ok.join(stored, "report_instance_id").select("task_id", "report_instance_id", "task_created_at", "report_created_at")


def parsed_reports(tasks: DataFrame, reports: DataFrame) -> DataFrame:
    """Each distinct completed report once, with its payload parsed as ``r``."""
    ids = completed_reports(tasks, reports).select("report_instance_id").distinct()
    return reports.join(ids, "report_instance_id", "left_semi").select(
        "report_instance_id", strict_json(F.col("output_json"), REPORT_SCHEMA).alias("r"))


def report_hosts(parsed: DataFrame) -> DataFrame:
    """One row per host listed in each report."""
    return parsed.select("report_instance_id", F.explode("r.hosts").alias("h")).select(
        "report_instance_id", F.col("h.instance_id").alias("host"),
        F.coalesce(F.col("h.roles"), F.array().cast("array<string>")).alias("roles"),
        F.col("h.cores").alias("cores"), F.col("h.memory_bytes").alias("memory_bytes"),
        F.col("h.disk_bytes").alias("disk_bytes"))


def report_host_series(parsed: DataFrame) -> DataFrame:
    """Per report, host and resource, the hourly (ts, capacity, used) points of the report's series."""
    # Both resources come out of one array, so that a report is parsed once; a missing list gives nothing.
    of = lambda place, name: F.struct(F.lit(name).alias("resource"), F.get("r.host_level_metrics", place)[name].alias("hosts"))
    points = (
        parsed.select("report_instance_id", F.explode(F.array(of(0, "CPU"), of(1, "RAM"))).alias("m"))
        .select("report_instance_id", "m.resource", F.explode("m.hosts").alias("host", "s"))
        .select("report_instance_id", "host", "resource", F.explode("s.metrics").alias("p"))
    )
    return points.select(
        "report_instance_id", "host", "resource",
        F.timestamp_millis(F.get("p", 0).cast("bigint")).alias("ts"),
        F.get("p", 1).alias("capacity"), F.get("p", 2).alias("used"))


def cluster_identity(parsed: DataFrame) -> DataFrame:
    """Eight label and value rows per report; values as text, lists as JSON arrays."""
    pairs = ", ".join(
        f"{i + 1}, '{label}', element_at(r.cluster_summary, '{key}')" for i, (label, key) in enumerate(CLUSTER_IDENTITY))
    return parsed.selectExpr("report_instance_id", f"stack({len(CLUSTER_IDENTITY)}, {pairs}) as (ordinal, label, value)").select(
        "report_instance_id", F.col("ordinal").cast("int"), "label", "value")


def fleet_summary(hosts: DataFrame, role: str) -> DataFrame:
    """Per report, over hosts without ``role``: count, totals and per-host means of cores, memory and disk."""
    kept = select_hosts(hosts, role)
    agg = kept.groupBy("report_instance_id").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("cores").alias("total_cores"),
        F.sum("memory_bytes").alias("total_memory"), F.sum("disk_bytes").alias("total_disk"))
    return agg.select(
        "report_instance_id", "hosts", F.col("total_cores").cast("double"), F.col("total_memory").cast("bigint"),
        F.col("total_disk").cast("bigint"), (F.col("total_cores") / F.col("hosts")).alias("avg_cores"),
        (F.col("total_memory") / F.col("hosts")).alias("avg_memory"), (F.col("total_disk") / F.col("hosts")).alias("avg_disk"))


def cluster_trend(parsed: DataFrame) -> DataFrame:
    """Cluster-wide capacity and use over time; series 0 is CPU, later ones memory."""
    series = parsed.select("report_instance_id", F.posexplode("r.mean.metrics_summary.metrics").alias("series", "m"))
    return series.select("report_instance_id", F.col("series").cast("int"), F.explode("m.data").alias("d")).select(
        "report_instance_id", "series", F.when(F.col("series") == 0, "CPU").otherwise("MEMORY").alias("resource"),
        F.timestamp_millis("d.date").alias("ts"), F.col("d.capacity").alias("capacity"), F.col("d.used").alias("used"))


def headroom_report(hosts: DataFrame, series: DataFrame, role: str | None, mode: str, buffer: float) -> DataFrame:
    """Per report and resource: host rows (peak, its time, mean capacity, free), a total and an after-buffer row."""
    kept = select_hosts(hosts, role, mode).select("report_instance_id", "host").distinct()
    points = series.join(kept, ["report_instance_id", "host"], "left_semi")
    per_host = points.groupBy("report_instance_id", "resource", "host").agg(
        F.max("used").alias("peak"),
        F.min_by("ts", F.when(F.col("used").isNotNull(), F.struct((-F.col("used")).alias("u"), F.col("ts")))).alias("peak_time"),
        F.avg("capacity").alias("capacity"),
    ).withColumn("free", F.col("capacity") - F.col("peak"))
    host_rows = per_host.select("report_instance_id", "resource", F.lit("host").alias("row_kind"), "host", "peak",
                                "peak_time", "capacity", "free")
    totals = per_host.groupBy("report_instance_id", "resource").agg((F.sum("free") / F.count(F.lit(1))).alias("t"))
    none = [F.lit(None).cast("string").alias("host"), F.lit(None).cast("double").alias("peak"),
            F.lit(None).cast("timestamp").alias("peak_time"), F.lit(None).cast("double").alias("capacity")]
    total_rows = totals.select("report_instance_id", "resource", F.lit("total").alias("row_kind"), *none, F.col("t").alias("free"))
    after_rows = totals.select("report_instance_id", "resource", F.lit("after_buffer").alias("row_kind"), *none,
                               (F.col("t") * (1 - F.lit(float(buffer)) / 100)).alias("free"))
    return host_rows.unionByName(total_rows).unionByName(after_rows)


def series_points(responses: DataFrame) -> DataFrame:
    """One row per point of every series of every saved response; unreadable times are dropped."""
    items = responses.select("host", "resource", F.explode("items").alias("item"))
    series = items.select("host", "resource", F.posexplode("item.timeSeries").alias("series", "s"))
    points = series.select("host", "resource", F.col("series").cast("int"), F.explode("s.data").alias("d"))
    return points.select("host", "resource", "series", F.try_to_timestamp("d.timestamp").alias("ts"),
                         F.col("d.value").alias("value")).filter(F.col("ts").isNotNull())


def memory_used_and_total(points: DataFrame) -> DataFrame:
    """Per host and time present in both memory series: used (series 0) and total (series 1), means of repeats."""
    mem = points.filter(F.col("resource") == "memory")
    agg = mem.groupBy("host", "ts").agg(
        F.count(F.when(F.col("series") == 0, 1)).alias("_n0"), F.count(F.when(F.col("series") == 1, 1)).alias("_n1"),
        F.avg(F.when(F.col("series") == 0, F.col("value"))).alias("used"),
        F.avg(F.when(F.col("series") == 1, F.col("value"))).alias("total"))
    return agg.filter((F.col("_n0") > 0) & (F.col("_n1") > 0)).select("host", "ts", "used", "total")


def nearest_memory_pairs(points: DataFrame, tolerance: float) -> DataFrame:
    """Each used-memory point with the total-memory point of its host that is nearest in time.

    Totals more than ``tolerance`` seconds away don't count, and the earlier of two equally near ones
    wins; used points without a total are dropped. Values that a series holds at one time are
    averaged, nulls left out.
    """
    mem = points.filter((F.col("resource") == "memory") & F.col("series").isin(0, 1) & F.col("value").isNotNull())
    # At one time the total stands before the used value, so a total at the same time is found as the one before.
    known = mem.groupBy("host", "ts", (1 - F.col("series")).alias("kind")).agg(F.avg("value").alias("value"))
    order = ["ts", "kind"]
    total = F.when(F.col("kind") == 0, F.struct(F.col("ts").alias("total_ts"), F.col("value").alias("total")))
    near = neighbours(sorted_slices(known, ["host"], order), ["host"], order, total).filter("kind = 1")
    away = lambda side: F.abs(F.unix_micros(F.col(side)["total_ts"]) - F.unix_micros("ts"))
    nearest = F.when(F.col("after").isNull() | (away("before") <= away("after")), F.col("before")).otherwise(F.col("after"))
    return near.select("host", "ts", F.col("value").alias("used"), nearest.alias("t")).filter(
        F.abs(F.unix_micros("t.total_ts") - F.unix_micros("ts")) <= tolerance * 1e6).select("host", "ts", "used", "t.total_ts", "t.total")


def utilization_report(hosts: DataFrame, points: DataFrame, role: str | None, mode: str, buffer: float) -> DataFrame:
    """CPU percent and memory bytes the selected hosts could free, from saved hourly responses.

    CPU: per host free = round(100 - peak percent), total = round((sum - buffer) / n).
    Memory: per host free = mean(total) - max(used), total = round(sum(round(free)) / n).
    """
    kept = select_hosts(hosts, role, mode).select("host").distinct()
    pts = points.join(kept, "host", "left_semi")
    cpu = pts.filter(F.col("resource") == "cpu").groupBy("host").agg(F.max("value").alias("peak")).filter(
        F.col("peak").isNotNull()).withColumn("free", F.bround(F.lit(100.0) - F.col("peak"), 0))
    mem = memory_used_and_total(pts).groupBy("host").agg(
        F.max("used").alias("peak"), (F.avg("total") - F.max("used")).alias("free")).filter(F.col("free").isNotNull())
    cpu_rows = cpu.select(F.lit("cpu").alias("resource"), F.lit("host").alias("row_kind"), "host", "peak", "free")
    mem_rows = mem.select(F.lit("memory").alias("resource"), F.lit("host").alias("row_kind"), "host", "peak", "free")
    cpu_total = cpu.agg(F.sum("free").alias("s"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0).select(
        F.lit("cpu").alias("resource"), F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("double").alias("peak"), F.bround((F.col("s") - F.lit(float(buffer))) / F.col("n"), 0).alias("free"))
    mem_total = mem.agg(F.sum(F.bround("free", 0)).alias("s"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0).select(
        F.lit("memory").alias("resource"), F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("double").alias("peak"), F.bround(F.col("s") / F.col("n"), 0).alias("free"))
    return cpu_rows.unionByName(cpu_total).unionByName(mem_rows).unionByName(mem_total)
