"""Host capacity: role-based host selection, headroom, peaks, savings, percentiles and rollups.

Samples are long rows (host, resource, ts, capacity, used). Identical repeated rows
are removed by a shuffle on the whole row, which spreads even a host that owns a
third of the samples; every per-host statistic after that aggregates partially on
the map side, so the second shuffle carries one row per host and map task. Exact
percentiles rank values through a range-partitioned sort instead of gathering a
host's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import with_position
from fleetlens.functions.sizes import readable_size
from fleetlens.params import TimeWindow

SAMPLE_COLUMNS = ["host", "resource", "ts", "capacity", "used"]
PERCENTILES = [80, 85, 90, 95, 99, 100]
MODE_WITHOUT = "without"
MODE_NOT_ONLY = "not_only"


def hosts_without_role(hosts: DataFrame, role: str) -> DataFrame:
    """Hosts whose roles do not contain ``role`` (exact); empty or null roles are kept."""
    return hosts.filter(~F.coalesce(F.array_contains("roles", role), F.lit(False)))


def hosts_not_only_role(hosts: DataFrame, role: str) -> DataFrame:
    """Hosts except those whose only role is ``role``."""
    sole = (F.size("roles") == 1) & (F.element_at("roles", 1) == F.lit(role))
    return hosts.filter(~F.coalesce(sole, F.lit(False)))


def select_hosts(hosts: DataFrame, role: str | None, mode: str = MODE_WITHOUT) -> DataFrame:
    """Hosts kept by ``mode``; no role keeps every host."""
    if role is None:
        return hosts
    if mode == MODE_WITHOUT:
        return hosts_without_role(hosts, role)
    if mode == MODE_NOT_ONLY:
        return hosts_not_only_role(hosts, role)
    raise ValueError(f"unknown host selection mode {mode!r}")


def in_window(samples: DataFrame, window: TimeWindow | None) -> DataFrame:
    """Samples with ``start <= ts < end``; the filter reaches the Parquet scan."""
    samples = samples.select(*SAMPLE_COLUMNS)
    if window is None:
        return samples
    return samples.filter((F.col("ts") >= F.lit(window.start))
                          & (F.col("ts") < F.lit(window.end)))


def distinct_samples(samples: DataFrame) -> DataFrame:
    return samples.select(*SAMPLE_COLUMNS).distinct()


def host_headroom(samples: DataFrame) -> DataFrame:
    """Per host and resource: peak use, mean capacity, free = capacity - peak, distinct samples."""
    rows = distinct_samples(samples)
    agg = rows.groupBy("host", "resource").agg(
        F.max("used").alias("peak"), F.avg("capacity").alias("capacity"), F.count(F.lit(1)).alias("samples"))
    return agg.select("host", "resource", "peak", "capacity", (F.col("capacity") - F.col("peak")).alias("free"), "samples")


def peak_time(samples: DataFrame) -> DataFrame:
    """Per host and resource: peak use and the earliest time it was reached.

    ``min_by`` over (-used, ts) picks the earliest sample at the peak in one partial
    aggregation, without a window over each host's series.
    """
    rows = samples.select(*SAMPLE_COLUMNS).filter(F.col("used").isNotNull())
    return rows.groupBy("host", "resource").agg(
        F.max("used").alias("peak"),
        F.min_by("ts", F.struct((-F.col("used")).alias("u"), F.col("ts"))).alias("peak_time"),
    )


def buffered_savings(headroom: DataFrame, buffer: float, by: list[str] | None = None) -> DataFrame:
    """Per resource (and ``by`` group) over hosts with a known free: count, total, mean and mean less the buffer."""
    by = list(by or [])
    kept = headroom.filter(F.col("free").isNotNull())
    agg = kept.groupBy(*by, "resource").agg(F.count(F.lit(1)).alias("hosts"), F.sum("free").alias("total_free"))
    mean = F.col("total_free") / F.col("hosts")
    return agg.select(*by, "resource", "hosts", "total_free", mean.alias("mean_free"),
                      (mean * (1 - F.lit(float(buffer)) / 100)).alias("savings"))


def cpu_percent_peaks(samples: DataFrame) -> DataFrame:
    """Per host, the peak of 100 * used / capacity over its CPU samples."""
    pct = F.when(F.col("capacity") != 0, F.lit(100.0) * F.col("used") / F.col("capacity"))
    return (samples.filter(F.col("resource") == "CPU").select("host", pct.alias("pct"))
            .filter(F.col("pct").isNotNull()).groupBy("host").agg(F.max("pct").alias("peak")))


def percent_savings_table(peaks: DataFrame, buffer: float) -> DataFrame:
    """Host rows with free = round(100 - peak), then a total row: round((sum - buffer) / n).

    Rounding is half-to-even to whole percent.
    """
    hosts = peaks.select(F.lit("host").alias("row_kind"), "host", "peak",
                         F.bround(F.lit(100.0) - F.col("peak"), 0).cast("bigint").alias("free"))
    total = hosts.agg(F.sum("free").alias("s"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0).select(
        F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("double").alias("peak"),
        F.bround((F.col("s") - F.lit(float(buffer))) / F.col("n"), 0).cast("bigint").alias("free"))
    return hosts.unionByName(total)


def memory_savings(frees: DataFrame) -> DataFrame:
    """Over hosts with a known free: n and round(sum(round(free)) / n) bytes, also as readable text."""
    kept = frees.filter(F.col("free").isNotNull())
    agg = kept.agg(F.count(F.lit(1)).alias("hosts"), F.sum(F.bround("free", 0)).alias("s"))
    savings = F.when(F.col("hosts") > 0, F.bround(F.col("s") / F.col("hosts"), 0)).cast("bigint")
    return agg.select("hosts", savings.alias("savings")).withColumn("savings_text", readable_size(F.col("savings")))


def usage_percentiles(samples: DataFrame) -> DataFrame:
    """Exact percentiles of used (linear interpolation) per host and resource, over distinct samples."""
    return ranked_percentiles(distinct_samples(samples).filter(F.col("used").isNotNull()).select("host", "resource", "used"))


def ranked_percentiles(rows: DataFrame) -> DataFrame:
    """Exact percentiles of (host, resource, used) rows without holding any series in one task.

    With n values of a series, percentile p lies at position (n - 1) * p / 100 of the
    ascending values, between the values of rank floor + 1 and ceil + 1. Every value
    gets its rank from a range-partitioned sort, which splits a host that owns a third
    of all samples over many tasks; the two ranks each percentile needs (at most twelve
    per series) are then picked by an equi-join on (host, resource, rank).
    """
    ranked = with_position(rows, [F.col("used").asc()], name="rank", within=["host", "resource"])
    sizes = rows.groupBy("host", "resource").agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.select(
        "host", "resource",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("p"), ((F.col("n") - 1) * F.lit(p / 100.0)).alias("at")) for p in PERCENTILES
        ])).alias("w"),
    ).select("host", "resource", F.col("w.p").alias("p"), F.col("w.at").alias("at"))
    wanted = wanted.select(
        "*", (F.floor("at") + 1).cast("bigint").alias("lo"), (F.ceil("at") + 1).cast("bigint").alias("hi"))
    needed = wanted.select("host", "resource", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("rank")).distinct()
    values = ranked.join(needed, ["host", "resource", "rank"]).select("host", "resource", "rank", "used")
    lo = values.select("host", "resource", F.col("rank").alias("lo"), F.col("used").alias("v_lo"))
    hi = values.select("host", "resource", F.col("rank").alias("hi"), F.col("used").alias("v_hi"))
    points = wanted.join(lo, ["host", "resource", "lo"]).join(hi, ["host", "resource", "hi"]).select(
        "host", "resource", "p",
        (F.col("v_lo") + (F.col("at") - F.floor("at")) * (F.col("v_hi") - F.col("v_lo"))).alias("v"))
    return points.groupBy("host", "resource").agg(
        *[F.max(F.when(F.col("p") == p, F.col("v"))).alias(f"p{p}") for p in PERCENTILES])


def approx_usage_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch (rank error about n / accuracy); p100 is the exact max."""
    rows = distinct_samples(samples).filter(F.col("used").isNotNull())
    agg = rows.groupBy("host", "resource").agg(
        F.percentile_approx("used", [p / 100.0 for p in PERCENTILES[:-1]], accuracy).alias("_p"),
        F.max("used").alias("p100"))
    return agg.select("host", "resource", *[F.col("_p")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES[:-1])], "p100")


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Mean use and capacity per host, resource and UTC hour, over distinct samples."""
    rows = distinct_samples(samples)
    return rows.groupBy("host", "resource", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("used").alias("used"), F.avg("capacity").alias("capacity"), F.count(F.lit(1)).alias("samples"))


def usage_vs_spec(hosts: DataFrame, samples: DataFrame, percentile: int = 100) -> DataFrame:
    """Per kept host with samples: the p-th percentile of CPU (whole cores) and RAM used against its specs.

    Hosts whose samples all lack a used value have null use. The 100th percentile is a maximum.
    """
    if percentile not in PERCENTILES:
        raise ValueError(f"percentile must be one of {PERCENTILES}")
    col = f"p{percentile}"
    peaks = lambda: samples.groupBy("host", "resource").agg(F.max("used").alias(col))
    percentiles = peaks() if percentile == 100 else usage_percentiles(samples)
    per_host = percentiles.groupBy("host").agg(
        F.max(F.when(F.col("resource") == "CPU", F.col(col))).alias("cpu"),
        F.max(F.when(F.col("resource") == "RAM", F.col(col))).alias("ram"))
    sampled = hosts.join(samples.select("host"), "host", "left_semi")
    return sampled.join(per_host, "host", "left").select(
        "host", "cluster", "roles", F.bround("cpu", 0).alias("cores_used"), F.col("ram").alias("memory_used"),
        F.lit(None).cast("double").alias("disk_used"), F.col("cores").alias("spec_cores"),
        F.col("memory_bytes").alias("spec_memory"), F.col("disk_bytes").alias("spec_disk"))
