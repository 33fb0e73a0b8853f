"""Capacity operators on small hand-made hosts and samples, plus properties on the tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import capacity as cap
from fleetlens.plans import capacity as plans

SAMPLE_SCHEMA = "host string, resource string, ts timestamp, capacity double, used double"
HOST_SCHEMA = "host string, cluster string, roles array<string>, cores double, memory_bytes bigint, disk_bytes bigint, rack string"


def ts(hour, minute=0):
    return dt.datetime(2026, 12, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_percentiles_worked_example(spark):
    rows = [("h1", "CPU", ts(i), 100.0, float(v)) for i, v in enumerate([10, 20, 30, 40, 50])]
    # An identical repeated sample and a null use change nothing.
    rows += [("h1", "CPU", ts(0), 100.0, 10.0), ("h1", "CPU", ts(9), 100.0, None)]
    got = cap.usage_percentiles(spark.createDataFrame(rows, SAMPLE_SCHEMA)).first()
    assert (got["p80"], got["p95"], got["p100"]) == (42.0, 48.0, 50.0)


def test_percentiles_match_those_of_each_series(spark, sf001):
    samples = plans._samples(spark, sf001)
    series = {}
    for r in samples.distinct().collect():
        if r["used"] is not None:
            series.setdefault((r["host"], r["resource"]), []).append(r["used"])
    got = {(r["host"], r["resource"]): r for r in cap.usage_percentiles(samples).collect()}
    assert got.keys() == series.keys()
    for key, values in series.items():
        for p in cap.PERCENTILES:
            assert math.isclose(got[key][f"p{p}"], np.percentile(values, p), rel_tol=1e-9), (key, p)


def test_approx_percentiles_rank_error(spark):
    values = [float((i * 7919) % 1000) for i in range(3000)]
    rows = [("h1", "RAM", ts(0) + dt.timedelta(minutes=i), 1e4, v) for i, v in enumerate(values)]
    got = cap.approx_usage_percentiles(spark.createDataFrame(rows, SAMPLE_SCHEMA)).first()
    distinct = sorted(set(values))
    n = len(distinct)
    for p in (80, 85, 90, 95, 99):
        rank = distinct.index(got[f"p{p}"]) + 1
        assert abs(rank - p / 100 * n) <= 0.01 * n + 1
    assert got["p100"] == max(values)


def test_peak_time_takes_earliest_tie(spark):
    rows = [("h1", "CPU", ts(3), 8.0, 5.0), ("h1", "CPU", ts(1), 8.0, 5.0), ("h1", "CPU", ts(2), 8.0, 4.0),
            ("h1", "CPU", ts(4), 8.0, None)]
    got = cap.peak_time(spark.createDataFrame(rows, SAMPLE_SCHEMA)).first()
    assert got["peak"] == 5.0 and got["peak_time"].hour == 1


def test_headroom_and_savings_formulas(spark):
    rows = [("h1", "CPU", ts(0), 10.0, 4.0), ("h1", "CPU", ts(1), 12.0, 6.0),
            ("h2", "CPU", ts(0), 8.0, 9.0), ("h2", "CPU", ts(1), 8.0, 1.0)]
    head = cap.host_headroom(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    frees = {r["host"]: r["free"] for r in head.collect()}
    assert frees == {"h1": 11.0 - 6.0, "h2": 8.0 - 9.0}
    saved = cap.buffered_savings(head, 20).first()
    assert saved["hosts"] == 2 and math.isclose(saved["savings"], (5.0 - 1.0) / 2 * 0.8)


def test_percent_savings_buffer_taken_once(spark):
    peaks = spark.createDataFrame([("h1", 35.5), ("h2", 60.4), ("h3", 12.5)], "host string, peak double")
    rows = {r["row_kind"] + (r["host"] or ""): r["free"] for r in cap.percent_savings_table(peaks, 20).collect()}
    # Half-to-even rounding: 64.5 -> 64, 39.6 -> 40, 87.5 -> 88.
    assert (rows["hosth1"], rows["hosth2"], rows["hosth3"]) == (64, 40, 88)
    assert rows["total"] == round((64 + 40 + 88 - 20) / 3)


def test_memory_savings_no_buffer(spark):
    frees = spark.createDataFrame([("h1", 1.5), ("h2", 2.5), ("h3", None)], "host string, free double")
    got = cap.memory_savings(frees).first()
    assert (got["hosts"], got["savings"]) == (2, 2)


def test_host_selection_modes(spark):
    # Hosts made up for the test: sole role, role among others, lower-case role,
    # empty and null role lists.
    hosts = spark.createDataFrame([
        ("a", "c", ["GATEWAY"], 8.0, 1, 1, "r"), ("b", "c", ["GATEWAY", "DATANODE"], 8.0, 1, 1, "r"),
        ("c", "c", ["gateway"], 8.0, 1, 1, "r"), ("d", "c", [], None, 1, 1, "r"), ("e", "c", None, 8.0, 1, 1, "r"),
    ], HOST_SCHEMA)
    without = {r["host"] for r in cap.hosts_without_role(hosts, "GATEWAY").collect()}
    not_only = {r["host"] for r in cap.hosts_not_only_role(hosts, "GATEWAY").collect()}
    assert without == {"c", "d", "e"}
    assert not_only == {"b", "c", "d", "e"}
    assert without <= not_only


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selection_subset_on_tables(spark, folder):
    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    for role in ("GATEWAY", "IMPALAD", "DATANODE"):
        without = {r["host"] for r in plans.hosts_without_role(spark, path, role).collect()}
        not_only = {r["host"] for r in plans.hosts_not_only_role(spark, path, role).collect()}
        assert without <= not_only


def test_hourly_rollup_counts_repeats_once(spark):
    rows = [("h1", "RAM", ts(1, 5), 10.0, 2.0), ("h1", "RAM", ts(1, 5), 10.0, 2.0), ("h1", "RAM", ts(1, 35), 10.0, 4.0),
            ("h1", "RAM", ts(2, 0), 6.0, None)]
    got = {r["hour"].hour: (r["used"], r["capacity"], r["samples"])
           for r in cap.hourly_rollup(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()}
    assert got == {1: (3.0, 10.0, 2), 2: (None, 6.0, 1)}


def test_savings_grouped_by_cluster(spark):
    rows = [("h1", "CPU", ts(0), 10.0, 4.0), ("h2", "CPU", ts(0), 8.0, 6.0), ("h3", "CPU", ts(0), 4.0, 1.0)]
    head = cap.host_headroom(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    clusters = spark.createDataFrame([("h1", "east"), ("h2", "east"), ("h3", "west")], "host string, cluster string")
    got = {r["cluster"]: (r["hosts"], r["mean_free"], r["savings"])
           for r in cap.buffered_savings(head.join(clusters, "host"), 50, by=["cluster"]).collect()}
    assert got == {"east": (2, 4.0, 2.0), "west": (1, 3.0, 1.5)}
