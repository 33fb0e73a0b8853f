"""Query screening on hand-made documents and properties over the tables."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os

import pytest

from fleetlens.operators import screening as sc
from fleetlens.params import QueryThresholds, TimeWindow
from fleetlens.plans import screening as plans
from tests.conftest import data_root

UTC = dt.timezone.utc
DOC_SCHEMA = ("id string, type string, kind string, clusterUid string, clusterId string, userName string, "
              "user string, queue string, startTimeInDate timestamp, startTime timestamp, finishedTime timestamp, "
              "duration bigint, cpuTime bigint, memorySeconds bigint, totalProcessingTime bigint, "
              "storageWaitTime bigint, metrics string")
WINDOW = TimeWindow(dt.datetime(2026, 12, 1, tzinfo=UTC), dt.datetime(2026, 12, 31, tzinfo=UTC))
DAY = dt.datetime(2026, 12, 5, tzinfo=UTC)


def doc(qid, metrics, duration=10, kind="impala", start=DAY, user="u1"):
    return (qid, "QUERY", kind, "cu1", "c1", user, user, "root.q", start, start, start, duration, 1, 1, 1, 1,
            metrics if metrics is None or isinstance(metrics, str) else json.dumps(metrics))


QUIET = {"memory_spilled": -1, "estimated_per_node_peak_memory": 10, "memory_per_node_peak": 10,
         "rows_produced": 1, "memory_aggregate_peak": 10, "admission_wait": 0, "hdfs_bytes_read_remote": -5,
         "stats_corrupt": "true"}

# Documents made up for the test: numeric text, a fraction at the limit, bad values,
# a JSON boolean flag, truncated metrics, another kind, a null duration, a repeated
# document and one on the closed end of the window.
DOCS = [
    doc("q1", {**QUIET, "memory_spilled": "12", "rows_produced": "10.9"}),
    doc("q2", {**QUIET, "memory_per_node_peak": "490.9"}),
    doc("q3", {**QUIET, "memory_per_node_peak": "491.2", "admission_wait": "abc"}),
    doc("q4", {**QUIET, "stats_corrupt": False}),
    doc("q5", '{"memory_spilled": 5'),
    doc("q6", {**QUIET, "memory_spilled": 100}, kind="Impala"),
    doc("q7", {**QUIET, "memory_spilled": 100}, duration=None),
    doc("q8", {**QUIET}, duration=66),
    doc("q8", {**QUIET}, duration=66),
    doc("q9", {**QUIET, "hdfs_bytes_read_remote": "NaN", "memory_spilled": ""}, start=WINDOW.end),
]


def _flagged(spark, th=QueryThresholds()):
    scoped = sc.query_scope(spark.createDataFrame(DOCS, DOC_SCHEMA), WINDOW)
    return {r["queryId"]: r for r in sc.flagged_queries(scoped, th).collect()}


def test_rules_and_reasons(spark):
    got = _flagged(spark)
    assert set(got) == {"q1", "q3", "q4", "q8"}
    assert got["q1"]["message"] == "memory_spilled was breached, rows_produced was breached"
    assert got["q3"]["message"] == "memory_per_node_peak was breached"
    assert got["q4"]["message"] == "stats_corrupt was breached"
    assert got["q8"]["message"] == "Query Duration was breached"
    assert got["q1"]["memorySpilled"] == "12.0 B" and got["q1"]["rowsProduced"] == "10"


def test_heavy_queries_missing_values_pass(spark):
    scoped = sc.query_scope(spark.createDataFrame(DOCS, DOC_SCHEMA), WINDOW)
    th = QueryThresholds(memory_spilled=-1, estimated_per_node_peak_memory=0, memory_per_node_peak=0, duration=0)
    ids = [r["id"] for r in sc.heavy_queries(scoped, th).collect()]
    # q5's metrics are truncated; q7 has no duration, which passes; q8 is kept once.
    assert sorted(ids) == ["q1", "q2", "q3", "q4", "q7", "q8", "q9"]


@pytest.mark.parametrize("field", ["memory_spilled", "duration", "rows_produced", "admission_wait"])
def test_raising_a_limit_never_adds_a_query(spark, field):
    folder = os.path.join(data_root(), "sf0.01")
    base = QueryThresholds()
    low = {r["queryId"] for r in plans.flagged_queries(spark, folder, thresholds=base).collect()}
    raised = dataclasses.replace(base, **{field: getattr(base, field) + 1000})
    high = {r["queryId"] for r in plans.flagged_queries(spark, folder, thresholds=raised).collect()}
    assert high <= low


def test_allow_lists(spark):
    docs = spark.createDataFrame(DOCS + [doc("q10", {**QUIET, "memory_spilled": 1}, user="u2")], DOC_SCHEMA)
    ids = {r["id"] for r in sc.query_scope(docs, WINDOW, users=["u2"]).collect()}
    assert ids == {"q10"}
    assert sc.query_scope(docs, WINDOW, users=["u2"], queues=["other"]).count() == 0
