"""Jobs on hand-made rows that exported telemetry may hold, with the results written out."""

from __future__ import annotations

import csv
import glob
import json
import os
import subprocess
import sys
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.json_text import last_of_each_key, strict_json
from fleetlens.functions.numeric_text import decimal_text_to_long
from fleetlens.operators import capacity, docs, events, listing, reports, screening
from fleetlens.params import DEFAULT_MAX_EVENTS, ScoreWeights
from fleetlens.plans import apps
from fleetlens.sources.files import write_csv
from fleetlens.streaming.tables import KeyedTable

AT = datetime(2026, 12, 20, tzinfo=timezone.utc)
EVENT = "seq long, entity_id string, entity_type int, event_type string, event_name string, created_at timestamp, latest int, cluster string, json string"


def event(seq, payload, kind="SU"):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (seq, "application_1", 2, kind, None, AT, 1, "default", text)


@pytest.mark.parametrize("text, number", [
    ("490.9999999999", 490), ("-0.99999999999", 0), (".5", 0), ("12", 12), (" 7.0 ", 7), ("1.5e3", 1500),
    ("9223372036854775807", 9223372036854775807), ("NaN", None), ("abc", None), ("", None), (None, None), ("-12.9", -12),
])
def test_numbers_are_cut_toward_zero(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(decimal_text_to_long(F.col("t"))).first()[0] == number


@pytest.mark.parametrize("text, found", [
    ('{"a": 5}', {"a": "5"}), ("{'a': 5}", None), ('{"a": 5} more', None), ('{"a": NaN}', None), ("{}", {}), ("5", None), (None, None),
    ('{"a": 5', None),
])
def test_only_whole_json_objects_count(spark, text, found):
    assert spark.createDataFrame([(text,)], "t string").select(strict_json(F.col("t"), "map<string,string>")).first()[0] == found


def test_repeated_keys_take_the_last_value(spark):
    got = spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}',)], "t string").select(
        last_of_each_key(strict_json(F.col("t"), "map<string,string>"))).first()[0]
    assert got == {"a": "3", "b": "2"}


def test_one_odd_setting_keeps_the_others(spark):
    rows = [event(1, {"va": "e", "cf": {"k1": "text", "k2": {"cset": "1", "nset": 2}, "k3": {}}}), event(2, {"va": "e", "cf": 7})]
    got = events.event_recommendations(spark.createDataFrame(rows, EVENT)).orderBy("seq", "ordinal").collect()
    assert [(r["conf"], r["currentValue"], r["recommendedValue"]) for r in got] == [("k1", None, None), ("k2", "1", "2"), ("k3", None, None)]


def test_repeated_keys_do_not_end_insights_or_annotations(spark):
    ids = spark.createDataFrame([("application_1",)], "id string")
    rows = [event(1, '{"va": "slow", "detail": 1, "detail": 2}', kind="IN")]
    insights = events.app_insights(spark.createDataFrame(rows, EVENT), ids).first()["insights"]
    assert [json.loads(x) for x in insights] == [{"detail": 2, "event": "slow"}]
    schema = ("seq long, id string, user string, queue string, startTime timestamp, duration long, memorySeconds long, vcoreSeconds long, "
              "totalMapSlotDuration long, totalReduceSlotDuration long, queryStringFull string, mrJobIds array<string>, appid string, appt string, extra string")
    doc = (1, "application_1", "u", "q", AT, 1, 1, 1, None, None, None, None, None, "T", '{"x": 1, "x": 2}')
    got = docs.full_annotation(spark.createDataFrame([doc], schema), ids, 2).first()["annotation"]
    assert got == {"x": "2", "appt": "T"}


def test_reports_with_short_metric_lists(spark):
    def report(metrics):
        return (json.dumps(metrics), json.dumps({"host_level_metrics": metrics}))

    point = {"metrics": [[0, 4.0, 1.0]]}
    rows = [report([]), report([{"CPU": {"h": point}}]), report([{"CPU": {"h": point}}, {"RAM": {"h": point}}])]
    parsed = spark.createDataFrame(rows, "report_instance_id string, j string").select(
        "report_instance_id", F.from_json("j", reports.REPORT_SCHEMA).alias("r"))
    got = sorted((len(r["report_instance_id"]), r["resource"], r["used"]) for r in reports.report_host_series(parsed).collect())
    assert [x[1:] for x in got] == [("CPU", 1.0), ("CPU", 1.0), ("RAM", 1.0)]


def test_csv_gives_back_the_same_text(spark, scratch):
    rows = [(" bob ", 'say "hi", now', '{"a": "b"}', ""), ("x,y", "'", "\\", "z")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(1), f"{scratch}/out")
    with open(glob.glob(f"{scratch}/out/part-*")[0], newline="") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("a", "b", "c", "d"), *rows]


def test_extract_files_without_some_fields_get_the_defaults(spark, scratch):
    path = os.path.join(scratch, "extract.json")
    with open(path, "w") as f:
        f.write(json.dumps({"id": "hive_1", "duration": 10**9, "memorySeconds": 10**9}) + "\n")
    row = apps.score_extract_file(spark, path, 1).first()
    assert (row["user"], row["queue"], row["mrJobIds"], row["numRecs"]) == ("-", "-", [], 0)


def test_only_the_list_of_newest_events_is_capped():
    assert apps.selection().max_events == 0
    assert DEFAULT_MAX_EVENTS == 1_000_000


def test_a_query_just_under_a_limit_is_not_flagged(spark):
    values = {"type": "QUERY", "kind": "impala", "id": "q", "clusterUid": "c", "duration": 1,
              "metrics": '{"memory_per_node_peak": 490.9999999999, "memory_spilled": -1}'}
    row = {c: values.get(c) for c in screening.QUERY_DOC_COLUMNS}
    kinds = {"duration": "long", "startTimeInDate": "timestamp"}
    docs_ = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in row))
    assert screening.flagged_queries(docs_).count() == 0


def test_quota_of_a_tenant_without_a_name(spark):
    rows = [("p/t", True, "t", None, 5, 5, 0), ("p/t/f", False, "t", None, None, None, 9)]
    snapshot = spark.createDataFrame(
        rows, "Path string, is_parent boolean, project string, tenant string, NSQUOTA long, DSQUOTA long, FileSize long")
    row = listing.tenant_quota_usage(snapshot).first()
    assert (row["names"], row["bytes"]) == (2, 9)


def test_hosts_without_known_use_keep_their_row(spark):
    hosts = spark.createDataFrame([("h", "c", ["R"], 8.0, 1, 1), ("unseen", "c", ["R"], 8.0, 1, 1)],
                                  "host string, cluster string, roles array<string>, cores double, memory_bytes long, disk_bytes long")
    samples = spark.createDataFrame([("h", "CPU", AT, 8.0, None)], "host string, resource string, ts timestamp, capacity double, used double")
    assert [(r["host"], r["cores_used"]) for r in capacity.usage_vs_spec(hosts, samples).collect()] == [("h", None)]


def test_an_interrupted_upsert_loses_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", ["id"])
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "id string, n int")
    table.upsert(rows(("a", 1), ("b", 1)))
    # The first attempt stops after it has stored one of its two rows.
    rows(("b", 2)).write.parquet(f"{scratch}/table/_v=2")
    table.upsert(rows(("b", 2), ("c", 2)))
    current = {("a", 1), ("b", 2), ("c", 2)}
    assert {tuple(r) for r in table.read().collect()} == current
    assert spark.read.parquet(f"{scratch}/table/_v=3").count() == 2
    assert {tuple(r) for r in table.copy_current(f"{scratch}/copy").read().collect()} == current


def test_windows_do_not_follow_the_time_zone_of_the_process(spark, sf0001):
    script = (
        "import sys, tempfile\n"
        "from pyspark.sql import SparkSession\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
        "s.sparkContext.setCheckpointDir(tempfile.mkdtemp())\n"
        "from fleetlens.plans import apps, capacity, screening\n"
        "d = sys.argv[1]\n"
        "print('FOUND', apps.event_count(s, d).first()[0], screening.query_scope(s, d).count(), capacity.host_headroom(s, d).agg({'samples': 'sum'}).first()[0])\n"
    )
    found = []
    for zone in ("UTC", "Asia/Tokyo"):
        run = subprocess.run([sys.executable, "-c", script, sf0001], env={**os.environ, "TZ": zone}, capture_output=True, text=True, timeout=300)
        found.append([x for x in run.stdout.splitlines() if x.startswith("FOUND")])
    assert found[0] and found[0] == found[1]


def test_extract_options_change_the_result(spark, sf0001):
    largest = [r["id"] for r in apps.extract_spark_apps(spark, sf0001).orderBy("position").collect()]
    smallest = apps.extract_spark_apps(spark, sf0001, ascending=True, with_insights=True, with_annotation=True).orderBy("position").collect()
    assert {r["id"] for r in smallest} == set(largest)
    memory = [r["memorySeconds"] for r in smallest]
    assert memory == sorted(memory) and {"insights", "annotation"} <= set(smallest[0].asDict())
    plain, none = apps.tuning_candidates(spark, sf0001), apps.tuning_candidates(spark, sf0001, weights=ScoreWeights(0, 0, 0, 0, 0))
    assert {r["score"] for r in none.collect()} == {0.0} != {r["score"] for r in plain.collect()}
    count = lambda **o: apps.event_count(spark, sf0001, **o).first()[0]
    assert count(all_clusters=True) > count() > count(cluster=None) == 0


def test_late_events_within_and_across_runs_of_arrival(spark):
    hours = {1: 10, 2: 12, 3: 11, 4: 12}
    rows = [(2, "a", seq, AT.replace(hour=h)) for seq, h in hours.items()] + [(2, "b", 5, AT.replace(hour=1))]
    selected = spark.createDataFrame(rows, "app_type int, entity_id string, seq long, created_at timestamp")
    for run in (1, 2, 100):
        row = events.late_event_share(selected, run).first()
        assert (row["events"], row["late"], row["late_share"]) == (5, 1, 0.2)


LISTING = "Path string, FileSize string, NSQUOTA string, DSQUOTA string, Permission string, PreferredBlockSize string"


def test_growth_of_tenants(spark):
    before = spark.createDataFrame([("/p/t", "0", "10", "100", "d", "0"), ("/p/t/f", "5", "-1", "-1", "-", "8"), ("/p/gone/f", "7", "", "", "-", "8")], LISTING)
    after = spark.createDataFrame([("/p/t", "0", "-1", "200", "d", "0"), ("/p/t/f", "25", "-1", "-1", "-", "8")], LISTING)
    got = {r["tenant"]: r for r in listing.tenant_growth(listing.fs_snapshot(before, 1), listing.fs_snapshot(after, 2)).collect()}
    assert (got["t"]["bytes_change"], got["t"]["paths_change"], got["t"]["DSQUOTA"], got["t"]["NSQUOTA"], got["t"]["space_growth"]) == (20, 0, 200, None, 0.1)
    assert (got["gone"]["bytes_change"], got["gone"]["paths_after"], got["gone"]["name_growth"]) == (-7, 0, None)


def test_usage_below_every_directory(spark):
    rows = [("/a//b/", "0", "", "", "drwx", "0"), ("/a/./b/f", "5", "", "", "-rw", "8"), ("/a/b/f", "9", "", "", "-rw", "8"),
            ("/c/x", "1", "", "", "-rw", "abc"), ("/e", "0", "", "", "d", "0"), ("/e/bad", "abc", "", "", "-rw", "8")]
    got = {(r["directory"], r["depth"], r["files"], r["bytes"], r["small_files"]) for r in listing.directory_usage(spark.createDataFrame(rows, LISTING)).collect()}
    assert got == {("/", 0, 3, 15, 1), ("/a", 1, 2, 14, 1), ("/a/b", 2, 2, 14, 1), ("/c", 1, 1, 1, 0), ("/e", 1, 0, 0, 0)}
