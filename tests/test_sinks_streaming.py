"""Round trips of the sinks and restarts of the streaming jobs, in fresh scratch folders."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlens.params import TimeWindow
from fleetlens.plans import apps, capacity, screening, storage
from fleetlens.sources.files import read_extract_json, write_csv, write_extract_json
from fleetlens.streaming import jobs
from fleetlens.streaming.extracts import StoredRows, computed_once, streaming_app_extract
from fleetlens.streaming.tables import VERSIONS_A_PIECE, KeyedTable
from tests.conftest import data_root

UTC = dt.timezone.utc


def _sorted_rows(df, key="id"):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: r[key])


def test_extract_refuses_to_overwrite(spark, sf0001, scratch):
    path = os.path.join(scratch, "extract")
    apps.extract_spark_apps(spark, sf0001, out=path)
    with pytest.raises(AnalysisException):
        apps.extract_spark_apps(spark, sf0001, out=path)
    apps.extract_spark_apps(spark, sf0001, out=path, overwrite=True)
    lines = [json.loads(x) for f in sorted(glob.glob(os.path.join(path, "part-*"))) for x in open(f)]
    assert [x["position"] for x in lines] == sorted(x["position"] for x in lines)


@pytest.mark.parametrize("app_type", [0, 1, 2])
def test_saved_extract_scores_like_a_fresh_run(spark, sf001, scratch, app_type):
    fresh = _sorted_rows(apps.tuning_candidates(spark, sf001, app_type=app_type))
    saved = _sorted_rows(apps.score_saved_extract(spark, sf001, app_type=app_type))
    assert saved == fresh


def test_extract_reads_back_from_a_json_array(spark, sf001, scratch):
    extract = apps.extract_mr_apps(spark, sf001)
    lines_path = os.path.join(scratch, "lines")
    write_extract_json(extract, lines_path)
    rows = [json.loads(x) for f in sorted(glob.glob(os.path.join(lines_path, "part-*"))) for x in open(f)]
    assert _sorted_rows(read_extract_json(spark, lines_path, apps.extract_schema(0))) == _sorted_rows(extract)
    path = os.path.join(scratch, "array")
    os.makedirs(path)
    with open(os.path.join(path, "extract.json"), "w") as f:
        json.dump(rows, f)
    back = read_extract_json(spark, path, apps.extract_schema(0), one_array=True)
    assert _sorted_rows(back) == _sorted_rows(extract)


def test_scores_csv_header_in_column_order(spark, sf001, scratch):
    path = os.path.join(scratch, "scores")
    apps.tuning_candidates(spark, sf001, csv_out=path)
    first = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    header = next(open(f).readline().strip() for f in first if os.path.getsize(f) > 0)
    assert header.split(",") == ["position", "id", "user", "queue", "memorySeconds", "vcoreSeconds", "recommendations",
                                 "mrJobIds", "numMrTasks", "duration", "numRecs", "skew", "split", "score"]


def test_snapshot_written_partitioned_by_run_time(spark, sf0001, scratch):
    path = os.path.join(scratch, "snapshot")
    snap = storage.fs_snapshot(spark, sf0001, run_ts=1767139200, out=path)
    assert os.path.isdir(os.path.join(path, "date=1767139200"))
    assert spark.read.parquet(path).count() == snap.count()


def test_csv_writer_marks_missing_values(spark, scratch):
    df = spark.createDataFrame([("a", None, [1, 2])], "id string, v string, xs array<int>")
    path = os.path.join(scratch, "csv")
    write_csv(df, path, missing="N/A")
    files = [open(f).read().splitlines() for f in sorted(glob.glob(os.path.join(path, "part-*.csv")))]
    assert all(lines[0] == "id,v,xs" for lines in files)
    assert [line for lines in files for line in lines[1:]] == ['a,N/A,"[1,2]"']


def _split_table(source, target, pieces):
    """Copy a table into ``pieces`` Parquet files, so a file stream sees several arrivals."""
    table = pq.read_table(source)
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // pieces)
    files = []
    for i in range(pieces):
        name = os.path.join(target, f"part-{i:03d}.parquet")
        files.append((name, table.slice(i * step, step)))
    return files


def test_streaming_apps_survive_a_restart(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    window = TimeWindow.resolve()
    src = os.path.join(scratch, "events")
    parts = _split_table(os.path.join(folder, "app_events.parquet"), src, 4)
    # Late rows first: the pieces arrive newest-last reversed, so older events come later.
    parts.reverse()
    out, ckpt = os.path.join(scratch, "apps"), os.path.join(scratch, "ckpt")
    from fleetlens.params import EventSelection

    sel = EventSelection(2, "default", window, 0)
    for i, (name, piece) in enumerate(parts):
        pq.write_table(piece, name)
        jobs.start_app_recommendations(spark, src, out, ckpt, sel, max_files=1).awaitTermination()
        if i == 1:
            # Replaying the same input after a restart changes nothing.
            jobs.start_app_recommendations(spark, src, out, ckpt, sel).awaitTermination()
    got = _sorted_rows(jobs.app_table(spark, out).read())
    want = _sorted_rows(apps.apps_from_events(spark, folder, max_events=0, start=window.start, end=window.end))
    assert got == want


def test_streaming_flagged_queries_emit_each_row_once(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    window = TimeWindow.resolve()
    src = os.path.join(scratch, "docs")
    out, ckpt = os.path.join(scratch, "flagged"), os.path.join(scratch, "ckpt")
    for name, piece in _split_table(os.path.join(folder, "query_docs.parquet"), src, 3):
        pq.write_table(piece, name)
        jobs.start_flagged_queries(spark, src, out, ckpt, window).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_flagged_output(spark, out).collect())
    batch = screening.flagged_queries(spark, folder, start=window.start, end=window.end)
    want = sorted(tuple(r) for r in batch.select(*jobs.STREAM_FLAGGED_COLUMNS).collect())
    assert got == want


def test_streaming_hourly_rollup_matches_batch(spark, sf0001):
    from fleetlens.plans import capacity

    got = sorted(tuple(r) for r in jobs.streaming_hourly_rollup(spark, sf0001).collect())
    want = sorted(tuple(r) for r in capacity.hourly_rollup(spark, sf0001).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[5] == w[5]
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) <= 1e-6 * max(1.0, abs(w[3]))
        assert abs(g[4] - w[4]) <= 1e-6 * max(1.0, abs(w[4]))


def test_extract_sorted_by_another_column(spark, sf0001):
    rows = apps.extract_mr_apps(spark, sf0001, sort_by="vcoreSeconds").collect()
    order = sorted(rows, key=lambda r: (-r["vcoreSeconds"], r["id"]))
    assert [r["position"] for r in order] == list(range(1, len(rows) + 1))
    with pytest.raises(ValueError):
        apps.extract_mr_apps(spark, sf0001, sort_by="user")


def test_listing_read_by_header_name(spark, scratch):
    from fleetlens.operators.listing import fs_snapshot
    from fleetlens.sources.files import read_listing_tsv

    # A listing made up for the test, with columns in an unusual order and a bad size.
    path = os.path.join(scratch, "listing.tsv")
    with open(path, "w") as f:
        f.write("Replication\tPath\tDSQUOTA\tFileSize\tNSQUOTA\n")
        f.write("3\t/proj/ten\t1000\t0\t50\n")
        f.write("3\t/proj/ten/a b/é.txt\t-1\t12.5\t-1\n")
        f.write("3\t/proj/ten/bad\t-1\tabc\t-1\n")
    snap = {r["Path"]: r for r in fs_snapshot(read_listing_tsv(spark, path), 1).collect()}
    assert set(snap) == {"/proj/ten", "/proj/ten/a b/é.txt"}
    assert snap["/proj/ten"]["is_parent"] and snap["/proj/ten"]["DSQUOTA"] == 1000
    assert snap["/proj/ten/a b/é.txt"]["FileSize"] == 12 and snap["/proj/ten/a b/é.txt"]["tenant"] == "ten"


def test_documents_read_from_a_glob(spark, scratch):
    from fleetlens.operators.documents import cloud_instance_docs
    from fleetlens.sources.files import scan_documents

    # Index documents made up for the test, split over two export files.
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    docs = [{"id": "1", "type": "instanceFleets", "startTime": "2026-12-01T00:00:00Z", "cluster": "c", "body": "{}"},
            {"id": "2", "type": "featureUsage", "startTime": None, "cluster": "c", "body": "{}"},
            {"id": "3", "type": "instanceGroups", "startTime": "2026-12-02T00:00:00Z", "cluster": "c", "body": "{}"}]
    for i, d in enumerate(docs):
        with open(os.path.join(folder, f"export-{i}.json"), "w") as f:
            f.write(json.dumps(d) + "\n")
    read = scan_documents(spark, os.path.join(folder, "export-*.json"),
                          "id string, type string, startTime timestamp, cluster string, body string")
    assert sorted(r["id"] for r in cloud_instance_docs(read).collect()) == ["1", "3"]


def test_a_long_kept_table_is_read_from_few_versions(spark, scratch):
    table, expected = KeyedTable(spark, f"{scratch}/t", ["k"]), {}
    for i in range(2 * VERSIONS_A_PIECE + 3):
        expected |= {i % 7: i, 100 + i: i}
        table.upsert(spark.createDataFrame([(i % 7, i), (100 + i, i)], "k int, v int").coalesce(1))
        assert len(table.parts()[1]) < VERSIONS_A_PIECE
    assert {r["k"]: r["v"] for r in table.read().collect()} == expected


def test_streamed_hours_average_what_is_known(spark, scratch):
    at = lambda minute: dt.datetime(2026, 12, 1, 5, minute, tzinfo=UTC)
    rows = [("h", "CPU", at(0), None, 2.0), ("h", "CPU", at(9), 8.0, None), ("h", "CPU", at(9), 8.0, None), ("g", "CPU", at(1), None, None)]
    spark.createDataFrame(rows, "host string, resource string, ts timestamp, capacity double, used double").write.parquet(f"{scratch}/host_samples.parquet")
    got = sorted(tuple(r) for r in jobs.streaming_hourly_rollup(spark, scratch).collect())
    assert got == sorted(tuple(r) for r in capacity.hourly_rollup(spark, scratch).collect())
    assert [r[3:] for r in got] == [(None, None, 1), (2.0, 8.0, 2)]


def test_app_table_is_complete_whatever_arrives_first(spark, sf0001, scratch):
    """Tables are cut into files that arrive in mixed order, over three runs with a stop after each."""
    rng, window = random.Random(3), TimeWindow.resolve()
    incoming, tables = f"{scratch}/in", ("app_events", "app_docs", "app_blobs")
    parts = []
    for name in tables:
        rows = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        order = rng.sample(range(rows.num_rows), rows.num_rows)
        parts += [(name, i, rows.take(order[i::4])) for i in range(4)]
        os.makedirs(f"{incoming}/{name}.parquet")
    rng.shuffle(parts)
    first = {name: next(p for p in parts if p[0] == name) for name in tables}  # a stream needs a file to know its columns
    later = [p for p in parts if p is not first[p[0]]]
    for run in (list(first.values()), later[:4], later[4:]):
        for name, i, rows in run:
            pq.write_table(rows, f"{incoming}/{name}.parquet/part-{i}.parquet")
        got = streaming_app_extract(spark, incoming, "default", window, f"{scratch}/table", f"{scratch}/checkpoint", max_files=1)
    expected = apps.extract_all_types(spark, sf0001, max_events=0)
    text = lambda df: sorted(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())
    assert text(got) == text(expected.select(*got.columns))
    assert got.count() > 5


def test_a_micro_batch_is_read_once_while_it_is_stored(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    rows = [("app_events", ("e",), None, None), ("app_docs", None, ("d",), None), ("app_blobs", None, None, ("b",)), ("app_docs", None, (None,), None)]
    arriving = spark.sparkContext.parallelize(rows, 2).map(counted)
    batch = spark.createDataFrame(arriving, "table string, app_events struct<id: string>, app_docs struct<id: string>, app_blobs struct<id: string>")
    StoredRows(spark, scratch, {}).add(batch, 0)
    assert computed.value == len(rows)
    stored = {name: {r["id"] for r in spark.read.parquet(f"{scratch}/{name}/batch=0").collect()} for name in ("app_events", "app_docs", "app_blobs")}
    assert stored == {"app_events": {"e"}, "app_docs": {"d", None}, "app_blobs": {"b"}}


def test_streamed_apps_of_odd_rows_match_the_batch_extract(spark, scratch):
    """Null ids, repeated documents and rows of apps without an event, made up for the test and read one file at a time."""
    at = dt.datetime(2026, 12, 20, tzinfo=UTC)
    event = lambda seq, app, kind, text='{"va": "v", "usr": "u", "q": "q", "cf": {"k": {"cset": "1", "nset": "2"}}}': (seq, app, kind, "SU", None, at, 1, "default", text)
    doc = lambda seq, id_, memory, jobs=None, tez=None: (seq, id_, "u", "q", at, seq, memory, 1, None, None, f"select {seq}", jobs, tez, "T", "{}")
    settings, used = json.dumps({"spark.executor.memory": "4g"}), json.dumps({"memorySeconds": "70", "vcoreSeconds": "7"})
    tables = {
        "app_events": ("seq long, entity_id string, entity_type int, event_type string, event_name string, created_at timestamp, latest int, cluster string, json string", [
            [event(1, "hive_1", 1), event(2, None, 1), event(3, "spark_1", 2)], [event(4, "hive_2", 1), event(5, "hive_1", 1, "no json"), event(6, "job_1", 0)]]),
        "app_docs": (", ".join(f"{c} {t}" for c, t in (
            ("seq", "long"), ("id", "string"), ("user", "string"), ("queue", "string"), ("startTime", "timestamp"), ("duration", "long"), ("memorySeconds", "long"),
            ("vcoreSeconds", "long"), ("totalMapSlotDuration", "long"), ("totalReduceSlotDuration", "long"), ("queryStringFull", "string"),
            ("mrJobIds", "array<string>"), ("appid", "string"), ("appt", "string"), ("extra", "string"))), [
            [doc(9, "hive_1", 1, ["job_9"]), doc(2, "job_1", 20), doc(3, None, 5, ["job_1"]), doc(4, "hive_2", 1, [], "tez_1")],
            [doc(5, "hive_1", 1, ["job_1", None, "job_2"], ""), doc(6, "job_2", 300), doc(7, "job_2", 9), doc(8, "unlisted", 8, ["job_2"])]]),
        "app_blobs": ("seq long, entity_id string, entity_type string, d1 string, detail1 string", [
            [(1, "spark_1", "conf", "app", settings), (2, None, "conf", "app", settings)], [(3, "tez_1", "app", "x", used), (4, "unlisted", "app", "x", used)]]),
    }
    for files in (1, 2):
        for name, (schema, parts) in tables.items():
            spark.createDataFrame(parts[files - 1], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        got = streaming_app_extract(spark, f"{scratch}/in", "default", TimeWindow.resolve(), f"{scratch}/table", f"{scratch}/checkpoint", max_files=1)
    text = lambda df: sorted(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())
    expected = apps.extract_all_types(spark, f"{scratch}/in", max_events=0)
    # An event without an app id is listed by the batch extract only.
    assert text(got) == text(expected.filter("id is not null").select(*got.columns))
    assert {r["id"]: r["memorySeconds"] for r in got.collect()} == {"hive_1": 320, "hive_2": 70, "spark_1": 0, "job_1": 20}
    assert os.listdir(f"{scratch}/checkpoint-rows/touched") == []


def test_what_is_computed_once_is_kept_in_few_files_for_a_while(spark, scratch):
    rows = spark.range(100).groupBy((F.col("id") % 10).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    with computed_once(rows, scratch) as kept:
        assert {r["k"]: r["n"] for r in kept.collect()} == dict.fromkeys(range(10), 10)
        assert len(kept.inputFiles()) < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert os.listdir(scratch) == []
