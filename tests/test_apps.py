"""App jobs against plain-Python versions: hand-made odd rows and the dirty table copy."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import json
import os

import pyarrow.parquet as pq
import pytest

from fleetlens.operators import events as ev
from fleetlens.operators.blobs import decode_blobs, spark_app_conf
from fleetlens.params import EventSelection, TimeWindow
from fleetlens.plans import apps
from tests import brute
from tests.conftest import data_root

UTC = dt.timezone.utc
EVENT_SCHEMA = ("seq bigint, entity_id string, entity_type int, event_type string, event_name string, "
                "created_at timestamp, latest int, cluster string, json string")
BLOB_SCHEMA = "seq bigint, entity_id string, entity_type string, d1 string, detail1 string"
WINDOW = TimeWindow(dt.datetime(2026, 12, 1, tzinfo=UTC), dt.datetime(2026, 12, 31, tzinfo=UTC))


def t(day, hour=0, minute=0):
    return dt.datetime(2026, 12, day, hour, minute, tzinfo=UTC)


def payload(usr=None, q=None, va="SkewEvent", cf=None, **extra):
    body = {"@class": "x.Event", "vid": 1, "va": va, "vt": "SU", **extra}
    if usr is not None:
        body["usr"] = usr
    if q is not None:
        body["q"] = q
    if cf is not None:
        body["cf"] = cf
    return json.dumps(body)


def rec(cset, nset):
    return {"cset": cset, "nset": nset}


# Events made up for the test: empty and blank user texts, a truncated payload,
# a re-delivered copy, a tie on created_at, rows outside the window, a current flag
# of 0, a null cluster, named non-summary events and Tez alias ids.
EVENTS = [
    (1, "app_a", 2, "SU", None, t(2), 1, "default", payload(usr="", q="   ", cf={"b": rec("1", "2"), "a": rec("x", "y")})),
    (2, "app_a", 2, "SU", None, t(3), 1, "default", payload(usr="alice", q="root.q", cf={"c": rec("3", "4")})),
    (3, "app_a", 2, "SU", None, t(4), 1, "default", '{"usr": "bob", "cf": {"d": {"cset": "5"'),
    (4, "app_a", 2, "SU", None, t(3), 1, "default", payload(usr="alice", q="root.q", cf={"c": rec("3", "4")})),
    (5, "app_b", 2, "AN", "BroadcastEvent", t(5), 1, "default", payload(usr="carol", va="Skew detected here", cf={})),
    (6, "app_b", 2, "AN", None, t(6), 1, "default", payload(usr="dave", cf={"e": rec("1", "1")})),
    (7, "app_b", 2, "SU", None, t(7), 0, "default", payload(usr="erin", cf={"f": rec("1", "1")})),
    (8, "app_b", 2, "SU", None, t(8), 1, None, payload(usr="frank", cf={"g": rec("1", "1")})),
    (9, "app_b", 2, "SU", None, dt.datetime(2026, 11, 30, 23, 59, tzinfo=UTC), 1, "default", payload(usr="gina")),
    (10, "app_c", 2, "SU", None, t(9), 1, "default", "not json at all"),
    (11, "app_b", 2, "SU", None, t(31), 1, "default", payload(usr="late", cf={"h": rec("1", "1")})),
    (12, "hive_1", 15, "SU", None, t(2), 1, "default", payload(usr="u1", cf={"k": rec("1", "2")})),
    (13, "dag_1", 15, "SU", None, t(2), 1, "default", payload(usr="u1", cf={"k": rec("1", "2")})),
    (14, "application_1", 15, "SU", None, t(2), 1, "default", payload(usr="u1", cf={"k": rec("1", "2")})),
    (15, "dagger_1", 15, "SU", None, t(2), 1, "default", payload(usr="u2", cf={"m": rec("1", "2")})),
    (16, "app_a", 2, "SU", None, t(3), 1, "Default", payload(usr="zed", cf={"z": rec("1", "2")})),
]
EVENT_DICTS = [dict(zip(["seq", "entity_id", "entity_type", "event_type", "event_name", "created_at", "latest",
                         "cluster", "json"], row)) for row in EVENTS]


def _events(spark):
    return spark.createDataFrame(EVENTS, EVENT_SCHEMA)


def _spark_apps(df):
    return {r["id"]: (r["user"], r["queue"], [tuple(x) for x in r["recommendations"]]) for r in df.collect()}


@pytest.mark.parametrize("app_type", [2, 15])
def test_fold_matches_brute_force_on_made_up_events(spark, app_type):
    sel = EventSelection(app_type, "default", WINDOW, 0)
    got = _spark_apps(ev.apps_from_events(ev.summary_events(_events(spark), sel)))
    want = brute.fold_apps(brute.select_events(EVENT_DICTS, app_type, "default", WINDOW.start, WINDOW.end))
    assert got == want


def test_fold_worked_case(spark):
    sel = EventSelection(2, "default", WINDOW, 0)
    got = _spark_apps(ev.apps_from_events(ev.summary_events(_events(spark), sel)))
    # Blank-only queue text is non-empty; the empty user text is skipped.
    assert got["app_a"][0] == "alice" and got["app_a"][1] == "   "
    # Newest first; the tie on created_at goes to the higher seq; the copy is kept;
    # the truncated payload adds nothing; entries keep payload order.
    assert [r[1] for r in got["app_a"][2]] == ["c", "c", "b", "a"]
    # A malformed-only app still gets a row.
    assert got["app_c"] == ("-", "-", [])
    # Named non-summary events count for Spark apps; unnamed ones do not.
    assert got["app_b"][0] == "carol"


def test_tez_alias_prefixes_are_literal(spark):
    sel = EventSelection(15, "default", WINDOW, 0)
    ids = {r["entity_id"] for r in ev.summary_events(_events(spark), sel).collect()}
    assert ids == {"hive_1", "dagger_1"}


def test_start_after_end_is_rejected():
    with pytest.raises(ValueError):
        TimeWindow(dt.datetime(2026, 12, 2, tzinfo=UTC), dt.datetime(2026, 12, 1, tzinfo=UTC))


def test_event_cap_counts_events_newest_first(spark):
    sel = EventSelection(2, "default", WINDOW, 3)
    selected = ev.summary_events(_events(spark), sel)
    latest = ev.latest_events(selected, 3).orderBy("position").collect()
    want = brute.cap_events(brute.select_events(EVENT_DICTS, 2, "default", WINDOW.start, WINDOW.end), 3)
    assert [(r["position"], r["seq"]) for r in latest] == [(i + 1, e["seq"]) for i, e in enumerate(want)]
    capped = {r["seq"] for r in ev.capped_events(selected, 3).collect()}
    assert capped == {e["seq"] for e in want}


def test_event_recommendations_ordinals(spark):
    sel = EventSelection(2, "default", WINDOW, 0)
    rows = ev.event_recommendations(ev.summary_events(_events(spark), sel)).filter("seq = 1").orderBy("ordinal").collect()
    assert [(r["ordinal"], r["conf"], r["currentValue"], r["recommendedValue"]) for r in rows] == [
        (0, "b", "1", "2"), (1, "a", "x", "y")]


def _gz(text):
    return base64.b64encode(gzip.compress(text.encode("utf-8"))).decode("ascii")


# Blobs made up for the test: overlapping settings blobs that disagree, an unknown
# setting, a numeric value, text that looks encoded but is not, and a non-object.
BLOBS = [
    (1, "app_a", "conf", "app", json.dumps({"spark.executor.memory": "4g", "spark.app.name": "a", "other.key": "1"})),
    (2, "app_a", "conf", "app", _gz(json.dumps({"spark.executor.memory": "8g", "spark.executor.cores": 4}))),
    (3, "app_a", "conf", "job", json.dumps({"spark.driver.memory": "1g"})),
    (4, "app_b", "conf", "app", "H4sIbroken"),
    (5, "app_c", "conf", "app", "[1, 2]"),
    (6, "tez_1", "app", "tez", _gz(json.dumps({"memorySeconds": "120.9", "vcoreSeconds": 7}))),
    (7, "tez_1", "app", "tez", json.dumps({"memorySeconds": 999, "vcoreSeconds": 999})),
]
BLOB_DICTS = [dict(zip(["seq", "entity_id", "entity_type", "d1", "detail1"], row)) for row in BLOBS]


def test_decode_blobs_matches_brute_force(spark):
    got = {r["seq"]: (r["detail"], r["encoded"]) for r in decode_blobs(spark.createDataFrame(BLOBS, BLOB_SCHEMA)).collect()}
    want = {b["seq"]: (b["detail"], b["encoded"]) for b in brute.decoded_blobs(BLOB_DICTS)}
    assert got == want
    assert got[4] == ("H4sIbroken", False) and got[2][1] is True


def test_spark_app_conf_newest_blob_wins(spark):
    decoded = decode_blobs(spark.createDataFrame(BLOBS, BLOB_SCHEMA))
    got = {r["id"]: dict(r["conf"]) for r in spark_app_conf(decoded).collect()}
    assert got == brute.spark_conf(BLOB_DICTS)
    assert got["app_a"] == {"spark.executor.memory": "8g", "spark.app.name": "a", "spark.executor.cores": "4"}


# The dirty copy of the tables: nulls, repeated rows and repeated keys.
def _odd_dir():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table folder")
    return folder


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("app_type, max_events", [(0, 0), (1, 0), (2, 0), (15, 0), (2, 40)])
def test_apps_from_events_on_odd_tables(spark, app_type, max_events):
    folder = _odd_dir()
    window = TimeWindow.resolve()
    got = _spark_apps(apps.apps_from_events(spark, folder, app_type=app_type, max_events=max_events))
    selected = brute.select_events(_rows(folder, "app_events"), app_type, "default", window.start, window.end)
    want = brute.fold_apps(brute.cap_events(selected, max_events))
    assert got == want


def test_spark_conf_and_rollups_on_odd_tables(spark):
    folder = _odd_dir()
    blobs, docs = _rows(folder, "app_blobs"), _rows(folder, "app_docs")
    got_conf = {r["id"]: dict(r["conf"]) for r in apps.spark_app_conf(spark, folder).collect()}
    assert got_conf == brute.spark_conf(blobs)
    dedup = brute.first_docs(docs)
    got_mr = {r["id"]: (r["jobs"], r["found"], r["memorySeconds"], r["vcoreSeconds"])
              for r in apps.hive_mr_rollup(spark, folder).collect()}
    assert got_mr == brute.mr_rollup(dedup)
    got_tez = {r["id"]: (r["tezId"], r["found"], r["memorySeconds"], r["vcoreSeconds"])
               for r in apps.hive_tez_rollup(spark, folder).collect()}
    assert got_tez == brute.tez_rollup(dedup, blobs)


def _brute_extract(folder, app_type):
    window = TimeWindow.resolve()
    events = _rows(folder, "app_events")
    folded = brute.fold_apps(brute.cap_events(
        brute.select_events(events, app_type, "default", window.start, window.end), 1_000_000))
    dedup = brute.first_docs(_rows(folder, "app_docs"))
    blobs = _rows(folder, "app_blobs")
    conf, mr, tez = brute.spark_conf(blobs), brute.mr_rollup(dedup), brute.tez_rollup(dedup, blobs)
    out = {}
    for app, (user, queue, recs) in folded.items():
        doc = dedup.get(app)
        row = {"id": app, "user": user, "queue": queue, "recommendations": recs,
               "startTime": None if doc is None else doc["startTime"],
               "duration": (doc or {}).get("duration") or 0}
        if app_type in (1, 15):
            jobs = (doc or {}).get("mrJobIds") or []
            tez_id = (doc or {}).get("appid") or ""
            mem, vcore = (mr[app][2], mr[app][3]) if jobs else (tez[app][2], tez[app][3]) if tez_id else (0, 0)
            row.update(memorySeconds=mem, vcoreSeconds=vcore, mrJobIds=list(jobs), tezId=tez_id,
                       requestUser=(doc or {}).get("user") or "-",
                       queryString="-" if doc is None else (doc.get("queryStringFull") or ""), conf={})
        else:
            row.update(memorySeconds=(doc or {}).get("memorySeconds") or 0,
                       vcoreSeconds=(doc or {}).get("vcoreSeconds") or 0,
                       conf=conf.get(app, {}) if app_type == 2 else {})
        if app_type == 0:
            row.update(totalMapSlotDuration=(doc or {}).get("totalMapSlotDuration") or 0,
                       totalReduceSlotDuration=(doc or {}).get("totalReduceSlotDuration") or 0,
                       generatingQueryType=(doc or {}).get("appt") or "")
        out[app] = row
    return out


@pytest.mark.parametrize("job, app_type", [
    (apps.extract_spark_apps, 2), (apps.extract_mr_apps, 0), (apps.extract_hive_apps, 1),
    (lambda s, d: apps.extract_hive_apps(s, d, app_type=15), 15),
])
def test_extracts_on_odd_tables(spark, job, app_type):
    folder = _odd_dir()
    want = _brute_extract(folder, app_type)
    rows = job(spark, folder).collect()
    assert {r["id"] for r in rows} == set(want)
    for r in rows:
        d = r.asDict(recursive=True)
        expected = want[r["id"]]
        for key, value in expected.items():
            got = d[key]
            if key == "recommendations":
                got = [(x["event"], x["conf"], x["currentValue"], x["recommendedValue"]) for x in got]
            if key == "startTime" and value is not None:
                value = value.astimezone(UTC).replace(tzinfo=None)
            assert got == value, (r["id"], key)
    order = sorted(rows, key=lambda r: (-r["memorySeconds"], r["id"]))
    assert [r["position"] for r in order] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("app_type", [0, 2])
def test_tuning_scores_on_odd_tables(spark, app_type):
    folder = _odd_dir()
    extract = _brute_extract(folder, app_type)
    kept = []
    for a in extract.values():
        if a["duration"] >= 180_000 and (a["vcoreSeconds"] >= 10_000 or a["memorySeconds"] >= 1_000_000):
            kept.append({"id": a["id"], "numRecs": len(a["recommendations"]), "duration": a["duration"],
                         "skew": brute.mentions(a["recommendations"], "skew detected"),
                         "split": brute.mentions(a["recommendations"], "mapreduce.input.fileinputformat.split.maxsize")})
    want = brute.scores(kept)
    rows = apps.tuning_candidates(spark, folder, app_type=app_type).collect()
    assert {r["id"] for r in rows} == set(want)
    for r in rows:
        assert abs(r["score"] - want[r["id"]]) <= 0.011, r["id"]
        assert 0 <= r["score"] <= 80
    order = sorted(rows, key=lambda r: (-r["score"], r["id"]))
    assert [r["position"] for r in order] == list(range(1, len(rows) + 1))


def test_insights_on_odd_tables(spark):
    folder = _odd_dir()
    rows = apps.app_insights(spark, folder).collect()
    want = brute.insights(_rows(folder, "app_events"), {r["id"] for r in rows})
    for r in rows:
        assert [json.loads(x) for x in r["insights"]] == want[r["id"]], r["id"]


@pytest.mark.parametrize("max_events", [1_000_000, 25])
def test_all_types_extract_is_the_union_of_single_types(spark, max_events):
    from pyspark.sql import functions as F

    from fleetlens.operators.extracts import ALL_TYPES_COLUMNS, COLUMN_TYPES

    def to_all_types_row(extract, app_type):
        present = set(extract.columns)
        return extract.select(*[
            F.lit(app_type).cast("int").alias(c) if c == "app_type"
            else (F.col(c) if c in present else F.lit(None).cast(COLUMN_TYPES[c]).alias(c))
            for c in ALL_TYPES_COLUMNS
        ])

    folder = _odd_dir()
    together = apps.extract_all_types(spark, folder, max_events=max_events)
    parts = None
    for app_type in (0, 1, 2, 15):
        one = to_all_types_row(apps.extract(spark, folder, app_type=app_type, max_events=max_events).drop("position"),
                               app_type)
        parts = one if parts is None else parts.unionByName(one)

    def rows(df):
        return sorted((json_row(r) for r in df.collect()), key=lambda r: (r["app_type"], r["id"]))

    assert rows(together) == rows(parts)


def json_row(row):
    d = row.asDict(recursive=True)
    d["conf"] = sorted((d["conf"] or {}).items())
    return d


@pytest.mark.parametrize("app_type", [0, 2, 15])
def test_full_annotation_on_odd_tables(spark, app_type):
    from fleetlens.operators.docs import ANNOTATION_EXCLUDED, ANNOTATION_EXCLUDED_HIVE, ANNOTATION_EXCLUDED_MR, DOC_COLUMNS

    folder = _odd_dir()
    window = TimeWindow.resolve()
    selected = brute.select_events(_rows(folder, "app_events"), app_type, "default", window.start, window.end)
    ids = set(brute.fold_apps(brute.cap_events(selected, 1_000_000)))
    dedup = brute.first_docs(_rows(folder, "app_docs"))
    excluded = set(ANNOTATION_EXCLUDED)
    excluded |= set(ANNOTATION_EXCLUDED_MR) if app_type == 0 else set()
    excluded |= set(ANNOTATION_EXCLUDED_HIVE) if app_type in (1, 15) else set()
    fields = [c for c in DOC_COLUMNS if c not in excluded and c != "extra"]
    want = {}
    for app in ids & set(dedup):
        doc = dedup[app]
        extra = brute.loads(doc["extra"]) or {}
        note = {k: v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
                for k, v in extra.items() if k not in excluded and k not in DOC_COLUMNS and v is not None}
        for f in fields:
            value = doc[f]
            if value is not None:
                note[f] = json.dumps(value, separators=(",", ":"), ensure_ascii=False) if isinstance(value, list) else str(value)
        want[app] = note
    got = {r["id"]: dict(r["annotation"]) for r in apps.full_annotation(spark, folder, app_type=app_type).collect()}
    assert got == want
