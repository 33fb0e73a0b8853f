"""Planning, concurrency, table load, adoption and audit jobs on rows made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import adoption, concurrency, table_load
from fleetlens.params import CostlyAppLimits, ScoreWeights
from fleetlens.plans import apps, screening
from fleetlens.sources.tables import read_table

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def hour_rows(host, cpu, ram, capacity=10.0):
    return [(host, resource, at(3600 * i), u, capacity) for resource, used in (("CPU", cpu), ("RAM", ram)) for i, u in enumerate(used)]


def test_concurrency_matches_a_count_at_every_start(spark, sf001):
    schema = screening.query_scope(spark, sf001).select("id", "queue", "startTime", "finishedTime").schema
    rng = random.Random(2)
    rows = [("a", "worked", at(0), at(10)), ("b", "worked", at(5), at(15)), ("c", "worked", at(10), at(20)), ("c", "worked", at(10), at(20))]
    for i in range(400):  # runs of up to three hours over a day
        begin = rng.randrange(86_400)
        rows.append((str(i), rng.choice(["p", "P", None]), at(begin), at(begin + rng.randrange(-5, 10_800))))
    got = {r["queue"]: r for r in concurrency.pool_concurrency(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(got["worked"])[1:] == (3, 2, at(5).replace(tzinfo=None), 20.0, 30.0)
    for queue in ("p", "P", None):
        runs = [(int((s - START).total_seconds()), int((e - START).total_seconds())) for _, q, s, e in rows if q == queue and e > s]
        running = [0] * 100_000
        for s, e in runs:
            for second in range(s, e):
                running[second] += 1
        peak = max(running)
        expected = (len(runs), peak, at(running.index(peak)).replace(tzinfo=None), float(sum(map(bool, running))), float(sum(e - s for s, e in runs)))
        assert tuple(got[queue])[1:] == expected


@pytest.mark.parametrize("sql, tables", [
    ("SELECT a FROM Db.`T1` t JOIN\n\tb ON 1 = 1 LEFT join b", ["db.t1", "b"]),
    ("select '-- from x' from y -- from z\n, w /* join q */ join v", ["y", "v"]),
    ("select \"it's\" from (select 1 from inner_t) s where x = 'from a \\' from b' and 1 /* from c", ["inner_t"]),
    ("delete_from x; from_x y; from/* c */k", ["k"]), ("from ``", []), ("", []), ("select 'open from t", []),
    ("select '" + "a\\'" * 50_000 + "' from t", ["t"]), ("from join x", ["join", "x"])])
def test_tables_named_in_sql(spark, sql, tables):
    row = spark.createDataFrame([(sql,)], "q string").select(table_load.referenced_tables(F.col("q"))).first()
    assert row[0] == tables


def test_table_load_adds_up_the_hive_extract(spark, sf001):
    usage = {r["id"]: r for r in apps.extract_hive_apps(spark, sf001, all_clusters=True, days=400).collect()}
    load = {r["table_name"]: r for r in apps.table_load(spark, sf001).collect()}
    docs = apps.app_doc_dedup(spark, sf001).filter("queryStringFull IS NOT NULL")
    named = docs.select("id", F.explode(table_load.referenced_tables(F.col("queryStringFull"))).alias("t")).collect()
    single = [r for r in named if load[r["t"]]["queries"] == 1 and r["id"] in usage]
    assert len(single) > 20
    for r in single:
        assert load[r["t"]]["memorySeconds"] == usage[r["id"]]["memorySeconds"]


def test_adoption_looks_at_the_next_run_of_the_job(spark):
    runs = [("r1", "u", at(0), 100), ("r2", "u", at(1), 50), ("r3", "u", at(2), 25), ("other", "v", at(1), 1), ("late", "u", None, 1)]
    docs = spark.createDataFrame(runs, "id string, user string, startTime timestamp, duration long")
    conf = lambda value: {"spark.app.name": "job", **({"k": value} if value else {})}
    settings = spark.createDataFrame([("r1", conf("1")), ("r2", conf("2")), ("r3", conf("9")), ("other", conf("2")), ("late", conf("2"))],
                                     "id string, conf map<string,string>")
    entries = [("r1", at(5), 1, 0, "k", "7"), ("r1", at(6), 2, 0, "k", "2"), ("r1", at(6), 2, 1, "k", "8"), ("r2", at(6), 3, 0, "k", "3"),
               ("r2", at(6), 3, 1, "missing", "3"), ("r3", at(6), 4, 0, "k", "1"), ("other", at(6), 5, 0, "k", "1")]
    newest = adoption.newest_recommendations(spark.createDataFrame(
        entries, "entity_id string, created_at timestamp, seq long, ordinal int, conf string, recommendedValue string"))
    got = adoption.recommendation_adoption(adoption.runs_with_next(docs, settings), newest).collect()
    assert [tuple(r) for r in got] == [("k", 2, 1, 0.5, 0.5, 0.5)]


def test_tuning_run_holds_extract_scores_and_files(spark, sf001, scratch):
    out, scores = f"{scratch}/run", f"{scratch}/scores"
    options = {"limits": CostlyAppLimits(min_duration_ms=0), "weights": ScoreWeights(num_recs=50)}
    rows = apps.full_tuning_run(spark, sf001, out=out, csv_out=scores, sort_order="asc", **options).collect()
    extract = {(r["app_type"], r["id"]): r for r in apps.extract_all_types(spark, sf001, all_clusters=True).collect()}
    ranked = {(r["app_type"], r["id"]): r["score"] for r in apps.tuning_candidates_all_types(spark, sf001, all_clusters=True, **options).collect()}
    assert {(r["app_type"], r["id"]) for r in rows} == extract.keys() and len(rows) == len(extract)
    for r in rows:
        assert r["recommendations"] == extract[r["app_type"], r["id"]]["recommendations"]
        assert r["score"] == ranked.get((r["app_type"], r["id"]))
    for t in {r["app_type"] for r in rows}:
        order = sorted((r for r in rows if r["app_type"] == t), key=lambda r: (r["memorySeconds"], r["id"]))
        assert [r["position"] for r in order] == list(range(1, len(order) + 1))
    assert spark.read.json(out).count() == len(rows)
    written = []
    for path in sorted(glob.glob(os.path.join(scores, "part-*.csv"))):
        with open(path, newline="") as f:
            written += [float(r["score"]) for r in csv.DictReader(f)]
    assert written == sorted(ranked.values(), reverse=True)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        apps.full_tuning_run(spark, sf001, out=out)
    with pytest.raises(ValueError):
        apps.full_tuning_run(spark, sf001, start=at(10), end=at(0))
