"""Document fields, table lineage and Feather files, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.feather
import pytest
from pyspark.sql import functions as F
from fleetlens.operators.lineage import reachable, table_lineage
from fleetlens.operators.table_load import WRITTEN, named_after, query_template
from fleetlens.plans import storage
from fleetlens.sources import feather

DOCS = "id string, queryStringFull string, memorySeconds long, vcoreSeconds long, mrJobIds array<string>, appid string"
BLOBS = "seq long, entity_id string, entity_type string, d1 string, detail string"


@pytest.mark.parametrize("sql, names", [
    ("insert INTO\n\tTable `Db`.`T` select 1", ["db.t"]), ("INSERT INTO t2 VALUES (1)", ["t2"]), ("INSERT OVERWRITE TABLE x.y PARTITION (d)", ["x.y"]),
    ("CREATE TEMPORARY EXTERNAL TABLE IF NOT EXISTS a AS SELECT 1", ["a"]), ("create table b(x int)", ["b"]), ("INSERT INTO tables SELECT 1", ["tables"]),
    ("INSERT INTO TABLE (x)", []), ("-- INSERT INTO a\nSELECT 'create table b'", []), ("INSERT OVERWRITE DIRECTORY 'd' SELECT 1", []), ("reinsert into q", [])])
def test_written_names(spark, sql, names):
    assert spark.createDataFrame([(sql,)], "q string").select(named_after(F.col("q"), WRITTEN)).first()[0] == names


def test_all_paths_are_found_and_cycles_end(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(20)] + [(20, 5)] + [(rng.randint(30, 45), rng.randint(30, 45)) for _ in range(25)]
    got = {tuple(r) for r in reachable(spark.createDataFrame(edges, "start int, end int")).collect()}
    expected = set(edges)
    while more := {(a, d) for a, b in expected for c, d in edges if b == c} - expected:
        expected |= more
    assert got == expected


def test_lineage_and_what_building_cost(spark):
    # Made-up statements: b from a, c from b and x, a loop of p and q, and a table that is only read.
    sql = {"1": "INSERT INTO b SELECT * FROM a", "2": "CREATE TABLE c AS SELECT * FROM b JOIN x", "3": "INSERT INTO p SELECT * FROM q",
           "4": "INSERT INTO q SELECT * FROM p", "5": "SELECT * FROM only", "6": "INSERT INTO TABLE b SELECT * FROM a", "7": None, "8": "FROM a INSERT INTO b SELECT 1 INSERT INTO c SELECT 2"}
    docs = [(i, q, None, None, [f"job{i}"], None) for i, q in sql.items()] + [(f"job{i}", None, 10 ** (int(i) - 1), 1, None, None) for i in sql]
    got = {r["table_name"]: tuple(r)[1:] for r in table_lineage(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], BLOBS)).collect()}
    cost = lambda *ids: sum(10 ** (i - 1) for i in ids)
    none = ([], 0, 0, 0)
    assert got == {"a": none, "x": none, "only": none, "b": (["a"], 3, cost(1, 6, 8), 3), "c": (["a", "b", "x"], 4, cost(1, 2, 6, 8), 4),
                   "p": (["q"], 2, cost(3, 4), 2), "q": (["p"], 2, cost(3, 4), 2)}


def test_feather_files_hold_a_snapshot(spark, sf0001, scratch):
    got = storage.feather_snapshot(spark, sf0001, run_ts=7, out=scratch)
    plain = storage.fs_snapshot(spark, sf0001, run_ts=7)
    text = lambda rows: Counter(tuple(str(v) for v in r) for r in rows)
    assert text(got.drop("part").collect()) == text(plain.collect())
    names = sorted(os.listdir(scratch))
    assert {r["part"] for r in got.select("part").distinct().collect()} == set(range(len(names)))
    assert names == sorted(f"fsimage-7-{n}.feather" for n in range(len(names)))
    assert pyarrow.feather.read_table(f"{scratch}/{names[0]}").num_columns == 8
    with pytest.raises(FileExistsError):
        storage.feather_snapshot(spark, sf0001, run_ts=7, out=scratch)
    storage.feather_snapshot(spark, sf0001, run_ts=77, out=scratch)
    assert set(names) < set(os.listdir(scratch))


def test_a_failed_run_leaves_no_files(spark, scratch):
    rows = spark.range(0, 4000, 1, 4).select(F.when(F.col("id") == 3999, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("string").alias("v"))
    with pytest.raises(Exception, match="made to fail"):
        feather.write(rows, scratch, "run")
    assert os.listdir(scratch) == []
    feather.write(spark.createDataFrame([], "v string"), scratch, "run")
    assert feather.read(spark, scratch, "run", rows.schema).count() == 0


@pytest.mark.parametrize("sql, template", [
    ("SELECT a FROM t1 WHERE d = '2026-10-01' AND v IN (1, 2)", "select a from t1 where d = ? and v in (?)"),
    ("  Select\t*\nfrom `T` -- it's 5\n where x>.5e3 and y = \"a\\\"b\" /* 'z */", "select * from `t` where x>? and y = ?"),
    ("IN ('a','b' , 3,4.0)", "in (?)"), ("a.1b c1 _2 1a.b $3 É", "a.1b c1 _2 ? $? É"), ("x = 'open", "x = ?"), ("?, 1", "?"), ("", "")])
def test_templates_of_queries(spark, sql, template):
    assert spark.createDataFrame([(sql,)], "q string").select(query_template(F.col("q"))).first()[0] == template
