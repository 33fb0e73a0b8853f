"""Column helpers on small hand-made rows: CDF, sizes, numeric text, blobs, positions, headers."""

from __future__ import annotations

import base64
import gzip
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.blobs import inflate_base64_gzip
from fleetlens.functions.json_text import last_of_each_key, strict_json
from fleetlens.functions.numeric_text import decimal_text_to_long, is_decimal_text
from fleetlens.functions.ranking import with_position
from fleetlens.functions.sizes import readable_size
from fleetlens.functions.stats import normal_cdf, normal_cdf_py
from fleetlens.operators.reshape import nested_to_wide, wide_to_long


def test_normal_cdf_close_to_erfc(spark):
    zs = [x / 4.0 for x in range(-32, 33)]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select("z", normal_cdf(F.col("z")).alias("p")).collect()
    for r in got:
        exact = 0.5 * math.erfc(-r["z"] / math.sqrt(2.0))
        assert abs(r["p"] - exact) < 1e-7
        assert abs(normal_cdf_py(r["z"]) - exact) < 1e-7


@pytest.mark.parametrize("value, text", [
    (0, "0B"), (1, "1.0 B"), (1023, "1023.0 B"), (1024, "1.0 KB"), (1152, "1.12 KB"),
    (1048575, "1024.0 KB"), (1048576, "1.0 MB"), (5 * 1024**4, "5.0 TB"), (-2048, "-2.0 KB"), (0.5, "0.5 B"),
    (None, None),
])
def test_readable_size(spark, value, text):
    df = spark.createDataFrame([(None if value is None else float(value),)], "v double")
    assert df.select(readable_size(F.col("v"))).first()[0] == text


@pytest.mark.parametrize("text, number", [
    ("490.9", 490), ("-3.7", -3), ("1e3", 1000), (" 12 ", 12), ("9223372036854775807", 9223372036854775807),
    ("abc", None), ("", None), ("NaN", None), ("Infinity", None), ("1d", None), (None, None), (".5", 0),
])
def test_decimal_text_to_long(spark, text, number):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(decimal_text_to_long(F.col("t")).alias("n"), is_decimal_text(F.col("t")).alias("ok")).first()
    assert row["n"] == number
    assert row["ok"] is (number is not None)


def test_inflate_base64_gzip(spark):
    # Blob texts made up for the test: one valid, one with a gzip-like prefix but bad
    # bytes, one plain JSON and one null.
    encoded = base64.b64encode(gzip.compress('{"k": "vé"}'.encode("utf-8"))).decode("ascii")
    rows = [(encoded,), ("H4sIAAAA!!",), ('{"k": 1}',), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(inflate_base64_gzip(F.col("t"))).collect()]
    assert got == ['{"k": "vé"}', None, None, None]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_with_position_is_consecutive_and_partition_independent(spark, partitions):
    rng = random.Random(7)
    rows = [(f"id{i:04d}", rng.choice(["a", "b", "c"]), rng.choice([None, 1.0, 2.0, 2.0, 3.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, g string, x double").repartition(partitions)
    got = with_position(df, [F.col("x").desc_nulls_last(), F.col("id").asc()], within=["g"]).collect()
    for g in ("a", "b", "c"):
        mine = [r for r in rows if r[1] == g]
        mine.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0]))
        want = {r[0]: i + 1 for i, r in enumerate(mine)}
        assert {r["id"]: r["position"] for r in got if r["g"] == g} == want


def test_with_position_on_empty_input(spark):
    df = spark.createDataFrame([], "id string, x double")
    assert with_position(df, [F.col("x").desc(), F.col("id")]).count() == 0


def test_wide_to_long_header_kinds(spark):
    wide = spark.createDataFrame([("r1", "1", "n1", "t1;t2", "m0", "v")],
                                 "row_id string, id string, `notes[1]` string, `*tags` string, `*m[0]` string, `a b` string")
    got = {r["header"]: (r["kind"], r["key"], r["idx"], r["value"]) for r in wide_to_long(wide).collect()}
    assert got == {
        "id": ("key", "id", None, "1"),
        "notes[1]": ("compound_list", "notes", 1, "n1"),
        "*tags": ("simple_list", "tags", None, "t1;t2"),
        "*m[0]": ("compound_simple_list", "m", 0, "m0"),
        "a b": (None, None, None, "v"),
    }


def test_nested_to_wide_round_trip(spark):
    rows = [("a", ["x", "y"], [{"k": "1 2"}], 3), ("b", [], [{"k": "3"}, {"k": "4"}], None)]
    df = spark.createDataFrame(rows, "id string, tags array<string>, notes array<struct<k:string>>, n int")
    wide = nested_to_wide(df)
    assert wide.columns == ["row_id", "*tags", "notes", "n"]
    cells = {(r["row_id"], r["header"]): r["value"] for r in wide_to_long(wide).collect()}
    assert cells[("a", "*tags")] == "x;y" and cells[("b", "notes")] == '[{"k":"3"},{"k":"4"}]'
    assert ("b", "n") not in cells


@pytest.mark.parametrize("text", [
    '{"a": 5}]', '{"a": 5}] trailing', '{"a": 5}, {"a": 6}', '{"a": 5}, {"_end": "1"}]', '{"a": 5} x', "{'a': 5}", '{"a": NaN}', '{"a": 5', "[1]", "5", "", "null"])
def test_text_that_is_not_one_json_object(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        strict_json(F.col("t"), "map<string,string>"), strict_json(F.col("t"), "struct<a: int>"), strict_json(F.col("t"), "map<string,variant>")).first()
    assert list(row) == [None] * 3


def test_json_objects_and_the_last_of_repeated_keys(spark):
    rows = spark.createDataFrame([(' {"a": 5, "b": {"c": "]"}, "a": 6}\n',), ("{}",), (None,)], "t string")
    got = [tuple(r) for r in rows.select(last_of_each_key(strict_json(F.col("t"), "map<string,string>")), strict_json(F.col("t"), "struct<a: int>")["a"]).collect()]
    assert got == [({"a": "6", "b": '{"c":"]"}'}, 6), ({}, None), (None, None)]


def test_positions_within_groups_count_null_as_a_group(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 1), ("a", 0)], "g string, n int")
    assert sorted((r["g"] or "", r["n"], r["position"]) for r in with_position(rows, [F.col("n")], within=["g"]).collect()) == [
        ("", 1, 1), ("", 2, 2), ("a", 0, 1), ("a", 1, 2)]
