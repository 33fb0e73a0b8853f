"""Reports over the all-types extract, checked against per-type jobs and plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from fleetlens.params import TimeWindow
from fleetlens.plans import apps
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table folder")
    return path


def test_all_types_scores_equal_per_type_scores(spark, folder):
    together = {(r["app_type"], r["id"]): r for r in apps.tuning_candidates_all_types(spark, folder).collect()}
    alone = {}
    for app_type in (0, 1, 2, 15):
        for r in apps.tuning_candidates(spark, folder, app_type=app_type).collect():
            alone[(app_type, r["id"])] = r
    assert together.keys() == alone.keys()
    for key, r in together.items():
        assert r["position"] == alone[key]["position"] and r["score"] == alone[key]["score"], key


def test_top_candidates_per_user(spark, folder):
    scored = apps.tuning_candidates_all_types(spark, folder).collect()
    by_user = defaultdict(list)
    for r in scored:
        by_user[r["user"]].append(r)
    want = set()
    for user, rows in by_user.items():
        rows.sort(key=lambda r: (-r["score"], r["app_type"], r["id"]))
        want |= {(user, i + 1, r["app_type"], r["id"]) for i, r in enumerate(rows[:3])}
    got = {(r["user"], r["rank"], r["app_type"], r["id"]) for r in apps.top_candidates_per_user(spark, folder).collect()}
    assert got == want


def test_queue_app_usage(spark, folder):
    rows = apps.extract_all_types(spark, folder).collect()
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        w = want[(r["app_type"], r["queue"])]
        w[0] += 1
        w[1] += len(r["recommendations"])
        w[2] += r["memorySeconds"]
        w[3] += r["vcoreSeconds"]
        costly = r["duration"] >= 180_000 and (r["vcoreSeconds"] >= 10_000 or r["memorySeconds"] >= 1_000_000)
        w[4] += int(costly)
    got = {(r["app_type"], r["queue"]): [r["apps"], r["recommendations"], r["memorySeconds"], r["vcoreSeconds"],
                                         r["candidates"]] for r in apps.queue_app_usage(spark, folder).collect()}
    assert got == dict(want)


def _keyed(df):
    return {(r["app_type"], r["id"]): r.asDict(recursive=True) for r in df.collect()}


def test_upsert_replaces_whole_rows_and_repeats_cleanly(spark, folder, scratch):
    window = TimeWindow.resolve()
    previous = TimeWindow.resolve(end=window.start, days=30)
    old = apps.extract_all_types(spark, folder, start=previous.start, end=previous.end)
    new = apps.extract_all_types(spark, folder, start=window.start, end=window.end)
    table = os.path.join(scratch, "apps")
    apps.upsert_extract(spark, table, old)
    once = _keyed(apps.upsert_extract(spark, table, new))
    want = {k: {c: v[c] for c in apps.UPSERT_COLUMNS} for k, v in _keyed(old).items()}
    want.update({k: {c: v[c] for c in apps.UPSERT_COLUMNS} for k, v in _keyed(new).items()})
    assert once == want
    twice = _keyed(apps.upsert_extract(spark, table, new))
    assert twice == once
