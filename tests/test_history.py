"""Jobs over long host histories against brute-force versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.ordered import neighbours, sorted_slices
from fleetlens.operators import history
from fleetlens.operators import reports as rep
from fleetlens.plans import capacity

START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
SAMPLES = "host string, resource string, ts timestamp, capacity double, used double"
WINDOWS = (7, 30, 90)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_neighbours_over_slice_ends(spark):
    rng = random.Random(2)
    rows = [(k, n, rng.choice([None, None, n])) for k, size in (("busy", 400), ("b", 3), ("c", 1)) for n in range(size)]
    # So few rows come in one slice; cut by hand, the busy series reaches over eight.
    slices = sorted_slices(spark.createDataFrame(rows, "k string, n int, v int"), ["k"], ["n"]).withColumn("slice", F.floor(F.col("n") / 50))
    got = {(r["k"], r["n"]): (r["before"], r["after"]) for r in neighbours(slices, ["k"], ["n"], F.col("v")).collect()}
    for k, n, _ in rows:
        known = [v for kk, _, v in rows if kk == k and v is not None]
        assert got[k, n] == (max((v for v in known if v < n), default=None), min((v for v in known if v > n), default=None))


@pytest.mark.parametrize("size", [1, 5, 900, 60_000])
def test_stored_summaries_answer_every_window(spark, scratch, size):
    rng = np.random.default_rng(size)
    end = dt.date(2026, 12, 31)
    ages = rng.integers(1, 100, size)
    values = np.round(rng.lognormal(3, 1, size), 1)
    rows = [("h", "CPU", dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc) - dt.timedelta(days=int(a), microseconds=-i), 9.0, float(v)) for i, (a, v) in enumerate(zip(ages, values))]
    rows += rows[:3] + [("h", "CPU", rows[0][2], 9.0, None), ("h", "CPU", dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc), 9.0, 1e9)]
    samples = spark.createDataFrame(rows, SAMPLES)
    table = history.summary_table(spark, f"{scratch}/days")
    recent = F.to_date("ts") >= F.lit(end) - F.make_interval(days=F.lit(20))
    table.upsert(history.daily_summaries(samples.filter(~recent)))
    before = set(table.versions())
    table.upsert(history.daily_summaries(samples.filter(recent)))  # adds days and leaves the others
    assert len(set(table.versions()) - before) == 1
    got = {r["days"]: r for r in history.percentiles_of_summaries(table.read(), end, WINDOWS).collect()}
    for days in WINDOWS:
        own = np.sort(values[ages <= days])
        assert (days in got) == bool(len(own))
        if not len(own):
            continue
        row, n = got[days], len(own)
        assert row["samples"] == n and row["p100"] == own[-1]
        found = [row[f"p{p}"] for p in (80, 85, 90, 95, 99, 100)]
        assert found == sorted(found)
        for p, v in zip((80, 85, 90, 95, 99), found):
            low, high = np.searchsorted(own, v, "left") + 1, np.searchsorted(own, v, "right")
            assert v in own and low - max(1, n / 100) <= p / 100 * n <= high + max(1, n / 100)


@pytest.mark.parametrize("max_gap", [0.5, 60, 100.25])
def test_reporting_spans(spark, max_gap):
    rng = random.Random(6)
    times = {h: sorted({round(sum(rng.choices([1, 60, 61, 100.25, 5000], k=3)), 2) * i for i in range(n)}) for h, n in (("a", 200), ("b", 1), ("c", 2))}
    rows = [(h, "CPU", at(t), 1.0, None if i % 3 else 1.0) for h, ts in times.items() for i, t in enumerate(ts)]
    rng.shuffle(rows)
    got = Counter((r["host"], *tuple(r)[2:]) for r in history.reporting_spans(spark.createDataFrame(rows + rows[:20], SAMPLES), max_gap).collect())
    naive = lambda t: at(t).replace(tzinfo=None)
    expected = Counter()
    for h, ts in times.items():
        spans = [[ts[0]]]
        for a, b in itertools.pairwise(ts):
            spans[-1].append(b) if round(b - a, 6) <= max_gap else spans.append([b])
        following = [s[0] for s in spans[1:]] + [None]
        expected.update((h, naive(s[0]), naive(s[-1]), len(s), None if n is None else round(n - s[-1], 6)) for s, n in zip(spans, following))
    assert got == expected


@pytest.mark.parametrize("tolerance", [0, 7, 3600])
def test_memory_is_paired_with_the_nearest_total(spark, tolerance):
    rng = random.Random(tolerance)
    points = [(h, "memory", s, at(rng.randint(0, 9000) if h == "a" else rng.randint(0, 30)), rng.choice([None, 1.0, 2.0, 5.0]))
              for h, n in (("a", 150), ("b", 20)) for s in (0, 1) for _ in range(n)]
    points += [("c", "memory", 0, at(5), 1.0), ("a", "cpu", 1, at(5), 7.0), ("a", "memory", 2, at(5), 7.0)]
    got = {(r["host"], r["ts"]): (r["used"], r["total_ts"], r["total"]) for r in
           rep.nearest_memory_pairs(spark.createDataFrame(points, "host string, resource string, series int, ts timestamp, value double"), tolerance).collect()}
    means: dict = {}
    for h, resource, s, t, v in points:
        if resource == "memory" and v is not None:
            means.setdefault((h, s), {}).setdefault(t.replace(tzinfo=None), []).append(v)
    expected = {}
    for (h, s), series in means.items():
        for t, values in series.items() if s == 0 else ():
            near = min(((abs(u - t), u) for u in means.get((h, 1), {})), default=None)
            if near and near[0].total_seconds() <= tolerance:
                expected[h, t] = (np.mean(values), near[1], np.mean(means[h, 1][near[1]]))
    rounded = lambda pairs: {k: (round(a, 9), b, round(c, 9)) for k, (a, b, c) in pairs.items()}
    assert rounded(got) == rounded(expected)


def test_odd_peaks_are_listed_but_weekly_ones_are_not(spark):
    rows = []
    for hour in range(24 * 35):
        nightly = 50.0 if hour % 24 == 2 else 0.0
        odd = 30.0 if hour in (100, 500) else -8.0 if hour == 300 else 0.0
        rows.append(("h", "CPU", at(3600 * hour), 64.0, 10.0 + hour % 3 * 0.5 + nightly + odd))
    rows.append(("h", "CPU", at(3600 * 24 * 36), 64.0, None))
    hourly = spark.createDataFrame(rows, SAMPLES).withColumnRenamed("ts", "hour")
    got = [r["hour"] for r in history.unusual_hours(hourly, 5).orderBy("hour").collect()]
    assert got == [at(3600 * h).replace(tzinfo=None) for h in (100, 500)]


def test_unusual_hours_of_odd_rows_are_found_in_one_shuffle(spark):
    """Null keys and values and hours that come twice, made up for the test, against medians taken in plain Python."""
    rng = random.Random(5)
    rows = [(h, r, at(3600 * hour), rng.choice([None, 64.0]), rng.choice([None, 1.0, 1.5, 2.0, 2.5, 30.0]))
            for h in ("a", "b", None) for r in ("CPU", None) for hour in range(0, 24 * 40, 5)]
    rows += rows[:60] + [("a", "CPU", None, 64.0, 900.0), ("one", "CPU", at(0), 64.0, 7.0)]
    found = history.unusual_hours(spark.createDataFrame(rows, SAMPLES).withColumnRenamed("ts", "hour"), 2)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    series, weekly = {}, {}
    known = [r for r in rows if None not in (*r[:3], r[4])]
    for h, r, t, _, used in known:
        weekly.setdefault((h, r, t.weekday(), t.hour), []).append(used)
    usual = {k: statistics.median(v) for k, v in weekly.items()}
    for h, r, t, _, used in known:
        series.setdefault((h, r), []).append(abs(used - usual[h, r, t.weekday(), t.hour]))
    judged = [(h, r, t.replace(tzinfo=None), used, capacity, usual[h, r, t.weekday(), t.hour], statistics.median(series[h, r])) for h, r, t, capacity, used in known]
    expected = [x for x in judged if x[3] > x[5] + 2 * x[6] + 1e-6]
    assert len(expected) > 10
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def plain_cost(x, y):
    if len(x) < 2:
        return 0.0
    line = np.polyfit(x - x[0], y, 1)
    return float(((np.polyval(line, x - x[0]) - y) ** 2).sum())


@pytest.mark.parametrize("seed", range(6))
def test_segments_have_the_least_total(seed):
    rng = np.random.default_rng(seed)
    n, least, penalty = 14, 2 + seed % 3, [0.5, 3.0, 20.0][seed % 3]
    x = np.sort(rng.choice(40, n, replace=False)).astype(float)
    y = np.where(x > 20, 9.0, 0.0) * (seed % 2) + rng.normal(0, 1, n)
    totals = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            bounds = list(itertools.pairwise((0, *cuts, n)))
            if all(b - a >= least for a, b in bounds):
                totals.append((sum(plain_cost(x[a:b], y[a:b]) for a, b in bounds) + penalty * len(bounds), len(bounds), bounds))
    best = min(totals, key=lambda t: (round(t[0], 6), t[1]))
    assert history.best_segments(x, y, least, penalty) == best[2]


def test_planted_shifts_are_found_and_steady_growth_gives_none(spark):
    day = lambda i: dt.date(2026, 10, 1) + dt.timedelta(days=i)
    level = lambda i: 20.0 + (30.0 if i >= 40 else 0.0) + 0.1 * (i % 2)
    rows = [("jump", "CPU", day(i), i, level(i)) for i in range(90)] + [("steady", "CPU", day(i), i, 10 + 0.5 * i) for i in range(90)] + [("one", "CPU", day(0), 0, 5.0)]
    got = history.utilization_shifts(spark.createDataFrame(rows, "cluster string, resource string, day date, x int, y double"), 7, 100).orderBy("cluster", "segment").collect()
    assert [(r["cluster"], r["segment"], r["first_day"], r["days"]) for r in got] == [("jump", 1, day(0), 40), ("jump", 2, day(40), 50), ("steady", 1, day(0), 90)]
    assert got[0]["jump"] is None and abs(got[1]["jump"] - 30) < 0.2 and abs(got[2]["slope"] - 0.5) < 1e-9
    with pytest.raises(ValueError):
        history.utilization_shifts(spark.createDataFrame(rows, "cluster string, resource string, day date, x int, y double"), 1, 100)


def test_shifts_cover_the_days_of_the_forecast(spark, sf001):
    shifts = capacity.utilization_shifts(spark, sf001).groupBy("cluster", "resource").agg(F.sum("days").alias("days"), F.max("last_day").alias("last_day"))
    assert sorted(map(tuple, shifts.collect())) == sorted(tuple(r)[:4] for r in capacity.capacity_forecast(spark, sf001).collect())
