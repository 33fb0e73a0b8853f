"""Long histories of host samples: stored usage summaries, reporting gaps, unusual hours and lasting shifts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ordered import neighbours, sorted_slices
from fleetlens.operators.capacity import PERCENTILES, distinct_samples
from fleetlens.streaming.tables import KeyedTable

SERIES = ["host", "resource"]
# A sketch of this size ranks values to within about 0.3 % of their number.
SKETCH_SIZE = 1000


def daily_summaries(samples: DataFrame) -> DataFrame:
    """One mergeable summary of the used values per host, resource and UTC day: a quantile sketch, their number and maximum.

    Identical repeated samples count once; days without a known use have no summary.
    """
    rows = distinct_samples(samples).filter(F.col("used").isNotNull())
    return rows.groupBy(*SERIES, F.to_date("ts").alias("day")).agg(
        F.kll_sketch_agg_double("used", F.lit(SKETCH_SIZE)).alias("sketch"), F.count(F.lit(1)).alias("samples"), F.max("used").alias("top"))


def summary_table(spark, path: str) -> KeyedTable:
    """The stored summaries at ``path``. Adding days, or correcting them, leaves all other days as they are."""
    return KeyedTable(spark, path, [*SERIES, "day"])


def percentiles_of_summaries(summaries: DataFrame, end: dt.date, windows: Sequence[int]) -> DataFrame:
    """Percentiles of the used values of the last ``windows`` days before ``end``, from daily summaries alone.

    Each is a value of the window whose rank is within 1 % of the percentile's; p100 is the exact maximum.
    """
    age = F.date_diff(F.lit(end), "day")
    rows = summaries.filter((age > 0) & (age <= max(windows))).withColumn("days", F.explode(F.array(*[F.lit(d) for d in sorted(windows)]))).filter(age <= F.col("days"))
    merged = rows.groupBy(*SERIES, "days").agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.sum("samples").alias("samples"), F.max("top").alias("p100"))
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES if p < 100]
    return merged.select(*SERIES, "days", "samples", *at, "p100")


def reporting_spans(samples: DataFrame, max_gap: float) -> DataFrame:
    """When each series reported without a break of more than ``max_gap`` seconds, and how long it was silent after that.

    Every distinct time counts as reported, whether or not its use is known.
    """
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / 1e6
    reported = sorted_slices(samples.select(*SERIES, "ts").distinct(), SERIES, ["ts"])
    near = neighbours(reported, SERIES, ["ts"], F.col("ts"))
    begins = F.col("before").isNull() | (seconds(F.col("before"), F.col("ts")) > max_gap)
    opened = near.select("slice", *SERIES, "ts", F.col("after").alias("next"), F.when(begins, F.col("ts")).alias("begin"))
    # A sample belongs to the span that began last, at it or before it.
    placed = neighbours(opened, SERIES, ["ts"], F.col("begin")).withColumn("span_start", F.coalesce("begin", "before"))
    spans = placed.groupBy(*SERIES, "span_start").agg(F.max("ts").alias("span_end"), F.count(F.lit(1)).alias("samples"), F.max_by("next", "ts").alias("next"))
    # The next sample after a span's last one begins the next span.
    return spans.select(*SERIES, "span_start", "span_end", "samples", seconds(F.col("span_end"), F.col("next")).alias("gap_seconds"))


def unusual_hours(hourly: DataFrame, threshold: float) -> DataFrame:
    """Hours in which a host used more than usual by over ``threshold`` times its spread.

    Usual is the median of the same hour of the week, spread the median distance from it over all hours
    of the series. ``hourly`` has one row per host, resource and UTC hour, which bounds the rows of a series.
    Rows without a host, resource or hour are left out.
    """
    known = hourly.select(*SERIES, "hour", "used", "capacity").filter(" AND ".join(f"{c} IS NOT NULL" for c in [*SERIES, "hour", "used"]))
    week = Window.partitionBy(*SERIES, F.weekday("hour"), F.hour("hour"))
    # Both medians are taken within a series, so its hours are brought together once.
    judged = known.repartition(*SERIES).withColumn("usual", F.median("used").over(week)).withColumn(
        "spread", F.median(F.abs(F.col("used") - F.col("usual"))).over(Window.partitionBy(*SERIES)))
    limit = F.col("usual") + threshold * F.col("spread")
    return judged.filter(F.col("used") - limit > 1e-9 * F.greatest(F.abs("used"), F.abs(limit)))


def best_segments(x: np.ndarray, y: np.ndarray, least: int, penalty: float) -> list[tuple[int, int]]:
    """Cut points that minimise the squared distances from each segment's own line, plus ``penalty`` a segment.

    ``x`` ascends. Segments have at least ``least`` points; fewer points than that are one segment. Ties go to
    fewer segments. Prefix sums give the distances of all segments that end at a point at once.
    """
    n = len(x)
    if n < 2 * least:
        return [(0, n)]
    x, y = x - x.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]
    best = [(0.0, 0, 0)] + [(np.inf, 0, 0)] * n  # total, segments, start of the last one
    totals, counts = np.full(n + 1, np.inf), np.zeros(n + 1)
    totals[0] = 0.0
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        m = end - starts
        sx, sy, sxx, sxy, syy = (s[end] - s[starts] for s in sums)
        vx, vy, c = sxx - sx * sx / m, syy - sy * sy / m, sxy - sx * sy / m
        total = totals[starts] + np.maximum(0.0, vy - c * c / vx) + penalty
        near = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min()))) if np.isfinite(total.min()) else np.zeros(0, int)
        if len(near):
            start = int(near[counts[near].argmin()])
            best[end] = (float(total[start]), int(counts[start]) + 1, start)
            totals[end], counts[end] = best[end][:2]
    cuts, end = [], n
    while end:
        cuts.append((best[end][2], end))
        end = best[end][2]
    return cuts[::-1]


def utilization_shifts(daily: DataFrame, min_days: int, penalty: float) -> DataFrame:
    """Segments of each cluster's daily utilization, with their level, slope and the jump from the one before.

    ``daily`` has cluster, resource, day, x (the day's number) and y (percent); a task holds the days of
    one cluster and resource. Series of a single day are left out.
    """
    if min_days < 2:
        raise ValueError("a line needs at least two days")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("x", ignore_index=True)
        x, y = series["x"].to_numpy(float), series["y"].to_numpy(float)
        rows, line = [], None
        for number, (a, b) in enumerate(best_segments(x, y, min_days, penalty) if len(x) > 1 else [], 1):
            mid, level = x[a:b].mean(), y[a:b].mean()
            slope = float(((x[a:b] - mid) * (y[a:b] - level)).sum() / ((x[a:b] - mid) ** 2).sum())
            first = level + slope * (x[a] - mid)
            jump = None if line is None else first - (line[1] + line[2] * (x[a] - line[0]))
            rows.append((series["cluster"][0], series["resource"][0], number, series["day"][a], series["day"][b - 1], b - a, level, slope, jump))
            line = (mid, level, slope)
        return pd.DataFrame(rows, columns=["cluster", "resource", "segment", "first_day", "last_day", "days", "level", "slope", "jump"]).astype({"jump": "float64"})

    schema = "cluster string, resource string, segment int, first_day date, last_day date, days long, level double, slope double, jump double"
    found = daily.groupBy("cluster", "resource").applyInPandas(cut, schema)
    return found.withColumn("jump", F.nanvl("jump", F.lit(None).cast("double")))
