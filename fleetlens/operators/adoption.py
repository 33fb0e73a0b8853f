"""Whether recommended Spark settings were used in a job's next run, and what that did to its run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import with_position

JOB = ["user", "app_name"]


def newest_recommendations(entries: DataFrame) -> DataFrame:
    """The recommended value of the newest entry of each app and setting (id, conf, recommended)."""
    newest = F.struct("created_at", "seq", -F.col("ordinal"))
    return entries.groupBy(F.col("entity_id").alias("id"), F.col("conf").alias("setting")).agg(
        F.max_by("recommendedValue", newest).alias("recommended")).filter(F.col("recommended").isNotNull())


def runs_with_next(dedup: DataFrame, settings: DataFrame) -> DataFrame:
    """Each run that has a next run of the same user and app name, with settings and duration of both.

    Runs are numbered in one distributed sort and joined to the number that follows, so a job
    with very many runs stays split over tasks.
    """
    runs = (
        dedup.select("id", "user", "startTime", "duration")
        .join(settings.select("id", "conf", F.col("conf")["spark.app.name"].alias("app_name")), "id")
        .filter(F.col("user").isNotNull() & F.col("startTime").isNotNull() & F.col("app_name").isNotNull())
    )
    placed = with_position(runs, [F.col(c).asc() for c in (*JOB, "startTime", "id")])
    following = placed.select((F.col("position") - 1).alias("position"), *JOB, F.col("conf").alias("next_conf"), F.col("duration").alias("next_duration"))
    return placed.join(following, ["position", *JOB]).select("id", "conf", "duration", "next_conf", "next_duration")


def recommendation_adoption(runs: DataFrame, recommended: DataFrame) -> DataFrame:
    """Per setting, how often the next run used the recommended value, and next run time over own run time.

    Runs that already had the value, or whose next run doesn't show the setting, are no cases.
    """
    cases = (
        runs.join(recommended, "id")
        .withColumns({"own": F.col("conf")[F.col("setting")], "next": F.col("next_conf")[F.col("setting")]})
        .filter(F.map_contains_key("next_conf", F.col("setting")) & ~F.col("own").eqNullSafe(F.col("recommended")))
        .withColumn("adopted", F.col("next").eqNullSafe(F.col("recommended")))
    )
    timed = F.col("duration").isNotNull() & F.col("next_duration").isNotNull()

    def time_ratio(kept):
        total = lambda c: F.sum(F.when(kept & timed, F.col(c)))
        return F.when(total("duration") != 0, total("next_duration") / total("duration"))

    return cases.groupBy(F.col("setting").alias("conf")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if("adopted").alias("adopted"),
        (F.count_if("adopted") / F.count(F.lit(1))).alias("adopted_share"),
        time_ratio(F.col("adopted")).alias("time_adopted"), time_ratio(~F.col("adopted")).alias("time_other"))
