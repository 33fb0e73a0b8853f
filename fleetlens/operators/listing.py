"""File-system listings: typed snapshots with project, tenant and tenant-root flag.

Every step is a row-local projection except the per-tenant totals, whose partial
aggregation keeps a project holding most files from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric_text import decimal_text_to_long, is_decimal_text

SNAPSHOT_COLUMNS = ["Path", "FileSize", "NSQUOTA", "DSQUOTA", "is_parent", "project", "tenant", "date"]


def valid_size(listing: DataFrame) -> DataFrame:
    """Rows whose FileSize is a finite decimal number."""
    return listing.filter(is_decimal_text(F.col("FileSize")))


def listing_rejects(listing: DataFrame) -> DataFrame:
    """Rows a snapshot drops because FileSize is not a finite number, as given."""
    return listing.filter(~is_decimal_text(F.col("FileSize"))).select("Path", "FileSize")


def fs_snapshot(listing: DataFrame, run_ts: int) -> DataFrame:
    """Typed snapshot: integer size and quotas, owners from the path and the run time as ``date``.

    project and tenant are the second and third of at most four '/'-separated pieces;
    a path is a tenant root when it has exactly two components other than '' and '.'.
    """
    pieces = F.split(F.col("Path"), "/", 4)
    components = F.filter(F.split(F.col("Path"), "/"), lambda c: (c != "") & (c != "."))
    return valid_size(listing).select(
        "Path",
        decimal_text_to_long(F.col("FileSize")).alias("FileSize"),
        decimal_text_to_long(F.col("NSQUOTA")).alias("NSQUOTA"),
        decimal_text_to_long(F.col("DSQUOTA")).alias("DSQUOTA"),
        (F.size(components) == 2).alias("is_parent"),
        F.get(pieces, 1).alias("project"),
        F.get(pieces, 2).alias("tenant"),
        F.lit(int(run_ts)).cast("bigint").alias("date"),
    )


def storage_by_tenant(snapshot: DataFrame) -> DataFrame:
    """Paths, non-empty files and bytes per (project, tenant)."""
    return snapshot.groupBy("project", "tenant").agg(
        F.count(F.lit(1)).alias("paths"),
        F.count(F.when(F.col("FileSize") > 0, 1)).alias("files"),
        F.coalesce(F.sum("FileSize"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def tenant_quota_usage(snapshot: DataFrame) -> DataFrame:
    """Each tenant root's quotas against the names and bytes listed under its (project, tenant)."""
    totals = storage_by_tenant(snapshot).select("project", "tenant", F.col("paths").alias("names"), "bytes")
    roots = snapshot.filter(F.col("is_parent")).select("Path", "project", "tenant", "NSQUOTA", "DSQUOTA")
    same = roots["project"].eqNullSafe(totals["project"]) & roots["tenant"].eqNullSafe(totals["tenant"])
    joined = roots.join(totals, same, "left")
    return joined.select(
        "Path", roots["project"], roots["tenant"], "NSQUOTA", "DSQUOTA",
        F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.when(F.col("DSQUOTA") > 0, F.col("bytes") / F.col("DSQUOTA")).alias("space_share"),
        F.when(F.col("NSQUOTA") > 0, F.col("names") / F.col("NSQUOTA")).alias("name_share"),
    )


def tenant_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change in bytes and paths of each (project, tenant) between two snapshots, against its quotas.

    A tenant that one snapshot lacks counts 0 there. Quotas are the smallest positive ones of
    the tenant's roots in the later snapshot.
    """
    sides = before.select("project", "tenant", "FileSize", F.lit(0).alias("later"), "is_parent", "DSQUOTA", "NSQUOTA").unionByName(
        after.select("project", "tenant", "FileSize", F.lit(1).alias("later"), "is_parent", "DSQUOTA", "NSQUOTA"))

    def total(value, later: int):
        return F.coalesce(F.sum(F.when(F.col("later") == later, value)), F.lit(0)).cast("bigint")

    def quota(name: str):
        return F.min(F.when((F.col("later") == 1) & F.col("is_parent") & (F.col(name) > 0), F.col(name))).alias(name)

    sums = sides.groupBy("project", "tenant").agg(
        total(F.col("FileSize"), 0).alias("bytes_before"), total(F.col("FileSize"), 1).alias("bytes_after"),
        total(F.lit(1), 0).alias("paths_before"), total(F.lit(1), 1).alias("paths_after"), quota("DSQUOTA"), quota("NSQUOTA"))
    grown = sums.withColumns({n: F.col(f"{n[:5]}_after") - F.col(f"{n[:5]}_before") for n in ("bytes_change", "paths_change")})
    return grown.select(
        "project", "tenant", "bytes_before", "bytes_after", "bytes_change", "paths_before", "paths_after", "paths_change", "DSQUOTA", "NSQUOTA",
        (F.col("bytes_change") / F.col("DSQUOTA")).alias("space_growth"), (F.col("paths_change") / F.col("NSQUOTA")).alias("name_growth"))


def directory_usage(listing: DataFrame) -> DataFrame:
    """Files, bytes and files smaller than a block anywhere below every directory, the root included.

    Rows are first summed by the directory that holds them, so only one row per directory and
    task is repeated for each of its ancestors.
    """
    parts = F.filter(F.split("Path", "/"), lambda c: (c != "") & (c != "."))
    size, block = decimal_text_to_long(F.col("FileSize")), F.trim("PreferredBlockSize").try_cast("double")
    rows = valid_size(listing).select(
        parts.alias("parts"), F.coalesce(F.startswith("Permission", F.lit("d")), F.lit(False)).alias("is_dir"), size.alias("size"),
        F.coalesce(is_decimal_text(F.col("PreferredBlockSize")) & (size < block), F.lit(False)).alias("small"))
    held = rows.filter(F.col("is_dir") | (F.size("parts") > 0)).select(
        F.when(F.col("is_dir"), F.col("parts")).otherwise(F.slice("parts", 1, F.greatest(F.size("parts") - 1, F.lit(0)))).alias("parts"),
        (~F.col("is_dir")).cast("bigint").alias("files"), F.when(F.col("is_dir"), 0).otherwise(F.col("size")).alias("bytes"),
        (~F.col("is_dir") & F.col("small")).cast("bigint").alias("small_files"))
    sums = lambda: [F.sum(c).cast("bigint").alias(c) for c in ("files", "bytes", "small_files")]
    below = held.groupBy("parts").agg(*sums()).select("*", F.explode(F.sequence(F.lit(0), F.size("parts"))).alias("depth"))
    named = below.withColumn("directory", F.concat(F.lit("/"), F.array_join(F.slice("parts", 1, F.col("depth")), "/")))
    return named.groupBy("directory", "depth").agg(*sums())


def cold_storage(listing: DataFrame, as_of: datetime, limits: Sequence[int]) -> DataFrame:
    """Files and bytes of each (project, tenant) by the greatest of ``limits`` in days that passed since their last access.

    Files used less than the first limit before ``as_of``, or after it, have 0 idle days; those whose
    access time isn't a time have null. Stored bytes count every replica.
    """
    pieces = F.split(F.col("Path"), "/", 4)
    read = F.when(F.col("AccessTime").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"), F.try_to_timestamp("AccessTime", F.lit("yyyy-MM-dd HH:mm")))
    idle = F.unix_seconds(F.lit(as_of)) - F.unix_seconds(read)
    days = F.when(idle.isNotNull(), F.lit(0))
    for limit in sorted(limits):
        days = F.when(idle >= limit * 86400, F.lit(limit)).otherwise(days)
    copies = F.coalesce(F.when(F.trim("Replication").rlike("^[+-]?[0-9]+$"), F.trim("Replication").try_cast("bigint")), F.lit(1))
    files = valid_size(listing).filter(~F.startswith("Permission", F.lit("d"))).select(
        F.get(pieces, 1).alias("project"), F.get(pieces, 2).alias("tenant"), days.cast("int").alias("idle_days"),
        decimal_text_to_long(F.col("FileSize")).alias("size"), copies.alias("copies"))
    return files.groupBy("project", "tenant", "idle_days").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum(F.col("size") * F.col("copies")).alias("stored_bytes"))
