"""File-system listing jobs and cluster document reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import documents as docs
from fleetlens.operators import listing as ls
from fleetlens.params import REPORT_AS_OF
from fleetlens.plans.sqltext import decimal_text_ok, decimal_text_to_long
from fleetlens.session import run_folder
from fleetlens.sources import feather
from fleetlens.sources.files import write_snapshot
from fleetlens.sources.tables import read_table

DEFAULT_RUN_TS = int(REPORT_AS_OF.timestamp())


def fs_snapshot(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS, out: str | None = None,
                overwrite: bool = False) -> DataFrame:
    """Typed listing snapshot with owners and tenant-root flag; optionally written partitioned by run time."""
    snapshot = ls.fs_snapshot(read_table(spark, data_dir, "fs_listing"), run_ts)
    if out is not None:
        write_snapshot(snapshot, out, overwrite)
    return snapshot


def feather_snapshot(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """The typed snapshot written as numbered Feather files under ``out``, and read back from them with the file's number.

    ``is_parent`` is text in these files: True or False. Files of other runs stay as they are, and a run
    whose files are there already is refused.
    """
    snapshot = ls.fs_snapshot(read_table(spark, data_dir, "fs_listing"), run_ts)
    rows = snapshot.withColumn("is_parent", F.initcap(F.col("is_parent").cast("string")))
    folder, name = out or run_folder(spark, "feather"), f"fsimage-{run_ts}"
    feather.write(rows, folder, name)
    return feather.read(spark, folder, name, rows.schema)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows dropped from snapshots because their size is not a number."""
    return ls.listing_rejects(read_table(spark, data_dir, "fs_listing"))


def storage_by_tenant(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Paths, files and bytes per project and tenant of a snapshot."""
    return ls.storage_by_tenant(fs_snapshot(spark, data_dir, run_ts))


def tenant_quota_usage(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Each tenant root's quotas against what is listed under it."""
    return ls.tenant_quota_usage(fs_snapshot(spark, data_dir, run_ts))


def tenant_growth(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """How much each tenant grew between the two stored listings, against its quotas."""
    before, after = (ls.fs_snapshot(read_table(spark, data_dir, t), run_ts) for t in ("fs_listing", "fs_listing_later"))
    return ls.tenant_growth(before, after)


def cold_storage(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, limits: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Files and stored bytes of each tenant by time since last access, to choose data to archive or delete."""
    return ls.cold_storage(read_table(spark, data_dir, "fs_listing"), as_of, limits)


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where space and small files pile up: totals below every directory of the listing."""
    return ls.directory_usage(read_table(spark, data_dir, "fs_listing"))


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest start of the feature-usage documents."""
    return docs.time_coverage(read_table(spark, data_dir, "cluster_docs"))


def cloud_instance_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cloud instance fleet and group documents."""
    return docs.cloud_instance_docs(read_table(spark, data_dir, "cluster_docs"))


# Reference SQL (DuckDB, tables registered as views) for the default parameters.
_SIZE_OK = decimal_text_ok('FileSize')
_SNAPSHOT = (
    f"SELECT Path, {decimal_text_to_long('FileSize')} AS FileSize, {decimal_text_to_long('NSQUOTA')} AS NSQUOTA, "
    f"{decimal_text_to_long('DSQUOTA')} AS DSQUOTA, "
    "len(list_filter(string_split(Path, '/'), lambda x: x <> '' AND x <> '.')) = 2 AS is_parent, "
    "string_split(Path, '/')[2] AS project, "
    "CASE WHEN len(string_split(Path, '/')) >= 3 THEN string_split(Path, '/')[3] END AS tenant, "
    f"CAST({DEFAULT_RUN_TS} AS BIGINT) AS date FROM fs_listing WHERE {_SIZE_OK}"
)

FS_SNAPSHOT_SQL = _SNAPSHOT

LISTING_REJECTS_SQL = f"SELECT Path, FileSize FROM fs_listing WHERE NOT {_SIZE_OK}"

STORAGE_BY_TENANT_SQL = (
    f"WITH s AS ({_SNAPSHOT}) SELECT project, tenant, count(*) AS paths, count(*) FILTER (WHERE FileSize > 0) AS files, "
    "CAST(coalesce(sum(FileSize), 0) AS BIGINT) AS bytes FROM s GROUP BY project, tenant"
)

TENANT_QUOTA_USAGE_SQL = (
    f"WITH s AS ({_SNAPSHOT}), t AS (SELECT project, tenant, count(*) AS names, CAST(coalesce(sum(FileSize), 0) AS BIGINT) AS bytes "
    "FROM s GROUP BY project, tenant) "
    "SELECT s.Path, s.project, s.tenant, s.NSQUOTA, s.DSQUOTA, coalesce(t.names, 0) AS names, coalesce(t.bytes, 0) AS bytes, "
    "CASE WHEN s.DSQUOTA > 0 THEN t.bytes / s.DSQUOTA END AS space_share, "
    "CASE WHEN s.NSQUOTA > 0 THEN t.names / s.NSQUOTA END AS name_share "
    "FROM s LEFT JOIN t ON s.project = t.project AND s.tenant = t.tenant WHERE s.is_parent"
)

TIME_COVERAGE_SQL = (
    "SELECT count(*) AS docs, min(startTime) AS earliest, max(startTime) AS latest FROM cluster_docs WHERE type = 'featureUsage'"
)

CLOUD_INSTANCE_DOCS_SQL = "SELECT * FROM cluster_docs WHERE type IN ('instanceFleets', 'instanceGroups')"

COLD_STORAGE_SQL = (
    "WITH f AS (SELECT str_split(Path, '/') AS p, CASE WHEN regexp_full_match(AccessTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') "
    f"THEN epoch(TIMESTAMP '{REPORT_AS_OF:%Y-%m-%d %H:%M}') - epoch(try_strptime(AccessTime, '%Y-%m-%d %H:%M')) END / 86400 AS idle, "
    f"{decimal_text_to_long('FileSize')} AS size, coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(Replication), '[+-]?[0-9]+') "
    f"THEN trim(Replication) END AS BIGINT), 1) AS copies FROM fs_listing WHERE {decimal_text_ok('FileSize')} AND NOT starts_with(Permission, 'd')) "
    "SELECT p[2] AS project, p[3] AS tenant, CAST(CASE WHEN idle >= 365 THEN 365 WHEN idle >= 90 THEN 90 WHEN idle >= 30 THEN 30 "
    "WHEN idle IS NOT NULL THEN 0 END AS INTEGER) AS idle_days, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, "
    "CAST(sum(size * copies) AS BIGINT) AS stored_bytes FROM f GROUP BY ALL"
)
