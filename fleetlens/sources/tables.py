"""The telemetry tables as Parquet files in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "app_events", "app_docs", "app_blobs", "query_docs", "host_specs", "host_samples",
    "metric_responses", "report_tasks", "reports", "fs_listing", "cluster_docs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
