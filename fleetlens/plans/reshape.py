"""Spreadsheet reshaping of app extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import reshape as rs
from fleetlens.plans.apps import extract
from fleetlens.session import materialize


def nested_to_wide(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """The extract of one app type (default Spark) flattened to a wide text table."""
    return rs.nested_to_wide(extract(spark, data_dir, **opts))


def wide_to_long(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """The wide table of ``nested_to_wide`` melted back to one row per cell.

    The wide table is written to the shared folder first, as a delivered
    spreadsheet would be stored: the melt then reads stored rows.
    """
    return rs.wide_to_long(materialize(nested_to_wide(spark, data_dir, **opts), "wide_table"))
