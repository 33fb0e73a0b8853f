"""Other index documents: cloud instance documents and feature-usage coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Document types that describe cloud instance fleets and groups (exact case).
CLOUD_INSTANCE_TYPES = ["instanceFleets", "instanceGroups"]
FEATURE_USAGE_TYPE = "featureUsage"


def cloud_instance_docs(docs: DataFrame) -> DataFrame:
    """Documents of the cloud instance fleet and group types."""
    return docs.filter(F.col("type").isin(CLOUD_INSTANCE_TYPES))


def time_coverage(docs: DataFrame) -> DataFrame:
    """Count, earliest and latest start time of the feature-usage documents."""
    return docs.filter(F.col("type") == FEATURE_USAGE_TYPE).agg(
        F.count(F.lit(1)).alias("docs"), F.min("startTime").alias("earliest"), F.max("startTime").alias("latest"))
