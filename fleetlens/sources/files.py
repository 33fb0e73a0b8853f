"""File sources and sinks: extracts, CSV reports, listings, documents and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder the CSV reports print for a missing value.
CSV_MISSING = "N/A"
# Timestamp text of written extracts: ISO 8601 with microseconds and offset, so a
# re-read extract keeps every time exactly.
EXTRACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Columns of a file-system listing that the snapshot reads, by header name.
LISTING_COLUMNS = ["Path", "FileSize", "NSQUOTA", "DSQUOTA"]


def write_extract_json(extract: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None) -> None:
    """Write nested app records as JSON lines; refuse to replace an existing extract unless asked."""
    writer = (extract.write.mode("overwrite" if overwrite else "errorifexists").option("ignoreNullFields", "false")
              .option("timestampFormat", EXTRACT_TIMESTAMP_FORMAT))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_extract_json(spark: SparkSession, path: str, schema: T.StructType, one_array: bool = False) -> DataFrame:
    """Read an extract with a declared schema: JSON lines, or files that hold ``one_array`` of apps each."""
    reader = spark.read.schema(schema).option("timestampFormat", EXTRACT_TIMESTAMP_FORMAT)
    return reader.option("multiLine", str(one_array).lower()).json(path)


def write_csv(df: DataFrame, path: str, overwrite: bool = True, missing: str = "") -> None:
    """Write a report as CSV with a header, in the DataFrame's column order.

    Nested columns become JSON text; ``missing`` stands for nulls.
    """
    flat = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        else F.col(f.name) for f in df.schema.fields
    ])
    (flat.write.mode("overwrite" if overwrite else "errorifexists")
     .option("header", "true").option("nullValue", missing).option("emptyValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_listing_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file-system listing by header name, every column as text."""
    raw = spark.read.option("sep", "\t").option("header", "true").option("inferSchema", "false").csv(path)
    return raw.select(*[F.col(c).cast("string") for c in raw.columns])


def write_snapshot(snapshot: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a listing snapshot as Parquet, partitioned by its run time column ``date``."""
    snapshot.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("date").parquet(path)


def scan_documents(spark: SparkSession, pattern: str, schema: T.StructType | str) -> DataFrame:
    """Read exported index documents (JSON lines) from a path glob with a declared schema."""
    return spark.read.schema(schema).json(pattern)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a relational table in parallel slices of a numeric column (such as ``seq``)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
