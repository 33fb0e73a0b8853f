"""A table kept current by upserts: every upsert appends its rows under a new version.

Readers take the newest version of each key. Nothing that is stored is ever changed, so a
crash during an upsert loses no row: the retry writes the same rows under the next version,
which then hides whatever the first attempt left. An upsert costs only its own rows, but every
so many versions it also writes all current rows in one piece, and readers begin there. So a read
looks at a bounded number of versions, however long the table has been kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_v"
# Folder of the pieces with all rows that were current at a version, and after how many versions a new one is due.
FULL = "full"
VERSIONS_A_PIECE = 20


class KeyedTable:
    """The table at ``path`` with one current row for each value of ``keys``; it has one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def versions(self, folder: str = "") -> list[int]:
        """Versions that are stored, whether or not their upsert came to its end."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path + folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        found = [int(n.partition("=")[2]) for n in names if n.startswith(f"{VERSION}=")]
        if folder:  # a piece counts once it is whole
            found = [v for v in found if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}{folder}/{VERSION}={v}/_SUCCESS"))]
        return sorted(found)

    def parts(self) -> tuple[int, list[int]]:
        """The version of the newest full piece, 0 without one, and the versions since then."""
        full = max(self.versions(f"/{FULL}"), default=0)
        return full, [v for v in self.versions() if v > full]

    def upsert(self, changed: DataFrame) -> None:
        """Replace the rows whose keys appear in ``changed`` and add the new ones."""
        full, since = self.parts()
        version = max(since, default=full) + 1
        changed.write.parquet(f"{self.path}/{VERSION}={version}")
        if len(since) + 1 >= VERSIONS_A_PIECE:
            self.read().write.parquet(f"{self.path}/{FULL}/{VERSION}={version}")

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first upsert."""
        full, since = self.parts()
        pieces = [f"{self.path}/{FULL}/{VERSION}={full}"] * (full > 0) + [f"{self.path}/{VERSION}={v}" for v in since]
        if not pieces:
            return None
        number = F.regexp_extract(F.input_file_name(), f".*/{VERSION}=([0-9]+)/", 1).cast("bigint")
        stored = self.spark.read.parquet(*pieces)
        rest = [c for c in stored.columns if c not in self.keys]
        newest = stored.withColumn(VERSION, number).groupBy(*self.keys).agg(F.max_by(F.struct(*rest), VERSION).alias("row"))
        return newest.select(*[F.col(c) if c in self.keys else F.col(f"row.{c}") for c in stored.columns])

    def copy_current(self, path: str) -> "KeyedTable":
        """A new table at ``path`` with the current rows only."""
        copy = KeyedTable(self.spark, path, self.keys)
        copy.upsert(self.read())
        return copy
