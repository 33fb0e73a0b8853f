"""The app table of all types, kept current while events, documents and blobs arrive in any order.

New rows are stored by micro-batch. Each batch then works out which apps they touch, builds those
apps again from everything stored about them, and upserts them. So an app is listed as soon as its first
event is in, and completed whenever its document, a child job's document or a blob comes. A batch that is
repeated after a stop writes the same rows again, which changes nothing.

A batch reads the id columns of all that is stored, and whole rows of the touched apps only. What it
needs several times is computed once and kept until the batch is done.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.operators import events as ev
from fleetlens.operators.blobs import decode_blobs
from fleetlens.operators.docs import DOC_COLUMNS, app_doc_dedup
from fleetlens.operators.extracts import ALL_TYPES_COLUMNS, COLUMN_TYPES, doc_fields_for, extract_apps
from fleetlens.params import APP_TYPES, EventSelection, TimeWindow
from fleetlens.session import run_folder
from fleetlens.sources.tables import table_path
from fleetlens.streaming.jobs import table_stream
from fleetlens.streaming.tables import KeyedTable

STORED = {"app_events": ["app_type", *ev.EVENT_COLUMNS], "app_docs": DOC_COLUMNS, "app_blobs": ["seq", "entity_id", "entity_type", "d1", "detail1"]}
APP_ID = {"app_events": "entity_id", "app_docs": "id", "app_blobs": "entity_id"}


@contextmanager
def computed_once(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df``, written once under a new name in ``folder`` and read from there until the block ends, which removes it.

    Files hold few rows in few pieces; a cached result would keep a task for every shuffle partition.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{uuid.uuid4().hex}")
    try:
        df.write.parquet(path.toString())
        yield spark.read.schema(df.schema).parquet(path.toString())
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class StoredRows:
    """What has arrived of each table so far, one folder for each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType]) -> None:
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; when it is repeated, its folders are written over."""
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            for name in STORED:
                rows = batch.filter(F.col("table") == name).select(f"{name}.*")
                rows.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    def read(self, name: str, folder: str = "") -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.path}/{name}{folder}").select(*STORED[name])

    def ids(self, batch_id: int) -> DataFrame:
        """The distinct ids in the stored rows of a micro-batch."""
        events, docs, blobs = (self.read(name, f"/batch={batch_id}").select(F.col(APP_ID[name]).alias("id")) for name in STORED)
        return events.unionByName(docs).unionByName(blobs).distinct()


def linked_ids() -> Column:
    """The child jobs and the Tez application that a document names."""
    none = F.array().cast("array<string>")
    return F.array_union(F.coalesce("mrJobIds", none), F.when(F.col("appid") != "", F.array("appid")).otherwise(none))


def touched_apps(new: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids of the apps that rows with the ids ``new`` say something about, directly or through a child job or Tez application."""
    parents = docs.select("id", F.explode(linked_ids()).alias("linked")).join(new.select(F.col("id").alias("linked")), "linked", "left_semi")
    return new.unionByName(parents.select("id")).distinct()


def listed_apps(stored: StoredRows, ids: DataFrame) -> DataFrame:
    """The apps with ``ids`` that have events, folded from all of these."""
    events = stored.read("app_events").join(ids.withColumnRenamed("id", "entity_id"), "entity_id", "left_semi")
    return ev.apps_from_events(events, by=["app_type"])


def needed_docs(stored: StoredRows, apps: DataFrame) -> DataFrame:
    """The documents of ``apps`` and of the child jobs and Tez applications that these name, one for each id."""
    own = stored.read("app_docs").join(apps.select("id"), "id", "left_semi")
    needed = own.select(F.explode(F.array_union(F.array("id"), linked_ids())).alias("id")).distinct()
    return app_doc_dedup(stored.read("app_docs").join(needed, "id", "left_semi"), doc_fields_for(APP_TYPES))


def app_extract_table(spark: SparkSession, path: str) -> KeyedTable:
    """The app table of all types."""
    return KeyedTable(spark, path, ["app_type", "id"])


def start_app_extract(spark: SparkSession, data_dir: str, output: str, checkpoint: str, cluster: str | None, window: TimeWindow,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping the app table at ``output`` current, for events of ``cluster`` inside ``window``.

    Arrived rows are stored beside ``checkpoint``; both folders belong to one query.
    """
    sels = [EventSelection(app_type, cluster, window, 0) for app_type in APP_TYPES]
    streams = {name: table_stream(spark, table_path(data_dir, name), max_files) for name in STORED}
    streams["app_events"] = ev.summary_events_of_types(streams["app_events"], sels)
    tagged = [rows.select(F.lit(name).alias("table"), F.struct(*STORED[name]).alias(name)) for name, rows in streams.items()]
    arriving = tagged[0].unionByName(tagged[1], allowMissingColumns=True).unionByName(tagged[2], allowMissingColumns=True)
    schemas = {name: streams[name].select(*STORED[name]).schema for name in STORED}
    stored, table = StoredRows(spark, f"{checkpoint.rstrip('/')}-rows", schemas), app_extract_table(spark, output)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored.add(batch, batch_id)
        touched, folder = touched_apps(stored.ids(batch_id), stored.read("app_docs")), f"{stored.path}/touched"
        with computed_once(listed_apps(stored, touched), folder) as apps, computed_once(needed_docs(stored, apps), folder) as docs:
            table.upsert(extract_apps(apps, docs, decode_blobs(stored.read("app_blobs")), APP_TYPES, one_doc_per_id=True))

    writer = arriving.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streaming_app_extract(spark: SparkSession, data_dir: str, cluster: str | None = "default", window: TimeWindow | None = None,
                          output: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream events, documents and blobs into the app table and return it once all input is in.

    Without ``window``, events of the 30 days before the end of the reporting period count.
    """
    run = run_folder(spark, "stream_extract")
    output = output or f"{run}/table"
    start_app_extract(spark, data_dir, output, checkpoint or f"{run}/checkpoint", cluster, window or TimeWindow.resolve(), max_files).awaitTermination()
    table = app_extract_table(spark, output).read()
    if table is None:
        return spark.createDataFrame([], ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in ALL_TYPES_COLUMNS))
    return table.select(*ALL_TYPES_COLUMNS)
