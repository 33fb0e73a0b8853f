"""Streaming versions of the app fold, the hourly rollup and query screening.

Each job reads its table folder as a file stream (new Parquet files are new input),
keeps exact state in the checkpoint, and writes through ``foreachBatch``:

* apps and hours are upserted into a table that appends each micro-batch under a new
  version; a replayed micro-batch adds the same rows again and changes nothing;
* flagged queries are appended under a folder named by the batch id, which a
  replay overwrites, so no row is lost or repeated after a restart.

The state is exact (no watermark drops late rows): late events are placed by their
own time, whatever their arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import events as ev
from fleetlens.operators import screening as sc
from fleetlens.operators.capacity import SAMPLE_COLUMNS
from fleetlens.params import APP_TYPE_SPARK, EventSelection, QueryThresholds, TimeWindow
from fleetlens.session import run_folder
from fleetlens.sources.tables import table_path
from fleetlens.streaming.tables import KeyedTable
from fleetlens.plans import apps as app_plans
from fleetlens.plans import capacity as capacity_plans
from fleetlens.plans import screening as screening_plans


def _watch_pattern(spark: SparkSession, path: str) -> str:
    """The file stream source watches a folder or a glob; a single table file becomes a glob of itself."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        name = jpath.getName()
        return f"{jpath.getParent().toString()}/{name[:-1]}[{name[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(_watch_pattern(spark, path))


APP_KEYS = ["id"]
HOUR_KEYS = ["host", "resource", "hour"]


def app_table(spark: SparkSession, path: str) -> KeyedTable:
    """The per-app recommendations table."""
    return KeyedTable(spark, path, APP_KEYS)


def hour_table(spark: SparkSession, path: str) -> KeyedTable:
    """The hourly rollup table."""
    return KeyedTable(spark, path, HOUR_KEYS)


def start_app_recommendations(spark: SparkSession, events_path: str, output: str, checkpoint: str,
                              sel: EventSelection, max_files: int | None = None, available_now: bool = True):
    """Start the streaming fold of selected events into the app table at ``output``."""
    rows = ev.app_event_rows(ev.summary_events(table_stream(spark, events_path, max_files), sel))
    folded = ev.fold_app_events(rows)
    table = app_table(spark, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(ev.finish_apps(batch))

    writer = folded.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def mean_of(values: str) -> Column:
    """Mean of the non-null elements of the array ``values``; null without any."""
    known = F.array_compact(values)
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))


def start_hourly_rollup(spark: SparkSession, samples_path: str, output: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Start the streaming hourly rollup; each hour keeps the set of its distinct samples."""
    samples = table_stream(spark, samples_path, max_files).select(*SAMPLE_COLUMNS)
    hours = samples.groupBy("host", "resource", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.collect_set(F.struct("ts", "capacity", "used")).alias("s"))
    table = hour_table(spark, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(
            "host", "resource", "hour", mean_of("s.used").alias("used"), mean_of("s.capacity").alias("capacity"), F.size("s").cast("bigint").alias("samples")))

    writer = hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STREAM_FLAGGED_COLUMNS = ["queryId", "link", "userName", "queue", "startTime", "duration", "message"]


def start_flagged_queries(spark: SparkSession, docs_path: str, output: str, checkpoint: str, window: TimeWindow,
                          thresholds: QueryThresholds = QueryThresholds(), base_url: str = "",
                          link_template: str = sc.DEFAULT_LINK_TEMPLATE, max_files: int | None = None,
                          available_now: bool = True):
    """Start streaming screening; each breaching document is emitted once, in the batch it first arrives."""
    scoped = sc.query_scope(table_stream(spark, docs_path, max_files), window)
    flagged = sc.flagged_queries(scoped, thresholds, base_url, link_template).select(*STREAM_FLAGGED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id:010d}")

    writer = flagged.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_flagged_output(spark: SparkSession, output: str) -> DataFrame:
    schema = "queryId string, link string, userName string, queue string, startTime timestamp, duration bigint, message string"
    return spark.read.schema(schema).parquet(output).select(*STREAM_FLAGGED_COLUMNS)


def streaming_app_recommendations(spark: SparkSession, data_dir: str, app_type: int = APP_TYPE_SPARK,
                                  cluster: str | None = "default", start=None, end=None, days: int = 30, now=None,
                                  output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the event table through the app fold and return the app table once all input is in."""
    run = run_folder(spark, "stream_apps")
    output, checkpoint = output or f"{run}/table", checkpoint or f"{run}/checkpoint"
    sel = EventSelection(app_type, cluster, TimeWindow.resolve(start, end, days, now), 0)
    start_app_recommendations(spark, table_path(data_dir, "app_events"), output, checkpoint, sel).awaitTermination()
    table = app_table(spark, output).read()
    if table is None:
        return spark.createDataFrame([], f"id string, user string, queue string, recommendations array<{ev.RECOMMENDATION}>")
    return table


def streaming_hourly_rollup(spark: SparkSession, data_dir: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream host samples through the hourly rollup and return the hour table once all input is in."""
    run = run_folder(spark, "stream_hours")
    output, checkpoint = output or f"{run}/table", checkpoint or f"{run}/checkpoint"
    start_hourly_rollup(spark, table_path(data_dir, "host_samples"), output, checkpoint).awaitTermination()
    table = hour_table(spark, output).read()
    if table is None:
        return spark.createDataFrame([], "host string, resource string, hour timestamp, used double, capacity double, samples bigint")
    return table


def streaming_flagged_queries(spark: SparkSession, data_dir: str, start=None, end=None, days: int = 30, now=None,
                              thresholds: QueryThresholds = QueryThresholds(), output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Stream query documents through screening and return every flagged row once all input is in."""
    run = run_folder(spark, "stream_flagged")
    output, checkpoint = output or f"{run}/flagged", checkpoint or f"{run}/checkpoint"
    window = TimeWindow.resolve(start, end, days, now)
    start_flagged_queries(spark, table_path(data_dir, "query_docs"), output, checkpoint, window, thresholds).awaitTermination()
    return read_flagged_output(spark, output)


# Reference SQL (DuckDB) for the default parameters: once all input has arrived, each
# streaming job's table equals its batch job's result, the app fold without a cap.
STREAMING_APP_RECOMMENDATIONS_SQL = app_plans.apps_sql(APP_TYPE_SPARK, 0)

STREAMING_HOURLY_ROLLUP_SQL = capacity_plans.HOURLY_ROLLUP_SQL

STREAMING_FLAGGED_QUERIES_SQL = (
    "SELECT queryId, link, userName, queue, startTime, duration, message FROM ("
    + screening_plans.FLAGGED_QUERIES_SQL + ")"
)
