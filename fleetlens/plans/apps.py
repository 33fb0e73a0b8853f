"""App jobs: select events, fold them into apps, enrich, extract, score and summarise.

Every job reads the tables it needs from ``data_dir`` and returns a DataFrame; the
optional ``out`` paths write the files the reports are delivered as.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.ranking import with_position
from fleetlens.operators import adoption
from fleetlens.operators import events as ev
from fleetlens.operators.blobs import decode_blobs as _decode_blobs
from fleetlens.operators.blobs import spark_app_conf as _spark_app_conf
from fleetlens.operators.docs import app_doc_dedup as _app_doc_dedup
from fleetlens.operators.docs import full_annotation as _full_annotation
from fleetlens.operators.docs import hive_mr_rollup as _hive_mr_rollup
from fleetlens.operators.docs import hive_tez_rollup as _hive_tez_rollup
from fleetlens.operators.extracts import COLUMN_TYPES, SORTABLE_COLUMNS, extract_apps, extract_for_type, order_extract
from fleetlens.operators.scoring import SCORE_COLUMNS, SUMMARY_COLUMNS, is_costly, scored_candidates, summarized_apps
from fleetlens.operators.scoring import tuning_candidates as _tuning_candidates
from fleetlens.operators import planning
from fleetlens.operators.capacity import hourly_rollup
from fleetlens.operators.lineage import table_lineage as _table_lineage
from fleetlens.operators.table_load import hive_query_templates as _hive_query_templates
from fleetlens.operators.table_load import table_load as _table_load
from fleetlens.params import (
    APP_TYPE_HIVE, APP_TYPE_MR, APP_TYPE_SPARK, APP_TYPES, DEFAULT_MAX_EVENTS, CostlyAppLimits, EventSelection,
    ScoreWeights, TimeWindow,
)
from fleetlens.plans.sqltext import AS_OF, MONTH_BEFORE, normal_cdf
from fleetlens.session import materialize, run_folder
from fleetlens.sources.files import read_extract_json, write_csv, write_extract_json
from fleetlens.sources.tables import read_table


def selection(app_type: int = APP_TYPE_SPARK, cluster: str | None = "default", start=None, end=None, days: int = 30,
              now=None, max_events: int = 0, all_clusters: bool = False) -> EventSelection:
    return EventSelection(app_type, cluster, TimeWindow.resolve(start, end, days, now), max_events, all_clusters)


def _selected(spark, data_dir, sel: EventSelection) -> DataFrame:
    return ev.summary_events(read_table(spark, data_dir, "app_events"), sel)


def _apps(spark, data_dir, sel: EventSelection) -> DataFrame:
    return ev.apps_from_events(ev.capped_events(_selected(spark, data_dir, sel), sel.max_events))


def _dedup(spark, data_dir, fields: list[str] | None = None) -> DataFrame:
    return _app_doc_dedup(read_table(spark, data_dir, "app_docs"), fields)


def _decoded(spark, data_dir) -> DataFrame:
    return _decode_blobs(read_table(spark, data_dir, "app_blobs"))


def summary_events(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Summary recommendation events of one app type, cluster and window (default Spark, 30 days)."""
    return _selected(spark, data_dir, selection(**opts))


def latest_events(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """The newest ``max_events`` selected events, numbered from the newest."""
    sel = selection(**{"max_events": DEFAULT_MAX_EVENTS, **opts})
    return ev.latest_events(_selected(spark, data_dir, sel), sel.max_events)


def event_count(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """How many summary events a run would read, before the cap."""
    return ev.event_count(_selected(spark, data_dir, selection(**opts)))


def late_event_share(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Per app type and day, how many selected events came after newer ones of their app."""
    sels = [selection(**{**opts, "app_type": app_type}) for app_type in APP_TYPES]
    return ev.late_event_share(ev.summary_events_of_types(read_table(spark, data_dir, "app_events"), sels))


def event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event names over the whole event table."""
    return ev.event_names(read_table(spark, data_dir, "app_events"))


def event_recommendations(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """One row per recommended setting of each capped, selected event."""
    sel = selection(**opts)
    return ev.event_recommendations(ev.capped_events(_selected(spark, data_dir, sel), sel.max_events))


def apps_from_events(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """One row per app with its user, queue and all recommendations, newest first."""
    return _apps(spark, data_dir, selection(**opts))


def app_doc_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first search document (lowest seq) of every app, query or job id."""
    return _dedup(spark, data_dir)


def decode_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored blob with base64-of-gzip text decoded and a flag telling which were."""
    return _decoded(spark, data_dir)


def spark_app_conf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Spark app's tuned settings, merged over its settings blobs."""
    return _spark_app_conf(_decoded(spark, data_dir))


def hive_mr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource-seconds of each Hive query summed over its distinct child jobs."""
    return _hive_mr_rollup(_dedup(spark, data_dir, ["memorySeconds", "vcoreSeconds", "mrJobIds"]))


def hive_tez_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource-seconds of each Tez-run Hive query from its Tez application's blob."""
    return _hive_tez_rollup(_dedup(spark, data_dir, ["mrJobIds", "appid"]), _decoded(spark, data_dir))


def app_insights(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Per extracted app, its current insight events without envelope keys."""
    sel = selection(**opts)
    return ev.app_insights(read_table(spark, data_dir, "app_events"), _apps(spark, data_dir, sel))


def full_annotation(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Per extracted app, the document fields the extract does not already carry."""
    sel = selection(**opts)
    return _full_annotation(_dedup(spark, data_dir), _apps(spark, data_dir, sel), sel.app_type)


def unordered_extract(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """The extract of one app type without its delivery order, for jobs that regroup or rank it."""
    sel = selection(**opts)
    return extract_for_type(sel.app_type, _apps(spark, data_dir, sel), read_table(spark, data_dir, "app_docs"),
                            _decoded(spark, data_dir))


def extract(spark: SparkSession, data_dir: str, out: str | None = None, overwrite: bool = False,
            flat_out: str | None = None, sort_by: str = "memorySeconds", ascending: bool = False,
            with_insights: bool = False, with_annotation: bool = False, **opts) -> DataFrame:
    """The extract of one app type in order of ``sort_by``, then id; optionally written as JSON (and flat CSV).

    ``with_insights`` adds each app's insight events, ``with_annotation`` the rest of its document.
    """
    result = unordered_extract(spark, data_dir, **opts)
    if with_insights:
        result = result.join(app_insights(spark, data_dir, **opts), "id", "left")
    if with_annotation:
        result = result.join(full_annotation(spark, data_dir, **opts), "id", "left")
    result = order_extract(result, sort_by, ascending)
    if out is not None:
        write_extract_json(result.orderBy("position"), out, overwrite)
    if flat_out is not None:
        write_csv(flatten_recommendations(result), flat_out)
    return result


def extract_spark_apps(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Spark apps with recommendations, usage and key settings."""
    return extract(spark, data_dir, **{**opts, "app_type": APP_TYPE_SPARK})


def extract_mr_apps(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """MapReduce apps with recommendations, usage and slot durations."""
    return extract(spark, data_dir, **{**opts, "app_type": APP_TYPE_MR})


def extract_hive_apps(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Hive (type 1, default) or Hive-on-Tez (type 15) queries with rolled-up resource use."""
    opts.setdefault("app_type", APP_TYPE_HIVE)
    return extract(spark, data_dir, **opts)


def tuning_candidates(spark: SparkSession, data_dir: str, csv_out: str | None = None,
                      limits: CostlyAppLimits = CostlyAppLimits(), weights: ScoreWeights = ScoreWeights(), **opts) -> DataFrame:
    """Apps of one type over the cost ``limits``, scored by ``weights`` and ranked; optionally written as a scores CSV."""
    result = _tuning_candidates(unordered_extract(spark, data_dir, **opts), limits, weights)
    if csv_out is not None:
        write_csv(result.orderBy("position"), csv_out)
    return result


def extract_schema(app_type: int) -> T.StructType:
    """Schema of a written extract of ``app_type``, to read it back without inference."""
    from fleetlens.operators.extracts import HIVE_COLUMNS, MR_COLUMNS, SPARK_COLUMNS

    cols = {APP_TYPE_SPARK: SPARK_COLUMNS, APP_TYPE_MR: MR_COLUMNS}.get(app_type, HIVE_COLUMNS)
    ddl = ", ".join(["position bigint"] + [f"`{c}` {COLUMN_TYPES[c]}" for c in cols])
    return T._parse_datatype_string(ddl)


# Values of extract fields of an app without a document.
ABSENT_FIELDS = {
    "user": "-", "queue": "-", "requestUser": "-", "queryString": "-", "tezId": "", "generatingQueryType": "",
    "duration": 0, "memorySeconds": 0, "vcoreSeconds": 0, "totalMapSlotDuration": 0, "totalReduceSlotDuration": 0,
}


def score_extract_file(spark: SparkSession, path: str, app_type: int, csv_out: str | None = None,
                       one_array: bool = False) -> DataFrame:
    """Score an extract written earlier (JSON lines, or ``one_array``) instead of extracting again.

    Fields that the file lacks get the values an extract gives to apps without a document.
    """
    saved = read_extract_json(spark, path, extract_schema(app_type), one_array)
    saved = saved.fillna({c: v for c, v in ABSENT_FIELDS.items() if c in saved.columns})
    for name in ("recommendations", "mrJobIds"):
        if name in saved.columns:
            saved = saved.withColumn(name, F.coalesce(name, F.array().cast(COLUMN_TYPES[name])))
    result = _tuning_candidates(saved)
    if csv_out is not None:
        write_csv(result.orderBy("position"), csv_out)
    return result


def score_saved_extract(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Write the extract of one type to the shared run folder, then score it from the file."""
    sel = selection(**opts)
    path = f"{run_folder(spark, 'saved_extract')}/extract"
    extract(spark, data_dir, out=path, **opts)
    return score_extract_file(spark, path, sel.app_type)


FLAT_COLUMNS = ["id", "ordinal", "event", "conf", "currentValue", "recommendedValue", "user", "queue", "startTime",
                "duration", "memorySeconds", "vcoreSeconds"]


def flatten_recommendations(extract_df: DataFrame) -> DataFrame:
    """One row per app and recommendation, in list order; apps without any give none."""
    return extract_df.select(
        "id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds",
        F.posexplode("recommendations").alias("ordinal", "r"),
    ).select(
        "id", F.col("ordinal").cast("int").alias("ordinal"), "r.event", "r.conf", "r.currentValue",
        "r.recommendedValue", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds",
    )


def flat_recommendations(spark: SparkSession, data_dir: str, csv_out: str | None = None, **opts) -> DataFrame:
    """The extract of one type flattened to one row per recommendation (optionally as CSV).

    Entries are numbered by a distributed sort, so no app's list is ever held in one task.
    """
    sel = selection(**opts)
    events = ev.capped_events(_selected(spark, data_dir, sel), sel.max_events)
    apps = extract_for_type(sel.app_type, summarized_apps(events), read_table(spark, data_dir, "app_docs"), _decoded(spark, data_dir))
    listed = with_position(ev.event_recommendations(events).withColumnRenamed("entity_id", "id"),
                           [F.desc("created_at"), F.desc("seq"), F.asc("ordinal")], within=["id"])
    usage = apps.select(F.col("id").alias("app"), *FLAT_COLUMNS[6:])
    result = listed.withColumn("ordinal", (F.col("position") - 1).cast("int")).join(
        usage, F.col("id").eqNullSafe(F.col("app"))).select(*FLAT_COLUMNS)
    if csv_out is not None:
        write_csv(result.select(*FLAT_COLUMNS[2:6], "id", *FLAT_COLUMNS[6:], "ordinal"), csv_out)
    return result


def recommendation_frequency(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """How often each setting is recommended across a type's apps, and for how many apps."""
    entries = event_recommendations(spark, data_dir, **opts)
    return entries.groupBy("conf").agg(
        F.count(F.lit(1)).alias("recommendations"),
        (F.countDistinct("entity_id") + F.max(F.col("entity_id").isNull().cast("bigint"))).alias("apps"),
        F.countDistinct("recommendedValue").alias("distinct_values"),
    )


def _events_of_all_types(spark, data_dir, **opts) -> DataFrame:
    sels = [selection(**{**opts, "app_type": app_type}) for app_type in APP_TYPES]
    selected = ev.summary_events_of_types(read_table(spark, data_dir, "app_events"), sels)
    return ev.capped_events_of_types(selected, sels[0].max_events)


def summary_of_all_types(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """The extracts of all app types with counts and flags of the recommendations instead of their lists."""
    apps = summarized_apps(_events_of_all_types(spark, data_dir, **opts), by=["app_type"])
    return extract_apps(apps, read_table(spark, data_dir, "app_docs"), _decoded(spark, data_dir), APP_TYPES, keep=SUMMARY_COLUMNS)


def extract_all_types(spark: SparkSession, data_dir: str, out: str | None = None, overwrite: bool = False,
                      **opts) -> DataFrame:
    """The extracts of all four app types in one job, tagged by type; optionally written partitioned by type.

    The events of every type are selected in one scan, capped per type and folded by
    (app_type, id); documents, settings and rollups are then joined once for all types.
    """
    apps = ev.apps_from_events(_events_of_all_types(spark, data_dir, **opts), by=["app_type"])
    result = extract_apps(apps, read_table(spark, data_dir, "app_docs"), _decoded(spark, data_dir), APP_TYPES)
    if out is not None:
        write_extract_json(result, out, overwrite, partition_by=["app_type"])
    return result


def tuning_candidates_all_types(spark: SparkSession, data_dir: str, limits: CostlyAppLimits = CostlyAppLimits(),
                                weights: ScoreWeights = ScoreWeights(), **opts) -> DataFrame:
    """Tuning candidates of every type, statistics and positions taken within each type."""
    scored = _tuning_candidates(summary_of_all_types(spark, data_dir, **opts), limits, weights, by=["app_type"])
    return scored.drop("recommendations", "mrJobIds")


def full_tuning_run(spark: SparkSession, data_dir: str, cluster: str | None = None, limits: CostlyAppLimits = CostlyAppLimits(),
                    weights: ScoreWeights = ScoreWeights(), sort_key: str = "memorySeconds", sort_order: str = "desc",
                    out: str | None = None, csv_out: str | None = None, overwrite: bool = False, **window) -> DataFrame:
    """Every recommended app of all types and clusters with usage, insights, annotation and score in one record.

    Apps below the cost ``limits`` have no score. ``out`` takes the nested records, ``csv_out``
    the scored apps from the best score on; existing output is only replaced with ``overwrite``.
    """
    if sort_key not in SORTABLE_COLUMNS or sort_order not in ("asc", "desc"):
        raise ValueError(f"sort by one of {SORTABLE_COLUMNS}, asc or desc, not by {sort_key!r}, {sort_order!r}")
    # Scores, insights and annotations all start from the extract, so it is computed once.
    apps = materialize(extract_all_types(spark, data_dir, cluster=cluster, all_clusters=cluster is None, **window), "tuning_run")
    docs = materialize(_dedup(spark, data_dir).join(apps.select("id"), "id", "left_semi"), "tuning_run")
    annotation = reduce(DataFrame.unionByName, [
        _full_annotation(docs, apps.filter(F.col("app_type") == t), t).withColumn("app_type", F.lit(t)) for t in APP_TYPES])
    scores = scored_candidates(apps, limits, weights, by=["app_type"]).select("app_type", "id", "score")
    records = (
        apps.join(ev.app_insights(read_table(spark, data_dir, "app_events"), apps), "id", "left")
        .join(annotation, ["app_type", "id"], "left")
        .join(scores, ["app_type", "id"], "left")
        .withColumn("annotation", F.coalesce("annotation", F.create_map().cast("map<string,string>")))
    )
    key = F.col(sort_key).asc_nulls_last() if sort_order == "asc" else F.col(sort_key).desc_nulls_last()
    result = with_position(records, [key, F.col("id").asc()], within=["app_type"]).select(
        "app_type", "position", *apps.columns[1:], "insights", "annotation", "score")
    if out is not None:
        write_extract_json(result, out, overwrite)
    if csv_out is not None:
        write_csv(result.filter("score IS NOT NULL").orderBy(F.desc("score"), "app_type", "id"), csv_out, overwrite)
    return result


def recommendation_adoption(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Per Spark setting, how often a job's next run used the recommended value, and how run time changed."""
    entries = event_recommendations(spark, data_dir, **{**opts, "app_type": APP_TYPE_SPARK})
    runs = adoption.runs_with_next(_dedup(spark, data_dir, ["user", "startTime", "duration"]), spark_app_conf(spark, data_dir))
    return adoption.recommendation_adoption(runs, adoption.newest_recommendations(entries))


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table named in Hive SQL, how many queries and users read it and what they cost."""
    fields = ["user", "queryStringFull", "memorySeconds", "vcoreSeconds", "mrJobIds", "appid"]
    return _table_load(_dedup(spark, data_dir, fields), _decoded(spark, data_dir))


def peak_hour_apps(spark: SparkSession, data_dir: str, k: int = 24, start=None, end=None, days: int = 30, now=None) -> DataFrame:
    """Which apps ran in each cluster's ``k`` busiest hours of the window, and what they used then."""
    window = TimeWindow.resolve(start, end, days, now)
    sels = [EventSelection(app_type, None, window, 0, all_clusters=True) for app_type in APP_TYPES]
    events = ev.summary_events_of_types(read_table(spark, data_dir, "app_events"), sels).filter(F.col("cluster").isNotNull())
    apps = extract_apps(summarized_apps(events, by=["app_type", "cluster"]), read_table(spark, data_dir, "app_docs"), _decoded(spark, data_dir), APP_TYPES, keep=["cluster"])
    hourly = hourly_rollup(read_table(spark, data_dir, "host_samples"))
    return planning.peak_hour_apps(apps, planning.peak_hours(read_table(spark, data_dir, "host_specs"), hourly, window, k))


def hive_query_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hive queries that differ only in their values, with runs, users and cost, so that tuning one template helps every run."""
    fields = ["user", "startTime", "queryStringFull", "memorySeconds", "vcoreSeconds", "mrJobIds", "appid"]
    return _hive_query_templates(_dedup(spark, data_dir, fields), _decoded(spark, data_dir))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every table in Hive SQL, the tables it is built from, directly or through others, and what building them all cost."""
    fields = ["queryStringFull", "memorySeconds", "vcoreSeconds", "mrJobIds", "appid"]
    return _table_lineage(_dedup(spark, data_dir, fields), _decoded(spark, data_dir))


def queue_app_usage(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Apps, recommendations, resource use and tuning candidates per app type and queue.

    A candidate is an app the costly-app filter keeps (scoring ranks candidates but
    never removes one), so one aggregation over the extract gives every figure.
    """
    apps = summary_of_all_types(spark, data_dir, **opts)
    return apps.groupBy("app_type", "queue").agg(
        F.count(F.lit(1)).alias("apps"),
        F.coalesce(F.sum("numRecs"), F.lit(0)).cast("bigint").alias("recommendations"),
        F.sum("memorySeconds").cast("bigint").alias("memorySeconds"),
        F.sum("vcoreSeconds").cast("bigint").alias("vcoreSeconds"),
        F.count(F.when(is_costly(), F.lit(1))).cast("bigint").alias("candidates"),
    )


def top_candidates_per_user(spark: SparkSession, data_dir: str, k: int = 3, **opts) -> DataFrame:
    """The ``k`` best-scored tuning candidates of each user.

    ``row_number() <= k`` lets Spark cut each user to k rows per map task before the
    shuffle, so a user with most of the apps still sends little data.
    """
    from pyspark.sql import Window

    scored = scored_candidates(summary_of_all_types(spark, data_dir, **opts), by=["app_type"])
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("app_type").asc(), F.col("id").asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "user", F.col("rank").cast("int").alias("rank"), "app_type", "id", "score")


UPSERT_COLUMNS = ["app_type", "id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds",
                  "recommendations"]


def upsert_extract(spark: SparkSession, table_path: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` into the standing extract table at ``table_path`` and return the table.

    A merge writes only the new rows. Re-running a merge with the same rows gives the same table.
    """
    from fleetlens.streaming.tables import KeyedTable

    table = KeyedTable(spark, table_path, ["app_type", "id"])
    table.upsert(new.select(*UPSERT_COLUMNS))
    return table.read().select(*UPSERT_COLUMNS)


def extract_upsert(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    """Keep a standing app table current: load the previous 30 days, then merge the latest 30 days."""
    window = TimeWindow.resolve(opts.pop("start", None), opts.pop("end", None), opts.pop("days", 30), opts.pop("now", None))
    previous = TimeWindow.resolve(end=window.start, days=(window.end - window.start).days or 30)
    path = f"{run_folder(spark, 'app_table')}/table"
    upsert_extract(spark, path, extract_all_types(spark, data_dir, start=previous.start, end=previous.end, **opts))
    return upsert_extract(spark, path, extract_all_types(spark, data_dir, start=window.start, end=window.end, **opts))


# Reference SQL (DuckDB, tables registered as views) for the default parameters:
# apps of cluster 'default' in the 30 days before the close of the reporting period.


def _selected_sql(app_type: int) -> str:
    kinds = "(event_type = 'SU' OR event_name IS NOT NULL)" if app_type == APP_TYPE_SPARK else "event_type = 'SU'"
    tez = " AND NOT starts_with(entity_id, 'dag_') AND NOT starts_with(entity_id, 'application_')" if app_type == 15 else ""
    return (
        "SELECT seq, entity_id, entity_type, event_type, event_name, created_at, latest, cluster, json FROM app_events "
        f"WHERE entity_type = {app_type} AND latest = 1 AND cluster = 'default' AND created_at >= {MONTH_BEFORE} "
        f"AND created_at < {AS_OF} AND {kinds}{tez}"
    )


_SELECTED = _selected_sql(APP_TYPE_SPARK)

SUMMARY_EVENTS_SQL = _SELECTED

LATEST_EVENTS_SQL = (
    "SELECT position, seq, entity_id, created_at, json FROM (SELECT row_number() OVER "
    f"(ORDER BY created_at DESC, seq DESC) AS position, * FROM ({_SELECTED})) WHERE position <= {DEFAULT_MAX_EVENTS}"
)

EVENT_COUNT_SQL = f"SELECT count(*) AS n FROM ({_SELECTED})"

EVENT_NAMES_SQL = "SELECT DISTINCT event_name FROM app_events WHERE event_name IS NOT NULL"

APP_DOC_DEDUP_SQL = "SELECT * FROM app_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"

HIVE_MR_ROLLUP_SQL = (
    "WITH d AS (SELECT * FROM app_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1), "
    "q AS (SELECT id, unnest(list_distinct(mrJobIds)) AS job FROM d WHERE len(mrJobIds) > 0) "
    "SELECT q.id, CAST(count(*) AS INTEGER) AS jobs, CAST(count(j.id) AS INTEGER) AS found, "
    "CAST(coalesce(sum(j.memorySeconds), 0) AS BIGINT) AS memorySeconds, "
    "CAST(coalesce(sum(j.vcoreSeconds), 0) AS BIGINT) AS vcoreSeconds FROM q LEFT JOIN d j ON j.id = q.job GROUP BY q.id"
)

def _parsed_sql(app_type: int, max_events: int = 0) -> str:
    """CTEs ``p`` (capped events with user, queue and setting keys) and ``r`` (one row per setting)."""
    cap = f"rn <= {max_events}" if max_events > 0 else "true"
    return (
        "WITH cap AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, seq DESC) AS rn "
        f"FROM ({_selected_sql(app_type)})) WHERE {cap}), "
        "ev AS (SELECT entity_id AS id, created_at, seq, json, json_valid(json) AS ok FROM cap), "
        "p AS (SELECT id, created_at, seq, json, "
        "CASE WHEN ok THEN json_extract_string(json, '$.usr') END AS usr, "
        "CASE WHEN ok THEN json_extract_string(json, '$.q') END AS q, "
        "CASE WHEN ok THEN json_extract_string(json, '$.va') END AS va, "
        "CASE WHEN ok AND json_type(json, '$.cf') = 'OBJECT' THEN json_keys(json, '$.cf') ELSE [] END AS keys FROM ev), "
        "e AS (SELECT id, created_at, seq, va, json, unnest(keys) AS conf, unnest(range(len(keys))) AS i FROM p), "
        "r AS (SELECT id, created_at, seq, i, va AS event, conf, "
        "json_extract_string(json, '/cf/' || replace(replace(conf, '~', '~0'), '/', '~1') || '/cset') AS currentValue, "
        "json_extract_string(json, '/cf/' || replace(replace(conf, '~', '~0'), '/', '~1') || '/nset') AS recommendedValue "
        "FROM e)"
    )


def apps_sql(app_type: int, max_events: int = 0) -> str:
    """One row per app: oldest non-empty user and queue, entries newest event first, payload order within."""
    return (
        _parsed_sql(app_type, max_events) + ", u AS (SELECT id, "
        "coalesce(first(usr ORDER BY created_at, seq) FILTER (WHERE usr IS NOT NULL AND usr <> ''), '-') AS user, "
        "coalesce(first(q ORDER BY created_at, seq) FILTER (WHERE q IS NOT NULL AND q <> ''), '-') AS queue "
        "FROM p GROUP BY id), "
        "l AS (SELECT id, list({'event': event, 'conf': conf, 'currentValue': currentValue, "
        "'recommendedValue': recommendedValue} ORDER BY created_at DESC, seq DESC, i) AS recommendations FROM r GROUP BY id) "
        "SELECT u.id, u.user, u.queue, coalesce(l.recommendations, []) AS recommendations FROM u LEFT JOIN l ON u.id = l.id"
    )


_DOCS = "SELECT * FROM app_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"


def _docs_extract_sql(app_type: int) -> str:
    """Apps of a type joined to their first document, with usage defaults (not for Hive)."""
    return (
        f"SELECT a.id, a.user, a.queue, d.startTime, CAST(coalesce(d.duration, 0) AS BIGINT) AS duration, "
        "CAST(coalesce(d.memorySeconds, 0) AS BIGINT) AS memorySeconds, "
        "CAST(coalesce(d.vcoreSeconds, 0) AS BIGINT) AS vcoreSeconds, "
        "CAST(coalesce(d.totalMapSlotDuration, 0) AS BIGINT) AS totalMapSlotDuration, "
        "CAST(coalesce(d.totalReduceSlotDuration, 0) AS BIGINT) AS totalReduceSlotDuration, "
        "coalesce(d.appt, '') AS generatingQueryType, a.recommendations "
        f"FROM ({apps_sql(app_type)}) a LEFT JOIN ({_DOCS}) d ON a.id = d.id"
    )


APPS_FROM_EVENTS_SQL = apps_sql(APP_TYPE_SPARK)

# One row per recommended setting of each selected event, with its place in the payload.
EVENT_RECOMMENDATIONS_SQL = (
    _parsed_sql(APP_TYPE_SPARK) + " SELECT seq, CAST(i AS INTEGER) AS ordinal, id AS entity_id, created_at, event, "
    "conf, currentValue, recommendedValue FROM r"
)

# MapReduce extract, ordered by memory-seconds then id.
EXTRACT_MR_APPS_SQL = (
    "SELECT row_number() OVER (ORDER BY memorySeconds DESC, id) AS position, id, user, queue, startTime, duration, "
    "memorySeconds, vcoreSeconds, totalMapSlotDuration, totalReduceSlotDuration, generatingQueryType, "
    f"MAP {{}}::MAP(VARCHAR, VARCHAR) AS conf, recommendations FROM ({_docs_extract_sql(APP_TYPE_MR)})"
)

# Spark extract flattened to one row per app and recommendation.
FLAT_RECOMMENDATIONS_SQL = (
    "WITH x AS (" + _docs_extract_sql(APP_TYPE_SPARK) + "), "
    "f AS (SELECT id, user, queue, startTime, duration, memorySeconds, vcoreSeconds, "
    "unnest(recommendations) AS rec, unnest(range(len(recommendations))) AS ordinal FROM x) "
    "SELECT id, CAST(ordinal AS INTEGER) AS ordinal, rec.event AS event, rec.conf AS conf, "
    "rec.currentValue AS currentValue, rec.recommendedValue AS recommendedValue, user, queue, startTime, duration, "
    "memorySeconds, vcoreSeconds FROM f"
)

# How often each setting is recommended across the Spark apps, and for how many apps.
RECOMMENDATION_FREQUENCY_SQL = (
    _parsed_sql(APP_TYPE_SPARK) + " SELECT conf, count(*) AS recommendations, count(DISTINCT id) AS apps, "
    "count(DISTINCT recommendedValue) AS distinct_values FROM r GROUP BY conf"
)


def _mentions_sql(marker: str) -> str:
    fields = "concat_ws(chr(1), r.event, r.conf, r.currentValue, r.recommendedValue)"
    return f"coalesce(len(list_filter(recommendations, lambda r: contains(lower({fields}), '{marker}'))) > 0, false)"


def _standing_sql(x: str, m: str, s: str) -> str:
    return f"CASE WHEN {s} > 0 THEN {normal_cdf(f'(({x}) - {m}) / {s}')} ELSE 1.0 END"


# Ranked Spark tuning candidates: costly apps of the extract, scored from the normal
# standing of their recommendation count and duration plus the skew and split bonus.
TUNING_CANDIDATES_SQL = (
    "WITH a AS (" + APPS_FROM_EVENTS_SQL + "), "
    f"d AS ({_DOCS}), "
    "x AS (SELECT a.id, a.user, a.queue, CAST(coalesce(d.duration, 0) AS BIGINT) AS duration, "
    "CAST(coalesce(d.memorySeconds, 0) AS BIGINT) AS memorySeconds, CAST(coalesce(d.vcoreSeconds, 0) AS BIGINT) AS vcoreSeconds, "
    "a.recommendations FROM a LEFT JOIN d ON a.id = d.id), "
    "k AS (SELECT *, CAST(len(recommendations) AS INTEGER) AS numRecs, "
    f"{_mentions_sql('skew detected')} AS skew, "
    f"{_mentions_sql('mapreduce.input.fileinputformat.split.maxsize')} AS split FROM x "
    "WHERE duration >= 180000 AND (vcoreSeconds >= 10000 OR memorySeconds >= 1000000)), "
    "st AS (SELECT avg(numRecs) AS m1, stddev_samp(numRecs) AS s1, avg(duration) AS m2, stddev_samp(duration) AS s2 FROM k), "
    "sc AS (SELECT k.*, round_even(28 * (" + _standing_sql("numRecs", "m1", "s1") + ") + 30 * ("
    + _standing_sql("duration", "m2", "s2") + ") + CASE WHEN skew AND split THEN 22 WHEN skew THEN 8 WHEN split THEN 12 "
    "ELSE 0 END, 2) AS score FROM k, st) "
    "SELECT row_number() OVER (ORDER BY score DESC, id) AS position, id, user, queue, memorySeconds, vcoreSeconds, "
    "recommendations, CAST(NULL AS VARCHAR[]) AS mrJobIds, 0 AS numMrTasks, duration, numRecs, skew, split, score FROM sc"
)

# Scoring a written Spark extract gives the same rows as scoring it fresh.
SCORE_SAVED_EXTRACT_SQL = TUNING_CANDIDATES_SQL


def _annotation_sql() -> str:
    from fleetlens.operators.docs import ANNOTATION_EXCLUDED, DOC_COLUMNS

    fields = [c for c in DOC_COLUMNS if c not in ANNOTATION_EXCLUDED and c != "extra"]

    def text(c):
        if c == "mrJobIds":
            return "CASE WHEN mrJobIds IS NULL THEN NULL ELSE CAST(to_json(mrJobIds) AS VARCHAR) END"
        return f"CAST({c} AS VARCHAR)"

    names = ", ".join(f"'{c}'" for c in fields)
    values = ", ".join(text(c) for c in fields)
    banned = ", ".join(f"'{c}'" for c in DOC_COLUMNS)
    return (
        f"WITH a AS ({apps_sql(APP_TYPE_SPARK)}), x AS (SELECT * FROM ({_DOCS}) WHERE id IN (SELECT id FROM a)), "
        f"f AS (SELECT id, k, v FROM (SELECT id, unnest([{names}]) AS k, unnest([{values}]) AS v FROM x) "
        "WHERE v IS NOT NULL), "
        "e AS (SELECT id, k, json_extract_string(extra, '/' || replace(replace(k, '~', '~0'), '/', '~1')) AS v "
        "FROM (SELECT id, extra, unnest(json_keys(extra)) AS k FROM x "
        "WHERE json_valid(extra) AND json_type(extra) = 'OBJECT') "
        f"WHERE k NOT IN ({banned})), "
        "kv AS (SELECT * FROM f UNION ALL SELECT * FROM e) "
        "SELECT x.id, coalesce(map_from_entries(list({'key': kv.k, 'value': kv.v}) FILTER (WHERE kv.k IS NOT NULL)), "
        "MAP {}::MAP(VARCHAR, VARCHAR)) AS annotation FROM x LEFT JOIN kv ON x.id = kv.id GROUP BY x.id"
    )


# Per extracted Spark app with a document: its other document fields and extra keys as text.
FULL_ANNOTATION_SQL = _annotation_sql()
