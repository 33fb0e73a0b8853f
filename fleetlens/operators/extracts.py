"""App extracts: apps with recommendations, usage, settings and child-job rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import with_position
from fleetlens.operators.blobs import spark_app_conf
from fleetlens.operators.docs import app_doc_dedup, hive_mr_rollup, hive_tez_rollup
from fleetlens.operators.events import RECOMMENDATION
from fleetlens.params import APP_TYPE_HIVE, APP_TYPE_HIVE_ON_TEZ, APP_TYPE_MR, APP_TYPE_SPARK

def _empty_conf():
    return F.create_map().cast("map<string,string>")

SPARK_COLUMNS = ["id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds", "conf", "recommendations"]
MR_COLUMNS = ["id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds",
              "totalMapSlotDuration", "totalReduceSlotDuration", "generatingQueryType", "conf", "recommendations"]
HIVE_COLUMNS = ["id", "user", "queue", "requestUser", "queryString", "startTime", "duration", "memorySeconds",
                "vcoreSeconds", "totalMapSlotDuration", "totalReduceSlotDuration", "mrJobIds", "tezId", "conf",
                "recommendations"]
ALL_TYPES_COLUMNS = ["app_type", "id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds",
                     "totalMapSlotDuration", "totalReduceSlotDuration", "generatingQueryType", "requestUser",
                     "queryString", "mrJobIds", "tezId", "conf", "recommendations"]
COLUMN_TYPES = {
    "app_type": "int", "id": "string", "user": "string", "queue": "string", "startTime": "timestamp",
    "duration": "bigint", "memorySeconds": "bigint", "vcoreSeconds": "bigint", "totalMapSlotDuration": "bigint",
    "totalReduceSlotDuration": "bigint", "generatingQueryType": "string", "requestUser": "string",
    "queryString": "string", "mrJobIds": "array<string>", "tezId": "string", "conf": "map<string,string>",
    "recommendations": f"array<{RECOMMENDATION}>",
}


TYPE_COLUMNS = {
    APP_TYPE_SPARK: SPARK_COLUMNS,
    APP_TYPE_MR: MR_COLUMNS,
    APP_TYPE_HIVE: HIVE_COLUMNS,
    APP_TYPE_HIVE_ON_TEZ: HIVE_COLUMNS,
}
HIVE_TYPES = (APP_TYPE_HIVE, APP_TYPE_HIVE_ON_TEZ)
# Document fields an extract reads.
DOC_FIELDS = ["startTime", "duration", "memorySeconds", "vcoreSeconds", "totalMapSlotDuration",
              "totalReduceSlotDuration", "appt", "user", "queryStringFull", "mrJobIds", "appid"]
DOC_TYPES = {"startTime": "timestamp", "duration": "bigint", "memorySeconds": "bigint", "vcoreSeconds": "bigint",
             "totalMapSlotDuration": "bigint", "totalReduceSlotDuration": "bigint", "appt": "string", "user": "string",
             "queryStringFull": "string", "mrJobIds": "array<string>", "appid": "string"}


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def _of_types(types, value, otherwise=None):
    """``value`` for rows whose app_type is in ``types``, else ``otherwise`` (null by default)."""
    cond = F.col("app_type").isin(list(types))
    return F.when(cond, value) if otherwise is None else F.when(cond, value).otherwise(otherwise)


def doc_fields_for(types) -> list[str]:
    """The document fields the extracts of ``types`` read, so the de-duplication scans and shuffles no others."""
    types = set(types)
    fields = {"startTime", "duration"}
    if types & {APP_TYPE_SPARK, APP_TYPE_MR}:
        fields |= {"memorySeconds", "vcoreSeconds"}
    if APP_TYPE_MR in types:
        fields |= {"totalMapSlotDuration", "totalReduceSlotDuration", "appt"}
    if types & set(HIVE_TYPES):
        fields |= {"memorySeconds", "vcoreSeconds", "totalMapSlotDuration", "totalReduceSlotDuration", "user",
                   "queryStringFull", "mrJobIds", "appid"}
    return [f for f in DOC_FIELDS if f in fields]


def extract_apps(apps: DataFrame, docs: DataFrame, decoded_blobs: DataFrame, types, keep: Sequence[str] = (),
                 one_doc_per_id: bool = False) -> DataFrame:
    """Apps of the given types (an ``app_type`` column) with every extract field, in the all-types columns.

    ``docs`` is the raw document table. Each app keeps the fields of its own type and
    nulls elsewhere. Documents are de-duplicated once, on only the fields these types
    read (a Spark extract never moves SQL texts), and joined once for all types;
    settings are merged only for Spark apps, and child-job and Tez rollups are computed
    only for Hive queries, each restricted to the ids that need them before any
    shuffle or decoding. Columns of ``apps`` named in ``keep`` are carried along.
    With ``one_doc_per_id``, ``docs`` are de-duplicated already and have the fields of :func:`doc_fields_for`.
    """
    types = set(types)
    fields = doc_fields_for(types)
    dedup = docs if one_doc_per_id else app_doc_dedup(docs, fields)
    doc_cols = dedup.select("id", F.lit(True).alias("_has_doc"), *[
        (F.col(f) if f in fields else F.lit(None).cast(DOC_TYPES[f])).alias(f"_d_{f}") for f in DOC_FIELDS])
    joined = apps.join(doc_cols, "id", "left")
    if APP_TYPE_SPARK in types:
        spark_ids = apps.filter(F.col("app_type") == APP_TYPE_SPARK).select(F.col("id").alias("entity_id"))
        conf = spark_app_conf(decoded_blobs.join(spark_ids, "entity_id", "left_semi"))
        joined = joined.join(conf.withColumnRenamed("conf", "_conf"), "id", "left")
        conf_col = F.when(F.col("app_type") == APP_TYPE_SPARK, F.coalesce(F.col("_conf"), _empty_conf())).otherwise(_empty_conf())
    else:
        conf_col = _empty_conf()
    if types & set(HIVE_TYPES):
        query_docs = dedup.join(apps.filter(F.col("app_type").isin(list(HIVE_TYPES))).select("id"), "id", "left_semi")
        mr = hive_mr_rollup(dedup, query_docs).select(
            "id", F.col("memorySeconds").alias("_mr_mem"), F.col("vcoreSeconds").alias("_mr_vcore"))
        tez = hive_tez_rollup(query_docs, decoded_blobs).select(
            "id", F.col("memorySeconds").alias("_tez_mem"), F.col("vcoreSeconds").alias("_tez_vcore"))
        joined = joined.join(mr, "id", "left").join(tez, "id", "left")
        has_jobs = F.size(F.coalesce(F.col("_d_mrJobIds"), F.array())) > 0
        tez_id = F.coalesce(F.col("_d_appid"), F.lit(""))

        def rolled(mr_col, tez_col):
            return F.when(has_jobs, F.coalesce(F.col(mr_col), F.lit(0))).when(
                tez_id != "", F.coalesce(F.col(tez_col), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

        mem = _of_types(HIVE_TYPES, rolled("_mr_mem", "_tez_mem"), _zero("_d_memorySeconds"))
        vcore = _of_types(HIVE_TYPES, rolled("_mr_vcore", "_tez_vcore"), _zero("_d_vcoreSeconds"))
    else:
        tez_id = F.coalesce(F.col("_d_appid"), F.lit(""))
        mem, vcore = _zero("_d_memorySeconds"), _zero("_d_vcoreSeconds")
    slot_types = (APP_TYPE_MR, *HIVE_TYPES)
    cols = {
        "app_type": F.col("app_type").cast("int"),
        "id": F.col("id"),
        "user": F.col("user"),
        "queue": F.col("queue"),
        "startTime": F.col("_d_startTime"),
        "duration": _zero("_d_duration"),
        "memorySeconds": mem,
        "vcoreSeconds": vcore,
        "totalMapSlotDuration": _of_types(slot_types, _zero("_d_totalMapSlotDuration")),
        "totalReduceSlotDuration": _of_types(slot_types, _zero("_d_totalReduceSlotDuration")),
        "generatingQueryType": _of_types([APP_TYPE_MR], F.coalesce(F.col("_d_appt"), F.lit(""))),
        "requestUser": _of_types(HIVE_TYPES, F.coalesce(F.col("_d_user"), F.lit("-"))),
        "queryString": _of_types(HIVE_TYPES, F.when(F.col("_has_doc").isNull(), F.lit("-"))
                                 .otherwise(F.coalesce(F.col("_d_queryStringFull"), F.lit("")))),
        "mrJobIds": _of_types(HIVE_TYPES, F.coalesce(F.col("_d_mrJobIds"), F.array().cast("array<string>"))),
        "tezId": _of_types(HIVE_TYPES, tez_id),
        "conf": conf_col,
        "recommendations": F.col("recommendations"),
    }
    return joined.select(*[cols[c].cast(COLUMN_TYPES[c]).alias(c) for c in ALL_TYPES_COLUMNS], *keep)


def extract_for_type(app_type: int, apps: DataFrame, docs: DataFrame, decoded_blobs: DataFrame) -> DataFrame:
    """The extract of one app type, unordered, in that type's columns (``docs`` is the raw document table)."""
    if app_type not in TYPE_COLUMNS:
        raise ValueError(f"unknown app type {app_type}")
    typed = apps.withColumn("app_type", F.lit(app_type).cast("int"))
    return extract_apps(typed, docs, decoded_blobs, [app_type]).select(*TYPE_COLUMNS[app_type])


# Integer columns an extract can be ordered by.
SORTABLE_COLUMNS = ["memorySeconds", "vcoreSeconds", "duration", "totalMapSlotDuration", "totalReduceSlotDuration"]


def order_extract(extract: DataFrame, sort_by: str = "memorySeconds", ascending: bool = False) -> DataFrame:
    """Add ``position``: by ``sort_by``, largest first unless ``ascending``, then id, as the written extract is ordered."""
    if sort_by not in SORTABLE_COLUMNS or sort_by not in extract.columns:
        raise ValueError(f"cannot order the extract by {sort_by!r}; choose one of {SORTABLE_COLUMNS}")
    positioned = with_position(extract, [F.col(sort_by).asc() if ascending else F.col(sort_by).desc(), F.col("id").asc()])
    return positioned.select("position", *extract.columns)
