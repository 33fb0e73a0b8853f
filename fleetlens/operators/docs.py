"""App search documents: one document per id, child-job rollups and annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_text import last_of_each_key, strict_json
from fleetlens.functions.numeric_text import decimal_text_to_long
from fleetlens.params import APP_TYPE_HIVE, APP_TYPE_HIVE_ON_TEZ, APP_TYPE_MR

DOC_COLUMNS = [
    "seq", "id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds",
    "totalMapSlotDuration", "totalReduceSlotDuration", "queryStringFull", "mrJobIds", "appid", "appt", "extra",
]


def app_doc_dedup(docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The document with the lowest ``seq`` for each id, restricted to ``fields`` (default all).

    ``min_by`` aggregates partially on the map side, so a repeated id never
    shuffles more than one candidate per map task. Naming the fields a caller needs
    keeps long texts (SQL, extra) out of the scan and the shuffle.
    """
    cols = DOC_COLUMNS if fields is None else ["seq", "id", *[c for c in fields if c not in ("seq", "id")]]
    rest = [c for c in cols if c != "id"]
    picked = docs.groupBy("id").agg(F.min_by(F.struct(*rest), F.col("seq")).alias("d"))
    return picked.select(*[F.col("id") if c == "id" else F.col(f"d.{c}").alias(c) for c in cols])


def hive_mr_rollup(dedup: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """Memory- and vcore-seconds of each Hive query summed over its distinct child jobs.

    A child listed twice counts once; a child without a document, or with a null
    figure, adds zero. The query's own figures are not used. ``queries`` (default:
    all documents) are the query documents to roll up; child jobs are looked up in
    ``dedup``.
    """
    queries = (dedup if queries is None else queries).filter(F.size(F.coalesce("mrJobIds", F.array())) > 0).select(
        "id", F.array_distinct("mrJobIds").alias("jobs_list"))
    children = queries.select("id", F.explode("jobs_list").alias("job_id"))
    jobs = dedup.select(
        F.col("id").alias("job_id"), F.lit(1).alias("has_doc"),
        F.col("memorySeconds").alias("job_mem"), F.col("vcoreSeconds").alias("job_vcore"))
    rolled = children.join(jobs, "job_id", "left").groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("jobs"),
        F.coalesce(F.sum("has_doc"), F.lit(0)).cast("int").alias("found"),
        F.coalesce(F.sum("job_mem"), F.lit(0)).cast("bigint").alias("memorySeconds"),
        F.coalesce(F.sum("job_vcore"), F.lit(0)).cast("bigint").alias("vcoreSeconds"),
    )
    return rolled


def hive_tez_rollup(dedup: DataFrame, decoded_blobs: DataFrame) -> DataFrame:
    """Memory- and vcore-seconds of Tez-run Hive queries, from the first ``app`` blob of the Tez id.

    Only blobs of the Tez ids in question are decoded: the blobs are semi-joined to
    those ids before the gzip step.
    """
    queries = dedup.filter(
        (F.size(F.coalesce("mrJobIds", F.array())) == 0) & F.col("appid").isNotNull() & (F.col("appid") != "")
    ).select("id", F.col("appid").alias("tezId"))
    first_blob = (
        decoded_blobs.filter(F.col("entity_type") == "app")
        .join(queries.select(F.col("tezId").alias("entity_id")).distinct(), "entity_id", "left_semi")
        .groupBy("entity_id").agg(F.min_by("detail", "seq").alias("detail"))
        .select(F.col("entity_id").alias("tezId"), strict_json(F.col("detail"), "map<string,string>").alias("m"))
    )
    joined = queries.join(first_blob, "tezId", "left")
    found = F.col("m").isNotNull()

    def figure(key):
        return F.when(found, F.coalesce(decimal_text_to_long(F.col("m")[key]), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    return joined.select("id", "tezId", found.alias("found"), figure("memorySeconds").alias("memorySeconds"),
                         figure("vcoreSeconds").alias("vcoreSeconds"))


# Document fields an extract already carries, which annotations leave out, by app type.
ANNOTATION_EXCLUDED = ["seq", "id", "user", "queue", "startTime", "duration", "memorySeconds", "vcoreSeconds"]
ANNOTATION_EXCLUDED_MR = ["totalMapSlotDuration", "totalReduceSlotDuration", "appt"]
ANNOTATION_EXCLUDED_HIVE = ["totalMapSlotDuration", "totalReduceSlotDuration", "queryStringFull", "mrJobIds"]


def _as_text(df: DataFrame, name: str):
    dtype = dict(df.dtypes)[name]
    col = F.col(name)
    if dtype.startswith(("array", "struct", "map")):
        return F.to_json(col)
    if dtype.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return col.cast("string")


def full_annotation(dedup: DataFrame, app_ids: DataFrame, app_type: int) -> DataFrame:
    """Per app with a document: every other non-null document field and ``extra`` key, as text.

    A key of ``extra`` that repeats a field name takes the field's value.
    """
    excluded = set(ANNOTATION_EXCLUDED)
    if app_type == APP_TYPE_MR:
        excluded |= set(ANNOTATION_EXCLUDED_MR)
    if app_type in (APP_TYPE_HIVE, APP_TYPE_HIVE_ON_TEZ):
        excluded |= set(ANNOTATION_EXCLUDED_HIVE)
    fields = [c for c in DOC_COLUMNS if c not in excluded and c != "extra"]
    docs = dedup.join(app_ids.select("id").distinct(), "id", "left_semi")
    field_map = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(c) for c in fields]), F.array(*[_as_text(dedup, c) for c in fields])),
        lambda k, v: v.isNotNull(),
    )
    extra = F.coalesce(last_of_each_key(strict_json(F.col("extra"), "map<string,string>")), F.create_map().cast("map<string,string>"))
    banned = F.array(*[F.lit(c) for c in sorted(excluded | set(fields) | {"extra"})])
    extra_kept = F.map_filter(extra, lambda k, v: ~F.array_contains(banned, k))
    return docs.select("id", F.map_concat(extra_kept, field_map).alias("annotation"))
