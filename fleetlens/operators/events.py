"""Recommendation events: selection, the input cap, unnesting and folding into apps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.json_text import last_of_each_key, strict_json
from fleetlens.functions.ranking import with_position
from fleetlens.params import APP_TYPE_HIVE_ON_TEZ, APP_TYPE_SPARK, EventSelection

# Payload fields the extract reads from an event.
EVENT_PAYLOAD = "struct<va: string, usr: string, q: string, cf: string>"
RECOMMENDATION = "struct<event:string,conf:string,currentValue:string,recommendedValue:string>"
# Id prefixes under which Hive-on-Tez events are delivered a second time.
TEZ_ALIAS_PREFIXES = ("dag_", "application_")

EVENT_COLUMNS = ["seq", "entity_id", "entity_type", "event_type", "event_name", "created_at", "latest", "cluster", "json"]


def selection_condition(sel: EventSelection) -> Column:
    """The predicate of ``sel``: simple comparisons that reach the Parquet scan."""
    cond = (
        (F.col("entity_type") == F.lit(sel.app_type))
        & (F.col("latest") == 1)
        & (F.col("created_at") >= F.lit(sel.window.start))
        & (F.col("created_at") < F.lit(sel.window.end))
    )
    if not sel.all_clusters:
        cond &= F.col("cluster") == F.lit(sel.cluster) if sel.cluster is not None else F.lit(False)
    if sel.app_type == APP_TYPE_SPARK:
        cond &= (F.col("event_type") == "SU") | F.col("event_name").isNotNull()
    else:
        cond &= F.col("event_type") == "SU"
    if sel.app_type == APP_TYPE_HIVE_ON_TEZ:
        for prefix in TEZ_ALIAS_PREFIXES:
            cond &= ~F.startswith(F.col("entity_id"), F.lit(prefix))
    return cond


def summary_events(events: DataFrame, sel: EventSelection) -> DataFrame:
    """Current summary events of one app type, cluster and half-open time window.

    Spark apps also take every named event. Hive-on-Tez drops the alias copies of each
    event (ids that literally begin with ``dag_`` or ``application_``). All predicates
    are simple comparisons, so they reach the Parquet scan.
    """
    return events.select(*EVENT_COLUMNS).filter(selection_condition(sel))


def summary_events_of_types(events: DataFrame, sels: list[EventSelection]) -> DataFrame:
    """The selected events of several app types in one scan, tagged with ``app_type``.

    The types are distinct entity types, so an event matches at most one selection.
    """
    tag = F.lit(None).cast("int")
    for sel in reversed(sels):
        tag = F.when(selection_condition(sel), F.lit(sel.app_type)).otherwise(tag)
    return events.select(*EVENT_COLUMNS).select("*", tag.alias("app_type")).filter(F.col("app_type").isNotNull())


def _newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("seq").desc()]


def latest_events(selected: DataFrame, max_events: int) -> DataFrame:
    """The newest ``max_events`` selected events with their position (1 = newest).

    ``max_events <= 0`` keeps all. Positions come from a range-partitioned sort, so
    neither the cap nor the numbering funnels the events through one task.
    """
    kept = capped_events(selected, max_events).select("seq", "entity_id", "created_at", "json")
    ranked = with_position(kept, _newest_first())
    if max_events > 0:  # events that tie with the last one are beyond the cap
        ranked = ranked.filter(F.col("position") <= max_events)
    return ranked.select("position", "seq", "entity_id", "created_at", "json")


def capped_events(selected: DataFrame, max_events: int) -> DataFrame:
    """The selected events that survive the cap, without numbering them.

    A count of the selection (a scan of filtered key columns) decides whether the cap
    bites at all. When it does, the cut-off key, the ``max_events``-th newest
    (created_at, seq), is computed from the two narrow key columns only and applied as
    a scalar filter, so the payload is never sorted.
    """
    if max_events <= 0 or selected.select("seq").count() <= max_events:
        return selected
    keys = with_position(selected.select("created_at", "seq"), _newest_first())
    cutoff = keys.filter(F.col("position") == max_events).select(F.struct("created_at", "seq")).scalar()
    return selected.filter(cutoff.isNull() | (F.struct("created_at", "seq") >= cutoff))


def capped_events_of_types(selected: DataFrame, max_events: int) -> DataFrame:
    """The events of each ``app_type`` that survive that type's cap.

    One aggregation counts the events of every type (at most four rows reach the
    driver); only the types over the cap get a cut-off key, computed from the narrow
    key columns and applied as a scalar subquery.
    """
    if max_events <= 0:
        return selected
    counts = selected.groupBy("app_type").agg(F.count(F.lit(1)).alias("n")).collect()
    over = [r["app_type"] for r in counts if r["n"] > max_events]
    if not over:
        return selected
    keys = with_position(selected.filter(F.col("app_type").isin(over)).select("app_type", "created_at", "seq"),
                         _newest_first(), within=["app_type"])
    keep = F.lit(True)
    for app_type in over:
        cutoff = keys.filter((F.col("app_type") == app_type) & (F.col("position") == max_events)).select(
            F.struct("created_at", "seq")).scalar()
        keep &= (F.col("app_type") != F.lit(app_type)) | (F.struct("created_at", "seq") >= cutoff)
    return selected.filter(keep)


def event_count(selected: DataFrame) -> DataFrame:
    """Number of selected events, before any cap."""
    return selected.agg(F.count(F.lit(1)).alias("n"))


# Arrival numbers are looked at in runs of so many.
ARRIVAL_RUN = 1 << 17


def late_event_share(selected: DataFrame, run: int = ARRIVAL_RUN) -> DataFrame:
    """Per app type and UTC day, the share of events that arrived after a newer event of their app.

    ``selected`` has app_type, entity_id, seq (the order of arrival) and created_at. The newest
    time seen so far is carried over runs of arrival numbers, so that an app with a large share
    of all events is the work of many tasks. Events without an app id are never late.
    """
    rows = selected.select("app_type", "entity_id", "seq", "created_at", F.floor(F.col("seq") / run).alias("run"))
    app = ["app_type", "entity_id"]
    earlier_runs = Window.partitionBy(*app).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy(*app, "run").agg(F.max("created_at").alias("newest")).select(
        *app, "run", F.max("newest").over(earlier_runs).alias("before_run"))
    inside = Window.partitionBy(*app, "run").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.col("entity_id").isNotNull() & (F.greatest("before_run", "in_run") > F.col("created_at")), F.lit(False))
    judged = rows.withColumn("in_run", F.max("created_at").over(inside)).join(newest, [*app, "run"], "left")
    return judged.groupBy("app_type", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late"), (F.count_if(late) / F.count(F.lit(1))).alias("late_share"))


def event_names(events: DataFrame) -> DataFrame:
    """Distinct non-null event names over the whole table."""
    return events.select("event_name").filter(F.col("event_name").isNotNull()).distinct()


def parse_payload(events: DataFrame) -> DataFrame:
    """Add ``p``, the parsed payload, and ``cf``, its settings as key and JSON text; null for malformed text."""
    parsed = events.withColumn("p", strict_json(F.col("json"), EVENT_PAYLOAD))
    return parsed.withColumn("cf", F.from_json("p.cf", "map<string,string>"))


def setting(entry: Column, name: str) -> Column:
    """Field ``name`` of a recommended setting; null where the entry isn't an object with it."""
    return F.get_json_object(entry, f"$.{name}")


def event_recommendations(events: DataFrame) -> DataFrame:
    """One row per entry of each event's ``cf`` object, with its 0-based place in the payload."""
    parsed = parse_payload(events)
    return parsed.select(
        "seq", "entity_id", "created_at", F.col("p.va").alias("event"),
        F.posexplode(F.map_entries("cf")).alias("ordinal", "e"),
    ).select(
        "seq", F.col("ordinal").cast("int").alias("ordinal"), "entity_id", "created_at", "event",
        F.col("e.key").alias("conf"), setting(F.col("e.value"), "cset").alias("currentValue"),
        setting(F.col("e.value"), "nset").alias("recommendedValue"),
    )


def first_non_empty(value: Column) -> Column:
    """The value of the oldest event (created_at, then seq) where it is a non-empty string."""
    present = value.isNotNull() & (value != "")
    return F.coalesce(F.min_by(F.when(present, value), F.when(present, F.struct("created_at", "seq"))), F.lit("-"))


def app_event_rows(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per event: ``by`` columns, app id, user and queue texts, and its entries (null when it has none)."""
    parsed = parse_payload(events)
    entries = F.transform(
        F.map_entries("cf"),
        lambda e, i: F.struct(
            i.alias("i"), F.col("p.va").alias("event"), e["key"].alias("conf"),
            setting(e["value"], "cset").alias("currentValue"), setting(e["value"], "nset").alias("recommendedValue"),
        ),
    )
    return parsed.select(
        *by, F.col("entity_id").alias("id"), "created_at", "seq",
        F.col("p.usr").alias("usr"), F.col("p.q").alias("q"),
        F.when(F.size(F.map_entries("cf")) > 0, F.struct(F.col("created_at"), F.col("seq"), entries.alias("recs"))).alias("ev"),
    )


def fold_app_events(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group event rows by app: oldest non-empty user and queue, and the list of events with entries.

    Every aggregate is order-independent, so the same fold serves batch runs and a
    streaming aggregation whose events arrive in any order.
    """
    return rows.groupBy(*by, "id").agg(
        first_non_empty(F.col("usr")).alias("user"),
        first_non_empty(F.col("q")).alias("queue"),
        F.collect_list("ev").alias("evs"),
    )


def finish_apps(folded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Order each app's events newest first and concatenate their entries in payload order."""
    ordered = F.array_sort(
        "evs",
        lambda a, b: F.when(a["created_at"] > b["created_at"], -1).when(a["created_at"] < b["created_at"], 1)
        .when(a["seq"] > b["seq"], -1).when(a["seq"] < b["seq"], 1).otherwise(0),
    )
    recs = F.flatten(F.transform(ordered, lambda ev: F.transform(
        ev["recs"], lambda r: F.struct(r["event"].alias("event"), r["conf"].alias("conf"),
                                       r["currentValue"].alias("currentValue"),
                                       r["recommendedValue"].alias("recommendedValue")))))
    return folded.select(
        *by, "id", "user", "queue",
        F.coalesce(recs, F.array().cast(f"array<{RECOMMENDATION}>")).alias("recommendations"),
    )


def apps_from_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fold events into one row per app: user, queue and all recommendations, newest first.

    Each event contributes its ``cf`` entries in payload order; events are ordered by
    (created_at, seq) descending. Aggregation is partial on the map side; the final
    array of an app is built once, in the task that owns the app.
    """
    by = list(by)
    return finish_apps(fold_app_events(app_event_rows(events, by), by), by)


# Envelope keys removed from an insight payload.
INSIGHT_ENVELOPE_KEYS = ["@class", "vid", "va", "vt", "vn", "vi", "yg", "yt", "yid", "usr", "q", "cl", "sr", "dr", "tg", "cf", "aid"]


def app_insights(events: DataFrame, app_ids: DataFrame) -> DataFrame:
    """Per app, its current insight events as JSON objects, newest first.

    Each object is the payload without the envelope keys, plus ``event`` taken from
    ``va`` unless the payload has its own ``event``. Values keep their JSON types
    (the payload is read as ``map<string, variant>``). Apps without insights get an
    empty array. No time, cluster or type filter applies to the insights.
    """
    ids = app_ids.select(F.col("id").alias("entity_id")).distinct()
    envelope = F.array(*[F.lit(k) for k in INSIGHT_ENVELOPE_KEYS])
    insights = (
        events.filter((F.col("latest") == 1) & (F.col("event_type") != "SU"))
        .select("entity_id", "created_at", "seq", "json")
        .join(ids, "entity_id", "left_semi")
        .select("entity_id", "created_at", "seq", last_of_each_key(strict_json(F.col("json"), "map<string,variant>")).alias("m"))
        .filter(F.col("m").isNotNull())
    )
    body = F.map_filter("m", lambda k, v: ~F.array_contains(envelope, k))
    with_event = F.when(
        F.map_contains_key("m", "event") | F.element_at("m", F.lit("va")).isNull(), body
    ).otherwise(F.map_concat(body, F.create_map(F.lit("event"), F.element_at("m", F.lit("va")))))
    per_app = insights.select(
        "entity_id", F.struct("created_at", "seq", F.to_json(with_event).alias("doc")).alias("ev")
    ).groupBy("entity_id").agg(F.collect_list("ev").alias("evs"))
    ordered = F.array_sort(
        "evs",
        lambda a, b: F.when(a["created_at"] > b["created_at"], -1).when(a["created_at"] < b["created_at"], 1)
        .when(a["seq"] > b["seq"], -1).when(a["seq"] < b["seq"], 1).otherwise(0),
    )
    docs = per_app.select("entity_id", F.transform(ordered, lambda e: e["doc"]).alias("insights"))
    return ids.join(docs, "entity_id", "left").select(
        F.col("entity_id").alias("id"),
        F.coalesce(F.col("insights"), F.array().cast("array<string>")).alias("insights"),
    )
