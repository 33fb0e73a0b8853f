"""Which tables each table is built from, through any number of SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.table_load import USAGE, WRITTEN, named_after, query_usage, referenced_tables
from fleetlens.session import materialize


def reachable(edges: DataFrame) -> DataFrame:
    """All (start, end) pairs for which ``edges`` (start, end) lead from one to the other; cycles end.

    Every pass joins the pairs with themselves, which doubles the length of the paths they stand
    for, until a pass finds nothing new.
    """
    pairs = materialize(edges.select("start", "end").distinct(), "lineage")
    known = pairs.count()
    while True:
        further = pairs.select(F.col("start").alias("end"), F.col("end").alias("beyond"))
        longer = pairs.join(further, "end").select("start", F.col("beyond").alias("end"))
        pairs = materialize(pairs.unionByName(longer).distinct(), "lineage")
        found = pairs.count()
        if found == known:
            return pairs
        known = found


def table_lineage(dedup: DataFrame, decoded_blobs: DataFrame) -> DataFrame:
    """Per table read or written: the tables it is built from, their writers, and what those queries cost.

    ``dedup`` has one document per id. A written table is built from every table that a query writing it
    reads. Queries that write the same tables are summed before they meet all tables built from those.
    """
    sql = F.col("queryStringFull")
    queries = dedup.filter(sql.isNotNull())
    # Written once: the SQL texts are read and searched a single time.
    named = materialize(
        queries.select("id", referenced_tables(sql).alias("reads"), F.array_sort(named_after(sql, WRITTEN)).alias("writes"))
        .filter((F.size("reads") > 0) | (F.size("writes") > 0)), "lineage")
    usage = query_usage(queries, dedup, decoded_blobs)
    written = named.filter(F.size("writes") > 0)
    built = written.select(F.explode("writes").alias("start"), "reads").distinct()
    paths = reachable(built.select("start", F.explode("reads").alias("end"))).filter("start <> end")

    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in USAGE[1:]]
    jobs = written.join(usage, "id", "left").groupBy("writes").agg(F.count(F.lit(1)).alias("writers"), *sums)
    names = written.select(F.explode("writes").alias("start")).distinct()
    scope = paths.unionByName(names.select("start", F.col("start").alias("end")))
    of_table = jobs.select("*", F.explode("writes").alias("end")).join(scope, "end")
    cost = of_table.dropDuplicates(["start", "writes"]).groupBy("start").agg(F.sum("writers").alias("writers"), *sums)
    upstream = paths.groupBy("start").agg(F.array_sort(F.collect_set("end")).alias("upstream"))
    every = named.select(F.explode(F.concat("reads", "writes")).alias("start")).distinct()
    return every.join(upstream, "start", "left").join(cost, "start", "left").select(
        F.col("start").alias("table_name"), F.coalesce("upstream", F.array().cast("array<string>")).alias("upstream"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("writers", *USAGE[1:])])
