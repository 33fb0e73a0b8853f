"""Merkle manifest of a dataset: one hash per part and one over all, with a proof for every record.

Records are ranked over the whole dataset, part by part. Every node of the hash trees is
labelled with the interval of ranks it covers, so a node lies below another exactly when its
interval lies inside the other's. Trees grow level by level from runs of ``FANOUT`` nodes.
Their ancestors are then attached from the top down: at each level, joined by containment within
buckets of one interval's width, and what is left of a parent's interval without the node's own
are its siblings. Only runs of a few nodes are ever grouped, so one part may hold most records.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import with_position
from fleetlens.session import materialize

FANOUT = 8
STEP = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of ``values`` as text, each with its length in bytes and a colon before it, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings(path: Column) -> Column:
    """All digests of a proof in one text, from the record's own siblings up to the root's children."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(digest: Column, path: Column) -> Column:
    """The root that a record with ``digest`` leads to when its siblings are those of ``path``."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def is_top(nodes: DataFrame) -> Column:
    """Whether a node covers its whole tree."""
    return (nodes["lo"] == nodes["first"]) & (nodes["hi"] == nodes["last"])


def bucket(width: int) -> Column:
    """Number of the interval of ``width`` ranks that holds a node, counted from the start of its tree."""
    return F.floor((F.col("lo") - F.col("first")) / width)


def parents_of(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes over each run of children, for every tree that still has several nodes."""
    child = F.struct("lo", "hi", "digest", *[c for c in nodes.columns if c == "record"])
    runs = nodes.filter(~is_top(nodes)).groupBy("first", "last", bucket(width).alias("run")).agg(F.sort_array(F.collect_list(child)).alias("children"))
    digest = F.sha2(F.array_join(F.col("children.digest"), ""), 256)
    return runs.select("first", "last", F.array_min("children.lo").alias("lo"), F.array_max("children.hi").alias("hi"), "children", digest.alias("digest"))


def beside(children: Column, lo: Column, hi: Column) -> Column:
    """Digests of the children whose intervals lie before and after ``lo`` to ``hi``."""
    joined = lambda part: F.array_join(F.transform(part, lambda c: c["digest"]), "")
    return F.struct(
        joined(F.filter(children, lambda c: c["hi"] < lo)).alias("before"), joined(F.filter(children, lambda c: c["lo"] > hi)).alias("after")
    )


def with_proofs(leaves: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Attach to every leaf the siblings of all its ancestors.

    ``leaves`` has first and last (ranks of its tree), lo and hi (its own), digest and record.
    ``crown`` is given the top node of each tree (first, digest) and returns it with ``path``,
    the steps above that node, and ``about``, what to tell every leaf of the tree. Returns
    record, digest, path and about.
    """
    longest = leaves.agg(F.max(F.col("last") - F.col("first"))).first()[0] or 0
    levels, nodes = [], leaves
    while FANOUT ** len(levels) <= longest:
        nodes = materialize(parents_of(nodes, FANOUT ** (len(levels) + 1)), "manifest")
        levels.append(nodes)
        nodes = nodes.drop("children")
    tops = reduce(DataFrame.unionByName, [n.filter(is_top(n)).select("first", "digest") for n in [leaves, *levels]])
    crowns = materialize(crown(tops).select("first", "path", "about"), "manifest")

    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level].drop("digest")
        placed = nodes.filter(is_top(nodes)).join(crowns, "first")
        if above is not None:
            inside = nodes.withColumn("run", bucket(FANOUT ** (level + 2)))
            holds = (inside["first"] == above["in_tree"]) & (inside["run"] == above["in_run"]) & (inside["lo"] >= above["from"]) & (inside["hi"] <= above["to"])
            step = beside(F.col("around"), F.col("lo"), F.col("hi"))
            placed = placed.unionByName(
                inside.filter(~is_top(nodes)).join(above, holds).select(*nodes.columns, F.concat(F.array(step), "path").alias("path"), "about")
            )
        above = placed.select(
            F.col("first").alias("in_tree"), bucket(FANOUT ** (level + 1)).alias("in_run"), F.col("lo").alias("from"), F.col("hi").alias("to"),
            F.col("children").alias("around"), "path", "about",
        )
    alone = leaves.filter(is_top(leaves)).join(crowns, "first").select("record", "digest", "path", "about")
    if above is None:
        return alone
    each = above.withColumn("leaf", F.explode("around"))
    step = beside(F.col("around"), F.col("leaf.lo"), F.col("leaf.hi"))
    return alone.unionByName(each.select("leaf.record", "leaf.digest", F.concat(F.array(step), "path").alias("path"), "about"))


def manifest(records: DataFrame) -> DataFrame:
    """Build the hash trees of ``records`` and return each record with its proof.

    ``records`` has part, key and digest, and any other columns. Within a part, records are
    ordered by key (null first), then digest; every run of eight is hashed to a node, again and
    again, until one is left, the part's subroot. Subroots, ordered by part (null first, then
    by bytes), are hashed to the root in the same way. A record alone in its part is the subroot.

    Returns the columns of ``records`` with subroot, root and ``path``: for every level from the
    record up, the joined digests of its siblings before and after it. Repeated records are leaves
    of their own. An empty table gives no rows.
    """
    columns = [c for c in records.columns if c != "digest"]
    packed = records.select("part", "key", "digest", F.struct(*[F.col(f"`{c}`") for c in columns]).alias("record"))
    order = [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    # Written before it is sorted, so that the digests, and the texts behind them, are read once.
    ranked = with_position(materialize(packed, "manifest"), order, "lo")
    trees = ranked.groupBy("part").agg(F.min("lo").alias("first"), F.max("lo").alias("last")).withColumnRenamed("part", "of")
    leaves = ranked.join(trees, ranked["part"].eqNullSafe(trees["of"])).select("first", "last", "lo", F.col("lo").alias("hi"), "digest", "record")

    def over_parts(subroots: DataFrame) -> DataFrame:
        placed = with_position(subroots, [F.col("first")], "lo")
        bounds = placed.agg(F.lit(1).cast("bigint").alias("first"), F.max("lo").alias("last"))
        nodes = placed.select("lo", F.col("lo").alias("hi"), "digest", F.struct("first").alias("record")).join(F.broadcast(bounds))
        proofs = with_proofs(nodes, lambda top: top.select("first", F.array().cast(STEP).alias("path"), F.col("digest").alias("about")))
        return proofs.select("record.first", "path", F.struct(F.col("digest").alias("subroot"), F.col("about").alias("root")).alias("about"))

    return with_proofs(leaves, over_parts).select(*[F.col(f"record.`{c}`") for c in columns], "digest", "about.subroot", "about.root", "path")
