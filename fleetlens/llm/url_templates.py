"""URL filter: explicit rules, and path templates judged by their labelled purity.

The paths of each host form a tree of segments, in which variable ones (numbers, hashes, very long
names) are the wildcard ``*``. Going down from the root, branches whose share of bad labels is
statistically alike are merged into one. A template is rejected when the
smoothed share of bad labels among its URLs is high. Hosts and paths are only ever
aggregated by counts, so a host with a large share of all pages stays split over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILDCARD = "*"
# Segments with a digit, long hexadecimal text or a very long name are taken as variable.
VARIABLE = r"[0-9]|^[0-9a-fA-F-]{16,}$|^.{41,}$"


@dataclass(frozen=True)
class UrlRule:
    """``host`` and its subdomains, from the path prefix ``path`` on, are blocked or allowed."""

    host: str
    path: str
    block: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_fit(rules: list[UrlRule], value) -> Column:
    """``value(rule)`` of the longest rule that fits a row's host and path; null when none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return reduce(lambda rest, r: F.when(r.fits(), F.lit(value(r))).otherwise(rest), reversed(ordered), F.lit(None))


def path_shape() -> Column:
    """The segments of a row's ``path``, variable ones as the wildcard."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit(WILDCARD)).otherwise(s))


def joined(segments: Column) -> Column:
    """Path text of an array of segments; empty without any."""
    return F.concat(F.when(F.size(segments) > 0, "/").otherwise(""), F.array_join(segments, "/"))


def path_templates(urls: DataFrame, z: float = 2.0) -> DataFrame:
    """Templates of the paths on hosts that have bad URLs: host, shape, template, labelled and bad.

    ``urls`` has host, path and ``bad`` (boolean label, null if unlabelled); labelled and bad are
    counts over the whole template. Level by level, sibling branches are merged into the wildcard when they
    have labels and their share of bad ones is within ``z`` standard errors of their labelled siblings'.
    A branch without labels is never merged, since nothing shows that it is like another.
    The tree is followed down for as long as there are bad URLs below; the rest of a path is then kept as it is.
    """
    counts = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    shapes = urls.groupBy("host", path_shape().alias("shape")).agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    nodes, ended, level = shapes.withColumn("template", F.lit("")), [], 0
    rest = lambda: F.slice("shape", level + 1, F.greatest(F.size("shape") - level, F.lit(0)))
    while True:
        spoilt = nodes.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")]).filter("all_bad > 0")
        nodes = materialize(nodes.join(spoilt, ["host", "template"], "left"), "templates")
        follow = F.col("all_bad").isNotNull() & (F.size("shape") > level)
        ended.append(nodes.filter(~follow & (F.lit(level > 0) | F.col("all_bad").isNotNull())).select(
            "host", "shape", F.concat("template", joined(rest())).alias("template"), "labelled", "bad"))
        nodes = nodes.filter(follow).withColumn("segment", F.get("shape", F.lit(level)))
        if nodes.isEmpty():
            break
        branches = nodes.groupBy("host", "template", "segment", "all_labelled", "all_bad").agg(*counts)
        others = F.col("all_labelled") - F.col("labelled")
        pooled = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
        distance = F.abs(F.col("bad") / F.col("labelled") - (F.col("all_bad") - F.col("bad")) / others)
        alike = F.when((F.col("labelled") > 0) & (others > 0), distance <= z * error).otherwise(False)
        names = branches.select("host", "template", "segment", F.when(alike, F.lit(WILDCARD)).otherwise(F.col("segment")).alias("name"))
        nodes = nodes.join(names, ["host", "template", "segment"]).select(
            "host", "shape", "labelled", "bad", F.concat("template", F.lit("/"), "name").alias("template"))
        level += 1
    found = reduce(DataFrame.unionByName, ended)
    return found.select("host", "shape", "template").join(found.groupBy("host", "template").agg(*counts), ["host", "template"])


def judge_urls(urls: DataFrame, rules: list[UrlRule], smoothing: float = 4.0, reject_above: float = 0.8) -> DataFrame:
    """Add host, path, rule, template, purity and ``blocked`` to ``urls`` (key columns and url).

    The longest fitting rule decides; its verdicts also label the templates. Where no rule
    fits, a URL is blocked when the share of blocked URLs in its template, smoothed towards one
    half by ``smoothing`` URLs, is above ``reject_above``; a template without labels is
    allowed. Null URLs and URLs without a host have empty host and path and are judged
    like any others. Every input row gives one output row.
    """
    host, path = split_url(F.col("url"))
    parsed = urls.withColumns({"host": host, "path": path})
    parsed = parsed.withColumns({"rule": first_fit(rules, lambda r: r.name).cast("string"), "bad": first_fit(rules, lambda r: r.block).cast("boolean")})
    templates = path_templates(parsed.select("host", "path", "bad")).select(
        "host", "shape", F.col("template").alias("merged"), ((F.col("bad") + smoothing / 2) / (F.col("labelled") + smoothing)).alias("purity")
    )
    return (
        parsed.withColumn("shape", path_shape())
        .join(templates, ["host", "shape"], "left")
        .withColumns({"template": F.coalesce("merged", joined(F.col("shape"))), "blocked": F.coalesce(F.col("bad"), F.col("purity") > reject_above, F.lit(False))})
        .drop("shape", "bad", "merged")
    )
