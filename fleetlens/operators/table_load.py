"""Which tables SQL queries read and write, and what those queries cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.docs import hive_mr_rollup, hive_tez_rollup

# Comments and quoted text, closed or running to the end. Possessive, so that long texts need no stack.
COMMENT_OR_QUOTED = (
    r"(?s)--[^\n]*+"
    r"|/\*(?:.*?\*/|.*+)"
    r"|'[^'\\]*+(?:\\.?[^'\\]*+)*+'?+"
    r'|"[^"\\]*+(?:\\.?[^"\\]*+)*+"?+'
)
# The name after FROM or JOIN; looked ahead at, since it may itself be one of these words.
REFERENCE = r"(?i)(?<![\p{L}\p{N}_])(?:FROM|JOIN)(?=\s++([A-Za-z0-9_.`]++))"

# The name that a statement writes to, after the longest of these forms. A word of the form is never taken for the name.
_END = r"(?![\p{L}\p{N}_.`])"
WRITTEN = (
    r"(?i)(?<![\p{L}\p{N}_])(?:INSERT\s++(?:INTO(?:\s++TABLE" + _END + r")?+|OVERWRITE\s++TABLE)"
    r"|CREATE(?:\s++TEMPORARY)?+(?:\s++EXTERNAL)?+\s++TABLE(?:\s++IF\s++NOT\s++EXISTS" + _END + r")?+)(?=\s++([A-Za-z0-9_.`]++))"
)
USAGE = ["id", "memorySeconds", "vcoreSeconds"]


def named_after(sql: Column, form: str) -> Column:
    """Distinct names that follow ``form`` in ``sql`` outside comments and quoted text, in lower case and without back-ticks."""
    names = F.regexp_extract_all(F.regexp_replace(sql, COMMENT_OR_QUOTED, " "), F.lit(form), F.lit(1))
    return F.array_remove(F.array_distinct(F.transform(names, lambda n: F.lower(F.replace(n, F.lit("`"), F.lit(""))))), "")


def referenced_tables(sql: Column) -> Column:
    """Distinct names after FROM or JOIN in ``sql``."""
    return named_after(sql, REFERENCE)


def query_usage(queries: DataFrame, dedup: DataFrame, decoded_blobs: DataFrame) -> DataFrame:
    """Memory- and vcore-seconds of Hive ``queries`` by id: what their child jobs or their Tez application used.

    A query has either child jobs or a Tez application; one with neither has no row.
    """
    return hive_mr_rollup(dedup, queries).select(*USAGE).unionByName(hive_tez_rollup(queries, decoded_blobs).select(*USAGE))


def table_load(dedup: DataFrame, decoded_blobs: DataFrame) -> DataFrame:
    """Per table named in SQL: queries, distinct users, and the memory- and vcore-seconds of the queries.

    ``dedup`` has one document per id. A query costs what its child jobs or its Tez
    application used, and counts in full for each table it names.
    """
    queries = dedup.filter(F.col("queryStringFull").isNotNull())
    usage = query_usage(queries, dedup, decoded_blobs)
    named = queries.select("id", "user", F.explode(referenced_tables(F.col("queryStringFull"))).alias("table_name"))
    return named.join(usage, "id", "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("queries"), F.countDistinct("user").alias("users"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in USAGE[1:]])


# Stands for a comment or, with its quote sign behind, for quoted text while both are taken out; never a character of a text.
CUT = "\uffff"
COMMENT = r"(?s)--[^\n]*+|/\*(?:.*?\*/|.*+)"
QUOTED = r"(')[^'\\]*+(?:\\.?[^'\\]*+)*+'?+" + r'|(")[^"\\]*+(?:\\.?[^"\\]*+)*+"?+'


def query_template(sql: Column) -> Column:
    """``sql`` without comments and extra white space, in lower case, with ``?`` for every value or list of values."""
    cut = F.regexp_replace(sql, f"{COMMENT}|{QUOTED}", f"{CUT}$1$2")
    text = F.regexp_replace(F.regexp_replace(cut, f"{CUT}['\"]", "?"), CUT, " ")
    values = F.regexp_replace(text, r"(?<![A-Za-z0-9_.])\.?[0-9][A-Za-z0-9_.]*+", "?")
    lower = F.translate(values, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.trim(F.regexp_replace(lower, r"[ \t\n\x0B\f\r]++", " ")), r"\?(?: ?, ?\?)++", "?")


def hive_query_templates(dedup: DataFrame, decoded_blobs: DataFrame) -> DataFrame:
    """Per query template: its queries, users, cost and when it was first and last run."""
    queries = dedup.filter(F.col("queryStringFull").isNotNull())
    usage = query_usage(queries, dedup, decoded_blobs)
    named = queries.select("id", "user", "startTime", query_template(F.col("queryStringFull")).alias("template"))
    return named.join(usage, "id", "left").groupBy("template").agg(
        F.count(F.lit(1)).alias("queries"), F.countDistinct("user").alias("users"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in USAGE[1:]],
        F.min("startTime").alias("first_start"), F.max("startTime").alias("last_start"))
