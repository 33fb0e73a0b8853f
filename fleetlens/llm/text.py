"""Column expressions and bounded training samples shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"


def spaced(text: Column) -> Column:
    """``text`` with every blank character as a space; empty for null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS[1:], F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.regexp_count(trimmed, F.lit(BLANK_RUN)) + 1).cast("bigint")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves remainder ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def spread_passages(text: Column, max_chars: int, places: int = 8) -> Column:
    """``text``, or where it is longer than ``max_chars``, passages of that length in all from ``places`` evenly over it."""
    width = max_chars // places
    room = F.length(text) - width
    passages = F.transform(F.sequence(F.lit(0), F.lit(places - 1)), lambda i: F.substring(text, (1 + F.floor(i * room / (places - 1))).cast("int"), F.lit(width)))
    return F.when(F.length(text) > max_chars, F.array_join(passages, "\n")).otherwise(text)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int, held_out: Column
) -> list[tuple[str, int]]:
    """At most ``per_class`` (text, label) pairs of each label 0 and 1, for fitting a classifier.

    ``docs`` has doc_id and text, ``labels`` has doc_id and the 0/1 column ``label``;
    ``held_out`` is an expression on doc_id of the rows that must not be learnt from.
    Rows are chosen by a hash of their id, so reruns choose the same ones. Of a longer
    text, passages of ``max_chars`` characters from all over it reach the driver, which bounds the
    sample to about 2 * per_class * max_chars characters however large the tables are. Null
    ids, labels and texts are left out; an id with several labels takes the largest.
    """
    marks = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = marks.filter("label = 0").orderBy(*order).limit(per_class).unionByName(
        marks.filter("label = 1").orderBy(*order).limit(per_class)
    )
    # At most 2 * per_class rows are broadcast.
    rows = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", spread_passages(F.col("text"), max_chars).alias("text"))
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .collect()
    )
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with only the columns ``names``, so that other columns can't clash with derived ones."""
    return df.select(*[F.col(f"`{n}`") for n in names])
