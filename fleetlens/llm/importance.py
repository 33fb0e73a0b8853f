"""Resample documents towards a target collection by importance weights.

Words and pairs of neighbouring words are hashed to a fixed number of buckets. A bucket's gain is
the log ratio of its share in the target texts to its share in all documents; a document
weighs the mean gain of its features. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement in proportion to their importance.

The cutoff between drawn and other documents is found without sorting all of them: a quantile
sketch proposes a bracket of scores, exact counts outside it confirm or widen it, and only the
rows inside are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import with_position
from fleetlens.session import materialize

BUCKETS = 10_000
# Digits, small letters and all bytes beyond ASCII are parts of words, capitals become small, the rest separates.
WORD_BYTES = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
# The sketch ranks a score to within this share of all rows.
SKETCH_ERROR = 1e-3


def feature_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of all words and pairs of neighbouring words of a UTF-8 text, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    pairs = map(b" ".join, zip(words, words[1:]))
    hashes = np.fromiter(map(zlib.crc32, chain(words, pairs)), dtype=np.int64, count=max(0, 2 * len(words) - 1))
    return hashes % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts`` (text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(BUCKETS, dtype=np.int64)
    # At most one row for each bucket reaches the driver.
    for row in texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


@dataclass(frozen=True)
class ImportanceWeights:
    """Gain of each feature bucket, in thousandths."""

    gains: np.ndarray

    @classmethod
    def between(cls, source: DataFrame, target: DataFrame) -> ImportanceWeights:
        """Gains from ``source`` to ``target`` (both with text), counted over all rows with one more for every bucket."""
        s, t = bucket_counts(source).astype(float), bucket_counts(target).astype(float)
        return cls(np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64))

    def of(self, text: Column) -> Column:
        """Struct (n_features, weight) of ``text``; both 0 for null and for texts without a word."""
        gains = self.gains

        @F.pandas_udf("n_features long, weight long")
        def weigh(texts: pd.Series) -> pd.DataFrame:
            rows = [(len(b), int(gains[b].sum()) // len(b) if len(b) else 0) for b in map(feature_buckets, texts)]
            return pd.DataFrame(rows, columns=["n_features", "weight"])

        return weigh(text.cast("binary"))


def gumbel(key: Column, seed: str) -> Column:
    """Standard Gumbel noise in thousandths, rounded down, from a hash of ``seed`` and ``key``; null counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_bracket(rows: DataFrame, k: int, n: int, error: float = SKETCH_ERROR) -> tuple[int, int, int]:
    """Scores (low, high) between which the ``k``-th highest of ``n`` lies, and how many rows are above high.

    The sketch only proposes; the exact counts decide. A bracket that misses is widened, at last to all rows.
    """
    while True:
        at = 1 - k / n
        ends = rows.agg(F.percentile_approx("score", [max(0.0, at - error), min(1.0, at + error)], int(2 / SKETCH_ERROR))).first()[0]
        low, high = (ends[0] if at > error else -(1 << 62)), (ends[1] if at + error < 1 else 1 << 62)
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < k <= above + within:
            return low, high, above
        error *= 4


def highest(rows: DataFrame, k: int, n: int) -> Column | None:
    """Condition that holds for the ``k`` first of the ``n`` rows by falling score, then id and row; None for no row.

    ``rows`` has score, doc_id and row, a number that no two rows share. Null ids come last.
    """
    if k <= 0:
        return None
    low, high, above = score_bracket(rows, k, n)
    last = with_position(rows.filter(F.col("score").between(low, high)), in_order()).filter(F.col("position") == k - above).first()
    tied = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.col("row"))
    edge = F.struct(F.lit(last["doc_id"] is None), F.lit(last["doc_id"] or 0).cast("bigint"), F.lit(last["row"]).cast("bigint"))
    return (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (tied <= edge))


def in_order() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row").asc()]


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: str = "7") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` more often.

    ``docs`` has doc_id (long) and text, ``target`` has text. Returns every document with
    n_features, weight, score (weight and noise) and rank, its place among the drawn documents by
    falling score, ties to the smaller id; null for the others. Texts that are null or hold no word
    weigh 0 and are never drawn. Repeated ids are documents of their own with equal noise;
    a null id is drawn like any other. The same rows give the same draw.
    """
    found = ImportanceWeights.between(docs, target).of(F.col("text"))
    rows = docs.select("doc_id", found.alias("found")).select("doc_id", "found.n_features", "found.weight")
    rows = materialize(
        rows.withColumns({"score": F.col("weight") + gumbel(F.col("doc_id"), seed), "row": F.monotonically_increasing_id()}), "importance")
    # A text of w words has 2 w - 1 features.
    able = F.col("n_features") >= 2 * least_words - 1
    n = rows.filter(able).count()
    chosen = highest(rows.filter(able), percent * n // 100, n)
    drawn = F.lit(False) if chosen is None else able & chosen
    ranked = with_position(rows.filter(drawn), in_order(), "rank")
    return ranked.unionByName(rows.filter(~drawn).withColumn("rank", F.lit(None).cast("bigint"))).drop("row")
