"""Near-duplicates by SimHash fingerprints, found through anchor points.

A 64-bit fingerprint has the bits that are set in over half of its shingles' hashes. Two
fingerprints that differ in at most three bits differ in at most one bit of their upper or
of their lower half. In each half the words of a covering code are anchors: every half lies
within the covering radius of one. A fingerprint is copied to every anchor within that
radius plus the bits that may differ, so both fingerprints of a close pair meet at an anchor,
where they are compared on all 64 bits. No close pair is missed.

The code joins the binary Golay code (23 bits, radius 3), the Hamming code (7 bits, radius
1) and 2 plain bits. That is 2^18 anchors and ten copies on average in each half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

SEED = 42
MOST_BITS = 3
# Generator polynomials of the codes, with their lengths and covering radii.
GOLAY, HAMMING = (0b101011100011, 23, 3), (0b1011, 7, 1)
# Fingerprints at one anchor are compared in blocks of at most so many.
BLOCK_ROWS = 2048


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` with A-Z in lower case; 0 without words.

    Shingles are joined by single spaces and hashed by XXH64 with seed 42; a text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of ``text`` as a long; see :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


@cache
def code_patterns(code: tuple[int, int, int]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The remainder of every word, and for each remainder the bit patterns that lead to a code word.

    Patterns have at most the covering radius plus one bits. They come as the padded table
    of patterns, and the table of bits that each has beyond the radius (-1 for padding).
    """
    generator, length, radius = code
    degree = generator.bit_length() - 1
    remainder = np.arange(1 << length, dtype=np.uint32)
    for bit in range(length - 1, degree - 1, -1):
        remainder = np.where(remainder >> bit & 1, remainder ^ np.uint32(generator << (bit - degree)), remainder)
    found: list[list[tuple[int, int]]] = [[] for _ in range(1 << degree)]
    for weight in range(radius + 2):
        for bits in combinations(range(length), weight):
            pattern = sum(1 << b for b in bits)
            found[remainder[pattern]].append((pattern, max(0, weight - radius)))
    width = max(map(len, found))
    table = np.array([p + [(0, -1)] * (width - len(p)) for p in found], dtype=np.int64)
    return remainder, table


def half_anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor near each 32-bit ``half``, one bit beyond the radius at most."""
    parts = []
    shift = 0
    for code in (GOLAY, HAMMING):
        remainder, table = code_patterns(code)
        word = half >> shift & ((1 << code[1]) - 1)
        near = table[remainder[word]]
        parts.append((word[:, None] ^ near[:, :, 0], near[:, :, 1], shift))
        shift += code[1]
    rest = half >> shift
    plain = np.stack([rest, rest ^ 1, rest ^ 2], axis=1)
    parts.append((plain, np.broadcast_to(np.array([0, 1, 1]), plain.shape), shift))
    home, out = [], []
    for words, beyond, at in parts:
        inside = np.argmax(beyond == 0, axis=1)
        home.append(words[np.arange(len(half)), inside] << at)
    center = home[0] | home[1] | home[2]
    out.append((np.arange(len(half)), center))
    for (words, beyond, at), own in zip(parts, home):
        # Each code is perfect, so a word has one anchor inside the radius; the others lie one bit beyond.
        row, column = np.nonzero(beyond == 1)
        out.append((row, center[row] ^ own[row] ^ (words[row, column] << at)))
    return np.concatenate([r for r, _ in out]), np.concatenate([a for _, a in out])


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest connected row) after also connecting rows ``a`` and ``b`` pairwise."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, flat := labels[labels]):
            labels = flat
    return labels


def connected(group: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each row the first row of its group that close pairs connect it to.

    Rows are ordered by group. Each is compared with the next, then the one after it, and
    so on while a group lasts; no list of all close pairs is kept.
    """
    labels, step, rows = np.arange(len(group)), 1, np.arange(len(group))
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rows := rows[rows + step < len(group)]) and len(rows := rows[group[rows] == group[rows + step]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most_bits]
        waiting.append((near, near + step))
        if step % 64 == 0:
            labels, waiting = join_labels(labels, *map(np.concatenate, zip(*waiting))), []
        step += 1
    return join_labels(labels, *map(np.concatenate, zip(*waiting))) if waiting else labels


def close_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b), b < a, that connect the distinct longs ``print`` just as all close pairs do.

    Two fingerprints are close when at most ``most_bits`` (3 at most) bits differ. The
    fingerprints of a crowded anchor are dealt to blocks, and every pair of blocks is compared
    by itself, so the anchor is the work of many tasks. Each connected fingerprint gives
    one pair for an anchor instead of all its close pairs.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"anchors are laid out for at most {MOST_BITS} differing bits")

    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["print"].to_numpy()
            for side in (0, 1):
                row, anchor = half_anchors((prints.view(np.uint64) >> np.uint64(32 * side)).astype(np.int64) & 0xFFFFFFFF)
                yield pd.DataFrame({"anchor": anchor * 2 + side, "print": prints[row]})

    near = prints.select("print").mapInPandas(copies, "anchor long, print long")
    crowded = near.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")).filter("blocks > 1")
    # Block i is needed by the pairs (i, j) and (j, i) for every block j.
    dealt = (
        near.join(crowded, "anchor", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("anchor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "print")
    )
    # Comparisons are put together in groups of a few thousand rows, as a task's unit of work.
    parts = max(1, prints.count() // 2000)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["anchor", "i", "j", "print"], ignore_index=True)
        number = (group[["anchor", "i", "j"]].diff().fillna(0) != 0).any(axis=1).cumsum().to_numpy()
        values = group["print"].to_numpy()
        first = connected(number, values.view(np.uint64), most_bits)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": values[linked], "b": values[first[linked]]}).drop_duplicates()

    part = F.pmod(F.xxhash64("anchor", "i", "j"), F.lit(parts)).alias("part")
    return dealt.select(part, "anchor", "i", "j", "print").groupBy("part").applyInPandas(compare, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b): the smallest node connected to it.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node around it. Each round is written to the
    shared checkpoint folder, so its cost does not grow with the rounds before.
    """
    now, last = materialize(links.select("a", "b"), "links"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        now = materialize(small.filter("a != b").distinct(), "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text), one row for every input row.

    Returns doc_id, text_hash, fingerprint (long), component (the smallest fingerprint of the
    group) and component_id (its smallest doc_id). Rows are in one group when a chain of
    fingerprints that differ in at most ``most_bits`` bits joins them. Equal fingerprints are
    joined by grouping, before any comparison, so copies cost nothing more. Texts
    without words share fingerprint 0. A group whose ids are all null has a null
    component_id.
    """
    marked = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fingerprint")),
        "fingerprints",
    )
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(close_links(prints.select(F.col("fingerprint").alias("print")), most_bits))
    groups = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.select("fingerprint", "component").join(least, "component"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest doc_id.

    Null ids come last, different texts under one id are ordered by hash, and of equal rows one
    stays. All columns are kept.
    """
    last = F.lit(2**63 - 1)
    key = [F.coalesce(F.col("doc_id").cast("bigint"), last).alias("_id"), F.col("text_hash").alias("_hash")]
    found = near_duplicates(docs.select("doc_id", "text"), shingle, most_bits)
    first = found.groupBy("component").agg(F.min(F.struct(*key)).alias("first")).select("first.*")
    marked = docs.withColumns({"_id": F.coalesce(docs["doc_id"].cast("bigint"), last), "_hash": F.xxhash64(docs["text"])})
    return marked.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).drop("_id", "_hash")
