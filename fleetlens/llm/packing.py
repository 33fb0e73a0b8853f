"""Best-fit packing of documents into training sequences, with conflicts.

Documents are dealt at random to shards; each shard is packed by one task. Open bins are
kept in order of the room left. A document goes to the bin with the least room that still
holds it; where that bin conflicts, the search moves on to the successor until it finds the
tightest compatible bin. A bin carries one bitmap of the duplicate clusters it holds, and
one of the sources that it can take no more of. No cluster stands in a bin twice, and no
source more often than its share of all documents asks for.

Near copies are clusters too. A text has keys made of the least hashes of its three-word
shingles, a few hashes to a key, so texts that share most of their shingles share a key, and
a document belongs to the cluster of each of its keys.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fleetlens.llm.text import word_count

SHINGLE = 3
# Texts with half of their shingles in common share a key in 99.8 % of cases, those with a tenth in 5 %.
KEYS, KEY_HASHES = 48, 3
# Odd factors, each of which puts the shingles' hashes in an order of its own.
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (KEYS * KEY_HASHES, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def copy_keys(text: str | None) -> list[int] | None:
    """Keys of which near copies share at least one; null without words.

    Texts that differ only in white space or case share all keys.
    """
    words = text.lower().encode().split() if text else []
    if not words:
        return None
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    width = min(SHINGLE, len(words))
    hashes = np.array([xxhash.xxh32_intdigest(joined[a:b]) for a, b in zip(starts, ends[width - 1 :].tolist())], dtype=np.uint32)
    least = np.full(len(FACTORS), (1 << 32) - 1, dtype=np.uint32)
    for i in range(0, len(hashes), 1 << 12):
        least = np.minimum(least, (hashes[i : i + (1 << 12)] * FACTORS).min(axis=1))
    return [int.from_bytes(xxhash.xxh64_digest(k.tobytes(), i), "big", signed=True) for i, k in enumerate(least.reshape(KEYS, KEY_HASHES))]


@F.pandas_udf(ArrayType(LongType()))
def _copy_keys(texts: pd.Series) -> pd.Series:
    return pd.Series([copy_keys(t) for t in texts], dtype=object)


def pack(
    sizes: list[int], sources: list[int], clusters: list[int] | list[list[int]], capacity: int, most: list[int]
) -> list[tuple[int, int]]:
    """(bin, offset) of each item, best fit in order of falling size.

    ``sources`` and ``clusters`` hold small numbers; an item has one cluster or a list of
    them. Cluster -1 conflicts with nothing. ``most`` is how many items of each source a bin may hold.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    bins: list[tuple[int, int]] = []  # (room left, bin), ordered
    held: list[list[int]] = []  # of each bin: the bitmaps of its clusters and of the sources it is full of
    counts: list[dict[int, int]] = []  # of each bin: its items by source
    placed = [(0, 0)] * len(sizes)
    for i in order:
        cluster = 0
        for c in clusters[i] if isinstance(clusters[i], list) else [clusters[i]]:
            cluster |= 1 << c if c >= 0 else 0
        source = 1 << sources[i]
        at = bisect_left(bins, (sizes[i], -1))
        while at < len(bins) and (held[bins[at][1]][0] & cluster or held[bins[at][1]][1] & source):
            at += 1
        room, bin_ = bins.pop(at) if at < len(bins) else (capacity, len(held))
        if bin_ == len(held):
            held.append([0, 0])
            counts.append({})
        held[bin_][0] |= cluster
        counts[bin_][sources[i]] = counts[bin_].get(sources[i], 0) + 1
        if counts[bin_][sources[i]] >= most[sources[i]]:
            held[bin_][1] |= source
        placed[i] = (bin_, capacity - room)
        if room > sizes[i]:
            insort(bins, (room - sizes[i], bin_))
    return placed


def most_of_each_source(sizes: np.ndarray, sources: np.ndarray, capacity: int, least: int) -> list[int]:
    """How many items of each source a bin may hold: twice its share of an average bin, and ``least`` in any case.

    A source with half of the items or more has no limit, since nothing else could fill the bins.
    """
    shares = np.bincount(sources) / max(1, len(sources))
    items = capacity / max(1.0, sizes.mean()) if len(sizes) else 1.0
    return np.where(shares >= 0.5, len(sources), np.maximum(least, np.ceil(2 * shares * items))).astype(int).tolist()


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, size in words, source, and as cluster the keys of near copies, for ``docs`` (doc_id, text, source).

    See :func:`copy_keys`; texts without words have no cluster.
    """
    return docs.select("doc_id", word_count(F.col("text")).alias("size"), "source", _copy_keys("text").alias("cluster"))


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 4, shard_rows: int = 8192) -> DataFrame:
    """Place every document of ``docs`` in sequences of ``capacity`` tokens.

    ``docs`` has doc_id, size (tokens), source and cluster (a long, or an array of them
    for a document in several clusters; null conflicts with nothing). Returns doc_id, start and size (the span of the document), sequence (text)
    and offset (where the span begins in the sequence).

    Documents longer than a sequence fill sequences of their own; only their last part is
    packed with others. Nothing is dropped or cut: the spans of a document cover it.
    A sequence takes ``per_source`` documents of a source, more where the source has a large share of all.
    Documents of size 0 or null get one span of size 0 at the start of an existing or
    new sequence. Repeated rows are placed once each. A shard holds about ``shard_rows``
    spans, however large one source or cluster is.
    """
    size = F.coalesce(F.col("size"), F.lit(0)).cast("bigint")
    clusters = F.col("cluster") if isinstance(docs.schema["cluster"].dataType, ArrayType) else F.array("cluster")
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(size - 1, F.lit(0)), F.lit(capacity).cast("bigint"))
    spans = docs.select("doc_id", size.alias("all"), "source", clusters.alias("clusters"), F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.lit(capacity), F.col("all") - F.col("start")).alias("size"), "source", "clusters", F.xxhash64("clusters").alias("mark")
    )
    shards = max(1, -(-docs.count() // shard_rows))

    def pack_shard(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "start", "size", "mark"], ignore_index=True)
        each = part["clusters"].explode()
        numbers, found = pd.factorize(each)
        # Only clusters with several members in the shard can conflict.
        several = np.flatnonzero(np.bincount(numbers[numbers >= 0], minlength=len(found)) > 1)
        bits = dict(zip(several.tolist(), range(len(several))))
        clusters: list[list[int]] = [[] for _ in range(len(part))]
        for row, number in zip(each.index.tolist(), numbers.tolist()):
            if number in bits:
                clusters[row].append(bits[number])
        sources = pd.factorize(part["source"], use_na_sentinel=False)[0]
        most = most_of_each_source(part["size"].to_numpy(), sources, capacity, per_source)
        placed = pack(part["size"].tolist(), sources.tolist(), clusters, capacity, most)
        part["sequence"] = [f"{key[0]}-{b}" for b, _ in placed]
        part["offset"] = [o for _, o in placed]
        return part[["doc_id", "start", "size", "sequence", "offset"]]

    shard = F.pmod(F.xxhash64("doc_id", "start", "size", "mark"), F.lit(shards))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, size long, sequence string, offset long"
    return spans.withColumn("shard", shard).groupBy("shard").applyInPandas(pack_shard, schema)
