"""Exact top-k inner products by aggregating score lists without random access.

Candidates are dealt to blocks. In a block every dimension is a list of components whose highest
and lowest entries are known; lists are read one after the other, those that can change scores most
first. What has been read is each candidate's partial sum, and the ends of the unread lists bound
what may still come. Reading stops once few outsiders' upper bounds reach the k-th best lower
bound, and only for those left are the scores resolved from the unread lists. Queries of a block
read in lockstep, so that each list costs one column of a matrix product, and reading them all costs
no more than computing every score. The best k of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds are compared when the unread lists can still change scores by these shares of all lists' range.
CHECKS = (0.5, 0.2, 0.05, 0.0)
# A query's scores are resolved once at most so many candidates are left for each place.
LEFT_A_PLACE = 8


def reading_order(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """The lists to read before each comparison of bounds, those with the widest range of contributions first."""
    width = np.abs(queries).max(axis=0, initial=0) * (high - low)
    order = np.argsort(-width, kind="stable")
    unread = width.sum() - np.cumsum(width[order])
    cuts = [int(np.searchsorted(-unread, -share * width.sum())) + 1 for share in CHECKS[:-1]]
    return [part for part in np.split(order, np.minimum(cuts, len(order))) if len(part)]


def kth_at_least(scores: np.ndarray, k: int) -> np.ndarray:
    """A lower bound of each row's ``k``-th highest score, from the highest scores of groups of candidates."""
    n = scores.shape[1]
    if n <= k:
        return np.full(len(scores), -np.inf)
    starts = np.unique(np.linspace(0, n, min(n, 16 * k) + 1).astype(int)[:-1])
    tops = np.maximum.reduceat(scores, starts, axis=1)
    return np.partition(tops, len(starts) - k, axis=1)[:, len(starts) - k]


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query index, candidate index, score) of each query's best ``k`` in one block, ties to smaller ids.

    Candidates with the query's own id take no part. The fourth value is the number of list entries read.
    """
    n, out, read = len(vectors), [], 0
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    # Sums up to 2^24 are exact in single precision.
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if most < 2**24 else np.float64
    lists, asked = vectors.T.astype(kind), queries.astype(kind)
    order = reading_order(queries, low, high)
    for part in np.array_split(np.arange(len(queries)), max(1, len(queries) * n // 4_000_000)):
        partial = np.zeros((len(part), n), kind)
        partial[query_ids[part, None] == ids[None, :]] = -np.inf
        for i, dims in enumerate(order, 1):
            partial += asked[np.ix_(part, dims)] @ lists[dims]
            read += len(part) * len(dims) * n
            unread = np.concatenate([np.zeros(0, int), *order[i:]])
            ends = np.stack([queries[np.ix_(part, unread)] * low[unread], queries[np.ix_(part, unread)] * high[unread]])
            worst, best = ends.min(axis=0).sum(axis=1), ends.max(axis=0).sum(axis=1)
            left = partial >= np.maximum(kth_at_least(partial, k) + worst - best, np.finfo(kind).min)[:, None]
            settled = (left.sum(axis=1) <= LEFT_A_PLACE * k) | (i == len(order))
            for row in np.flatnonzero(settled):
                found = np.flatnonzero(left[row])
                scores = vectors[found] @ queries[part[row]]
                best_first = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best_first), part[row]), found[best_first], scores[best_first]))
            part, partial = part[~settled], partial[~settled]
            if not len(part):
                break
    return [*(np.concatenate(x) for x in zip(*out)), read] if out else [*[np.zeros(0, int)] * 3, read]


def rectangle(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of one integer matrix; shorter ones end in zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int, query_block: int = 4096, row_block: int = 8192) -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows of ``vectors``.

    ``vectors`` has vec_id (long) and vector (array of long); ``is_query`` marks the
    queries. Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id;
    fewer rows when there are fewer candidates. Rows with a null id or vector, or a null
    component, take no part. A query id that occurs more than once is asked once, with
    its smallest vector; repeated candidates stay apart, and rows with the query's own id are
    not its candidates.

    Every pair of a block of queries and a block of candidates is one task's work, so
    memory is bounded by the block sizes and both tables may grow.
    """
    rows = vectors.select("vec_id", "vector").filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    )
    asked = rows.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_rows, n_asked = rows.count(), asked.count()
    row_blocks, query_blocks = max(1, -(-n_rows // row_block)), max(1, -(-n_asked // query_block))
    mixed = F.xxhash64("vec_id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("query_part", F.pmod(mixed, F.lit(query_blocks)).cast("int")).withColumn("row_part", every(row_blocks))
    right = rows.withColumn("row_part", F.pmod(mixed, F.lit(row_blocks)).cast("int")).withColumn("query_part", every(query_blocks))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        both = rectangle(pd.concat([queries["vector"], candidates["vector"]], ignore_index=True))
        ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, row, score, _ = block_top_k(both[: len(queries)], query_ids, both[len(queries) :], ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[row], "score": score})

    parts = ["query_part", "row_part"]
    best = left.groupBy(*parts).cogroup(right.groupBy(*parts)).applyInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
