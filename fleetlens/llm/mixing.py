"""Mix sources to target weights in fixed-length blocks of words.

Each source is one long stream of words, cut into blocks of equal length. The mix is a row
of slots, grouped in output shards. Every shard draws how many slots each source gets from
a multinomial whose chances are what the source still has to give, so the totals meet the
targets. A source's slots take its blocks in a pseudorandom order, all of them once before
any of them again, and its last slot takes only as many words as are missing. Joining slots and
documents by block number says which words go to which shard.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetlens.llm.text import word_count
from fleetlens.session import materialize

BLOCK_WORDS = 2048
# Slots in an output shard; there are more of them where a mix would otherwise have over MOST_SHARDS shards.
SHARD_SLOTS = 1 << 12
MOST_SHARDS = 10_000
# About as many documents are numbered together by one window group.
CHUNK_ROWS = 1000
MOST_REPEATS = 3


def target_sizes(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``; none gets over ``most`` times its size.

    What a source can't take is shared among the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, open_ = np.zeros(len(sizes)), sizes > 0
    left = sizes.sum()
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share > most * sizes)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over] = most * sizes[over]
        left -= out[over].sum()
        open_ &= ~over
    return out


def shard_draws(quotas: np.ndarray, shard_slots: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows); the columns add up to ``quotas``."""
    rng, left, shards = np.random.default_rng(seed), quotas.astype(np.int64), []
    while left.sum() > shard_slots:
        drawn = np.zeros_like(left)
        while (missing := shard_slots - drawn.sum()) > 0:
            rest = left - drawn
            drawn += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        shards.append(drawn)
        left = left - drawn
    return np.array([*shards, left])


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, chosen by ``key``, sends each index.

    A four-round Feistel network over the next even number of bits; results outside the
    range are sent through again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right, m, h = out[todo] >> half[todo], out[todo] & mask[todo], mask[todo], half[todo]
        for turn in range(1, 5):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def source_catalogue(sized: DataFrame, weights: tuple[float, ...], width: int) -> pd.DataFrame:
    """One row per source: number, size, target, full and all blocks, slots, and the words of its last slot.

    Sources are numbered by code point, null last, and weigh ``weights`` in turn. A source that gives
    more than its size is first taken whole, as often as the target holds it. The slots after that take
    full blocks, and the last one only the words that are still missing. A mix has a weight for
    each source, so this table is of the size of a configuration.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    table = pd.DataFrame({"source": [r["source"] for r in rows], "source_size": [r["source_size"] for r in rows]}, dtype=object)
    sizes = table["source_size"].to_numpy(dtype=np.int64)
    table["target"] = target_sizes(sizes, np.resize(np.array(weights, float), len(sizes)))
    table["full"], table["blocks"] = sizes // width, -(-sizes // width)
    wholes, rest = np.divmod(np.floor(table["target"].to_numpy(float) + 1e-6).astype(np.int64), np.maximum(sizes, 1))
    table["slots"] = wholes * table["blocks"] + -(-rest // width)
    table["last_words"] = np.where(rest % width, rest % width, width)
    table["source_no"] = np.arange(len(table))
    return table


def with_stream_start(docs: DataFrame, catalogue: DataFrame, chunks: int) -> DataFrame:
    """Add source_no and ``start``, the number of words before a document in its source's stream.

    ``docs`` has doc_id, source, size and mark (a hash of the text). A source's documents are
    ordered by a hashed chunk, then id and mark; running sums inside small chunks and over
    the chunks' totals give the positions without one task reading a whole source.
    """
    named = docs.join(F.broadcast(catalogue.select("source", "source_no")), docs["source"].eqNullSafe(catalogue["source"])).drop(catalogue["source"])
    named = named.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(chunks)))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        named.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
        .select("source_no", "chunk", F.coalesce(F.sum("chunk_size").over(before), F.lit(0)).alias("chunk_start"))
    )
    inside = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "mark").rowsBetween(Window.unboundedPreceding, -1)
    return (
        named.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["source_no", "chunk"])
        .withColumn("start", F.col("chunk_start") + F.col("inside"))
        .drop("chunk", "inside", "chunk_start")
    )


class Mix:
    """A mix of ``docs`` (doc_id, text, source), planned once and then read in several forms.

    Sources weigh ``weights`` in turn and share the words of all documents; none gives more
    than three times its size, and no word is taken more than three times. The same rows give
    the same mix. Null texts and texts without words have size 0 and are never taken; a null
    source is a source of its own; repeated rows are documents of their own.
    """

    def __init__(
        self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), block_words: int = BLOCK_WORDS,
        shard_slots: int = SHARD_SLOTS, seed: int = 11,
    ) -> None:
        spark = docs.sparkSession
        self.docs, self.block_words = docs, block_words
        self.sized = materialize(docs.select("doc_id", "source", *self.measures()), "mix")
        table = source_catalogue(self.sized, weights, block_words)
        schema = "source string, source_size long, target double, full long, blocks long, slots long, last_words long, source_no int"
        self.catalogue = spark.createDataFrame([tuple(r) for r in table.astype(object).itertuples(index=False)], schema)
        self.chunks = max(1, self.sized.count() // CHUNK_ROWS)
        quotas = table["slots"].to_numpy(dtype=np.int64)
        draws = shard_draws(quotas, max(shard_slots, -(-int(quotas.sum()) // MOST_SHARDS)), seed)
        self.slot_parts = max(1, int(draws.sum()) >> 18)
        first = draws.cumsum(axis=0) - draws
        rows = [(int(shard), int(s), int(first[shard, s]), int(draws[shard, s])) for shard, s in zip(*np.nonzero(draws))]
        self.draws = spark.createDataFrame(rows, "shard int, source_no int, first long, drawn long")

    @staticmethod
    def measures() -> list[Column]:
        return [word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("mark")]

    def slots(self) -> DataFrame:
        """Every slot of the mix: shard, source_no, turn (its number among the source's slots), block and words.

        Each time around, a source's full blocks come in a pseudorandom order and what is left over comes last.
        """
        step = 1 << 15
        ranges = self.draws.withColumn("from", F.explode(F.expr(f"sequence(first, first + drawn - 1, {step}L)"))).select(
            "shard", "source_no", "from", F.least(F.col("from") + step, F.col("first") + F.col("drawn")).alias("to")
        )
        # A number of partitions of its own, since each small row becomes many.
        turns = ranges.repartition(self.slot_parts, "shard", "source_no", "from").select(
            "shard", "source_no", F.explode(F.expr("sequence(from, to - 1)")).alias("turn")
        )
        about = F.broadcast(self.catalogue.select("source_no", "full", "blocks", "slots", "last_words"))
        at = F.col("turn") % F.col("blocks")
        mixed = _permuted(F.least(at, F.greatest(F.col("full") - 1, F.lit(0))), F.greatest("full", F.lit(1)), "source_no")
        return turns.join(about, "source_no").select(
            "shard", "source_no", "turn", F.when(at < F.col("full"), mixed).otherwise(at).alias("block"),
            F.when(F.col("turn") == F.col("slots") - 1, F.col("last_words")).otherwise(self.block_words).alias("words"),
        )

    def pieces(self) -> DataFrame:
        """The blocks that each document reaches into and the slots that take them.

        Columns source_no, start and size (of the document in its source), block and uses, an array with
        the shard, round and words of each slot; a block is taken a few times at most.
        """
        width = self.block_words
        held = with_stream_start(self.sized.filter("size > 0"), self.catalogue, self.chunks).select(
            "source_no", "start", "size", F.explode(F.expr(f"sequence(start div {width}, (start + size - 1) div {width})")).alias("block"))
        blocks = F.broadcast(self.catalogue.select("source_no", "blocks"))
        use = F.struct("shard", F.floor(F.col("turn") / F.col("blocks")).alias("round"), "words")
        uses = self.slots().join(blocks, "source_no").groupBy("source_no", "block").agg(F.sort_array(F.collect_list(use)).alias("uses"))
        return held.join(uses, ["source_no", "block"])

    def taken(self) -> DataFrame:
        """Each document with its size, source_size, target, and the words that the mix takes of it."""
        begin, end = F.col("block") * self.block_words, F.col("start") + F.col("size")
        given = lambda use: F.greatest(F.lit(0), F.least(begin + use["words"], end) - F.greatest(begin, "start"))
        words = F.aggregate("uses", F.lit(0).cast("bigint"), lambda total, use: total + given(use))
        taken = self.pieces().groupBy("source_no", "start").agg(F.sum(words).alias("taken"))
        empty = self.sized.filter("size = 0").withColumns({"source_no": F.lit(None).cast("int"), "start": F.lit(None).cast("bigint")})
        placed = with_stream_start(self.sized.filter("size > 0"), self.catalogue, self.chunks)
        rows = placed.unionByName(empty).join(taken, ["source_no", "start"], "left").drop("source_no")
        about = F.broadcast(self.catalogue.select(F.col("source").alias("of"), "source_size", "target"))
        return rows.join(about, F.col("source").eqNullSafe(F.col("of"))).select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
        )

    def texts(self, shard: str | None = None) -> DataFrame:
        """The mixed documents: the columns of ``docs``, with ``text`` one taken run of words.

        Neighbouring blocks of a document that go to one shard in one round stay together. White space
        inside a run is that of the document. With ``shard``, a column of that name tells the output
        shard of each text; the texts of a shard have the mix that was drawn for it.
        """
        width, columns = self.block_words, self.docs.columns
        runs = self.pieces().groupBy("source_no", "start").agg(F.sort_array(F.collect_list(F.struct("block", "uses"))).alias("taken"))

        @F.pandas_udf("array<struct<shard: int, text: string>>")
        def cut(texts: pd.Series, starts: pd.Series, taken: pd.Series) -> pd.Series:
            return pd.Series([taken_runs(t, s, [(b["block"], [(u["shard"], u["round"], u["words"]) for u in b["uses"]]) for b in bs], width)
                              for t, s, bs in zip(texts, starts, taken)])

        whole = self.docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), "doc_id", "source", *self.measures()).filter("size > 0")
        runs_of = with_stream_start(whole, self.catalogue, self.chunks).join(runs, ["source_no", "start"])
        mixed = runs_of.select("doc", F.explode(cut("doc.text", "start", "taken")).alias("run"))
        replaced = {"text": F.col("run.text"), "n_chars": F.length("run.text").cast("bigint")}
        named = [F.col("run.shard").alias(shard)] if shard else []
        return mixed.select(*[replaced.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns], *named)


def taken_runs(text: str, start: int, blocks: list[tuple[int, list[tuple[int, int, int]]]], width: int) -> list[dict]:
    """Passages of ``text`` that a mix takes, with their shard.

    ``blocks`` has each block in order with the (shard, round, words) of the slots that take it.
    """
    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    parts: dict[tuple[int, int], list[list[int]]] = {}
    for block, uses in blocks:
        for shard, turn, words in uses:
            a, b = max(0, block * width - start), min(len(spans), block * width + words - start)
            if a >= b:
                continue
            runs = parts.setdefault((shard, turn), [])
            if runs and runs[-1][1] == a:
                runs[-1][1] = b
            else:
                runs.append([a, b])
    return [{"shard": shard, "text": text[spans[a][0] : spans[b - 1][1]]} for (shard, _), runs in sorted(parts.items()) for a, b in runs]
