"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language has a
Zstandard raw-content dictionary of sample passages; a text is encoded with every
dictionary and goes to the language with the smallest output. Where the two smallest
outputs are nearly equal the decision is marked as rejected. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import spread_passages

UNDETERMINED = "und"
# Long texts are encoded in pieces, so that a piece can't serve as the dictionary of the rest.
PIECE = 2048
LEVEL = 6
# Output sizes that differ by less than this share leave the language open.
NARROW = 0.01


@dataclass(frozen=True)
class LanguageDictionaries:
    """Sample passages of each language, joined into one dictionary per language."""

    passages: dict[str, bytes]

    def predict(self, text: Column) -> Column:
        """Struct (lang, score, rejected) of ``text``.

        lang is the language with the smallest encoding, ties to the first in
        alphabetical order, or ``und`` for null texts, texts without a letter, and when no
        language was learnt. score in [0, 1] is the share of the winner when each
        language weighs less the longer its encoding is. rejected marks narrow margins
        and undetermined texts.
        """
        passages = dict(sorted(self.passages.items()))

        @F.pandas_udf("lang string, score double, rejected boolean")
        def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            coders = []
            for content in passages.values():
                dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(level=LEVEL)
                coders.append(zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False))
            names = list(passages)
            for texts in batches:
                rows = []
                for text in texts:
                    if text is None or not names or not any(map(str.isalpha, text)):
                        rows.append((UNDETERMINED, 0.0, True))
                        continue
                    data = text.lower().encode()
                    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
                    sizes = np.array([sum(len(coder.compress(p)) for p in pieces) for coder in coders], dtype=float)
                    best = int(sizes.argmin())
                    excess = sizes / sizes[best] - 1
                    others = np.delete(excess, best)
                    rows.append((names[best], float(1 / np.exp(-excess / NARROW).sum()), bool(len(others) and others.min() < NARROW)))
                yield pd.DataFrame(rows, columns=["lang", "score", "rejected"])

        return language(text)


def language_dictionaries(
    docs: DataFrame, held_out: Column, per_language: int = 100, passage_chars: int = 400
) -> LanguageDictionaries:
    """Learn dictionaries from ``docs`` (doc_id, text, lang), leaving out rows that ``held_out`` marks.

    Each language gives passages of at most ``passage_chars`` characters, taken from all over
    ``per_language`` documents chosen by a hash of their id; that bounds what reaches
    the driver to 40,000 characters per language. Null languages, texts and ids are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.select("doc_id", "lang")
        .filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    # The chosen ids are at most per_language for each language.
    rows = (
        docs.select("doc_id", "lang", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("doc_id", "lang", spread_passages(F.col("text"), passage_chars, 4).alias("passage"))
        .groupBy("lang", "doc_id")
        .agg(F.max("passage").alias("passage"))
        .collect()
    )
    passages: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"])):
        passages.setdefault(r["lang"], []).append(r["passage"])
    return LanguageDictionaries({lang: "\n".join(p).lower().encode() for lang, p in passages.items() if sum(map(len, p)) >= 8})
