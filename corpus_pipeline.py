"""From raw documents to packed training sequences, as a chain of stages.

Every stage is a function of (spark, docs, sf_dir): ``docs`` has the columns of the documents
table, ``sf_dir`` is the folder with the labels table. Each stage's result is written as
Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import mixing, packing, quality_classifier, simhash, toxicity
from fleetlens.llm.queries import table
from fleetlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject; null and empty texts pass."""
    grammar = toxicity.toxicity_grammar(docs, table(spark, sf_dir, "labels", "doc_id", "toxic"), F.lit(False))
    return docs.filter(grammar.score(docs["text"]) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; null texts and texts without words go."""
    network = quality_classifier.quality_network(docs, table(spark, sf_dir, "labels", "doc_id", "quality"), F.lit(False))
    return docs.filter(network.score(docs["text"]) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, at most three differing bits.

    Null texts and texts without words are duplicates of one another.
    """
    return simhash.first_of_each_group(docs, shingle=3, most_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts in a 5 : 2 : 1 mix of their sources; a text may come in parts or again.

    Null texts and texts without words give nothing to the mix.
    """
    return mixing.Mix(docs).texts()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in sequences of 2,048 words.

    Near copies of a text never share a sequence, nor do passages of one document. Null texts and texts without words get a span of size 0.
    """
    sized = packing.sized_documents(docs)
    of_document = F.when(F.col("doc_id").isNotNull(), F.array(F.xxhash64("doc_id")))
    clusters = F.concat(F.coalesce("cluster", F.array().cast("array<bigint>")), F.coalesce(of_document, F.array().cast("array<bigint>")))
    return packing.pack_documents(sized.withColumn("cluster", clusters))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
