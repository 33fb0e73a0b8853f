"""Jobs over the text tables: each reads whole tables, calls one operator and shapes its result.

Tables are Parquet files or folders ``<table>.parquet`` in one folder: documents (doc_id,
text, lang, source, n_chars), labels (doc_id, quality, toxic), pages (page_id, url, html),
embeddings (vec_id, embedding) and benchmark (text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    html_text, importance, language_id, manifest, mixing, packing, pieces, quality_classifier, quality_rules, simhash, text, top_k, toxicity, url_templates
)

# Blocked and allowed parts of the web; the longest fitting rule decides.
URL_RULES = [
    url_templates.UrlRule("net", "/", block=True),
    url_templates.UrlRule("example.net", "/en/", block=False),
    url_templates.UrlRule("example.com", "/de/", block=True),
    url_templates.UrlRule("org", "/fr/", block=False),
]


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return text.keep_columns(spark.read.parquet(f"{folder}/{name}.parquet"), columns)


def scored(docs: DataFrame, held_out, score) -> DataFrame:
    """doc_id, held_out, score and the 0/1 decision at one half."""
    rows = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels outside the held-out fifth."""
    docs, held_out = table(spark, folder, "documents", "doc_id", "text"), text.in_fold(F.col("doc_id"), 5, 0)
    grammar = toxicity.toxicity_grammar(docs, table(spark, folder, "labels", "doc_id", "toxic"), held_out)
    return scored(docs, held_out, grammar.score(F.col("text")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the URL rules or by its path template."""
    judged = url_templates.judge_urls(table(spark, folder, "pages", "page_id", "url"), URL_RULES)
    verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether fixed limits and learnt rules keep it."""
    measures = quality_rules.materialized_measures(table(spark, folder, "documents", "doc_id", "text"))
    rules = quality_rules.learn_rules(quality_rules.labelled_cells(measures, table(spark, folder, "labels", "doc_id", "quality")))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rule = quality_rules.matched_rule(rules)
    return measures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & rule.isNull()).alias("kept"), rule.alias("rule"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (
        table(spark, folder, "embeddings", "vec_id", "embedding")
        .filter(F.forall("embedding", finite))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    )
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, adverts and other page furniture."""
    pages = table(spark, folder, "pages", "page_id", "url", "html")
    rows = pages.select("page_id", "url", html_text.extracted_text(F.col("html")).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from languages outside the held-out fifth."""
    docs, held_out = table(spark, folder, "documents", "doc_id", "text", "lang"), text.in_fold(F.col("doc_id"), 5, 0)
    found = language_id.language_dictionaries(docs, held_out).predict(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from every document."""
    return mixing.Mix(table(spark, folder, "documents", "doc_id", "text", "source")).taken()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out third."""
    docs, held_out = table(spark, folder, "documents", "doc_id", "text"), text.in_fold(F.col("doc_id"), 3, 1)
    network = quality_classifier.quality_network(docs, table(spark, folder, "labels", "doc_id", "quality"), held_out)
    return scored(docs, held_out, network.score(F.col("text")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words; copies and near copies of a text stand in different sequences."""
    return packing.pack_documents(packing.sized_documents(table(spark, folder, "documents", "doc_id", "text", "source")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still leads to the root after every third text lost its capitals."""
    docs = table(spark, folder, "documents", "doc_id", "source", "lang", "n_chars", "text")
    values = [docs[c] for c in docs.columns]
    small = F.translate("text", url_templates.CAPITALS, url_templates.SMALL)
    records = docs.select(
        F.col("lang").alias("part"), F.col("doc_id").alias("key"), manifest.record_digest(*values).alias("digest"),
        F.when(text.in_fold(F.col("doc_id"), 3, 0), manifest.record_digest(*values[:-1], small)).alias("changed"),
    )
    sealed = manifest.manifest(records)
    checked = sealed.withColumn("folded_root", manifest.folded(F.coalesce("changed", "digest"), F.col("path")))
    return checked.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    ``model_path`` is a SentencePiece model file; by default the 32,000-piece one in the folder that TOKENIZER_DIR names.
    """
    model = pieces.PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = table(spark, folder, "documents", "doc_id", "text").select("doc_id", model.encoded(F.col("text")).alias("found"))
    ids = F.array_join(F.col("found.ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(model.decoded(F.col("found.ids")), 256).alias("decoded_sha256"), F.coalesce(F.array_max("found.ends"), F.lit(0)).alias("n_bytes"),
    )


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of the benchmark texts."""
    return importance.resample(table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "text"))
