"""Every text job and pipeline stage on tables with odd rows, and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fleetlens.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size int, label string, `a b` string, start long"
LABELS = "doc_id long, quality int, toxic int, score double"
PAGES = "page_id long, url string, html string, host string, bad int"
EMBEDDINGS = "vec_id long, embedding array<float>, label int, rank int"


def documents():
    plain = "the quick brown fox jumps over the lazy dog while {} watch from the hill and wait for rain"
    texts = [None, "", " \n\t", "one", "äöü ß", plain.format("cats"), plain.format("cats"), "word " * 30_000, "a\n\na\n", "1 2 3", "\x00   𝔘"]
    rows = [(i, t, (None, "en", "de")[i % 3], (None, "s", "")[i % 3], None, 1, "x", "y", 2) for i, t in enumerate(texts)]
    # A repeated row, a repeated id with another text, and rows without an id.
    return [*rows, rows[5], (5, "other text under the same id", "en", "s", 3, 1, "x", "y", 2), (None, None, None, None, None, None, None, None, None),
            (None, plain.format("dogs"), "en", "s", 3, 1, "x", "y", 2)]


TABLES = {
    "documents": (DOCUMENTS, documents()),
    "labels": (LABELS, [(i, i % 2, i % 3 // 2, 0.5) for i in range(9)] + [(5, 0, 1, 0.1), (None, 1, 1, None), (7, None, None, None), (999, 1, 0, 0.2)]),
    "benchmark": ("item_id long, text string, weight int", [(1, "the quick brown fox", 1), (1, None, 1), (None, "", 1)]),
    "pages": (PAGES, [(1, None, None, None, None), (1, None, None, None, None), (2, "", "", "h", 1), (3, "no host", "<p", "h", 1),
                      (4, "http://A.Example.NET/en/1?x#y", "text &amp; more</div></p><b>", "h", 1), (None, "https://example.org", "<html></html>", "h", 1)]),
    "embeddings": (EMBEDDINGS, [(0, [0.5, -0.5], 1, 1), (0, [0.5, -0.5], 1, 1), (20, None, 1, 1), (40, [float("nan"), 1.0], 1, 1), (3, [None, 1.0], 1, 1),
                                (4, [0.5, 0.5], 1, 1), (5, [0.5, 0.5], 1, 1), (60, [1.0], 1, 1), (None, [1.0, 1.0], 1, 1), (7, [float("inf"), 0.0], 1, 1)]),
}
JOBS = [
    (queries.document_toxicity, "documents"), (queries.page_url_verdicts, "pages"), (queries.document_quality_rules, "documents"),
    (queries.page_main_text, "pages"), (queries.document_languages, "documents"), (queries.source_mix, "documents"),
    (queries.document_quality, "documents"), (queries.document_near_duplicates, "documents"),
    (queries.document_manifest, "documents"), (queries.document_pieces, "documents"), (queries.document_resampling, "documents"),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(request.param))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows if request.param == "odd" else [], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job, table", JOBS, ids=lambda x: getattr(x, "__name__", x))
def test_one_result_row_for_every_input_row(spark, folder, job, table):
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_unusable_vectors_take_no_part(spark, folder):
    got = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in queries.nearest_embeddings(spark, folder).collect()}
    empty = not spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert got == (set() if empty else {
        (0, 1, 60, 2048), (0, 2, 4, 0), (0, 3, 5, 0), (60, 1, 0, 2048), (60, 2, 0, 2048), (60, 3, 4, 2048), (60, 4, 5, 2048)})


def test_every_word_is_packed(spark, folder):
    packed = queries.packed_sequences(spark, folder)
    words = sum(len((r["text"] or "").encode().split()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    assert (packed.agg({"size": "sum"}).first()[0] or 0) == words


def test_stages_keep_the_columns_of_their_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.count()
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "size", "sequence", "offset"]
