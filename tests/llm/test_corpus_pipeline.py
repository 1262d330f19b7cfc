"""Stages of the corpus pipeline on rows made for the test."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_are_kept(spark):
    texts = ["plain words", "слова", "日本", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()) == [0, 1, 2]


def test_repeated_ids_keep_their_unique_text(spark):
    first, other = " ".join(f"a{i}" for i in range(20)), " ".join(f"b{i}" for i in range(20))
    rows = [(1, first), (2, f"{first} more"), (2, other), (2, other), (3, f"{other} more"), (None, first), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], SCHEMA)
    found = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in found)) == [(0, ""), (0, first), (1, first), (2, other)]
