"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_text_is_kept_once_whatever_its_ids(spark, tmp_path):
    rng = random.Random(4)
    one, two, three, four, leak = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(5))
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (3, three), (3, four), (4, three), (None, None), (5, ""),
            (None, leak), (6, leak + " more"), (6, "a clean text with the id of another")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    found = [(r.doc_id, r.text) for r in once.collect()]
    assert sorted(found, key=str) == sorted([(1, one), (None, two), (3, three), (3, four), (None, None), (5, ""),
                                             (6, leak + " more"), (6, "a clean text with the id of another")], key=str)
    cut = corpus_pipeline.cut_repeated_text(spark, once, str(tmp_path))
    assert {one, two, three, four} <= {r.text for r in cut.collect()}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in clean), key=str) == sorted([r for r in rows if leak not in (r[1] or "")], key=str)


def test_documents_with_row_keys_are_not_stored_again(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df, name: stored.append(name) or df)
    docs = spark.createDataFrame([(1, "same words", 7), (1, "same words", 8), (2, "others", 9)], "doc_id long, text string, __row long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "same words"), (2, "others")]
    assert kept.columns == docs.columns and stored == ["similar-rows"]
