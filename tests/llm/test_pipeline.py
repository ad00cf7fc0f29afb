"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_one_row_of_every_near_duplicate_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (9, text + " end"), (8, "one other text"), (8, "one other text"), (7, "no copy"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, count string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 7, 8]


def test_rows_are_dropped_by_themselves_not_by_their_id(spark, tmp_path):
    copied = " ".join(f"w{i}" for i in range(300))
    own = " ".join(f"v{i}" for i in range(300))
    rows = [(5, copied), (3, copied), (5, own), (None, copied), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(3, copied), (5, own), (None, "no id")} and kept.count() == 3

    spark.createDataFrame([(1, copied)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {(5, own), (None, "no id")} and clean.count() == 2


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "plain words", None), (2, "ein Satz", None), (3, None, None), (4, "12 + 34", None), (None, "слово", "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[4]}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
