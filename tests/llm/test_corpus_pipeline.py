"""Stages of the corpus pipeline; all texts are made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_copies_with_blank_lines_leave_nothing(spark):
    text = "first line of words\n\n \t\nlast line of words\n"
    docs = [(1, text), (2, text), (3, "last line of words\n"), (4, text + "a new line"), (5, ""), (6, None), (7, "\n")]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in docs], "doc_id long, text string, n_chars int")
    left = corpus_pipeline.drop_repeated_lines(spark, table, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in left] == [
        (1, text), (4, "\n \t\na new line"), (5, ""), (6, None), (7, "\n")]
    assert all(r.n_chars == len(r.text or "") for r in left)


def test_near_copies_leave_one_document(spark):
    words = [f"w{i}" for i in range(60)]
    docs = [(5, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (9, " ".join(reversed(words))), (7, None), (8, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted(r.doc_id for r in left) == [2, 7, 8, 9]


def test_whole_run(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, small_dir).toPandas()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0.3 * docs < packed["doc_id"].nunique() < docs
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces["length"].sum() <= 2048
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
