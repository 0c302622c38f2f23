"""Token counts against the encoder on whole texts; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from cohortlab.llm import token_counts


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 20, 1])
def test_counts_equal_the_encoder(spark, model_file, monkeypatch, frequent):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    rng = random.Random(3)
    parts = ["a", "the ", " ", "  ", "\n", "\r\n", ");\r", "\t", "▁", "　", "é", "é", "字", "</s>", "<0x0A>", "x" * 80,
             "12", "\x00", "Haus", "\U0001f600", "   word"]
    texts = [None, "", " ", "\n", "\n\n", "▁", "word" * 5000, " \n" * 3000, "same text", "same text"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)]
    rows = [(i if i % 9 else None, text, 1) for i, text in enumerate(texts)] + [(8, "same text", 1)]
    encoder = SentencePieceProcessor(model_file=model_file)
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_bytes int"), model_file)
    assert sorted(map(tuple, got.collect()), key=str) == sorted((
        (i, len((text or "").encode()), len(encoder.encode(text or ""))) for i, text, _ in rows), key=str)


def test_empty_table(spark, model_file):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), model_file).collect() == []
