"""Quality rules and importance resampling against plain versions; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlab.llm.importance import resample
from cohortlab.llm.ngram_model import BUCKETS
from cohortlab.llm.quality_rules import quality_verdicts


def texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["#tag", "a|b", "$$", "é", "<p>"]
    out = [None, "", " \n\t", "one", "a b a b a b", "same line\nsame line\n \nsame line"]
    for _ in range(80):
        lines = [rng.choice([" ", "\t", "  "]).join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        out.append("\n".join(lines + lines[:rng.randint(0, 2)]))
    return out + [out[-1]]


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def buckets(text):
    def value(data, seed):
        return xxhash.xxh64_intdigest(data.encode(), seed)

    words = words_of(text)
    grams = [value(word, 42) for word in words] + [value(b, value(a, 42)) for a, b in zip(words, words[1:])]
    return [gram % BUCKETS for gram in grams]


@pytest.fixture(scope="module")
def scores():
    """Log-ratio of every text, with every third text trusted."""
    own = texts(1)
    raw = Counter(b for text in own for b in buckets(text))
    good = Counter(b for text in own[::3] for b in buckets(text))
    share = sum(good.values()) / sum(raw.values())
    return [sum(math.log((good[b] + 20) / (raw[b] * share + 20)) for b in buckets(text)) for text in own]


def base(text):
    words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(often))


def test_verdicts(spark, scores):
    own = texts(1)
    table = spark.createDataFrame([(i, text, "kept", 7) for i, text in enumerate(own)], "doc_id long, text string, words string, weights int")
    got = quality_verdicts(table, F.col("doc_id") % 3 == 0, threshold=-0.001).orderBy("doc_id").collect()
    for row, text, score in zip(got, own, scores, strict=True):
        n_words, chars, symbols, lines, repeated = base(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == base(text)
        assert row.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert row.score == pytest.approx(score / max(2 * n_words - 1, 1), abs=1e-9)
        assert row.kept == (not row.base_failed and row.score >= -0.001) and (row.words, row.weights) == ("kept", 7)


def test_resampling(spark, scores):
    own = texts(1)
    labels = [None if i % 2 else i % 4 == 0 for i in range(len(own))]
    table = spark.createDataFrame(list(zip(range(len(own)), own, labels)), "doc_id long, text string, words boolean")
    got = resample(table, F.col("doc_id") % 3 == 0, F.col("words")).orderBy("doc_id").collect()
    assert [row.log_importance for row in got] == pytest.approx(scores, abs=1e-9)
    known = [x for x in labels if x is not None]
    count = -(-len(own) * sum(known) // len(known))
    noise = table.select("doc_id", F.xxhash64("doc_id", "text", F.lit(0)).alias("h")).orderBy("doc_id").collect()
    keys = [s - math.log(-math.log(((row.h % 2 ** 52) + 0.5) / 2 ** 52)) for s, row in zip(scores, noise)]
    best = sorted(range(len(own)), key=lambda i: -keys[i])[:count]
    assert {row.doc_id for row in got if row.kept} == set(best)


def test_empty_tables_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    trusted, unknown = F.lit(False), F.lit(None).cast("boolean")
    assert quality_verdicts(none, trusted).collect() == [] and resample(none, trusted, unknown).collect() == []
    assert [(row.log_importance, row.kept) for row in resample(one, trusted, unknown).collect()] == [(0.0, True)] * 2
