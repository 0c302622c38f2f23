"""Repeated lines against a comparison of all pairs of lines; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from cohortlab.llm.line_dedup import drop_repeated_lines


def tokens(line):
    words = line.split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def by_all_pairs(docs, percent):
    seen, out = [], []
    for doc_id, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            own = tokens(line)
            if not own or not any(100 * len(own & s) >= percent * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        out.append((doc_id, None if text is None else "\n".join(kept)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(200)]
    pool = [rng.choices(vocabulary, k=rng.randint(1, 40)) for _ in range(40)]
    docs = [(0, None), (1, ""), (2, "\n \n"), (3, "one\none\ntwo words\n\ntwo  words")]
    for i in range(4, 50):
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(pool))
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, name int")
    got = drop_repeated_lines(table).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in got] == by_all_pairs(docs, 80)
    assert all(r.n_lines - r.n_removed == len(r.text.split("\n")) for r in got if r.text)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_columns_with_clashing_names_stay(spark):
    rows = [(1, "same line", "a", "b", "c"), (2, "same line", "d", "e", "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string, gone string, places string, text_hash string")
    got = drop_repeated_lines(table).orderBy("doc_id").collect()
    assert [tuple(row) for row in got] == [(1, "same line", "a", "b", "c", 1, 0), (2, "", "d", "e", "f", 1, 1)]
