"""Linked documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from cohortlab.llm import ngram_join
from cohortlab.llm.ngram_join import linked_documents


def by_all_pairs(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        sets.append({tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set())
    root = list(range(len(rows)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted(((d, len(sets[i]), smallest.get(find(i))) for i, (d, _) in enumerate(rows)), key=str)


def made_up_texts(seed):
    """Random word rows, with chains of edited copies, shared passages and odd texts; all made up for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=20)
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE TWO", "é x é x", "a b c d", "a b c d e"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(3, 60)) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 1, 2, 8])):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed, tile", [(1, 1 << 13), (2, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", tile)
    rows = made_up_texts(seed)
    rows += [(3, rows[3][1]), (None, "a b c d")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = linked_documents(docs, words=4, percent=85).collect()
    assert sorted((tuple(r) for r in got), key=str) == by_all_pairs(rows, 4, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linked_documents(docs).collect() == []
