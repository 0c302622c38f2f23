"""Benchmark passages in documents against a plain scan; all texts are made up for the test."""

from __future__ import annotations

import random
import re

from cohortlab.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scan(docs, items, size):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            passage = words(item)
            width = min(size, len(passage))
            windows = {tuple(passage[i:i + width]) for i in range(len(passage) - width + 1)} if passage else set()
            for i in range(len(own) - width + 1):
                if tuple(own[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    found.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_hits_match_a_scan(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 40)
    rng = random.Random(3)
    vocabulary = [f"Wörd{i}" for i in range(60)] + ["a", "b9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(4, 30)))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "!!"), (93, "Two words")]
    docs = [(None, "x"), (1, None), (2, ""), (3, "two-WORDS, two words"), (4, "two")]
    for i in range(30):
        text = rng.choices(vocabulary, k=rng.randint(0, 40))
        passage = rng.choice(items[:12])[1].split()
        start = rng.randrange(len(passage))
        docs.append((10 + i, ", ".join(text + passage[start:start + rng.randint(1, 20)] + text)))
    docs += [docs[7], docs[7], (docs[7][0], "another text")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(table, benchmark, size=6).collect()
    expected = by_scan(docs, items, 6)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got), key=str) == expected
    kept = decontaminate.drop_contaminated(table, benchmark, size=6).collect()
    assert len(kept) == sum(e[2] == 0 for e in expected)


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "some secret words here"), (2, "other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "secret words")], "item_id long, text string")
    got = decontaminate.find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(4, 2, []), (2, 0, [])]
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(docs, benchmark).select("n_words", "n_hit").collect() == [(2, 0)]
    assert decontaminate.find_contamination(docs.limit(0), benchmark).collect() == []
