"""Ranked search against scores of every document; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cohortlab.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, queries, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    documents, total = len(counted), sum(sum(counts.values()) for _, counts in counted)
    df = Counter(term for _, counts in counted for term in counts)
    results = set()
    for item_id in {item_id for item_id, _ in queries}:
        asked = {term for other, text in queries if other == item_id for term in terms(text)}
        scores = []
        for doc_id, counts in counted:
            length = 10 + 90 * sum(counts.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in asked if t in counts)
            if score:
                scores.append((-score, doc_id))
        results |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return results


@pytest.mark.parametrize(("seed", "passes"), [(1, 10_000), (2, 7)])
def test_results_equal_scores_of_all_documents(spark, monkeypatch, seed, passes):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", passes)
    rng = random.Random(seed)
    vocabulary = [f"{w}{i}" for i in range(150) for w in ("Wort", "é", "x")]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(longest):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, longest)))

    docs = [(i, text(rng.choice([5, 60, 600]))) for i in range(600)] + [(600, None), (601, ""), (602, " .,-")]
    docs += [(700 + i, docs[5][1]) for i in range(30)]  # copies: ties that go by doc_id
    queries = [(i, text(30)) for i in range(25)] + [(90, None), (91, "unknown words"), (3, "x1 X2")]
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, n int").repartition(5)
    asked = spark.createDataFrame([(*query, 1) for query in queries], "item_id long, text string, term int")
    got = [tuple(row) for row in ranked_search.search_documents(table, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(docs, queries, 10)


def test_bounds_skip_documents_that_independent_maxima_keep():
    joint = {(0, 0): [50], (1, 1): [60], (2, 2): [200] * 10, (0, 1): [70]}
    plan = ranked_search._plan("q", [0, 1, 2], joint, 10)
    assert plan.bounds == [0, 50, 70, 250] and plan.reach == 200


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a c"), (2, "d")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "a"), ("q", "c")], "item_id string, text string")
    got = ranked_search.search_documents(docs, queries).collect()
    assert [(row.item_id, row.rank, row.doc_id) for row in got] == [(None, 1, None), (None, 2, 1), ("q", 1, 1)]
    assert ranked_search.search_documents(docs.limit(0), queries).collect() == []
    assert ranked_search.search_documents(docs, queries.limit(0)).collect() == []
