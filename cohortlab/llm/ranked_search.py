"""Ranked search: the best documents for every query by summed term weights, exact.

The index keeps, for each document, how often it holds each term that a query
asks for. Lists of the highest joint scores of single terms and of pairs of
terms are made once for all documents. They give each query a score that its
last result reaches at least, and bounds on what its common terms can add,
tighter than the sum of the terms' own maxima. A document is looked at only if
it holds a term whose lists could lift it to that score, and is left as soon as
the rest of its terms cannot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlab.llm.hashing import word_hashes
from cohortlab.session import cut_lineage

QUERIES_PER_PASS = 10_000
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all terms in order, number of terms of each text).

    Terms are lower-cased runs of ASCII letters, digits and all characters beyond ASCII.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    spaced = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(_TERM_BYTES))
    return word_hashes(pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, None, 0, texts.offset))


def _query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct terms of each item's texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = _terms(batch.column(1))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            yield pa.record_batch([batch.column(0).take(rows), pa.array(hashes.view(np.int64))], names=["item_id", "term"])

    item = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(split, f"item_id {item}, term long").groupBy("item_id").agg(
        F.sort_array(F.collect_set("term")).alias("terms"))


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times) of every document with a term: n terms in all, and how often each of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = _terms(batch.column(1))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            cells = np.repeat(np.arange(len(counts)), counts)[known] * len(vocabulary) + at[known]
            cells, times = np.unique(cells, return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(counts) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                     for values in (cells % len(vocabulary), times)]
            found = pa.record_batch([batch.column(0), pa.array(counts.astype(np.int64)), *lists],
                                    names=["doc_id", "n", "terms", "times"])
            yield found.filter(pa.array(counts > 0))

    doc = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc}, n long, terms array<int>, times array<int>")


@dataclass
class Scoring:
    """Corpus statistics that turn a term's count in a document into its share of the document's score."""

    documents: int
    all_terms: int
    weights: np.ndarray

    def lists(self, batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each term of the batch the rows that hold it, ascending, and its score in each."""
        n, terms, times = (batch.column(name) for name in ("n", "terms", "times"))
        length = 10 + 90 * n.to_numpy() * self.documents // self.all_terms
        rows = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        score = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[rows]))
        order = np.argsort(term, kind="stable")
        found, starts = np.unique(term[order], return_index=True)
        return dict(zip(found.tolist(), zip(np.split(rows[order], starts[1:]), np.split(score[order], starts[1:]))))


NOTHING = (np.empty(0, np.int64), np.empty(0, np.int64))


def _added(rows: np.ndarray, scores: np.ndarray, term: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(which of ``rows`` hold a term, their ``scores`` with the term's own)."""
    if not len(rows) or not len(term[0]):
        return NOTHING
    at = np.minimum(np.searchsorted(term[0], rows), len(term[0]) - 1)
    both = np.flatnonzero(term[0][at] == rows)
    return both, scores[both] + term[1][at[both]]


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, len(scores) - k)[-k:] if len(scores) > k else scores


def _joint_scores(counts: DataFrame, scoring: Scoring, pairs: list[tuple[int, int]], k: int) -> DataFrame:
    """(a, b, score): the k highest sums of the scores of a and b over documents with both; a term's own if a = b."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            lists = scoring.lists(batch)
            for a, b in pairs:
                if a in lists and b in lists:
                    scores = lists[a][1] if a == b else _added(*lists[a], lists[b])[1]
                    best[a, b] = _highest(np.concatenate([best.get((a, b), scores[:0]), scores]), k)
        rows = [(a, b, score) for (a, b), scores in best.items() for score in scores.tolist()]
        if rows:
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int32(), pa.int32(), pa.int64()))], names=["a", "b", "score"])

    found = counts.mapInArrow(intersect, "a int, b int, score long")
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("score")))
    return found.withColumn("place", place).where(F.col("place") <= k)


@dataclass
class Query:
    """Terms from the most common to the rarest, what the first i of them can add at most, and a score to reach."""

    item_id: object
    terms: list[int]
    bounds: list[int]
    reach: int


def _plan(item_id: object, terms: list[int], joint: dict[tuple[int, int], list[int]], k: int) -> Query:
    bounds, reach = [0], 1
    for i, term in enumerate(terms):
        own = joint.get((term, term), [0])
        bound = bounds[i] + own[0]
        lists = [own]
        if i:
            before = terms[i - 1]
            lists.append(joint.get((before, term), [0]))
            pair = max(lists[1][0], own[0], joint.get((before, before), [0])[0])
            bound = min(bound, bounds[i - 1] + pair)
        bounds.append(bound)
        reach = max([reach, *(scores[k - 1] for scores in lists if len(scores) >= k)])
    return Query(item_id, terms, bounds, reach)


def _best_rows(query: Query, lists: dict[int, tuple[np.ndarray, np.ndarray]], n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose score for the query is at least ``query.reach``, with their scores."""
    skipped = max(i for i, bound in enumerate(query.bounds) if bound < query.reach)
    total = np.zeros(n_rows, np.int64)
    for term in query.terms[skipped:]:
        rows, scores = lists.get(term, NOTHING)
        total[rows] += scores
    rows = np.flatnonzero(total)
    for i in range(skipped, 0, -1):
        rows = rows[total[rows] + query.bounds[i] >= query.reach]
        both, scores = _added(rows, total[rows], lists.get(query.terms[i - 1], NOTHING))
        total[rows[both]] = scores
    rows = rows[total[rows] >= query.reach]
    return rows, total[rows]


def _search(counts: DataFrame, scoring: Scoring, plans: list[Query], k: int, item_type: str) -> DataFrame:
    """(item_id, doc_id, score) with the k best documents of every item, and others that are not."""
    items = pa.array([plan.item_id for plan in plans])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64)] * len(plans)
        for batch in batches:
            lists, found = scoring.lists(batch), [(NOTHING[0], NOTHING[0], NOTHING[0])]
            ids = batch.column("doc_id")
            order = np.empty(len(ids), np.int64)
            order[pa.compute.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            for i, plan in enumerate(plans):
                rows, scores = _best_rows(plan, lists, len(ids))
                if len(rows) > k:
                    first = np.lexsort((order[rows], -scores))[:k]
                    rows, scores = rows[first], scores[first]
                best[i] = _highest(np.concatenate([best[i], scores]), k)
                if len(best[i]) == k:
                    plan.reach = max(plan.reach, int(best[i].min()))
                found.append((np.full(len(rows), i), rows, scores))
            which, rows, scores = map(np.concatenate, zip(*found))
            yield pa.record_batch([items.take(pa.array(which)), ids.take(pa.array(rows)), pa.array(scores)],
                                  names=["item_id", "doc_id", "score"])

    doc = counts.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(search, f"item_id {item_type}, doc_id {doc}, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of every item of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    are ignored. A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) for N
    documents with terms, df of which hold it, and saturates with its count in
    a document, the more slowly the longer the document is. Equal scores are in order
    of doc_id, nulls first; documents without a common term, or with a score of 0, are
    no results. Null and empty texts have no terms. Rows of ``queries`` with the
    same item_id are one item; repeated documents are results of their own.
    Queries are taken QUERIES_PER_PASS at a time, each with a pass over the documents.
    """
    items = cut_lineage(_query_terms(queries))
    passes = -(-items.count() // QUERIES_PER_PASS)
    item_type, doc_type = (table.schema[name].dataType.simpleString() for table, name in (
        (items, "item_id"), (docs, "doc_id")))
    found = [docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id {doc_type}, score long")]
    for number in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        vocabulary = np.unique(np.array([term for row in asked for term in row["terms"]], np.int64).view(np.uint64))
        if not len(vocabulary):
            continue
        counts = cut_lineage(_term_counts(docs, vocabulary))
        documents, all_terms = counts.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            continue
        df = np.zeros(len(vocabulary), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()])
        scoring = Scoring(documents, all_terms, weights)
        terms = [[t for t in np.searchsorted(vocabulary, np.array(row["terms"], np.int64).view(np.uint64)).tolist()
                  if df[t]] for row in asked]
        terms = [sorted(own, key=lambda t: (weights[t], t)) for own in terms]
        pairs = sorted({pair for own in terms for pair in [*zip(own, own), *zip(own, own[1:])]})
        joint: dict[tuple[int, int], list[int]] = {}
        for row in _joint_scores(counts, scoring, pairs, k).orderBy("a", "b", "place").collect():
            joint.setdefault((row["a"], row["b"]), []).append(row["score"])
        plans = [_plan(row["item_id"], own, joint, k) for row, own in zip(asked, terms)]
        found.append(_search(counts, scoring, plans, k, item_type))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
