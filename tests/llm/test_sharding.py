"""Shards, slots and what moves when a shard is appended."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from cohortlab.llm.sharding import jump_hash, shard_documents


def test_only_moves_into_the_new_shard():
    keys = np.arange(20000)
    for shards in (1, 2, 7, 8):
        before, after = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        assert set(after[before != after]) == {shards}
        assert max(Counter(after.tolist()).values()) < 1.15 * len(keys) / (shards + 1)


def plain_jump(key, shards):
    """Jump consistent hashing as published, one key at a time."""
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        jump = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_documents_against_a_plain_version(spark):
    rows = [(i * 7919 - 5000, "é\n" * (i % 9)) for i in range(300)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.shard, r.grown_shard) for r in got} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), plain_jump(i % 2 ** 64, 8), plain_jump(i % 2 ** 64, 9)) for i, t in rows}


def test_slots_have_no_gaps(spark):
    rows = [(i % 90, "é" * (i % 5)) for i in range(200)] + [(None, None), (None, "x"), (5, None)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, shard int").repartition(5)
    got = shard_documents(docs, 8).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.size for r in got) == Counter(len((t or "").encode()) + 1 for _, t in rows)
    assert len({(r.doc_id, r.shard) for r in got}) == 91
    assert shard_documents(docs.limit(0), 8).collect() == []
