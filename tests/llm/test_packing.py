"""Packing: exact tokens, gapless sequences and near-minimal counts. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cohortlab.llm.packing import _dominating, pack_documents, packed_sequences, plan_sequences, token_bytes


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_plan_uses_every_piece_and_fits():
    rng = random.Random(5)
    for _ in range(60):
        capacity = rng.choice([10, 64, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(0, 12))}
        used = defaultdict(int)
        for times, filling in plan_sequences(counts, capacity):
            assert times > 0 and sum(length * each for length, each in filling) <= capacity
            for length, each in filling:
                used[length] += times * each
        assert used == counts


def fewest(sizes, capacity):
    """Smallest number of sequences, by trying every choice."""
    best = len(sizes)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                rest = list(rooms)
                rest.remove(room)
                go(i + 1, rest + [room - sizes[i]])
        go(i + 1, rooms + [capacity - sizes[i]])

    go(0, [])
    return best


def test_fixed_sets_keep_the_optimum():
    rng = random.Random(8)
    for _ in range(150):
        capacity = rng.choice([12, 20])
        sizes = sorted((rng.randint(2, capacity) for _ in range(rng.randint(2, 8))), reverse=True)
        left = np.bincount(sizes, minlength=capacity + 1)
        for size in sorted(set(sizes)):
            if found := _dominating(left, size, capacity):
                rest = list(sizes)
                for length in found[0]:
                    rest.remove(length)
                assert fewest(rest, capacity) + 1 == fewest(sizes, capacity), (sizes, capacity, found)


def test_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    rng = random.Random(1)
    bits = ["a", " ", "\n", "the", "  ", "é", "'s", "don't", "12", "\t ", "<|endoftext|>", "日本", " ", "...", " word"]
    texts = [None, "", " ", "x  y", " lead", "trail ", "x <|endoftext|> y"] + ["".join(rng.choices(bits, k=rng.randint(1, 300))) for _ in range(80)]
    ranks = f"{vocabulary}/byte_bpe_50k.tiktoken"
    ids = [reference.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert [np.frombuffer(token_bytes(t or "", ranks), "<u4").tolist() for t in texts] == ids
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").repartition(3)
    placed = pack_documents(docs, ranks, capacity=100)
    rows = placed.collect()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, placed, ranks, capacity=100).collect()}
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == own
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
    assert max(ends.values()) <= 100 and sum(ends.values()) == sum(map(len, ids)) + len(ids[3])
    assert pack_documents(docs.limit(0), ranks).collect() == []
