"""Hash trees against a plain recursive version; all rows are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.merkle import prove_rows, record_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def by_hand(leaves):
    """(root, siblings of each leaf level by level, path of (left, right) for each leaf)."""
    level, at = list(leaves), list(range(len(leaves)))
    paths = [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i: i + 16] for i in range(0, len(level), 16)]
        for i, place in enumerate(at):
            run = runs[place // 16]
            paths[i].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
            at[i] = place // 16
        level = [digest(*run) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "a": 1, "b": 5000, "é": 256, "z": 257},
                                   {f"s{i:02}": i % 3 + 1 for i in range(40)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng = random.Random(2)
    rows, expected, subroots = [], {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        keys = sorted(rng.sample(range(10 ** 6), sizes[source]))
        leaves = [digest(str(source), str(key)) for key in keys]
        claims = [digest("changed", leaf) if key % 5 == 0 else None for key, leaf in zip(keys, leaves)]
        rows += [(key, source, leaf, claim, 1) for key, leaf, claim in zip(keys, leaves, claims)]
        subroots.append((keys, leaves, claims, *by_hand(leaves)))
    root, top = by_hand([group[3] for group in subroots])
    for (keys, leaves, claims, subroot, paths), above in zip(subroots, top):
        for key, leaf, claim, path in zip(keys, leaves, claims, paths):
            node = claim or leaf
            for left, right in path + above:
                node = digest(left, node, right)
            expected[leaf] = (key, leaf, subroot, root, digest(*[x for sides in path + above for x in sides]), node, node == root)
    rng.shuffle(rows)
    got = prove_rows(spark.createDataFrame(rows, "row_key long, source string, leaf string, claim string, at int")).collect()
    assert len(got) == len(rows) and {row.leaf: tuple(row) for row in got} == expected
    assert {row.row_key % 5 != 0 for row in got if row.verified} <= {True}


def test_repeated_rows_and_null_keys_are_leaves_of_their_own(spark):
    rows = [(None, None, "x", None), (None, None, "x", None), (1, None, "y", None)]
    got = prove_rows(spark.createDataFrame(rows, "row_key long, source string, leaf string, claim string")).collect()
    assert {row.root for row in got} == {digest("x", "x", "y")} and all(row.verified for row in got)
    assert [row.proof_sha256 for row in got if row.leaf == "x"] == [digest("x", "y")] * 2


def test_digest_of_nulls_and_text(spark):
    row = spark.createDataFrame([(1, None, "é")], "a long, b string, c string")
    assert row.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("1:1-2:é")


def test_empty_table(spark):
    assert prove_rows(spark.createDataFrame([], "row_key long, source string, leaf string, claim string")).collect() == []
