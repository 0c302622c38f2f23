"""Hash-tree manifest of a table, and a proof for every row that it is unchanged.

Rows are leaves. Each group of rows has a tree of its own, and the groups'
roots are the leaves of one more tree, whose root stands for the whole table.
Proofs are made for a block of neighbouring leaves at a time. A block works out
which nodes outside it its proofs need, fetches each of them once, derives
everything below its own top node from its leaves and expands one proof per
row. No tree, level or group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlab.operators.util import bounded_broadcast
from cohortlab.session import cut_lineage

FANOUT = 16
BLOCK_LEVELS = 2  # a block has up to FANOUT ** BLOCK_LEVELS leaves


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values: "-" for a null, else the number of UTF-8 bytes, ":" and the value as text."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with tree (a number for each group, in order of the groups), at (place in it from 0) and n (its size).

    Rows are sorted over all partitions; places follow from the number of rows of each group in each partition.
    """
    rows = cut_lineage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "nth", F.monotonically_increasing_id()))
    part = F.shiftright("nth", 33)
    runs = rows.groupBy(F.col(group).alias("of"), part.alias("part")).agg(F.min("nth").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = cut_lineage(runs.select("of", "part", F.min("first").over(whole).alias("tree"), F.sum("size").over(whole).alias(
        "n"), (F.col("first") - F.coalesce(F.sum("size").over(earlier), F.lit(0))).alias("zero")))
    same = rows[group].eqNullSafe(F.col("of")) & (part == F.col("part"))
    return rows.join(bounded_broadcast(runs), same).withColumn("at", F.col("nth") - F.col("zero")).drop(
        "of", "part", "zero", "nth")


def _levels(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, at, n, digest) of the trees above ``leaves``, which are level 0.

    Up to FANOUT neighbours become one node of the next level, until a tree has
    a single node. n counts the nodes of the tree's level.
    """
    levels = [leaves.select("tree", F.lit(0).alias("level"), "at", "n", "digest")]
    widest = leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        widest = -(-widest // FANOUT)
        runs = levels[-1].where("n > 1").groupBy("tree", F.expr(f"at DIV {FANOUT}").alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("run"), F.first("n").alias("n"))
        levels.append(cut_lineage(runs.select(
            "tree", F.lit(len(levels)).alias("level"), "at", F.expr(f"(n + {FANOUT - 1}) DIV {FANOUT}").alias("n"),
            F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))))
    return reduce(DataFrame.unionByName, levels)


def _height(n: int) -> int:
    height = 0
    while n > 1:
        n, height = -(-n // FANOUT), height + 1
    return height


def _beside(at: Column, n: Column, lowest: int, height: int) -> Column:
    """(level, at) of the nodes beside the path from node ``at`` of level ``lowest`` to the root of a tree of n leaves."""

    def siblings(level: int) -> Column:
        own = F.floor(at / FANOUT ** (level - lowest))
        first = own - own % FANOUT
        last = F.least(first + FANOUT - 1, F.floor((n - 1) / FANOUT ** level))
        others = F.filter(F.sequence(first, F.greatest(first, last)), lambda x: x != own)
        return F.transform(others, lambda x: F.struct(F.lit(level).alias("level"), x.alias("at")))

    none = F.array().cast("array<struct<level:int,at:bigint>>")
    return F.concat(none, *[siblings(level) for level in range(lowest, height)])


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _sides(run: list[str], own: int) -> tuple[str, str]:
    return "".join(run[:own]), "".join(run[own + 1:])


def _outer_path(nodes: pd.DataFrame, top: bool, at: int, n: int, lowest: int) -> Iterator[tuple[str, str]]:
    """Digests left and right of the path from node ``at`` of level ``lowest`` up to the root, level by level."""
    for level in range(lowest, _height(n)):
        beside = nodes[(nodes["top"] == top) & (nodes["level"] == level)].sort_values("at")
        yield "".join(beside["digest"][beside["at"] < at]), "".join(beside["digest"][beside["at"] > at])
        at //= FANOUT


def _expand(leaves: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of every leaf of one block, from its leaves and the nodes fetched for it."""
    leaves = leaves.sort_values("at")
    n, block, rank, groups = (int(leaves[name].iloc[0]) for name in ("n", "block", "rank", "groups"))
    levels, runs = [leaves["digest"].tolist()], []
    for _ in range(min(_height(n), BLOCK_LEVELS)):
        runs.append([levels[-1][i: i + FANOUT] for i in range(0, len(levels[-1]), FANOUT)])
        levels.append([_digest("".join(run)) for run in runs[-1]])
    outer = [*_outer_path(nodes, False, block, n, BLOCK_LEVELS), *_outer_path(nodes, True, rank, groups, 0)]
    shared = "".join(left + right for left, right in outer)
    proofs, roots = [], []
    for i, claim in enumerate(leaves["claim"].fillna(leaves["digest"])):
        path = []
        for level in runs:
            path.append(_sides(level[i // FANOUT], i % FANOUT))
            i //= FANOUT
        proofs.append(_digest("".join(left + right for left, right in path) + shared))
        roots.append(reduce(lambda node, sides: _digest(sides[0] + node + sides[1]), path + outer, claim))
    return pd.DataFrame({"tree": leaves["tree"], "row_key": leaves["row_key"], "leaf": leaves["digest"],
                         "proof_sha256": proofs, "folded_root": roots})


def prove_rows(rows: DataFrame) -> DataFrame:
    """Checks every row of a table against the root of its hash tree.

    ``rows`` has row_key (long), source, leaf (the digest recorded for the row)
    and claim (the digest of the row as it is now; null if it is the same).
    Within a source, leaves are in order of row_key, then of leaf; sources are
    in byte order, nulls first in both. Returns row_key, leaf, subroot (root of the
    source's tree), root, proof_sha256 (digest of all nodes beside the leaf's
    path to the root, level by level), folded_root (recomputed from the claim and
    these nodes) and verified (whether it equals the root). Repeated rows are
    leaves of their own. An empty table gives no rows.
    """
    leaves = cut_lineage(_placed(rows.select("row_key", "source", F.col("leaf").alias("digest"), "claim"),
                                 "source", ["row_key", "digest"]).withColumn(
        "block", F.expr(f"at DIV {FANOUT ** BLOCK_LEVELS}")))
    nodes = _levels(leaves)
    subroots = nodes.where("n = 1").select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), "digest")
    groups = cut_lineage(_placed(subroots, "all", ["group_tree"]))
    top_nodes = _levels(groups)
    root = top_nodes.where("n = 1").select("digest").first()

    ranks = bounded_broadcast(groups.select(F.col("group_tree").alias("tree"), F.col("at").alias("rank"), F.col("n").alias(
        "groups"), F.col("digest").alias("subroot")))
    size, count = leaves.agg(F.max("n")).first()[0] or 0, groups.count()
    blocks = leaves.select("tree", "block", "n").distinct().join(ranks, "tree")
    wanted = blocks.select("tree", "block", F.lit(False).alias("top"), F.col("tree").alias("of"), F.inline(
        _beside(F.col("block"), F.col("n"), BLOCK_LEVELS, _height(size)))).unionByName(
        blocks.select("tree", "block", F.lit(True).alias("top"), F.lit(0).cast("long").alias("of"), F.inline(
            _beside(F.col("rank"), F.col("groups"), 0, _height(count)))))
    store = nodes.where(F.col("level") >= BLOCK_LEVELS).select(
        F.lit(False).alias("top"), F.col("tree").alias("of"), "level", "at", "digest").unionByName(
        top_nodes.select(F.lit(True).alias("top"), F.lit(0).cast("long").alias("of"), "level", "at", "digest"))
    fetched = wanted.join(bounded_broadcast(store), ["top", "of", "level", "at"]).select(
        F.col("tree").alias("for_tree"), F.col("block").alias("for_block"), "top", "level", "at", "digest")

    proofs = leaves.join(ranks.drop("subroot"), "tree").groupBy("tree", "block").cogroup(
        fetched.groupBy("for_tree", "for_block")).applyInPandas(
            _expand, "tree long, row_key long, leaf string, proof_sha256 string, folded_root string")
    return proofs.join(ranks, "tree").select(
        "row_key", "leaf", "subroot", F.lit(root and root[0]).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root and root[0])).alias("verified"))
