"""Regression and classification trees for many columns at once, grown level by level.

The rows are first packed into blocks of bin numbers. One pass over the blocks
serves a level of every tree: each task adds its rows to histograms, one for each
open node and predictor, and Spark brings a node's histograms together to choose
its split. Only splits reach the driver. A missing predictor is a value of its
own, which each split sends to the better side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
NODE_GROUPS = 4
BLOCK_ROWS = 16_384
HELD_BYTES = 256 << 20
_GOLDEN = 0x9E3779B97F4A7C15
# Chances that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7]))
# The same as shares of 2 ** 53.
_DRAWN_BELOW = np.floor(_DRAWN * 2.0 ** 53).astype(np.uint64)


@dataclass
class Tree:
    """A tree for the column ``target`` from the columns ``predictors``; ``sample`` seeds a bootstrap of the rows.

    Nodes are parallel lists; node 0 is the root. Bins up to ``last_left`` go left, and missing values where
    ``gap_left`` says. A leaf has the predictor -1.
    """

    target: int
    predictors: list[int]
    sample: int | None = None
    predictor: list[int] = field(default_factory=lambda: [-1])
    last_left: list[int] = field(default_factory=lambda: [0])
    gap_left: list[bool] = field(default_factory=lambda: [False])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [np.nan])

    def routes(self) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The leaves, and for each predictor that splits a node the leaves that each of its bins leaves open.

        Sets of leaves are bits, 64 to a word; the arrays hold words x bins."""
        leaves = np.flatnonzero(np.array(self.predictor) < 0)
        words, number = -(-len(leaves) // 64), {node: i for i, node in enumerate(leaves.tolist())}
        under = np.zeros((len(self.predictor), words), np.uint64)
        for node in reversed(range(len(under))):  # children come after their parent
            if node in number:
                under[node, number[node] // 64] = 1 << number[node] % 64
            else:
                under[node] = under[self.left[node]] | under[self.left[node] + 1]
        bins, allowed = np.arange(BINS), {}
        for node, predictor in enumerate(self.predictor):
            if predictor >= 0:
                goes_left = np.where(bins == 0, self.gap_left[node], bins <= self.last_left[node])
                closed = np.where(goes_left, under[self.left[node] + 1][:, None], under[self.left[node]][:, None])
                allowed[predictor] = allowed.get(predictor, under[0][:, None]) & ~closed
        return leaves, allowed

    def leaves(self, bins: np.ndarray, routes: tuple[np.ndarray, dict[int, np.ndarray]] | None = None) -> np.ndarray:
        """The leaf that each row of ``bins`` (rows x columns) falls into: the only one that all its bins leave open."""
        leaves, allowed = routes or self.routes()
        if not allowed:
            return np.zeros(len(bins), np.int64)
        at = np.zeros(len(bins), np.int64)
        for word in range(-(-len(leaves) // 64)):
            still = None
            for predictor, sets in allowed.items():
                own = sets[word].take(bins[:, predictor])
                still = own if still is None else np.bitwise_and(still, own, out=still)
            number = np.bitwise_count(still - np.uint64(1)).astype(np.int64)  # 64 where no bit is left
            at += np.where(number < 64, number + 64 * word, 0) if len(leaves) > 64 else number
        return leaves.take(at)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.array(self.value)[self.leaves(bins)]

    def weights(self, row_hash: np.ndarray) -> np.ndarray:
        """How often each row is drawn into the tree's bootstrap sample."""
        if self.sample is None:
            return np.ones(len(row_hash))
        x = row_hash.view(np.uint64) ^ np.uint64((self.sample + 1) * _GOLDEN % 2 ** 64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x >>= np.uint64(11)
        drawn = np.zeros(len(x), np.uint8)
        for below in _DRAWN_BELOW:
            drawn += x > below
        return drawn.astype(float)


def bin_edges(df: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """For each column up to BINS - 2 values that part its present values into about equal shares."""
    shares = [i / (BINS - 1) for i in range(1, BINS - 1)]
    row = df.agg(*[F.percentile_approx(F.nanvl(F.col(f"`{c}`"), F.lit(None)), shares, 1000).alias(str(i))
                   for i, c in enumerate(columns)]).first()
    return [np.unique(np.array(row[str(i)] or [], float)) for i in range(len(columns))]


def matrix(values: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long arrays as rows x columns, missing values as NaN."""
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin 1 and up of every value, 0 for a missing one. The bins of a column lie side by side."""
    out = np.zeros(values.shape, np.int64, order="F")
    for i, edge in enumerate(edges):
        out[:, i] = np.where(np.isnan(values[:, i]), 0, np.searchsorted(edge, values[:, i]) + 1)
    return out


def row_arrays(key: Column, columns: list[str], seen: list[str] | None = None) -> list[Column]:
    """row_hash, x (the columns as they are) and y (the observed values that trees learn, the same if not given)."""
    arrays = [F.array(*[F.col(f"`{c}`").cast("double") for c in names]) for names in (columns, seen or columns)]
    return [F.xxhash64(key).alias("row_hash"), arrays[0].alias("x"), arrays[1].alias("y")]


def _packed(edges: list[np.ndarray], targets: list[int]):
    """Blocks of rows: their hashes, the bins of all columns and the values of ``targets``, column by column."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            parts = [np.concatenate(part, axis=-1).tobytes() for part in zip(*held)]
            return pa.record_batch([pa.array([part], pa.binary()) for part in parts], names=["row_hash", "bins", "y"])

        for batch in batches:
            x, y = matrix(batch.column(1), len(edges)), matrix(batch.column(2), len(edges))
            held.append((batch.column(0).to_numpy(), binned(x, edges).astype(np.uint8).T, y[:, targets].T))
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield block()
                held, size = [], 0
        if size:
            yield block()

    return pack


def _histograms(trees: list[Tree], open_nodes: list[set[int]], columns: int, targets: list[int]):
    """For each tree and open node the rows and their sum by predictor and bin, then the sum of squares."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        growing = [(number, tree, tree.routes()) for number, tree in enumerate(trees) if open_nodes[number]]

        def flush() -> pa.RecordBatch:
            keys = list(held)
            out = pa.record_batch([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                                   pa.array([held[k].tobytes() for k in keys], pa.binary())], names=["tree", "node", "sums"])
            held.clear()
            return out

        def add(hashes: np.ndarray, bins: np.ndarray, y: np.ndarray) -> None:
            for number, tree, routes in growing:
                nodes = np.array(sorted(open_nodes[number]))
                place = np.full(len(tree.value), -1)
                place[nodes] = np.arange(len(nodes))
                own, goal, weight = place.take(tree.leaves(bins.T, routes)), y[targets.index(tree.target)], tree.weights(hashes)
                used = np.flatnonzero(~np.isnan(goal) & (weight > 0) & (own >= 0))
                if not len(used):
                    continue
                own, goal, weight = own.take(used), goal.take(used), weight.take(used)
                first, total = own * BINS, weight * goal
                sums = np.empty((len(nodes), 2, len(tree.predictors), BINS))
                for i, predictor in enumerate(tree.predictors):
                    cells = first + bins[predictor].take(used)
                    for k, values in enumerate((weight, total)):
                        sums[:, k, i] = np.bincount(cells, values, len(nodes) * BINS).reshape(-1, BINS)
                squares = np.bincount(own, total * goal, len(nodes))
                for i in np.flatnonzero(np.bincount(own, minlength=len(nodes))).tolist():
                    key, one = (number, int(nodes[i])), np.append(sums[i], squares[i])
                    if key in held:
                        held[key] += one
                    else:
                        held[key] = one

        for batch in batches:
            for hashes, bins, y in zip(*batch.columns):
                add(np.frombuffer(hashes.as_buffer(), np.int64),
                    np.frombuffer(bins.as_buffer(), np.uint8).reshape(columns, -1).astype(np.int64),
                    np.frombuffer(y.as_buffer()).reshape(len(targets), -1))
                if sum(s.nbytes for s in held.values()) > HELD_BYTES:
                    yield flush()
        yield flush()

    return count


SPLITS = "tree int, node int, predictor int, last_left int, gap_left boolean, left_mean double, right_mean double, mean double"


def _best_splits(least_rows: list[float]):
    """For each node the split that leaves the smallest squared error; predictor -1 if none helps."""
    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree = parts["tree"].iloc[0]
        nodes, place = np.unique(parts["node"], return_inverse=True)
        sums = np.zeros((len(nodes), len(parts["sums"].iloc[0]) // 8))
        for at, own in zip(place, parts["sums"]):
            sums[at] += np.frombuffer(own)
        squares, sums = sums[:, -1], sums[:, :-1].reshape(len(nodes), 2, -1, BINS)
        rows, total = sums[:, :, 0].sum(axis=2).T
        mean, least = total / rows, least_rows[tree]
        enough = np.maximum(1e-9 * squares, 1e-12)
        rising = np.cumsum(sums[..., 1:], axis=3)
        n, s = np.stack([rising, rising + sums[..., :1]], axis=2).swapaxes(0, 1)  # nodes x gap_left x predictors x bins
        rows, total, mean = (v[:, None, None, None] for v in (rows, total, mean))
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((n >= least) & (rows - n >= least), s * s / n + (total - s) ** 2 / (rows - n) - total * mean, 0)
            each = np.arange(len(nodes)), *np.unravel_index(gain.reshape(len(nodes), -1).argmax(axis=1), gain.shape[1:])
            left, right = s[each] / n[each], (total[:, 0, 0, 0] - s[each]) / (rows[:, 0, 0, 0] - n[each])
        rows, total, mean = (v.ravel() for v in (rows, total, mean))
        splits = (squares - total * mean > enough) & (rows >= 2 * least) & (gain[each] > enough)
        columns = (tree, nodes, np.where(splits, each[2], -1), np.where(splits, each[3] + 1, 0), splits & (each[1] == 1),
                   np.where(splits, left, mean), np.where(splits, right, mean), mean)
        return pd.DataFrame(dict(zip((c.split()[0] for c in SPLITS.split(", ")), columns)))

    return choose


def grow_trees(rows: DataFrame, trees: list[Tree], edges: list[np.ndarray], leaf_share: float = 0.01,
               leaf_rows: int = 5, depth: int | None = None) -> None:
    """Grows all ``trees`` on ``rows`` (row_hash, x, y), which are read twice.

    A tree ends where no split lowers the squared error or a side would have
    fewer than ``leaf_rows`` rows or a share under ``leaf_share`` of those that
    the tree learns from, so its size doesn't depend on the size of the table; ``depth`` may end it earlier.
    """
    known = rows.select(*[F.count(F.nanvl(F.get("y", F.lit(i)), F.lit(None))).alias(str(i)) for i in range(len(edges))]).first()
    least = [max(leaf_rows, leaf_share * known[tree.target]) for tree in trees]
    open_nodes = [{0} if known[tree.target] and tree.predictors else set() for tree in trees]
    targets = sorted({tree.target for tree in trees})
    blocks = rows.select("row_hash", "x", "y").mapInArrow(
        _packed(edges, targets), "row_hash binary, bins binary, y binary").persist()
    tasks = rows.sparkSession.sparkContext.defaultParallelism  # histograms are small to store, yet long to search
    level = 0
    while any(open_nodes) and level != depth:
        level += 1
        splits = blocks.mapInArrow(
            _histograms(trees, open_nodes, len(edges), targets), "tree int, node int, sums binary").withColumn(
                "part", F.col("node") % NODE_GROUPS).repartition(tasks, "tree", "part").groupBy("tree", "part").applyInPandas(
                _best_splits(least), SPLITS).collect()
        open_nodes = [set() for _ in trees]
        for split in sorted(splits, key=lambda s: (s["tree"], s["node"])):
            tree, node = trees[split["tree"]], split["node"]
            tree.value[node] = split["mean"]
            if split["predictor"] < 0:
                continue
            first = len(tree.value)
            tree.predictor[node] = tree.predictors[split["predictor"]]
            tree.last_left[node], tree.gap_left[node], tree.left[node] = split["last_left"], split["gap_left"], first
            for mean in (split["left_mean"], split["right_mean"]):
                for column, value in ((tree.predictor, -1), (tree.last_left, 0), (tree.gap_left, False), (tree.left, 0),
                                      (tree.value, mean)):
                    column.append(value)
            open_nodes[split["tree"]] |= {first, first + 1}
    blocks.unpersist()


def name_leaves(rows: DataFrame, trees: list[Tree], edges: list[np.ndarray]) -> None:
    """Gives the leaves of ``trees`` the most common value of their rows (the smallest on a tie) in place of the mean."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, y = binned(matrix(batch.column(0), len(edges)), edges), matrix(batch.column(1), len(edges))
            for number, tree in enumerate(trees):
                goal = y[:, tree.target]
                known = ~np.isnan(goal)
                pairs, n = np.unique(np.stack([tree.leaves(bins)[known], goal[known]]), axis=1, return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(n), number, np.int32)), pa.array(pairs[0].astype(np.int32)),
                                       pa.array(pairs[1]), pa.array(n)], names=["tree", "node", "value", "n"])

    if trees:
        counts = rows.select("x", "y").mapInArrow(count, "tree int, node int, value double, n long").groupBy(
            "tree", "node", "value").agg(F.sum("n").alias("n"))
        for row in counts.groupBy("tree", "node").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("value")).collect():
            trees[row["tree"]].value[row["node"]] = row["value"]
