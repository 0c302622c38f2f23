"""Trees and forests on made-up columns with known relations."""

from __future__ import annotations

import numpy as np
import pytest
from cohortlab.operators.level_trees import BINS, Tree, bin_edges, grow_trees, row_arrays


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1500):
        x, z = float(rng.normal()), float(rng.integers(0, 4))
        curve = float(abs(x) * (z + 1) + rng.normal() * 0.05)
        grade, noise = float((x > 0) * 2 + (z > 1)), float(rng.normal())
        rows.append((i, x, z, None if i % 4 == 1 else curve, None if i % 5 == 2 else grade, None if i % 7 == 3 else noise,
                     curve, grade, "text"))
    return rows, spark.createDataFrame(rows, "row_id long, x double, z double, curve double, grade double, noise double, "
                                             "true_curve double, true_grade double, note string")


def test_growing_reads_the_rows_a_fixed_number_of_times(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(400, 2))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([(i, float(a), float(a * a + b / 9)) for i, (a, b) in enumerate(values)], "row_id long, a double, b double")
    rows = df.select(*row_arrays(df["row_id"], ["a", "b"]))
    tree = Tree(1, [0])
    grow_trees(rows.mapInArrow(counted, rows.schema), [tree], bin_edges(df, ["a", "b"]))
    assert len(tree.value) > 15
    assert read.value <= 2 * len(values)


def test_leaves_are_those_of_a_walk_down_the_tree():
    rng, tree = np.random.default_rng(9), Tree(0, [1, 2, 3])
    for node in range(100):  # 101 leaves
        tree.predictor[node], tree.last_left[node] = int(rng.integers(1, 4)), int(rng.integers(1, BINS - 1))
        tree.gap_left[node], tree.left[node] = bool(rng.integers(2)), len(tree.value)
        for column, value in ((tree.predictor, -1), (tree.last_left, 0), (tree.gap_left, False), (tree.left, 0), (tree.value, 0.0)):
            column += [value, value]
    bins = rng.integers(0, BINS, (3000, 4))

    def walk(row):
        node = 0
        while tree.predictor[node] >= 0:
            own = row[tree.predictor[node]]
            goes_left = tree.gap_left[node] if own == 0 else own <= tree.last_left[node]
            node = tree.left[node] + (not goes_left)
        return node

    assert tree.leaves(bins).tolist() == [walk(row) for row in bins]
