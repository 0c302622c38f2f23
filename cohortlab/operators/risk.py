"""Risk of an outcome that is known for some rows only, from forests that never saw the row's own outcome."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.level_trees import Tree, bin_edges, binned, grow_trees, matrix, row_arrays
from cohortlab.operators.tables import hash_unit
from cohortlab.session import cut_lineage

FOLDS = 5
TREES = 20


def held_out_risk(rows: DataFrame, key: str, features: list[str], outcome: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Adds ``risk``, the probability that ``outcome`` is 1, and returns the nodes of the model for unknown outcomes.

    Rows are dealt into FOLDS by a hash of ``key``. One forest for each fold learns from the known outcomes of
    the others, and one from all of them; the latter scores the rows without an outcome. All forests
    grow together. Features are numbers and may be missing. Without any outcome to learn from, the risk is NULL.
    """
    fold = F.floor(hash_unit(F.col(key), seed) * FOLDS).cast("int")
    targets = [f"_outcome_{i}" for i in range(FOLDS + 1)]
    columns, given = features + targets, rows.columns
    masked = rows.select("*", fold.alias("_fold")).select("*", *[
        F.when(F.col("_fold") != i, F.col(outcome)).cast("double").alias(name) for i, name in enumerate(targets)])
    edges = bin_edges(masked, columns)
    model = F.when(F.col(outcome).isNull(), FOLDS).otherwise(F.col("_fold")).alias("_model")
    stored = cut_lineage(masked.select(F.struct(*given).alias("_row"), model, *row_arrays(F.struct(*given), columns)))
    rng = np.random.default_rng(seed)
    # Each tree sees half of the features, so that the strongest ones don't shape all trees alike.
    trees = [Tree(len(features) + i, sorted(rng.choice(len(features), -(-len(features) // 2), replace=False).tolist()), t)
             for i in range(FOLDS + 1) for t in range(TREES)]
    grow_trees(stored, trees, edges, leaf_rows=10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, risk = batch.column(0).to_numpy(), np.full(batch.num_rows, np.nan)
            if batch.num_rows:
                bins = binned(matrix(batch.column(1), len(edges)), edges)
                for number in np.unique(own):
                    at = own == number
                    risk[at] = np.mean([t.predict(bins[at]) for t in trees[number * TREES:(number + 1) * TREES]], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(risk, from_pandas=True)],
                                             names=[*given, "risk"])

    schema = rows.select("*", F.lit(None).cast("double").alias("risk")).schema
    nodes = []
    for number, tree in enumerate(trees[FOLDS * TREES:]):
        for node, at in enumerate(tree.predictor):
            up_to = edges[at][tree.last_left[node] - 1:tree.last_left[node]] if at >= 0 else []
            nodes.append((number, node, features[at] if at >= 0 else None, float(up_to[0]) if len(up_to) else None,
                          tree.gap_left[node], tree.left[node], float(tree.value[node])))
    return stored.select("_model", F.col("x").alias("_x"), "_row.*").mapInArrow(score, schema), rows.sparkSession.createDataFrame(
        nodes, "tree int, node int, feature string, up_to double, missing_left boolean, left int, value double")
