"""Missing-data operators against counts done by hand in Python."""

from __future__ import annotations

import math

from cohortlab.operators import missing

ROWS = [
    (1, "A", "NA", 1.0, None),
    (2, "A", "x", float("nan"), 2.0),
    (3, "B", "<NA>", 3.0, 3.0),
    (4, "B", None, 4.0, 4.0),
    (5, "B", "y", 5.0, 5.0),
]
SCHEMA = "row_id long, grp string, s string, a double, b double"


def _frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_missing_rate_counts_tokens_and_nan(spark):
    got = {r.feature: (r.missing, r.rate) for r in missing.missing_rate(_frame(spark)).collect()}
    assert got == {"s": (3, 0.6), "a": (1, 0.2), "b": (1, 0.2)}


def test_missing_by_group(spark):
    got = {(r.grp, r.feature): r.rate for r in missing.missing_by(_frame(spark), "grp").collect()}
    assert math.isclose(got[("A", "s")], 0.5)
    assert math.isclose(got[("B", "s")], 2 / 3)
    assert math.isclose(got[("A", "a")], 0.5)
    assert ("A", "row_id") not in got


def test_drop_sparse_and_complete_columns(spark):
    df = _frame(spark)
    assert missing.drop_sparse_columns(df, above=0.5).columns == ["row_id", "grp", "a", "b"]
    assert missing.complete_columns(df).columns == ["row_id", "grp"]


def test_drop_rare_missing(spark):
    rows = [(i, float(i), None if i == 0 else float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double")
    out = missing.drop_rare_missing(df, below=0.01)
    assert out.count() == 199
    assert out.where("row_id = 0").count() == 0
