"""Correlation, rank tests, ANOVA and Tukey against brute force in numpy/pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from cohortlab.operators import  order_stats, screening


def _random_frame(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    y = 0.6 * x + rng.normal(size=n)
    z = np.round(rng.normal(size=n), 1)  # many ties
    pdf = pd.DataFrame({"x": x, "y": y, "z": z})
    pdf.loc[::7, "y"] = np.nan
    pdf.loc[::11, "z"] = None
    rows = [tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in r)
            for r in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, "x double, y double, z double"), pdf


def test_average_ranks_match_pandas(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 3.0, 5.0, 1.0]
    long = spark.createDataFrame([("f", v) for v in vals], "feature string, value double")
    counts = order_stats.value_counts(long, ["feature"], "value")
    got = {r.value: r["rank"] for r in order_stats.average_ranks(counts, ["feature"], "value").collect()}
    expected = dict(zip(vals, pd.Series(vals).rank().tolist()))
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_running_counts_over_many_ranges(spark, range_rows):
    rng = np.random.default_rng(8)
    rows = [(key, float(v), int(n)) for key in ("a", "b", None) for v, n in enumerate(rng.integers(1, 9, 60))]
    rows += [("a", None, 3), ("c", 1.0, 2)]
    got = order_stats.cumulative(spark.createDataFrame(rows, "key string, value double, n long"), ["key"], "value", ["n"],
                                 range_rows)
    expected = {(k, v): sum(m for j, w, m in rows if j == k and w is not None and (v is None or w < v)) for k, v, _ in rows}
    assert {(r.key, r.value): r.n_before for r in got.collect()} == expected


def test_mann_whitney_u_brute_force(spark):
    rng = np.random.default_rng(5)
    a = np.round(rng.normal(0, 1, 40), 1)
    b = np.round(rng.normal(0.5, 1, 30), 1)
    rows = [("f", float(v), "A") for v in a] + [("f", float(v), "B") for v in b]
    long = spark.createDataFrame(rows, "feature string, value double, label string")
    r = screening.mann_whitney(long, "label", [("A", "B")]).first()
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert r.n1 == 40 and r.n2 == 30
    assert r.u == pytest.approx(u)
    assert 0.0 <= r.p <= 1.0


def _groups():
    return {"g1": [1.0, 2.0, 3.0, 4.0], "g2": [2.0, 4.0, 6.0, 5.5, 7.0], "g3": [9.0, 8.0, 10.0]}


def test_chi_square_against_a_full_table(spark):
    rng = np.random.default_rng(6)
    rows = [(f, str(rng.integers(0, k)), str(rng.integers(0, 3))) for f, k in (("wide", 5), ("narrow", 2)) for _ in range(300)]
    rows += [("pair", str(int(i % 3 > 0)), str(i % 2)) for i in range(45)] + [("pair", None, "2"), ("same", "x", "0")]
    long = spark.createDataFrame(rows, "feature string, value string, label string")
    numbers = spark.createDataFrame([], "feature string, value double, label string")
    got = {r.feature: r for r in screening.chi_square(screening.count_values(numbers, long, "label", ["0", "1", "2"])).collect()}
    assert set(got) == {"wide", "narrow", "pair"}
    for name in got:
        cells = pd.DataFrame([(value, label) for f, value, label in rows if f == name and value is not None])
        table = cells.value_counts().unstack(fill_value=0).to_numpy(float)
        expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
        off = np.abs(table - expected)
        if table.shape == (2, 2):
            off = np.maximum(off - 0.5, 0)
        assert got[name].dof == (table.shape[0] - 1) * (table.shape[1] - 1)
        assert got[name].statistic == pytest.approx((off ** 2 / expected).sum())
