"""Statistics of the visit table against pandas."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortlab.plans import cleaning_jobs, missing_jobs, profile_jobs
from cohortlab.plans.inputs import COGNITIVE, PHASE_ORDER
from cohortlab.sources.tables import read_table


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    """The raw visits with missing cells as NaN or None."""
    df = read_table(spark, small_dir, "visit_records").toPandas()
    return df.mask(df.isin(["NA", "<NA>"]))


@pytest.fixture(scope="module")
def doubles(frame):
    return [c for c in frame.columns if frame[c].dtype == float]


def rates_by_phase(frame):
    rows = frame[frame["COLPROT"].notna()]
    return rows.isna().groupby(rows["COLPROT"]).mean()


def test_missing_shift(spark, small_dir, frame):
    rates = rates_by_phase(frame)
    got = missing_jobs.missing_shift(spark, small_dir).collect()
    phases = [phase for phase in PHASE_ORDER if phase in rates.index]
    assert len(got) == (len(phases) - 1) * len(frame.columns)
    for row in got:
        shift = abs(rates.loc[row["to_group"], row["feature"]] - rates.loc[row["from_group"], row["feature"]])
        assert np.isclose(row["shift"], shift) and row["large"] == (shift > 0.2)


def test_absent_in_phase(spark, small_dir, frame):
    rates = rates_by_phase(frame)
    absent = rates.columns[(rates == 1).any()]
    got = {(r["feature"], r["grp"]): r["rate"] for r in missing_jobs.absent_in_phase(spark, small_dir).collect()}
    assert got == pytest.approx({(c, phase): rates.loc[phase, c] for c in absent for phase in rates.index})


def test_nullity_correlation(spark, small_dir, frame):
    flags = frame.isna()
    flags = flags.loc[:, flags.any() & ~flags.all()].astype(float)
    expected = flags.corr()
    got = {(r["a"], r["b"]): r["r"] for r in missing_jobs.nullity_correlation(spark, small_dir).collect()}
    assert got == pytest.approx({(a, b): expected.loc[a, b] for a, b in combinations(sorted(flags.columns), 2)}, abs=1e-9)


def test_cardinality(spark, small_dir, frame):
    got = {r["feature"]: (r["distinct"], r["discrete"]) for r in profile_jobs.column_cardinality(spark, small_dir).collect()}
    assert got == {c: (frame[c].nunique(), frame[c].nunique() < 100) for c in frame.columns}


def test_describe_by_transition(spark, small_dir, frame, doubles):
    rows = frame[frame["DX"].notna() & (frame["DX"] != frame["DX_bl"])]
    expected = {}
    for transition, group in rows.groupby(rows["DX_bl"] + "_" + rows["DX"]):
        for c in doubles:
            values = group[c].dropna()
            if len(values):
                expected[transition, c] = [len(values), values.mean(), values.std(), *values.quantile([0, 0.25, 0.5, 0.75, 1])]
    got = profile_jobs.describe_by_transition(spark, small_dir).toPandas().set_index(["transition", "feature"])
    assert set(got.index) == set(expected)
    np.testing.assert_allclose(got.loc[list(expected)].to_numpy(float), np.array(list(expected.values()), float), rtol=1e-9, atol=1e-9)


def test_standardized_measures(spark, small_dir, frame):
    got = cleaning_jobs.standardize_measures(spark, small_dir).toPandas().set_index("row_id").sort_index()
    rows = frame.set_index("row_id").sort_index()[COGNITIVE]
    np.testing.assert_allclose(got[COGNITIVE], (rows - rows.mean()) / rows.std(ddof=0), rtol=1e-9, atol=1e-9)


def test_sigma_filter(spark, small_dir, frame):
    left = frame
    for c in COGNITIVE:
        left = left[~((left[c] - left[c].mean()).abs() > 3 * left[c].std())]
    got = [r["row_id"] for r in cleaning_jobs.sigma_filter(spark, small_dir).select("row_id").collect()]
    assert sorted(got) == sorted(left["row_id"])


def test_baseline_changes(spark, small_dir, frame, doubles):
    pairs = read_table(spark, small_dir, "measure_catalog").collect()
    expected = {(row_id, r["measure"]): delta for r in pairs if {r["measure"], r["baseline_column"]} <= set(doubles) for row_id, delta in zip(
        frame["row_id"], frame[r["measure"]].fillna(0) - frame[r["baseline_column"]].fillna(0))}
    got = {(r["row_id"], r["measure"]): r["delta"] for r in cleaning_jobs.baseline_changes(spark, small_dir).collect()}
    assert got == pytest.approx(expected)


def impurity(counts, kind):
    share = counts / counts.sum(axis=-1, keepdims=True)
    if kind == "gini":
        return 1 - (share ** 2).sum(axis=-1)
    return -(share * np.log(np.where(share > 0, share, 1))).sum(axis=-1)
