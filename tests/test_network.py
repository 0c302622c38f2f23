"""The network and the held-out risks on made-up rows with a known relation."""

from __future__ import annotations

import numpy as np
import pytest
from cohortlab.operators.risk import held_out_risk


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 2))
    labels = np.digitize((points ** 2).sum(axis=1), [0.8, 2.4])
    return spark.createDataFrame([(i, int(y), float(a), float(b)) for i, (y, (a, b)) in enumerate(zip(labels, points))],
                                 "row_id long, label int, a double, b double")


def test_risk_ignores_the_own_outcome(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(2000):
        x, noise = rng.normal(), rng.normal()
        hit = int(rng.random() < 1 / (1 + np.exp(-3 * x)))
        rows.append((i, None if i % 10 == 0 else hit, None if i % 13 == 0 else float(x), float(noise), hit))
    df = spark.createDataFrame(rows, "id long, outcome int, x double, noise double, truth int")
    scored, model = held_out_risk(df, "id", ["x", "noise"], "outcome")
    got = {r.id: r for r in scored.collect()}
    assert len(got) == 2000 and all(0 <= r.risk <= 1 for r in got.values())
    known = [r for r in got.values() if r.outcome is not None]
    assert np.mean([r.risk for r in known]) == pytest.approx(np.mean([r.outcome for r in known]), abs=0.03)
    hidden = [r for r in got.values() if r.outcome is None and r.x is not None]
    assert np.mean([(r.risk > 0.5) == r.truth for r in hidden]) > 0.75
    # Outcomes without any relation can't be told from a model that hasn't seen them.
    random = df.withColumn("outcome", (df.id * 7919 % 1009 % 2).cast("int"))
    blind = held_out_risk(random, "id", ["x", "noise"], "outcome")[0].collect()
    assert abs(np.corrcoef([r.risk for r in blind], [r.outcome for r in blind])[0, 1]) < 0.1
    assert model.where("feature IS NULL").count() > 20


def test_no_known_outcome_gives_no_risk(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, None, None)], "id long, outcome int, x double")
    assert [r.risk for r in held_out_risk(df, "id", ["x"], "outcome")[0].collect()] == [None, None]
