"""Statistics on large counts, degenerate groups, bin edges and repeated runs."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from cohortlab.operators import  profile, screening
from cohortlab.plans import cleaning_jobs


def test_rank_sum_of_a_very_common_value(spark):
    rows = spark.range(2_200_000).select(F.lit("x").alias("feature"), F.lit(1.0).alias("value"),
                                         F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("label"))
    rows = rows.unionByName(spark.createDataFrame([("x", 2.0, "a")], rows.schema))
    row = screening.mann_whitney(rows, "label", [("a", "b")]).first()
    assert row.u == 1_100_000 * 1_100_000 / 2 + 1_100_000 and 0 < row.p <= 1


def test_histogram_edges(spark):
    values = [0.0, 0.1, 0.3, 0.6, 0.7, 1.0]
    got = {r.bin: (r.lo, r.hi, r.n) for r in profile.histogram(spark.createDataFrame([(v,) for v in values], "x double")).collect()}
    expected = {}
    for v in values:
        b = next((b for b in range(1, 11) if (b - 1) * 0.1 <= v < b * 0.1), 10)
        expected[b] = (0.0, 1.0, expected.get(b, (0, 0, 0))[2] + 1)
    assert got == expected


def test_histogram_rows_leave_the_tasks_counted(spark):
    df = spark.createDataFrame([(-0.0, None), (3.0, 5.0), (10.0, float("nan"))], "x double, y double")
    counted = profile.histogram(df)
    assert "Expand" not in counted._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [
        ("x", 1, 0.0, 10.0, 1), ("x", 4, 0.0, 10.0, 1), ("x", 10, 0.0, 10.0, 1), ("y", 1, 5.0, 5.0, 1)]


def test_a_profile_follows_from_stored_value_counts(spark):
    df = spark.createDataFrame([(float(i % 7), None if i % 3 else 5.0, f"t{i % 4}") for i in range(100)],
                               "x double, y double, z string")
    profiled = profile.column_profile(df)
    assert profiled._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
    got = {r.feature: r for r in profiled.collect()}
    x = [float(i % 7) for i in range(100)]
    assert got["x"].distinct == 7 and got["x"].mean == sum(x) / 100
    assert abs(got["x"]["std"] - statistics.stdev(x)) < 1e-12
    assert (got["y"].distinct, got["y"]["std"], got["y"].p50, got["y"].top1) == (1, 0.0, 5.0, None)
    assert (got["z"].distinct, got["z"].top1, got["z"].top4, got["z"].top5) == (4, "t0", "t3", None)


def test_a_second_run_replaces_the_stage(spark, small_dir):
    first = cleaning_jobs.stage_roundtrip(spark, small_dir)
    files, rows = set(first.inputFiles()), first.count()
    second = cleaning_jobs.stage_roundtrip(spark, small_dir)
    assert second.count() == rows
    assert {f.rsplit("/", 1)[0] for f in files} == {f.rsplit("/", 1)[0] for f in second.inputFiles()}
    assert not files & set(second.inputFiles())
