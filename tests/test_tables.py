"""Join, union and sampling operators."""

from __future__ import annotations

from cohortlab.operators import tables


def test_patch_rows_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, None, "b"), (3, 3.0, "c")], "k long, v double, t string")
    patch = spark.createDataFrame([(2, 20.0), (3, None), (9, 90.0)], "k long, v double")
    got = {r.k: (r.v, r.t) for r in tables.patch_rows(df, patch, "k", ["v"]).collect()}
    assert got == {1: (1.0, "a"), 2: (20.0, "b"), 3: (None, "c")}


def test_replace_block_unmatched_is_null(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k long, c string")
    block = spark.createDataFrame([(1, 7)], "k long, c int")
    got = {r.k: r.c for r in tables.replace_block(df, block, "k").collect()}
    assert got == {1: 7, 2: None}


def test_union_tagged_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    got = sorted((r.tag, r.x) for r in tables.union_tagged({"a": a, "b": b}).collect())
    assert got == [("a", 1), ("a", 1), ("b", 1)]


def test_align_metrics_full_outer(spark):
    a = spark.createDataFrame([("f1", 1.0), ("f2", 2.0)], "feature string, iv double")
    b = spark.createDataFrame([("f2", 0.5), ("f3", 0.7)], "feature string, gini double")
    got = {r.feature: (r.iv, r.gini) for r in tables.align_metrics([a, b]).collect()}
    assert got == {"f1": (1.0, None), "f2": (2.0, 0.5), "f3": (None, 0.7)}


def test_split_and_sample_are_reproducible(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "row_id")
    s1 = tables.split_rows(df, "row_id", 0.3, 42)
    s2 = tables.split_rows(df, "row_id", 0.3, 42)
    assert s1.exceptAll(s2).count() == 0
    assert s1.count() == 2000
    n = tables.sample_rows(df, "row_id", 150, 3)
    assert n.count() == 150
    assert n.select("row_id").distinct().count() == 150
