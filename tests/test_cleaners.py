"""Row-level cleaners on small hand-made rows, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlab.functions import cleaners
from cohortlab.functions.missing import null_tokens


def test_extract_id(spark):
    df = spark.createDataFrame([("123_S_4567",), ("x123_S_4567y",), (" 023_S_0001 ",), ("12_S_4567",), (None,)],
                               "ptid string")
    got = [r[0] for r in df.select(cleaners.extract_id("ptid")).collect()]
    assert got[0] == got[1]
    assert got[0] is not None
    assert got[3] is None or got[3] != got[0]
    assert got[4] is None


def test_extract_date_formats(spark):
    rows = [("2014-03-05",), ("2014/3/5",), ("2014.03.05",), ("2014-03-05 10:11:12",), ("2014-15-03",),
            ("NA",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(cleaners.extract_date("d").cast("string")).collect()]
    assert got[:4] == ["2014-03-05"] * 4
    assert got[4:] == [None, None, None]


def test_parse_censored(spark):
    df = spark.createDataFrame([("1262.3",), (">1700",), ("<200",), ("<8",), ("NA",), (None,)], "v string")
    got = [r[0] for r in df.select(cleaners.parse_censored("v")).collect()]
    assert got[:4] == [1262.3, 1700.0, 200.0, 8.0]
    assert got[4:] == [None, None]


def test_visit_month(spark):
    df = spark.createDataFrame([("bl",), ("m06",), ("m120",), ("y2",), (None,)], "v string")
    got = [r[0] for r in df.select(cleaners.visit_month("v")).collect()]
    assert got[:3] == [0, 6, 120]
    assert got[3:] == [None, None]


def test_floor_at_and_transition(spark):
    df = spark.createDataFrame([(-2.0, "LMCI", "CN"), (3.0, "CN", "MCI"), (None, "AD", "Dementia")],
                               "x double, a string, b string")
    got = df.select(cleaners.floor_at("x").alias("x"),
                    cleaners.transition_label("a", "b").alias("t")).collect()
    assert [r.x for r in got] == [0.0, 3.0, None]
    assert [r.t for r in got] == ["LMCI_CN", "CN_MCI", "AD_Dementia"]


def test_null_tokens(spark):
    df = spark.createDataFrame([("NA", float("nan"), 1), ("<NA>", 1.0, 2), ("x", None, 3)],
                               "s string, d double, i int")
    got = null_tokens(df).collect()
    assert [r.s for r in got] == [None, None, "x"]
    assert [r.d for r in got] == [None, 1.0, None]
    assert [r.i for r in got] == [1, 2, 3]


def test_elapsed_days(spark):
    df = spark.createDataFrame([("2015-01-10", "2015-01-01"), ("2014-12-31", "2015-01-01")], "a string, b string")
    got = df.select(cleaners.elapsed_days(cleaners.extract_date(F.col("a")),
                                          cleaners.extract_date(F.col("b")))).collect()
    assert [r[0] for r in got] == [9, -1]
