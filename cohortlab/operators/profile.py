"""Column profiles, counts, histograms and densities."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType)

from cohortlab.functions.missing import col, double_columns, is_missing, present
from cohortlab.operators import order_stats
from cohortlab.operators.missing import missing_counts_long
from cohortlab.session import cut_lineage

NUMERIC_TYPES = (DoubleType, FloatType, LongType, IntegerType, ShortType, ByteType)
PROFILE_PERCENTILES = {"p01": 0.01, "p10": 0.10, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p99": 0.99}
TOP_K = 5
# Hash buckets for the two-stage top-k (bounds the rows any one task ranks).
TOPK_BUCKETS = 64


def numeric_long(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """``(ids..., feature, value double)`` with missing values as NULL."""
    ids = ids or []
    sel = [col(i) for i in ids] + [present(c, df.schema[c].dataType).cast("double").alias(c) for c in cols]
    return df.select(*sel).unpivot(ids, cols, "feature", "value")


def text_long(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    ids = ids or []
    sel = [col(i) for i in ids] + [present(c, df.schema[c].dataType).cast("string").alias(c) for c in cols]
    return df.select(*sel).unpivot(ids, cols, "feature", "value")


def distinct_counts(df: DataFrame) -> DataFrame:
    """``(feature, distinct)``: distinct non-missing values of every column.
    Repeated values collapse map-side before the shuffle."""
    parts = []
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    txt = [f.name for f in df.schema.fields if not isinstance(f.dataType, NUMERIC_TYPES)]
    if num:
        parts.append(numeric_long(df, num).where(F.col("value").isNotNull())
                     .groupBy("feature", "value").agg(F.lit(1).alias("_one")))
    if txt:
        parts.append(text_long(df, txt).where(F.col("value").isNotNull())
                     .groupBy("feature", "value").agg(F.lit(1).alias("_one")).withColumn("value", F.col("value")))
    counts = [p.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct")) for p in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "feature string")
    return (names.join(out, "feature", "left")
            .select("feature", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct")))


def cardinality(df: DataFrame, limit: int = 100) -> DataFrame:
    """Distinct non-missing count; under ``limit`` marks a column discrete."""
    return distinct_counts(df).withColumn("discrete", F.col("distinct") < limit)


def top_values(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(feature, top1..topk)``: most frequent values of ``(feature, value, n)``, ties by value.

    Top-k is taken per (feature, hash bucket) first and then per feature, so
    no task ranks more than ``TOPK_BUCKETS * k`` rows of a high-cardinality column.
    """
    order = [F.col("n").desc(), F.col("value").asc()]
    b = counts.withColumn("_b", F.pmod(F.hash("value"), F.lit(TOPK_BUCKETS)))
    stage1 = b.withColumn("_r", F.row_number().over(Window.partitionBy("feature", "_b").orderBy(*order))) \
              .where(F.col("_r") <= k)
    stage2 = stage1.withColumn("_r", F.row_number().over(Window.partitionBy("feature").orderBy(*order))) \
                   .where(F.col("_r") <= k)
    return stage2.groupBy("feature").agg(
        *[F.max(F.when(F.col("_r") == i, F.col("value"))).alias(f"top{i}") for i in range(1, k + 1)])


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing share, distinct count; moments and exact
    percentiles for numeric columns, the most frequent values for others."""
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "feature string, dtype string")
    miss = missing_counts_long(df).select(
        "feature", F.col("rows").cast("long").alias("rows"),
        (F.col("missing") / F.col("rows")).alias("missing"))
    num = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    txt = [f.name for f in fields if not isinstance(f.dataType, NUMERIC_TYPES)]
    out, distinct = meta.join(miss, "feature", "left"), []
    if num:
        # Everything about the numbers follows from how often each value occurs.
        counts = order_stats.cumulative(order_stats.value_counts(numeric_long(df, num), ["feature"], "value"),
                                        ["feature"], "value", ["n"])
        means = counts.groupBy("feature").agg(
            F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("_n"), F.min("value").alias("min"),
            F.max("value").alias("max"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
        squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), F.lit(2)))
        mom = counts.join(F.broadcast(means), "feature").groupBy("feature", "mean", "min", "max", "_n").agg(
            squares.alias("_squares")).select(
            "feature", "mean", "min", "max", F.sqrt(F.try_divide("_squares", F.col("_n") - 1)).alias("std"))
        pct = order_stats.percentiles_of_counts(counts, ["feature"], "value", PROFILE_PERCENTILES)
        out = out.join(mom, "feature", "left").join(pct, "feature", "left")
        distinct.append(means.select("feature", "distinct"))
    else:
        for c in ["mean", "std", "min", "max", *PROFILE_PERCENTILES]:
            out = out.withColumn(c, F.lit(None).cast("double"))
    if txt:
        counts = cut_lineage(order_stats.value_counts(text_long(df, txt), ["feature"], "value"))
        out = out.join(top_values(counts), "feature", "left")
        distinct.append(counts.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct")))
    else:
        for i in range(1, TOP_K + 1):
            out = out.withColumn(f"top{i}", F.lit(None).cast("string"))
    out = out.join(reduce(DataFrame.unionByName, distinct), "feature", "left").fillna(0, ["distinct"])
    return out.select(
        "feature", "dtype", "rows", "missing", "distinct", "mean", "std", "min",
        *PROFILE_PERCENTILES, "max", *[f"top{i}" for i in range(1, TOP_K + 1)])


def approx_column_profile(df: DataFrame, cols: list[str] | None = None,
                          accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Numeric profile with sketch percentiles and distinct counts: one
    mergeable aggregation pass, suited to very large tables."""
    cols = cols or double_columns(df)
    rows = df.count()
    nl = numeric_long(df, cols)
    agg = nl.groupBy("feature").agg(
        F.count("value").alias("_present"),
        F.approx_count_distinct("value", rsd).alias("distinct"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_p"),
        F.max("value").alias("max"))
    return agg.select(
        "feature", F.lit(rows).cast("long").alias("rows"),
        (F.lit(1.0) - F.col("_present") / F.lit(rows)).alias("missing"),
        F.col("distinct").cast("long").alias("distinct"), "mean", "std", "min",
        F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"), "max")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-missing value, compared exactly as text."""
    v = present(column, df.schema[column].dataType).cast("string")
    counts = df.select(v.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n"))
    total = df.where(~is_missing(column, df.schema[column].dataType)).count()
    return counts.select("value", "n", (F.col("n") / F.lit(max(total, 1))).alias("share"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values as text, one NULL row if any value is NULL."""
    return df.select(col(column).cast("string").alias("value")).distinct()


def describe_by(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per group and column."""
    nl = numeric_long(df, cols, [group]).where(F.col("value").isNotNull())
    mom = nl.groupBy(group, "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = order_stats.percentiles(nl, [group, "feature"], "value",
                                {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return mom.join(q, [group, "feature"]).select(
        group, "feature", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts per pair of non-missing values (long form)."""
    va = present(a, df.schema[a].dataType).cast("string").alias("a")
    vb = present(b, df.schema[b].dataType).cast("string").alias("b")
    return (df.select(va, vb).where(F.col("a").isNotNull() & F.col("b").isNotNull())
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def _bin_of(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin b with lo + (b - 1) * w <= value < lo + b * w, w = (hi - lo) / bins; the last one includes hi."""
    width = (hi - lo) / bins
    near = F.floor(F.try_divide(value - lo, width))  # may be one off for a value on an edge
    near = near + F.when(value < lo + near * width, -1).when(value >= lo + (near + 1) * width, 1).otherwise(0)
    return F.when(hi == lo, 1).otherwise(F.greatest(F.lit(1), F.least(near + 1, F.lit(bins)))).cast("int")


def _bins_of(values: np.ndarray, lo: float, hi: float, bins: int) -> np.ndarray:
    """:func:`_bin_of` for the values of one column."""
    if hi == lo:
        return np.ones(len(values), dtype=np.int64)
    with np.errstate(all="ignore"):
        width = np.float64(hi - lo) / bins
        near = np.nan_to_num(np.floor((values - lo) / width))
        near += np.where(values < lo + near * width, -1, np.where(values >= lo + (near + 1) * width, 1, 0))
    return np.clip(near + 1, 1, bins).astype(np.int64)


def histogram(df: DataFrame, cols: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Counts in equal-width bins between each column's smallest and largest value, ``lo`` and ``hi``.

    The last bin is closed; a constant column has one bin. Tasks count their own
    rows, so a shuffle carries at most one row per task, column and bin."""
    cols = cols or double_columns(df)
    edges = {c: (lo + 0.0, hi + 0.0) for c, (lo, hi) in bin_edges(df, cols).items() if lo is not None}
    values = df.select(*[present(c, df.schema[c].dataType).cast("double").alias(c) for c in edges])

    def count(batches):
        found = np.zeros((len(edges), bins + 1), dtype=np.int64)
        for b in batches:
            for i, (column, (lo, hi)) in enumerate(zip(b.columns, edges.values())):
                found[i] += np.bincount(_bins_of(column.drop_null().to_numpy(), lo, hi, bins), minlength=bins + 1)
        feature, at = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(at), pa.array(found[feature, at])],
                                         names=["i", "bin", "n"])

    names = df.sparkSession.createDataFrame(
        [(i, c, lo, hi) for i, (c, (lo, hi)) in enumerate(edges.items())],
        "i long, feature string, lo double, hi double")
    counts = values.mapInArrow(count, "i long, bin long, n long").groupBy("i", "bin").agg(F.sum("n").alias("n"))
    return counts.join(F.broadcast(names), "i").select("feature", F.col("bin").cast("int").alias("bin"), "lo", "hi", "n")


def bin_edges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Min and max per column (one aggregate row)."""
    r = df.agg(*[x for c in cols for x in (F.min(present(c, df.schema[c].dataType)).alias(f"lo_{c}"),
                                            F.max(present(c, df.schema[c].dataType)).alias(f"hi_{c}"))]).first()
    return {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}


def bin_expr(c, lo: float | None, hi: float | None, bins: int):
    if lo is None:
        return F.lit(None).cast("int")
    return F.when(c.isNotNull(), _bin_of(c, F.lit(lo), F.lit(hi), bins))


def pair_density(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """2-D bin counts per column pair a < b (a scatter matrix as a table)."""
    cols = sorted(cols)
    edges = bin_edges(df, cols)
    binned = df.select(*[bin_expr(present(c, df.schema[c].dataType), *edges[c], bins).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    exploded = binned.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), col(a).alias("bin_a"), col(b).alias("bin_b"))
        for a, b in pairs])).alias("p")).select("p.*")
    return (exploded.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("a", "b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))


def kernel_density(df: DataFrame, group: str, column: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on one shared grid, Scott bandwidth.

    Values are counted per (group, value) first, so the grid is evaluated once
    per distinct value rather than once per row.
    """
    v = present(column, df.schema[column].dataType).cast("double")
    vals = df.select(col(group).alias("_g"), v.alias("x")).where(F.col("x").isNotNull())
    lo_hi = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if lo_hi["lo"] is None:
        return df.sparkSession.createDataFrame([], f"{group} string, point int, x double, density double")
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    stats = vals.groupBy("_g").agg(F.count("x").alias("_n"), F.stddev_samp("x").alias("_s"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        "_g", "_n", (F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))).alias("_h"))
    counts = vals.groupBy("_g", "x").agg(F.count(F.lit(1)).alias("_c"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    j = counts.join(F.broadcast(stats), "_g")
    ex = j.select("_g", "x", "_c", "_n", "_h", F.explode(grid).alias("point"))
    g = F.lit(lo) + F.col("point") * F.lit(step)
    z = (g - F.col("x")) / F.col("_h")
    k = F.col("_c") * F.exp(-z * z / 2)
    out = ex.groupBy("_g", "point").agg(
        (F.sum(k) / (F.first("_n") * F.first("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
    return out.select(F.col("_g").alias(group), F.col("point").cast("int").alias("point"),
                      (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"), "density")


def columns_agree(df: DataFrame, a: str, b: str) -> DataFrame:
    """Whether two columns hold equal, present values on every row."""
    va = present(a, df.schema[a].dataType)
    vb = present(b, df.schema[b].dataType)
    agree = F.coalesce(F.bool_and(F.coalesce(va == vb, F.lit(False))), F.lit(True))
    return df.agg(agree.alias("agree")).select(F.lit(a).alias("a"), F.lit(b).alias("b"), "agree")


def profile_by(df: DataFrame, groups: list[str], cols: list[str]) -> DataFrame:
    """n, missing share, mean, sample std, min, median, max per group and column."""
    nl = numeric_long(df, cols, groups)
    mom = nl.groupBy(*groups, "feature").agg(
        F.count("value").alias("n"), (1 - F.count("value") / F.count(F.lit(1))).alias("missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    med = order_stats.percentiles(nl.where(F.col("value").isNotNull()), groups + ["feature"], "value",
                                  {"median": 0.5})
    return mom.join(med, groups + ["feature"], "left").select(
        *groups, "feature", "n", "missing", "mean", "std", "min", "median", "max")
