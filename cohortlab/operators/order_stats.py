"""Exact ranks and percentiles without collecting a column into one task.

A window ordered over a whole column puts every value of that column into a
single task. Here values are first counted, so repeated values collapse before
any shuffle. While a column has few distinct values, one task ranks them. Beyond
that the counts are dealt into ranges of bounded size, ranked within their range
and shifted by the exact size of all lower ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.util import bounded_broadcast
from cohortlab.session import cut_lineage

# Distinct values that one task puts in order; more are dealt over more ranges.
RANGE_ROWS = 100_000


def cumulative(counts: DataFrame, keys: list[str], value: str, weights: list[str],
               range_rows: int = RANGE_ROWS) -> DataFrame:
    """For every weight column ``w`` add ``w_before``: the sum of ``w`` over rows
    of the same key whose ``value`` is strictly smaller.

    ``counts`` holds one row per ``(keys..., value)``; NULL counts as larger than
    every value. It is stored first, as its size sets the number of ranges.
    """
    if not keys:
        return cumulative(counts.withColumn("_all", F.lit(0)), ["_all"], value, weights, range_rows).drop("_all")
    counts, rising = cut_lineage(counts), F.col(value).asc_nulls_last()
    sizes = counts.groupBy(*keys).count().agg(F.max("count").alias("largest"), F.sum("count").alias("total")).first()

    def running(*groups: str):
        return Window.partitionBy(*groups).orderBy(rising).rowsBetween(Window.unboundedPreceding, -1)

    if (sizes["largest"] or 0) <= range_rows:
        return counts.select("*", *[F.coalesce(F.sum(w).over(running(*keys)), F.lit(0)).alias(f"{w}_before")
                                    for w in weights])
    # Stored again, so that a lost task can't come back with other ranges.
    ranges = cut_lineage(counts.repartitionByRange(-(-sizes["total"] // range_rows), *keys, rising))
    ranges = ranges.withColumn("_range", F.spark_partition_id())
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*keys, "_range").agg(*[F.sum(w).alias(w) for w in weights]).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_range").alias("_k__range"),
        *[F.coalesce(F.sum(w).over(lower), F.lit(0)).alias(f"_o_{w}") for w in weights])
    inside = ranges.select("*", *[F.coalesce(F.sum(w).over(running("_range", *keys)), F.lit(0)).alias(f"_in_{w}")
                                  for w in weights])
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in [*keys, "_range"]]
    return inside.join(bounded_broadcast(offsets), same).select(
        *counts.columns, *[(F.col(f"_in_{w}") + F.col(f"_o_{w}")).alias(f"{w}_before") for w in weights])


def value_counts(long_df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys..., value, n)`` over non-NULL values."""
    return (long_df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")))


def average_ranks(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Average 1-based rank of each distinct value: ties share their mean rank."""
    cum = cumulative(counts, keys, value, ["n"])
    return cum.select(*keys, value, "n",
                      (F.col("n_before") + (F.col("n") + 1) / 2.0).alias("rank"))


def percentiles(long_df: DataFrame, keys: list[str], value: str,
                probs: dict[str, float]) -> DataFrame:
    """Exact percentiles by linear interpolation between order statistics.

    Returns ``(keys..., <name>...)`` with one column per entry of ``probs``;
    the same definition as ``percentile`` / pandas ``quantile``.
    """
    return percentiles_of_counts(cumulative(value_counts(long_df, keys, value), keys, value, ["n"]), keys, value, probs)


def percentiles_of_counts(cum: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """:func:`percentiles` from value counts ``n`` that have their ``n_before``."""
    totals = cum.groupBy(*keys).agg(F.sum("n").alias("_N"))
    grid = F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    need = (totals.select(*keys, "_N", F.explode(grid).alias("_g"))
            .select(*keys, F.col("_g.q").alias("_q"),
                    ((F.col("_N") - 1) * F.col("_g.p")).alias("_h")))
    need = need.select("*", F.floor("_h").alias("_lo"), F.ceil("_h").alias("_hi"))
    need = need.select("*", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("r")),
        F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("r")))).alias("_s"))
    need = need.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_q", "_h", "_lo", F.col("_s.side").alias("_side"),
                       F.col("_s.r").alias("_r"))
    # ``need`` has a fixed number of rows per key (2 per percentile).
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [
        F.col("_r") >= F.col("n_before"), F.col("_r") < F.col("n_before") + F.col("n")]
    hit = cum.join(F.broadcast(need), cond).select(
        *keys, "_q", "_h", "_lo", "_side", F.col(value).alias("_v"))
    per_q = hit.groupBy(*keys, "_q").agg(
        F.first("_h").alias("_h"), F.first("_lo").alias("_lo"),
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"))
    per_q = per_q.select(*keys, "_q", (F.col("_vlo") + (F.col("_h") - F.col("_lo")) *
                                        (F.col("_vhi") - F.col("_vlo"))).alias("_pv"))
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == k, F.col("_pv"))).alias(k) for k in probs])


def row_positions(df: DataFrame, order_col: str) -> DataFrame:
    """0-based position of each row by a unique ordering column, exact and
    computed without a single-task global sort."""
    counts = df.select(order_col).groupBy(order_col).agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative(counts, [], order_col, ["n"])
    return cum.select(order_col, F.col("n_before").alias("position"))

