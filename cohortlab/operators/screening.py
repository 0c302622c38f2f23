"""Feature screening against a class target: rank-sum tests, chi-square,
conditional Gini and entropy, information value and feature selection.

All statistics read one stored table of value counts (:func:`count_values`), so
the rows are unpivoted once, however many statistics a report asks for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.probability import chi2_sf, erfc
from cohortlab.operators import order_stats
from cohortlab.session import cut_lineage


@dataclass
class ValueCounts:
    """How often each value of each feature occurs with each of ``classes``.

    ``numeric`` and ``text`` hold ``(feature, value, c0..ck)``, where ``c0`` counts rows of
    the first class; missing values are one row with the value NULL. ``numeric``
    also has ``c0_before`` and so on, the counts of all smaller values.
    """

    classes: list[str]
    numeric: DataFrame
    text: DataFrame | None = None

    def column(self, name: str, suffix: str = "") -> Column:
        """The counts of the class ``name``."""
        return F.col(f"c{self.classes.index(name)}{suffix}")

    @property
    def columns(self) -> list[str]:
        return [f"c{i}" for i in range(len(self.classes))]


def count_values(numeric_long: DataFrame, text_long: DataFrame | None, label: str, classes: list[str]) -> ValueCounts:
    """Counts and stores the values of ``(feature, value, label)`` rows; rows of other classes are left out."""
    def count(long_df: DataFrame) -> DataFrame:
        return long_df.where(F.col(label).isin(*classes)).groupBy("feature", "value").agg(*[
            F.sum((F.col(label) == c).cast("long")).alias(f"c{i}") for i, c in enumerate(classes)])

    numeric = order_stats.cumulative(count(numeric_long), ["feature"], "value", [f"c{i}" for i in range(len(classes))])
    return ValueCounts(classes, numeric, None if text_long is None else cut_lineage(count(text_long)))


def mann_whitney(long_df: DataFrame, label: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """:func:`rank_sums` of ``(feature, value, label)`` rows."""
    return rank_sums(count_values(long_df, None, label, sorted({c for p in pairs for c in p})), pairs)


def rank_sums(counts: ValueCounts, pairs: list[tuple[str, str]]) -> DataFrame:
    """U of the first group and the two-sided p-value (normal approximation
    with tie and continuity corrections) for each class pair and numeric feature."""
    aggs = []
    for g1, g2 in pairs:
        a, b = counts.column(g1), counts.column(g2)
        t = (a + b).cast("double")
        tag = f"{g1}|{g2}"
        aggs += [F.sum(a).alias(f"n1_{tag}"), F.sum(b).alias(f"n2_{tag}"),
                 F.sum(a * (counts.column(g2, "_before") + b / 2.0)).alias(f"u_{tag}"),
                 F.sum(t * t * t - t).alias(f"ties_{tag}")]
    per = counts.numeric.where("value IS NOT NULL").groupBy("feature").agg(*aggs)
    rows = per.select("feature", F.explode(F.array(*[
        F.struct(F.lit(g1).alias("group1"), F.lit(g2).alias("group2"),
                 F.col(f"n1_{g1}|{g2}").alias("n1"), F.col(f"n2_{g1}|{g2}").alias("n2"),
                 F.col(f"u_{g1}|{g2}").alias("u"), F.col(f"ties_{g1}|{g2}").alias("ties"))
        for g1, g2 in pairs])).alias("r")).select("feature", "r.*")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    mu = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    z = (F.abs(F.col("u") - mu) - 0.5) / F.sqrt(var)
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (var > 0)
    p = F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0))))
    return rows.select("group1", "group2", "feature", F.col("n1").cast("long").alias("n1"),
                       F.col("n2").cast("long").alias("n2"), F.col("u").cast("double").alias("u"),
                       F.when(ok, p).alias("p"))


def chi_square(counts: ValueCounts) -> DataFrame:
    """Independence test of the class against each feature's distinct values
    (unbinned), missing ones left out. Uses N * (sum o^2 / (row * col) - 1), which needs
    one pass over the counts; a 2 x 2 table gets the continuity correction."""
    cells = counts.numeric.select("feature", F.col("value").cast("string").alias("value"), *counts.columns)
    if counts.text is not None:
        cells = cells.unionByName(counts.text)
    row = sum((F.col(c) for c in counts.columns), F.lit(0))
    per = cells.where(F.col("value").isNotNull() & (row > 0)).groupBy("feature").agg(
        F.count("*").alias("R"), F.sum(1.0 / row).alias("ir"), F.min_by(F.array(*counts.columns), "value").alias("first"),
        F.array(*[F.sum(c) for c in counts.columns]).alias("totals"),
        F.array(*[F.sum(F.col(c) / row * F.col(c)) for c in counts.columns]).alias("squares"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    met = F.filter(F.arrays_zip("first", "totals", "squares"), lambda c: c["totals"] > 0)
    per = per.withColumn("met", met).withColumn("N", total(F.col("totals")))
    dof = (F.col("R") - 1) * (F.size("met") - 1)
    plain = F.col("N") * (total(F.transform("met", lambda c: c["squares"] / c["totals"])) - 1.0)
    # 2 x 2: every cell deviates from its expectation by the same d.
    cell = F.col("met")[0]
    d = F.abs(cell["first"] - total(F.col("first")) * cell["totals"] / F.col("N"))
    yates = F.pow(F.greatest(d - 0.5, F.lit(0.0)), 2) * F.col("N") * F.col("ir") * total(
        F.transform("met", lambda c: 1.0 / c["totals"]))
    out = per.select("feature", F.greatest(F.when(dof == 1, yates).otherwise(plain), F.lit(0.0)).alias("statistic"),
                     dof.cast("long").alias("dof"))
    return out.where(F.col("dof") >= 1).withColumn("p", chi2_sf(F.col("statistic"), F.col("dof").cast("double")))


def _impurity(counts: list[Column], kind: str) -> Column:
    total = sum(counts, F.lit(0))
    if kind == "gini":
        return F.lit(1.0) - sum(((c / total) ** 2 for c in counts), F.lit(0.0))
    terms = [F.when(c > 0, -(c / total) * F.log(c / total)).otherwise(F.lit(0.0)) for c in counts]
    return sum(terms, F.lit(0.0))


def split_impurity(counts: ValueCounts) -> DataFrame:
    """``(feature, gini, entropy)``: weighted impurity of the class given each
    feature. Numeric features: the best binary cut x <= c (each measure
    minimised separately), missing rows left out. Text features: one part
    per value, missing as its own part."""
    cc = counts.columns
    present = counts.numeric.where("value IS NOT NULL")
    totals = present.groupBy("feature").agg(*[F.sum(c).alias(f"T{c}") for c in cc], F.max("value").alias("_max"))
    j = present.join(F.broadcast(totals), "feature")
    left = [F.col(f"{c}_before") + F.col(c) for c in cc]
    right = [F.col(f"T{c}") - l for c, l in zip(cc, left)]
    nl = sum(left, F.lit(0))
    nr = sum(right, F.lit(0))
    cut = F.col("value") < F.col("_max")
    whole = [F.col(f"T{c}") for c in cc]
    out = [F.min(F.when(cut, (nl * _impurity(left, kind) + nr * _impurity(right, kind)) / (nl + nr))).alias(f"_{kind}_cut")
           for kind in ("gini", "entropy")]
    num = j.groupBy("feature", *[f"T{c}" for c in cc]).agg(*out).select(
        "feature", F.coalesce("_gini_cut", _impurity(whole, "gini")).alias("gini"),
        F.coalesce("_entropy_cut", _impurity(whole, "entropy")).alias("entropy"))
    if counts.text is None:
        return num
    cnt = [F.col(c) for c in cc]
    n_v = sum(cnt, F.lit(0))
    return num.unionByName(counts.text.groupBy("feature").agg(
        *[(F.sum(n_v * _impurity(cnt, kind)) / F.sum(n_v)).alias(kind) for kind in ("gini", "entropy")]))


# ---- information value -------------------------------------------------------

def _greedy_bins(pdf: pd.DataFrame, max_bins: int, min_share: float) -> list[float]:
    """Cut points chosen by recursive best Gini-gain splits over a small
    histogram of candidate buckets (rows sorted by ``upper``)."""
    pdf = pdf.sort_values("upper").reset_index(drop=True)
    ev = pdf["ev"].to_numpy(float)
    ne = pdf["ne"].to_numpy(float)
    total = ev.sum() + ne.sum()
    segments = [(0, len(pdf))]
    cuts: list[float] = []

    def gini(e, n):
        t = e + n
        return 0.0 if t == 0 else 1.0 - (e / t) ** 2 - (n / t) ** 2

    while len(segments) < max_bins:
        best = None
        for si, (lo, hi) in enumerate(segments):
            e_all, n_all = ev[lo:hi].sum(), ne[lo:hi].sum()
            base = (e_all + n_all) * gini(e_all, n_all)
            ce, cn = np.cumsum(ev[lo:hi]), np.cumsum(ne[lo:hi])
            for s in range(1, hi - lo):
                le, ln_ = ce[s - 1], cn[s - 1]
                re_, rn = e_all - le, n_all - ln_
                if (le + ln_) < min_share * total or (re_ + rn) < min_share * total:
                    continue
                gain = base - (le + ln_) * gini(le, ln_) - (re_ + rn) * gini(re_, rn)
                if gain > 1e-12 and (best is None or gain > best[0]):
                    best = (gain, si, lo + s)
        if best is None:
            break
        _, si, at = best
        lo, hi = segments.pop(si)
        segments[si:si] = [(lo, at), (at, hi)]
        cuts.append(float(pdf["upper"].iloc[at - 1]))
    return sorted(cuts)


def information_value(counts: ValueCounts, event: str, non_event: str, bins: int = 10, candidates: int = 100,
                      min_share: float = 0.05) -> DataFrame:
    """IV = sum over bins of (p_event - p_non) * ln(p_event / p_non), with
    supervised bins for numeric features (greedy Gini splits over at most
    ``candidates`` equally full buckets), one bin per text value, and missing as
    its own bin. An empty class cell counts as 1. Sorted by IV descending."""
    ev, ne = counts.column(event), counts.column(non_event)
    both = counts.numeric.where(ev + ne > 0)
    totals = both.where("value IS NOT NULL").groupBy("feature").agg(F.sum(ev + ne).alias("_n"))
    before = counts.column(event, "_before") + counts.column(non_event, "_before")
    bucket = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(F.floor(before * candidates / F.col("_n")))
    hist = both.join(F.broadcast(totals), "feature", "left").groupBy("feature", bucket.alias("bucket")).agg(
        F.sum(ev).alias("ev"), F.sum(ne).alias("ne"), F.max("value").alias("upper"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        present = pdf[pdf["bucket"] >= 0]
        cuts = _greedy_bins(present, bins, min_share) if len(present) else []
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "cuts": [cuts]})

    cuts = hist.groupBy("feature").applyInPandas(fit, "feature string, cuts array<double>")
    hb = hist.join(F.broadcast(cuts), "feature")
    final_bin = F.when(F.col("bucket") < 0, F.lit(-1)).otherwise(
        F.size(F.filter("cuts", lambda c: c < F.col("upper"))))
    binned = hb.groupBy("feature", final_bin.alias("bin")).agg(F.sum("ev").alias("ev"), F.sum("ne").alias("ne"))
    if counts.text is not None:
        tb = counts.text.where(ev + ne > 0).select(
            "feature", F.coalesce("value", F.lit("\u0000missing")).alias("bin"), ev.alias("ev"), ne.alias("ne"))
        binned = binned.withColumn("bin", F.col("bin").cast("string")).unionByName(tb)
    tot = binned.groupBy("feature").agg(F.sum("ev").alias("TE"), F.sum("ne").alias("TN"))
    j = binned.join(tot, "feature")
    pe = F.greatest(F.col("ev"), F.lit(1)) / F.col("TE")
    pn = F.greatest(F.col("ne"), F.lit(1)) / F.col("TN")
    iv = j.groupBy("feature").agg(F.sum((pe - pn) * F.log(pe / pn)).alias("iv"),
                                  F.count(F.lit(1)).alias("bins"))
    return iv.orderBy(F.col("iv").desc())


# ---- per-feature report ------------------------------------------------------

def feature_report(counts: ValueCounts, pairs: list[tuple[str, str]], event: str, non_event: str) -> DataFrame:
    """One row per feature: information value (``event`` against
    ``non_event``), conditional Gini and entropy, distinct count, the rank-sum
    U and p-value of each class pair (numeric features) and the chi-square p-value
    of the class against the feature's values. Every metric is its own small
    aggregate of the counts; they are joined on the feature name."""
    counts = replace(counts, numeric=cut_lineage(counts.numeric))
    distinct = counts.numeric.groupBy("feature").agg(F.count("value").alias("distinct"))
    if counts.text is not None:
        distinct = distinct.unionByName(counts.text.groupBy("feature").agg(F.count("value").alias("distinct")))
    names = [f"{a}_{b}" for a, b in pairs]
    ranks = rank_sums(counts, pairs).withColumn("pair", F.concat_ws("_", "group1", "group2")).groupBy("feature").pivot(
        "pair", names).agg(F.first("u").alias("u"), F.first("p").alias("p"))
    out = distinct
    for metric in (information_value(counts, event, non_event).select("feature", "iv"), split_impurity(counts), ranks,
                   chi_square(counts).select("feature", F.col("p").alias("chi2_p"))):
        out = out.join(metric, "feature", "left")
    tests = [F.col(f"{name}_{x}").alias(f"{x}_{name}") for name in names for x in ("u", "p")]
    return out.select("feature", "iv", "gini", "entropy", "distinct", *tests, "chi2_p")
