"""Missing-data analysis: rates, group rates, shifts, maps and nullity structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlab.functions.missing import col, field_missing, is_missing, present
from cohortlab.operators import comoments, order_stats
from cohortlab.operators.util import ratio_above, ratio_below


def _missing_counts(df: DataFrame, group: str | None = None) -> DataFrame:
    """One aggregate pass: ``(grp?, rows, <column>...)`` missing-cell counts."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.sum(field_missing(f).cast("long")).alias(f.name) for f in df.schema.fields]
    if group is None:
        return df.agg(*aggs)
    g = df.schema[group]
    return df.groupBy(present(group, g.dataType).cast("string").alias("__grp")).agg(*aggs)


def missing_counts_long(df: DataFrame, group: str | None = None) -> DataFrame:
    """``(grp?, feature, missing, rows)`` for every column."""
    wide = _missing_counts(df, group)
    ids = ["__rows"] + (["__grp"] if group is not None else [])
    feats = [f.name for f in df.schema.fields]
    long = wide.unpivot(ids, feats, "feature", "missing")
    out = long.select(*( [F.col("__grp").alias("grp")] if group is not None else []),
                      "feature", F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
                      F.col("__rows").alias("rows"))
    return out


def missing_rate(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing count and rate per column; by default only columns with a gap."""
    long = missing_counts_long(df)
    if only_missing:
        long = long.where(F.col("missing") > 0)
    return long.select("feature", "missing",
                       (F.col("missing") / F.col("rows")).cast("double").alias("rate"))


def missing_by(df: DataFrame, group: str) -> DataFrame:
    """Rate per group and column, omitting columns complete in every group."""
    long = missing_counts_long(df, group)
    w = Window.partitionBy("feature")
    long = long.withColumn("_any", F.max("missing").over(w))
    return long.where(F.col("_any") > 0).select(
        "grp", "feature", (F.col("missing") / F.col("rows")).alias("rate"),
        (F.col("missing") > 0).alias("any_missing"))


def missing_shift(df: DataFrame, group: str, order: list[str], above: float = 0.2) -> DataFrame:
    """Absolute change in each column's rate between consecutive groups of
    ``order``; both groups must have rows. ``large`` flags shifts above ``above``."""
    long = missing_counts_long(df.where(col(group).isin(*order)), group)
    rates = long.select("grp", "feature", (F.col("missing") / F.col("rows")).alias("rate"))
    steps = df.sparkSession.createDataFrame(
        [(a, b) for a, b in zip(order, order[1:])], "from_group string, to_group string")
    a = rates.alias("a")
    b = rates.alias("b")
    j = (F.broadcast(steps)
         .join(a, F.col("a.grp") == F.col("from_group"))
         .join(b, (F.col("b.grp") == F.col("to_group")) & (F.col("b.feature") == F.col("a.feature"))))
    return j.select(F.col("a.feature").alias("feature"), "from_group", "to_group",
                    F.abs(F.col("b.rate") - F.col("a.rate")).alias("shift")).withColumn(
        "large", F.col("shift") > above)


def absent_in_group(df: DataFrame, group: str) -> DataFrame:
    """Columns wholly missing in some group, with their rate in every group."""
    g = df.schema[group]
    long = missing_counts_long(df.where(~is_missing(group, g.dataType)), group)
    rates = long.select("grp", "feature", (F.col("missing") / F.col("rows")).alias("rate"),
                        (F.col("missing") == F.col("rows")).alias("_full"))
    w = Window.partitionBy("feature")
    return (rates.withColumn("_q", F.max(F.col("_full").cast("int")).over(w))
            .where(F.col("_q") == 1).select("feature", "grp", "rate"))


def drop_sparse_columns(df: DataFrame, above: float = 0.7, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drops columns whose missing rate is strictly above ``above``."""
    rows = missing_counts_long(df).collect()
    sparse = {r["feature"] for r in rows if r["rows"] and
              r["missing"] * _den(above) > r["rows"] * _num(above)} - set(keep)
    return df.select(*[col(c) for c in df.columns if c not in sparse])


def drop_rare_missing(df: DataFrame, below: float = 0.01) -> DataFrame:
    """Drops rows missing any column whose rate lies in ``(0, below)``; the
    rates are taken once, over the whole input."""
    rows = missing_counts_long(df).collect()
    rare = [r["feature"] for r in rows if r["missing"] > 0 and
            r["missing"] * _den(below) < r["rows"] * _num(below)]
    if not rare:
        return df
    cond = None
    for c in rare:
        m = is_missing(c, df.schema[c].dataType)
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


def complete_columns(df: DataFrame) -> DataFrame:
    """Keeps the columns that have no missing cell, in table order."""
    rows = missing_counts_long(df).collect()
    full = {r["feature"] for r in rows if r["missing"] == 0}
    return df.select(*[col(c) for c in df.columns if c in full])


def _num(t: float) -> int:
    from fractions import Fraction
    return Fraction(str(t)).numerator


def _den(t: float) -> int:
    from fractions import Fraction
    return Fraction(str(t)).denominator


def missing_map(df: DataFrame, key: str, blocks: int = 100) -> DataFrame:
    """Missing-cell picture: rate per block of rows (ordered by ``key``) and
    column, then the share of missing cells of each row."""
    fields = df.schema.fields
    flags = [field_missing(f).cast("int").alias(f.name) for f in fields]
    pos = order_stats.row_positions(df, key)
    total = df.count()
    with_block = (df.select(col(key).alias("__key"), *flags)
                  .join(pos.withColumnRenamed(key, "__key"), "__key")
                  .withColumn("block", F.floor(F.col("position") * blocks / F.lit(total)).cast("int")))
    per_block = with_block.groupBy("block").agg(
        F.count(F.lit(1)).alias("__rows"), *[F.sum(col(f.name)).alias(f.name) for f in fields])
    block_long = per_block.unpivot(["block", "__rows"], [f.name for f in fields], "feature", "_m")
    part_one = block_long.select(
        F.lit("block").alias("kind"), "block", F.lit(None).cast("long").alias("row_id"),
        "feature", (F.col("_m") / F.col("__rows")).alias("rate"))
    row_missing = sum((field_missing(f).cast("int") for f in fields), F.lit(0))
    part_two = df.select(
        F.lit("row").alias("kind"), F.lit(None).cast("int").alias("block"),
        col(key).cast("long").alias("row_id"), F.lit(None).cast("string").alias("feature"),
        (row_missing / F.lit(len(fields))).alias("rate"))
    return part_one.unionByName(part_two)


def _flag_frame(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Missing flags (1.0 / 0.0) of the columns that are neither full nor empty."""
    counts = missing_counts_long(df).collect()
    cols = sorted(r["feature"] for r in counts if 0 < r["missing"] < r["rows"])
    flags = df.select(*[field_missing(df.schema[c]).cast("double").alias(c) for c in cols])
    return flags, cols


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of the missing flags of each pair a < b."""
    flags, cols = _flag_frame(df)
    m = comoments.pair_moments(flags, cols)
    return m.select("a", "b", comoments.pearson_from_moments().alias("r"))


def co_missing(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(a, b, n_a, n_b, n_ab)``: rows missing a, b, both, for a < b."""
    flags, cols = _flag_frame(df)
    m = comoments.pair_moments(flags, cols, center=False)
    return m.select("a", "b", F.col("sa").alias("n_a"), F.col("sb").alias("n_b"),
                    F.col("sab").alias("n_ab")), cols


def nullity_tree(df: DataFrame) -> DataFrame:
    """Average-linkage tree of columns; distance sqrt(rows where exactly one is
    missing). Spark counts co-missing cells; the columns x columns result is
    linked on the driver (its size is set by the schema)."""
    pairs, cols = co_missing(df)
    dist = {}
    for r in pairs.collect():
        d = (r["n_a"] + r["n_b"] - 2 * r["n_ab"]) ** 0.5
        dist[(r["a"], r["b"])] = d
    merges = average_linkage(cols, dist)
    return df.sparkSession.createDataFrame(
        merges, "step int, left string, right string, height double, size int")


def average_linkage(names: list[str], dist: dict[tuple[str, str], float]) -> list[tuple]:
    """Agglomerative average linkage. Ties merge the pair whose smallest member
    names come first. Returns ``(step, left, right, height, size)`` rows."""
    clusters = {n: [n] for n in names}
    def d(a, b):
        return dist[(a, b)] if (a, b) in dist else dist[(b, a)]
    link = {}
    keys = sorted(clusters)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            link[(a, b)] = d(a, b)
    out = []
    step = 0
    while len(clusters) > 1:
        (a, b), h = min(link.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1]))
        step += 1
        merged = clusters.pop(a) + clusters.pop(b)
        rep = min(a, b)
        out.append((step, a, b, float(h), len(merged)))
        for k in list(link):
            if a in k or b in k:
                del link[k]
        for other, members in clusters.items():
            total = sum(d(x, y) for x in merged for y in members)
            key = (rep, other) if rep < other else (other, rep)
            link[key] = total / (len(merged) * len(members))
        clusters[rep] = merged
    return out
