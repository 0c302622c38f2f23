"""Table-level operators: column selection, patches, block replacement,
metric alignment, tagged unions, sorting, sampling and splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from cohortlab.functions.missing import col
from cohortlab.operators.util import bounded_broadcast


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                   strict: bool = True) -> DataFrame:
    """Keeps or drops columns by name; the lenient form skips absent names
    and keeps table order."""
    names = set(df.columns)
    if strict:
        missing = [c for c in (keep or []) + (drop or []) if c not in names]
        if missing:
            raise KeyError(f"no such columns: {missing}")
    if keep is not None:
        wanted = set(keep)
        cols = [c for c in df.columns if c in wanted] if not strict else list(keep)
    else:
        cols = list(df.columns)
    dropped = set(drop or [])
    return df.select(*[col(c) for c in cols if c not in dropped])


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Columns from ``first`` to ``last`` in table order, both included."""
    i, j = df.columns.index(first), df.columns.index(last)
    return df.select(*[col(c) for c in df.columns[i:j + 1]])


def select_by_type(df: DataFrame, types: tuple = (DoubleType,)) -> DataFrame:
    return df.select(*[col(f.name) for f in df.schema.fields if isinstance(f.dataType, types)])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Bulk cast; unreadable values become NULL."""
    return df.select(*[col(c).try_cast(types[c]).alias(c) if c in types else col(c) for c in df.columns])


def patch_rows(df: DataFrame, patch: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Overwrites ``cols`` of rows whose key is in ``patch``; other rows keep
    their values. One output row per input row (the patch key is unique)."""
    p = patch.select(col(key), *[col(c).alias(f"__new_{c}") for c in cols]).withColumn("__hit", F.lit(True))
    j = df.join(p, key, "left")
    return j.select(*[F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(col(c)).alias(c)
                      if c in cols else col(c) for c in df.columns])


def replace_block(df: DataFrame, block: DataFrame, key: str) -> DataFrame:
    """Replaces whole columns by key; rows without a match get NULL."""
    cols = [c for c in block.columns if c != key]
    return df.drop(*[c for c in cols if c in df.columns]).join(block, key, "left")


def align_metrics(tables: list[DataFrame], on: str = "feature") -> DataFrame:
    """Metric tables side by side, keeping features found in only one."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, on, "full")
    return out


def restrict_features(metrics: DataFrame, names: DataFrame, name_col: str, keep: bool = True,
                      on: str = "feature") -> DataFrame:
    """Rows whose feature is (``keep``) or is not in ``names``; exact match."""
    lst = bounded_broadcast(names.select(col(name_col).alias(on)).distinct())
    return metrics.join(lst, on, "left_semi" if keep else "left_anti")


def union_tagged(frames: dict[str, DataFrame], tag: str = "tag") -> DataFrame:
    """Appends tables (duplicates kept), tagging each row with its source name."""
    out = None
    for name, f in frames.items():
        t = f.withColumn(tag, F.lit(name))
        out = t if out is None else out.unionByName(t)
    return out


def sort_rows(df: DataFrame, by: list[Column], key: str) -> DataFrame:
    """Global sort with a tie-breaking key (range-partitioned, no single task)."""
    return df.orderBy(*by, col(key).asc())


def with_positions(df: DataFrame, by: list[Column], key: str) -> DataFrame:
    """Adds ``position`` (1-based) in the order of ``by`` then ``key``.

    The sort is Spark's range-partitioned ``orderBy`` (split points sampled
    over the whole key, so one hot subject still spreads over tasks). Each
    sorted partition is counted, the small table of partition sizes gives
    offsets, and a row's position is its partition's offset plus its index in
    the partition. The sorted frame is checkpointed so both uses see the same
    partitions."""
    from cohortlab.session import cut_lineage
    ordered = df.orderBy(*by, col(key).asc())
    tagged = cut_lineage(ordered.withColumn("__pid", F.spark_partition_id())
                         .withColumn("__mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window over it is tiny.
    offsets = sizes.select("__pid", F.coalesce(F.sum("__size").over(w), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn("position", F.col("__off") + local + 1)
            .drop("__pid", "__mid", "__off"))


def hash_unit(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from the md5 of ``seed:key``; the same in
    any engine with md5, and independent of partitioning."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_rows(df: DataFrame, key: str = "row_id", test: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: rows sharing a key value fall on the same side."""
    return df.withColumn("is_test", hash_unit(col(key), seed) < F.lit(test))


def sample_rows(df: DataFrame, key: str = "row_id", n: int = 3000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, by a seeded hash order of the key.

    The top n by hash are found with a per-partition top-n and one small
    merge (``orderBy(...).limit`` plans a TakeOrdered), not a global sort."""
    h = hash_unit(col(key), seed)
    return df.withColumn("__h", h).orderBy("__h", col(key)).limit(n).drop("__h")
