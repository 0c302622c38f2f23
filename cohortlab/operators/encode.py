"""Encoders, scaling and outlier removal."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.missing import col, present


def fit_label_encoders(df: DataFrame, cols: list[str]) -> StringIndexerModel:
    """Per column, the distinct non-missing values sorted by code point get
    codes 0..k-1. One multi-column ``StringIndexer`` fit (one pass)."""
    clean = df.select(*[present(c, df.schema[c].dataType).alias(c) for c in cols])
    idx = StringIndexer(inputCols=cols, outputCols=[f"{c}__code" for c in cols],
                        stringOrderType="alphabetAsc", handleInvalid="keep")
    return idx.fit(clean)


def label_encode(df: DataFrame, model: StringIndexerModel) -> DataFrame:
    """Adds ``<col>__code`` (int); missing stays NULL (the indexer's extra
    'unseen' code k is turned back into NULL)."""
    cols = model.getInputCols()
    clean = df.select(*[col(c) for c in df.columns if c not in cols],
                      *[present(c, df.schema[c].dataType).alias(c) for c in cols])
    out = model.transform(clean)
    for c in cols:
        out = out.withColumn(f"{c}__code", F.when(col(c).isNotNull(), col(f"{c}__code").cast("int")))
    return out


def label_decode(df: DataFrame, model: StringIndexerModel) -> DataFrame:
    """Adds ``<col>__decoded``: codes back to labels via a literal array."""
    out = df
    for c, labels in zip(model.getInputCols(), model.labelsArray):
        arr = F.array(*[F.lit(x) for x in labels])
        out = out.withColumn(f"{c}__decoded", F.try_element_at(arr, col(f"{c}__code") + 1))
    return out


def one_hot(df: DataFrame, code_col: str, k: int = 3, out: str = "onehot") -> DataFrame:
    """Full-width indicator array (no dropped last level); NULL code gives NULL."""
    c = col(code_col)
    vec = F.array(*[F.when(c == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(k)])
    return df.withColumn(out, F.when(c.isNotNull() & (c >= 0) & (c < k), vec))


def standardize_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column over present values (one pass)."""
    r = df.agg(*[x for c in cols for x in (
        F.avg(present(c, df.schema[c].dataType)).alias(f"m_{c}"),
        F.stddev_pop(present(c, df.schema[c].dataType)).alias(f"s_{c}"))]).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: list[str], stats: dict | None = None) -> DataFrame:
    """(x - mean) / population std; a constant column gives 0; NULL stays NULL.
    Pass ``stats`` fitted on training rows to scale other rows the same way."""
    stats = stats or standardize_stats(df, cols)
    out = []
    for c in df.columns:
        if c in stats:
            m, s = stats[c]
            v = present(c, df.schema[c].dataType)
            if m is None:
                out.append(v.cast("double").alias(c))
            elif not s:
                out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((v - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def sigma_filter(df: DataFrame, cols: list[str], k: float = 3.0, sequential: bool = True) -> DataFrame:
    """Drops rows strictly outside mean +/- k sample std; missing values stay.

    Sequential: each column's statistics use only rows kept so far, so one
    small aggregate per column runs over the narrowed table. Otherwise all
    statistics come from one pass over the input."""
    def bounds(frame: DataFrame, cs: list[str]):
        r = frame.agg(*[x for c in cs for x in (
            F.avg(present(c, frame.schema[c].dataType)).alias(f"m_{c}"),
            F.stddev_samp(present(c, frame.schema[c].dataType)).alias(f"s_{c}"))]).first()
        return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cs}

    def keep(frame: DataFrame, c: str, m, s):
        if m is None or s is None:
            return frame
        v = present(c, frame.schema[c].dataType)
        inside = (v >= F.lit(m - k * s)) & (v <= F.lit(m + k * s))
        return frame.where(v.isNull() | inside)

    out = df
    if sequential:
        for c in cols:
            (m, s), = bounds(out, [c]).values()
            out = keep(out, c, m, s)
    else:
        for c, (m, s) in bounds(df, cols).items():
            out = keep(out, c, m, s)
    return out


def sigma_dropped_by(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """``df`` with dropped_by: the column at which the sequential sigma_filter drops the row, NULL if it stays."""
    dropped = F.lit(None).cast("string")
    for c in cols:
        value = present(c, df.schema[c].dataType)
        m, s = df.where(dropped.isNull()).agg(F.avg(value), F.stddev_samp(value)).first()
        if m is not None and s is not None:
            outside = (value < F.lit(m - k * s)) | (value > F.lit(m + k * s))
            dropped = F.coalesce(dropped, F.when(outside, F.lit(c)))
    return df.withColumn("dropped_by", dropped)
