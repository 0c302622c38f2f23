"""Small shared helpers for operators."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table broadcast to every executor without a shuffle.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only when the table is proven small; otherwise leave the
    join strategy to the optimizer (sort-merge or shuffled hash join)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ratio_above(num: Column, den: Column, threshold: float) -> Column:
    """``num / den > threshold`` evaluated exactly in integers."""
    f = Fraction(str(threshold))
    return num * f.denominator > den * f.numerator


def ratio_below(num: Column, den: Column, threshold: float) -> Column:
    f = Fraction(str(threshold))
    return num * f.denominator < den * f.numerator


def long_form(df: DataFrame, ids: list[str], cols: list[str], value: str = "value",
              feature: str = "feature") -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., feature, value)`` rows."""
    if not cols:
        raise ValueError("no columns to unpivot")
    return df.unpivot(ids, cols, feature, value)
