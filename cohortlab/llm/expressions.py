"""Column expressions on texts, built from Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACES = "\t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it, lambdas included."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """Runs of characters other than white space (space, tab to carriage return); none for a null text."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def gram_hash(words: Column, at: Column, size: int) -> Column:
    """64-bit hash of the ``size`` words from index ``at`` on."""
    return F.xxhash64(*[F.get(words, at + j) for j in range(size)])


def gram_starts(words: Column, size: int) -> Column:
    """Indexes at which a run of ``size`` words starts; empty if there are fewer words."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it one that no column of ``df`` has."""
    while name in df.columns:
        name += "_"
    return name
