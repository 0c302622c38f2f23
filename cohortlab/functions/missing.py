"""What counts as a missing cell.

A cell is missing when it is NULL, when a floating-point cell is NaN, or when a
text cell holds one of the export's sentinel tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

# Text tokens the export writes for a missing value.
NA_TOKENS = ("NA", "<NA>")


def col(name: str) -> Column:
    """A column reference that is safe for any name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(name: str, dtype: DataType) -> Column:
    c = col(name)
    if isinstance(dtype, StringType):
        return c.isNull() | c.isin(*NA_TOKENS)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def field_missing(field: StructField) -> Column:
    return is_missing(field.name, field.dataType)


def present(name: str, dtype: DataType) -> Column:
    """The cell's value, NULL where it is missing."""
    return F.when(~is_missing(name, dtype), col(name))


def nan_to_null(name: str) -> Column:
    c = col(name)
    return F.when(~F.isnan(c), c)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def null_tokens(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Every sentinel token and NaN becomes NULL, in one projection."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, StringType):
            out.append(F.when(~c.isin(*tokens), c).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
