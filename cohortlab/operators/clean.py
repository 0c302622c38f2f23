"""Repair of raw visit rows: one projection of native cleaners plus joins with the recoding dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import cleaners
from cohortlab.functions.missing import col, double_columns, null_tokens

# Word-list scores that cannot be negative.
NON_NEGATIVE = ["RAVLT_learning", "RAVLT_forgetting", "RAVLT_perc_forgetting"]
# Columns recoded through the dictionary: source column, output column, output type.
RECODED = [("PTGENDER", "sex", "int"), ("PTETHCAT", "ethnicity", "int"),
           ("COLPROT", "colprot", "double"), ("ORIGPROT", "origprot", "double")]

CLEAN_COLUMNS = ["row_id", "RID", "ptid", "visit_month", "exam_date", "exam_date_bl", "dx", "DX_bl",
                 "sex", "ethnicity", "colprot", "origprot", "abeta_bl", "tau_bl", "ptau_bl",
                 "fldstreng_bl", "fsversion_bl", "update_minutes", *NON_NEGATIVE]


def clean_visits(raw: DataFrame, code_book: DataFrame) -> DataFrame:
    """Cleaned visits: parsed ids, codes, dates, assays and clock stamps, a
    filled diagnosis, dictionary codes and clamped word-list scores. Rows whose
    ethnicity has no code are dropped; repeated rows are kept. Other double
    columns pass through with NaN as NULL."""
    df = null_tokens(raw)
    for source, out, typ in RECODED:
        df = add_codes(df, code_book, source, out, typ)
    df = df.where(F.col("ethnicity").isNotNull())
    fixed = [
        F.col("row_id"), F.col("RID"),
        cleaners.extract_id("PTID").alias("ptid"),
        cleaners.visit_month("VISCODE").alias("visit_month"),
        cleaners.extract_date("EXAMDATE").alias("exam_date"),
        cleaners.extract_date("EXAMDATE_bl").alias("exam_date_bl"),
        cleaners.fill_from_baseline("DX", "DX_bl").alias("dx"),
        F.col("DX_bl"),
        *[F.col(out) for _, out, _ in RECODED],
        cleaners.parse_censored("ABETA_bl").alias("abeta_bl"),
        cleaners.parse_censored("TAU_bl").alias("tau_bl"),
        cleaners.parse_censored("PTAU_bl").alias("ptau_bl"),
        cleaners.first_number("FLDSTRENG_bl").alias("fldstreng_bl"),
        cleaners.first_number("FSVERSION_bl").alias("fsversion_bl"),
        cleaners.clock_value("update_stamp").alias("update_minutes"),
        *[cleaners.floor_at(c, 0.0).alias(c) for c in NON_NEGATIVE],
    ]
    rest = [col(c) for c in double_columns(raw) if c not in NON_NEGATIVE]
    return df.select(*fixed, *rest)


def add_codes(df: DataFrame, code_book: DataFrame, column: str, out: str, typ: str = "int") -> DataFrame:
    """``df`` with ``out``: the code that ``code_book`` gives the exact text in ``column``, NULL if it has none."""
    codes = code_book.where(F.col("column_name") == column).groupBy(F.col("raw_value").alias("__raw")).agg(
        F.max("code").cast(typ).alias("__code"))
    return df.join(codes, col(column) == codes["__raw"], "left").withColumn(out, F.col("__code")).drop("__raw", "__code")
