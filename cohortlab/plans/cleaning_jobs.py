"""Cleaning, stage tables, encoders, baselines, sorting, sampling, splits,
scaling and outlier removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlab.functions import cleaners
from cohortlab.functions.missing import col, double_columns, present
from cohortlab.operators import clean, encode, tables as ops
from cohortlab.plans.inputs import COGNITIVE, visits
from cohortlab.session import job_folder, result_folder
from cohortlab.sources import stage, tables

# Text columns that are identifiers, dates or stamps rather than categories.
NOT_CATEGORIES = ("PTID", "EXAMDATE", "EXAMDATE_bl", "update_stamp")


# Reference SQL (DuckDB) of sort_visits: subject, parsed exam date (missing
# last), then row key; position counts from 1 in that order.
SORT_VISITS_SQL = r"""
WITH parsed AS (
  SELECT row_id, RID,
         TRY_CAST(regexp_extract(EXAMDATE, '(\d{4})[^0-9](\d{1,2})[^0-9](\d{1,2})', 1) || '-' ||
                  lpad(regexp_extract(EXAMDATE, '(\d{4})[^0-9](\d{1,2})[^0-9](\d{1,2})', 2), 2, '0') || '-' ||
                  lpad(regexp_extract(EXAMDATE, '(\d{4})[^0-9](\d{1,2})[^0-9](\d{1,2})', 3), 2, '0') AS DATE)
           AS exam_date
  FROM visit_records
)
SELECT row_id, RID, exam_date,
       ROW_NUMBER() OVER (ORDER BY RID, exam_date NULLS LAST, row_id) AS position
FROM parsed
"""

# Reference SQL (DuckDB) of one_hot_diagnosis: DX coded CN 0, MCI 1, Dementia 2.
ONE_HOT_DIAGNOSIS_SQL = """
SELECT row_id,
       CASE DX WHEN 'CN' THEN [1.0, 0.0, 0.0] WHEN 'MCI' THEN [0.0, 1.0, 0.0]
               WHEN 'Dementia' THEN [0.0, 0.0, 1.0] END::DOUBLE[] AS onehot
FROM visit_records
"""


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned visit rows (lazy, not yet written)."""
    return clean.clean_visits(visits(spark, data_dir), tables.code_book(spark, data_dir))


def clean_visits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Repairs raw visits, writes them as a Parquet stage table keyed by
    ``row_id`` and returns the table as read back."""
    path = out or job_folder(spark, "clean_visits")
    stage.write_stage(cleaned(spark, data_dir), path)
    return stage.read_stage(spark, path)


def stage_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the cleaned stage table and reads it back. The write replaces
    the folder, so a rerun after a failure never doubles rows."""
    path = out or result_folder(spark, "stage", data_dir)
    stage.write_stage(cleaned(spark, data_dir), path)
    return stage.read_stage(spark, path)


def encoder_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fits one label encoder per category column, stores it, reloads it and
    encodes and decodes every row."""
    df = visits(spark, data_dir)
    cats = [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in NOT_CATEGORIES]
    model = encode.fit_label_encoders(df, cats)
    path = out or job_folder(spark, "encoders")
    stage.store_encoder(model, path)
    loaded = stage.load_encoder(path)
    coded = encode.label_encode(df.select("row_id", *cats), loaded)
    decoded = encode.label_decode(coded, loaded)
    long = decoded.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).alias("original"),
                 F.col(f"{c}__code").alias("code"), F.col(f"{c}__decoded").alias("decoded"))
        for c in cats])).alias("e")).select("row_id", "e.*")
    return long


def baseline_changes(spark: SparkSession, data_dir: str, fill: float | None = 0.0) -> DataFrame:
    """Visit value minus baseline for each catalogued pair of double columns;
    a missing side counts as ``fill``."""
    df = visits(spark, data_dir)
    doubles = set(double_columns(df))
    pairs = [(r["measure"], r["baseline_column"]) for r in
             tables.measure_catalog(spark, data_dir).select("measure", "baseline_column").collect()
             if r["measure"] in doubles and r["baseline_column"] in doubles]
    if fill is None:
        delta = lambda m, b: present(m, df.schema[m].dataType) - present(b, df.schema[b].dataType)
    else:
        delta = lambda m, b: (F.coalesce(present(m, df.schema[m].dataType), F.lit(fill))
                              - F.coalesce(present(b, df.schema[b].dataType), F.lit(fill)))
    return df.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), delta(m, b).alias("delta")) for m, b in pairs])).alias("d")) \
        .select("row_id", "d.measure", "d.delta")


def sort_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits ordered by subject, exam date (missing last) and row key, with
    their 1-based position."""
    df = visits(spark, data_dir).select("row_id", "RID", cleaners.extract_date("EXAMDATE").alias("exam_date"))
    by = [F.col("RID").asc_nulls_last(), F.col("exam_date").asc_nulls_last()]
    return ops.with_positions(df, by, "row_id").select(
        "row_id", "RID", "exam_date", F.col("position").cast("long").alias("position"))


def sample_visits(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 7) -> DataFrame:
    return ops.sample_rows(visits(spark, data_dir), "row_id", n, seed)


def split_visits(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42,
                 key: str = "row_id") -> DataFrame:
    return ops.split_rows(visits(spark, data_dir), key, test, seed).select("row_id", "is_test")


def one_hot_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.add_codes(visits(spark, data_dir), tables.code_book(spark, data_dir), "DX", "dx_code")
    return encode.one_hot(df, "dx_code", 3).select("row_id", "onehot")


def standardize_measures(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    cols = cols or COGNITIVE
    df = visits(spark, data_dir).select("row_id", *cols)
    return encode.standardize(df, cols)


def sigma_filter(spark: SparkSession, data_dir: str, cols: list[str] | None = None,
                 k: float = 3.0) -> DataFrame:
    return encode.sigma_filter(visits(spark, data_dir), cols or COGNITIVE, k, sequential=True)
