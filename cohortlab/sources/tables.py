"""Reading the source tables of a visit study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import compile_wide_plans

VISITS = "visit_records"
COHORT_MAP = "cohort_map"
CODE_BOOK = "code_book"
MEASURE_CATALOG = "measure_catalog"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    compile_wide_plans(spark)
    return read_table(spark, data_dir, VISITS)


def cohort_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COHORT_MAP)


def code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CODE_BOOK)


def measure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEASURE_CATALOG)
