"""Missing-data jobs over the raw visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import missing
from cohortlab.plans.inputs import PHASE_ORDER, visits


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and rate of every column that has a gap."""
    return missing.missing_rate(visits(spark, data_dir))


def missing_by_phase(spark: SparkSession, data_dir: str, group: str = "COLPROT") -> DataFrame:
    """Missing rate per study phase (or another group column) and column."""
    return missing.missing_by(visits(spark, data_dir), group)


def missing_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_by(visits(spark, data_dir), "DX")


def missing_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each column's missing rate between consecutive phases."""
    return missing.missing_shift(visits(spark, data_dir), "COLPROT", PHASE_ORDER)


def absent_in_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns wholly missing in some study phase, with every phase's rate."""
    return missing.absent_in_group(visits(spark, data_dir), "COLPROT")


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_map(visits(spark, data_dir), "row_id")


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.nullity_correlation(visits(spark, data_dir))


def nullity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.nullity_tree(visits(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.drop_sparse_columns(visits(spark, data_dir), 0.7, keep=("row_id",))


def drop_rare_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.drop_rare_missing(visits(spark, data_dir), 0.01)


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.complete_columns(visits(spark, data_dir))
