"""Profiles, counts, histograms and densities of the visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.missing import double_columns
from cohortlab.functions.probability import normal_cdf as phi, normal_ppf
from cohortlab.operators import cohorts, order_stats, profile
from cohortlab.operators.comoments import pair_moments, regression_from_moments
from cohortlab.operators.missing import missing_rate as _missing_rate
from cohortlab.operators.tables import align_metrics as _align, restrict_features as _restrict
from cohortlab.plans.inputs import COGNITIVE, visits
from cohortlab.sources import tables


# Reference SQL (DuckDB, tables as views under their names) for the default
# parameters of the queries below; tests compare the Spark jobs with it.
VALUE_COUNTS_SQL = """
SELECT CAST(DX AS VARCHAR) AS value, COUNT(*) AS n,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM visit_records
WHERE DX IS NOT NULL AND DX NOT IN ('NA', '<NA>')
GROUP BY DX
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT CAST(DX_bl AS VARCHAR) AS value FROM visit_records
"""

DIAGNOSIS_CROSSTAB_SQL = """
SELECT DX_bl AS a, DX AS b, COUNT(*) AS n
FROM visit_records
WHERE DX_bl IS NOT NULL AND DX_bl NOT IN ('NA', '<NA>')
  AND DX IS NOT NULL AND DX NOT IN ('NA', '<NA>')
GROUP BY DX_bl, DX
"""

COLUMNS_AGREE_SQL = """
SELECT 'M' AS a, 'Month' AS b,
       COALESCE(BOOL_AND(M IS NOT NULL AND Month IS NOT NULL AND NOT isnan(M) AND NOT isnan(Month)
                         AND M = Month), TRUE) AS agree
FROM visit_records
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(visits(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_column_profile(visits(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, column: str = "DX") -> DataFrame:
    return profile.value_counts(visits(spark, data_dir), column)


def distinct_values(spark: SparkSession, data_dir: str, column: str = "DX_bl") -> DataFrame:
    return profile.distinct_values(visits(spark, data_dir), column)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cardinality(visits(spark, data_dir), 100)


def describe_by_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    df = visits(spark, data_dir)
    changed = cohorts.changed_visits(df)
    return profile.describe_by(changed, "transition", double_columns(df))


def diagnosis_crosstab(spark: SparkSession, data_dir: str, a: str = "DX_bl", b: str = "DX") -> DataFrame:
    return profile.crosstab(visits(spark, data_dir), a, b)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(visits(spark, data_dir), bins=10)


def _cohort_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    df = visits(spark, data_dir)
    return cohorts.transition_cohorts(df, tables.cohort_map(spark, data_dir))


def cohort_density(spark: SparkSession, data_dir: str, column: str = "MMSE_bl") -> DataFrame:
    """Kernel density of one measure per cohort on a 100-point grid."""
    return profile.kernel_density(_cohort_visits(spark, data_dir), "cohort", column, 100)


def profile_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    df = visits(spark, data_dir)
    rows = cohorts.transition_cohorts(df, tables.cohort_map(spark, data_dir))
    return profile.profile_by(rows, ["cohort", "transition"], double_columns(df))


def pair_density(spark: SparkSession, data_dir: str, measures: list[str] | None = None) -> DataFrame:
    return profile.pair_density(visits(spark, data_dir), measures or COGNITIVE, 10)


def pair_regression(spark: SparkSession, data_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Least-squares line of y on x for every pair x < y of the measures."""
    m = pair_moments(visits(spark, data_dir), measures or COGNITIVE)
    slope, intercept, r2 = regression_from_moments()
    return m.select(F.col("a").alias("x"), F.col("b").alias("y"), "n",
                    slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def columns_agree(spark: SparkSession, data_dir: str, a: str = "M", b: str = "Month") -> DataFrame:
    return profile.columns_agree(visits(spark, data_dir), a, b)


def normal_cdf(spark: SparkSession, data_dir: str, measures: list[str] | None = None,
               mean: float = 0.0, std: float = 1.0) -> DataFrame:
    """Phi((x - mean) / std) at each distinct present value of each measure."""
    df = visits(spark, data_dir)
    nl = profile.numeric_long(df, measures or COGNITIVE).where(F.col("value").isNotNull())
    d = nl.select("feature", F.col("value").alias("x")).distinct()
    return d.select("feature", "x", phi(F.col("x"), mean, std).alias("cdf"))


def normal_qq(spark: SparkSession, data_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Observed percentiles k/100 of each measure against normal quantiles."""
    df = visits(spark, data_dir)
    nl = profile.numeric_long(df, measures or COGNITIVE).where(F.col("value").isNotNull())
    probs = {f"k{k}": k / 100 for k in range(1, 100)}
    wide = order_stats.percentiles(nl, ["feature"], "value", probs)
    long = wide.unpivot(["feature"], list(probs), "_k", "observed")
    theory = F.create_map(*[x for k in range(1, 100) for x in (F.lit(k), F.lit(normal_ppf(k / 100)))])
    k = F.substring(F.col("_k"), 2, 3).cast("int")
    return long.select("feature", k.alias("k"), F.element_at(theory, k).alias("theoretical"), "observed")


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank of every present value within its column, per row."""
    df = visits(spark, data_dir)
    nl = profile.numeric_long(df, double_columns(df), ["row_id"]).where(F.col("value").isNotNull())
    counts = order_stats.value_counts(nl, ["feature"], "value")
    ranks = order_stats.average_ranks(counts, ["feature"], "value")
    # There are far fewer distinct values than cells, so only they are held and the cells need no sorting.
    return nl.join(ranks.hint("shuffle_hash"), ["feature", "value"]).select("row_id", "feature", "rank")


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rates and distinct counts side by side, full outer on feature."""
    df = visits(spark, data_dir)
    rates = _missing_rate(df).select("feature", "rate")
    card = profile.cardinality(df).select("feature", "distinct")
    return _align([rates, card], "feature")


def restrict_features(spark: SparkSession, data_dir: str, keep: bool = True) -> DataFrame:
    """Distinct counts of the columns listed (or not) as catalogued measures."""
    df = visits(spark, data_dir)
    card = profile.cardinality(df).select("feature", "distinct")
    names = tables.measure_catalog(spark, data_dir)
    return _restrict(card, names, "measure", keep).withColumn("in_list", F.lit(keep))
