"""Shared inputs of the jobs: column groups, diagnosis codes and the row
selections that several jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import cleaners
from cohortlab.functions.missing import col, double_columns, is_missing, present
from cohortlab.operators.encode import standardize
from cohortlab.sources import tables

# The nine cognitive scores.
COGNITIVE = ["CDRSB", "ADAS11", "ADAS13", "ADASQ4", "MMSE", "RAVLT_immediate", "RAVLT_learning",
             "RAVLT_forgetting", "RAVLT_perc_forgetting"]
# The seven brain-volume columns of the imaging block.
VOLUMES = ["Ventricles", "Hippocampus", "WholeBrain", "Entorhinal", "Fusiform", "MidTemp", "ICV"]
# Classifier features: cognitive scores and volumes, baseline ventricles in place of the visit value.
CLASSIFIER_FEATURES = COGNITIVE + ["Ventricles_bl", "Hippocampus", "WholeBrain", "Entorhinal",
                                   "Fusiform", "MidTemp", "ICV"]
# Clustering features: volumes at the visit and at baseline, cognitive scores at baseline.
CLUSTER_FEATURES = VOLUMES + [f"{c}_bl" for c in VOLUMES] + [f"{c}_bl" for c in COGNITIVE]
# Visit diagnosis codes.
DIAGNOSIS_CODES = {"CN": 0, "MCI": 1, "Dementia": 2}
DIAGNOSIS_NAMES = ["CN", "MCI", "Dementia"]
# Baseline diagnoses collapsed onto the visit vocabulary.
BASELINE_COLLAPSE = {"CN": "CN", "SMC": "CN", "EMCI": "MCI", "LMCI": "MCI", "AD": "Dementia"}
# The three mild-impairment baseline subtypes.
MILD_SUBTYPES = ["SMC", "EMCI", "LMCI"]
# Study phases in time order.
PHASE_ORDER = ["STUDY1", "STUDYGO", "STUDY2", "STUDY3"]


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.visits(spark, data_dir)


def numeric_columns(df: DataFrame) -> list[str]:
    return double_columns(df)


def dx_code(c="DX"):
    """Visit diagnosis code; other or missing values give NULL."""
    return cleaners.map_codes(c, DIAGNOSIS_CODES)


def baseline_label(c="DX_bl"):
    """Baseline diagnosis collapsed to CN, MCI or Dementia."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in BASELINE_COLLAPSE.items() for x in kv]),
                            F.col(c))


def complete_on(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every column of ``cols`` present (NULL, NaN and tokens missing)."""
    cond = None
    for c in cols:
        m = ~is_missing(c, df.schema[c].dataType)
        cond = m if cond is None else cond & m
    return df.where(cond)


def cluster_rows(df: DataFrame, subtypes_only: bool = False) -> DataFrame:
    """Visits with a baseline diagnosis and all 23 clustering features,
    standardized by mean and population std over these rows. Keeps
    ``row_id``, ``RID``, ``DX_bl`` and ``label`` (collapsed baseline diagnosis)."""
    rows = df.where(~is_missing("DX_bl", df.schema["DX_bl"].dataType))
    if subtypes_only:
        rows = rows.where(F.col("DX_bl").isin(*MILD_SUBTYPES))
    rows = complete_on(rows, CLUSTER_FEATURES).select(
        "row_id", "RID", "DX_bl", baseline_label().alias("label"),
        *[present(c, df.schema[c].dataType).alias(c) for c in CLUSTER_FEATURES])
    return standardize(rows, CLUSTER_FEATURES)


def classifier_rows(df: DataFrame) -> DataFrame:
    """Visits with a known diagnosis (code 0, 1, 2) and all 16 classifier
    features present: ``row_id``, ``label`` and the raw features."""
    rows = df.select("row_id", dx_code().alias("label"),
                     *[present(c, df.schema[c].dataType).alias(c) for c in CLASSIFIER_FEATURES])
    return rows.where(F.col("label").isNotNull()).dropna(subset=CLASSIFIER_FEATURES)
