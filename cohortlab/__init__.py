"""Longitudinal cohort analytics on Spark.

The package cleans and profiles wide visit tables (one row per subject visit),
analyses and imputes missing values, derives change from baseline, screens
features, trains and scores classifiers, clusters visits and compares
diagnosis-transition cohorts with ANOVA and Tukey tests.

Layout:

* ``functions``  -- Column -> Column helpers (cleaners, missing-value rules,
  probability functions).
* ``operators``  -- DataFrame -> DataFrame operators (profiles, missing-data
  analysis, correlation, tests, cohorts, models, clustering).
* ``sources``    -- reading source tables, writing and reading stage tables,
  CSV and text reports, encoder storage.
* ``plans``      -- end-to-end jobs over a folder of source tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  -- the row-local cleaning stage as a Structured Streaming job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (Arrow and pandas UDFs) travel by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
