"""How often, and in what form, jobs read a wide table."""

from __future__ import annotations

import pandas as pd
import pytest
from cohortlab.plans import profile_jobs
from cohortlab.session import COMPILED_BYTECODE
from cohortlab.sources import tables

LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def counted(spark):
    """A table of 40 rows with gaps, and a counter of the rows that Spark has read from it."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, float(i % 7), float(i * i % 11) if i % 5 else None, float("nan") if i % 4 == 0 else float(i % 7 + i % 2))
            for i in range(40)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double")
    return df.mapInArrow(count, df.schema), read


def test_wide_visit_tables_run_compiled_unless_the_session_decides(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/visit_records.parquet")
    before = spark.conf.get(LIMIT, None)
    try:
        spark.conf.unset(LIMIT)
        tables.visits(spark, str(tmp_path))
        assert int(spark.conf.get(LIMIT)) == COMPILED_BYTECODE
        spark.conf.set(LIMIT, 20_000)
        tables.visits(spark, str(tmp_path))
        assert int(spark.conf.get(LIMIT)) == 20_000
    finally:
        spark.conf.unset(LIMIT) if before is None else spark.conf.set(LIMIT, before)


def test_ranks_reach_the_cells_without_sorting_them(spark, tmp_path):
    spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "row_id long, x double").write.parquet(
        f"{tmp_path}/visit_records.parquet")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)  # as for a table too large to send to every task
    try:
        ranks = profile_jobs.average_rank(spark, str(tmp_path))
        assert "SortMergeJoin" not in ranks._jdf.queryExecution().executedPlan().toString()
        assert {r["row_id"]: r["rank"] for r in ranks.collect()} == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}
    finally:
        spark.conf.unset(threshold)
