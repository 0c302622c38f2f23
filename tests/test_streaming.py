"""The streaming cleaning stage gives the same rows as the batch stage."""

from __future__ import annotations

import os
import shutil
import tempfile

from cohortlab.operators.clean import clean_visits
from cohortlab.streaming import clean_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    shutil.copy(os.path.join(small_dir, "visit_records.parquet"), os.path.join(source, "part-0.parquet"))
    raw = spark.read.parquet(os.path.join(small_dir, "visit_records.parquet"))
    book = spark.read.parquet(os.path.join(small_dir, "code_book.parquet"))
    q = clean_stream.start_cleaning(spark, source, book, os.path.join(scratch, "stage"),
                                    os.path.join(scratch, "ck"), raw.schema)
    q.awaitTermination(300)
    streamed = spark.read.parquet(os.path.join(scratch, "stage"))
    batch = clean_visits(raw, book)
    assert streamed.columns == batch.columns
    assert _rows(streamed) == _rows(batch)


def test_running_missing_counts(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    shutil.copy(os.path.join(small_dir, "visit_records.parquet"), os.path.join(source, "part-0.parquet"))
    raw = spark.read.parquet(os.path.join(small_dir, "visit_records.parquet"))
    table = os.path.join(scratch, "counts")
    q = clean_stream.start_missing_counts(spark, source, raw.schema, table, os.path.join(scratch, "ck"))
    q.awaitTermination(300)
    got = {(r.grp, r.feature): (r.missing, r.rows) for r in spark.read.parquet(table).collect()}
    n = raw.count()
    assert sum(rows for (g, f), (m, rows) in got.items() if f == "row_id") == n
    mmse_missing = raw.where("MMSE IS NULL OR isnan(MMSE)").count()
    assert sum(m for (g, f), (m, rows) in got.items() if f == "MMSE") == mmse_missing
