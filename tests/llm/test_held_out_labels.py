"""Quality filters on labelled documents whose labels the models did not see."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import importance, quality_rules


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Documents with their labels; every second label is hidden from the models."""
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").groupBy("doc_id").agg(
        F.min(F.col("quality") == 1).alias("fine"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return docs.join(F.broadcast(labels), "doc_id", "left").withColumns({
        "good": F.when(seen, F.col("fine")), "trusted": F.when(seen, F.col("fine") & ~F.col("toxic"))}).persist()


def kept_shares(docs, verdicts):
    """Kept share of the clean, the toxic but well-written, and the poor documents among those with hidden labels."""
    kind = F.when(~F.col("fine"), "poor").when(F.col("toxic"), "toxic").otherwise("clean")
    hidden = docs.where("good IS NULL AND fine IS NOT NULL").select("doc_id", kind.alias("kind"))
    rows = hidden.join(verdicts, "doc_id").groupBy("kind").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    return {r.kind: r.share for r in rows}


def test_resampling_keeps_clean_and_drops_poor_documents(docs):
    shares = kept_shares(docs, importance.resample(docs, F.col("trusted"), F.col("good")))
    assert shares["clean"] > 0.995 and shares["toxic"] < 0.94 and shares["poor"] < 0.03


def test_score_keeps_clean_and_drops_poor_documents(docs):
    verdicts = quality_rules.quality_verdicts(docs, F.col("trusted")).where("NOT base_failed")
    shares = kept_shares(docs, verdicts)
    assert shares["clean"] > 0.98 and shares.get("poor", 0.0) < 0.01
