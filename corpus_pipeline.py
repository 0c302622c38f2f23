"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlab.llm import decontaminate, line_dedup, ngram_join, packing, queries
from cohortlab.llm.expressions import SPACES
from cohortlab.session import job_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling towards the trusted ones chooses."""
    chosen = queries.sample_documents(spark, docs, data_dir).where("kept").select(
        F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(chosen["chosen_id"]) & (F.xxhash64(docs["text"]) == chosen["chosen_hash"])
    return docs.join(chosen, same, "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; a document that loses all its lines with words goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    has_words = F.length(F.trim("text", F.lit(" " + SPACES))) > 0
    return cut.where((F.col("n_removed") == 0) | has_words).withColumn("n_chars", F.when(
        F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies."""
    groups = ngram_join.linked_documents(docs, words=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of the documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir`` and returns the last one's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
