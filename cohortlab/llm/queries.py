"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlab.llm import (decontaminate, html_text, importance, line_dedup, merkle, ngram_join, packing,
                           quality_rules as quality, ranked_search, sharding, token_counts, warc)
from cohortlab.session import job_folder

BROADCAST_LABELS = 2_000_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and group of every document; 4-word shingles, similarity 0.85 or more."""
    return ngram_join.linked_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside a 10-word window of a benchmark item."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def _with_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and text with two conditions, null without a label: good (quality) and trusted (good and not toxic)."""
    good = F.col("quality") == 1
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.min(good).alias("good"), F.min(good & (F.col("toxic") == 0)).alias("trusted"))
    if labels.count() <= BROADCAST_LABELS:  # else Spark shuffles the texts to them
        labels = F.broadcast(labels)
    return docs.select("doc_id", "text").join(labels, "doc_id", "left")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and keep-or-drop verdict of every document."""
    verdicts = quality.quality_verdicts(
        _with_labels(spark, _table(spark, data_dir, "documents"), data_dir), F.col("trusted"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "score")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-importance of every document and whether resampling keeps it."""
    return sample_documents(spark, _table(spark, data_dir, "documents"), data_dir).select(
        "doc_id", "log_importance", "kept")


def sample_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resamples documents towards the trusted ones, keeping as large a share as has a label of good quality."""
    return importance.resample(_with_labels(spark, docs, data_dir), F.col("trusted"), F.col("good"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of up to 2048 tokens.

    The environment variable TOKENIZER_DIR names the folder of the vocabulary's two files.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, data_dir, "documents"), ranks)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard 0 to 7 of every document by its key, and the shard it would have among nine."""
    shards = sharding.shard_documents(_table(spark, data_dir, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives in a new folder of the checkpoint store and lists the records read back."""
    folder = job_folder(spark, "page-archives")
    manifest = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096 tokens.

    The environment variable TOKENIZER_DIR names the folder of the vocabulary.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every document against the hash tree of the table.

    To show that changes are found, the text of about every fifth document,
    chosen by a checksum of its id, is checked in lower case.
    """
    docs = _table(spark, data_dir, "documents")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    proofs = merkle.prove_rows(docs.select(
        F.col("doc_id").alias("row_key"), "source", merkle.record_digest(*columns, F.col("text")).alias("leaf"),
        F.when(altered, merkle.record_digest(*columns, lowered)).alias("claim")))
    return proofs.withColumnRenamed("row_key", "doc_id")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).select(
            "item_id", "rank", "doc_id", "score")
