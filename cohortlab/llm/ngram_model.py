"""Hashed n-gram log-ratios between a trusted text collection and a raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Bucket shares
of the two collections are two multinomial models; a text's score is the sum of
the log-ratios of its n-grams. All steps are Spark's own functions; the
model is one array of fixed length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortlab.llm.expressions import split_words
from cohortlab.session import cut_lineage

BUCKETS = 1 << 18


def fit_log_ratios(docs: DataFrame, trusted: Column, smoothing: float = 20.0) -> DataFrame:
    """One row with the array ``weights``: log(trusted share / raw share) of every bucket.

    ``docs`` has text; ``trusted`` is a condition that marks the target texts. The
    raw model counts all of them. ``smoothing`` n-grams with the raw corpus's
    own shares are added to each bucket, so a bucket that few trusted texts could
    fill stays near 0. Without any trusted text all weights are 0.
    """
    words = docs.select(F.coalesce(trusted, F.lit(False)).cast("int").alias("good"), split_words(F.col("text")).alias("words"))
    each = words.select("good", "words", F.posexplode("words").alias("at", "word"))
    pair = F.when(F.col("at") > 0, F.xxhash64(F.get("words", F.col("at") - 1), "word"))
    grams = each.select("good", F.explode(F.array(F.xxhash64("word"), pair)).alias("gram")).where("gram IS NOT NULL")
    counts = grams.groupBy(F.col("gram").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")).agg(
        F.count("*").alias("raw"), F.sum("good").alias("good"))
    all_buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = all_buckets.join(counts, "bucket", "left").na.fill(0).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("all"),
        F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"))
    share = F.col("n_good") / F.greatest("n_raw", F.lit(1))
    return cut_lineage(table.select(F.transform("all", lambda x: F.coalesce(F.log(
        (x["good"] + smoothing) / (x["raw"] * share + smoothing)), F.lit(0.0))).alias("weights")))


def log_ratio(words: Column, weights: Column) -> Column:
    """Sum of the log-ratios of all words and word pairs of a text; 0 without words."""
    def weight(*gram: Column) -> Column:
        return F.get(weights, F.xxhash64(*gram).bitwiseAND(BUCKETS - 1).cast("int"))

    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    each = F.zip_with(words, following, lambda a, b: weight(a) + F.when(b.isNull(), 0.0).otherwise(weight(a, b)))
    return F.aggregate(each, F.lit(0.0), lambda total, w: total + w)
