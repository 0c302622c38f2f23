"""Importance resampling: chooses the documents that look most like a target collection.

A document's log-importance is its log-ratio under two generative models of
hashed n-grams, one of the target texts and one of the raw corpus. Gumbel noise
derived from the document itself turns the choice of the k largest values into
sampling without replacement in proportion to importance. The k-th value is
found by counting digits from the highest on, so nothing is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortlab.llm.expressions import bind, split_words
from cohortlab.llm.ngram_model import fit_log_ratios, log_ratio
from cohortlab.session import cut_lineage

DIGITS = 1 << 12
SCALE = 1 << 20


def _threshold(keys: DataFrame, count: int) -> int:
    """The count-th largest value of the non-negative long column ``key``, from counts of its base-4096 digits."""
    low, left = 0, count
    for digit in reversed(range(5)):
        width = DIGITS ** digit
        inside = keys.where((F.col("key") >= low) & (F.col("key") < low + width * DIGITS))
        counts = inside.groupBy(F.floor((F.col("key") - low) / width).alias("d")).count().collect()  # 4096 rows at most
        for d, n in sorted(counts, reverse=True):
            if n >= left:
                low += d * width
                break
            left -= n
    return low


def resample(docs: DataFrame, trusted: Column, acceptable: Column, seed: int = 0) -> DataFrame:
    """(doc_id, text_hash, log_importance, kept) for every row of ``docs``, which has doc_id and text.

    ``trusted`` marks the target texts. ``acceptable`` is a condition that is null
    for rows without a label; its share among labelled rows, applied to all
    rows, is the number of rows to keep. Rows with equal doc_id and text have equal keys and share their fate, so
    ties at the threshold may keep a few more. A null text has importance 0.
    Without labelled rows everything stays.
    """
    weights = fit_log_ratios(docs, trusted).scalar()
    rows = docs.withColumns({"words": split_words(F.col("text")), "weights": weights, "acceptable": acceptable})
    score = bind(F.col("words"), lambda words: log_ratio(words, F.col("weights")))
    uniform = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    scored = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "acceptable",
                         score.alias("log_importance"), (-F.log(-F.log(uniform))).alias("noise"))
    key = F.greatest(F.lit(0), F.least(F.lit((1 << 58)), F.round(
        (F.col("log_importance") + F.col("noise")) * SCALE).cast("long") + (1 << 57)))
    scored = cut_lineage(scored.withColumn("key", key.cast("long")))
    totals = scored.agg(F.count("*").alias("n"), F.count("acceptable").alias("known"),
                        F.count_if("acceptable").alias("good")).first()
    count = -(-totals.n * totals.good // totals.known) if totals.known else totals.n
    lowest = _threshold(scored, count) if count else 1 << 60
    return scored.select("doc_id", "text_hash", "log_importance", (F.col("key") >= lowest).alias("kept"))
