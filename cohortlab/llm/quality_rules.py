"""Rule-based quality filter: simple text statistics, then a hashed n-gram log-likelihood ratio.

The ratio compares a text under two multinomial models, one of trusted texts
and one of the whole corpus. It is divided by the number of n-grams and held
against a fixed threshold, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortlab.llm.expressions import SPACES, bind, free_name, gram_hash, gram_starts, split_words
from cohortlab.llm.ngram_model import fit_log_ratios, log_ratio

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
THRESHOLD = -0.045
SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more."""
    place_bits = (1 << 21) - 1

    def covered(windows: Column) -> Column:
        # windows sorted by hash: as one number with the place in the low bits, or as pairs in texts too long for that
        packed = F.transform(windows, lambda h, at: h.bitwiseAND(~place_bits).bitwiseOR(at.cast("long")))
        pairs = F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at")))
        ordered = F.when(F.size(windows) <= place_bits, F.transform(
            F.sort_array(packed), lambda x: x.bitwiseAND(place_bits).cast("int"))).otherwise(
                F.transform(F.sort_array(pairs), lambda x: x["at"]))

        def repeated(places: Column) -> Column:
            def same(at: Column, i: Column) -> Column:
                return F.coalesce(F.get(windows, F.get(places, i)) == F.get(windows, at), F.lit(False))

            return F.filter(places, lambda at, i: same(at, i - 1) | same(at, i + 1))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(bind(ordered, repeated)), start, lambda done, at: F.struct(
            (at + 3).alias("end"), (done["n"] + F.least(F.lit(3), at + 3 - done["end"])).alias("n")),
            lambda done: done["n"])

    windows = F.transform(gram_starts(words, 3), lambda at: gram_hash(words, at, 3))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def quality_verdicts(docs: DataFrame, trusted: Column, threshold: float = THRESHOLD) -> DataFrame:
    """Adds text statistics and verdicts to every row of ``docs``.

    ``docs`` has text, and ``trusted`` is a condition on its columns that marks target texts. New columns: n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too few words, or too many of them in
    repeated 3-word windows), score (log-ratio per n-gram) and kept. A null text has no words and fails.
    Other columns stay; those with a new column's name are replaced.
    """
    weights = fit_log_ratios(docs, trusted).scalar()
    text = F.coalesce("text", F.lit(""))
    own_words, own_weights = free_name(docs, "words"), free_name(docs, "weights")
    rows = docs.withColumns({own_words: split_words(F.col("text")), own_weights: weights})
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(" " + SPACES))) > 0)
    without = text
    for symbol in SYMBOLS:
        without = F.replace(without, F.lit(symbol), F.lit(""))
    rows = rows.withColumns({
        "n_words": F.size(own_words).cast("long"),
        "word_chars": F.length(F.array_join(own_words, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(without)).cast("long"),
        "n_dup_lines": bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": bind(F.col(own_words), _repeated_words).cast("long"),
        "score": bind(F.col(own_words), lambda w: log_ratio(w, F.col(own_weights))) / F.greatest(
            2 * F.size(own_words) - 1, F.lit(1))})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = rows.drop(own_words, own_weights).withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
