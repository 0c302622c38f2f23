"""Finds and removes documents that hold passages of benchmark items.

The benchmark's word windows are broadcast as a hash table and the windows of
every document are looked up in it. Equal hashes are checked on the words
themselves. A benchmark with more windows than fit one broadcast is looked up
block by block, with a pass over the documents for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cohortlab.llm.expressions import gram_hash, gram_starts

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    text = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every window of ``size`` words of every item (item_id, width, gram, passage); a shorter item is one window."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(size)))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    windows = items.select("item_id", "width", "words", starts.alias("at"))
    return windows.select("item_id", "width", F.array_join(F.slice("words", F.col("at") + 1, F.col("width")), " ").alias(
        "passage")).distinct()


def _covered(spans: Column) -> Column:
    """Number of words inside the union of (start, end) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(spans), start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n")),
        lambda done: done["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, n_hit (words inside a benchmark window) and the items found.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Null and wordless texts have no words and no hits. Repeated
    rows each get their row. Without benchmark items nothing is hit. Passages of an
    item with a null item_id count as hits, but ``items`` does not list it.
    """
    windows = benchmark_windows(benchmark, size)
    counts = {row["width"]: row["n"] for row in windows.groupBy("width").agg(F.count("*").alias("n")).collect()}
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                       _words(F.col("text")).alias("words"))
    found = []
    for width in sorted({size, *counts}, reverse=True):
        blocks = -(-counts.get(width, 1) // BROADCAST_WINDOWS)
        for block in range(blocks):
            known = windows.where(F.col("width") == width).withColumn(
                "gram", gram_hash(F.split("passage", " "), F.lit(0), width)).where(
                    F.pmod("gram", F.lit(blocks)) == block).select("gram", "passage", "item_id")
            starts = gram_starts(F.col("words"), width)
            if not found:  # one more row for each document, which carries its number of words
                starts = F.concat(F.array(F.lit(-1)), starts)
            looked = rows.select("doc_id", "text_hash", "words", F.explode(starts).alias("at"))
            looked = looked.withColumn("hash", F.when(F.col("at") >= 0, gram_hash(F.col("words"), F.col("at"), width)))
            passage = F.array_join(F.slice("words", F.col("at") + 1, width), " ")
            # two prefix tests and not "=", which Spark would make a join key and so compute for every window
            same = (F.col("hash") == F.col("gram")) & F.startswith("passage", passage) & F.startswith(
                passage, F.col("passage"))
            hits = looked.join(F.broadcast(known), same, "inner" if found else "left").where(
                "at = -1 OR passage IS NOT NULL")
            found.append(hits.select(
                "doc_id", "text_hash", "item_id", F.when(F.col("at") < 0, F.size("words")).alias("n_words"),
                F.when(F.col("at") >= 0, F.struct(F.col("at").alias("start"), (F.col("at") + width).alias("end"))).alias(
                    "span")))
    hits = reduce(DataFrame.unionByName, found)
    by_doc = hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("n_words").cast("int").alias("copies"),
        _covered(F.collect_set("span")).alias("n_hit"), F.collect_set("item_id").alias("items"))
    return by_doc.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    hit = find_contamination(docs, benchmark, size).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == hit["hit_hash"])
    return docs.join(hit, same, "left_anti")
