"""Stable shards by jump consistent hashing.

The hash needs no table of shards. When a shard is appended, only the rows that
belong into the new one move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlab.session import cut_lineage


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    moving, jump = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64)
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a long key; a null key counts as -1."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64), shards).astype(np.int32))

    return place(F.coalesce(key.cast("long"), F.lit(-1)))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every document: doc_id, size, text_crc32, shard, slot, grown_shard.

    ``docs`` has doc_id and text. size is the UTF-8 length of the text plus 1 (null: 1).
    slot numbers the rows of a shard from 0 without gaps. grown_shard is the shard if one more existed. Rows
    with equal doc_id share a shard. Slots are counted for each input
    partition and then offset, so no shard is ever gathered in one task.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       shard_of(F.col("doc_id"), shards).alias("shard"),
                       shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    rows = cut_lineage(rows.withColumn("part", F.spark_partition_id()))
    counts = rows.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    offsets = counts.select("shard", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
