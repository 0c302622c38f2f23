"""Packs tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length reaches the driver, at most one count for each
token up to the capacity. There, small sets of pieces that provably dominate every other
filling of a sequence are fixed first (Martello and Toth's reduction), and
the rest is packed best-fit from the longest piece down. The plan is a short
table of ranges, in which every piece then looks up its place by its rank among pieces of
equal length. Ranks come from counts per partition, so no length is gathered
in one task.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlab.session import cut_lineage

END_ID = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the vocabulary's own pattern
CACHED_WORDS = 400_000


class _Words(dict):
    """Token ids of words with the space before them, as little-endian bytes, encoded when first seen."""

    def __init__(self, encode: Callable[[str], list[int]], encode_added: Callable[[str], list[int]], added: list[str]):
        super().__init__()
        self.encode, self.encode_added, self.added = encode, encode_added, added

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), dtype="<u4").tobytes()
        if len(word) < 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


_LOADED: dict[str, _Words] = {}


def token_bytes(text: str, ranks_file: str) -> bytes:
    """Little-endian 32-bit token ids of a text and the end id.

    The vocabulary's JSON file beside ``ranks_file`` lists the added tokens; their strings become one id each.
    """
    if ranks_file not in _LOADED:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as vocabulary:
            added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        coding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        _LOADED[ranks_file] = _Words(coding.encode_ordinary, partial(coding.encode, allowed_special="all"), list(added))
    words = _LOADED[ranks_file]
    end = END_ID.to_bytes(4, "little")
    if any(token in text for token in words.added):
        return np.array(words.encode_added(text), dtype="<u4").tobytes() + end
    if "  " in text:  # only a single space always begins a new piece of the pattern
        return np.array(words.encode(text), dtype="<u4").tobytes() + end
    first, *rest = text.split(" ")
    start = np.array(words.encode(first), dtype="<u4").tobytes() if first else b""
    return start + b"".join(map(words.__getitem__, rest)) + end


def _pieces(ranks_file: str, capacity: int, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = token_bytes(text or "", ranks_file)
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    length = (total % capacity if piece == 0 else 0) or min(capacity, total)
                    own = ids[4 * at: 4 * (at + length)]
                    nth = seen[length] = seen.get(length, -1) + 1
                    rows.append((doc_id, piece, at, length, zlib.crc32(own), nth) + ((own,) if with_ids else ()))
                    at, piece = at + length, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"] + ["ids"] * with_ids
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return cut


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, nth long"


def _dominating(left: np.ndarray, size: int, capacity: int) -> tuple[list[int], int] | None:
    """Lengths that fill a sequence with ``size`` at least as well as any other choice, and how often to take them."""
    room = capacity - size
    left[size] -= 1
    fitting = np.flatnonzero(left[: room + 1])
    smallest = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
    left[size] += 1
    if not len(fitting):
        return [size], 1 if room >= size else int(left[size])
    best = int(fitting[-1])
    if best == room or smallest[:2].sum() > room or len(smallest) < 2:
        return [size, best], int(left[size] // 2 if best == size else min(left[size], left[best]))
    other = room - best
    if other in fitting and (len(smallest) < 3 or smallest.sum() > room):
        above = fitting[fitting > other]
        pair = np.repeat(above[:2], np.minimum(left[above[:2]], 2))[:2]
        if (other != best or left[best] > 1 + (best == size)) and (len(pair) < 2 or pair.sum() > room):
            return [size, best, other], 1
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fillings as (number of sequences, [(length, pieces of it in each)]) that use up ``counts`` of each length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    for size in range(capacity, 0, -1):
        while left[size] and (found := _dominating(left, size, capacity)):
            lengths, times = found
            for length in lengths:
                left[length] -= times
            plan.append((times, [(x, lengths.count(x)) for x in dict.fromkeys(lengths)]))
    rooms: list[int] = []  # sorted free lengths of the open sequences
    open_: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def put(room: int, times: int, filling: list[tuple[int, int]]) -> None:
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append((times, filling))

    for size in range(capacity, 0, -1):
        count = int(left[size])
        while count:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, filling = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, times, filling = capacity, count, []
            each = min(room // size, count)
            used = min(times, count // each)
            put(room - each * size, used, filling + [(size, each)])
            if times > used and filling:
                put(room, times - used, filling)
            count -= used * each
    return plan + [filled for group in open_.values() for filled in group]


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document goes.

    ``docs`` has doc_id and text (null: empty). Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A document's ids end in END_ID; only documents longer than
    ``capacity`` are cut, into full pieces after a first one that may be shorter. Repeated rows are packed each.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(ranks_file, capacity, False), PIECES)
    pieces = cut_lineage(pieces.withColumn("part", F.spark_partition_id()))
    by_part = pieces.groupBy("length", "part").count()
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    keys, table, used, sequence = [], [], dict.fromkeys(counts, 0), 0
    for times, filling in plan_sequences(counts, capacity):
        offset = 0
        for length, each in filling:
            keys.append((length << 44) + used[length])
            table.append((used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    order = np.argsort(np.array(keys, dtype=np.int64))
    keys, table = np.array(keys, dtype=np.int64)[order], np.array(table, dtype=np.int64).reshape(-1, 4)[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        first, each, sequence, offset = table[at].T
        nth = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length.to_numpy()})

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(by_part.select("length", "part", before.alias("before")), ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_sequences(docs: DataFrame, placed: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence that pack_documents planned for ``docs``."""
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(ranks_file, capacity, True), PIECES + ", ids binary")
    pieces = pieces.select(F.col("doc_id").alias("id"), F.col("piece").alias("p"), F.col("ids_crc32").alias("crc"),
                           "ids").dropDuplicates(["id", "p", "crc"])
    joined = placed.join(pieces, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("piece") == F.col("p")) & (
        F.col("ids_crc32") == F.col("crc")))
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))

    @F.pandas_udf("array<int>")
    def numbers(data: pd.Series) -> pd.Series:
        return data.map(lambda text: np.frombuffer(bytes.fromhex(text), "<u4").astype(np.int32))

    return joined.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", numbers(F.array_join(F.transform("parts", lambda x: x["ids"]), "")).alias("ids"))
