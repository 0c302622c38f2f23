"""Exact Jaccard join of documents on word n-grams, as groups of linked documents.

Documents with equal n-gram sets form one class; only classes are compared.
Two classes can reach the similarity only if they share an n-gram among the
rarest few of each (the prefix), so classes meet in tiles, one for each such
n-gram. Inside a tile they are sorted by set size and compared only within
the size band that the similarity allows. Hashed bitmaps bound the overlap
from above: first small ones inside the tiles, then, for each distinct pair,
ones as wide as the sets, which also tell long documents apart. What the bounds
let through is decided on the sorted n-gram arrays.

A tile need not list all links between many near copies: the first pass keeps
a spanning forest of the possible links, and a second pass looks at every pair
that the first pass's real links have not joined yet. So no link between
two groups is lost, and the number of pairs stays near the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.hashing import shingle_sets
from cohortlab.session import cut_lineage

BUCKETS = 1 << 16
BITMAP_BITS = 512
TILE_ROWS = 1 << 13
BROADCAST_ROWS = 1 << 20


def _need(n, percent: int):
    """Smallest overlap that a set of n n-grams needs with any set it links to."""
    return -(-percent * n // 100)


def _bucket_counts(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            grams = np.concatenate([*shingle_sets(batch.column(0), size, lower=True), np.empty(0, np.uint64)])
            total += np.bincount((grams & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.record_batch([pa.array(full), pa.array(total[full])], names=["bucket", "n"])

    return count


def gram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of a fixed number of hash buckets."""
    counts = docs.select("text").mapInArrow(_bucket_counts(size), "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts.toLocalIterator():  # BUCKETS rows at most
        out[row.bucket] = row.n
    return out


def _signature(grams: np.ndarray) -> int:
    """64 bits that stand for the whole set."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _parities(grams: np.ndarray) -> np.ndarray:
    """At least as many bits as n-grams, each telling whether an odd number of n-grams hash to it."""
    bits = max(BITMAP_BITS, 1 << (len(grams) - 1).bit_length()) if len(grams) else BITMAP_BITS
    places = ((grams >> np.uint64(16)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.uint64)


def _folded(parities: np.ndarray, length: int) -> np.ndarray:
    """The same parities over fewer bits: length must divide the present one."""
    return np.bitwise_xor.reduce(parities.reshape(-1, length), axis=0)


def _sketches(size: int, percent: int, frequency: np.ndarray) -> Callable:
    rank = np.argsort(np.argsort(frequency, kind="stable"), kind="stable").astype(np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, signature, bitmaps, wide, prefixes = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), size, lower=True):
                parities = _parities(grams)
                keep = len(grams) - _need(len(grams), percent) + 1 if len(grams) else 0
                bucket = grams & np.uint64(BUCKETS - 1)
                order = (rank[bucket.astype(np.int64)] << np.uint64(48)) | (grams >> np.uint64(16))
                if keep < len(grams):
                    order = np.partition(order, keep - 1)[:keep]
                n.append(len(grams))
                signature.append(_signature(grams))
                bitmaps.append(_folded(parities, BITMAP_BITS // 64).tobytes())
                wide.append(parities.tobytes())
                prefixes.append(order.astype(np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(signature, pa.int64()),
                 pa.array(bitmaps, pa.binary()), pa.array(wide, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n", "class", "bitmap", "wide", "prefix"])

    return sketch


def _tiles(rows: DataFrame) -> DataFrame:
    """Adds the tile: the n-gram, and for one with very many rows also a pair of chunks, so that
    every two rows of it still meet while no tile holds more than a bounded number of rows."""
    chunks = F.ceil(F.col("size") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("class"), chunks).cast("int")
    other = F.explode(F.sequence(F.lit(0), chunks - 1))
    return (rows.withColumn("own", own).withColumn("other", other)
            .withColumn("tile", F.xxhash64("gram", F.least("own", "other"), F.greatest("own", "other")))
            .select("tile", "n", "class", "root", "bitmap"))


def _compare(percent: int, forest: bool) -> Callable:
    """Pairs of different roots inside each tile whose overlap may be large enough.

    Expects rows sorted by (tile, n). With ``forest``, a pair is left out when
    pairs that were kept already connect the two within their tile.
    """

    def pairs_of(tile, n, name, root, bits) -> tuple[np.ndarray, np.ndarray]:
        left, right = [], []
        near = np.arange(len(tile) - 1)
        step = 1
        tree = np.arange(len(tile))  # with forest: the smallest row that kept pairs connect a row to

        def find(x: int) -> int:
            while tree[x] != x:
                x = tree[x]
            return x

        while len(near):
            far = near + step
            same = (tile[near] == tile[far]) & (percent * n[far] <= 100 * n[near])
            near, far = near[same], far[same]
            differ = np.zeros(len(near), np.int64)
            for at in range(0, len(near), 1 << 15):
                part = slice(at, at + (1 << 15))
                differ[part] = np.bitwise_count(bits[near[part]] ^ bits[far[part]]).sum(axis=1)
            total = n[near] + n[far]
            most = (total - differ) // 2
            open_ = (100 * most >= percent * (total - most)) & (root[near] != root[far])
            near_open, far_open = near[open_], far[open_]
            if forest:
                apart = tree[near_open] != tree[far_open]
                for a, b in zip(near_open[apart].tolist(), far_open[apart].tolist()):
                    if (x := find(a)) != (y := find(b)):
                        tree[max(x, y)] = min(x, y)
                        left.append(a)
                        right.append(b)
                while apart.any() and (tree != tree[tree]).any():
                    tree = tree[tree]
            else:
                left.extend(near_open.tolist())
                right.extend(far_open.tolist())
            step += 1
            near = near[near + step < len(tile)]
        a, b = name[np.array(left, dtype=np.int64)], name[np.array(right, dtype=np.int64)]
        return np.minimum(a, b), np.maximum(a, b)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            column = [table.column(c).to_numpy() for c in ("tile", "n", "class", "root")]
            bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(table), -1)
            a, b = pairs_of(*column, bits)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            tile = batch.column(0).to_numpy()
            cut = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on in the next batch
            if cut or tile[0] != held[0].column(0)[0].as_py():
                whole = pa.Table.from_batches(held[:-1] + [batch.slice(0, cut)])
                held = [batch.slice(cut)]
                if len(whole):
                    yield flush(whole)
        if held:
            yield flush(pa.Table.from_batches(held))

    return compare


def _candidates(rows: DataFrame, percent: int, forest: bool) -> DataFrame:
    sorted_rows = _tiles(rows).repartition("tile").sortWithinPartitions("tile", "n")
    return sorted_rows.mapInArrow(_compare(percent, forest), "a long, b long").distinct()


def _bounded(percent: int) -> Callable:
    """The (a, b) whose overlap may be large enough by their wide bitmaps; expects a, b, n and bitmap of both."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            for both, x, y in zip(total.tolist(), batch.column(4), batch.column(5)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                length = min(len(x), len(y))
                differ = int(np.bitwise_count(_folded(x, length) ^ _folded(y, length)).sum())
                most = (both - differ) // 2
                keep.append(100 * most >= percent * (both - most))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return bounded


def _packed(grams: np.ndarray) -> bytes:
    """The upper 48 bits of each sorted hash."""
    return grams.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 6)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :6] = packed
    return out.view(np.uint64).ravel()


def _arrays(size: int) -> Callable:
    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size, lower=True))
            same = np.array([_signature(s) for s in sets]) == batch.column(0).to_numpy()
            yield pa.record_batch(
                [batch.column(0).filter(pa.array(same)),
                 pa.array([_packed(s) for s, ok in zip(sets, same) if ok], pa.binary())], names=["class", "grams"])

    return arrays


def _verify(percent: int) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = _unpacked(x), _unpacked(y)
                at = np.searchsorted(b, a)
                both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row
    for each row of ``docs``: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id that links reach from it, itself included.
    Letters A-Z count as lower case. A text with fewer words than ``words`` has
    its whole word sequence as its one n-gram; a null text or one without words
    has an empty set, links with nothing and is its own component. Rows that
    share a doc_id are compared like any others. An empty table gives none.
    """
    frequency = gram_frequencies(docs, words)
    sketches = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _sketches(words, percent, frequency),
        "doc_id long, n long, class long, bitmap binary, wide binary, prefix array<long>"))
    classes = cut_lineage(sketches.where("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"),
        F.first("wide").alias("wide")))
    grams = sketches.where("n > 0").select("class", F.explode("prefix").alias("gram")).repartition("gram")
    met = grams.distinct().withColumn("size", F.count("*").over(Window.partitionBy("gram"))).where("size > 1")
    met = cut_lineage(met)
    bitmaps = classes.select("class", "n", "bitmap")

    def real(pairs: DataFrame) -> DataFrame:
        """Those pairs that link, by their wide bitmaps and then by their n-grams."""
        a = classes.select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("wide").alias("wide_a"))
        b = classes.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("wide").alias("wide_b"))
        pairs = cut_lineage(pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "wide_a", "wide_b").mapInArrow(
            _bounded(percent), "a long, b long"))
        few = pairs.count() <= BROADCAST_ROWS  # else Spark shuffles the texts and n-grams to the pairs
        sources = classes.select("class", "first_id").join(
            pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class")
        arrays = cut_lineage(docs.select("doc_id", "text").join(
            F.broadcast(sources) if few else sources, F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
                "class", "text").mapInArrow(_arrays(words), "class long, grams binary"))
        wanted = F.broadcast(pairs) if few else pairs
        left = arrays.join(wanted, F.col("class") == F.col("a")).select("a", "b", F.col("grams").alias("x"))
        right = arrays.join(wanted, F.col("class") == F.col("b")).select("a", "b", F.col("grams").alias("y"))
        return cut_lineage(left.join(right, ["a", "b"]).mapInArrow(_verify(percent), "a long, b long").select(
            F.col("a").alias("u"), F.col("b").alias("v")))

    first = cut_lineage(_candidates(met.join(bitmaps, "class").withColumn("root", F.col("class")), percent, forest=True))
    open_classes = first.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    links = real(first)
    roots = cut_lineage(connected_components(links))
    rest = met.drop("size").join(open_classes, "class").join(
        roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    same_gram = Window.partitionBy("gram")
    rest = rest.withColumns({"size": F.count("*").over(same_gram), "lo": F.min("root").over(same_gram),
                             "hi": F.max("root").over(same_gram)}).where("lo <> hi").drop("lo", "hi")
    second = real(_candidates(rest.join(bitmaps, "class"), percent, forest=False))
    if not second.isEmpty():
        roots = connected_components(links.unionByName(second))

    members = roots.withColumnRenamed("node", "class").join(classes.select("class", "first_id"), "class")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = members.join(smallest, "root").select("class", "component_id")
    named = classes.select("class", "first_id").join(members, "class", "left").select(
        "class", F.coalesce("component_id", "first_id").alias("component_id"))
    return sketches.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("class")).alias(
        "class")).join(named, "class", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
