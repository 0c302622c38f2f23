"""Writes web pages to WARC archives and reads them back.

Records are range-sorted by page, and each range starts its own files, which
roll over at a compressed size; so the same pages always give the same files. A task
writes under a temporary name and reports the file in its output. Only files
that the saved manifest lists get their final names, so attempts that failed
or ran twice leave no archive behind.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

MIN_REVISIT_BYTES = 100
SAMPLE_ROWS = 20_000
MANIFEST = "file string, temporary string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark writes to; Spark's s3a and s3n are s3 here."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _one_task_each(manifest: DataFrame) -> DataFrame:
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")


def _named(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None,
            date: str) -> bytes:
    """One gzip member with one record; a revisit has no payload of its own."""
    again = refers_to is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if again else payload)
    target = " ".join((url or "").split())
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: {_named(page_id)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
               f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}", f"X-Payload-Length: {size}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if again:
        headers += [f"WARC-Refers-To: {_named(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, roll_bytes: int, date: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        shard, number, out, done, again = None, 0, None, [], {}

        def finish() -> None:
            if out is not None:
                done[-1][3] = out.tell()
                out.close()

        for batch in batches:
            for row in batch.to_pylist():
                key = row["page_id"], row["payload_digest"]
                if not row["page"]:
                    again = {key: row["refers_to"]}
                    continue
                if out is None or row["range"] != shard or out.tell() >= roll_bytes:
                    finish()
                    number = number + 1 if row["range"] == shard else 0
                    shard = row["range"]
                    done.append([f"pages-{shard:06d}-{number:05d}.warc.gz", f".tmp-{uuid.uuid4().hex}", 0, 0])
                    out = store.open_output_stream(f"{root}/{done[-1][1]}", compression=None)
                payload = (row["html"] or "").encode()
                out.write(_record(row["page_id"], row["url"], payload, row["payload_digest"], len(payload),
                                  again.get(key), date))
                done[-1][2] += 1
        finish()
        names = ["file", "temporary", "records", "bytes"]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names=names)

    return write


def _renamer(folder: str) -> Callable:
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['file']}")
            yield batch.select(["records"])

    return rename


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = 64 << 20, pages_per_range: int = 4_000,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of ``pages`` below the new folder ``folder`` and returns the manifest.

    ``pages`` has page_id, url and html (null: empty). ``folder`` is a URI that every executor
    can write to. Of rows with equal payloads of MIN_REVISIT_BYTES or more, those
    with the smallest page_id are responses and the others revisits that refer to it.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"),
                        F.octet_length(payload).alias("size"))
    first = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    ids = pages.select("page_id").where("page_id IS NOT NULL")
    ranges = -(-ids.count() // pages_per_range)
    every = max(1, ranges * pages_per_range // SAMPLE_ROWS)
    sample = np.sort([r[0] for r in ids.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).collect()])
    edges = np.unique([sample[len(sample) * i // ranges] for i in range(1, ranges)] if len(sample) else [])

    @F.pandas_udf("int")
    def range_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, page_id.fillna(-1).to_numpy(), side="right").astype(np.int32))

    # a short row before each revisit says what it refers to, so whole pages are shuffled only once
    again = rows.select("page_id", "payload_digest").join(first, "payload_digest").where(
        ~F.col("page_id").eqNullSafe(F.col("first_id"))).distinct()
    rows = rows.drop("size").withColumns({"refers_to": F.lit(None).cast("long"), "page": F.lit(True)}).unionByName(
        again.withColumnRenamed("first_id", "refers_to").withColumn("page", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("range", range_of("page_id")).repartitionById(max(ranges, 1), "range").sortWithinPartitions(
        "range", "page_id", "payload_digest", "page", "url")
    store, root = _store(folder)
    store.create_dir(root)
    rows.mapInArrow(_writer(folder, roll_bytes, date), MANIFEST).write.parquet(f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")
    _one_task_each(manifest).mapInArrow(_renamer(folder), "records long").agg(F.sum("records")).collect()
    return manifest


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive, one gzip member at a time."""
    data = b""
    while True:
        member, text = zlib.decompressobj(wbits=31), []
        while not member.eof:
            data = data or stream.read(1 << 20)
            if not data:
                return
            text.append(member.decompress(data))
            data = member.unused_data
        head, _, block = b"".join(text).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[: int(headers["Content-Length"])]


def read_archives(manifest: DataFrame, folder: str, with_html: bool = False) -> DataFrame:
    """One row for each record of the archives in ``manifest``; ``with_html`` adds the payload (null for revisits).

    Size and digest of a response are taken from the payload that was read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for name in (row["file"] for batch in batches for row in batch.to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for head, block in _records(stream):
                    payload = block.partition(b"\r\n\r\n")[2]
                    again = head["WARC-Type"] == "revisit"
                    size = int(head["X-Payload-Length"]) if again else len(payload)
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:") if again else hashlib.sha256(
                        payload).hexdigest()
                    row = {"page_id": _page_of(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                           "record_type": head["WARC-Type"], "refers_to": _page_of(head.get("WARC-Refers-To")),
                           "payload_bytes": size, "payload_digest": digest}
                    if with_html:
                        row["html"] = None if again else payload.decode()
                        held += len(payload)
                    rows.append(row)
                    if len(rows) >= 5000 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = RECORDS + ", html string" * with_html
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])
    return _one_task_each(manifest.select("file")).mapInArrow(read, columns)
