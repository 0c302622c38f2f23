"""Archives are written, read back and written again; the pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from cohortlab.llm.warc import _store, read_archives, write_archives
from cohortlab.session import job_folder


def archives(folder):
    path = folder.removeprefix("file:")
    import pathlib

    return {p.name: p.read_bytes() for p in pathlib.Path(path).glob("*.warc.gz")}


def test_round_trip(spark):
    rows = [(i, f"http://x/{i}", f"<p>é {i % 40}</p>" * (1 + i % 30)) for i in range(200)]
    rows += [(200, None, None), (201, "a\nb", ""), (None, "n", rows[60][2]), (7, "again", rows[7][2]), (None, None, "short")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, size int")
    seen = []
    for parts in (2, 5):
        folder = job_folder(spark, "pages")
        folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
        manifest = write_archives(pages.repartition(parts), folder, roll_bytes=2000, pages_per_range=70)
        read = read_archives(manifest, folder, with_html=True)
        assert read.select(F.spark_partition_id()).distinct().count() > 3
        got = read.collect()
        seen.append(archives(folder))
        assert len(seen[-1]) == manifest.count() > 3
        assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in seen[-1].values())
    assert seen[0] == seen[1]  # the same files however the input is split
    first = {}
    for page_id, _, html in rows:
        if len((html or "").encode()) >= 100 and page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, _, html in rows:
        data, to = (html or "").encode(), first.get(html)
        to = None if to == page_id else to
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if to is None else "revisit", to,
                         None if to is not None else html or ""))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in got),
                  key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    folder = "file://" + job_folder(spark, "none").removeprefix("file:")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, folder), folder).collect() == []


def test_folders_by_the_names_that_spark_uses(monkeypatch):
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    store, path = _store("s3a://bucket/archives?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "bucket/archives")
