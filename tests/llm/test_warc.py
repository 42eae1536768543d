"""Archives read back equal what was written."""

from __future__ import annotations

import hashlib
import os

import pytest

from refaudit.llm.warc import archived_pages, read_chunks, record_digests, write_archives


def expected(rows) -> set[tuple]:
    first, found = {}, set()
    for page, html in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        origin = first.setdefault(digest, page) if len(data) >= 100 else page
        found.add((page, len(data), digest, "response" if origin == page else "revisit", None if origin == page else origin))
    return found


def rows_of(df) -> set[tuple]:
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    assert rows_of(archived_pages(spark, folder)) == expected(pages)


def test_chunks_and_odd_payloads(spark, scratch):
    texts = ["é" * 999, None, "", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9, "é" * 999, "\r\n\r\n", "x" * 99, "x" * 99, "y" * 100, "y" * 100]
    df = spark.createDataFrame([(i, f"http://a/{i}\r\nX: 1" if i else None, t, 1) for i, t in enumerate(texts)], "page_id long, url string, html string, chunk int")
    write_archives(df, f"{scratch}/a", chunk_bytes=37, file_bytes=500)
    chunks = read_chunks(spark, f"{scratch}/a")
    assert chunks.where("length(part) > 37").isEmpty() and chunks.where("kind = 'continuation'").count() > 50
    assert rows_of(record_digests(chunks)) == expected(enumerate(texts))
    write_archives(df.limit(0), f"{scratch}/b")
    assert record_digests(read_chunks(spark, f"{scratch}/b")).count() == 0


@pytest.mark.parametrize("chunk_bytes", [64, 1 << 20])
def test_repeated_and_missing_ids_keep_their_rows(spark, scratch, chunk_bytes):
    long, other = "same " * 40, "other " * 40
    rows = [(1, "u", long), (1, "u", long), (1, "v", other), (None, "w", long), (None, "x", "z" * 200), (None, "x", "z" * 200), (2, "y", other), (3, None, long)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a", chunk_bytes=chunk_bytes)
    got = [(r.page_id, r.payload_digest, r.payload_bytes, r.refers_to) for r in record_digests(read_chunks(spark, f"{scratch}/a")).collect()]
    refers = [None, None, None, 1, None, None, 1, 1]
    want = [(page, hashlib.sha256(html.encode()).hexdigest(), len(html), first) for (page, _, html), first in zip(rows, refers, strict=True)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archive_of_another_tool(spark, scratch):
    """The records are made up for this test."""
    os.makedirs(f"{scratch}/b")
    record = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:<urn:uuid:7>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/b/part-0.warc", "w", newline="") as f:
        f.write(record * 2)
    got = read_chunks(spark, f"{scratch}/b").collect()
    assert [(r.record_id, r.kind, r.page_id, bytes(r.part)) for r in got] == [("<urn:uuid:7>", "resource", None, b"hello")] * 2
