"""WARC archives of any payload size, written and read as tables of record chunks.

A payload is a series of rows (record, chunk number, bytes), so no task ever needs a whole
large one. In the archive each further chunk is a continuation record, as the format has for
segmented records. Read back, the chunks of a record pass one after the other through a
running digest.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.operators.joins import hot_keys, left_join_spread_nulls
from refaudit.session import new_work_dir, saved

CHUNK_BYTES = 1 << 20
FILE_BYTES = 8 << 20
LEAST_SHARED_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _revisits(keys: DataFrame) -> DataFrame:
    """digest, key and size of each revisit in ``keys``, with the page and key it refers to."""
    large = keys.where(F.col("size") >= LEAST_SHARED_BYTES)
    named = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "key"))
    first = large.groupBy(F.col("digest").alias("of_digest")).agg(F.min(named).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = left_join_spread_nulls(large, first, "digest", "of_digest", hot=hot_keys(large, "digest"))
    found = found.where("first is not null and not page_id <=> first.page_id")
    return found.select("digest", "key", "size", F.col("first.page_id").alias("refers_to"), F.col("first.key").alias("refers_key")).distinct()


def _n_chunks(chunk_bytes: int) -> Column:
    return F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1)).cast("int")


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) under ``path``.

    Of equal payloads of 100 bytes or more, that of the smallest page_id is a response and
    the others are revisits of it, without payload. A null html is an empty payload. Rows
    that repeat a page_id each get a record; if they share the payload too, none revisits the
    other. A row without a page_id revisits an equal payload that has one, and is a response
    otherwise. Only rows alike in page_id, url and payload share a record id.

    Revisits are found by digests alone; payloads are shuffled once, in chunks. Files are
    compressed by gzip.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "").alias("url"), payload.alias("payload"))
    pages = pages.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    pages = pages.withColumn("key", F.xxhash64("page_id", "url", "digest"))
    keys = pages.select("page_id", "key", "size", "digest").checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0

    numbers = F.sequence(F.lit(0), _n_chunks(chunk_bytes) - 1)
    cut = F.transform(numbers, lambda i: F.struct(i.alias("chunk"), F.substring("payload", i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("part")))
    chunks = pages.select("page_id", "url", "size", "digest", "key", F.explode(cut).alias("c")).select("page_id", "url", "size", "digest", "key", "c.*")
    revisits = _revisits(keys).select("digest", "key", "refers_to", "refers_key", F.explode(numbers).alias("chunk"))
    place = ["digest", "key", "chunk"]
    rows = chunks.repartition(int(total // file_bytes) + 1, *place).join(revisits.hint("shuffle_hash"), place, "left").where("refers_to is null or chunk = 0")

    again, later, last = F.col("refers_to").isNotNull(), F.col("chunk") > 0, _n_chunks(chunk_bytes) - 1
    part = F.when(~again, F.col("part")).otherwise(F.lit(b""))
    record = lambda page, key, chunk: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.lower(F.hex(key)), F.lit(":"), chunk, F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    fields = [
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(again, "revisit").when(later, "continuation").otherwise("response")),
        field("WARC-Record-ID", record("page_id", "key", F.col("chunk"))),
        field("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        field("WARC-Target-URI", F.col("url")),
        field("Page-ID", F.col("page_id")),
        F.when(~later, field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))),
        F.when(again, field("WARC-Profile", F.lit(SAME_PAYLOAD))),
        F.when(again, field("WARC-Refers-To", record("refers_to", "refers_key", F.lit(0)))),
        field("Refers-To-Page-ID", F.col("refers_to")),
        F.when(~again & (last > 0), field("WARC-Segment-Number", F.col("chunk") + 1)),
        F.when(later, field("WARC-Segment-Origin-ID", record("page_id", "key", F.lit(0)))),
        F.when(later & (F.col("chunk") == last), field("WARC-Segment-Total-Length", F.col("size"))),
        field("Content-Length", F.octet_length(part)),
    ]
    head = F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n")).cast("binary")
    # The two line ends after a record are the writer's line separator.
    rows.select(F.concat(head, part).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("chunk", pa.int32()), ("segmented", pa.bool_()), ("kind", pa.string()),
    ("page_id", pa.int64()), ("refers_record", pa.string()), ("refers_to", pa.int64()), ("part", pa.binary()),
])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CHUNKS.types)], schema=_CHUNKS)

    for batch in batches:
        for content in batch.column("content"):
            data, at, rows = content.as_py(), 0, []
            if data.startswith(b"\x1f\x8b"):
                data = gzip.decompress(data)
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                named = (line.split(":", 1) for line in data[at:end].decode().split("\r\n")[1:])
                fields = {name.lower(): value.strip() for name, value in named}
                at, size = end + 4, int(fields["content-length"])
                number = lambda name: int(fields[name]) if name in fields else None
                segment = number("warc-segment-number")
                rows.append((
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]), (segment or 1) - 1, segment is not None, fields["warc-type"],
                    number("page-id"), fields.get("warc-refers-to"), number("refers-to-page-id"), data[at : at + size],
                ))
                at += size + 4
            if rows:
                yield batch_of(rows)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record under ``path``, which may hold archives of other tools too.

    record_id is that of the first segment and chunk counts from 0; ``segmented`` tells
    records in several parts. page_id and refers_to are null where an archive doesn't name pages.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(_records, "record_id string, chunk int, segmented boolean, kind string, page_id bigint, refers_record string, refers_to bigint, part binary")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each segmented record, from its sorted chunks; repeated records give a row each."""
    names, types = ["record_id", "page_id", "size", "digest"], [pa.string(), pa.int64(), pa.int64(), pa.string()]
    record, page, chunk, copies, size, digest = None, None, -1, 0, 0, hashlib.sha256()

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names)

    for batch in batches:
        done = []
        for name, number, of_page, part in zip(*(batch.column(c) for c in ("record_id", "chunk", "page_id", "part")), strict=True):
            if name.as_py() != record:
                done += [(record, page, size, digest.hexdigest())] * copies
                record, page, chunk, copies, size, digest = name.as_py(), of_page.as_py(), -1, 0, 0, hashlib.sha256()
            copies += number.as_py() == 0
            if number.as_py() > chunk:
                chunk = number.as_py()
                size += len(part.as_buffer())
                digest.update(part.as_buffer())
        yield rows(done)
    yield rows([(record, page, size, digest.hexdigest())] * copies)


def record_digests(chunks: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest (SHA-256), record_type and refers_to of each
    record; revisits have those of the payload they refer to.

    A record in one part gets its digest where it is read; only the parts of others are shuffled.
    """
    whole = ~F.col("segmented")
    held = saved(
        chunks.withColumns({"size": F.octet_length("part").cast("long"), "digest": F.when(whole, F.sha2("part", 256)), "part": F.when(~whole, F.col("part"))}), "archived-records"
    )
    parts = held.where("segmented").select("record_id", "chunk", "page_id", "part").repartition("record_id").sortWithinPartitions("record_id", "chunk")
    long = parts.mapInArrow(_digests, "record_id string, page_id bigint, size bigint, digest string").checkpoint()
    responses = held.where("not segmented and kind != 'revisit'").select("record_id", "page_id", "size", "digest").unionAll(long)
    revisits = held.where("kind = 'revisit'").select("page_id", "refers_record", "refers_to")
    origins = responses.join(revisits.select(F.col("refers_record").alias("record_id")).distinct(), "record_id", "left_semi").select("record_id", "size", "digest").dropDuplicates(["record_id"])
    revisits = left_join_spread_nulls(revisits, origins, "refers_record", "record_id", hot=hot_keys(revisits, "refers_record"))
    result = lambda df, kind, refers: df.select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.lit(kind).alias("record_type"), refers.alias("refers_to"))
    return result(responses, "response", F.lit(None).cast("long")).unionAll(result(revisits, "revisit", F.col("refers_to")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``pages`` as WARC archives to the shared folder and returns what they hold."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return record_digests(read_chunks(spark, path))
