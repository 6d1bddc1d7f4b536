"""WARC archives written and read as a table of payload chunks.

A payload travels as rows (record_id, chunk_no, data) of bounded size.  Tasks stream the
chunks of a record into an archive file, or out of it, and carry a running SHA-1 from
chunk to chunk, so that no task ever holds a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.storage import stored
from corvid.session import scratch_path, ship_package
from corvid.tables import read_table

CHUNK_BYTES = 1 << 20
CHUNKS = "record_id long, chunk_no int, data binary, last boolean"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``pages`` (record_id, payload binary, ...) as one row per chunk, in order.

    An empty payload is one empty chunk.  The other columns are repeated on each chunk.
    """
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / chunk_bytes)).cast("int")
    others = [c for c in pages.columns if c != "payload"]
    return pages.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), count - 1))).select(
        *others, "chunk_no", F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
        (F.col("chunk_no") == count - 1).alias("last"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def payload_digests(chunks: DataFrame) -> DataFrame:
    """(record_id, payload_bytes, payload_digest) from the running digest of each record's chunks."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha1, size, done = hashlib.sha1(), 0, []
        for batch in batches:
            for record, data, last in zip(*[batch.column(c).to_pylist() for c in ("record_id", "data", "last")]):
                sha1.update(data)
                size += len(data)
                if last:
                    done.append((record, size, _base32(sha1)))
                    sha1, size = hashlib.sha1(), 0
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["record_id", "payload_bytes", "payload_digest"])
                done = []

    return chunks.select("record_id", "data", "last").mapInArrow(
        digests, "record_id long, payload_bytes long, payload_digest string")


def first_responses(digests: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``digests`` with ``refers_to``: of equal payloads the largest record_id is null, the others name it.

    Payloads of fewer than ``least_bytes`` bytes are never shared.
    """
    newest = stored(digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
                    .agg(F.max("record_id").alias("newest")), "payloads")
    older = F.col("newest") != F.col("record_id")
    return digests.join(newest, ["payload_digest", "payload_bytes"], "left").select(
        "record_id", "payload_bytes", "payload_digest", F.when(older, F.col("newest")).alias("refers_to"))


def _record_head(row: dict) -> bytes:
    http = HTTP_HEAD.format(row["payload_bytes"]).encode()
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['record_id']}>",
             f"WARC-Date: {row['date']}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if row["url"]:
        # A line end in a URL would end the header.
        lines.append("WARC-Target-URI: " + "".join(row["url"].split("\n")).replace("\r", ""))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write chunked records as one gzipped archive per task; returns (file, records).

    ``records`` holds the columns of ``payload_chunks`` with url, payload_bytes,
    payload_digest and refers_to.  Each record is a gzip member of its own.  A task that
    runs again writes another file, and only files of finished tasks are returned.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"part-{TaskContext.get().partitionId():05d}-{TaskContext.get().taskAttemptId()}.warc.gz"
        written = 0
        with store.open_output_stream(posixpath.join(base, name), compression=None) as out:
            member = None
            for row in _rows(batches):
                if row["chunk_no"] == 0:
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
                    member.write(_record_head(row | {"date": date}))
                if row["refers_to"] is None:
                    member.write(row["data"])
                if row["last"]:
                    member.write(b"\r\n\r\n")
                    member.close()
                    written += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([written], pa.int64())], ["file", "records"])

    return stored(records.mapInArrow(write, "file string, records long"), "archives")


class Head(NamedTuple):
    """What the headers of a record say."""

    record_id: int
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    stored_bytes: int


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, and the bytes read; no fields at the end of the stream."""
    fields, size = {}, 0
    while (line := stream.readline()).strip():
        size += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields, size + len(line)


def read_records(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[Head, int, bytes, bool]]:
    """(head, chunk number, data, last) of every record in an archive stream."""
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
    while True:
        warc, _ = _headers(stream)
        if not warc:
            return
        http, size = _headers(stream)
        left = int(warc["content-length"]) - size
        refers_to = number(warc["warc-refers-to"]) if "warc-refers-to" in warc else None
        head = Head(number(warc["warc-record-id"]), warc["warc-type"], refers_to,
                    warc["warc-payload-digest"].partition(":")[2], int(http["content-length"]), left)
        chunk_no = 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {head.record_id} ends {left} bytes early")
            left -= len(data)
            yield head, chunk_no, data, not left
            chunk_no += 1
            if not left:
                break
        stream.read(4)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The chunk table of the archives in ``archives.file``.

    Columns: record_id, chunk_no, data, last, record_type, refers_to, payload_bytes and
    payload_digest.  For a response the last two are counted and digested from the chunks
    read, up to and including each chunk; a revisit carries those of the response.
    """
    spark = archives.sparkSession
    ship_package(spark)
    names = ["record_id", "chunk_no", "data", "last", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with store.open_input_stream(posixpath.join(base, name), compression=None) as file:
                for head, chunk_no, data, last in read_records(gzip.GzipFile(fileobj=file)):
                    if chunk_no == 0:
                        sha1, size = hashlib.sha1(), 0
                    sha1.update(data)
                    size += len(data)
                    own = head.record_type == "response"
                    if own and last and (_base32(sha1), size) != (head.payload_digest, head.payload_bytes):
                        raise ValueError(f"record {head.record_id} of {name} is not what its header says")
                    rows.append((head.record_id, chunk_no, data, last, head.record_type, head.refers_to,
                                 size if own else head.payload_bytes, _base32(sha1) if own else head.payload_digest))
                    held += len(data)
                    if held >= 8 * CHUNK_BYTES or len(rows) >= 1000:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    files = archives.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, f"{CHUNKS}, record_type string, refers_to long, payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return (file, records).

    Null html is an empty payload, a null URL leaves out that header, and other columns
    are not read.  Equal payloads are stored once.  Rows must differ in page_id; rows
    without one are not archived.
    """
    ship_package(pages.sparkSession)
    records = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("record_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = stored(payload_digests(payload_chunks(records)), "payload-digests")
    known = first_responses(digests, least_bytes)
    return write_archives(payload_chunks(records.join(known, "record_id")), folder, date)


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, and tell from the archives what was stored for each."""
    folder = scratch_path(spark, "warc")
    chunks = read_archives(archive_pages(read_table(spark, tables, "pages"), folder), folder)
    return chunks.where("last").select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                       "record_type", "refers_to")
