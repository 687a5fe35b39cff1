"""WARC archives on shared storage, written and read as tables of record chunks."""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import load_table, open_store, scratch_path, written

CHUNK = 1 << 20
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:linefold:record:"
CHUNK_SCHEMA = (
    "record_id bigint, record_type string, refers_to bigint, chunk_no int, chunk binary, payload_bytes bigint,"
    " digest_so_far string, declared_digest string, is_last boolean"
)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header_value(text: str) -> str:
    """Text that can stand in a header line: spaces and control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def record_header(row: dict, block_bytes: int) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{RECORD_URN}{row['record_id']}>",
        f"WARC-Date: {row['date']}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {block_bytes}",
    ]
    if row["url"]:
        lines.insert(3, f"WARC-Target-URI: {_header_value(row['url'])}")
    if row["record_type"] == "revisit":
        lines += [f"WARC-Refers-To: <{RECORD_URN}{row['refers_to']}>", f"WARC-Profile: {IDENTICAL}", f"Payload-Length: {row['size']}"]
    return "\r\n".join([*lines, "", ""]).encode()


def _write_archives(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task writes under a new name; only files in the returned list count.
        path, out, records = f"{folder}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc", None, 0
        for batch in batches:
            heads = batch.drop_columns(["payload"]).to_pylist()
            for row, payload in zip(heads, batch.column("payload"), strict=True):
                if out is None:
                    files, place = open_store(path)
                    files.create_dir(os.path.dirname(place), recursive=True)
                    out = files.open_output_stream(place)
                data = payload.as_buffer() if row["record_type"] == "response" and payload.is_valid else pa.py_buffer(b"")
                out.write(record_header(row, len(HTTP_HEADER) + data.size) + HTTP_HEADER)
                for start in range(0, data.size, CHUNK):
                    out.write(data.slice(start, min(CHUNK, data.size - start)))
                out.write(b"\r\n\r\n")
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]}, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return write


def _line(stream) -> bytes:
    return stream.readline().rstrip(b"\r\n")


def read_records(stream, chunk: int = CHUNK) -> Iterator[dict]:
    """Payload chunks of the records in a WARC stream, in order, never a whole record.

    Each carries the digest of the payload up to and including it; a record
    without a payload gives one empty chunk.
    """
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while line := _line(stream):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        left = int(fields["content-length"])
        while left and (head := stream.readline()):
            left -= len(head)
            if not head.strip():
                break
        row = {
            "record_id": int(fields["warc-record-id"][len(RECORD_URN) + 1 : -1]),
            "record_type": fields["warc-type"],
            "refers_to": int(fields["warc-refers-to"][len(RECORD_URN) + 1 : -1]) if "warc-refers-to" in fields else None,
            "declared_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        }
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise ValueError(f"record {row['record_id']} is cut short")
            left -= len(data)
            size += len(data)
            digest.update(data)
            so_far = base32_sha1(digest.copy().digest())
            last = not left
            yield row | {
                "chunk_no": number, "chunk": data, "is_last": last, "digest_so_far": so_far,
                "payload_bytes": int(fields["payload-length"]) if "payload-length" in fields else size,
            }
            number += 1
            if last:
                break


def _read_archives(chunk: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int32()),
            ("chunk", pa.binary()), ("payload_bytes", pa.int64()), ("digest_so_far", pa.string()), ("declared_digest", pa.string()),
            ("is_last", pa.bool_()),
        ])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, place = open_store(path)
                rows, size = [], 0
                with files.open_input_stream(place) as stream:
                    for row in read_records(_Lines(stream), chunk):
                        rows.append(row)
                        size += len(row["chunk"]) + 500
                        if size > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read


class _Lines:
    """``readline`` and ``read`` over a stream, through one buffer of bounded size."""

    def __init__(self, stream):
        self.stream, self.rest, self.at = stream, b"", 0

    def _more(self) -> bool:
        data = self.stream.read(CHUNK)
        self.rest, self.at = self.rest[self.at :] + data, 0
        return bool(data)

    def readline(self) -> bytes:
        while (end := self.rest.find(b"\n", self.at)) < 0:
            if not self._more():
                end = len(self.rest) - 1
                break
        line, self.at = self.rest[self.at : end + 1], end + 1
        return line

    def read(self, size: int) -> bytes:
        while len(self.rest) - self.at < size and self._more():
            pass
        data = self.rest[self.at : self.at + size]
        self.at += len(data)
        return data


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload_col: str, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record per row below ``folder``; returns the files (``path``, ``records``).

    Of rows with equal payloads of at least ``min_bytes`` bytes the one with
    the smallest id becomes a response, the others revisit it and store no
    payload; shorter payloads are always responses. A null payload is empty, a
    null URL is left out. Rows without an id are left out; rows that repeat an id
    and payload each get a record of the same type.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("record_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).where("record_id is not null")
    rows = rows.withColumn("sha1", F.sha1("payload"))
    marks = written(rows.select("record_id", "sha1", F.octet_length("payload").alias("size")).distinct(), "warc-marks")
    firsts = marks.where(F.col("size") >= min_bytes).groupBy("sha1").agg(F.min("record_id").alias("first"))
    decided = marks.join(firsts, "sha1", "left").select(
        "record_id", "sha1", F.col("size").cast("bigint").alias("size"),
        F.when(F.col("first") < F.col("record_id"), F.col("first")).alias("refers_to"),
    )
    records = rows.join(decided, ["record_id", "sha1"]).select(
        "record_id", "url", "refers_to", "size",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        _base32(F.col("sha1")).alias("digest"), F.lit(date).alias("date"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )
    return written(records.mapInArrow(_write_archives(folder), "path string, records bigint"), "warc-files")


def _base32(sha1_hex):
    """Base32 of a hexadecimal SHA-1, five bits at a time."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(sha1_hex, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)])
    return F.translate(bits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def read_archives(files: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Chunks of every record in the archives named by ``path``, one row per chunk."""
    return files.select("path").mapInArrow(_read_archives(chunk), CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every row of ``pages`` into WARC archives, read them back and report each record."""
    pages = load_table(spark, sf_dir, "pages")
    files = write_archives(pages, "page_id", "url", "html", scratch_path(spark, "warc"))
    chunks = read_archives(files).where("is_last")
    return chunks.select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
