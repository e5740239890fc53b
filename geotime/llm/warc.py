"""WARC archives of web pages: a distributed writer and a splittable reader.

Every record is a gzip member of its own. The reader cuts files into byte ranges;
a task scans its range for the gzip magic, accepts a candidate only if its first
bytes decompress to a WARC header, and then reads record after record. It owns
the records that start inside its range, so each record is read exactly once,
wherever the cuts fall.

Large payloads that occur more than once are stored once: the page with the largest
page_id is a ``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotime.llm.common import open_folder, shuffle_partitions, with_group_totals
from geotime.session import new_work_dir

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1_000

#: Bytes of one reading task.
RANGE_BYTES = 4_000_000

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_FILES = "path string, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP head and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.append(f"X-Page-Id: {page_id}")
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(refers_to)}"]
        if refers_to is not None:
            head.append(f"X-Refers-To-Page-Id: {refers_to}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> list[tuple[str, int]]:
    """Write a record for each of ``pages`` (page_id, url, html) under ``folder``; (file, bytes) of each.

    A null html is an empty payload. Of pages that repeat the largest page_id with one
    payload, all are responses. Files of failed attempts are never listed.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only ids and digests are grouped; payloads stay where they are until they join their own id.
    large = rows.where(F.length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    totals = with_group_totals(large, "digest", F.col("page_id"), {"first": (F.max("page_id"), F.max("first"))})
    again = (totals.where(~F.col("page_id").eqNullSafe(F.col("first"))).distinct()
             .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to"), F.lit(True).alias("revisit")))
    marked = rows.join(again, (F.col("digest") == F.col("_digest")) & F.col("page_id").eqNullSafe(F.col("_id")), "left").drop("_id", "_digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        fs, root = open_folder(folder)
        name, out, size = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, data, digest, refers_to, revisit in zip(*(batch[c] for c in (
                    "page_id", "url", "payload", "digest", "refers_to", "revisit")), strict=True):
                if out is None:
                    out = fs.open_output_stream(posixpath.join(root, name), compression=None)
                size += out.write(record(page_id.as_py(), url.as_py(), data.as_py(), digest.as_py(), refers_to.as_py(),
                                         bool(revisit.as_py()), date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size]})

    return [(r["path"], r["bytes"]) for r in marked.mapInArrow(write, _FILES).collect()]


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def first_record(source, start: int, end: int) -> int | None:
    """Offset of the first record that starts in [start, end)."""
    at, size = start, source.size()
    while at < end:
        source.seek(at)
        # A record's magic may lie across the border of two chunks, and its head is needed to judge it.
        data = source.read(min(_CHUNK + 512, size - at))
        found = data.find(_MAGIC)
        while 0 <= found < min(_CHUNK, end - at):
            if _starts_record(data[found:found + 512]):
                return at + found
            found = data.find(_MAGIC, found + 1)
        at += _CHUNK
    return None


def read_records(source, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that start in [start, end) of an open archive."""
    at = first_record(source, start, end)
    if at is None:
        return
    source.seek(at)
    data = b""
    while at < end:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = data or source.read(_CHUNK)
            if not data:
                if parts:
                    raise ValueError(f"archive ends inside the record at byte {at}")
                return
            parts.append(member.decompress(data))
            at += len(data) - len(member.unused_data)
            data = member.unused_data
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORDS`` from one decompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = {k: int(fields[k]) if k in fields else None for k in ("X-Page-Id", "X-Refers-To-Page-Id")}
    return (number["X-Page-Id"], fields.get("WARC-Target-URI"), kind, number["X-Refers-To-Page-Id"], length, digest,
            payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str, files: list[tuple[str, int]], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives, with the columns of ``RECORDS``, read in byte ranges."""
    schema = spark.createDataFrame([], RECORDS).schema
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(posixpath.join(root, row["path"])) as source:
                    held = []
                    for data in read_records(source, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        held.append(parse_record(data))
                        if len(held) == 500:
                            yield _batch(held)
                            held = []
                if held:
                    yield _batch(held)

    listed = spark.createDataFrame(files, _FILES)
    ranges = listed.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))).alias("start"))
    return ranges.repartition(max(len(files), shuffle_partitions(spark))).mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [c.split()[0] for c in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and list the records as read back.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type and refers_to.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    records = read_archives(pages.sparkSession, folder, write_archives(pages, folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
