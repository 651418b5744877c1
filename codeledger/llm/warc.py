"""WARC archives of captured pages: writing them, and joining their records to one row a capture.

A capture is a transaction of three records: the response (or, for a payload that
the archive has already, a revisit), the request and metadata; the latter two
name the first as concurrent. Spark's text writer writes the records, each a row,
so archives go through its commit protocol to any store that Spark can reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.llm.texts import slices

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records, before compression, after which an archive file ends. Readers take a whole file at once.
FILE_BYTES = 128 << 20

RECORD_FIELDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, page_id string, "
    "payload_digest string, payload_bytes long, payload_intact boolean, payload binary"
)


def record_id(page_id: str | None, digest: str) -> str:
    """The id of a page's response or revisit record. Repeated rows have the same id."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def record(kind: str, own_id: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record but for its last newline."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{own_id}>", "WARC-Date": date} | fields | {"Content-Length": str(len(block))}
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r"


def _uri(url: str | None) -> str:
    """A URL fit for a header line: white space and control characters escaped, a missing one named so."""
    return re.sub(r"[\x00-\x20\x7f-\x9f  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "urn:unknown")


def capture_records(page_id: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> list[bytes]:
    """The three records of a page. ``original``: the page that holds this payload, if it is another."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    own, uri = record_id(page_id, digest), _uri(url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if original is None:
        first = record("response", own, date, about, http + payload)
    else:
        first = record("revisit", own, date, about | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_id(original, digest)}>"}, http)
    beside = {"WARC-Concurrent-To": f"<{own}>", "WARC-Target-URI": uri}
    asked = record("request", uuid.uuid5(uuid.NAMESPACE_URL, own + "request").urn, date, beside | {"Content-Type": "application/http;msgtype=request"}, f"GET {uri} HTTP/1.1\r\n\r\n".encode())
    note = f"page-id: {page_id}\r\n".encode() if page_id is not None else b""
    told = record("metadata", uuid.uuid5(uuid.NAMESPACE_URL, own + "metadata").urn, date, beside | {"Content-Type": "application/warc-fields"}, note)
    return [asked, first, told]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", file_bytes: int = FILE_BYTES) -> str:
    """Write every page to gzipped WARC files in the new folder ``path``; a null payload is an empty one.

    Of pages with equal payloads, that with the largest id has the response and the
    others revisit it. Pages without an id revisit too, unless no page with that
    payload has one; then all of them have responses. A file ends once it has
    ``file_bytes`` of records, and never inside a capture.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    holders = rows.groupBy("sha").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    original = F.when(~F.col("page_id").eqNullSafe(F.coalesce("holder", "page_id")), F.col("holder")).cast("string")
    rows = rows.join(holders, "sha", "left").select(F.col("page_id").cast("string"), "url", "payload", original.alias("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        for batch in slices(batches, 8):
            made, archive = [], []
            for row in batch.to_pylist():
                own = capture_records(row["page_id"], row["url"], row["payload"], row["original"], date)
                made += own
                archive += [size // file_bytes] * len(own)
                size += sum(map(len, own))
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), pa.array(archive, pa.int64())], ["record", "archive"])

    records = rows.mapInArrow(run, "record binary, archive long").select(F.col("record").cast("string"), "archive")
    records.write.option("compression", "gzip").partitionBy("archive").text(path)
    return path


def unzipped(content: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The plain bytes of an archive, in pieces; gzip members one after the other, or no gzip at all."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    view, at = memoryview(content), 0
    while at < len(view):
        member = zlib.decompressobj(31)
        while not member.eof and at < len(view):
            part = view[at : at + size]
            yield member.decompress(part)
            at += len(part) - len(member.unused_data)


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; memory holds about a record at a time."""
    data = bytearray()
    for piece in pieces:
        data += piece
        at = 0
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            lines = data[at:end].decode("utf-8", "replace").split("\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
            start = end + 4
            stop = start + int(fields["content-length"])
            if stop + 4 > len(data):
                break
            yield fields, bytes(data[start:stop])
            at = stop + 4
        del data[:at]
    if data.strip():
        raise ValueError("the archive ends inside a record")


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for each record of the archives below ``path``, with its payload if that is asked for.

    A revisit has no payload of its own; its size is the one that the HTTP headers
    name. ``payload_intact`` compares a response's payload with its digest.
    """

    def value(text: str | None) -> str | None:
        return text.strip("<>") if text else None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        kind, digest = fields["warc-type"], (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None
        size = intact = payload = page = None
        if kind in ("response", "revisit"):
            head, _, body = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
            if kind == "response":
                intact = len(body) == size and base64.b32encode(hashlib.sha1(body).digest()).decode() == digest
                payload = body if with_payload else None
        elif kind == "metadata" and (found := re.search(rb"(?m)^page-id: (.*?)\r?$", block)):
            page = found[1].decode()
        return value(fields["warc-record-id"]), kind, value(fields.get("warc-concurrent-to")), value(fields.get("warc-refers-to")), fields.get("warc-target-uri"), page, digest, size, intact, payload

    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    kinds = pa.schema([(n, {"payload_bytes": pa.int64(), "payload_intact": pa.bool_(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for fields, block in parse_records(unzipped(content.as_py())):
                    rows.append(row(fields, block))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.types, strict=True)], schema=kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.types, strict=True)], schema=kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_FIELDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with the request and metadata that name it as concurrent.

    A capture without one of them has null there. Records that are repeated, id and
    all, are joined once, so captures keep their number.
    """
    first = records.where(F.col("record_type").isin("response", "revisit"))
    first = first.select("record_id", F.struct("record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload_intact", "payload").alias("response"))
    for kind in ("request", "metadata"):
        beside = records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
        first = first.join(beside.agg(F.min(F.struct("record_id", "target_uri", "page_id")).alias(kind)), "record_id", "left")
    return first
