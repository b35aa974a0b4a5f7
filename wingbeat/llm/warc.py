"""Write pages as ``.warc.gz`` archives, and read such archives into a DataFrame of records.

Both directions stream through Spark's built-in text source, so they work on any file system Spark
supports, a failed task leaves no partial file, and no task holds a whole archive in memory.
"""

from __future__ import annotations

import gzip
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.llm import warc_format
from wingbeat.llm.tasks import ColumnBatch, map_batches, map_partitions
from wingbeat.llm.warc_format import (
    BLANK_LINE,
    base32_sha1,
    format_fields,
    format_record,
)
from wingbeat.operators.skew import lookup_join
from wingbeat.sources import filesystem
from wingbeat.workspace import materialize_with_count

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string,"
    " concurrent_to array<string>, refers_to string, start_line string,"
    " fields map<string, string>, payload binary, payload_bytes long, payload_digest string,"
    " intact boolean"
)
_URL = re.compile(r"(?:\w+://)?([^/?#]*)([^#]*)")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")
_RESPONSE_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 1 << 22
_RECORD_OVERHEAD = 512


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC capture in a new directory.

    A capture is a response record plus concurrent request and metadata records. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` is the
    response, and the others are revisit records that refer to it and omit the payload.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``.
    A page with a null id is always a response. Duplicate rows produce duplicate records with the
    same ids. Long pages are not split, other columns are ignored, and empty input gives no records.
    """
    spark = pages.sparkSession
    filesystem.require_paths_absent(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("content", F.expr("unhex(sha2(payload, 256))"))
    originals, n_originals = materialize_with_count(
        hashed_pages.filter(
            f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes:d}"
        )
        .groupBy("content")
        .agg(
            F.expr("min(struct(page_id, url)) AS original"),
            F.expr("count(*) AS n_pages"),
        )
        .filter("n_pages > 1")
        .drop("n_pages")
    )

    def compress_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        yield {
            "line": [
                _compress_records(_build_capture_records(date, **page))
                for page in batch.to_pylist()
            ]
        }

    pages_with_originals = lookup_join(
        hashed_pages, originals, ["content"], "left", n_originals
    )
    lines = map_batches(pages_with_originals, compress_batch, "line binary")
    lines.selectExpr("string(line)").write.text(path, compression="none", lineSep="\0")
    for name in filesystem.list_names(spark, path):
        if name.endswith(".txt"):
            filesystem.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('txt')}warc.gz"
            )


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.gz`` archives at ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``start_line`` and ``fields`` hold an HTTP message's start line and headers, or the fields of a
    metadata block. The payload size and digest are computed from the bytes read. Records that are
    truncated or fail the block digest check are still returned, with ``intact`` set to false.
    """
    paragraphs = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.gz"
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows, n_bytes = [], 0
        for file, record in _iter_records_by_file(batches):
            rows.append(_record_to_row(file, record, with_payloads))
            n_bytes += len(record.block) + _RECORD_OVERHEAD
            if n_bytes >= _BATCH_BYTES:
                yield _columns(rows)
                rows, n_bytes = [], 0
        if rows:
            yield _columns(rows)

    # Gzip is not splittable, so one task reads all of a file's paragraphs, in order.
    file_paragraphs = paragraphs.selectExpr("_metadata.file_path", "binary(value)")
    return map_partitions(file_paragraphs, parse_partition, RECORD_SCHEMA)


def _build_capture_records(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original: dict | None,
) -> Iterator[bytes]:
    """Yield a page's response (or revisit), request and metadata records."""
    target_uri = _encode_target_uri(url)
    response_id = _record_id("response", content, page_id, url)

    def build_header(kind: str, content_type: str) -> dict[str, object]:
        is_primary = kind in ("response", "revisit")
        return {
            "WARC-Type": kind,
            "WARC-Record-ID": (
                response_id if is_primary else _record_id(kind, content, page_id, url)
            ),
            "WARC-Concurrent-To": None if is_primary else response_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "Content-Type": content_type,
        }

    block = _RESPONSE_HEAD.format(len(payload)).encode() + BLANK_LINE
    extra_fields = {"WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}"}
    if page_id is None or original in (None, {"page_id": page_id, "url": url}):
        kind, block = "response", block + payload
    else:
        kind = "revisit"
        extra_fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        extra_fields["WARC-Refers-To"] = _record_id("response", content, **original)
        extra_fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        extra_fields["WARC-Refers-To-Date"] = date
    yield format_record(
        build_header(kind, "application/http; msgtype=response") | extra_fields, block
    )

    host, resource = _URL.match(target_uri).groups()
    request = f"GET {resource or '/'} HTTP/1.1\r\nHost: {host}".encode() + BLANK_LINE
    yield format_record(
        build_header("request", "application/http; msgtype=request"), request
    )
    metadata = format_fields({"page-id": page_id})
    yield format_record(build_header("metadata", "application/warc-fields"), metadata)


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(kind: str, content: bytes, page_id: int | None, url: str | None) -> str:
    """Derive a deterministic id, so revisits can refer to responses and reruns get the same ids."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((kind, content.hex(), page_id, url))).urn}>"


def _compress_records(records: Iterator[bytes]) -> bytes:
    """Compress each record as a separate gzip member, omitting the output's final zero byte.

    The text writer appends that byte as its line separator. A member ends with the high byte of
    its uncompressed length, which is zero for the short metadata record.
    """
    members = b"".join(
        gzip.compress(record, compresslevel=6, mtime=0) for record in records
    )
    if members[-1]:
        members += gzip.compress(b"", mtime=0)
    return members[:-1]


def _iter_records_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, warc_format.Record]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    for file, paragraphs in groupby(rows, itemgetter(0)):
        for record in warc_format.parse_records(map(itemgetter(1), paragraphs)):
            yield file, record


def _record_to_row(
    file: str, record: warc_format.Record, with_payload: bool
) -> dict[str, object]:
    content_type = (record.field("content-type") or "").lower()
    start_line = b""
    field_lines = b""
    payload = record.block
    if content_type.startswith("application/http"):
        head, _, payload = record.block.partition(BLANK_LINE)
        start_line, _, field_lines = head.partition(b"\r\n")
    elif content_type.startswith("application/warc-fields"):
        field_lines = record.block
    fields = warc_format.parse_fields(field_lines)
    declared_digest = _BASE32_SHA1.fullmatch(record.field("warc-block-digest") or "")
    return {
        "file": file,
        "record_id": record.field("warc-record-id"),
        "record_type": record.field("warc-type"),
        "target_uri": record.field("warc-target-uri"),
        "date": record.field("warc-date"),
        "concurrent_to": record.fields.get("warc-concurrent-to", []),
        "refers_to": record.field("warc-refers-to"),
        "start_line": start_line.decode(errors="replace") or None,
        "fields": [(name, ", ".join(values)) for name, values in fields.items()],
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": base32_sha1(payload),
        "intact": record.complete
        and (not declared_digest or declared_digest[1] == base32_sha1(record.block)),
    }


def _columns(rows: list[dict[str, object]]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in rows[0]}
