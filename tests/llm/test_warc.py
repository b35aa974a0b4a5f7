"""Tests for WARC I/O. All pages and archives are synthetic; some are intentionally corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest

from tests.builders import create_df, rows, write_parquet
from tests.llm.corpus import random_text, read_sample_rows, with_conflicting_columns
from wingbeat.llm import queries, warc
from wingbeat.llm.captures import assemble_captures, with_originals

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
NESTED_WARC_RECORD = (
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
)
EDGE_CASE_PAGES = [
    (9, "http://a.example/copy", "<p>é</p>"),
    (4, "http://a.example/first", "<p>é</p>"),
    (5, None, None),
    (6, "", ""),
    (
        7,
        "http://a.example/ü ?\r\nWARC-Type: forged",
        f"\r\n\r\n\r\n{NESTED_WARC_RECORD}\0\r\n",
    ),
    (8, "http://a.example/twice", "﻿twice\r"),
    (8, "http://a.example/twice", "﻿twice\r"),
    (-1, "http://a.example/long", random_text(1, 1000) * 1000),
]


def expected_captures(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(set(pages)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_archived_captures(spark, data_dir):
    captures = rows(queries.archived_pages(spark, str(data_dir)))
    assert all(row[-1] for row in captures)
    return [row[:5] for row in captures]


def test_sample_pages_round_trip(spark, sample_dir):
    assert read_archived_captures(spark, sample_dir) == list(
        expected_captures(read_sample_rows(sample_dir, "pages", *PAGE_SCHEMA))
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []])
def test_edge_cases_and_empty_input_round_trip(spark, tmp_path, pages):
    write_parquet(tmp_path / "pages.parquet", PAGE_SCHEMA, pages)
    assert read_archived_captures(spark, tmp_path) == list(expected_captures(pages))


def test_skewed_payloads_round_trip(spark, tmp_path, as_if_large):
    pages = [
        (n, f"http://a.example/{n}", random_text(n if n % 3 else 0, 5))
        for n in range(90)
    ]
    write_parquet(tmp_path / "pages.parquet", PAGE_SCHEMA, pages)
    assert read_archived_captures(spark, tmp_path) == list(expected_captures(pages))


def test_small_payloads_skip_dedup_and_revisits_resolve_to_originals(spark, tmp_path):
    pages = [
        (1, "u", "ab"),
        (2, "v", "ab"),
        (3, "w", "abc"),
        (4, "x", "abc"),
        (None, "y", "abc"),
    ]
    path = str(tmp_path / "out")
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)),
        path,
        min_revisit_bytes=3,
    )
    captures_df = with_originals(assemble_captures(warc.read_records(spark, path)))
    assert rows(
        captures_df.select(
            "target_uri", "response.payload", "original.response.payload"
        )
    ) == [
        ("u", b"ab", None),
        ("v", b"ab", None),
        ("w", b"abc", None),
        ("x", b"", b"abc"),
        ("y", b"abc", None),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGE_SCHEMA, pages), path)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    warc.write_archives(
        create_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES[:5]), str(tmp_path / "out")
    )
    type_counts = Counter()
    for file in (tmp_path / "out").glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(data).partition(b"\r\n\r\n")
            fields = dict(re.findall(rb"\r\n([\w-]+): ([^\r]*)", header))
            assert decompressor.eof and header.startswith(b"WARC/1.1\r\n")
            assert block[int(fields[b"Content-Length"]) :] == b"\r\n\r\n"
            type_counts[fields[b"WARC-Type"].decode()] += 1
            data = decompressor.unused_data
    assert type_counts == {"response": 3, "revisit": 2, "request": 5, "metadata": 5}


def make_warc_record(record_type, record_id, *concurrent_ids, block=b"body", extra=""):
    links = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def assemble_from_files(spark, archive_dir, *files):
    for file_index, records in enumerate(files):
        (archive_dir / f"{file_index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    captures_df = assemble_captures(warc.read_records(spark, str(archive_dir)))
    record_columns = (
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    )
    return rows(captures_df.select("capture_id", *record_columns, "intact"))


def test_links_resolve_bidirectionally_and_transitively_across_files(spark, tmp_path):
    first_file = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "ask1"),
        make_warc_record("metadata", "note1", "ask1"),
        make_warc_record("metadata", "note2", "note1"),
        make_warc_record("response", "b"),
        make_warc_record("request", "lost", "missing"),
    ]
    second_file = [
        make_warc_record("response", "a", "ask1"),
        make_warc_record("request", "ask2", "b"),
        make_warc_record("request", "ask2", "b"),
        make_warc_record("metadata", "both", "b", "a"),
        make_warc_record("resource", "c"),
    ]
    assert assemble_from_files(spark, tmp_path, first_file, second_file) == [
        ("<a>", "response", ["<ask1>"], ["<both>", "<note1>", "<note2>"], True),
        ("<b>", "response", ["<ask2>"], [], True),
        ("<c>", "resource", [], [], True),
        ("<lost>", None, ["<lost>"], [], True),
    ]


def test_corrupt_records_are_flagged_without_affecting_valid_records(spark, tmp_path):
    records = [
        make_warc_record(
            "response", "a", extra=f"WARC-Block-Digest: sha1:{'A' * 32}\r\n"
        ),
        b"stray bytes",
        make_warc_record("response", "b"),
        make_warc_record("response", "c", block=b"cut short" * 9)[:-40],
    ]
    assert [row[-1] for row in assemble_from_files(spark, tmp_path, records)] == [
        False,
        True,
        False,
    ]
