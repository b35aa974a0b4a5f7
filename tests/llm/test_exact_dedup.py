from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from tests.builders import rows
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from wingbeat.llm import exact_dedup, queries, queries_sql

EDGE_CASE_DOCS = [
    (1, "a b"),
    (2, "a \t\r\n\x0b\x0c b"),
    (3, " a b"),
    (4, "A b"),
    (5, "a b"),
    (6, None),
    (7, ""),
    (8, " "),
    (9, "\n\n"),
    (10, "twice"),
    (10, "twice"),
    (10, "same id, other text"),
    (None, "a b"),
    (None, "no id"),
    (-3, "a\0b"),
]


def brute_force_duplicates(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def assert_matches_brute_force(spark, records, **dedup_kwargs):
    actual = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, records).repartition(3), **dedup_kwargs
    )
    assert Counter(rows(actual)) == Counter(brute_force_duplicates(records))


def test_sample_documents_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    actual = queries.exact_copies(spark, sample_dir).toArrow()
    assert assert_matches_sql(actual, connection, queries_sql.EXACT_COPIES) > 0


@pytest.mark.parametrize("records", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows_and_empty_input(spark, records):
    assert_matches_brute_force(spark, records)


def test_distinguishes_long_texts_that_differ_only_at_the_end(spark):
    long_text = random_text(1, 1000) * 600
    assert_matches_brute_force(
        spark, [(1, long_text + "x"), (2, long_text + "y"), (3, long_text + "x")]
    )


@pytest.mark.parametrize("hash_bits", [1, 4])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bits):
    records = [
        (doc_id, random_text(doc_id % 70, 5)) for doc_id in range(200)
    ] + EDGE_CASE_DOCS
    assert_matches_brute_force(spark, records, bucket_bytes=500, hash_bits=hash_bits)


def test_handles_hot_key_spanning_overflow_pages(spark, as_if_large):
    records = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 8)) for doc_id in range(600)
    ]
    assert_matches_brute_force(spark, records + records[:2], bucket_bytes=1000)


@pytest.mark.parametrize("bucket_bytes", [None, 40])
def test_dedup_keeps_one_row_per_text_with_all_columns(spark, bucket_bytes):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCS).repartition(3)
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs, bucket_bytes)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in rows(deduplicated)] == [
        None,
        -3,
        1,
        3,
        4,
        5,
        6,
        8,
        10,
        10,
    ]
    assert {row[2:] for row in rows(deduplicated)} == {tuple(CONFLICTING_COLUMNS)}
