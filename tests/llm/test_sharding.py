from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import create_df, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    with_conflicting_columns,
)
from wingbeat.llm import extendible, sharding
from wingbeat.llm.extendible import HASH_BITS


def split_buckets_recursively(sizes, capacity, bucket=1, depth=0):
    """Recursively split buckets that exceed capacity and yield the non-empty leaf buckets."""
    n_bytes = sum(size for _, size in sizes)
    if n_bytes > capacity and len({key for key, _ in sizes}) > 1:
        for child in (2 * bucket, 2 * bucket + 1):
            child_sizes = [
                row for row in sizes if row[0] >> (HASH_BITS - depth - 1) == child
            ]
            yield from split_buckets_recursively(
                child_sizes, capacity, child, depth + 1
            )
    elif sizes:
        yield bucket, depth, len(sizes), n_bytes


def test_directory_matches_recursive_bucket_splitting(spark):
    rng = random.Random(3)
    sentinel_bit = 1 << HASH_BITS
    sizes = [
        (sentinel_bit | rng.getrandbits(HASH_BITS), rng.randrange(60))
        for _ in range(300)
    ]
    sizes += [
        (sentinel_bit | 6, 70),
        (sentinel_bit | 7, 70),
        (sentinel_bit | 1 << 40, 90),
        (sentinel_bit | 1 << 40, 90),
    ]
    keyed_df = create_df(spark, {"key": "bigint", "n_bytes": "bigint"}, sizes)
    directory = extendible.build_directory(
        *extendible.materialize_row_sizes(keyed_df), capacity=100
    )

    expected = sorted(split_buckets_recursively(sizes, 100))
    assert rows(directory.buckets) == expected
    assert (directory.global_depth, directory.overflows) == (HASH_BITS, True)
    bucket_counts_df = directory.locate(keyed_df).groupBy("bucket").count()
    assert rows(bucket_counts_df) == [
        (bucket, n_rows) for bucket, _, n_rows, _ in expected
    ]


def make_numbered_texts(n_rows):
    return [(doc_id, "é" * (doc_id % 40)) for doc_id in range(n_rows)]


def get_sizes_by_shard(assignments_df):
    sizes = defaultdict(list)
    for row in assignments_df.collect():
        sizes[row.shard].append(row.n_bytes)
    return sizes


def test_each_shard_is_one_file_within_size_limit(spark, tmp_path):
    path = tmp_path / "out"
    assignments_df = sharding.write_shards(
        create_documents_df(spark, make_numbered_texts(400)), str(path), 1500
    )
    sizes = get_sizes_by_shard(assignments_df)
    assert rows(assignments_df.select("doc_id", "n_bytes")) == [
        (n, 2 * (n % 40)) for n in range(400)
    ]
    assert max(map(sum, sizes.values())) <= 1500
    file_counts = Counter(file.parent.name for file in path.glob("shards/*/*.parquet"))
    assert file_counts == {f"shard={name}": 1 for name in sizes}
    assert rows(sharding.read_document(spark, str(path), 43)) == [(43, "ééé")]
    assert rows(sharding.read_document(spark, str(path), 400)) == []


def test_adding_documents_only_splits_existing_shards(spark, tmp_path):
    def assign_shards(n_rows):
        docs = create_documents_df(spark, make_numbered_texts(n_rows))
        assignments_df = sharding.write_shards(docs, str(tmp_path / str(n_rows)), 1500)
        return dict(assignments_df.select("doc_id", "shard").collect())

    before = assign_shards(250)
    after = assign_shards(330)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_overflow_shards_respect_size_limit_except_for_oversized_rows(
    spark, tmp_path, as_if_large
):
    records = [(7, "x" * (n % 70)) for n in range(90)] + [(None, "y" * 30)] * 9
    records += [(1, None), (2, ""), (3, "z" * 1_000_000)]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    sizes = get_sizes_by_shard(sharding.write_shards(docs, str(tmp_path / "out"), 100))
    assert [row_sizes for row_sizes in sizes.values() if sum(row_sizes) > 100] == [
        [1_000_000]
    ]
    stored_df = spark.read.parquet(str(tmp_path / "out" / "shards")).drop("shard_")
    assert Counter(rows(stored_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in records
    )


def test_empty_input_produces_no_shards_and_existing_output_is_rejected(
    spark, tmp_path
):
    docs = create_documents_df(spark, [])
    path = str(tmp_path / "out")
    assert rows(sharding.write_shards(docs, path)) == []
    with pytest.raises(FileExistsError):
        sharding.write_shards(docs, path)
