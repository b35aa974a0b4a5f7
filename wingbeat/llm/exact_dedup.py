"""Exact deduplication using an extendible hash index on shared storage, in pure Spark SQL.

Texts are compared byte for byte after collapsing each run of ASCII whitespace to a single space.
The first scan sizes the bucket directory. The second shuffles rows by bucket (a key range). Each
task chains texts with the same hash key, compares their bytes and writes its partition of the
index, so hash collisions never merge distinct texts. A hot key that exceeds the bucket capacity is
salted across overflow pages, and only one copy of each text per page is shuffled again to merge.

Null text is treated as empty. Exactly one row per duplicate group is kept, even for identical rows:
the one with the smallest ``doc_id``, nulls last. Long texts are compared in full. Other columns do
not affect the result, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.llm.extendible import (
    HASH_BITS,
    BucketDirectory,
    build_directory,
    hash_key,
    materialize_row_sizes,
)
from wingbeat.operators.skew import broadcast_if_small, lookup_join
from wingbeat.workspace import materialize_with_count, materialize

# Matches any whitespace run except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_ENTRY_BYTES = 32
_BUCKETS_PER_TASK = 4
_MIN_BUCKET_BYTES = 1 << 18
_CHAIN_POSITION_COLUMNS = ["key", "page", "link"]


def normalize_text(text: Column) -> Column:
    """Collapse ASCII whitespace runs to a single space and replace null with an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``bucket_bytes`` defaults to a quarter of the average text size per shuffle partition. Neither
    it nor ``hash_bits`` affects the result.
    """
    entries, directory = _build_hash_chains(
        docs.select("doc_id", "text"), bucket_bytes, hash_bits
    )
    entries = entries.withColumn("text_sha256", F.sha2("body", 256)).drop("row")
    return _materialize_index(entries, directory).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None
) -> DataFrame:
    """Deduplicate ``docs`` by normalized text. Index entries carry full rows to avoid a join back."""
    entries, directory = _build_hash_chains(docs, bucket_bytes, HASH_BITS)
    return (
        _materialize_index(entries.filter("kept"), directory)
        .filter("kept")
        .select("row.*")
    )


def _build_hash_chains(
    docs: DataFrame, bucket_bytes: int | None, hash_bits: int
) -> tuple[DataFrame, BucketDirectory]:
    """Assign each ``row`` its hash chain position (``link``) and flag duplicates within each page."""
    normalized_text = normalize_text(F.col("text"))
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        hash_key(normalized_text, hash_bits).alias("key"),
        F.expr(f"coalesce(octet_length(text), 0) + {_ENTRY_BYTES}L AS n_bytes"),
    )
    sizes, total_bytes = materialize_row_sizes(rows)
    if bucket_bytes is None:
        n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_bytes = max(
            total_bytes // (n_tasks * _BUCKETS_PER_TASK), _MIN_BUCKET_BYTES
        )
    directory = build_directory(sizes, total_bytes, bucket_bytes)

    salt_expr = f"pmod(xxhash64(doc_id, spark_partition_id()), ceil(bucket_bytes / {bucket_bytes}))"
    partitioned = (
        directory.locate(rows)
        .withColumns(
            {"page": F.expr(salt_expr), "overflowing": directory.is_overflowing()}
        )
        .select("row", "doc_id", "bucket", "page", "overflowing", "key")
        .repartition("bucket", "page")
        .withColumn("body", normalize_text(F.col("row.text")))
    )
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("body")
    group_window = Window.partitionBy("bucket", "page", "key", "body").orderBy(
        F.asc_nulls_last("doc_id")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = partitioned.select(
        "*",
        F.min("doc_id").over(full_group_window).alias("keep_id"),
        F.count("*").over(full_group_window).alias("group_size"),
        (F.row_number().over(group_window) == 1).alias("kept"),
    )
    return entries.withColumn("link", F.dense_rank().over(chain_window)), directory


def _materialize_index(entries: DataFrame, directory: BucketDirectory) -> DataFrame:
    """Write the index to shared storage and merge duplicate groups that span overflow pages."""
    index = materialize(
        entries.withColumn("body", F.expr("IF(overflowing AND kept, body, NULL)"))
    )
    if not directory.overflows:
        return index
    page_representatives = index.filter("overflowing AND kept")
    groups = page_representatives.groupBy("key", "body").agg(
        F.expr("min(keep_id) AS overall_id"),
        F.expr("sum(group_size) AS overall_size"),
        F.expr("min_by(page, struct(keep_id IS NULL, keep_id, page)) AS kept_page"),
    )
    group_lookup, n_lookup_rows = materialize_with_count(
        lookup_join(
            page_representatives.select(*_CHAIN_POSITION_COLUMNS, "body"),
            groups,
            ["key", "body"],
        ).drop("body")
    )
    return index.join(
        broadcast_if_small(group_lookup, n_lookup_rows), _CHAIN_POSITION_COLUMNS, "left"
    ).withColumns(
        {
            "keep_id": F.coalesce("overall_id", "keep_id"),
            "group_size": F.coalesce("overall_size", "group_size"),
            "kept": F.expr("kept AND page = coalesce(kept_page, page)"),
        }
    )
