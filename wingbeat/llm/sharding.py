"""Sharding by extendible hashing: each shard is named after the hash prefix its ids share.

A bucket is split on the next hash bit only when it exceeds the byte limit, so corpus growth never
moves documents out of a shard that is within the limit. The directory maps any id to its shard.

Row size is the UTF-8 byte length of the text, or 0 for null. Rows with the same id, including null,
share a bucket; if they exceed the limit, they are split into numbered overflow shards. A shard only
exceeds the limit when a single text does, and that text gets its own shard. Duplicate rows and all
columns are preserved. If the input has a ``shard`` column, the partition column is named
``shard_``. Empty input produces no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.llm.extendible import (
    HASH_BITS,
    BucketDirectory,
    build_directory,
    hash_key,
    materialize_row_sizes,
)
from wingbeat.operators.ordering import SortedRows
from wingbeat.sources import filesystem
from wingbeat.workspace import materialize

SHARD_BYTES = 64 << 20
_BUCKET_NAME_EXPR = "concat('b', substr(bin(bucket), 2))"


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to ``path/shards`` and their index to ``path/directory``.

    Returns ``doc_id``, ``shard``, ``depth`` and ``n_bytes`` for each row, read back from the files.
    """
    spark = docs.sparkSession
    filesystem.require_paths_absent(spark, path)
    assigned_df, directory, n_partitions = _assign_shards(docs, max_bytes)
    partition_col = "shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col += "_"
    repartitioned_df = assigned_df.repartitionById(n_partitions, "task")
    output_df = repartitioned_df.select("row.*", F.col("shard").alias(partition_col))
    output_df.write.partitionBy(partition_col).parquet(
        f"{path}/shards", compression="zstd"
    )
    directory.slots().selectExpr("*", f"{_BUCKET_NAME_EXPR} AS name").write.parquet(
        f"{path}/directory"
    )
    written_df = spark.read.schema(output_df.schema).parquet(f"{path}/shards")
    return written_df.select(
        "doc_id",
        F.col(partition_col).alias("shard"),
        (F.length(F.substring_index(partition_col, ".", 1)) - 1).alias("depth"),
        _text_size_bytes().alias("n_bytes"),
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Read the rows for ``doc_id``, scanning only the bucket it hashes to."""
    matches_prefix = F.expr(f"shiftright(key, {HASH_BITS} - depth) = bucket")
    directory_df = spark.read.parquet(f"{path}/directory").withColumn(
        "key", _shard_key(F.lit(doc_id))
    )
    entry = directory_df.filter(matches_prefix).first()
    shards_df = spark.read.parquet(f"{path}/shards")
    partition_col = shards_df.columns[-1]
    in_bucket = F.substring_index(partition_col, ".", 1) == (
        entry["name"] if entry else None
    )
    return shards_df.filter(in_bucket & (F.col("doc_id") == doc_id)).drop(partition_col)


def _shard_key(doc_id: Column) -> Column:
    return hash_key(doc_id.cast("bigint"))


def _text_size_bytes() -> Column:
    return F.expr("bigint(coalesce(octet_length(text), 0))")


def _assign_shards(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, BucketDirectory, int]:
    """Assign each ``row`` a ``shard`` name and the partition id (``task``) that writes it.

    Also returns the bucket directory and partition count. A bucket's partition id is its first
    directory slot, because hash partitioning by name would spread shards unevenly across tasks.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        _shard_key(F.col("doc_id")).alias("key"),
        _text_size_bytes().alias("n_bytes"),
    )
    directory = build_directory(*materialize_row_sizes(keyed_df), max_bytes)
    bucketed_df = directory.locate(keyed_df).withColumn(
        "shard", F.expr(_BUCKET_NAME_EXPR)
    )
    first_key_expr = f"shiftleft(bucket, {HASH_BITS} - depth)"
    task_expr = (
        f"int(shiftright({first_key_expr}, {HASH_BITS - directory.slot_bits})) AS task"
    )
    assigned_df = bucketed_df.filter(~directory.is_overflowing()).selectExpr(
        "row", "shard", task_expr
    )
    n_partitions = 2**directory.slot_bits
    if directory.overflows:
        overflow_df = _split_oversized_buckets(
            bucketed_df.filter(directory.is_overflowing()), max_bytes
        )
        assigned_df = assigned_df.unionByName(
            overflow_df.withColumn("task", F.hash("shard"))
        )
        n_partitions = max(
            n_partitions,
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    return assigned_df, directory, n_partitions


def _split_oversized_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split each bucket by cumulative byte offset, starting a new shard every ``max_bytes / 2``.

    Rows up to half the limit then fit at any start offset. A larger row reserves two half-limit
    intervals and is assigned to the second, in which no other row starts.
    """
    half_limit = (max_bytes + 1) // 2
    sized_df = df.selectExpr(
        "row",
        "shard",
        f"IF(n_bytes > {half_limit}, {2 * half_limit}, n_bytes) AS room",
        "monotonically_increasing_id() AS serial",
    )
    offsets_df = SortedRows(materialize(sized_df), ["shard"], ["serial"]).with_offsets(
        "room", "start"
    )
    return offsets_df.selectExpr(
        "row",
        f"concat(shard, '.', start DIV {half_limit} + int(room > {half_limit})) AS shard",
    )
