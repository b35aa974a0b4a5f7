"""Extendible hashing (Fagin et al., 1979), computed with aggregations instead of insertions.

A key is a leading 1 bit followed by 62 hash bits. A bucket id is a key truncated to ``depth`` hash
bits, so the id also encodes the depth, and bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize

HASH_BITS = 62
# Extra first-pass depth beyond what uniform keys would need, so one pass is usually enough.
_SPARE_BITS = 3
_BITS_PER_PASS = 16
# About 150 MB as a hash table, and enough for 100 TB in buckets of 64 MB.
_MAX_BROADCAST_SLOTS = 1 << 22


def hash_key(value: Column, bits: int = HASH_BITS) -> Column:
    """Hash a value to a key. Using fewer ``bits`` zeroes the low bits and increases collisions."""
    hash_prefix = F.shiftrightunsigned(F.xxhash64(value), 64 - bits)
    return F.shiftleft(hash_prefix, HASH_BITS - bits).bitwiseOR(1 << HASH_BITS)


@dataclass(frozen=True)
class BucketDirectory:
    """Directory of non-empty ``buckets``: ``bucket``, ``depth``, ``bucket_rows``, ``bucket_bytes``.

    A bucket exceeds ``capacity`` only if all its rows share one key, so it cannot be split.
    ``overflows`` is true if any such bucket has more than one row.
    """

    buckets: DataFrame
    capacity: int
    n_buckets: int
    global_depth: int
    overflows: bool

    @property
    def slot_bits(self) -> int:
        """Number of bits in a slot index: the global depth, capped at two slots per bucket."""
        return min(self.global_depth, self.n_buckets.bit_length())

    def slots(self) -> DataFrame:
        """Map each ``slot`` to its bucket. Buckets deeper than ``slot_bits`` can share a slot."""
        depth_gap = f"{self.slot_bits} - depth"
        covered_slots = f"sequence(shiftleft(bucket, {depth_gap}), shiftleft(bucket + 1, {depth_gap}) - 1)"
        ancestor_slot = f"array(shiftright(bucket, depth - {self.slot_bits}))"
        return self.buckets.selectExpr(
            f"explode(IF({depth_gap} >= 0, {covered_slots}, {ancestor_slot})) AS slot",
            "*",
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Join each row to its bucket's metadata on the leading bits of ``key``."""
        rows = rows.withColumn("slot", F.shiftright("key", HASH_BITS - self.slot_bits))
        if 2**self.slot_bits + self.n_buckets <= _MAX_BROADCAST_SLOTS:
            joined = rows.join(F.broadcast(self.slots()), "slot")
        else:
            joined = lookup_join(rows, self.slots(), ["slot"])
        return joined.filter(f"shiftright(key, {HASH_BITS} - depth) = bucket").drop(
            "slot"
        )

    def is_overflowing(self) -> Column:
        """Return a predicate on ``locate`` output that matches oversized, multi-row buckets."""
        return F.expr(f"bucket_bytes > {self.capacity} AND bucket_rows > 1")


def materialize_row_sizes(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the columns needed for splitting (``key``, ``n_bytes``) and total the bytes."""
    sizes = materialize(rows.select("key", "n_bytes"))
    return sizes, sizes.select(F.sum("n_bytes")).first()[0] or 0


def build_directory(
    sizes: DataFrame, total_bytes: int, capacity: int
) -> BucketDirectory:
    """Build a directory from one bucket, splitting any over ``capacity`` on the next hash bit.

    Each pass resolves several levels at once. Only rows in buckets that still need splitting at
    its deepest level are processed in the next pass.
    """
    if capacity < 1:
        raise ValueError("a bucket must hold at least one byte")
    min_depth = 0
    max_depth = (total_bytes // capacity).bit_length() + _SPARE_BITS
    final_leaves, n_buckets, overflows = [], 0, False
    while True:
        max_depth = min(max_depth, HASH_BITS)
        leaves = materialize(_split_buckets(sizes, min_depth, max_depth, capacity))
        n_leaves, n_to_split, n_overflowing, depth = leaves.selectExpr(
            "count(*)",
            "count_if(splits)",
            f"count_if(NOT splits AND bucket_bytes > {capacity} AND bucket_rows > 1)",
            "coalesce(max(depth), 0)",
        ).first()
        final_leaves.append(leaves.filter("NOT splits").drop("splits"))
        n_buckets = n_buckets + n_leaves - n_to_split
        overflows = overflows or n_overflowing > 0
        if not n_to_split:
            buckets = reduce(DataFrame.unionByName, final_leaves)
            return BucketDirectory(buckets, capacity, n_buckets, depth, overflows)
        sizes = lookup_join(
            sizes.withColumn("bucket", F.shiftright("key", HASH_BITS - max_depth)),
            leaves.filter("splits").select("bucket"),
            ["bucket"],
            "left_semi",
            n_to_split,
        ).drop("bucket")
        min_depth = max_depth + 1
        max_depth = max_depth + _BITS_PER_PASS


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, capacity: int
) -> DataFrame:
    """Return leaf buckets in a depth range; ``splits`` flags those at ``max_depth`` still to split."""
    cells = sizes.groupBy(F.shiftright("key", HASH_BITS - max_depth).alias("cell")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("min(key) AS low"),
        F.expr("max(key) AS high"),
    )
    prefixes = (
        cells.selectExpr("*", f"explode(sequence({min_depth}, {max_depth})) AS depth")
        .groupBy(F.expr(f"shiftright(cell, {max_depth} - depth) AS bucket"), "depth")
        .agg(
            F.expr("sum(n_rows) AS bucket_rows"),
            F.expr("sum(n_bytes) AS bucket_bytes"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
    )
    sibling_window = "OVER (PARTITION BY shiftright(bucket, 1))"
    return (
        prefixes.selectExpr(
            "*",
            f"bucket_bytes > {capacity} AND low < high AS splits",
            f"sum(bucket_bytes) {sibling_window} > {capacity} AND min(low) {sibling_window} < max(high) {sibling_window}"
            " AS parent_splits",
        )
        .filter(f"(parent_splits OR depth = 0) AND (NOT splits OR depth = {max_depth})")
        .select("bucket", "depth", "bucket_rows", "bucket_bytes", "splits")
    )
