"""Equi-joins that keep partitions balanced when join keys are skewed.

Spark's adaptive skew handling does not apply to a join that directly follows an aggregation, and
it measures a partition by its input size, ignoring the fan-out of many-to-many keys. These joins
first run a small job to detect hot keys, salt each one into slices, and replicate the matching rows
to every slice. Salting only affects partitioning: the result always equals that of the plain join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.workspace import checkpoint_with_metrics

ROWS_PER_TASK_SETTING = "spark.wingbeat.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 4_000_000
# Caps the broadcast list of hot keys. Any key past the cap accounts for under 1/10,000 of the work.
_MAX_HOT_KEYS = 10_000
_MAX_SLICES = 4_096
# Sampling this many rows per slice estimates its size to within about 10%.
_ROWS_SEEN_PER_SLICE = 100
# Minimum target rows per partition; anything smaller is not worth the task overhead.
_MIN_PORTION = 10_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should produce for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def repartition_across_cores(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step with high fan-out.

    Without an explicit partition count, Spark would coalesce the small input into a few tasks.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (_estimate_row_count(df) if n_rows is None else n_rows) <= rows_per_task(spark):
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, *keys)


def repartition_by_size(
    df: DataFrame, *keys: str | Column, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    Aggregations and windows whose keys include these then need no further shuffle. This suits those
    that retain most of their rows, which Spark would buffer in each scan task and shuffle anyway.
    ``n_rows`` is the row count to size for; it defaults to one row per input byte of ``df``.
    """
    spark = df.sparkSession
    estimated_rows = _estimate_input_bytes(df) if n_rows is None else n_rows
    n_partitions = math.ceil(estimated_rows / max(rows_per_task(spark), _MIN_PORTION))
    if n_partitions <= 1:
        return df.repartition(*keys)
    max_partitions = max(
        _MAX_SLICES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(
        max(min(n_partitions, max_partitions), spark.sparkContext.defaultParallelism),
        *keys,
    )


def repartition_by_half_size(df: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_by_size`` with half-size partitions, for tasks that aggregate twice."""
    return repartition_by_size(df, *keys, n_rows=2 * _estimate_input_bytes(df))


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition evenly by ``keys``, scaling the partition count with the input size.

    Spark runs an extra scan of the keys to find the range boundaries.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(
        _estimate_input_bytes(df) / max(rows_per_task(spark), _MIN_PORTION)
    )
    if n_partitions <= 1:
        return df.repartitionByRange(*keys)
    max_partitions = max(
        _MAX_SLICES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_partitions = max(
        min(n_partitions, max_partitions), spark.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(n_partitions, *keys)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count bound ``n_rows`` is small. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= rows_per_task(df.sparkSession) // 8 else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_lookup: int | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Skew handling is skipped if
    ``n_lookup``, an upper bound on the lookup's row count, allows a broadcast, or if Spark
    estimates that all of ``df`` fits in one task.
    """
    max_rows = rows_per_task(df.sparkSession)
    hinted_df = (
        lookup_df if n_lookup is None else broadcast_if_small(lookup_df, n_lookup)
    )
    if hinted_df is not lookup_df or _estimate_row_count(df) <= max_rows:
        return df.join(hinted_df, list(keys), how)

    key_counts = _estimate_key_counts(df, keys, max_rows, "_left").selectExpr(
        "*", "0 AS _right"
    )
    hot_keys = _find_hot_keys(key_counts, keys, slice_rows=max_rows)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    salted_df = _salt_and_replicate(df, hot_keys, keys, own="_left", other="_right")
    replicated_df = _salt_and_replicate(
        lookup_df, hot_keys, keys, own="_right", other="_left"
    )
    return salted_df.join(replicated_df, [*keys, "_left", "_right"], how).drop(
        "_left", "_right"
    )


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    Both sides are salted to split each hot key's Cartesian product across tasks.
    """
    slice_rows = math.isqrt(rows_per_task(left.sparkSession))
    key_counts = _estimate_key_counts(left, keys, slice_rows, "_left").unionByName(
        _estimate_key_counts(right, keys, slice_rows, "_right"),
        allowMissingColumns=True,
    )
    hot_keys = _find_hot_keys(key_counts, keys, slice_rows=slice_rows)
    join_keys = list(keys)
    n_rows = max(_estimate_row_count(left), _estimate_row_count(right))
    if hot_keys is not None:
        left = _salt_and_replicate(left, hot_keys, keys, own="_left", other="_right")
        right = _salt_and_replicate(right, hot_keys, keys, own="_right", other="_left")
        join_keys += ["_left", "_right"]
    # Repartition both sides, because Spark may decide to broadcast either one.
    left = repartition_across_cores(left, *join_keys, n_rows=n_rows)
    right = repartition_across_cores(right, *join_keys, n_rows=n_rows)
    return left.join(right, join_keys).drop("_left", "_right")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and hot-key rows (``None`` if there are no hot keys).

    The caller reduces the hot-key rows before they are shuffled to one task. The threshold is 1/16
    of the per-task row limit, since several keys share a task. Rows with a null key always stay in
    the first DataFrame.
    """
    threshold = math.ceil(rows_per_task(df.sparkSession) / 16)
    hot_keys, metrics = checkpoint_with_metrics(
        _estimate_key_counts(df, keys, threshold, "_rows")
        .groupBy(*keys)
        .agg(F.expr("sum(_rows) AS _rows"))
        .filter(f"_rows > {threshold}")
        .orderBy(F.desc("_rows"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys),
        n="count(*)",
    )
    if not metrics["n"]:
        return df, None
    hot_keys = F.broadcast(hot_keys)
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def _estimate_row_count(df: DataFrame) -> int:
    """Overestimate rows as bytes, since dictionary-encoded Parquet can store a row in one byte."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the sources of ``df``. Joins do not inflate this estimate."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    return sum(size for size in sizes if size < unknown_size)


def _estimate_key_counts(
    df: DataFrame, keys: Sequence[str], slice_rows: int, weight_col: str
) -> DataFrame:
    """Sample the keys, with weights in ``weight_col`` that sum to roughly each key's row count.

    The estimate only affects partitioning, so a small sample is enough.
    """
    fraction = min(1.0, _ROWS_SEEN_PER_SLICE / slice_rows)
    return df.selectExpr(*keys, f"{1 / fraction}D AS {weight_col}").sample(
        fraction, seed=0
    )


def _find_hot_keys(
    weights: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame | None:
    """Return keys with too many matches for one task and their slice counts per side, or ``None``.

    The result is checkpointed so that both sides of the join see the same hot keys.
    """
    n_matches_expr = "greatest(_left, 1) * greatest(_right, 1)"
    n_slices_exprs = [
        f"least(ceil(greatest({side}, 1) / {slice_rows}), {_MAX_SLICES}) AS {side}_slices"
        for side in ("_left", "_right")
    ]
    hot_keys, metrics = checkpoint_with_metrics(
        weights.groupBy(*keys)
        .agg(F.expr("sum(_left) AS _left"), F.expr("sum(_right) AS _right"))
        .filter(f"{n_matches_expr} > {rows_per_task(weights.sparkSession)}")
        .orderBy(F.expr(n_matches_expr).desc())
        .limit(_MAX_HOT_KEYS)
        .selectExpr(*keys, *n_slices_exprs),
        n="count(*)",
    )
    return hot_keys if metrics["n"] else None


def _salt_and_replicate(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt in column ``own`` and replicate it for every salt in ``other``.

    The salt is a hash of the row and its input partition. It does not depend on randomness or row
    order, so a task retried after executor loss sends each row to the same partition. Rows with a
    null key never match and are distributed across all slices.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    n_slices_expr = f"IF({has_null_key}, {_MAX_SLICES}, coalesce({own}_slices, 1))"
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
    return (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .selectExpr("*", f"pmod({salt}, {n_slices_expr}) AS {own}")
        .selectExpr(
            "*", f"explode(sequence(0, coalesce({other}_slices, 1) - 1)) AS {other}"
        )
        .drop(f"{own}_slices", f"{other}_slices")
    )
