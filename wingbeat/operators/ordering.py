"""Ranking, row numbering and lag/lead without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.operators.skew import broadcast_if_small
from wingbeat.workspace import checkpoint_with_metrics

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task shuffles at most
    ``k`` rows per group, even for a very large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``recency_cols`` for each key, with nulls ranked lowest.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(recency_cols)})) AS _row"
    )
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*")


class SortedRows:
    """A DataFrame sorted by ``group_by`` and then ``order_by``, checkpointed to keep that layout.

    Rows are range-partitioned, so a large group spans many tasks instead of the single task that a
    window function would use. Partitions then exchange only their sizes or boundary rows.
    ``order_by`` should uniquely identify rows, since ties cannot be split across partitions, and
    the ``group_by`` columns must not be null.
    """

    def __init__(self, df: DataFrame, group_by: Sequence[str], order_by: Order) -> None:
        self._group = list(group_by)
        self._columns = df.columns
        sorted_df = df.orderBy(*group_by, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _position",
        )
        self._blocks, metrics = checkpoint_with_metrics(sorted_df, n="count(*)")
        self.n_rows: int = metrics["n"]

    def rows(self) -> DataFrame:
        """Return the rows, sorted within and across partitions."""
        return self._blocks.select(*self._columns)

    def numbered(self, output_col: str = "place") -> DataFrame:
        """Add a 1-based row number within each group."""
        block_keys = [*self._group, "_block"]
        running_count = F.sum("_size").over(
            Window.partitionBy(*self._group).orderBy("_block")
        )
        offsets = (
            self._blocks.groupBy(*block_keys)
            .agg(F.expr("count(*) AS _size"), F.expr("max(_position) AS _last"))
            .select(*block_keys, (running_count - F.col("_last")).alias("_shift"))
        )
        offsets, metrics = checkpoint_with_metrics(offsets, n="count(*)")
        return self._blocks.join(
            broadcast_if_small(offsets, metrics["n"]), block_keys
        ).selectExpr(*self._columns, f"_position + _shift AS {output_col}")

    def with_offsets(self, size_col: str, output_col: str = "offset") -> DataFrame:
        """Add each row's offset: the sum of ``size_col`` over the preceding rows in its group."""
        return self.with_running_totals({output_col: F.col(size_col)})

    def with_running_totals(self, totals: Mapping[str, Column]) -> DataFrame:
        """Add a per-group running sum for each entry in ``totals``, excluding the current row."""
        block_keys = [*self._group, "_block"]
        frame = (Window.unboundedPreceding, -1)
        preceding_blocks = (
            Window.partitionBy(*self._group).orderBy("_block").rowsBetween(*frame)
        )
        preceding_rows = (
            Window.partitionBy(*block_keys).orderBy("_position").rowsBetween(*frame)
        )
        offsets = (
            self._blocks.groupBy(*block_keys)
            .agg(*[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
            .withColumns(
                {
                    f"_{name}": F.sum(f"_{name}").over(preceding_blocks)
                    for name in totals
                }
            )
            .dropna(how="all", subset=[f"_{name}" for name in totals])
        )
        running_sums = [
            (
                F.zeroifnull(f"_{name}")
                + F.zeroifnull(F.sum(column).over(preceding_rows))
            ).alias(name)
            for name, column in totals.items()
        ]
        # Only a partition's first group can start earlier, so at most one row each is broadcast.
        return self._blocks.join(F.broadcast(offsets), block_keys, "left").select(
            *self._columns, *running_sums
        )

    def with_neighbours(self, columns: Sequence[str]) -> DataFrame:
        """Add ``previous`` and ``next`` structs: the lag and lead of ``columns`` in each group."""
        rows = self._blocks.withColumn("_values", F.struct(*columns))
        row_struct = F.struct("_position", *self._group, "_values")
        group_window = Window.partitionBy(*self._group).orderBy("_position")
        boundary_rows = (
            rows.groupBy("_block")
            .agg(F.array(F.min(row_struct), F.max(row_struct)).alias("_ends"))
            .selectExpr("inline(array_distinct(_ends))")
            .select(
                "_position",
                F.lag("_values").over(group_window).alias("_before"),
                F.lead("_values").over(group_window).alias("_after"),
            )
        )
        block_window = Window.partitionBy(*self._group, "_block").orderBy("_position")
        # Safe to broadcast: there are at most two boundary rows per partition.
        return rows.join(F.broadcast(boundary_rows), "_position", "left").select(
            *self._columns,
            F.coalesce(F.lag("_values").over(block_window), "_before").alias(
                "previous"
            ),
            F.coalesce(F.lead("_values").over(block_window), "_after").alias("next"),
        )


def with_global_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``place``, the 1-based row number across all rows sorted by ``order_by``."""
    return (
        SortedRows(df, [], order_by)
        .numbered()
        .withColumn("place", F.expr("int(place)"))
    )
