"""Exact quantiles from a histogram of value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_histogram_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute each group's count ``n`` and ``p<percentile>`` columns, without interpolation.

    Percentile p is the smallest value with at least p percent of the group at or below it.
    ``histogram`` has one row per group and value, with its count in ``n``. When the values are
    whole minutes, a group of any size reduces to a few thousand rows.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.select(
        *group_cols,
        value_col,
        F.sum("n")
        .over(window.orderBy(value_col))
        .cast("decimal(20)")
        .alias("at_or_below"),
        F.sum("n").over(window).cast("decimal(20)").alias("total"),
    )
    quantiles = [
        F.expr(
            f"min({value_col}) FILTER (WHERE at_or_below * 100 >= total * {p:d}) AS p{p:d}"
        )
        for p in percentiles
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.expr("bigint(max(total)) AS n"), *quantiles
    )
