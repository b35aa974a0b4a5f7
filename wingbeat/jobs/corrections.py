"""Incrementally apply corrections to stored flight records and monthly metrics.

The latest update per key always wins, so results do not depend on arrival order or batching, and
interrupted or repeated runs are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.functions.flights import KEY_FIELDS, VALUE_FIELDS, key_period
from wingbeat.functions.report import whole_minutes
from wingbeat.operators import keyed
from wingbeat.operators.monthly import REPORT_YEAR
from wingbeat.operators.ordering import get_latest_by_key
from wingbeat.operators.skew import broadcast_if_small
from wingbeat.sources.versioned import VersionedTable
from wingbeat.workspace import checkpoint_with_metrics

_MONTHLY_GROUP_KEYS = ("carrier", "flight_month")
_NULL_UPDATE_COLUMNS = ("timestamp(NULL) AS sent_at", "bigint(NULL) AS update_id")
# Partition for updates that have not yet been compacted into their monthly partitions.
_PENDING_PARTITION = -1


def _get_records_table(
    spark: SparkSession, table_dir: str, history: int = 0
) -> VersionedTable:
    return VersionedTable(spark, table_dir, partition_by="period", history=history)


def store_flights(flights: DataFrame, table_dir: str) -> None:
    """Overwrite the typed flight table with the last loaded record for each row key.

    Records are deduplicated in month order, so each task writes only a few files.
    """
    keyed_df = keyed.with_row_key(flights).withColumn("period", key_period("row_key"))
    latest_df = keyed.get_latest_records(keyed_df, "period", "row_key", in_order=True)
    output_df = latest_df.selectExpr(
        "row_key", *VALUE_FIELDS, *_NULL_UPDATE_COLUMNS, "period"
    )
    _get_records_table(flights.sparkSession, table_dir).replace(output_df)


def upsert_flights(
    updates: DataFrame, table_dir: str, max_batches: int = 32, history: int = 0
) -> None:
    """Upsert corrections and new flights, appending at most one row per key.

    Updates are staged in the pending partition and merged on read by ``read_flight_records``.
    Once more than ``max_batches`` batches are pending, they are merged, and compacted into any
    monthly partition where they amount to at least 10% of the records. ``history`` is passed to
    ``VersionedTable``.
    """
    spark = updates.sparkSession
    table = _get_records_table(spark, table_dir, history)
    table.append(
        keyed.get_latest_updates(updates).withColumn(
            "period", F.lit(_PENDING_PARTITION)
        )
    )
    if table.n_folders([_PENDING_PARTITION]) > max_batches:
        compact_corrections(spark, table_dir, min_share=0.1, history=history)


def compact_corrections(
    spark: SparkSession, table_dir: str, min_share: float = 0.0, history: int = 0
) -> None:
    """Compact monthly partitions whose ratio of pending updates to records reaches ``min_share``.

    This speeds up reads without changing their results.
    """
    table = _get_records_table(spark, table_dir, history)
    row_period = key_period("row_key")
    # Safe to collect: one row per period, and row keys map to at most 2,401 periods.
    pending_counts = dict(
        table.read([_PENDING_PARTITION]).groupBy(row_period).count().collect()
    )
    base_counts = dict(
        table.read(list(pending_counts)).groupBy("period").count().collect()
    )
    periods_to_compact = [
        period
        for period, n in pending_counts.items()
        if n >= min_share * base_counts.get(period, 0)
    ]

    def compact(stored_df: DataFrame) -> DataFrame:
        period = F.when(row_period.isin(periods_to_compact), row_period).otherwise(
            _PENDING_PARTITION
        )
        return (
            _merge_pending_updates(stored_df)
            .withColumn("period", period)
            .hint("rebalance", "period")
        )

    table.update(compact, partitions=[_PENDING_PARTITION, *periods_to_compact])


def read_flight_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the current record for each ``row_key``, with its update metadata, if any."""
    return _merge_pending_updates(_get_records_table(spark, table_dir).read())


def _merge_pending_updates(stored_df: DataFrame) -> DataFrame:
    is_pending = F.col("period") == _PENDING_PARTITION
    pending_df = stored_df.filter(is_pending).drop("period")
    return keyed.upsert_changes(
        stored_df.filter(~is_pending).drop("period"), pending_df, pending_df.count()
    )


def _with_contribution(records: DataFrame) -> DataFrame:
    """Add ``n`` and ``minutes``, each record's contribution to its monthly metrics."""
    return records.selectExpr(
        "*",
        "IF(cancelled = 0, 1, 0) AS n",
        "IF(cancelled = 0, coalesce(arr_delay, 0), 0) AS minutes",
    )


def _get_state_tables(
    spark: SparkSession, state_dir: str, year: int
) -> list[VersionedTable]:
    """Return a year's state tables: baseline records, correction deltas and monthly metrics."""
    table_names = ("loaded", "effects", "figures")
    return [
        VersionedTable(spark, f"{state_dir}/{year:d}/{name}") for name in table_names
    ]


def store_monthly_metrics(
    flights: DataFrame, state_dir: str, year: int = REPORT_YEAR
) -> None:
    """Reset the state to uncorrected flight counts and delay minutes per carrier and month.

    Each key's contribution is also stored so that a later correction can retract it.
    """
    baseline_table, deltas_table, metrics_table = _get_state_tables(
        flights.sparkSession, state_dir, year
    )
    latest_df = keyed.get_latest_records(
        keyed.filter_reportable_records(flights, year), *KEY_FIELDS
    )
    baseline_table.replace(
        _with_contribution(latest_df).select(*KEY_FIELDS, "n", "minutes")
    )
    deltas_table.create(
        baseline_table.read().selectExpr("*", *_NULL_UPDATE_COLUMNS).schema
    )
    metrics_table.replace(
        baseline_table.read()
        .groupBy(*_MONTHLY_GROUP_KEYS)
        .agg(F.expr("sum(n) AS n_before"), F.expr("sum(minutes) AS minutes_before"))
        .selectExpr("*", "n_before AS n_after", "minutes_before AS minutes_after")
    )


def refresh_monthly_metrics(
    updates: DataFrame, state_dir: str, year: int = REPORT_YEAR
) -> None:
    """Apply corrections to the stored monthly metrics for ``year``.

    Each corrected key stores one delta: its latest update's contribution minus its baseline
    contribution. The corrected metrics are the baseline metrics plus the sum of these deltas.
    """
    baseline_table, deltas_table, metrics_table = _get_state_tables(
        updates.sparkSession, state_dir, year
    )
    new_deltas = _compute_correction_deltas(
        baseline_table.read(), keyed.filter_reportable_records(updates, year)
    )
    deltas_table.update(
        lambda df: get_latest_by_key(
            df.unionByName(new_deltas), KEY_FIELDS, keyed.UPDATE_RECENCY_COLUMNS
        )
    )

    def apply_deltas(metrics_df: DataFrame) -> DataFrame:
        return (
            metrics_df.unionByName(deltas_table.read(), allowMissingColumns=True)
            .fillna(0, ["n_before", "minutes_before", "n", "minutes"])
            .groupBy(*_MONTHLY_GROUP_KEYS)
            .agg(
                F.expr("sum(n_before) AS n_before"),
                F.expr("sum(minutes_before) AS minutes_before"),
                F.expr("sum(n_before + n) AS n_after"),
                F.expr("sum(minutes_before + minutes) AS minutes_after"),
            )
        )

    metrics_table.update(apply_deltas)


def _compute_correction_deltas(baseline_df: DataFrame, updates: DataFrame) -> DataFrame:
    latest_updates = _with_contribution(
        get_latest_by_key(updates, KEY_FIELDS, keyed.UPDATE_RECENCY_COLUMNS)
    )
    latest_updates, metrics = checkpoint_with_metrics(
        latest_updates.select(
            *KEY_FIELDS, *keyed.UPDATE_RECENCY_COLUMNS, "n", "minutes"
        ),
        n="count(*)",
    )
    join_condition = F.expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in KEY_FIELDS)
    )
    corrected_keys = broadcast_if_small(latest_updates, metrics["n"]).alias("new")
    superseded_df = baseline_df.alias("old").join(
        corrected_keys, join_condition, "left_semi"
    )
    return (
        latest_updates.alias("new")
        .join(superseded_df, join_condition, "left")
        .selectExpr(
            *[f"new.{name}" for name in (*KEY_FIELDS, *keyed.UPDATE_RECENCY_COLUMNS)],
            "new.n - coalesce(old.n, 0) AS n",
            "new.minutes - coalesce(old.minutes, 0) AS minutes",
        )
    )


def read_monthly_metrics(
    spark: SparkSession, state_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return flight counts and mean delays per carrier and month, before and after corrections."""

    def compute_mean_delay(suffix: str) -> Column:
        mean = F.expr(f"coalesce(try_divide(minutes_{suffix}, n_{suffix}), 0)")
        return whole_minutes(mean).alias(f"delay_{suffix}")

    *_, metrics_table = _get_state_tables(spark, state_dir, year)
    metrics_df = metrics_table.read().filter("n_before + n_after > 0")
    return metrics_df.select(
        *_MONTHLY_GROUP_KEYS,
        "n_before",
        "n_after",
        compute_mean_delay("before"),
        compute_mean_delay("after"),
    )
