"""Streaming jobs that update flight statistics as records and corrections arrive."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wingbeat.functions import tally
from wingbeat.functions.flights import date_to_period
from wingbeat.jobs.corrections import read_flight_records, upsert_flights
from wingbeat.operators.connections import SLOT_KEYS, aggregate_connections, timetable
from wingbeat.operators.legs import DEFAULT_TRIP, Trip, build_stopover_events
from wingbeat.operators.monthly import (
    REPORT_YEAR,
    fill_missing_months,
    filter_operated_flights,
    compute_monthly_average,
)
from wingbeat.operators.skew import broadcast_if_small
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable
from wingbeat.streaming import runner
from wingbeat.workspace import checkpoint_with_metrics

# An update sent more than this many days after its flight is stale.
STALE_AFTER_DAYS = 7
# The state is only twelve rows per airline, so a few partitions are enough.
_REPORT_STATE_PARTITIONS = 4


def start_monthly_report(
    flights: DataFrame,
    state_dir: str,
    year: int = REPORT_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each airline's flight count and mean delay for all twelve months of ``year``.

    Records are pre-aggregated map-side, and the state store holds one row per airline and month.
    """
    result_table = runner.get_result_table(flights.sparkSession, state_dir)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        result_table.replace(
            fill_missing_months(batch_df, zero=["n_flights", "avg_delay"]),
            idempotency_key,
        )

    monthly_stats = compute_monthly_average(filter_operated_flights(flights, year))
    monthly_stats = runner.with_state_partitions(
        monthly_stats, _REPORT_STATE_PARTITIONS
    )
    return runner.start(
        monthly_stats, process_batch, state_dir, interval, output_mode="complete"
    )


def start_keyed_upsert(
    updates: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each flight from a stream with late and duplicate updates."""

    def process_batch(batch_df: DataFrame, _: IdempotencyKey) -> None:
        upsert_flights(batch_df, f"{state_dir}/records", history=runner.RESULT_HISTORY)

    return runner.start(updates, process_batch, state_dir, interval)


def current_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the records written by ``start_keyed_upsert`` as of its last committed batch."""
    return read_flight_records(spark, f"{state_dir}/records")


def start_two_leg_delay(
    flights: DataFrame,
    state_dir: str,
    trip: Trip = DEFAULT_TRIP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily count and mean delay of two-leg connections.

    Matching legs can arrive arbitrarily far apart, so a stream-stream join would need unbounded
    state. This job instead stores the timetable, whose size is independent of flight volume,
    merges each batch into it, and recomputes the affected months.
    """
    spark = flights.sparkSession
    slots_table = VersionedTable(spark, f"{state_dir}/timetable", partition_by="period")
    result_table = runner.get_result_table(spark, state_dir)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        batch_slots, metrics = _checkpoint_with_periods(
            timetable(batch_df), "flight_date"
        )
        periods = metrics["periods"]

        def merge_batch(existing: DataFrame) -> DataFrame:
            merged = (
                existing.unionByName(batch_slots)
                .groupBy(*SLOT_KEYS, "period")
                .agg(*tally.sum_tallies())
            )
            return merged.hint("rebalance", "period")

        slots_table.create_if_absent(batch_slots.schema)
        slots_table.update(merge_batch, idempotency_key, periods)

        connection_stats = aggregate_connections(slots_table.read(periods)).filter(
            "n > 0"
        )
        daily_stats = connection_stats.groupBy("flight_date").agg(*tally.summary())
        is_unaffected = ~date_to_period("flight_date").isin(periods)
        result_table.create_if_absent(daily_stats.schema)
        result_table.update(
            lambda existing: existing.filter(is_unaffected).unionByName(daily_stats),
            idempotency_key,
        )

    events = build_stopover_events(flights, trip).select(*SLOT_KEYS, "arr_delay")
    return runner.start(events, process_batch, state_dir, interval)


def start_update_counts(
    updates: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated update counts per UTC send date and airline.

    Duplicates can arrive at any time, so seen updates are stored in a table rather than in executor
    memory. Duplicates share a send timestamp, so the lookup is pruned to that month's partition.
    """
    spark = updates.sparkSession
    seen_table = VersionedTable(spark, f"{state_dir}/seen", partition_by="period")
    result_table = runner.get_result_table(spark, state_dir)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        incoming, metrics = _checkpoint_with_periods(batch_df.distinct(), "sent_date")
        incoming = incoming.withColumn(
            "batch", F.lit(idempotency_key.number).cast("bigint")
        )
        seen_table.create_if_absent(incoming.schema)
        update_ids = broadcast_if_small(incoming.select("update_id"), metrics["n"])
        duplicates = seen_table.read(metrics["periods"]).join(
            update_ids, "update_id", "left_semi"
        )
        new_updates = incoming.join(duplicates, "update_id", "left_anti")
        seen_table.append(new_updates.hint("rebalance", "period"), idempotency_key)

        inserted = seen_table.read(metrics["periods"]).filter(
            F.col("batch") == idempotency_key.number
        )
        counts = inserted.drop("update_id", "period", "batch")
        result_table.create_if_absent(_aggregate_daily_counts(counts).schema)
        result_table.update(
            lambda existing: _aggregate_daily_counts(existing.unionByName(counts)),
            idempotency_key,
        )
        seen_table.compact()

    # Derive the date from epoch seconds so it does not depend on the session time zone.
    utc_date_expr = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"
    stream = updates.filter("sent_at IS NOT NULL AND carrier IS NOT NULL").selectExpr(
        "update_id",
        f"{utc_date_expr} AS sent_date",
        "carrier",
        "1 AS n_updates",
        "IF(cancelled = 1, 1, 0) AS n_cancelled",
        f"IF(datediff({utc_date_expr}, flight_date) > {STALE_AFTER_DAYS}, 1, 0) AS n_stale",
    )
    return runner.start(stream, process_batch, state_dir, interval)


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_updates", "n_cancelled", "n_stale")]
    return counts.groupBy("sent_date", "carrier").agg(*sums)


def _checkpoint_with_periods(
    df: DataFrame, date_col: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Add the month as ``period`` and checkpoint, collecting the ``n`` and ``periods`` metrics."""
    with_period = df.withColumn("period", date_to_period(date_col))
    return checkpoint_with_metrics(
        with_period, n="count(*)", periods="collect_set(period)"
    )
