"""Deduplicate and upsert flight records by row key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import VALUE_FIELDS, row_key
from wingbeat.operators.ordering import get_latest_by_key
from wingbeat.operators.skew import (
    broadcast_if_small,
    repartition_by_range,
    repartition_by_size,
    split_hot_keys,
)

# A key's latest update is chosen by ``sent_at``, with ``update_id`` as the tiebreaker. Both columns
# are null in loaded records, so any update takes precedence over them.
UPDATE_RECENCY_COLUMNS = ("sent_at", "update_id")


def with_row_key(records: DataFrame) -> DataFrame:
    """Add ``row_key`` to typed flights or updates."""
    return records.withColumn("row_key", row_key())


def get_latest_records(
    keyed_flights: DataFrame, *keys: str, in_order: bool = False
) -> DataFrame:
    """Return the value fields of the most recently loaded record for each key.

    Aggregating each field separately, rather than as a struct, lets Spark use hash aggregation
    instead of sort aggregation. ``in_order`` sorts the result by ``keys``, sharing one shuffle and
    one sort between deduplication and ordering. Most keys occur once, so only hot keys are
    deduplicated before that shuffle.
    """
    if not in_order:
        latest_fields = [
            F.expr(f"max_by({name}, record_id) AS {name}") for name in VALUE_FIELDS
        ]
        return keyed_flights.groupBy(*keys).agg(*latest_fields)

    def deduplicate(records: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("record_id", *VALUE_FIELDS), "record_id")
        return (
            records.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")
        )

    projected = keyed_flights.select(*keys, "record_id", *VALUE_FIELDS)
    # A hot composite key is also hot in its last column, so detection can skip the other columns.
    records, hot_records = split_hot_keys(projected, keys[-1:])
    if hot_records is not None:
        records = records.unionByName(deduplicate(hot_records))
    return (
        deduplicate(repartition_by_range(records, *keys))
        .drop("record_id")
        .sortWithinPartitions(*keys)
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the value fields and recency columns of the latest update for each ``row_key``."""
    keyed_updates = with_row_key(updates).select(
        "row_key", *VALUE_FIELDS, *UPDATE_RECENCY_COLUMNS
    )
    return get_latest_by_key(keyed_updates, ["row_key"], UPDATE_RECENCY_COLUMNS)


def filter_reportable_records(records: DataFrame, year: int) -> DataFrame:
    """Keep records with a carrier and a valid month in ``year``, normalized for grouping by key.

    Null string key fields become empty strings, as in a row key. The filter uses only key fields,
    so a key's records are either all kept or all dropped.
    """
    is_reportable = (
        f"flight_year = {year:d} AND flight_month BETWEEN 1 AND 12 AND carrier != ''"
    )
    return records.filter(is_reportable).fillna("", ["flight_num", "origin", "dest"])


def upsert_changes(
    existing: DataFrame, changes: DataFrame, n_changes: int
) -> DataFrame:
    """Upsert the ``n_changes`` rows of ``changes`` into ``existing``, keeping the latest per key.

    If the changed keys are small enough to broadcast, only matching existing rows are shuffled.
    Otherwise all rows are deduplicated together, since splitting them with joins would shuffle
    each row twice.
    """
    changed_keys = changes.select("row_key")
    broadcast_keys = broadcast_if_small(changed_keys, n_changes)
    if broadcast_keys is changed_keys:
        combined = repartition_by_size(existing.unionByName(changes), "row_key")
        return get_latest_by_key(combined, ["row_key"], UPDATE_RECENCY_COLUMNS)

    candidates = existing.join(broadcast_keys, "row_key", "left_semi").unionByName(
        changes
    )
    latest_records = get_latest_by_key(candidates, ["row_key"], UPDATE_RECENCY_COLUMNS)
    return existing.join(broadcast_keys, "row_key", "left_anti").unionByName(
        latest_records
    )
