"""Data quality audits: dropped, duplicate and mismatched flight data, and music table profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import (
    KEY_FIELDS,
    VALUE_FIELDS,
    is_completed,
    is_in_month_range,
)
from wingbeat.functions.report import whole_minutes
from wingbeat.operators import keyed
from wingbeat.operators.legs import DEFAULT_TRIP, Trip
from wingbeat.operators.monthly import REPORT_YEAR
from wingbeat.operators.ordering import SortedRows
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import checkpoint_with_metrics


def build_filter_funnel(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the records dropped or kept by each filter of the two-leg and monthly reports."""
    matches_origin = F.col("origin") == trip.origin
    matches_dest = F.col("dest") == trip.dest
    two_leg_outcome = (
        F.when(~is_completed().eqNullSafe(True), "not_completed")
        .when(
            ~is_in_month_range(trip.start, trip.end).eqNullSafe(True), "out_of_window"
        )
        .when(F.expr("origin IS NULL OR dest IS NULL"), "no_airport")
        .when(matches_origin & matches_dest, "direct")
        .when(matches_origin, "first_leg")
        .when(matches_dest, "second_leg")
        .otherwise("other_route")
    )
    monthly_outcome_sql = f"""
        CASE WHEN flight_year IS NULL OR flight_month IS NULL OR carrier IS NULL
                  OR arr_delay IS NULL OR cancelled IS NULL THEN 'missing_field'
             WHEN flight_year != {year:d} OR flight_month NOT BETWEEN 1 AND 12 THEN 'out_of_window'
             WHEN cancelled = 1 THEN 'cancelled'
             ELSE 'kept' END AS monthly"""
    return (
        flights.groupBy(two_leg_outcome.alias("two_leg"), F.expr(monthly_outcome_sql))
        .agg(F.expr("count(*) AS n"))
        .unpivot("n", ["two_leg", "monthly"], "question", "outcome")
        .groupBy("question", "outcome")
        .agg(F.expr("sum(n) AS n_rows"))
    )


def find_key_conflicts(flights: DataFrame) -> DataFrame:
    """Find duplicate row keys, for which a keyed table would keep only one record."""
    return (
        keyed.with_row_key(flights)
        .groupBy("row_key", *VALUE_FIELDS)
        .agg(F.expr("count(*) AS n"), F.expr("max(record_id) AS record_id"))
        .groupBy("row_key")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("count(*) AS n_variants"),
            F.expr("max(record_id) AS kept_id"),
            F.expr("min(arr_delay) AS min_delay"),
            F.expr("max(arr_delay) AS max_delay"),
        )
        .filter("n_records > 1")
    )


def build_flight_version_history(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the change type and validity interval of each update."""
    versions = keyed.with_row_key(updates).select(
        "row_key", *keyed.UPDATE_RECENCY_COLUMNS, *VALUE_FIELDS
    )
    versions, metrics = checkpoint_with_metrics(versions.distinct(), n="count(*)")
    matched_flights = lookup_join(
        keyed.with_row_key(flights).select("row_key", "record_id", *VALUE_FIELDS),
        versions.select("row_key").distinct(),
        ["row_key"],
        "left_semi",
        n_lookup=metrics["n"],
    )
    history = versions.unionByName(
        keyed.get_latest_records(matched_flights, "row_key"), allowMissingColumns=True
    ).select(
        "row_key",
        *keyed.UPDATE_RECENCY_COLUMNS,
        F.struct(*VALUE_FIELDS).alias("record"),
    )
    return (
        SortedRows(history, ["row_key"], keyed.UPDATE_RECENCY_COLUMNS)
        .with_neighbours(["sent_at", "record"])
        .filter("update_id IS NOT NULL")
        .selectExpr(
            "update_id",
            "row_key",
            "sent_at AS valid_from",
            "next.sent_at AS valid_to",
            "next IS NULL AS is_current",
            """CASE WHEN previous IS NULL THEN 'insert'
                    WHEN previous.record = record THEN 'same' ELSE 'update' END AS change_kind""",
            "previous.record.arr_delay AS old_delay",
            "record.arr_delay AS new_delay",
        )
    )


def reconcile_monthly_reports(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compare the plain and keyed monthly reports in a single pass over the flights.

    The plain report includes duplicates and skips null delays. The keyed report keeps the latest
    record per key and treats null delays as 0.
    """
    per_key = (
        keyed.filter_reportable_records(flights, year)
        .groupBy(*KEY_FIELDS)
        .agg(
            F.expr("count(arr_delay) FILTER (WHERE cancelled != 1) AS n"),
            F.expr("sum(arr_delay) FILTER (WHERE cancelled != 1) AS minutes"),
            F.expr(
                "max_by(IF(cancelled = 0, coalesce(arr_delay, 0), NULL), record_id) AS kept"
            ),
        )
    )
    plain_avg_delay = F.expr("coalesce(try_divide(sum(minutes), sum(n)), 0)")
    return (
        per_key.groupBy("carrier", "flight_month")
        .agg(
            F.expr("sum(n) AS n_plain"),
            F.expr("count(kept) AS n_keyed"),
            whole_minutes(plain_avg_delay).alias("delay_plain"),
            whole_minutes(F.expr("coalesce(avg(kept), 0)")).alias("delay_keyed"),
        )
        .filter("n_plain + n_keyed > 0")
        .selectExpr("*", "delay_plain != delay_keyed AS differs")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for every column of the given tables."""

    def count_values(table_name: str, df: DataFrame) -> DataFrame:
        string_df = df.selectExpr(
            *[f"string({column}) AS {column}" for column in df.columns]
        )
        counts = (
            string_df.unpivot([], df.columns, "column_name", "value")
            .groupBy("column_name", "value")
            .agg(F.expr("count(*) AS n"))
        )
        # Add a zero-count row per column so that empty tables still appear in the profile.
        zero_counts = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(df.columns)).alias("column_name"), F.expr("0 AS n")
        )
        counts = counts.unionByName(zero_counts, allowMissingColumns=True)
        return counts.withColumn("table_name", F.lit(table_name))

    return (
        reduce(DataFrame.unionByName, [count_values(*item) for item in tables.items()])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
        )
    )
