"""Compute the average delay of two-leg trips from flight files and write it as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.operators.connections import (
    compute_average_delay,
    two_leg_average,
    build_two_leg_pairs,
)
from wingbeat.operators.legs import DEFAULT_TRIP, Trip
from wingbeat.sources.filesystem import require_paths_absent
from wingbeat.sources.lines import compute_fingerprint
from wingbeat.sources.sinks import to_delimited_line, write_delimited
from wingbeat.sources.text import scan_flights
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable
from wingbeat.workspace import checkpoint_df, materialize

# Label that precedes the average in the staged job's output.
AVERAGE_LABEL = "Average Delay"


def average_from_one_input(
    spark: SparkSession, input_dir: str, output_dir: str, trip: Trip = DEFAULT_TRIP
) -> DataFrame:
    """Write the average delay of two-leg trips, reading one set of flight files for both legs.

    Dates are compared as raw strings. Returns ``n_pairs`` and ``avg_delay``.
    """
    require_paths_absent(spark, output_dir)
    flights = scan_flights(spark, input_dir, date_as_text=True)
    return _write_mean(two_leg_average(flights, trip=trip), output_dir)


def average_from_two_inputs(
    spark: SparkSession,
    first_input_dir: str,
    second_input_dir: str,
    output_dir: str,
    trip: Trip = DEFAULT_TRIP,
) -> DataFrame:
    """Write the average delay of two-leg trips, reading separate flight files for each leg.

    Dates are parsed before comparison. Returns ``n_pairs`` and ``avg_delay``.
    """
    require_paths_absent(spark, output_dir)
    first_flights = scan_flights(spark, first_input_dir)
    second_flights = (
        None
        if second_input_dir == first_input_dir
        else scan_flights(spark, second_input_dir)
    )
    return _write_mean(two_leg_average(first_flights, second_flights, trip), output_dir)


def _write_mean(average: DataFrame, output_dir: str) -> DataFrame:
    average = checkpoint_df(average)
    write_delimited(average.select("avg_delay"), output_dir)
    return average


def average_in_stages(
    spark: SparkSession,
    input_dir: str,
    intermediate_dir: str,
    output_dir: str,
    trip: Trip = DEFAULT_TRIP,
) -> DataFrame:
    """Save all two-leg trips from flight files to a staging table, then write their average delay.

    Rerunning after an interruption resumes from the unfinished stage. Returns ``label``,
    ``n_pairs`` and ``avg_delay``.
    """
    require_paths_absent(spark, output_dir)
    save_pair_delays(spark, input_dir, intermediate_dir, trip)
    average = compute_average_delay(read_pair_delays(spark, intermediate_dir))
    result = checkpoint_df(average.select(F.lit(AVERAGE_LABEL).alias("label"), "*"))
    write_delimited(result.select("label", "avg_delay"), output_dir)
    return result


def save_pair_delays(
    spark: SparkSession,
    input_dir: str,
    intermediate_dir: str,
    trip: Trip = DEFAULT_TRIP,
) -> None:
    """Save each connection's date and total delay as a TSV line.

    This is a no-op if the pairs for the same trip and input fingerprint are already saved.
    """
    table = VersionedTable(spark, intermediate_dir, file_format="text")
    idempotency_key = IdempotencyKey(
        f"{trip} in files {compute_fingerprint(spark, input_dir)}"
    )
    if table.holds(idempotency_key):
        return
    flights = scan_flights(spark, input_dir, date_as_text=True)
    # Parsing is the expensive step, so materialize the legs once for both sides of the join.
    legs = materialize(flights.filter(trip.is_either_leg()))
    lines = build_two_leg_pairs(legs, trip).select(
        to_delimited_line(["flight_date", "total_delay"])
    )
    table.replace(lines, idempotency_key)


def read_pair_delays(spark: SparkSession, intermediate_dir: str) -> DataFrame:
    """Read the saved ``flight_date`` and ``total_delay``; fails if no write has been committed."""
    lines = VersionedTable(spark, intermediate_dir, file_format="text").read()
    # The date is raw text and may contain a tab, so split on the last tab.
    delay_sql = r"substring_index(value, '\t', -1)"
    return lines.selectExpr(
        f"left(value, length(value) - length({delay_sql}) - 1) AS flight_date",
        f"double(nullif({delay_sql}, '')) AS total_delay",
    )
