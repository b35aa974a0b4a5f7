"""Report monthly delays per carrier from flight files or the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.functions.flights import extract_key_field
from wingbeat.functions.parsing import to_int, to_number
from wingbeat.operators.monthly import (
    REPORT_YEAR,
    filter_operated_flights,
    compute_monthly_average,
    format_report_lines,
    drop_null_rows,
)
from wingbeat.operators.ordering import SortedRows
from wingbeat.sources.filesystem import require_paths_absent
from wingbeat.sources.keyed import load_keyed, scan_keyed
from wingbeat.sources.schemas import FLIGHT_POSITION_OF
from wingbeat.sources.sinks import write_delimited
from wingbeat.sources.text import read_csv_cells, scan_flights
from wingbeat.workspace import checkpoint_df

# The keyed report treats only this exact string as "not cancelled".
NOT_CANCELLED = "0.00"


def report_from_files(
    spark: SparkSession, input_dir: str, output_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Read flight files and write one line per carrier with its average delay by month.

    Flights with a null delay are excluded. Returns ``carrier`` and ``report_line``.
    """
    require_paths_absent(spark, output_dir)
    return _write_report(
        compute_monthly_average(
            filter_operated_flights(scan_flights(spark, input_dir), year)
        ),
        output_dir,
    )


def load_keyed_table(spark: SparkSession, input_dir: str, table_dir: str) -> int:
    """Overwrite the keyed table with records from flight files, deduplicated by row key.

    Returns the number of lines with too few fields to build a key.
    """
    return load_keyed(read_csv_cells(spark, input_dir), table_dir)


def scan_year(
    spark: SparkSession, table_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Read the row key, carrier, month and delay of a year's non-cancelled flights as strings."""
    positions = FLIGHT_POSITION_OF
    flights = scan_keyed(
        spark,
        table_dir,
        equals={
            positions["flight_year"]: str(year),
            positions["cancelled"]: NOT_CANCELLED,
        },
        columns={"delay_text": positions["arr_delay"]},
    )
    return flights.select(
        "row_key",
        extract_key_field("row_key", "carrier").alias("carrier"),
        extract_key_field("row_key", "flight_month").alias("month_text"),
        "delay_text",
    )


def report_from_keyed_table(
    spark: SparkSession, table_dir: str, output_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Read the keyed table and write one line per carrier with its average delay by month.

    Null delays are treated as zero. Returns ``carrier`` and ``report_line``.
    """
    require_paths_absent(spark, output_dir)
    flights = scan_year(spark, table_dir, year).select(
        "carrier",
        to_int("month_text").alias("flight_month"),
        to_number("delay_text").alias("arr_delay"),
    )
    monthly_averages = compute_monthly_average(
        flights.filter("flight_month BETWEEN 1 AND 12"), blanks="zero"
    )
    return _write_report(monthly_averages, output_dir)


def _write_report(monthly_averages: DataFrame, output_dir: str) -> DataFrame:
    """Format and write the report, prefixing each output line with a tab."""
    report = checkpoint_df(format_report_lines(monthly_averages))
    write_delimited(report.selectExpr("'' AS key", "report_line"), output_dir)
    return report


def export_by_carrier(
    flights: DataFrame, output_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write a year's delay records sorted by carrier and month.

    A large carrier may span consecutive files. Returns the records with ``place``, their row
    number within the carrier in output order.
    """
    require_paths_absent(flights.sparkSession, output_dir)
    records = drop_null_rows(
        filter_operated_flights(flights, year), "arr_delay"
    ).select("record_id", "carrier", "flight_month", "arr_delay")
    sorted_rows = SortedRows(records, ["carrier"], ["flight_month", "record_id"])
    write_delimited(sorted_rows.rows(), output_dir)
    return sorted_rows.numbered()
