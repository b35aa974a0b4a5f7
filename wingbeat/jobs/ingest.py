"""Validate raw text and convert it to typed tables once, so downstream jobs skip parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wingbeat.functions.parsing import csv_cells, field_sql, parse_sql
from wingbeat.sources import schemas
from wingbeat.sources.filesystem import require_paths_absent
from wingbeat.sources.lines import write_lines
from wingbeat.sources.text import read_delimited, read_flights, read_by_position
from wingbeat.sources.versioned import VersionedTable
from wingbeat.workspace import materialize

# Nullable for cancelled or diverted flights; all other parsed fields are required.
_TIMING_COLUMNS = ("dep_time", "arr_time", "arr_delay")


def ingest_flights(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Overwrite a typed table, partitioned by year, with records from flight files."""
    return _write_table(
        read_flights(spark, input_dir), table_dir, partition_by="flight_year"
    )


def ingest_plays(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Overwrite a typed table with play counts from TSV files."""
    return _write_table(read_delimited(spark, input_dir, schemas.PLAYS), table_dir)


def ingest_tracks(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Overwrite a typed table with the track columns required by the genre jobs."""
    return _write_table(
        read_by_position(spark, input_dir, schemas.TRACK_POSITIONS), table_dir
    )


def _write_table(
    df: DataFrame, table_dir: str, partition_by: str | None = None
) -> DataFrame:
    table = VersionedTable(df.sparkSession, table_dir, partition_by)
    table.replace(df)
    return table.read()


def with_flight_fields(lines: DataFrame) -> DataFrame:
    """Parse each CSV ``line``, adding ``cells`` and typed flight columns without dropping rows."""
    field_exprs = [
        f"{parse_sql(field_sql('cells', position), data_type)} AS {name}"
        for position, (name, data_type) in schemas.FLIGHT_POSITIONS.items()
    ]
    return lines.withColumn("cells", csv_cells("line")).selectExpr("*", *field_exprs)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check each flight ``line`` fails, or null if valid."""
    parse_failed_sql = " OR ".join(
        f"({name} IS NULL AND cells[{position}] != '')"
        for position, (name, data_type) in schemas.FLIGHT_POSITIONS.items()
        if data_type != "string"
    )
    required_columns = [
        name for name in schemas.FLIGHT_FIELDS if name not in _TIMING_COLUMNS
    ]
    reason_sql = f"""
        CASE WHEN size(cells) < {schemas.FLIGHT_MIN_WIDTH} THEN 'short'
             WHEN {parse_failed_sql} THEN 'unreadable'
             WHEN {_any_null_sql(required_columns)} THEN 'missing'
             WHEN flight_year != year(flight_date) OR flight_month != month(flight_date)
                  OR flight_day != day(flight_date) THEN 'inconsistent'
             WHEN cancelled != 1 AND diverted != 1 AND ({_any_null_sql(_TIMING_COLUMNS)}) THEN 'untimed'
        END AS reason"""
    return with_flight_fields(lines).selectExpr(*lines.columns, reason_sql)


def _any_null_sql(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def quarantine_flights(
    lines: DataFrame, clean_dir: str, quarantine_dir: str
) -> DataFrame:
    """Quarantine flight lines that downstream jobs would fail on or silently skip.

    Valid lines are written unchanged to ``clean_dir`` as text. Invalid lines are written to
    ``quarantine_dir`` as Parquet, with their ``reason``, and returned.
    """
    spark = lines.sparkSession
    require_paths_absent(spark, clean_dir, quarantine_dir)
    validated = materialize(with_rejection_reason(lines))
    write_lines(validated.filter("reason IS NULL"), clean_dir)
    validated.filter("reason IS NOT NULL").write.parquet(quarantine_dir)
    return spark.read.schema(validated.schema).parquet(quarantine_dir)
