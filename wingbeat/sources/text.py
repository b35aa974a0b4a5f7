"""Readers for flight CSV and tab-separated music files.

Parsing is permissive: malformed lines never fail a read, and empty, missing or unparseable fields
become null. Header lines are treated as ordinary records. Whitespace-only lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wingbeat.functions.parsing import csv_cells, field_sql, parse_sql, split_tsv_line
from wingbeat.sources import schemas
from wingbeat.sources.schemas import PositionalSchema, Schema

# With Spark's default limit of 20,480 columns, a single oversized line would fail the whole scan.
_MAX_COLUMNS_OPTIONS = {"maxColumns": "1000000"}
QUOTED_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', **_MAX_COLUMNS_OPTIONS}
_NON_BLANK_PATTERN = r"\S"
# Maximum input bytes per micro-batch; a larger file is processed in a batch of its own.
BATCH_BYTES = 64 << 30


def unquoted_csv_options(sep: str) -> dict[str, str]:
    """Return CSV reader options that disable quoting and split on every ``sep``."""
    # Spark treats an empty quote option as NUL, which can occur in a line; a carriage return cannot.
    return {"sep": sep, "quote": "\r", **_MAX_COLUMNS_OPTIONS}


def build_cast_exprs(schema: Schema) -> list[str]:
    """Build SQL expressions that cast each string column in ``schema`` to its declared type."""
    return [
        f"{parse_sql(f'`{name}`', type_name)} AS `{name}`"
        for name, type_name in schema.items()
    ]


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the string columns named in ``schema`` and cast them to their declared types."""
    return df.selectExpr(*build_cast_exprs(schema))


def _scan_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    positions: PositionalSchema,
    options: dict[str, str],
) -> DataFrame:
    """Scan the leading fields as strings.

    The schema extends one field past the last required one. As long as at least one column is
    pruned, Spark selects fields by position instead of treating lines with a different field count
    as malformed.
    """
    return (
        reader.schema(_build_string_ddl(positions, max(positions) + 2))
        .options(**options)
        .csv(path)
    )


def _build_string_ddl(positions: PositionalSchema, width: int) -> str:
    names = [
        positions[pos][0] if pos in positions else f"_c{pos}" for pos in range(width)
    ]
    return schemas.to_ddl(dict.fromkeys(names, "string"))


def read_by_position(
    spark: SparkSession, path: str, positions: PositionalSchema, sep: str = "\t"
) -> DataFrame:
    """Read fields by position from unquoted files with any number of fields per line."""
    return cast_to_schema(
        _scan_csv(spark.read, path, positions, unquoted_csv_options(sep)),
        dict(positions.values()),
    )


def read_delimited(
    spark: SparkSession, path: str, schema: Schema, sep: str = "\t"
) -> DataFrame:
    """Read unquoted files whose leading fields are the columns of ``schema``."""
    return read_by_position(spark, path, dict(enumerate(schema.items())), sep)


def parse_tsv_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse a tab-separated ``line`` column using the same rules as ``read_delimited``."""
    split_lines = lines.filter(F.col("line").rlike(_NON_BLANK_PATTERN)).select(
        split_tsv_line("line").alias("cells")
    )
    field_exprs = [
        f"{field_sql('cells', position)} AS {name}"
        for position, name in enumerate(schema)
    ]
    return cast_to_schema(split_lines.selectExpr(*field_exprs), schema)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the 13 fields the jobs use from quoted flight CSV files, including malformed lines."""
    # Close any unterminated quote, which would otherwise be parsed as part of the field value.
    quote_count_sql = """octet_length(value) - octet_length(replace(value, '"'))"""
    balanced_line = F.expr(
        f"""IF(({quote_count_sql}) % 2 = 1, concat(value, '"'), value)"""
    )
    schema_ddl = _build_string_ddl(schemas.FLIGHT_POSITIONS, schemas.FLIGHT_FULL_WIDTH)
    lines = spark.read.text(path).filter(F.col("value").rlike(_NON_BLANK_PATTERN))
    parsed = lines.select(
        F.inline(F.array(F.from_csv(balanced_line, schema_ddl, QUOTED_CSV_OPTIONS)))
    )
    return cast_to_schema(parsed, schemas.FLIGHT_FIELDS)


def scan_flights(
    spark: SparkSession,
    path: str,
    date_as_text: bool = False,
    positions: PositionalSchema = schemas.FLIGHT_POSITIONS,
) -> DataFrame:
    """Scan flights with a non-null ``cancelled`` field, which every report requires.

    This is faster than ``read_flights`` because it supports column pruning and predicate pushdown
    on string columns. With ``date_as_text``, ``flight_date`` remains a raw string, so identical
    malformed dates still match.
    """
    return _scan_flights_with_cancelled_flag(spark.read, path, positions, date_as_text)


def _scan_flights_with_cancelled_flag(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    positions: PositionalSchema,
    date_as_text: bool,
) -> DataFrame:
    schema = dict(positions.values()) | (
        {"flight_date": "string"} if date_as_text else {}
    )
    return cast_to_schema(
        _scan_csv(reader, path, positions, QUOTED_CSV_OPTIONS).filter(
            "cancelled IS NOT NULL"
        ),
        schema,
    )


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of quoted CSV, including empty lines, as a ``cells`` array of all its fields."""
    return spark.read.text(path).select(csv_cells("value").alias("cells"))


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that picks up new files regardless of modification time.

    By default, Spark silently skips files more than a week older than the newest it has seen.
    Backlogs are processed in micro-batches of ``batch_bytes`` to limit reprocessing after a restart.
    """
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def stream_flights(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream flight CSV files as they arrive in a directory, parsed as in ``scan_flights``."""
    reader = create_file_stream_reader(spark, batch_bytes)
    return _scan_flights_with_cancelled_flag(
        reader, path, schemas.FLIGHT_POSITIONS, date_as_text=False
    )
