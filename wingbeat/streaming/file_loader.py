"""Incremental, exactly-once ingestion of flight files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wingbeat.jobs.ingest import with_flight_fields
from wingbeat.operators.ordering import get_latest_by_key
from wingbeat.operators.skew import lookup_join
from wingbeat.sources import schemas
from wingbeat.sources.lines import source_file_copy_id, source_file_name
from wingbeat.sources.text import BATCH_BYTES, create_file_stream_reader
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable
from wingbeat.streaming import runner
from wingbeat.workspace import checkpoint_with_metrics

_FILE_COPY_KEYS = ["source_file", "copy"]
_LEDGER_SCHEMA = (
    "source_file string, copy bigint, n_lines bigint, n_loaded bigint,"
    " first_date date, last_date date"
)


def get_loaded_flights_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    """Return the loader's typed output table, in which each row records its ``source_file``."""
    return VersionedTable(spark, f"{state_dir}/flights", partition_by="flight_year")


def load_new_files(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append flight files that have landed since the last run, resuming any interrupted run.

    Files are identified by name and must arrive atomically, e.g. by being moved into place. A
    backlog is loaded in batches of ``batch_bytes``, and a file's parts may span several batches.
    A line is loaded if it has all required fields and an integer year. Returns the ledger: the
    total, loaded and rejected line counts and the date range of each file.
    """
    flights_table = get_loaded_flights_table(spark, state_dir)
    ledger_table = _get_ledger_table(spark, state_dir)

    def process_batch(lines: DataFrame, idempotency_key: IdempotencyKey) -> None:
        if ledger_table.holds(idempotency_key):
            return
        selected_files, metrics = checkpoint_with_metrics(
            _deduplicate_file_copies(lines, ledger_table.read()), n="count(*)"
        )
        selected_lines = lookup_join(
            lines, selected_files, _FILE_COPY_KEYS, "left_semi", metrics["n"]
        )
        flights_table.append(_parse_flight_records(selected_lines), idempotency_key)
        ledger_table.append(
            _entries(selected_files, flights_table.read_last_write()), idempotency_key
        )
        flights_table.compact()
        ledger_table.compact()

    raw_lines = create_file_stream_reader(spark, batch_bytes).text(
        landing_dir, recursiveFileLookup=True
    )
    stream = raw_lines.select(
        source_file_name(), source_file_copy_id(), F.col("value").alias("line")
    )
    ledger_table.create_if_absent(StructType.fromDDL(_LEDGER_SCHEMA))
    runner.start(stream, process_batch, state_dir, interval=None).awaitTermination()
    return read_ledger(spark, state_dir)


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return one row of load statistics per ingested file."""
    ledger = _get_ledger_table(spark, state_dir).read()
    return ledger.groupBy("source_file").agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_loaded) AS n_loaded"),
        F.expr("sum(n_lines - n_loaded) AS n_rejected"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
    )


def _get_ledger_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    """Return the ledger table, which has one entry per file per batch."""
    return VersionedTable(spark, f"{state_dir}/ledger", history=runner.RESULT_HISTORY)


def _deduplicate_file_copies(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Select one copy of each file to load, with its line count in this batch as ``n_lines``.

    Spark tracks processed files by path. Accepting only the first ingested copy also prevents
    duplicates when the same file arrives under another path.
    """
    ingested_copies = ledger.selectExpr("source_file", "copy AS begun").distinct()
    batch_copies = lines.groupBy(*_FILE_COPY_KEYS).agg(F.expr("count(*) AS n_lines"))
    eligible_copies = batch_copies.join(ingested_copies, "source_file", "left").filter(
        "copy = coalesce(begun, copy)"
    )
    return get_latest_by_key(eligible_copies.drop("begun"), ["source_file"], ["copy"])


def _parse_flight_records(lines: DataFrame) -> DataFrame:
    # The inline() generator blocks predicate pushdown, which would split each line a second time.
    record_expr = f"struct(size(cells) AS width, {', '.join(schemas.FLIGHT_FIELDS)})"
    parsed = with_flight_fields(lines).selectExpr(
        "source_file", f"inline(array({record_expr}))"
    )
    is_valid = f"width >= {schemas.FLIGHT_MIN_WIDTH} AND flight_year IS NOT NULL"
    return parsed.filter(is_valid).drop("width")


def _entries(selected_files: DataFrame, records: DataFrame) -> DataFrame:
    load_stats = records.groupBy("source_file").agg(
        F.expr("count(*) AS n_loaded"),
        F.expr("min(flight_date) AS first_date"),
        F.expr("max(flight_date) AS last_date"),
    )
    return selected_files.join(load_stats, "source_file", "left").fillna(
        0, ["n_loaded"]
    )
