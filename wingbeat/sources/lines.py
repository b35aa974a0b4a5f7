"""Read and write raw text as rows of ``line_id``, ``source_file`` and ``line``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.operators.ordering import SortedRows


def source_file_name() -> Column:
    """Return the source file name for each row of a file scan.

    A file too large for one writer may arrive as part files in a ``source_file=<name>`` directory.
    """

    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(
        "_metadata.file_path", "/source_file=([^/]+)/[^/]+$", 1
    )
    file_name = percent_decode(F.col("_metadata.file_name"))
    return (
        F.when(partition_value != "", percent_decode(percent_decode(partition_value)))
        .otherwise(file_name)
        .alias("source_file")
    )


def source_file_copy_id() -> Column:
    """Return a hash that distinguishes deliveries of the same file name in a file scan.

    Deliveries differ by directory, or by the UUID that Spark gives all part files of one write.
    """
    parent_dir = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    write_id = F.regexp_extract("_metadata.file_name", r"^part-\d+-([0-9a-f-]{36})", 1)
    return F.xxhash64(parent_dir, write_id).alias("copy")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, numbered by file path and then by position in the file."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        source_file_name(),
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    sorted_lines = SortedRows(
        lines, [], ["file_path", "file_block_start", "read_order"]
    )
    return sorted_lines.numbered("line_id").select("line_id", "source_file", "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the lines unchanged to a new directory, letting Spark split them into files."""
    lines.select("line").write.mode("errorifexists").text(path)


def append_by_source_file(lines: DataFrame, path: str) -> None:
    """Append the lines to ``path``, partitioned by ``source_file``. See ``source_file_name``."""
    lines.select("source_file", "line").write.mode("append").partitionBy(
        "source_file"
    ).text(path)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at ``path`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(path)
    digest_sql = (
        "concat_ws('/', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return files.selectExpr(digest_sql).first()[0]
