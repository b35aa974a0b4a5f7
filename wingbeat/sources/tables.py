"""Readers for the typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.sources import schemas
from wingbeat.sources.text import BATCH_BYTES, create_file_stream_reader


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the table ``name``."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[name])).parquet(path)


def stream_table(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, with the same schema as ``read_table``."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[name]))
        .parquet(path)
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def load_music(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ``plays``, ``tracks`` and ``artist_tags``, in that order."""
    return (
        load(spark, data_dir, "plays"),
        load(spark, data_dir, "tracks"),
        load(spark, data_dir, "artist_tags"),
    )
