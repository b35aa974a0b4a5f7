"""Compute the most played genres from three directories of TSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wingbeat.operators.genres import (
    DEFAULT_TOP_K,
    FIRST_DECADE_END,
    FIRST_YEAR,
    get_top_genres,
)
from wingbeat.sources import catalog, schemas
from wingbeat.sources.filesystem import require_paths_absent
from wingbeat.sources.sinks import write_delimited
from wingbeat.sources.text import read_delimited, read_by_position
from wingbeat.workspace import checkpoint_df

TABLE_PREFIX = "music_"
_RESULT_TABLE = "top_genres"
_RESULT_SCHEMA = {"genre": "string", "listen_count": "bigint"}


class MusicFolders(NamedTuple):
    """Paths to the three music inputs; field names match the table names."""

    plays: str
    tracks: str
    artist_tags: str


def register_music_tables(
    spark: SparkSession, folders: MusicFolders, prefix: str = TABLE_PREFIX
) -> dict[str, DataFrame]:
    """Register external tables such as ``<prefix>plays``; return DataFrames by unprefixed name."""
    for table, path in folders._asdict().items():
        catalog.register_external_table(
            spark, prefix + table, schemas.TABLE_SCHEMAS[table], path
        )
    return {table: spark.table(prefix + table) for table in folders._fields}


def drop_music_tables(spark: SparkSession, prefix: str = TABLE_PREFIX) -> None:
    """Drop the three input tables and the result table without deleting their files."""
    for table in (*MusicFolders._fields, _RESULT_TABLE):
        catalog.drop_table(spark, prefix + table)


def append_top_genres(
    spark: SparkSession,
    folders: MusicFolders,
    result_dir: str,
    min_year: int = FIRST_YEAR,
    k: int = DEFAULT_TOP_K,
    prefix: str = TABLE_PREFIX,
    result_sep: str | None = None,
) -> DataFrame:
    """Register the music inputs as external tables and append the top genres to a result table.

    Not idempotent: each run appends its rows again. The output is Parquet, or delimited text if
    ``result_sep`` is given. Returns the full result table, ``<prefix>top_genres``.
    """
    tables = register_music_tables(spark, folders, prefix)
    catalog.register_result_table(
        spark, prefix + _RESULT_TABLE, _RESULT_SCHEMA, result_dir, result_sep
    )
    chart = get_top_genres(**tables, min_year=min_year, k=k)
    catalog.append_to_table(chart.drop("place"), prefix + _RESULT_TABLE)
    return spark.table(prefix + _RESULT_TABLE)


def write_top_genres(
    spark: SparkSession,
    folders: MusicFolders,
    output_dir: str,
    min_year: int = FIRST_YEAR,
    max_year: int | None = FIRST_DECADE_END,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write the top genres and their play counts for a range of release years as TSV.

    Returns ``place``, ``genre`` and ``listen_count``.
    """
    require_paths_absent(spark, output_dir)
    chart = get_top_genres(
        read_delimited(spark, folders.plays, schemas.PLAYS),
        read_by_position(spark, folders.tracks, schemas.TRACK_POSITIONS),
        read_delimited(spark, folders.artist_tags, schemas.ARTIST_TAGS),
        min_year,
        max_year,
        k,
    )
    chart = checkpoint_df(chart.orderBy("place"))
    write_delimited(chart.drop("place"), output_dir)
    return chart
