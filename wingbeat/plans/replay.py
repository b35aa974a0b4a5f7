"""Replay stored tables as job inputs: text files or incremental batches.

Every row is delivered unchanged, exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wingbeat.jobs.top_genres import MusicFolders
from wingbeat.sources.lines import write_lines
from wingbeat.sources.tables import load
from wingbeat.sources.text import create_file_stream_reader
from wingbeat.streaming.runner import current_result
from wingbeat.workspace import make_scratch_folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path in shared scratch space that does not exist yet."""
    return f"{make_scratch_folder(spark, purpose)}/{purpose}"


def write_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table of raw input lines as text files and return the output directory."""
    path = new_scratch_path(spark, table)
    write_lines(load(spark, data_dir, table), path)
    return path


def write_music_files(spark: SparkSession, data_dir: str) -> MusicFolders:
    """Write the raw play, track and tag lines as text files."""
    tables = ("play_lines", "track_lines", "tag_lines")
    return MusicFolders(*[write_text_files(spark, data_dir, table) for table in tables])


def split_into_batches(
    df: DataFrame, arrival: str, n_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ``arrival``, a non-null numeric expression."""
    arrival_order = F.expr(arrival)
    quantiles = F.percentile_approx(
        arrival_order, [n / n_batches for n in range(1, n_batches)], 100
    )
    bounds = df.select(quantiles).first()[0] or [0] * (n_batches - 1)
    inner_ranges = [
        (arrival_order > low) & (arrival_order <= high)
        for low, high in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            arrival_order <= bounds[0],
            *inner_ranges,
            arrival_order > bounds[-1],
        )
    ]


def replay_as_stream(
    df: DataFrame,
    arrival: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    read_result: Callable[[SparkSession, str], DataFrame] = current_result,
) -> DataFrame:
    """Replay ``df`` through a streaming job in batches, restarting the query between them.

    ``start_query`` takes the stream and a state directory. Returns the job's final result.
    """
    spark = df.sparkSession
    landing_dir = make_scratch_folder(spark, "landing")
    state_dir = make_scratch_folder(spark, "state")
    for batch in split_into_batches(df, arrival):
        batch.write.mode("append").parquet(landing_dir)
        start_query(
            create_file_stream_reader(spark).schema(df.schema).parquet(landing_dir),
            state_dir,
        ).awaitTermination()
    return read_result(spark, state_dir)
