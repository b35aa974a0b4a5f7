"""Merge incremental deliveries into the stored play totals and track catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.functions.parsing import split_tsv_line
from wingbeat.operators.genres import filter_valid_plays, sum_listens_by
from wingbeat.operators.ordering import get_latest_by_key
from wingbeat.sources import schemas
from wingbeat.sources.text import read_delimited, parse_tsv_lines
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable


def store_play_totals(plays: DataFrame, table_dir: str) -> None:
    """Overwrite a table with total play counts per user and song."""
    totals = sum_listens_by(filter_valid_plays(plays), "user_id", "song_id")
    VersionedTable(plays.sparkSession, table_dir).replace(
        totals.selectExpr("*", "'kept' AS merge_action")
    )


def merge_plays(
    spark: SparkSession, input_dir: str, table_dir: str, delivery_id: str
) -> DataFrame:
    """Add a delivery's play counts to the stored totals idempotently, keyed by ``delivery_id``.

    The ID is committed atomically with the new totals, so restarts and reruns cannot double-count
    a delivery. Returns the table; ``merge_action`` records each row's outcome in the last merge.
    """
    new_plays = filter_valid_plays(read_delimited(spark, input_dir, schemas.PLAYS))

    def merge_totals(existing: DataFrame) -> DataFrame:
        action_sql = """CASE WHEN bool_and(is_new) THEN 'inserted'
                         WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END"""
        return (
            existing.selectExpr(*schemas.PLAYS, "false AS is_new")
            .unionByName(new_plays.selectExpr("*", "true AS is_new"))
            .groupBy("user_id", "song_id")
            .agg(
                F.expr("sum(listen_count) AS listen_count"),
                F.expr(f"{action_sql} AS merge_action"),
            )
        )

    table = VersionedTable(spark, table_dir)
    table.update(merge_totals, IdempotencyKey(delivery_id))
    return table.read()


def store_tracks(tracks: DataFrame, table_dir: str) -> None:
    """Overwrite a table with the track catalogue."""
    VersionedTable(tracks.sparkSession, table_dir).replace(
        tracks.selectExpr(*schemas.TRACKS, "'kept' AS merge_action")
    )


def upsert_tracks(lines: DataFrame, table_dir: str, rejected_dir: str) -> DataFrame:
    """Upsert tracks from a newer export into the catalogue, using the last line for each track.

    The table at ``rejected_dir`` is overwritten with headers and lines that have no ID or the wrong
    field count. Returns the catalogue; ``merge_action`` records each row's outcome in this merge.
    """
    spark = lines.sparkSession
    cells = split_tsv_line("line")
    is_valid = (F.size(cells) == len(schemas.TRACKS)) & ~cells[0].isin("", "track_id")
    VersionedTable(spark, rejected_dir).replace(lines.filter(~is_valid))

    valid_lines = lines.filter(is_valid).select(
        cells[0].alias("track_id"), "line_id", "line"
    )
    updates = parse_tsv_lines(
        get_latest_by_key(valid_lines, ["track_id"], ["line_id"]), schemas.TRACKS
    ).select("track_id", F.struct(*schemas.TRACKS).alias("new"))

    def merge_tracks(existing: DataFrame) -> DataFrame:
        action_sql = """CASE WHEN old IS NULL THEN 'inserted'
                         WHEN new != old THEN 'updated' ELSE 'kept' END"""
        return (
            existing.select("track_id", F.struct(*schemas.TRACKS).alias("old"))
            .join(updates, "track_id", "full")
            .selectExpr("coalesce(new, old) AS track", f"{action_sql} AS merge_action")
            .select("track.*", "merge_action")
        )

    table = VersionedTable(spark, table_dir)
    table.update(merge_tracks)
    return table.read()
