"""Incrementally update the three music tables and their genre chart, one delivery at a time.

Each table commits the delivery ID atomically with its rows, and the chart is updated last. The
chart therefore never reflects a partial delivery, and a retry only runs the unfinished steps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wingbeat.functions.parsing import split_tsv_line
from wingbeat.operators import genres
from wingbeat.operators.ordering import get_latest_by_key
from wingbeat.operators.skew import lookup_join
from wingbeat.sources import schemas
from wingbeat.sources.text import parse_tsv_lines
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable
from wingbeat.workspace import materialize_with_count, materialize


class MusicLines(NamedTuple):
    """Raw inputs for one delivery, each with a TSV ``line`` column; tracks also have ``line_id``."""

    plays: DataFrame
    tracks: DataFrame
    artist_tags: DataFrame


class MusicTables(NamedTuple):
    """The persisted tables. ``song_listens`` is pre-aggregated to avoid a full scan of plays."""

    plays: VersionedTable
    song_listens: VersionedTable
    tracks: VersionedTable
    artist_tags: VersionedTable
    chart: VersionedTable


def get_music_tables(spark: SparkSession, state_dir: str) -> MusicTables:
    """Return the versioned music tables under ``state_dir``."""
    return MusicTables(
        *(VersionedTable(spark, f"{state_dir}/{name}") for name in MusicTables._fields)
    )


def store_music(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame, state_dir: str
) -> None:
    """Overwrite the tables and initialize the chart with identical before and after values."""
    tables = get_music_tables(plays.sparkSession, state_dir)
    tables.plays.replace(plays.select(*schemas.PLAYS))
    tables.song_listens.replace(_aggregate_song_listens(plays))
    tables.tracks.replace(tracks.select(*schemas.TRACKS))
    tables.artist_tags.replace(artist_tags.select(*schemas.ARTIST_TAGS))
    chart = _build_genre_chart(tables)
    tables.chart.replace(_compare_charts(chart, chart))


def apply_delivery(lines: MusicLines, state_dir: str, delivery_id: str) -> DataFrame:
    """Apply a delivery idempotently, keyed by ``delivery_id``, and return the chart.

    Plays are appended. Each track is upserted from its last line with the expected field count.
    An artist's tags are replaced if the delivery has a non-null genre for that artist. The chart
    has each ``genre`` with its count and rank before and after the latest delivery, or nulls
    where it had no plays.
    """
    tables = get_music_tables(lines.plays.sparkSession, state_dir)
    delivery_key = IdempotencyKey(delivery_id)
    if not tables.chart.exists():
        raise FileNotFoundError(f"no music tables at {state_dir}")
    if (
        incomplete_ids := tables.plays.sources()
        - tables.chart.sources()
        - {delivery_id}
    ):
        raise ValueError(
            f"delivery {min(incomplete_ids)} was stopped midway and must be run again"
        )
    if not tables.chart.holds(delivery_key):
        tables.plays.append(parse_tsv_lines(lines.plays, schemas.PLAYS), delivery_key)
        new_plays = tables.plays.read_last_write().drop("user_id")
        tables.song_listens.update(
            lambda df: _aggregate_song_listens(df.union(new_plays)), delivery_key
        )
        tables.tracks.update(
            lambda df: _replace_by_key(df, _parse_latest_tracks(lines), "track_id"),
            delivery_key,
        )
        tables.artist_tags.update(
            lambda df: _replace_by_key(df, _tags(lines), "artist_id"), delivery_key
        )
        tables.chart.update(
            lambda df: _compare_charts(df, _build_genre_chart(tables)), delivery_key
        )
        tables.plays.compact()
    return tables.chart.read()


def _aggregate_song_listens(plays: DataFrame) -> DataFrame:
    return genres.sum_listens_by(plays.filter("listen_count IS NOT NULL"), "song_id")


def _parse_latest_tracks(lines: MusicLines) -> DataFrame:
    valid_lines = lines.tracks.withColumn("cells", split_tsv_line("line")).filter(
        f"size(cells) = {len(schemas.TRACKS)} AND cells[0] != ''"
    )
    latest_lines = get_latest_by_key(
        valid_lines.selectExpr("cells[0] AS id", "line_id", "line"), ["id"], ["line_id"]
    )
    return parse_tsv_lines(latest_lines, schemas.TRACKS)


def _tags(lines: MusicLines) -> DataFrame:
    tags = parse_tsv_lines(lines.artist_tags, schemas.ARTIST_TAGS)
    artists_with_genre = tags.filter("genre IS NOT NULL").select("artist_id").distinct()
    return lookup_join(tags, artists_with_genre, ["artist_id"], "left_semi")


def _replace_by_key(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows with a matching key."""
    updates, n_updates = materialize_with_count(updates)
    unchanged = lookup_join(
        existing, updates.select(key).distinct(), [key], "left_anti", n_updates
    )
    return unchanged.unionByName(updates)


def _build_genre_chart(tables: MusicTables) -> DataFrame:
    totals = genres.sum_genre_listens(
        tables.song_listens.read(),
        genres.filter_by_release_year(tables.tracks.read()),
        tables.artist_tags.read().filter("genre IS NOT NULL"),
    )
    ranked = genres.rank_genres(materialize(totals))
    return ranked.selectExpr(
        "genre", "listen_count AS count_after", "place AS place_after"
    )


def _compare_charts(previous: DataFrame, current: DataFrame) -> DataFrame:
    before = previous.filter("place_after IS NOT NULL").selectExpr(
        "genre", "count_after AS count_before", "place_after AS place_before"
    )
    joined = before.join(current, "genre", "full")
    return joined.select(
        "genre", "count_before", "count_after", "place_before", "place_after"
    )
