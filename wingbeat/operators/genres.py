"""Attribute plays to genres by joining through tracks and artists.

A song inherits its artist's genres. Unless a function says otherwise, nothing is deduplicated: a
play counts in full for every track of its song and every tag of that track's artist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.functions.parsing import to_int
from wingbeat.operators.ordering import with_global_rank, top_k
from wingbeat.operators.skew import (
    repartition_by_half_size,
    lookup_join,
    repartition_by_size,
    split_hot_keys,
    skew_join,
)
from wingbeat.workspace import materialize

# Release year range and number of entries for the genre rankings.
FIRST_YEAR = 2000
FIRST_DECADE_END = 2010
DEFAULT_TOP_K = 10


def filter_by_release_year(
    tracks: DataFrame, min_year: int = FIRST_YEAR, max_year: int | None = None
) -> DataFrame:
    """Filter tracks to a year range, optionally open-ended, with ``release_year`` as an integer."""
    year = F.col("release_year")
    if dict(tracks.dtypes)["release_year"] == "string":
        tracks = tracks.withColumn("release_year", to_int("release_year"))
    return tracks.filter(
        year >= min_year if max_year is None else year.between(min_year, max_year)
    )


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a non-null ``user_id`` and ``song_id`` and a positive ``listen_count``."""
    return plays.filter(
        "user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count > 0"
    )


def aggregate_listener_songs(plays: DataFrame) -> DataFrame:
    """Sum ``listen_count`` per listener and song, using a single shuffle.

    ``n_heard`` is the listener's distinct song count. ``listener`` is a numeric surrogate key that
    can replace the long ``user_id`` in later shuffles. It is not stable across evaluations, so
    materialize the result before using it.
    """
    user_window = Window.partitionBy("user_id")
    partitioned = repartition_by_size(
        filter_valid_plays(plays).select("user_id", "song_id", "listen_count"),
        "user_id",
    )
    return (
        sum_listens_by(partitioned, "user_id", "song_id")
        .withColumn("n_heard", F.count("*").over(user_window))
        .withColumn("listener", F.monotonically_increasing_id())
        .withColumn("listener", F.min("listener").over(user_window))
    )


def deduplicate_tags(artist_tags: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null artist and genre."""
    valid_tags = artist_tags.filter("artist_id IS NOT NULL AND genre IS NOT NULL")
    return valid_tags.select("artist_id", "genre").distinct()


def get_song_artists(tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct pairs of non-null song and artist within each ``by`` group."""
    valid_tracks = tracks.filter("song_id IS NOT NULL AND artist_id IS NOT NULL")
    return valid_tracks.select("song_id", "artist_id", *by).distinct()


def join_song_genres(tracks: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Join tracks to their artists' tags, returning one row per track and tag row."""
    return skew_join(tracks, artist_tags, ["artist_id"])


def compute_genre_weights(tracks: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Compute ``weight`` per song and genre: how many times one play counts toward that genre."""
    track_counts = tracks.groupBy("song_id", "artist_id").agg(
        F.expr("count(*) AS n_tracks")
    )
    tag_counts = artist_tags.groupBy("artist_id", "genre").agg(
        F.expr("count(*) AS n_tags")
    )
    joined = lookup_join(track_counts, tag_counts, ["artist_id"])
    return joined.groupBy("song_id", "genre").agg(
        F.expr("sum(n_tracks * n_tags) AS weight")
    )


def get_distinct_song_genres(tracks: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Return song and genre pairs, deduplicated across tracks, artists and tag rows.

    The result is materialized because every caller reads it more than once.
    """
    joined = lookup_join(
        get_song_artists(tracks), deduplicate_tags(artist_tags), ["artist_id"]
    )
    return materialize(joined.select("song_id", "genre").distinct())


def sum_listens_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``listen_count`` grouped by ``keys``; null if all of a group's counts are null."""
    return df.groupBy(*keys).agg(F.expr("sum(listen_count) AS listen_count"))


def with_song_listens(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Add each song's total ``listen_count`` to ``songs``, dropping songs with no plays.

    Plays are aggregated before the join, so the largest table shuffles one row per song per task.
    """
    return lookup_join(songs, sum_listens_by(plays, "song_id"), ["song_id"])


def sum_artist_listens(
    plays: DataFrame, tracks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum listens by artist and the track columns in ``by``."""
    track_listens = with_song_listens(tracks.select("song_id", "artist_id", *by), plays)
    return sum_listens_by(track_listens, "artist_id", *by)


def sum_genre_listens(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum listens by genre and the track columns in ``by``.

    Equivalent to summing over the three-way join. Pre-aggregating by song and then by artist
    avoids fan-out in both joins.
    """
    joined = lookup_join(
        artist_tags, sum_artist_listens(plays, tracks, by), ["artist_id"]
    )
    return sum_listens_by(joined, *by, "genre")


def join_plays_to_genres(plays: DataFrame, song_genres: DataFrame) -> DataFrame:
    """Join each play to every genre row of its song, for listener-level analysis."""
    return skew_join(plays, song_genres.select("song_id", "genre"), ["song_id"])


def sum_listener_genre_listens(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    by_listener: bool = False,
) -> DataFrame:
    """Sum listens by listener and genre, counting a play once per distinct genre of its song.

    ``by_listener`` partitions the result so that a later grouping by ``user_id`` needs no shuffle.
    The join spreads a listener's plays across partitions, so only hot keys are worth aggregating
    before the repartition.
    """
    genres = get_distinct_song_genres(tracks, artist_tags)
    if not by_listener:
        return sum_listens_by(
            join_plays_to_genres(filter_valid_plays(plays), genres), "user_id", "genre"
        )

    regular_plays, hot_plays = split_hot_keys(filter_valid_plays(plays), ["user_id"])
    genre_plays = join_plays_to_genres(regular_plays, genres).select(
        "user_id", "listen_count", "genre"
    )
    if hot_plays is None:
        return sum_listens_by(
            repartition_by_half_size(genre_plays, "user_id"), "user_id", "genre"
        )
    # The union scans the plays twice, which already halves the partition size.
    genre_plays = genre_plays.unionByName(
        sum_listens_by(join_plays_to_genres(hot_plays, genres), "user_id", "genre")
    )
    return sum_listens_by(
        repartition_by_size(genre_plays, "user_id"), "user_id", "genre"
    )


def most_played_first(tie_break: str = "genre") -> list[Column]:
    """Return the ranking order: ``listen_count`` descending, nulls last, then ``tie_break``."""
    return [F.desc("listen_count"), F.asc(tie_break)]


def rank_genres(totals: DataFrame) -> DataFrame:
    """Add ``place``, each genre's rank by listen count."""
    return with_global_rank(totals, most_played_first())


def get_top_genres(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
    max_year: int | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most played genres for a range of release years, ranked in ``place``."""
    totals = sum_genre_listens(
        plays, filter_by_release_year(tracks, min_year, max_year), artist_tags
    )
    return top_k(totals, most_played_first(), k)
