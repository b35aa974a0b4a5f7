"""Query plans for genre, artist, song and listener reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.operators import genres as catalogue
from wingbeat.reports import co_listening, genres, songs
from wingbeat.sources.tables import load, load_music


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played genres for songs released since 2000."""
    return catalogue.get_top_genres(*load_music(spark, data_dir))


def top_genres_first_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played genres for songs released from 2000 to 2010."""
    return catalogue.get_top_genres(
        *load_music(spark, data_dir), max_year=catalogue.FIRST_DECADE_END
    )


def song_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each track released since 2000 to all of its artist's genres."""
    _, tracks, artist_tags = load_music(spark, data_dir)
    columns = ("track_id", "song_id", "artist_id", "release_year")
    recent_tracks = catalogue.filter_by_release_year(tracks).select(*columns)
    return catalogue.join_song_genres(recent_tracks, artist_tags).select(
        *columns, "genre"
    )


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by plays of songs released since 2000, with a 2000-2010 subtotal."""
    return genres.build_genre_ranking(*load_music(spark, data_dir))


def top_genres_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played genres per release year."""
    return genres.get_top_by_release_year(*load_music(spark, data_dir))


def genre_split_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plays per genre, splitting a song's plays across its genres to avoid double counting."""
    return genres.allocate_plays_to_genres(*load_music(spark, data_dir))


def genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by distinct listener count."""
    return genres.rank_by_distinct_listeners(*load_music(spark, data_dir))


def approx_genre_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per genre, by release year and across all years since 2000."""
    return genres.estimate_distinct_listeners(*load_music(spark, data_dir))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per genre, for songs released since 2000."""
    return genres.get_top_artists(*load_music(spark, data_dir))


def listener_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's most played genre and its share of their total plays."""
    return genres.get_favourite_genres(*load_music(spark, data_dir))


def genre_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plays dropped from the genre ranking by reason, and join fan-out for the rest."""
    return genres.audit_join_coverage(*load_music(spark, data_dir))


def genre_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres after normalizing tag case and spacing."""
    return genres.rank_normalized_genres(*load_music(spark, data_dir))


def genre_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often pairs of genre tags co-occur on the same artist."""
    return genres.compute_tag_cooccurrence(load(spark, data_dir, "artist_tags"))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs with their listener count, title and artist."""
    return songs.get_top_songs(
        load(spark, data_dir, "plays"), load(spark, data_dir, "tracks")
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs (at least 0.1% of all play rows), which cause join skew."""
    return songs.find_heavy_hitter_songs(load(spark, data_dir, "plays"))


def song_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's ten nearest neighbours by listener overlap."""
    return co_listening.find_song_neighbours(load(spark, data_dir, "plays"))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs linked by a shared external ID or song in the catalogue."""
    return songs.resolve_artist_identities(load(spark, data_dir, "tracks"))
