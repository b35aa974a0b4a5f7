"""Song popularity reports and artist ID resolution."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.genres import (
    filter_valid_plays,
    sum_listens_by,
    most_played_first,
)
from wingbeat.operators.graph import connected_components
from wingbeat.operators.ordering import top_k
from wingbeat.operators.skew import broadcast_if_small, lookup_join
from wingbeat.workspace import checkpoint_df

# Pre-merge sketches into this many groups so that no single task reads one from every partition.
_SKETCH_GROUPS = 256


def get_top_songs(plays: DataFrame, tracks: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most played songs with their listener count, title and artist.

    Title and artist come from the song's lowest ``track_id``. Distinct listeners are counted only
    for the top songs, to avoid shuffling all other plays.
    """
    totals = sum_listens_by(
        plays.filter("song_id IS NOT NULL AND listen_count > 0"), "song_id"
    )
    top_songs = checkpoint_df(top_k(totals, most_played_first("song_id"), k))
    top_song_ids = broadcast_if_small(top_songs.select("song_id"), k)
    listener_counts = (
        filter_valid_plays(plays)
        .join(top_song_ids, "song_id", "left_semi")
        .groupBy("song_id")
        .agg(F.expr("count(DISTINCT user_id) AS n_listeners"))
    )
    first_tracks = (
        tracks.join(top_song_ids, "song_id", "left_semi")
        .groupBy("song_id")
        .agg(F.expr("min_by(struct(song_title, artist_name), track_id) AS track"))
    )
    return (
        top_songs.join(broadcast_if_small(listener_counts, k), "song_id", "left")
        .join(broadcast_if_small(first_tracks, k), "song_id", "left")
        .selectExpr(
            "place",
            "song_id",
            "track.*",
            "listen_count",
            "coalesce(n_listeners, 0) AS n_listeners",
        )
    )


def find_heavy_hitter_songs(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find songs that account for at least ``min_share`` of all play rows.

    Uses a fixed-size frequent-items sketch in a single pass, without shuffling by song ID. The
    sketch overestimates ``n_rows`` by at most ``3.5 / n_tracked`` of all rows, a third of
    ``min_share``, so songs below half the threshold are never returned.
    """
    n_tracked = math.ceil(11 / min_share)
    n_reported = math.ceil(2 / min_share)
    sketches = (
        plays.filter("song_id IS NOT NULL")
        .withColumn("sketch_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(song_id, {n_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global sketch merge would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        F.expr("sum(n) AS n"),
    )
    return (
        merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {n_reported}))", "n")
        .filter(F.expr("count / n") >= min_share)
        .selectExpr("item AS song_id", "count AS n_rows")
    )


def resolve_artist_identities(tracks: DataFrame) -> DataFrame:
    """Group artist IDs that are transitively linked by a shared ``artist_mbid`` or ``song_id``.

    Artists that share a value each get an edge to the lowest ID among them, avoiding pairwise edges.
    """
    artist_tracks = tracks.filter("artist_id IS NOT NULL")
    match_keys = artist_tracks.unpivot(
        "artist_id", ["artist_mbid", "song_id"], "kind", "value"
    )
    match_keys = match_keys.filter("value != ''")
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.expr("min(artist_id) AS root"), F.expr("max(artist_id) AS last"))
        .filter("root != last")
    )
    edges = lookup_join(match_keys, shared_keys, ["kind", "value"]).filter(
        "artist_id != root"
    )
    members = connected_components(edges.selectExpr("artist_id AS node", "root"))
    group_sizes = members.groupBy("root").agg(F.expr("count(*) + 1 AS group_size"))
    roots = group_sizes.selectExpr("*", "root AS node")
    artist_groups = lookup_join(members, group_sizes, ["root"]).unionByName(roots)
    return (
        artist_tracks.select("artist_id")
        .distinct()
        .join(artist_groups.withColumnRenamed("node", "artist_id"), "artist_id", "left")
        .selectExpr(
            "artist_id",
            "coalesce(root, artist_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
