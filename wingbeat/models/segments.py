"""Cluster listeners into segments by their genre distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.models.vectors import build_kmeans, with_sparse_features
from wingbeat.operators.genres import sum_listener_genre_listens
from wingbeat.operators.ordering import with_global_rank
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import checkpoint_with_metrics, materialize

# Distances below this are floating-point error, not a real difference between profiles.
_DISTANCE_EPSILON = 1e-6


def segment_listeners(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    k: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Assign each listener a ``segment`` out of ``k``, with the ``distance`` to its centroid.

    Segments come from k-means on profiles: each listener's plays per genre, normalized to sum to 1.
    All ``k`` segments are used if there are at least ``k`` distinct profiles.
    """
    vocabulary = artist_tags.filter("genre IS NOT NULL").select("genre").distinct()
    genre_index, metrics = checkpoint_with_metrics(
        with_global_rank(vocabulary, ["genre"]).selectExpr(
            "genre", "place - 1 AS axis"
        ),
        n="count(*)",
    )
    n_features = metrics["n"]
    listens = sum_listener_genre_listens(plays, tracks, artist_tags)
    profiles = _build_genre_profiles(
        lookup_join(listens, genre_index, ["genre"], n_lookup=n_features)
    )
    profiles = with_sparse_features(profiles, n_features, "mix")
    if profiles.isEmpty():
        return _with_centroid_distance(profiles.withColumn("segment", F.lit(0)), 0)

    model = build_kmeans("segment", k=k, seed=seed, maxIter=50, tol=1e-3).fit(profiles)
    assignments = model.transform(profiles).drop("features")
    non_empty_segments = {
        segment for segment, size in enumerate(model.summary.clusterSizes) if size
    }
    for segment in sorted(set(range(k)) - non_empty_segments):
        assignments = _fill_empty_segment(assignments, segment, k * n_features)
    return _with_centroid_distance(assignments, k * n_features)


def _build_genre_profiles(listens: DataFrame) -> DataFrame:
    """Return one row per listener with ``mix``, a sparse array of play shares by genre."""
    shares = "transform(counts, entry -> struct(entry.axis, entry.listen_count / total AS value))"
    return (
        listens.groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(struct(axis, listen_count))) AS counts"),
            F.expr("sum(listen_count) AS total"),
        )
        .selectExpr("user_id", f"{shares} AS mix")
    )


def _with_centroid_distance(
    assignments: DataFrame, n_centroid_entries: int
) -> DataFrame:
    """Add each profile's Euclidean ``distance`` to its segment's centroid.

    The squared distance is ``|x|^2 - 2 x.m + |m|^2``, which needs only nonzero entries of ``x``.
    """
    entries = assignments.selectExpr("user_id", "segment", "inline(mix)")
    # Each profile sums to 1, so a segment's shares sum to its listener count.
    centroids = (
        entries.groupBy("segment", "axis")
        .agg(F.expr("sum(value) AS total"))
        .selectExpr("*", "total / sum(total) OVER (PARTITION BY segment) AS mean")
        .selectExpr("*", "sum(mean * mean) OVER (PARTITION BY segment) AS mean_norm")
    )
    squared_distance = "sum(value * (value - 2 * mean)) + max(mean_norm)"
    return (
        lookup_join(
            entries, centroids, ["segment", "axis"], n_lookup=n_centroid_entries
        )
        .groupBy("user_id", "segment")
        .agg(
            F.expr("count(*) AS n_genres"),
            F.expr(f"sqrt(greatest({squared_distance}, 0)) AS distance"),
        )
        .select("user_id", "n_genres", "segment", "distance")
    )


def _fill_empty_segment(
    assignments: DataFrame, segment: int, n_centroid_entries: int
) -> DataFrame:
    """Reassign the profile farthest from its centroid to a segment that k-means left empty."""
    candidates = _with_centroid_distance(assignments, n_centroid_entries).filter(
        F.col("distance") > _DISTANCE_EPSILON
    )
    farthest = candidates.join(assignments, "user_id").selectExpr(
        "max_by(mix, (distance, user_id))"
    )
    new_segment = F.when(F.col("mix") == farthest.scalar(), segment).otherwise(
        F.col("segment")
    )
    return materialize(assignments.withColumn("segment", new_segment))
