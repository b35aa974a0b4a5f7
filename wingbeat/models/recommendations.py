"""Song recommendations based on popularity within clusters of similar listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.models.vectors import build_kmeans, with_sparse_features
from wingbeat.operators.genres import aggregate_listener_songs
from wingbeat.operators.ordering import SortedRows, with_global_rank
from wingbeat.operators.skew import broadcast_if_small, lookup_join, repartition_by_size
from wingbeat.workspace import materialize_with_count, materialize

# Songs are hashed into this many dimensions, which bounds the vector size without dropping any.
_AXES = 1 << 13
# A listener needs this many songs before one of them is held out.
_MIN_SONGS_TO_HOLD_OUT = 5


def recommend_songs(
    plays: DataFrame, k: int = 10, n_clusters: int = 16, seed: int = 7
) -> DataFrame:
    """Recommend to each listener the ``k`` unheard songs that score highest in their cluster.

    The implicit rating (``liking``) is 1 for one play, plus 1 for each doubling. ``score`` is a
    song's mean rating in the cluster. For a listener with ``n`` songs, the cluster's top ``n + k``
    contain ``k`` unheard ones, so the cost is linear in the number of plays, whereas scoring every
    song for every listener would need a cross join.
    """
    ratings = materialize(
        aggregate_listener_songs(plays).selectExpr(
            "user_id", "listener", "song_id", "length(bin(listen_count)) AS liking"
        )
    )
    song_aggs = [F.expr("count(*) AS audience"), F.expr("sum(liking) AS overall")]
    songs, n_songs = materialize_with_count(ratings.groupBy("song_id").agg(*song_aggs))
    listeners, n_listeners = materialize_with_count(
        _tastes(ratings.drop("user_id"), songs, n_songs, n_clusters, seed)
    )
    cluster_ratings = materialize(
        lookup_join(
            ratings.drop("user_id"), listeners, ["listener"], n_lookup=n_listeners
        )
    )
    depth = (listeners.agg(F.max("n_songs")).first()[0] or 0) + k
    rankings, n_ranked = materialize_with_count(
        _rank_songs_by_cluster(
            cluster_ratings, songs, listeners, n_listeners, n_clusters, depth
        )
    )
    heard_positions = lookup_join(
        cluster_ratings, rankings, ["taste", "song_id"], n_lookup=n_ranked
    )
    users = listeners.join(ratings.select("listener", "user_id").distinct(), "listener")
    recommendations = lookup_join(
        _get_top_unheard_positions(users, heard_positions, k),
        rankings,
        ["taste", "position"],
        n_lookup=n_ranked,
    )
    return recommendations.select("user_id", "place", "song_id", "score")


def _tastes(
    ratings: DataFrame, songs: DataFrame, n_songs: int, n_clusters: int, seed: int
) -> DataFrame:
    """Run k-means on all ratings and return each listener's ``n_songs`` and cluster (``taste``).

    Popular songs say little about taste, so songs are weighted by inverse listener frequency (IDF).
    """
    idf = F.log1p(songs.agg(F.sum("audience")).scalar() / F.col("audience"))
    hashed_ratings = lookup_join(
        ratings, songs, ["song_id"], n_lookup=n_songs
    ).selectExpr(
        "listener", f"pmod(hash(song_id), {_AXES}) AS axis", "liking", "audience"
    )
    listeners = (
        repartition_by_size(hashed_ratings, "listener")
        .groupBy("listener", "axis")
        .agg(F.expr("count(*) AS n"), F.sum(F.sqrt("liking") * idf).alias("value"))
        .groupBy("listener")
        .agg(
            F.expr("sum(n) AS n_songs"),
            F.expr("sort_array(collect_list((axis, value))) AS axes"),
        )
    )
    listeners = with_sparse_features(listeners, _AXES, "axes")
    if not n_songs:
        return listeners.selectExpr("listener", "n_songs", "0 AS taste")
    model = build_kmeans(
        "taste",
        k=n_clusters,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=15,
        seed=seed,
    ).fit(listeners)
    return model.transform(listeners).select("listener", "n_songs", "taste")


def _rank_songs_by_cluster(
    cluster_ratings: DataFrame,
    songs: DataFrame,
    listeners: DataFrame,
    n_listeners: int,
    n_clusters: int,
    depth: int,
) -> DataFrame:
    """Rank all songs by ``score`` within each cluster and keep the top ``depth``.

    Scores are smoothed by counting the average listener as one extra member, which also ranks songs
    that no member has heard. Such a song ranks below every song that outranks it globally, so it
    can only be in a cluster's top ``depth`` if it is in the global top ``depth``.
    """
    global_mean = f"overall / {max(n_listeners, 1)}"
    global_top_songs = materialize(
        with_global_rank(songs, [F.desc("overall"), "song_id"])
        .filter(f"place <= {depth:d}")
        .selectExpr(
            f"explode(sequence(0, {n_clusters - 1:d})) AS taste", "song_id", "overall"
        )
    )
    totals = materialize(
        cluster_ratings.selectExpr(
            "taste", "song_id", "liking", "false AS is_favourite"
        )
        .union(global_top_songs.selectExpr("taste", "song_id", "0", "true"))
        .groupBy("taste", "song_id")
        .agg(
            F.expr("sum(liking) AS liking"), F.expr("any(is_favourite) AS is_favourite")
        )
    )
    # Upper bound on what smoothing can add to a song outside the global top songs.
    margin = global_top_songs.selectExpr(f"min({global_mean})").first()[0] or 0
    cluster_sizes = listeners.groupBy("taste").agg(F.expr("count(*) AS n_members"))
    score = f"(liking + {global_mean}) / (n_members + 1) AS score"
    scored = (
        totals.join(broadcast_if_small(_bars(totals, depth), n_clusters), "taste")
        .filter(F.col("is_favourite") | (F.col("liking") + margin >= F.col("bar")))
        .join(songs, "song_id")
        .join(broadcast_if_small(cluster_sizes, n_clusters), "taste")
        .selectExpr("taste", "song_id", score)
    )
    rankings = SortedRows(scored, ["taste"], [F.desc("score"), "song_id"]).numbered(
        "position"
    )
    return rankings.filter(f"position <= {depth:d}")


def _bars(totals: DataFrame, depth: int) -> DataFrame:
    """Return each cluster's cutoff, ``bar``: the lowest rating total in its top ``depth`` songs."""
    rating_window = Window.partitionBy("taste").orderBy(F.desc("liking"))
    return (
        totals.groupBy("taste", "liking")
        .count()
        .withColumn("n_ahead", F.sum("count").over(rating_window) - F.col("count"))
        .filter(f"n_ahead < {depth:d}")
        .groupBy("taste")
        .agg(F.expr("min(liking) AS bar"))
    )


def _get_top_unheard_positions(
    listeners: DataFrame, heard_positions: DataFrame, k: int
) -> DataFrame:
    """Return each listener's top ``k`` ranking positions, excluding ``heard_positions``."""
    excluded_positions = (
        heard_positions.filter(f"position <= n_songs + {k:d}")
        .groupBy("listener")
        .agg(F.expr("collect_list(position) AS taken"))
    )
    unheard_positions = (
        f"slice(array_except(sequence(1L, size(taken) + {k:d}), taken), 1, {k:d})"
    )
    return (
        listeners.join(excluded_positions, "listener", "left")
        .withColumn("taken", F.expr("coalesce(taken, array())"))
        .selectExpr(
            "user_id", "taste", f"posexplode({unheard_positions}) AS (place, position)"
        )
        .withColumn("place", F.col("place") + 1)
    )


def evaluate_recommendations(plays: DataFrame, k: int = 10) -> DataFrame:
    """Run ``recommend_songs`` with one song per eligible listener held out (``is_hidden``)."""
    sampled_song = F.expr("min_by(song_id, md5(user_id || song_id))").over(
        Window.partitionBy("user_id")
    )
    is_held_out = (F.col("n_heard") >= _MIN_SONGS_TO_HOLD_OUT) & (
        F.col("song_id") == sampled_song
    )
    listener_songs = materialize(
        aggregate_listener_songs(plays)
        .withColumn("is_hidden", is_held_out)
        .drop("listener", "n_heard")
    )
    held_out = listener_songs.filter("is_hidden").selectExpr(
        "user_id", "song_id AS hidden_song"
    )
    training = listener_songs.filter("NOT is_hidden")
    return (
        recommend_songs(training, k)
        .join(held_out, "user_id", "left")
        .selectExpr(
            "user_id",
            "place",
            "song_id",
            "score",
            "song_id <=> hidden_song AS is_hidden",
        )
    )
