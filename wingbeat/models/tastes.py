"""Artist community detection and genre prediction from listening history.

Listeners are linked to *acts* rather than artists. An act is the set of artists credited on a song,
nearly always just one. A popular song credited to thousands of artists then adds one edge per
listener instead of thousands, and the act's weight is split among its artists.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.communities import find_communities
from wingbeat.operators.genres import (
    deduplicate_tags,
    filter_valid_plays,
    get_song_artists,
)
from wingbeat.operators.ordering import with_global_rank, top_k_per_group
from wingbeat.operators.skew import (
    lookup_join,
    repartition_by_size,
    rows_per_task,
    skew_join,
)
from wingbeat.workspace import materialize_with_count, materialize

# Selects the quarter of tagged artists whose tags are held out for evaluation.
_IS_HELD_OUT = "md5(artist_id) < '4'"


def _get_act_listeners_and_artists(
    plays: DataFrame, tracks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct listener-act pairs, and the act-artist pairs with ``n_artists``.

    Listener and act ids never appear in the final output, so all shuffles use 64-bit hashes.
    """
    song_artists = get_song_artists(tracks)
    acts = materialize(
        song_artists.groupBy("song_id").agg(
            F.expr("bit_xor(xxhash64(artist_id)) AS act"),
            F.expr("count(*) AS n_artists"),
        )
    )
    valid_plays = filter_valid_plays(plays).selectExpr(
        "xxhash64(user_id) AS user_id", "song_id"
    )
    audiences = (
        lookup_join(valid_plays, acts, ["song_id"]).select("user_id", "act").distinct()
    )
    act_artists = (
        lookup_join(song_artists, acts, ["song_id"]).drop("song_id").distinct()
    )
    return materialize(audiences), materialize(act_artists)


def detect_artist_communities(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Group played artists into communities by shared listeners, without using tags.

    Each artist is assigned the community of its primary act. ``n_listeners`` is that act's listener
    count, and ``affinity`` is the fraction of those listeners in the same community.
    ``community_id`` is the id of the community's artist with the most listeners.
    """
    audiences, act_artists = _get_act_listeners_and_artists(plays, tracks)
    acts = find_communities(audiences, "act")
    primary_act_order = [F.expr("degree / n_artists").desc(), "act"]
    artists = materialize(
        top_k_per_group(
            lookup_join(act_artists, acts, ["act"]), ["artist_id"], primary_act_order, 1
        )
    )
    communities = artists.groupBy("community").agg(
        F.expr("min(struct(-degree, artist_id)).artist_id AS community_id"),
        F.expr("count(*) AS community_size"),
    )
    return lookup_join(artists, communities, ["community"]).selectExpr(
        "artist_id",
        "community_id",
        "community_size",
        "degree AS n_listeners",
        "n_inside / degree AS affinity",
    )


def predict_genres(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame
) -> DataFrame:
    """Predict a ``genre``, with a ``confidence`` from 0 to 1, for each untagged artist with plays.

    Each listener casts weighted votes for all the genres they play, and the confidence is the top
    genre's vote share. An artist whose listeners play no tagged artist falls back to the most
    common genre, with confidence 0. Weights are integers, so ties do not depend on summation order.
    """
    tags = deduplicate_tags(artist_tags)
    audiences, act_artists = _get_act_listeners_and_artists(plays, tracks)
    audience_sizes = audiences.groupBy("act").agg(F.expr("count(*) AS audience"))
    played_artists = materialize(lookup_join(act_artists, audience_sizes, ["act"]))
    untagged = materialize(
        lookup_join(played_artists, tags, ["artist_id"], "left_anti")
    )

    # Encode genres as integer ids in name order, and decode them once the predictions are made.
    genres, n_genres = materialize_with_count(
        with_global_rank(tags.groupBy("genre").count(), ["genre"])
    )
    encoded_tags = lookup_join(tags, genres, ["genre"], n_lookup=n_genres)
    # Use a narrow type: these ids fill the per-listener vote arrays, which dominate the shuffle.
    genre_id = f"{'smallint' if n_genres < 1 << 15 else 'int'}(place) AS genre"
    tagged = lookup_join(
        played_artists, encoded_tags.selectExpr("artist_id", genre_id), ["artist_id"]
    )
    votes = _votes(audiences, untagged, _compute_genre_votes(audiences, tagged))
    artist_votes = lookup_join(untagged, votes, ["act"], "left").selectExpr(
        "artist_id", "genre", "ceil(votes / n_artists) AS votes"
    )
    predictions = materialize(
        repartition_by_size(artist_votes, "artist_id")
        .groupBy("artist_id", "genre")
        .agg(F.expr("sum(votes) AS votes"))
        .groupBy("artist_id")
        .agg(
            F.expr("min_by(genre, (genre IS NULL, -votes, genre)) AS place"),
            F.expr("coalesce(max(votes) / sum(votes), 0) AS confidence"),
        )
    )
    most_common_genre = genres.selectExpr("min(struct(-count, genre)).genre")
    return lookup_join(predictions, genres, ["place"], "left", n_genres).select(
        "artist_id",
        F.coalesce("genre", most_common_genre.scalar()).alias("genre"),
        "confidence",
    )


def _compute_genre_votes(audiences: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return one row per listener with their ``genres`` and a million ``votes`` split among them.

    Acts with larger audiences are down-weighted because they say less about a listener's taste.
    """
    weights = materialize(
        tagged.groupBy("act", "genre").agg(
            F.expr("sum(ceil(1e9 / sqrt(audience) / n_artists)) AS weight")
        )
    )
    return (
        repartition_by_size(skew_join(audiences, weights, ["act"]), "user_id")
        .groupBy("user_id", "genre")
        .agg(F.expr("sum(weight) AS strength"))
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list((strength, genre))) AS ballot"),
            F.expr("sum(strength) AS total"),
        )
        .selectExpr(
            "user_id",
            "ballot.genre AS genres",
            "transform(ballot, entry -> int(ceil(1e6 * entry.strength / total))) AS votes",
        )
    )


def _votes(audiences: DataFrame, untagged: DataFrame, ballots: DataFrame) -> DataFrame:
    """Sum the ``votes`` per ``genre`` for each act that has an untagged artist.

    The vote arrays in ``ballots`` are exploded only after repartitioning, so no shuffle has a row
    per listener, act and genre. Acts with large audiences are salted by ``district`` to limit skew.
    """
    salt_bucket_size = math.isqrt(rows_per_task(audiences.sparkSession))
    acts = untagged.select("act", "audience").distinct()
    salted_listeners = lookup_join(audiences, acts, ["act"]).selectExpr(
        "user_id",
        "act",
        f"pmod(user_id, ceil(audience / {salt_bucket_size})) AS district",
    )
    salted_votes = lookup_join(
        materialize(salted_listeners), ballots, ["user_id"]
    ).drop("user_id")
    partial_sums = (
        repartition_by_size(salted_votes, "act", "district")
        .selectExpr(
            "act", "district", "inline(arrays_zip(genres, votes)) AS (genre, votes)"
        )
        .groupBy("act", "district", "genre")
        .agg(F.expr("sum(votes) AS votes"))
    )
    return (
        repartition_by_size(partial_sums, "act")
        .groupBy("act", "genre")
        .agg(F.expr("sum(votes) AS votes"))
    )


def evaluate_genre_prediction(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame
) -> DataFrame:
    """Run ``predict_genres`` with a quarter of the tagged artists held out (``is_hidden``)."""
    held_out = (
        deduplicate_tags(artist_tags)
        .filter(_IS_HELD_OUT)
        .select("artist_id")
        .distinct()
    )
    return (
        predict_genres(plays, tracks, artist_tags.filter(f"NOT {_IS_HELD_OUT}"))
        .join(
            held_out.selectExpr("artist_id", "true AS is_hidden"), "artist_id", "left"
        )
        .selectExpr(
            "artist_id", "is_hidden IS NOT NULL AS is_hidden", "genre", "confidence"
        )
    )
