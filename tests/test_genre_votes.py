"""Test how per-user genre votes are shuffled and aggregated by artist."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.builders import create_df, rows, make_track
from tests.plan_text import get_formatted_plan, written_plans
from wingbeat.models import tastes
from wingbeat.models.tastes import predict_genres
from wingbeat.sources import schemas

ARTISTS = "abcdefwxyz"
TAGS = {"a": "pq", "b": "q", "c": "rst", "d": "p", "e": "st", "f": "u"}
ARTISTS_BY_USER = {
    f"U{user}": random.Random(user).sample(ARTISTS, 4) for user in range(30)
}


def run_genre_prediction(spark):
    return predict_genres(
        create_df(
            spark,
            schemas.PLAYS,
            [
                (user, song, 1)
                for user in ARTISTS_BY_USER
                for song in ARTISTS_BY_USER[user]
            ],
        ),
        create_df(
            spark,
            schemas.TRACKS,
            [make_track(artist, artist, artist) for artist in ARTISTS],
        ),
        create_df(
            spark,
            schemas.ARTIST_TAGS,
            [(artist, tag) for artist in TAGS for tag in TAGS[artist]],
        ),
    )


def test_vote_arrays_are_exploded_after_the_shuffle(spark):
    with written_plans() as plans:
        plans.append(get_formatted_plan(run_genre_prediction(spark)))
    artist_shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(act,", "".join(plans)
    )
    assert any("genres, votes" in columns for columns in artist_shuffle_inputs)
    assert "hashpartitioning(user_id, genre" not in "".join(plans)


def test_partial_aggregation_over_listener_buckets_preserves_all_votes(
    spark, as_if_large
):
    listener_counts = Counter(
        artist for artists in ARTISTS_BY_USER.values() for artist in artists
    )
    votes_by_artist = defaultdict(Counter)
    for artists in ARTISTS_BY_USER.values():
        genre_weights = Counter()
        for artist in artists:
            for genre in TAGS.get(artist, ""):
                genre_weights[genre] += math.ceil(
                    1e9 / math.sqrt(listener_counts[artist])
                )
        for artist in set(artists) - TAGS.keys():
            for genre, weight in genre_weights.items():
                votes_by_artist[artist][genre] += math.ceil(
                    1e6 * weight / genre_weights.total()
                )
    assert rows(run_genre_prediction(spark)) == [
        (
            artist,
            max(sorted(votes), key=votes.get),
            pytest.approx(max(votes.values()) / votes.total()),
        )
        for artist, votes in sorted(votes_by_artist.items())
    ]


@pytest.mark.parametrize(("n_genres", "kind"), [(32_767, "smallint"), (32_768, "int")])
def test_genre_indices_use_narrow_integer_type_without_overflow(spark, n_genres, kind):
    tags_df = spark.range(1, n_genres + 1).selectExpr(
        f"IF(id = {n_genres}, 'a', 'b') AS artist_id",
        "lpad(string(id), 5, '0') AS genre",
    )
    plays_df = create_df(spark, schemas.PLAYS, [("U1", "a", 1), ("U1", "x", 1)])
    tracks_df = create_df(
        spark, schemas.TRACKS, [make_track(artist, artist, artist) for artist in "ax"]
    )
    with patch.object(tastes, "_votes", wraps=tastes._votes) as votes_spy:
        assert rows(predict_genres(plays_df, tracks_df, tags_df)) == [
            ("x", str(n_genres), 1.0)
        ]
    assert dict(votes_spy.call_args.args[-1].dtypes)["genres"] == f"array<{kind}>"
