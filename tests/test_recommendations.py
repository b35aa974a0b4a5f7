"""Tests that candidate pruning reduces the rows sorted without changing recommendations."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import pytest

from tests.builders import create_df, rows
from wingbeat.models import recommendations
from wingbeat.operators.ordering import SortedRows
from wingbeat.sources import schemas


def test_ranking_does_not_sort_every_song_for_every_cluster(spark):
    plays = [(f"U{user}", f"S{user}-{n}", 1) for user in range(400) for n in range(5)]
    with patch.object(recommendations, "SortedRows", wraps=SortedRows) as sort_spy:
        result = recommendations.recommend_songs(create_df(spark, schemas.PLAYS, plays))
    assert result.count() == 400 * 10
    assert sum(call.args[0].count() for call in sort_spy.call_args_list) < 1.5 * len(
        plays
    )


def test_recommendations_match_brute_force_ranking_per_cluster(spark):
    rng = random.Random(5)
    history_sizes = [40, 25, *[1 + i % 6 for i in range(60)]]
    plays_by_user = {
        f"U{user}": {
            f"S{song}": rng.randint(1, 9) for song in rng.sample(range(150), size)
        }
        for user, size in enumerate(history_sizes)
    }
    cluster_weights = Counter()
    global_weights = Counter()
    for user_plays in plays_by_user.values():
        for song, count in user_plays.items():
            cluster_weights[len(user_plays) % 3, song] += count.bit_length()
            global_weights[song] += count.bit_length()
    cluster_sizes = Counter(size % 3 for size in history_sizes)
    expected = []
    for user, user_plays in sorted(plays_by_user.items()):
        cluster = len(user_plays) % 3
        ranking = sorted(
            (
                -(
                    cluster_weights[cluster, song]
                    + global_weights[song] / len(plays_by_user)
                )
                / (cluster_sizes[cluster] + 1),
                song,
            )
            for song in global_weights.keys() - user_plays.keys()
        )
        for rank, (negated_score, song) in enumerate(ranking[:10], start=1):
            expected.append((user, rank, song, pytest.approx(-negated_score)))

    def cluster_by_song_count(pairs, *_):
        counts = pairs.groupBy("listener").count()
        return counts.selectExpr(
            "listener", "count AS n_songs", "int(count % 3) AS taste"
        )

    plays = [
        (user, *play)
        for user, user_plays in plays_by_user.items()
        for play in user_plays.items()
    ]
    with patch.object(recommendations, "_tastes", cluster_by_song_count):
        assert (
            rows(
                recommendations.recommend_songs(create_df(spark, schemas.PLAYS, plays))
            )
            == expected
        )


def test_low_scoring_songs_are_pruned_before_sorting(spark):
    plays = [
        (f"U{user}", f"rare{user}-{n}", 1) for user in range(400) for n in range(5)
    ]
    plays += [(f"U{user}", f"hit{user % 20}", 1) for user in range(400)]

    def assign_single_cluster(pairs, *_):
        counts = pairs.groupBy("listener").count()
        return counts.selectExpr("listener", "count AS n_songs", "0 AS taste")

    with patch.object(recommendations, "_tastes", assign_single_cluster):
        with patch.object(recommendations, "SortedRows", wraps=SortedRows) as sort_spy:
            result = recommendations.recommend_songs(
                create_df(spark, schemas.PLAYS, plays)
            )
    assert result.filter("song_id LIKE 'hit%'").count() == 400 * 10
    assert sum(call.args[0].count() for call in sort_spy.call_args_list) == 20
