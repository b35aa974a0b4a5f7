from __future__ import annotations

import math
import random

import pytest

from tests.builders import create_df, rows
from tests.plan_text import get_formatted_plan, written_plans
from wingbeat.reports.co_listening import AudienceIndex, find_song_neighbours
from wingbeat.sources import schemas


def brute_force_similar_songs(plays, k, min_shared):
    listeners_by_song = {}
    for user, song, count in plays:
        if user is not None and song is not None and (count or 0) > 0:
            listeners_by_song.setdefault(song, set()).add(user)
    for song, listeners in sorted(listeners_by_song.items()):
        candidates = sorted(
            (
                -len(listeners & other_listeners) / len(listeners | other_listeners),
                other_song,
                len(listeners & other_listeners),
            )
            for other_song, other_listeners in listeners_by_song.items()
            if other_song != song and len(listeners & other_listeners) >= min_shared
        )
        for rank, (neg_jaccard, other_song, n_shared) in enumerate(
            candidates[:k], start=1
        ):
            yield song, rank, other_song, n_shared, -neg_jaccard


def random_plays(sizes, n_songs):
    rng = random.Random(11)
    return [
        (f"U{user}", f"S{song}", 1)
        for user, size in enumerate(sizes)
        for song in rng.sample(range(n_songs), size)
    ]


FEW_HEAVY_LISTENERS = [120, 100, 80, 60, *[1 + i % 8 for i in range(90)]]
MANY_HEAVY_LISTENERS = [*range(40, 120), 3, 2, 1]
MOSTLY_TIES = [130, 130, 130, 70, *[2] * 40]


@pytest.mark.parametrize(
    ("sizes", "min_shared"),
    [
        (FEW_HEAVY_LISTENERS, 1),
        (FEW_HEAVY_LISTENERS, 2),
        (FEW_HEAVY_LISTENERS, 3),
        (MANY_HEAVY_LISTENERS, 2),
        (MOSTLY_TIES, 2),
    ],
)
def test_neighbours_match_brute_force(spark, sizes, min_shared):
    plays = random_plays(sizes, 130)
    plays += [
        *plays[:50],
        (None, "S1", 1),
        ("U9", None, 1),
        ("U9", "S1", 0),
        ("U9", "S2", None),
    ]
    neighbours_df = find_song_neighbours(
        create_df(spark, schemas.PLAYS, plays), 3, min_shared
    )
    assert rows(neighbours_df) == list(brute_force_similar_songs(plays, 3, min_shared))


@pytest.mark.parametrize(
    ("sizes", "min_shared", "avid_above"),
    [
        (FEW_HEAVY_LISTENERS, 1, 6),
        (FEW_HEAVY_LISTENERS, 2, 0),
        (FEW_HEAVY_LISTENERS, 3, 6),
        (MANY_HEAVY_LISTENERS, 2, 45),
        (MOSTLY_TIES, 2, 100),
    ],
)
def test_neighbours_are_independent_of_heavy_listener_threshold(
    spark, sizes, min_shared, avid_above
):
    plays = random_plays(sizes, 130)
    neighbours_df = find_song_neighbours(
        create_df(spark, schemas.PLAYS, plays), 3, min_shared, avid_above
    )
    assert rows(neighbours_df) == list(brute_force_similar_songs(plays, 3, min_shared))


def test_counting_pairs_adds_no_shuffle(spark):
    plays_df = create_df(spark, schemas.PLAYS, random_plays(FEW_HEAVY_LISTENERS, 130))
    pairs_df = AudienceIndex(plays_df, 3, 2).candidates()
    counts_df = pairs_df.groupBy(*pairs_df.columns[:2]).count()
    assert get_formatted_plan(counts_df).count(
        "hashpartitioning"
    ) == get_formatted_plan(pairs_df).count("hashpartitioning")


def test_neighbours_are_materialized_without_string_song_ids(spark):
    with written_plans() as plans:
        find_song_neighbours(
            create_df(spark, schemas.PLAYS, random_plays(FEW_HEAVY_LISTENERS, 130))
        )
    assert "jaccard" in plans[-1]
    assert "song_id" not in plans[-1]


def test_prunes_most_candidate_pairs_for_skewed_plays(spark):
    sizes = [max(2000 // rank, 2) for rank in range(1, 300)]
    index = AudienceIndex(
        create_df(spark, schemas.PLAYS, random_plays(sizes, 2500)), 10, 2
    )
    assert index.candidates().count() < sum(math.comb(size, 2) for size in sizes) / 4


def test_full_catalogue_listeners_do_not_cause_quadratic_blowup(spark):
    """A naive self-join would produce five billion song pairs for each of the three listeners."""
    n_songs = 100_000
    plays_df = spark.range(3 * n_songs).selectExpr(
        "string(id % 3) AS user_id",
        "lpad(string(id DIV 3), 6, '0') AS song_id",
        "1 AS listen_count",
    )
    counts_df = (
        find_song_neighbours(plays_df, k=2)
        .groupBy("other_song_id", "n_shared", "jaccard")
        .count()
    )
    assert rows(counts_df) == [
        ("000000", 3, 1.0, n_songs - 1),
        ("000001", 3, 1.0, n_songs - 1),
        ("000002", 3, 1.0, 2),
    ]
