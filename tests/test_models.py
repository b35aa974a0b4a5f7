"""Model tests using held-out sample data and small inputs with known results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_flight, create_flights_df, create_df, rows, make_track
from wingbeat.models import delays, recommendations, segments, tastes
from wingbeat.operators.genres import (
    deduplicate_tags,
    filter_valid_plays,
    sum_listener_genre_listens,
)
from wingbeat.plans import models
from wingbeat.sources import schemas
from wingbeat.sources.tables import load, load_music


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def with_altered_2008_outcomes(flights):
    return flights.withColumns(
        {
            "arr_delay": F.expr("IF(flight_year = 2008, 40 - arr_delay, arr_delay)"),
            "arr_time": F.expr("int(record_id % 2400)"),
        }
    )


def test_late_classifier_meets_auc_and_calibration_without_target_leakage(
    spark, sample_dir
):
    flights = load(spark, sample_dir, "flights")
    scored = (
        models.flight_late_classifier(spark, sample_dir).orderBy("record_id").toPandas()
    )
    holdout_filter = "flight_year = 2008 AND arr_delay IS NOT NULL AND cancelled != 1 AND diverted != 1"
    assert len(scored) == flights.where(holdout_filter).count()

    n_late = scored.is_late.sum()
    rank_sum = scored.p_late.rank()[scored.is_late].sum()
    area_under_curve = (
        (rank_sum - n_late * (n_late + 1) / 2) / n_late / (len(scored) - n_late)
    )
    assert area_under_curve > 0.85
    assert scored.p_late.mean() == pytest.approx(scored.is_late.mean(), abs=0.03)

    rescored = delays.score_late_arrivals(with_altered_2008_outcomes(flights))
    assert np.allclose(
        rescored.orderBy("record_id").toPandas().p_late, scored.p_late, atol=1e-9
    )


@pytest.mark.parametrize("past_delays", [[], [0.0], [0.0, 0.0, 30.0]])
def test_scores_flights_with_null_or_unseen_features(spark, past_delays):
    training = [make_flight(delay=delay, day="2007-03-01") for delay in past_delays]
    edge_cases = [
        make_flight(None, "NEW", None, carrier=None, flight_month=None),
        make_flight(dep=9999),
        make_flight(),
    ]
    scored = delays.score_late_arrivals(
        create_flights_df(spark, training + edge_cases)
    ).collect()
    assert len(scored) == len(edge_cases)
    assert all(0 < row.p_late < 1 for row in scored)


def test_forecast_beats_mean_baseline_without_target_leakage(spark, sample_dir):
    flights = load(spark, sample_dir, "flights")
    sort_keys = ["carrier", "flight_month"]
    result = (
        models.monthly_delay_forecast(spark, sample_dir).orderBy(sort_keys).toPandas()
    )
    global_mean = (
        flights.where("flight_year = 2007 AND cancelled != 1")
        .agg(F.avg("arr_delay"))
        .first()
    )

    def weighted_mae(forecast):
        return np.average(abs(result.actual_delay - forecast), weights=result.n_flights)

    assert weighted_mae(result.forecast_delay) <= 0.7 * weighted_mae(global_mean[0])
    altered_result = delays.forecast_monthly_delays(with_altered_2008_outcomes(flights))
    assert np.allclose(
        altered_result.orderBy(sort_keys).toPandas().forecast_delay,
        result.forecast_delay,
    )


def test_forecast_falls_back_to_global_mean_for_unseen_carrier_and_month(spark):
    flights = [
        make_flight(delay=8.0, day="2007-01-01"),
        make_flight(delay=3.0, carrier="XV"),
    ]
    result = delays.forecast_monthly_delays(create_flights_df(spark, flights))
    assert rows(result) == [("XV", 3, 1, 3.0, 8.0)]


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def create_plays_df(spark, songs_by_user):
    """Create a plays DataFrame with one play per user and song.

    A user's songs can be given as a string of single-letter song IDs.
    """
    return create_df(
        spark,
        schemas.PLAYS,
        [(user, song, 1) for user in songs_by_user for song in songs_by_user[user]],
    )


def test_recommendations_exclude_training_songs_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    songs_by_user = group_pairs(
        filter_valid_plays(load(spark, data_dir, "plays"))
        .select("user_id", "song_id")
        .collect()
    )
    held_out = {
        user: min(songs, key=lambda song: md5((user + song).encode()).hexdigest())
        for user, songs in songs_by_user.items()
        if len(songs) >= 5
    }
    training = {
        user: songs - {held_out.get(user)} for user, songs in songs_by_user.items()
    }
    listener_counts = Counter(song for songs in training.values() for song in songs)
    songs_by_popularity = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )

    recs_by_user = defaultdict(list)
    for user, *recommended in rows(models.song_recommendations(spark, data_dir)):
        recs_by_user[user].append(recommended)
    assert recs_by_user.keys() == songs_by_user.keys()
    hits = baseline_hits = n_outside_baseline = 0
    for user, recommended in recs_by_user.items():
        ranks, songs, scores, hit_flags = zip(*recommended)
        assert ranks == tuple(range(1, 11))
        assert len((set(songs) & listener_counts.keys()) - training[user]) == 10
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        assert list(hit_flags) == [song == held_out.get(user) for song in songs]
        baseline = [song for song in songs_by_popularity if song not in training[user]][
            :10
        ]
        hits += any(hit_flags)
        baseline_hits += held_out.get(user) in baseline
        n_outside_baseline += len(set(songs) - set(baseline))
    if data_dir == sample_dir:
        assert hits > 1.3 * baseline_hits
        assert n_outside_baseline > 0.5 * 10 * len(recs_by_user)


def test_recommends_fewer_than_k_songs_only_when_candidates_run_out(spark):
    songs_by_user = {"all": "abcdef", "most": "abcd", "other": "ef"}
    plays = create_plays_df(spark, songs_by_user)
    result = recommendations.recommend_songs(plays, k=4).select("user_id", "song_id")
    assert group_pairs(result.collect()) == {"most": set("ef"), "other": set("abcd")}


def test_recommends_niche_songs_to_niche_listeners_despite_many_popular_songs(spark):
    rng = random.Random(3)
    plays = [
        (f"U{user}", f"hit{n}", 1)
        for user in range(60)
        for n in range(user % 2, 4200, 2)
    ]
    plays += [
        (f"fan{fan}", f"niche{n}", 1)
        for fan in range(40)
        for n in rng.sample(range(30), 12)
    ]
    result = recommendations.recommend_songs(create_df(spark, schemas.PLAYS, plays))
    songs = [row.song_id for row in result.where("user_id LIKE 'fan%'").collect()]
    assert len(songs) == 400
    assert sum(song.startswith("niche") for song in songs) >= 360


def test_recommendations_rank_frequently_played_songs_higher(spark):
    plays = [
        ("U1", "a", 1),
        ("U1", "b", 5),
        ("U1", "b", 3),
        ("U1", "c", 2),
        ("U2", "d", 1),
    ]
    result = recommendations.recommend_songs(create_df(spark, schemas.PLAYS, plays))
    assert [row[2] for row in rows(result.where("user_id = 'U2'"))] == ["b", "c", "a"]


def test_predicts_held_out_genres_without_target_leakage(spark, sample_dir):
    plays, tracks, artist_tags = load_music(spark, sample_dir)
    tags = group_pairs(deduplicate_tags(artist_tags).collect())
    held_out = {
        artist for artist in tags if md5(artist.encode()).hexdigest()[0] in "0123"
    }
    train_genre_counts = Counter(
        genre for artist in tags.keys() - held_out for genre in tags[artist]
    )
    played_artists = {
        row.artist_id
        for row in filter_valid_plays(plays).join(tracks, "song_id").collect()
    } - {None}

    result = rows(models.artist_genre_prediction(spark, sample_dir))
    expected = sorted(played_artists - (tags.keys() - held_out))
    assert [row[:2] for row in result] == [
        (artist, artist in held_out) for artist in expected
    ]
    assert all(
        genre in train_genre_counts and 0 <= confidence <= 1
        for *_, genre, confidence in result
    )
    [(most_common_genre, _)] = train_genre_counts.most_common(1)
    n_correct = sum(
        genre in tags[artist] for artist, is_held_out, genre, _ in result if is_held_out
    )
    assert n_correct >= 3 * sum(
        most_common_genre in tags[artist] for artist in held_out & played_artists
    )

    masked_genre = F.when(F.col("artist_id").isin(held_out), "other").otherwise(
        F.col("genre")
    )
    masked_tags = artist_tags.withColumn("genre", masked_genre)
    assert rows(tastes.evaluate_genre_prediction(plays, tracks, masked_tags)) == result


@pytest.fixture(scope="module")
def sample_communities(spark, sample_dir):
    return models.artist_communities(spark, sample_dir).collect()


def create_one_track_per_artist(spark, artists):
    return create_df(
        spark,
        schemas.TRACKS,
        [make_track(artist, artist, artist) for artist in artists],
    )


def test_genre_prediction_falls_back_to_most_common_genre(spark):
    plays = create_plays_df(spark, {"U1": "ax", "U2": "y", None: "z"})
    tags = create_df(
        spark, schemas.ARTIST_TAGS, zip("abcy", ["dub", "pop", "pop", None])
    )
    result = tastes.predict_genres(
        plays, create_one_track_per_artist(spark, "abcxyz"), tags
    )
    assert rows(result) == [("x", "dub", 1.0), ("y", "pop", 0.0)]


def test_genre_prediction_considers_genres_outside_each_listeners_top_ten(spark):
    exclusive_artists = {
        f"U{user}": [f"{user}-{n}" for n in range(10)] for user in range(9)
    }
    songs_by_user = {
        user: [*artists, "common", "untagged"]
        for user, artists in exclusive_artists.items()
    }
    tagged_artists = [
        "common",
        *(artist for artists in exclusive_artists.values() for artist in artists),
    ]
    tags = create_df(spark, schemas.ARTIST_TAGS, zip(tagged_artists, tagged_artists))
    tracks = create_one_track_per_artist(spark, [*tagged_artists, "untagged"])
    # With nine listeners, the common artist gets a third of the weight of each exclusive artist.
    result = tastes.predict_genres(create_plays_df(spark, songs_by_user), tracks, tags)
    assert rows(result) == [("untagged", "common", pytest.approx(1 / 31, abs=1e-5))]


def test_disconnected_components_form_separate_communities(spark):
    rng = random.Random(4)
    components = [[f"{component}-{n}" for n in range(5)] for component in range(100)]
    songs_by_user = {
        f"{component[0]}/{user}": rng.sample(component, 3)
        for component in components
        for user in range(12)
    }
    tracks = create_one_track_per_artist(
        spark, [artist for component in components for artist in component]
    )
    result = tastes.detect_artist_communities(
        create_plays_df(spark, songs_by_user), tracks
    )
    members = group_pairs(result.select("community_id", "artist_id").collect())
    assert sorted(map(sorted, members.values())) == sorted(components)


def test_sample_communities_have_high_modularity(spark, sample_dir, sample_communities):
    plays, tracks, _ = load_music(spark, sample_dir)
    edges = set(
        filter_valid_plays(plays)
        .join(tracks, "song_id")
        .select("user_id", "artist_id")
        .collect()
    )
    community_by_artist = {
        row.artist_id: row.community_id for row in sample_communities
    }
    edge_counts = Counter(
        (user, community_by_artist[artist])
        for user, artist in edges
        if artist is not None
    )
    degrees, volumes = Counter(), Counter()
    for (user, community_id), n in edge_counts.items():
        degrees[user] += n
        volumes[community_id] += n
    best_gain = defaultdict(float)
    for (user, community_id), n in edge_counts.items():
        best_gain[user] = max(
            best_gain[user],
            n - degrees[user] * volumes[community_id] / edge_counts.total(),
        )
    assert sum(best_gain.values()) / edge_counts.total() > 0.4


def test_communities_stay_separate_despite_shared_popular_song(spark):
    clusters = ["abcd", "efgh", "ijkl"]
    plays = [
        (f"{cluster}{user}", song, 1)
        for cluster in clusters
        for user in range(8)
        for song in cluster + "z"
    ]
    plays += [plays[0], (None, "a", 1), ("abcd0", "e", 0)]
    result = tastes.detect_artist_communities(
        create_df(spark, schemas.PLAYS, plays),
        create_one_track_per_artist(spark, "".join(clusters) + "z"),
    )
    members = group_pairs(
        result.where("artist_id != 'z'").select("community_id", "artist_id").collect()
    )
    assert sorted(map(sorted, members.values())) == [
        list(cluster) for cluster in clusters
    ]


def test_communities_align_with_unseen_genre_tags(
    spark, sample_dir, sample_communities
):
    tags = group_pairs(
        deduplicate_tags(load(spark, sample_dir, "artist_tags")).collect()
    )
    result = sample_communities
    sizes = Counter(row.community_id for row in result)
    assert all(row.community_size == sizes[row.community_id] for row in result)
    community_by_artist = {
        row.artist_id: row.community_id for row in result if row.artist_id in tags
    }
    pairs = [(a, b) for a in community_by_artist for b in community_by_artist if a < b]
    intra_community_overlap = [
        bool(tags[a] & tags[b])
        for a, b in pairs
        if community_by_artist[a] == community_by_artist[b]
    ]
    assert np.mean(intra_community_overlap) > 3 * np.mean(
        [bool(tags[a] & tags[b]) for a, b in pairs]
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, data_dir):
    listens = sum_listener_genre_listens(*load_music(spark, data_dir)).toPandas()
    counts = listens.pivot(
        index="user_id", columns="genre", values="listen_count"
    ).fillna(0)
    result = models.listener_segments(spark, data_dir).toPandas().set_index("user_id")
    assert sorted(result.index) == sorted(counts.index)
    result = result.loc[counts.index]
    assert sorted(set(result.segment)) == list(range(8))
    assert (result.n_genres == (counts > 0).sum(axis=1)).all()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[range(len(result)), result.segment], atol=1e-6
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("n_profiles", [1, 3, 8])
def test_segment_count_matches_distinct_profile_count(spark, n_profiles):
    plays = [(f"crowd{i}", "a", 1) for i in range(300)]
    for profile_id in range(1, n_profiles):
        plays += [
            (f"rare{profile_id}", "a", 4**profile_id),
            (f"rare{profile_id}", "b", 1),
        ]
    tags = create_df(spark, schemas.ARTIST_TAGS, [("a", "pop"), ("b", "dub")])
    tracks = create_one_track_per_artist(spark, "ab")
    result = segments.segment_listeners(
        create_df(spark, schemas.PLAYS, plays), tracks, tags
    )
    assert result.select("segment").distinct().count() == n_profiles
    assert result.agg(F.max("distance")).first()[0] < 1e-6


def test_single_listener_with_all_genres_forms_one_segment(spark):
    tags = create_df(spark, schemas.ARTIST_TAGS, [("a", genre) for genre in "pqrst"])
    plays = create_plays_df(spark, {"U1": "a"})
    result = segments.segment_listeners(
        plays, create_one_track_per_artist(spark, "a"), tags
    )
    assert rows(result) == [("U1", 5, 0, pytest.approx(0, abs=1e-6))]
