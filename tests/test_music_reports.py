"""Music report tests on a small dataset with hand-computed expected rows."""

from __future__ import annotations

import pytest

from tests.builders import write_data_dir, create_df, rows, make_track
from tests.plan_text import count_shuffled_rows
from wingbeat.operators.skew import ROWS_PER_TASK_SETTING
from wingbeat.plans import music
from wingbeat.reports import genres, songs
from wingbeat.sources import schemas
from wingbeat.sources.tables import load_music

# Synthetic test data. S1 has two tracks, and A1 has a duplicate pop tag.
TRACKS = [
    make_track("T2", "S1", "A1", "2011", song_title="Second", artist_name="Zed"),
    make_track("T10", "S1", "A1", " 2010 ", song_title="Tenth"),
    make_track("T3", "S2", "A2", "2000"),
    make_track("T4", "S3", "A1", "1999", artist_name="Abe"),
    make_track("T5", "S4", "A3", "2005"),
    make_track("T6", "S5", "A2", "200?"),
    make_track("T7", None, "A4", "2005"),
]
ARTIST_TAGS = [
    *[("A1", "pop")] * 2,
    ("A1", "rock"),
    ("A2", "dub"),
    ("A2", "rock"),
    ("A4", None),
    (None, "ska"),
]
# S1 sums to 3, or 4 excluding its negative count. S2 sums to 6.
PLAYS = [
    *[("U1", "S1", 1)] * 2,
    ("U2", "S1", -1),
    (None, "S1", 2),
    ("U1", "S2", 2),
    ("U2", "S2", 4),
    ("U3", "S2", None),
    ("U3", "S3", 4),
    ("U2", "S4", 1),
    ("U3", "S5", 0),
    ("U2", "S9", 7),
    ("U1", None, 4),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("music")
    return write_data_dir(base_dir, plays=PLAYS, tracks=TRACKS, artist_tags=ARTIST_TAGS)


@pytest.fixture
def tables(spark, data_dir):
    return load_music(spark, data_dir)


def test_song_genres_preserves_duplicates_and_nulls(spark, data_dir):
    assert rows(music.song_genres(spark, data_dir)) == [
        *[("T10", "S1", "A1", 2010, genre) for genre in ("pop", "pop", "rock")],
        *[("T2", "S1", "A1", 2011, genre) for genre in ("pop", "pop", "rock")],
        ("T3", "S2", "A2", 2000, "dub"),
        ("T3", "S2", "A2", 2000, "rock"),
        ("T7", None, "A4", 2005, None),
    ]


def test_genre_ranking_includes_join_fanout_and_breaks_ties_by_name(tables):
    result = rows(genres.build_genre_ranking(*tables))
    assert result == [("dub", 6, 6, 3), ("pop", 12, 6, 1), ("rock", 12, 9, 2)]


def test_song_is_counted_in_each_track_release_year(tables):
    assert rows(genres.get_top_by_release_year(*tables, k=1)) == [
        (1999, 1, "pop", 8),
        (2000, 1, "dub", 6),
        (2010, 1, "pop", 6),
        (2011, 1, "pop", 6),
    ]


def test_play_allocation_counts_each_song_once(tables):
    result = rows(genres.allocate_plays_to_genres(*tables))
    assert result == [("dub", 6, 3.0), ("pop", 4, 2.0), ("rock", 10, 5.0)]


def test_distinct_listener_ranking_counts_non_null_users_with_positive_plays(tables):
    assert rows(genres.rank_by_distinct_listeners(*tables)) == [
        ("dub", 2, 1, 1),
        ("pop", 1, 1, 3),
        ("rock", 2, 2, 2),
    ]


def test_top_artists_looks_up_names_from_tracks_of_any_year(tables):
    assert rows(genres.get_top_artists(*tables)) == [
        ("dub", 1, "A2", None, 6),
        ("pop", 1, "A1", "Abe", 4),
        ("rock", 1, "A2", None, 6),
        ("rock", 2, "A1", "Abe", 4),
    ]


def test_favourite_genre_share_denominator_includes_plays_without_genre(tables):
    assert rows(genres.get_favourite_genres(*tables)) == [
        ("U1", "rock", 4, 3, 4 / 8),
        ("U2", "dub", 4, 2, 4 / 12),
        ("U3", "pop", 4, 2, 4 / 4),
    ]


def test_favourite_genres_handles_user_id_hash_collisions(spark, tables):
    # Synthetic IDs constructed to collide under xxhash64.
    user_a = "listener00000001"
    user_b = "u0104238PoJJF8Th"
    plays = create_df(
        spark, schemas.PLAYS, [(user_a, "S1", 1), (user_b, "S2", 2), (user_b, "S4", 6)]
    )
    assert plays.selectExpr("xxhash64(user_id)").distinct().count() == 1
    assert rows(genres.get_favourite_genres(plays, *tables[1:])) == [
        (user_a, "pop", 1, 2, 1.0),
        (user_b, "dub", 2, 2, 2 / 8),
    ]


def test_favourite_genres_keeps_empty_user_id_and_drops_null_user_id(spark, tables):
    int32_max = 2**31 - 1
    records = [
        *[("", "S1", int32_max)] * 2,
        (None, "S2", 1),
        ("U1", "S4", 1),
        (None, None, None),
    ]
    plays = create_df(spark, schemas.PLAYS, records)
    assert rows(genres.get_favourite_genres(plays, *tables[1:])) == [
        ("", "pop", 2 * int32_max, 2, 1.0)
    ]


def test_favourite_genres_preaggregates_plays_for_skewed_user(spark, tables, configure):
    configure({ROWS_PER_TASK_SETTING: 16_000})
    plays = create_df(
        spark, schemas.PLAYS, [*[("U1", "S1", 1), ("U1", "S2", 1)] * 2_500, *PLAYS]
    )
    favourites = genres.get_favourite_genres(plays, *tables[1:])
    assert count_shuffled_rows(favourites) < 1.1 * plays.count()
    assert rows(favourites) == [
        ("U1", "rock", 5_004, 3, 5_004 / 5_008),
        ("U2", "dub", 4, 2, 4 / 12),
        ("U3", "pop", 4, 2, 4 / 4),
    ]


def test_join_coverage_assigns_first_matching_outcome_to_each_play(tables):
    assert rows(genres.audit_join_coverage(*tables)) == [
        ("counted", 7, 2, 9, 3 * 6 + 6 * 2),
        ("no_song", 1, 0, 4, 0),
        ("no_tag", 1, 1, 1, 0),
        ("no_track", 1, 1, 7, 0),
        ("not_recent", 2, 2, 4, 0),
    ]


def test_genre_normalization_ignores_case_and_spacing_but_preserves_accents(
    spark, tables
):
    tags = [
        ("A1", " ÉTÉ  pop"),
        ("A1", "été pop "),
        ("A2", "été pop "),
        ("A9", "ete pop"),
    ]
    tags += [("A8", "dub"), ("A1", "  "), ("A1", None), (None, "ska")]
    result = genres.rank_normalized_genres(
        *tables[:2], create_df(spark, schemas.ARTIST_TAGS, tags)
    )
    assert rows(result) == [
        ("dub", 1, 1, 0, 2),
        ("ete pop", 1, 1, 0, 3),
        ("été pop", 2, 2, 12, 1),
    ]


def test_tag_cooccurrence_counts_each_artist_once(tables):
    assert rows(genres.compute_tag_cooccurrence(tables[2])) == [
        ("dub", "rock", 1, 0.5, 1.0),
        ("pop", "rock", 1, 0.5, 1.0),
    ]


def test_top_songs_uses_title_from_min_track_id(tables):
    assert rows(songs.get_top_songs(*tables[:2], k=3)) == [
        (1, "S9", None, None, 7, 1),
        (2, "S2", None, None, 6, 2),
        (3, "S1", "Tenth", None, 4, 1),
    ]
