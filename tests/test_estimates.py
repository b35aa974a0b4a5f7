"""Validate sketch-based queries against exact results."""

from __future__ import annotations

import pytest

from tests.builders import rows
from tests.compare import connect_duckdb
from wingbeat.plans import delays, music
from wingbeat.plans.shared_sql import DATED_TRACKS
from wingbeat.reports import genres, songs


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_genre_listeners(spark, data_dir):
    sql = f"""
        WITH {DATED_TRACKS}
        SELECT genre, coalesce(release_year::TEXT, 'all'), count(DISTINCT user_id)
        FROM plays JOIN recent USING (song_id) JOIN artist_tags USING (artist_id)
        WHERE user_id IS NOT NULL AND listen_count > 0 AND genre IS NOT NULL
        GROUP BY genre, ROLLUP (release_year)"""
    exact = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    estimates = rows(music.approx_genre_listeners(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_high_cardinality_listener_estimate_ignores_row_order_and_duplicates(spark):
    plays_df = spark.range(200_000).selectExpr(
        "string(id % 90000) AS user_id",
        "string(id % 7) AS song_id",
        "1 AS listen_count",
    )
    tracks_df = spark.range(7).selectExpr(
        "string(id) AS song_id", "'A' AS artist_id", "string(2000 + id) AS release_year"
    )
    tags_df = spark.sql("SELECT 'A' AS artist_id, 'pop' AS genre")
    estimates = rows(genres.estimate_distinct_listeners(plays_df, tracks_df, tags_df))
    assert [row[2] for row in estimates] == pytest.approx(
        [200_000 / 7] * 7 + [90_000], rel=0.05
    )
    duplicated_df = plays_df.union(plays_df).repartition(3)
    assert (
        rows(genres.estimate_distinct_listeners(duplicated_df, tracks_df, tags_df))
        == estimates
    )


def test_monthly_delay_quantiles(spark, data_dir):
    sql = """
        SELECT carrier, flight_year, flight_month, list(arr_delay) FROM flights
        WHERE carrier IS NOT NULL AND flight_year IS NOT NULL AND arr_delay IS NOT NULL
          AND flight_month BETWEEN 1 AND 12 AND cancelled != 1
        GROUP BY ALL"""
    exact = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    estimates = rows(delays.approx_monthly_delay_quantiles(spark, data_dir))
    for row, (*group_key, values) in zip(estimates, exact, strict=True):
        assert row[:4] == (*group_key, len(values))
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[4:], strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.002) * len(values) - 1
            )


def assert_heavy_songs_within_bounds(plays_df):
    exact = dict(
        plays_df.filter("song_id IS NOT NULL").groupBy("song_id").count().collect()
    )
    estimates = dict(songs.find_heavy_hitter_songs(plays_df).collect())
    total = sum(exact.values())
    heavy_hitters = {song for song, count in exact.items() if count >= 0.001 * total}
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for song, estimate in estimates.items():
        assert exact[song] >= 0.0005 * total
        assert abs(estimate - exact[song]) <= 0.0005 * total


def test_heavy_hitter_songs(spark, data_dir):
    assert_heavy_songs_within_bounds(spark.read.parquet(f"{data_dir}/plays.parquet"))


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, order
):
    """Fifty songs each account for exactly 0.1% of rows, and fifty for just under 0.05%."""
    song_id_expr = "CASE WHEN id < 10000 THEN id % 50 WHEN id < 14950 THEN 50 + id % 50 ELSE id END"
    plays_df = spark.range(200_000).selectExpr(
        f"string({song_id_expr}) AS song_id", f"{order} AS turn"
    )
    assert_heavy_songs_within_bounds(plays_df.orderBy("turn").coalesce(2))
