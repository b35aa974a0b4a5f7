"""Genre reports by plays, listeners and artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.parsing import to_int
from wingbeat.operators.genres import (
    DEFAULT_TOP_K,
    FIRST_DECADE_END,
    FIRST_YEAR,
    sum_artist_listens,
    get_distinct_song_genres,
    deduplicate_tags,
    sum_genre_listens,
    join_plays_to_genres,
    filter_valid_plays,
    sum_listener_genre_listens,
    sum_listens_by,
    most_played_first,
    rank_genres,
    filter_by_release_year,
    get_song_artists,
)
from wingbeat.operators.ordering import with_global_rank, top_k_per_group
from wingbeat.operators.skew import lookup_join, skew_join
from wingbeat.workspace import checkpoint_df, materialize


def _sum_known_genre_listens(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame, track_col: str
) -> DataFrame:
    """Sum plays by genre and ``track_col``, excluding null listen counts and null genres."""
    valid_plays = plays.filter("listen_count IS NOT NULL")
    valid_tags = artist_tags.filter("genre IS NOT NULL")
    return sum_genre_listens(valid_plays, tracks, valid_tags, [track_col])


def build_genre_ranking(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame
) -> DataFrame:
    """Rank all genres by plays of songs released since 2000, with a subtotal through 2010."""
    is_first_decade = F.col("release_year") <= FIRST_DECADE_END
    recent_tracks = filter_by_release_year(tracks).withColumn("early", is_first_decade)
    return rank_genres(
        _sum_known_genre_listens(plays, recent_tracks, artist_tags, "early")
        .groupBy("genre")
        .agg(
            F.expr("sum(listen_count) AS listen_count"),
            F.expr(
                f"sum(IF(early, listen_count, 0)) AS listen_count_to_{FIRST_DECADE_END}"
            ),
        )
    )


def get_top_by_release_year(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most played genres for each known release year."""
    totals = _sum_known_genre_listens(
        plays, filter_by_release_year(tracks, 1), artist_tags, "release_year"
    )
    top_genres = top_k_per_group(totals, ["release_year"], most_played_first(), k)
    return top_genres.select("release_year", "place", "genre", "listen_count")


def allocate_plays_to_genres(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
) -> DataFrame:
    """Sum plays per genre, attributing each song both in full and split evenly across its genres."""
    song_genres = get_distinct_song_genres(
        filter_by_release_year(tracks, min_year), artist_tags
    )
    genre_counts = song_genres.groupBy("song_id").agg(F.expr("count(*) AS n_genres"))
    song_totals = genre_counts.join(
        sum_listens_by(plays.filter("listen_count > 0"), "song_id"), "song_id"
    )
    return (
        song_genres.join(song_totals, "song_id")
        .groupBy("genre")
        .agg(
            F.expr("sum(listen_count) AS listens_whole"),
            F.expr("sum(listen_count / n_genres) AS listens_split"),
        )
    )


def rank_by_distinct_listeners(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
) -> DataFrame:
    """Rank genres by exact distinct listener count, and include the number of songs played."""
    song_genres = get_distinct_song_genres(
        filter_by_release_year(tracks, min_year), artist_tags
    )
    valid_plays = filter_valid_plays(plays).select("user_id", "song_id")
    listener_counts = (
        join_plays_to_genres(valid_plays, song_genres)
        .groupBy("genre")
        .agg(F.expr("count(DISTINCT user_id) AS n_listeners"))
    )
    song_counts = (
        song_genres.join(valid_plays.select("song_id").distinct(), "song_id")
        .groupBy("genre")
        .agg(F.expr("count(*) AS n_songs"))
    )
    return with_global_rank(
        listener_counts.join(song_counts, "genre"), [F.desc("n_listeners"), "genre"]
    )


def estimate_distinct_listeners(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
    precision_bits: int = 13,
) -> DataFrame:
    """Estimate the distinct listeners of each genre, per release year and for ``all`` years.

    Plays are reduced to one HyperLogLog sketch per song, and only sketches pass through the joins.
    The standard error is about ``1 / sqrt(2 ** precision_bits)``: 1.1 percent by default.
    """
    merged_sketch = F.expr("hll_union_agg(sketch) AS sketch")
    song_sketches = (
        filter_valid_plays(plays).groupBy("song_id")
        # Hash the id first, because the sketch ignores empty strings.
        .agg(F.expr(f"hll_sketch_agg(xxhash64(user_id), {precision_bits:d}) AS sketch"))
    )
    song_artists = get_song_artists(
        filter_by_release_year(tracks, min_year), by=["release_year"]
    )
    artist_sketches = (
        lookup_join(song_artists, song_sketches, ["song_id"])
        .groupBy("artist_id", "release_year")
        .agg(merged_sketch)
    )
    genre_year_sketches = (
        lookup_join(deduplicate_tags(artist_tags), artist_sketches, ["artist_id"])
        .groupBy("genre", "release_year")
        .agg(merged_sketch)
    )
    # Union the sketch with itself to make the estimate independent of input order.
    estimate_sql = "hll_sketch_estimate(hll_union(sketch, sketch)) AS n_listeners"
    return (
        genre_year_sketches.selectExpr(
            "*", "explode(array(string(release_year), 'all')) AS period"
        )
        .groupBy("genre", "period")
        .agg(merged_sketch)
        .selectExpr("genre", "period", estimate_sql)
    )


def get_top_artists(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` most played artists per genre, after deduplicating each artist's songs."""
    song_artists = get_song_artists(filter_by_release_year(tracks, min_year))
    artist_totals = sum_artist_listens(plays.filter("listen_count > 0"), song_artists)
    genre_artists = lookup_join(
        deduplicate_tags(artist_tags), artist_totals, ["artist_id"]
    )
    artist_names = tracks.groupBy("artist_id").agg(
        F.expr("min(artist_name) AS artist_name")
    )
    return (
        top_k_per_group(genre_artists, ["genre"], most_played_first("artist_id"), k)
        .join(artist_names, "artist_id")
        .select("genre", "place", "artist_id", "artist_name", "listen_count")
    )


def _compact_user_id(listeners: DataFrame) -> Column:
    """Return a compact hash of ``user_id``, or the full id if any ``listeners`` hashes collide."""
    user_hash = F.xxhash64("user_id")
    is_unique = listeners.groupBy(user_hash).count().filter("count > 1").isEmpty()
    return user_hash if is_unique else F.col("user_id")


def get_favourite_genres(
    plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame
) -> DataFrame:
    """Return each listener's most played genre and its share of their total plays.

    Plays are shuffled with a compact id; the join to the listener totals restores the full id.
    """
    valid_plays = plays.filter("user_id IS NOT NULL AND listen_count > 0")
    totals = materialize(
        sum_listens_by(valid_plays, "user_id").toDF("user_id", "total")
    )
    listener_key = _compact_user_id(totals)
    compact_plays = valid_plays.withColumn("user_id", listener_key)
    top_genres = (
        sum_listener_genre_listens(compact_plays, tracks, artist_tags, by_listener=True)
        .groupBy(F.expr("user_id AS listener"))
        .agg(
            F.expr("min(struct(-listen_count, genre)).genre AS genre"),
            F.expr("max(listen_count) AS listen_count"),
            F.expr("count(*) AS n_genres"),
        )
    )
    return top_genres.join(
        totals.withColumn("listener", listener_key), "listener"
    ).selectExpr(
        "user_id", "genre", "listen_count", "n_genres", "listen_count / total AS share"
    )


def audit_join_coverage(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
) -> DataFrame:
    """Report the plays dropped from the genre ranking by reason, and the join fan-out of the rest."""
    tag_counts = artist_tags.groupBy("artist_id").agg(F.expr("count(*) AS n_tags"))
    is_recent = (to_int("release_year") >= min_year).alias("is_recent")
    flagged_tracks = tracks.filter("song_id IS NOT NULL").select(
        "song_id", "artist_id", is_recent
    )
    catalogue = (
        lookup_join(flagged_tracks, tag_counts, ["artist_id"], "left")
        .groupBy("song_id")
        .agg(
            F.expr("count_if(is_recent) AS n_recent"),
            F.expr("sum(n_tags) FILTER (WHERE is_recent) AS n_credits"),
        )
    )
    song_totals = plays.groupBy("song_id").agg(
        F.expr("count(*) AS n"), F.expr("coalesce(sum(listen_count), 0) AS listens")
    )
    outcome_sql = """CASE WHEN song_id IS NULL THEN 'no_song' WHEN n_recent IS NULL THEN 'no_track'
                      WHEN n_recent = 0 THEN 'not_recent' WHEN n_credits IS NULL THEN 'no_tag'
                      ELSE 'counted' END AS outcome"""
    return (
        song_totals.join(catalogue, "song_id", "left")
        .groupBy(F.expr(outcome_sql))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(song_id) AS n_songs"),
            F.expr("sum(listens) AS listens"),
            F.expr("sum(listens * coalesce(n_credits, 0)) AS credited"),
        )
    )


def rank_normalized_genres(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    min_year: int = FIRST_YEAR,
) -> DataFrame:
    """Rank genres by plays after normalizing the case and spacing of their tags."""
    normalized_tags = (
        artist_tags.filter("artist_id IS NOT NULL AND trim(genre) != ''")
        .withColumnRenamed("genre", "spelling")
        .selectExpr("*", "regexp_replace(trim(lower(spelling)), ' +', ' ') AS genre")
    )
    spelling_counts = normalized_tags.groupBy("genre").agg(
        F.expr("count(DISTINCT spelling) AS n_spellings")
    )
    artist_totals = sum_artist_listens(plays, filter_by_release_year(tracks, min_year))
    genre_totals = (
        lookup_join(
            normalized_tags.select("artist_id", "genre").distinct(),
            artist_totals,
            ["artist_id"],
            "left",
        )
        .groupBy("genre")
        .agg(
            F.expr("count(*) AS n_artists"),
            F.expr("coalesce(sum(listen_count), 0) AS listen_count"),
        )
    )
    return rank_genres(spelling_counts.join(genre_totals, "genre"))


def compute_tag_cooccurrence(artist_tags: DataFrame) -> DataFrame:
    """Compute the shared artist count, Jaccard index and lift of each co-occurring genre pair.

    Tags are deduplicated before the self-join, so each artist contributes a pair at most once.
    """
    tags = checkpoint_df(deduplicate_tags(artist_tags))
    artists_per_genre = tags.groupBy("genre").count()
    total_artists = tags.agg(F.count_distinct("artist_id")).scalar()
    left = tags.toDF("artist_id", "genre_a")
    right = tags.toDF("artist_id", "genre_b")
    return (
        skew_join(left, right, ["artist_id"])
        .filter("genre_a < genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.expr("count(*) AS n_artists"))
        .join(artists_per_genre.toDF("genre_a", "n_a"), "genre_a")
        .join(artists_per_genre.toDF("genre_b", "n_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "n_artists",
            F.expr("n_artists / (n_a + n_b - n_artists) AS jaccard"),
            (
                F.expr("double(n_artists)")
                * total_artists
                / F.expr("double(n_a) * n_b")
            ).alias("lift"),
        )
    )
