"""Streaming job that updates the top genres as play counts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wingbeat.operators import genres
from wingbeat.operators.ordering import top_k
from wingbeat.operators.skew import lookup_join
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable
from wingbeat.streaming import runner
from wingbeat.workspace import checkpoint_with_metrics, materialize


def start_top_genres(
    plays: DataFrame,
    tracks: DataFrame,
    artist_tags: DataFrame,
    state_dir: str,
    min_year: int = genres.FIRST_YEAR,
    k: int = genres.DEFAULT_TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` most played genres from a stream of plays and a static catalogue.

    Tracks and tags are joined once at startup. Each batch is aggregated by song before joining to
    them, which a streaming join could not do, and is then added to the running totals per genre.
    """
    totals_table = VersionedTable(plays.sparkSession, f"{state_dir}/totals")
    result_table = runner.get_result_table(plays.sparkSession, state_dir)
    recent_tracks = genres.filter_by_release_year(tracks, min_year)
    weights = materialize(
        genres.compute_genre_weights(
            recent_tracks, artist_tags.filter("genre IS NOT NULL")
        )
    )

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        song_totals, metrics = checkpoint_with_metrics(
            genres.sum_listens_by(batch_df, "song_id"), n="count(*)"
        )
        batch_totals = (
            lookup_join(weights, song_totals, ["song_id"], n_lookup=metrics["n"])
            .groupBy("genre")
            .agg(F.expr("sum(listen_count * weight) AS listen_count"))
        )
        totals_table.create_if_absent(batch_totals.schema)
        totals_table.update(
            lambda existing: genres.sum_listens_by(
                existing.unionByName(batch_totals), "genre"
            ),
            idempotency_key,
        )
        result_table.replace(
            top_k(totals_table.read(), genres.most_played_first(), k), idempotency_key
        )

    play_counts = plays.filter("listen_count IS NOT NULL").select(
        "song_id", "listen_count"
    )
    return runner.start(play_counts, process_batch, state_dir, interval)
