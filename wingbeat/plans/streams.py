"""Plans that replay a full table through a streaming job, restarting it between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.plans.replay import split_into_batches, replay_as_stream
from wingbeat.sources.tables import load, load_music
from wingbeat.sources.text import stream_flights
from wingbeat.streaming import flights, music
from wingbeat.streaming.runner import current_result
from wingbeat.workspace import make_scratch_folder


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each carrier's 2008 monthly delays as flight files arrive in a landing directory."""
    landing_dir = make_scratch_folder(spark, "landing")
    state_dir = make_scratch_folder(spark, "state")
    for batch in split_into_batches(
        load(spark, data_dir, "flight_lines"), arrival="line_id"
    ):
        batch.select("line").write.mode("append").text(landing_dir)
        flights.start_monthly_report(
            stream_flights(spark, landing_dir), state_dir
        ).awaitTermination()
    return current_result(spark, state_dir)


def stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per flight from a stream with late and duplicate updates."""
    updates = load(spark, data_dir, "flight_updates")
    latest_records = replay_as_stream(
        updates, "update_id", flights.start_keyed_upsert, flights.current_records
    )
    status_columns = ("dep_time", "arr_time", "arr_delay", "cancelled", "diverted")
    return latest_records.select("row_key", "update_id", "sent_at", *status_columns)


def stream_two_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily count and mean delay of two-leg ORD-JFK trips as flight records arrive."""
    records = load(spark, data_dir, "flights")
    return replay_as_stream(records, "record_id", flights.start_two_leg_delay)


def stream_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated flight updates per carrier and sent date."""
    updates = load(spark, data_dir, "flight_updates")
    return replay_as_stream(updates, "update_id", flights.start_update_counts)


def stream_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ten most played genres as play counts arrive."""
    plays, tracks, artist_tags = load_music(spark, data_dir)
    return replay_as_stream(
        plays,
        "hash(user_id, song_id)",
        lambda stream, state_dir: music.start_top_genres(
            stream, tracks, artist_tags, state_dir
        ),
    )
