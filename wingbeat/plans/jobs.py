"""End-to-end job runs over the raw lines and input tables, using scratch directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wingbeat.jobs import (
    corrections,
    ingest,
    missed_connections,
    monthly_report,
    music_delivery,
    music_updates,
    top_genres,
    two_leg,
)
from wingbeat.operators.legs import Trip
from wingbeat.plans.replay import (
    write_text_files,
    split_into_batches,
    write_music_files,
    new_scratch_path,
)
from wingbeat.reports.audits import profile_columns
from wingbeat.sources.keyed import read_keyed
from wingbeat.sources.lines import append_by_source_file
from wingbeat.sources.tables import load, load_music
from wingbeat.streaming.file_loader import load_new_files, read_ledger


def two_leg_staged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every two-leg trip from ORD to JFK in the flight files, then average the delays."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    pairs_path = new_scratch_path(spark, "pairs")
    return two_leg.average_in_stages(
        spark, input_path, pairs_path, new_scratch_path(spark, "mean")
    )


def two_leg_single_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean two-leg trip delay, reading both legs from one set of flight files."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    return two_leg.average_from_one_input(
        spark, input_path, new_scratch_path(spark, "mean")
    )


def two_leg_two_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean two-leg trip delay, using one input per leg and calendar dates."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    return two_leg.average_from_two_inputs(
        spark, input_path, input_path, new_scratch_path(spark, "mean")
    )


def two_leg_first_leg_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean two-leg trip delay, applying the month window to the first leg only."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    trip = Trip(window_on="first_leg")
    return two_leg.average_from_two_inputs(
        spark, input_path, input_path, new_scratch_path(spark, "mean"), trip
    )


def missed_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight files and report ORD to JFK connections missed due to delays, by hub."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    return missed_connections.report_from_files(
        spark, input_path, new_scratch_path(spark, "report")
    )


def monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight files and write one report line per carrier with its monthly mean delays."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    return monthly_report.report_from_files(
        spark, input_path, new_scratch_path(spark, "report")
    )


def _load_keyed_table(spark: SparkSession, data_dir: str) -> str:
    table_path = new_scratch_path(spark, "keyed")
    monthly_report.load_keyed_table(
        spark, write_text_files(spark, data_dir, "flight_lines"), table_path
    )
    return table_path


def keyed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight files into the keyed table and return each row with all its cells."""
    return read_keyed(spark, _load_keyed_table(spark, data_dir)).selectExpr(
        "row_key", "size(cells) AS n_cells", "array_join(cells, '|') AS cells"
    )


def keyed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored keyed table for the non-cancelled flights of 2008."""
    return monthly_report.scan_year(spark, _load_keyed_table(spark, data_dir))


def keyed_monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed table and write one report line per carrier, treating blank delays as 0."""
    table_path = _load_keyed_table(spark, data_dir)
    return monthly_report.report_from_keyed_table(
        spark, table_path, new_scratch_path(spark, "report")
    )


def carrier_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the delay records of 2008, clustered by carrier and sorted by month."""
    flights = load(spark, data_dir, "flights")
    return monthly_report.export_by_carrier(flights, new_scratch_path(spark, "export"))


@contextmanager
def _temporary_table_prefix(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table prefix and drop the music tables that use it on exit."""
    prefix = f"{top_genres.TABLE_PREFIX}{uuid.uuid4().hex[:12]}_"
    try:
        yield prefix
    finally:
        top_genres.drop_music_tables(spark, prefix)


def top_genres_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register external music tables and append the top genres since 2000 to a result table."""
    input_paths = write_music_files(spark, data_dir)
    output_path = new_scratch_path(spark, "result")
    with _temporary_table_prefix(spark) as prefix:
        return top_genres.append_top_genres(
            spark, input_paths, output_path, prefix=prefix
        )


def top_genres_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the music files and write the ten most played genres of 2000 to 2010 to a file."""
    input_paths = write_music_files(spark, data_dir)
    return top_genres.write_top_genres(
        spark, input_paths, new_scratch_path(spark, "chart")
    )


def music_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register external music tables and profile each column's row, null and value counts."""
    input_paths = write_music_files(spark, data_dir)
    with _temporary_table_prefix(spark) as prefix:
        return profile_columns(
            top_genres.register_music_tables(spark, input_paths, prefix)
        )


def flight_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flight files into a typed table, partitioned by year."""
    input_path = write_text_files(spark, data_dir, "flight_lines")
    return ingest.ingest_flights(spark, input_path, new_scratch_path(spark, "flights"))


def play_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the play count files into a typed table."""
    input_path = write_text_files(spark, data_dir, "play_lines")
    return ingest.ingest_plays(spark, input_path, new_scratch_path(spark, "plays"))


def track_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the track files into a typed table with the columns that the genre jobs need."""
    input_path = write_text_files(spark, data_dir, "track_lines")
    return ingest.ingest_tracks(spark, input_path, new_scratch_path(spark, "tracks"))


def flight_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine, with a reason, each flight line that would fail a job or be silently skipped."""
    lines = load(spark, data_dir, "flight_lines")
    return ingest.quarantine_flights(
        lines, new_scratch_path(spark, "clean"), new_scratch_path(spark, "faulty")
    )


def flight_files_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight files incrementally, each exactly once, and return the file ledger."""
    landing_path = new_scratch_path(spark, "landing")
    state_path = new_scratch_path(spark, "state")
    for batch_df in split_into_batches(
        load(spark, data_dir, "flight_lines"), arrival="hash(source_file)"
    ):
        append_by_source_file(batch_df, landing_path)
        load_new_files(spark, landing_path, state_path)
    return read_ledger(spark, state_path)


def keyed_flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one record per flight, then upsert the corrections in batches."""
    table_path = new_scratch_path(spark, "records")
    corrections.store_flights(load(spark, data_dir, "flights"), table_path)
    for batch_df in split_into_batches(
        load(spark, data_dir, "flight_updates"), arrival="update_id"
    ):
        corrections.upsert_flights(batch_df, table_path)
    return corrections.read_flight_records(spark, table_path).drop("sent_at")


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 2008 monthly metrics, apply the corrections, and return old and new values."""
    state_path = new_scratch_path(spark, "state")
    corrections.store_monthly_metrics(load(spark, data_dir, "flights"), state_path)
    corrections.refresh_monthly_metrics(
        load(spark, data_dir, "flight_updates"), state_path
    )
    return corrections.read_monthly_metrics(spark, state_path)


def plays_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the play totals per listener and song, then merge in the incremental delivery."""
    table_path = new_scratch_path(spark, "totals")
    input_path = write_text_files(spark, data_dir, "play_lines")
    music_updates.store_play_totals(load(spark, data_dir, "plays"), table_path)
    return music_updates.merge_plays(
        spark, input_path, table_path, delivery_id="play_lines"
    )


def tracks_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the track catalogue, then upsert the tracks from the newer export."""
    table_path = new_scratch_path(spark, "catalogue")
    lines = load(spark, data_dir, "track_lines")
    music_updates.store_tracks(load(spark, data_dir, "tracks"), table_path)
    catalogue = music_updates.upsert_tracks(
        lines, table_path, new_scratch_path(spark, "rejected")
    )
    output_cols = (
        "track_id",
        "song_title",
        "song_id",
        "artist_id",
        "release_year",
        "merge_action",
    )
    return catalogue.select(*output_cols)


def music_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three music tables, apply the incremental delivery, and return ranking changes."""
    state_path = new_scratch_path(spark, "music")
    music_delivery.store_music(*load_music(spark, data_dir), state_path)
    lines = [
        load(spark, data_dir, table)
        for table in ("play_lines", "track_lines", "tag_lines")
    ]
    return music_delivery.apply_delivery(
        music_delivery.MusicLines(*lines), state_path, "later delivery"
    )
