"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

from __future__ import annotations

import datetime
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wingbeat.functions.flights import YearMonth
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
from wingbeat.operators.genres import DEFAULT_TOP_K, FIRST_DECADE_END, FIRST_YEAR
from wingbeat.operators.legs import DEFAULT_TRIP, Trip, WindowOn
from wingbeat.operators.monthly import REPORT_YEAR
from wingbeat.plans.catalogue import get_named_queries
from wingbeat.session import build_session
from wingbeat.sources.lines import read_lines
from wingbeat.sources.tables import read_table, stream_table
from wingbeat.sources.text import BATCH_BYTES, stream_flights
from wingbeat.streaming import flights as flight_streams
from wingbeat.streaming.file_loader import load_new_files
from wingbeat.streaming.music import start_top_genres
from wingbeat.streaming.runner import current_result

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_INGESTERS = {
    "flights": ingest.ingest_flights,
    "plays": ingest.ingest_plays,
    "tracks": ingest.ingest_tracks,
}
_STORES = {
    "flights": corrections.store_flights,
    "plays": music_updates.store_play_totals,
    "tracks": music_updates.store_tracks,
}
# Job name -> (table defining the Parquet input schema or None for CSV input, start function).
_STREAMS = {
    "monthly-report": (None, flight_streams.start_monthly_report),
    "two-leg": ("flights", flight_streams.start_two_leg_delay),
    "keyed-upsert": ("flight_updates", flight_streams.start_keyed_upsert),
    "update-counts": ("flight_updates", flight_streams.start_update_counts),
}


def _run_two_leg(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the mean delay of same-day two-leg trips found in flight files."""
    trip = Trip(args.origin, args.dest, args.start, args.end, args.window_on)
    if args.intermediate:
        return two_leg.average_in_stages(
            spark, args.input, args.intermediate, args.output, trip
        )
    if args.second_input:
        inputs = (args.input, args.second_input)
        return two_leg.average_from_two_inputs(spark, *inputs, args.output, trip)
    return two_leg.average_from_one_input(spark, args.input, args.output, trip)


def _run_missed_connections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write booked, missed and stranded connections per hub from flight files."""
    trip = Trip(args.origin, args.dest, args.start, args.end)
    return missed_connections.report_from_files(spark, args.input, args.output, trip)


def _run_monthly_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the mean delay per carrier and month from flight files."""
    return monthly_report.report_from_files(spark, args.input, args.output, args.year)


def _run_keyed_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the keyed flight table with records from flight files."""
    n_short_lines = monthly_report.load_keyed_table(spark, args.input, args.table)
    print(f"lines too short to have a key: {n_short_lines}")


def _run_keyed_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the mean delay per carrier and month from the keyed flight table."""
    return monthly_report.report_from_keyed_table(
        spark, args.table, args.output, args.year
    )


def _run_top_genres(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the most played genres for a range of release years."""
    input_dirs = top_genres.MusicFolders(args.plays, args.tracks, args.tags)
    year_range = (args.min_year, args.max_year)
    return top_genres.write_top_genres(
        spark, input_dirs, args.output, *year_range, args.count
    )


def _run_top_genres_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the music directories as tables and append the top genres to a result table."""
    input_dirs = top_genres.MusicFolders(args.plays, args.tracks, args.tags)
    return top_genres.append_top_genres(
        spark,
        input_dirs,
        args.result,
        args.min_year,
        args.count,
        result_sep=args.separator,
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert flight, play or track files into a typed table."""
    return _INGESTERS[args.kind](spark, args.input, args.table)


def _run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate flight lines and split them into clean and quarantine outputs."""
    return ingest.quarantine_flights(
        read_lines(spark, args.input), args.clean, args.quarantine
    )


def _run_load_new_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the flight files that have landed since the last run to a typed table."""
    return load_new_files(spark, args.landing, args.state, args.batch_bytes)


def _run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export delay records from a Parquet table, clustered by carrier and sorted by month."""
    flights = read_table(spark, args.flights, "flights")
    return monthly_report.export_by_carrier(flights, args.output, args.year)


def _run_store(spark: SparkSession, args: Namespace) -> None:
    """Initialize a stored table from a Parquet table of flights, plays or tracks."""
    _STORES[args.kind](read_table(spark, args.input, args.kind), args.table)


def _run_upsert_flights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a Parquet table of updates into the stored flights."""
    corrections.upsert_flights(
        read_table(spark, args.updates, "flight_updates"), args.table
    )
    return corrections.read_flight_records(spark, args.table)


def _run_compact_corrections(spark: SparkSession, args: Namespace) -> None:
    """Compact pending updates into the flight table's monthly partitions to speed up reads."""
    corrections.compact_corrections(spark, args.table)


def _run_monthly_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a year's monthly metrics, apply updates to them, or both."""
    if args.flights:
        flights = read_table(spark, args.flights, "flights")
        corrections.store_monthly_metrics(flights, args.state, args.year)
    if args.updates:
        updates = read_table(spark, args.updates, "flight_updates")
        corrections.refresh_monthly_metrics(updates, args.state, args.year)
    return corrections.read_monthly_metrics(spark, args.state, args.year)


def _run_merge_plays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of play count files into the stored plays (idempotent per delivery ID)."""
    return music_updates.merge_plays(spark, args.input, args.table, args.delivery_id)


def _run_upsert_tracks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert tracks from a newer export into the stored tracks table."""
    return music_updates.upsert_tracks(
        read_lines(spark, args.input), args.table, args.rejected
    )


def _run_store_music(spark: SparkSession, args: Namespace) -> None:
    """Initialize the stored music tables and genre ranking from three Parquet tables."""
    paths = {"plays": args.plays, "tracks": args.tracks, "artist_tags": args.tags}
    tables = {name: read_table(spark, path, name) for name, path in paths.items()}
    music_delivery.store_music(**tables, state_dir=args.state)


def _run_deliver_music(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply one batch of play, track and tag files, and show the changes in the genre ranking."""
    lines = music_delivery.MusicLines(
        spark.read.text(args.plays).toDF("line"),
        read_lines(spark, args.tracks),
        spark.read.text(args.tags).toDF("line"),
    )
    return music_delivery.apply_delivery(lines, args.state, args.delivery_id)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming flight job on CSV files (monthly-report) or Parquet files (other jobs)."""
    table_name, start_query = _STREAMS[args.job]
    if table_name is None:
        stream = stream_flights(spark, args.landing, args.batch_bytes)
    else:
        stream = stream_table(spark, args.landing, table_name, args.batch_bytes)
    start_query(stream, args.state, interval=args.interval).awaitTermination()
    read_result = (
        flight_streams.current_records if args.job == "keyed-upsert" else current_result
    )
    return read_result(spark, args.state)


def _run_stream_top_genres(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the genre ranking from a stream of Parquet play files and a Parquet catalogue."""
    start_top_genres(
        stream_table(spark, args.landing, "plays", args.batch_bytes),
        read_table(spark, args.tracks, "tracks"),
        read_table(spark, args.tags, "artist_tags"),
        args.state,
        interval=args.interval,
    ).awaitTermination()
    return current_result(spark, args.state)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query over a directory of Parquet tables."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def year_month(text: str) -> YearMonth:
    """Parse an argument such as ``2007-06`` into a ``(year, month)`` tuple."""
    parsed = datetime.datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def _add_command(
    commands: Any, name: str, run: Command, *paths: str, **choice_args: Any
) -> ArgumentParser:
    """Add a subcommand with positional ``choice_args`` (name -> choices) followed by ``paths``."""
    subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    subparser.set_defaults(run=run)
    for arg_name, choices in choice_args.items():
        subparser.add_argument(arg_name, choices=choices)
    for path in paths:
        subparser.add_argument(path)
    return subparser


def _add_two_leg_commands(commands: Any) -> None:
    two_leg_parser = _add_command(commands, "two-leg", _run_two_leg, "input", "output")
    mode_group = two_leg_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--intermediate", help="save every trip here first, then average them"
    )
    mode_group.add_argument(
        "--second-input", help="take second legs from here; dates must be real days"
    )
    two_leg_parser.add_argument(
        "--window-on", choices=get_args(WindowOn), default=DEFAULT_TRIP.window_on
    )
    missed_parser = _add_command(
        commands, "missed-connections", _run_missed_connections, "input", "output"
    )
    for subparser in (two_leg_parser, missed_parser):
        subparser.add_argument("--origin", default=DEFAULT_TRIP.origin)
        subparser.add_argument("--dest", default=DEFAULT_TRIP.dest)
        subparser.add_argument(
            "--start", type=year_month, default=DEFAULT_TRIP.start, metavar="YYYY-MM"
        )
        subparser.add_argument(
            "--end", type=year_month, default=DEFAULT_TRIP.end, metavar="YYYY-MM"
        )


def _add_monthly_commands(commands: Any) -> None:
    report_parser = _add_command(
        commands, "monthly-report", _run_monthly_report, "input", "output"
    )
    _add_command(commands, "keyed-load", _run_keyed_load, "input", "table")
    keyed_report_parser = _add_command(
        commands, "keyed-report", _run_keyed_report, "table", "output"
    )
    export_parser = _add_command(commands, "export", _run_export, "flights", "output")
    metrics_parser = _add_command(
        commands, "monthly-figures", _run_monthly_metrics, "state"
    )
    metrics_parser.add_argument(
        "--flights", help="start afresh from this Parquet table"
    )
    metrics_parser.add_argument("--updates", help="apply this Parquet table")
    for subparser in (
        report_parser,
        keyed_report_parser,
        export_parser,
        metrics_parser,
    ):
        subparser.add_argument("--year", type=int, default=REPORT_YEAR)


def _add_chart_commands(commands: Any) -> None:
    inputs = ("plays", "tracks", "tags")
    file_parser = _add_command(
        commands, "top-genres", _run_top_genres, *inputs, "output"
    )
    table_parser = _add_command(
        commands, "top-genres-table", _run_top_genres_table, *inputs, "result"
    )
    for subparser in (file_parser, table_parser):
        subparser.add_argument("--count", type=int, default=DEFAULT_TOP_K)
        subparser.add_argument("--min-year", type=int, default=FIRST_YEAR)
    file_parser.add_argument("--max-year", type=int, default=FIRST_DECADE_END)
    table_parser.add_argument(
        "--separator", help="keep the result as delimited text, not Parquet"
    )


def _add_maintenance_commands(commands: Any) -> None:
    _add_command(commands, "ingest", _run_ingest, "input", "table", kind=_INGESTERS)
    _add_command(
        commands, "quarantine", _run_quarantine, "input", "clean", "quarantine"
    )
    _add_command(commands, "store", _run_store, "input", "table", kind=_STORES)
    _add_command(commands, "upsert-flights", _run_upsert_flights, "updates", "table")
    _add_command(commands, "fold-corrections", _run_compact_corrections, "table")
    _add_command(
        commands, "merge-plays", _run_merge_plays, "input", "table", "delivery_id"
    )
    _add_command(
        commands, "upsert-tracks", _run_upsert_tracks, "input", "table", "rejected"
    )
    music_paths = ("plays", "tracks", "tags", "state")
    _add_command(commands, "store-music", _run_store_music, *music_paths)
    _add_command(
        commands, "deliver-music", _run_deliver_music, *music_paths, "delivery_id"
    )


def _add_streaming_commands(commands: Any) -> None:
    paths = ("landing", "state")
    loader_parser = _add_command(
        commands, "load-new-files", _run_load_new_files, *paths
    )
    flights_parser = _add_command(commands, "stream", _run_stream, *paths, job=_STREAMS)
    genres_parser = _add_command(
        commands, "stream-top-genres", _run_stream_top_genres, "tracks", "tags", *paths
    )
    for subparser in (flights_parser, genres_parser):
        subparser.add_argument(
            "--interval", help="such as '1 minute'; else stop once caught up"
        )
    for subparser in (loader_parser, flights_parser, genres_parser):
        subparser.add_argument(
            "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
        )


def _add_query_command(commands: Any) -> None:
    queries = get_named_queries()
    query_parser = _add_command(commands, "query", _run_query)
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="write the whole result here as Parquet")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wingbeat", description="Flight and music analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for add_commands in (
        _add_two_leg_commands,
        _add_monthly_commands,
        _add_chart_commands,
        _add_maintenance_commands,
        _add_streaming_commands,
        _add_query_command,
    ):
        add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.run(build_session(master=args.master), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"wingbeat: {error}\n")
    if result is not None:
        result.show(truncate=120)
