"""Streaming recovery tests: each job commits one batch, fails during the second, and restarts."""

from __future__ import annotations

import datetime
import os
from unittest.mock import patch

import pytest

from tests.builders import (
    csv_line,
    make_flight,
    create_df,
    rows,
    write_text_dir,
    update,
    write_parquet,
)
from tests.cases import ARTIST_TAGS, PLAYS, TRACKS
from wingbeat.sources import schemas
from wingbeat.sources.lines import append_by_source_file
from wingbeat.sources.text import stream_flights
from wingbeat.streaming import file_loader, flights, music
from wingbeat.streaming.runner import current_result

UPDATES_SCHEMA = schemas.FLIGHT_UPDATES
MARCH_1 = datetime.date(2008, 3, 1)
APRIL_1 = datetime.date(2008, 4, 1)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def interrupted(spark, tmp_path, state, stopped_at_write):
    """Provide a runner that returns the results after batch 1 and after recovering batch 2."""

    def run(
        start_query,
        schema,
        first_batch,
        second_batch,
        write,
        read_result=current_result,
    ):
        def process_available():
            stream = spark.readStream.schema(schemas.to_ddl(schema)).parquet(
                str(tmp_path / "landing")
            )
            start_query(stream, state).awaitTermination()
            return read_result(spark, state)

        write_parquet(tmp_path / "landing" / "1.parquet", schema, first_batch)
        before = process_available()
        write_parquet(tmp_path / "landing" / "2.parquet", schema, second_batch)
        with stopped_at_write(write):
            process_available()
        assert rows(read_result(spark, state)) == rows(before)
        return before, process_available()

    return run


def test_monthly_report(interrupted):
    first_batch = [make_flight(delay=10.0), make_flight(day="2008-12-01")]
    late_batch = [make_flight(delay=11.0)]
    before, after = interrupted(
        flights.start_monthly_report, schemas.FLIGHTS, first_batch, late_batch, write=1
    )
    assert rows(before.filter("flight_month = 3")) == [("QZ", 3, 1, 10)]
    assert rows(after.filter("n_flights > 0")) == [("QZ", 3, 2, 11), ("QZ", 12, 1, 0)]
    assert after.count() == 12


def test_running_query_processes_csv_files_in_micro_batches(
    spark, configure, tmp_path, state
):
    configure({"spark.sql.shuffle.partitions": 50})
    landing_dir = tmp_path / "landing"
    for name, delay in {"a.csv": 1.0, "b.csv": 2.0}.items():
        write_text_dir(landing_dir, [csv_line(make_flight(delay=delay))], name)
    stream = stream_flights(spark, str(landing_dir), batch_bytes=1)
    with patch.object(
        spark.conf, "set", side_effect=AssertionError("the session was changed")
    ):
        query = flights.start_monthly_report(stream, state, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [batch.numInputRows for batch in query.recentProgress][:2] == [1, 1]
        assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 4
    finally:
        query.stop()
    assert rows(current_result(spark, state).filter("n_flights > 0")) == [
        ("QZ", 3, 2, 2)
    ]


def test_keyed_upsert_ignores_stale_updates(interrupted):
    latest_update = update(1, "2008-03-05", delay=4.0)
    late_batch = [
        update(2, "2008-03-02", delay=50.0),
        latest_update,
        update(3, None, flight_num="2"),
    ]
    _, after = interrupted(
        flights.start_keyed_upsert,
        UPDATES_SCHEMA,
        [latest_update],
        late_batch,
        1,
        flights.current_records,
    )
    assert rows(after.select("update_id", "arr_delay")) == [(1, 4.0), (3, 0.0)]


@pytest.mark.parametrize("write", [1, 2])
def test_two_leg_delay_matches_legs_in_either_order(interrupted, write):
    second_leg = make_flight("ATL", "JFK", dep=1100, delay=2.0)
    april_flights = [
        make_flight(day="2008-04-01"),
        make_flight("ATL", "JFK", dep=1100, day="2008-04-01"),
    ]
    late_batch = [make_flight(delay=6.0), {**second_leg, "arr_delay": 4.0}]
    before, after = interrupted(
        flights.start_two_leg_delay,
        schemas.FLIGHTS,
        [make_flight(), second_leg, *april_flights],
        late_batch,
        write,
    )
    assert rows(before) == [(MARCH_1, 1, 2.0), (APRIL_1, 1, 0.0)]
    assert rows(after) == [(MARCH_1, 4, 6.0), (APRIL_1, 1, 0.0)]


@pytest.mark.parametrize("write", [1, 2])
def test_update_counts_deduplicate_within_and_across_batches(interrupted, write):
    first_batch = [
        update(1, "2008-03-01"),
        update(1, "2008-03-01"),
        update(2, "2008-04-01"),
    ]
    late_batch = [
        first_batch[0],
        update(3, "2008-03-01T23:59:59", cancelled=1.0),
        update(4, None),
    ]
    before, after = interrupted(
        flights.start_update_counts, UPDATES_SCHEMA, first_batch, late_batch, write
    )
    assert rows(before) == [(MARCH_1, "QZ", 1, 0, 0), (APRIL_1, "QZ", 1, 0, 1)]
    assert rows(after) == [(MARCH_1, "QZ", 2, 1, 0), (APRIL_1, "QZ", 1, 0, 1)]


@pytest.mark.parametrize("write", [1, 2])
def test_top_genres(spark, interrupted, write):
    catalogue = create_df(spark, schemas.TRACKS, TRACKS), create_df(
        spark, schemas.ARTIST_TAGS, ARTIST_TAGS
    )

    def start_query(plays, state):
        return music.start_top_genres(plays, *catalogue, state)

    before, after = interrupted(start_query, schemas.PLAYS, PLAYS[:2], PLAYS[2:], write)
    assert rows(before) == [(1, "Pop", 7), (2, "Rock", 2)]
    assert rows(after) == [(1, "Pop", 18), (2, "Rock", 6)]


@pytest.mark.parametrize("write", [1, 2])
def test_file_loader_ingests_each_file_exactly_once(
    spark, tmp_path, state, stopped_at_write, write
):
    march_lines = ["yr,qtr", "", csv_line(make_flight()), csv_line(make_flight())]
    landing_dir = write_text_dir(tmp_path / "landing", march_lines, "march.csv")
    file_loader.load_new_files(spark, landing_dir, state)

    for directory in ("landing", "landing/again"):
        write_text_dir(
            tmp_path / directory,
            [csv_line(make_flight(), flight_date="?")],
            "april.csv",
        )
    write_text_dir(tmp_path / "landing" / "again", march_lines, "march.csv")
    with stopped_at_write(write):
        file_loader.load_new_files(spark, landing_dir, state)
    for _ in range(2):
        assert rows(file_loader.load_new_files(spark, landing_dir, state)) == [
            ("april.csv", 1, 1, 0, None, None),
            ("march.csv", 4, 2, 2, MARCH_1, MARCH_1),
        ]
    loaded_df = file_loader.get_loaded_flights_table(spark, state).read()
    assert rows(loaded_df.groupBy("source_file").count()) == [
        ("april.csv", 1),
        ("march.csv", 2),
    ]


@pytest.mark.parametrize("write", [4, 5])
def test_file_loader_resumes_partially_loaded_multipart_file(
    spark, tmp_path, state, stopped_at_write, write
):
    lines = [
        (n, "big.csv", csv_line(make_flight(flight_num=str(n))) if n else "yr")
        for n in range(9)
    ]
    lines_df = create_df(spark, schemas.LINES, lines).repartition(3)
    landing_dir = str(tmp_path / "landing")
    append_by_source_file(lines_df, landing_dir)
    loaded_table = file_loader.get_loaded_flights_table(spark, state)
    with stopped_at_write(write):
        file_loader.load_new_files(spark, landing_dir, state, batch_bytes=1)
    assert 0 < loaded_table.read().count() < 8

    append_by_source_file(lines_df, landing_dir)
    ledger_df = file_loader.load_new_files(spark, landing_dir, state)
    assert rows(ledger_df) == [("big.csv", 9, 8, 1, MARCH_1, MARCH_1)]
    assert rows(loaded_table.read().select("flight_num")) == [
        (str(n),) for n in range(1, 9)
    ]


def test_file_loader_ingests_file_with_old_modification_time(spark, tmp_path, state):
    landing_dir = write_text_dir(
        tmp_path / "landing", [csv_line(make_flight())], "new.csv"
    )
    file_loader.load_new_files(spark, landing_dir, state)
    write_text_dir(tmp_path / "landing", [csv_line(make_flight())], "restored.csv")
    os.utime(tmp_path / "landing" / "restored.csv", (1e9, 1e9))
    assert file_loader.load_new_files(spark, landing_dir, state).count() == 2
