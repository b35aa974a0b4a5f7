from __future__ import annotations

import pytest

from tests.builders import (
    csv_line,
    make_flight,
    create_flights_df,
    create_df,
    rows,
    write_text_dir,
    read_output_lines,
)
from tests.cases import MONTHLY_FLIGHTS, TWO_LEG_FLIGHTS
from tests.plan_text import get_formatted_plan
from wingbeat.functions.parsing import csv_cells
from wingbeat.jobs import ingest, missed_connections, monthly_report, two_leg
from wingbeat.operators.legs import Trip
from wingbeat.sources import keyed
from wingbeat.sources.lines import read_lines

EXPECTED_MEAN_DELAY = str(49 / 3)
EMPTY_MONTHS = "".join(f", ({month}, 0)" for month in range(4, 13))


@pytest.fixture
def trip_files(tmp_path):
    return write_text_dir(tmp_path / "trips", map(csv_line, TWO_LEG_FLIGHTS))


@pytest.fixture
def monthly_files(tmp_path):
    return write_text_dir(tmp_path / "months", map(csv_line, MONTHLY_FLIGHTS))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def test_staged_job_saves_pairs_then_their_mean(spark, trip_files, table, output):
    result_df = two_leg.average_in_stages(spark, trip_files, table, output)
    assert rows(result_df) == [("Average Delay", 3, 49 / 3)]
    pairs = sorted(read_output_lines(table))
    assert pairs == ["2007-06-01\t15.0", "2007-06-01\t30.0", "2008-05-31\t4.0"]
    assert read_output_lines(output) == [f"Average Delay\t{EXPECTED_MEAN_DELAY}"]


def test_staged_job_does_not_read_incomplete_stage_output(
    spark, trip_files, table, output, stopped_at_write
):
    with stopped_at_write(1):
        two_leg.average_in_stages(spark, trip_files, table, output)
    with pytest.raises(FileNotFoundError):
        two_leg.read_pair_delays(spark, table)
    assert (
        two_leg.average_in_stages(spark, trip_files, table, output).first().n_pairs == 3
    )


def test_staged_job_resumes_from_completed_stage(spark, trip_files, table, output):
    two_leg.save_pair_delays(spark, trip_files, table)
    staged_files = two_leg.read_pair_delays(spark, table).inputFiles()
    assert (
        two_leg.average_in_stages(spark, trip_files, table, output).first().n_pairs == 3
    )
    assert two_leg.read_pair_delays(spark, table).inputFiles() == staged_files


def test_staged_pairs_are_recomputed_when_input_or_trip_changes(
    spark, tmp_path, trip_files, table
):
    two_leg.save_pair_delays(spark, trip_files, table)
    two_leg.save_pair_delays(spark, trip_files, table, Trip(start=(2008, 1)))
    assert rows(two_leg.read_pair_delays(spark, table)) == [("2008-05-31", 4.0)]
    null_arrival_flight = make_flight("DEN", "JFK", 700, None, None, "2008-05-31")
    write_text_dir(tmp_path / "trips", [csv_line(null_arrival_flight)], "late.csv")
    two_leg.save_pair_delays(spark, trip_files, table, Trip(start=(2008, 1)))
    staged_rows = rows(two_leg.read_pair_delays(spark, table))
    assert staged_rows == [("2008-05-31", None), ("2008-05-31", 4.0)]


def test_one_input_job_writes_only_the_mean(spark, trip_files, output):
    two_leg.average_from_one_input(spark, trip_files, output)
    assert read_output_lines(output) == [EXPECTED_MEAN_DELAY]


def test_two_input_job_reads_one_leg_from_each_input(
    spark, tmp_path, trip_files, output
):
    second_flights = [
        make_flight("ATL", "JFK", 2000, 2200, 1.0, "2007-06-01"),
        make_flight(day="2007-06-01"),
    ]
    second_dir = write_text_dir(tmp_path / "second", map(csv_line, second_flights))
    assert rows(
        two_leg.average_from_two_inputs(spark, trip_files, second_dir, output)
    ) == [(1, 11.0)]
    assert read_output_lines(output) == ["11.0"]


@pytest.mark.parametrize(
    ("job", "n_other_folders"),
    [
        (two_leg.average_from_one_input, 1),
        (two_leg.average_from_two_inputs, 2),
        (two_leg.average_in_stages, 2),
        (missed_connections.report_from_files, 1),
        (monthly_report.report_from_files, 1),
        (monthly_report.report_from_keyed_table, 1),
    ],
)
def test_jobs_fail_fast_when_output_exists(spark, tmp_path, job, n_other_folders):
    with pytest.raises(FileExistsError):
        job(spark, *[str(tmp_path / "missing")] * n_other_folders, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def make_scheduled_flight_line(
    origin, dest, planned_dep, planned_arr, late_out=0, late_in=0, **fields
):
    fields |= {"planned_dep": planned_dep, "planned_arr": planned_arr}
    return csv_line(
        make_flight(origin, dest, dep_shift=late_out, arr_shift=late_in, **fields)
    )


def test_missed_connections_rebook_on_earliest_arriving_feasible_leg(
    spark, tmp_path, output
):
    lines = [
        # Arrives at 11:00 instead of 10:00.
        make_scheduled_flight_line("ORD", "ATL", 800, 1000, late_in=60),
        # Not bookable as scheduled, but its delay makes it the earliest feasible arrival (13:20).
        make_scheduled_flight_line("ATL", "JFK", 1000, 1200, late_out=90, late_in=80),
        # Missed: departs as the first leg lands. The rebooked leg arrives at 13:20, 20 minutes later.
        make_scheduled_flight_line("ATL", "JFK", 1100, 1300),
        *[make_scheduled_flight_line("ATL", "JFK", 1101, 1400, late_in=-4)] * 2,
        make_scheduled_flight_line("ATL", "JFK", 1200, 1275),
        make_scheduled_flight_line("ATL", "JFK", 1200, 1300, late_out=None),
        make_scheduled_flight_line("ATL", "JFK", 1200, 1300, diverted=1.0),
        make_scheduled_flight_line("ORD", "DEN", 2000, 2300, late_in=61),
        make_scheduled_flight_line("DEN", "JFK", 2400, 300),
        # Scheduled to arrive the next day, so no connection on its flight date is bookable.
        make_scheduled_flight_line("ORD", "SEA", 2300, 30),
        make_scheduled_flight_line("SEA", "JFK", 600, 1100),
    ]
    input_dir = write_text_dir(tmp_path / "flights", lines)
    report_df = missed_connections.report_from_files(spark, input_dir, output)
    assert rows(report_df) == [("ATL", 3, 1, 0, 4.0), ("DEN", 1, 1, 1, None)]
    assert read_output_lines(output) == ["ATL\t3\t1\t0\t4.0", "DEN\t1\t1\t1\t"]


def test_report_skips_blank_delays_and_groups_by_month(spark, monthly_files, output):
    monthly_report.report_from_files(spark, monthly_files, output)
    assert sorted(read_output_lines(output)) == [
        f"\tQZ, (1, 11), (2, 4), (3, 0){EMPTY_MONTHS}",
        f"\tXV, (1, 0), (2, 0), (3, 30){EMPTY_MONTHS}",
    ]


def test_report_filters_by_year(spark, monthly_files, output):
    report_df = monthly_report.report_from_files(
        spark, monthly_files, output, year=2007
    )
    assert rows(report_df) == [("QZ", f"QZ, (1, 99), (2, 0), (3, 0){EMPTY_MONTHS}")]


def test_keyed_report_counts_blank_delays_as_zero(spark, monthly_files, table, output):
    assert monthly_report.load_keyed_table(spark, monthly_files, table) == 0
    monthly_report.report_from_keyed_table(spark, table, output)
    assert sorted(read_output_lines(output)) == [
        f"\tQZ, (1, 7), (2, 4), (3, 0){EMPTY_MONTHS}",
        f"\tXV, (1, 0), (2, 0), (3, 30){EMPTY_MONTHS}",
    ]


def test_keyed_load_overwrites_table_and_counts_short_lines(
    spark, tmp_path, monthly_files, table, stopped_at_write
):
    monthly_report.load_keyed_table(spark, monthly_files, table)
    lines = [
        "",
        "",
        csv_line(make_flight(), width=17),
        csv_line(make_flight(carrier="ZK"), width=18),
    ]
    new_input_dir = write_text_dir(tmp_path / "newer", lines)
    with stopped_at_write(1):
        monthly_report.load_keyed_table(spark, new_input_dir, table)
    assert keyed.read_keyed(spark, table).count() == len(MONTHLY_FLIGHTS)
    assert monthly_report.load_keyed_table(spark, new_input_dir, table) == 3
    assert rows(keyed.read_keyed(spark, table).select("row_key")) == [
        ("ZK;2008;3;1;1;ORD;ATL",)
    ]
    assert rows(spark.read.parquet(table).select("c6", "n_lines")) == [
        (None, 3),
        ("ZK", 1),
    ]


@pytest.mark.parametrize(("order_by", "kept"), [(None, "9.00"), ("line_id", "10.00")])
def test_keyed_load_deduplicates_by_row_key(spark, table, order_by, kept):
    lines = [
        (1, csv_line(make_flight(delay=9.0))),
        (2, csv_line(make_flight(delay=10.0))),
    ]
    lines_df = create_df(spark, {"line_id": "int", "line": "string"}, lines)
    keyed.load_keyed(lines_df.withColumn("cells", csv_cells("line")), table, order_by)
    assert rows(keyed.scan_keyed(spark, table, {}, {"delay": 37}).select("delay")) == [
        (kept,)
    ]


def test_keyed_scan_reads_extra_trailing_columns(spark, tmp_path, table):
    lines = [csv_line(make_flight()) + ",x,y", csv_line(make_flight(carrier="XV"))]
    monthly_report.load_keyed_table(
        spark, write_text_dir(tmp_path / "wide", lines), table
    )
    result_df = keyed.scan_keyed(
        spark, table, {56: "y"}, {"city": 12, "extra": 55, "beyond": 57}
    )
    assert rows(result_df.drop("row_key")) == [('Lake "North", IL', "x", None)]


def test_keyed_scan_prunes_partitions_and_columns(spark, monthly_files, table):
    monthly_report.load_keyed_table(spark, monthly_files, table)
    plan = get_formatted_plan(monthly_report.scan_year(spark, table))
    assert "ReadSchema: struct<row_key:string,c0:string,c37:string,c41:string>" in plan
    assert "EqualTo(c41,0.00)" in plan
    assert "(year = 2008)" in plan


def test_ingest_overwrites_table_and_partitions_by_year(
    spark, trip_files, monthly_files, table
):
    ingest.ingest_flights(spark, trip_files, table)
    ingested_df = ingest.ingest_flights(spark, monthly_files, table)
    assert rows(ingested_df) == rows(
        create_flights_df(spark, MONTHLY_FLIGHTS).drop("record_id")
    )
    plan = get_formatted_plan(ingested_df.filter("flight_year = 2007"))
    assert "PartitionFilters: [isnotnull(flight_year), (flight_year = 2007)]" in plan


def test_quarantine_records_first_failure_reason_and_preserves_all_lines(
    spark, tmp_path, table, output
):
    valid_lines = [
        csv_line(make_flight()),
        csv_line(make_flight(arr=None, cancelled=1.0)),
    ] * 2
    # Synthetic, deliberately malformed lines, keyed by expected quarantine reason.
    invalid_lines = {
        "short": csv_line(make_flight(), width=43, flight_year="NA"),
        "unreadable": csv_line(make_flight(carrier=None), flight_date="2008-02-30"),
        "missing": csv_line(make_flight(carrier=None, flight_day=9)),
        "inconsistent": csv_line(make_flight(flight_day=9, dep=None)),
        "untimed": csv_line(make_flight(dep=None)),
    }
    lines_df = read_lines(
        spark, write_text_dir(tmp_path / "raw", [*valid_lines, *invalid_lines.values()])
    )
    quarantined_df = ingest.quarantine_flights(lines_df, output, table)
    assert rows(quarantined_df.select("reason", "line")) == sorted(
        invalid_lines.items()
    )
    assert sorted(read_output_lines(output)) == sorted(valid_lines)


@pytest.mark.usefixtures("as_if_large")
def test_export_is_globally_sorted_across_part_files(spark, output):
    records = [
        make_flight(flight_month=i * 5 % 12 + 1, carrier="QZ" if i % 4 else f"Z{i % 3}")
        for i in range(120)
    ]
    exported_df = monthly_report.export_by_carrier(
        create_flights_df(spark, records), output
    )
    sorted_rows = rows(
        exported_df.select("carrier", "place", "flight_month", "record_id")
    )
    assert len(sorted_rows) == len(records)
    assert sorted_rows == sorted(sorted_rows, key=lambda row: (row[0], row[2]))
    expected = [
        f"{record_id}\t{carrier}\t{month}\t0.0"
        for carrier, _, month, record_id in sorted_rows
    ]
    assert read_output_lines(output) == expected
    with pytest.raises(FileExistsError):
        monthly_report.export_by_carrier(create_flights_df(spark, records), output)
