from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_flight, create_flights_df, rows
from tests.cases import TWO_LEG_FLIGHTS
from tests.plan_text import count_shuffled_rows
from wingbeat.functions import tally
from wingbeat.operators import connections
from wingbeat.operators.legs import (
    Trip,
    to_arrival_events,
    to_departure_events,
    get_trip_legs,
)
from wingbeat.reports import hubs, trips


@pytest.fixture
def flights(spark):
    return create_flights_df(spark, TWO_LEG_FLIGHTS)


def test_connections_include_all_and_only_later_departures(flights):
    result_df = trips.find_connections(flights).select(
        "first_id", "second_id", "hub", "total_delay"
    )
    assert rows(result_df) == [
        (1, 2, "ATL", 15.0),
        (1, 4, "ATL", 30.0),
        (10, 11, "DEN", 4.0),
    ]
    assert connections.join_same_day_legs(*get_trip_legs(flights)).count() == 4


def test_average_delay_implementations_agree(flights):
    result_dfs = [
        connections.compute_average_delay(connections.build_two_leg_pairs(flights)),
        connections.two_leg_average(flights),
        connections.two_leg_average(flights, onward=flights),
        connections.two_leg_average(flights, trip=Trip(window_on="first_leg")),
    ]
    assert [rows(df) for df in result_dfs] == [[(3, 49 / 3)]] * len(result_dfs)


def test_overnight_audit_detects_infeasible_connection(flights):
    actual = rows(trips.audit_overnight_connections(flights))
    assert actual == [("ATL", 2, 22.5, 0, 22.5), ("DEN", 1, 4.0, 1, None)]


def test_no_connections_give_a_null_mean(flights):
    assert rows(connections.two_leg_average(flights, trip=Trip("JFK", "ORD"))) == [
        (0, None)
    ]


def test_null_delay_connection_is_counted_but_excluded_from_mean(spark):
    outbound = [
        make_flight("ATL", "JFK", dep=1100, delay=delay) for delay in (6.0, None)
    ]
    flights_df = create_flights_df(
        spark, [make_flight(delay=2.0), make_flight(delay=None), *outbound]
    )
    assert rows(connections.two_leg_average(flights_df)) == [(4, 8.0)]


def test_first_leg_window_ignores_second_leg_month(spark):
    flights_df = create_flights_df(
        spark, [make_flight(), make_flight("ATL", "JFK", dep=1100, flight_month=None)]
    )
    for window_on, n_pairs in {"both_legs": 0, "first_leg": 1}.items():
        average_df = connections.two_leg_average(
            flights_df, trip=Trip(window_on=window_on)
        )
        assert average_df.first().n_pairs == n_pairs


@pytest.mark.parametrize("fields", [{"window_on": "last_leg"}, {"start": (2009, 1)}])
def test_trip_rejects_invalid_arguments(fields):
    with pytest.raises(ValueError):
        Trip(**fields)


def test_time_blocks_match_each_ordered_time_pair_once(spark):
    times = [-(2**31), -257, -1, 0, 1, 15, 16, 255, 256, 257, 2400, 9999, 2**31 - 1]
    inbound_df = create_flights_df(spark, [make_flight(arr=time) for time in times])
    outbound_df = create_flights_df(
        spark, [make_flight("ATL", "JFK", dep=time) for time in times]
    )
    events_df = (
        to_arrival_events(inbound_df)
        .union(to_departure_events(outbound_df))
        .withColumns(tally.single_flight_columns())
    )
    result_df = connections.aggregate_connections_by_block(events_df, by=["clock"])
    expected = [(arr, dep, 1) for arr in times for dep in times if arr < dep]
    assert rows(result_df.select("first_clock", "second_clock", "n")) == expected


def test_running_totals_count_each_later_departure_once(spark):
    times = [
        -(2**31),
        -129,
        -128,
        -1,
        0,
        1,
        1,
        16,
        127,
        128,
        129,
        2400,
        9999,
        2**31 - 1,
    ]
    inbound_df = create_flights_df(
        spark, [make_flight(str(time), arr=time) for time in set(times)]
    )
    outbound_df = create_flights_df(
        spark, [make_flight("ATL", "JFK", dep=time) for time in times]
    )
    events_df = (
        to_arrival_events(inbound_df)
        .union(to_departure_events(outbound_df))
        .withColumns(tally.single_flight_columns())
    )
    result_df = connections.aggregate_connections_by_block(
        events_df, by=["other"], running=True
    )
    expected = {str(arr): sum(arr < dep for dep in times) for arr in times[:-1]}
    assert dict(rows(result_df.groupBy("first_other").sum("n"))) == expected
    assert result_df.count() <= 2 * inbound_df.count()
    with pytest.raises(ValueError):
        connections.aggregate_connections_by_block(
            events_df, by=["other"], extra=[F.max("arr_delay")], running=True
        )


def test_all_routes_join_shuffles_each_slot_once(spark, as_if_large):
    times = range(0, 2400, 5)
    inbound = [make_flight(dep=time, arr=time) for time in times]
    outbound = [make_flight("ATL", "JFK", dep=time, arr=time) for time in times]
    routes_df = hubs.all_routes(create_flights_df(spark, inbound + outbound))
    n_slots = 2 * len(inbound + outbound)
    assert n_slots <= count_shuffled_rows(routes_df) < 1.2 * n_slots
    assert routes_df.first().n_pairs == len(times) * (len(times) - 1) // 2


def test_all_routes_counts_duplicate_legs_and_does_not_join_null_times_or_dates(spark):
    inbound = [
        *[make_flight(delay=1.0)] * 2,
        make_flight(arr=1005, delay=None),
        make_flight(arr=None),
        make_flight(flight_date=None),
        make_flight(origin=None),
    ]
    outbound = [
        *[make_flight("ATL", "JFK", dep=dep, delay=500.0) for dep in (1000, None)],
        *[make_flight("ATL", "JFK", dep=1005, delay=10.0)] * 2,
        make_flight("ATL", "JFK", dep=1010, delay=None),
        make_flight("ATL", "JFK", dep=1800, delay=100.0),
        make_flight("ATL", "JFK", dep=1800, flight_date=None),
        make_flight("ATL", "", dep=1001, delay=None),
    ]
    direct = [
        make_flight(dest="JFK", arr=None, delay=2.0),
        make_flight(dest="JFK", flight_date=None),
    ]
    assert rows(
        hubs.all_routes(create_flights_df(spark, inbound + outbound + direct))
    ) == [
        ("ORD", "", 2, None, 1, 0, None),
        ("ORD", "JFK", 2 * 4 + 2, (4 * 11 + 2 * 101) / 6, 1, 2, 1.0),
    ]


def test_connections_exclude_round_trips(spark):
    outbound = [
        make_flight("ATL", dest, dep=1100, arr=2300, delay=4.0)
        for dest in ("ORD", "ATL", "SEA")
    ]
    flights_df = create_flights_df(spark, [make_flight(delay=1.0), *outbound])
    assert rows(hubs.daily_connections(flights_df).drop("flight_date")) == [
        ("ATL", 1, 5.0)
    ]
    assert rows(hubs.all_routes(flights_df)) == [("ORD", "SEA", 1, 5.0, 1, 0, None)]


def test_round_trips_are_excluded_per_route_within_shared_slot(spark):
    inbound = [
        *[make_flight("ORD", "ATL", dep=800, arr=1000, delay=1.0)] * 2,
        make_flight("SEA", "ATL", dep=800, arr=1000, delay=10.0),
        make_flight("SEA", "ATL", dep=800, arr=None, delay=50.0),
    ]
    outbound = [
        make_flight("ATL", "ORD", dep=1100, arr=2300, delay=100.0),
        make_flight("ATL", "SEA", dep=1100, arr=2300, delay=1000.0),
        make_flight("ATL", "SEA", dep=1200, arr=2300, delay=None),
        *[
            make_flight("ATL", "ORD", dep=dep, arr=2300, delay=50.0)
            for dep in (1000, None)
        ],
    ]
    result_df = hubs.daily_connections(create_flights_df(spark, [*inbound, *outbound]))
    assert rows(result_df.drop("flight_date")) == [("ATL", 5, (2 * 1001 + 110) / 3)]


def test_layovers_are_computed_across_midnight(spark):
    overnight_flight = make_flight(dep=2300, arr=30)
    outbound = [
        make_flight("ATL", "JFK", dep=600, arr=800),
        *[
            make_flight("ATL", "JFK", dep=dep, day="2008-03-02")
            for dep in (30, 31, 1230, 1231)
        ],
    ]
    result_df = trips.layovers(create_flights_df(spark, [overnight_flight, *outbound]))
    assert rows(result_df) == [("ATL", 0, 1, 1, 0.0), ("ATL", 12, 1, 1, 0.0)]


def test_skewed_day_is_aggregated_without_materializing_connections(spark):
    """The input has 90 billion connections, so this hangs if any report materializes them."""
    n_copies = 300_000
    legs_df = create_flights_df(
        spark, [make_flight(delay=1.0), make_flight("ATL", "JFK", dep=1100, delay=2.0)]
    )
    flights_df = legs_df.withColumn(
        "copy", F.expr(f"explode(sequence(1, {n_copies}))")
    ).withColumn("record_id", F.expr("copy * 2 + record_id"))
    report_fns = [
        connections.two_leg_average,
        trips.delay_by_month,
        trips.delay_by_hub,
        trips.delay_by_carriers,
        trips.delay_distribution,
        trips.layovers,
        hubs.daily_connections,
        hubs.all_routes,
    ]
    for report_fn in report_fns:
        assert report_fn(flights_df).agg(F.sum("n_pairs")).first()[0] == n_copies**2
    assert rows(hubs.compute_delay_quantiles(flights_df)) == [("ATL", 3.0, 3.0)]
    assert trips.get_most_delayed_per_day(flights_df).count() == 3
    assert (
        trips.find_next_connections(flights_df).filter("second_id = 4").count()
        == n_copies
    )
