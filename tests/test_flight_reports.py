"""Test the flight reports on small inputs with hand-computed expected rows."""

from __future__ import annotations

from datetime import date

from tests.builders import make_flight, create_flights_df, create_df, rows, update
from wingbeat.reports import audits, carriers, routes, trips
from wingbeat.sources import schemas

MULTI_MONTH_FLIGHTS = [
    make_flight(delay=6.0, day="2007-01-01"),
    make_flight(delay=2.0, day="2007-12-01"),
    make_flight(delay=10.0, day="2008-01-01"),
    make_flight(delay=11.0, day="2008-01-02", diverted=1.0),
    make_flight(delay=None, day="2008-01-03"),
    make_flight(delay=None, day="2008-02-01"),
    make_flight(delay=-2.0, day="2008-03-01", cancelled=2.0),
    make_flight(delay=-3.0, day="2008-03-02"),
    # The following flights are excluded from delay aggregates.
    make_flight(delay=99.0, day="2008-01-04", cancelled=1.0),
    make_flight(delay=99.0, day="2008-01-05", cancelled=None),
    make_flight(delay=99.0, flight_month=13),
    make_flight(delay=99.0, flight_year=None),
    make_flight(delay=99.0, carrier=None),
]


def test_keyed_pattern_keeps_latest_record_per_key_and_counts_null_delays(spark):
    flights = [
        make_flight(delay=99.0, flight_num=None),
        make_flight(delay=5.0, flight_num=""),
        make_flight(delay=None),
        make_flight(delay=99.0, flight_num="2"),
        make_flight(delay=99.0, flight_num="2", cancelled=2.0),
        make_flight(delay=99.0, carrier=""),
    ]
    actual = rows(
        carriers.compute_keyed_delay_pattern(create_flights_df(spark, flights))
    )
    assert actual == [
        ("QZ", month, *((2, 3) if month == 3 else (0, 0))) for month in range(1, 13)
    ]


def test_grid_distinguishes_null_delays_and_empty_months_from_zero_delay(spark):
    actual = rows(
        carriers.build_delay_grid(create_flights_df(spark, MULTI_MONTH_FLIGHTS))
    )
    assert len(actual) == 24
    assert actual[12:16] == [
        ("QZ", 2008, 1, 3, 1, 10.5, 7.0),
        ("QZ", 2008, 2, 1, 1, None, 0.0),
        ("QZ", 2008, 3, 2, 0, -2.5, -2.5),
        ("QZ", 2008, 4, 0, 0, None, None),
    ]


def test_series_rounds_up_and_fills_with_zero(spark):
    assert rows(
        carriers.build_delay_series(create_flights_df(spark, MULTI_MONTH_FLIGHTS))
    ) == [
        ("QZ", 2007, list(enumerate([6, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2], start=1))),
        ("QZ", 2008, list(enumerate([11, 0, -2, 0, 0, 0, 0, 0, 0, 0, 0, 0], start=1))),
    ]


def test_ranking_gives_ties_equal_rank_and_lags_by_calendar_month(spark):
    other_carrier_flights = [
        make_flight(delay=1.0, day="2007-12-01", carrier="ZK"),
        make_flight(delay=11.0, day="2008-01-01", carrier="XV"),
        make_flight(delay=12.0, day="2008-01-01", carrier="ZK"),
    ]
    assert rows(
        carriers.rank_carriers_by_month(
            create_flights_df(spark, MULTI_MONTH_FLIGHTS + other_carrier_flights)
        )
    ) == [
        (2007, 1, "QZ", 1, 6, 1, None),
        (2007, 12, "QZ", 1, 2, 2, None),
        (2007, 12, "ZK", 1, 1, 1, None),
        (2008, 1, "QZ", 2, 11, 1, 2),
        (2008, 1, "XV", 1, 11, 1, None),
        (2008, 1, "ZK", 1, 12, 3, 1),
        (2008, 3, "QZ", 2, -2, 1, None),
    ]


def test_year_to_date_mean_is_weighted_by_flight_count(spark):
    flights_df = create_flights_df(
        spark, [*MULTI_MONTH_FLIGHTS, make_flight(delay=9.0, day="2008-12-01")]
    )
    assert rows(carriers.compare_year_over_year(flights_df)) == [
        ("QZ", 2007, 1, 6.0, None, 6.0),
        ("QZ", 2007, 12, 2.0, None, 4.0),
        ("QZ", 2008, 1, 10.5, 6.0, 10.5),
        ("QZ", 2008, 3, -2.5, None, 4.0),
        ("QZ", 2008, 12, 9.0, 2.0, 5.0),
    ]


def test_rollup_counts_all_flights_and_excludes_cancelled_from_mean(spark):
    assert rows(
        carriers.build_delay_rollup(create_flights_df(spark, MULTI_MONTH_FLIGHTS[1:]))
    ) == [
        ("all", None, None, None, 9, 1, 1, 3.6),
        ("carrier", "QZ", None, None, 9, 1, 1, 3.6),
        ("month", "QZ", 2007, 12, 1, 0, 0, 2.0),
        ("month", "QZ", 2008, 1, 5, 1, 1, 10.5),
        ("month", "QZ", 2008, 2, 1, 0, 0, None),
        ("month", "QZ", 2008, 3, 2, 0, 0, -2.5),
        ("year", "QZ", 2007, None, 1, 0, 0, 2.0),
        ("year", "QZ", 2008, None, 8, 1, 1, 4.0),
    ]


def test_percentiles_return_observed_values_at_exact_rank_boundaries(spark):
    flights = [make_flight(delay=float(minutes)) for minutes in range(-1, 9)]
    flights += [
        make_flight("ATL", "ORD", delay=7.0),
        make_flight(delay=99.0, diverted=1.0),
    ]
    flights += [make_flight(delay=None), make_flight(dest=None)]
    assert rows(
        routes.compute_delay_percentiles(create_flights_df(spark, flights))
    ) == [
        ("ATL", "ORD", 1, 7.0, 7.0, 7.0, 7.0),
        ("ORD", "ATL", 10, 3.0, 7.0, 8.0, 8.0),
    ]


def test_rolling_window_spans_seven_calendar_days(spark):
    delays = [
        ("2008-02-28", 1.0),
        ("2008-02-28", 2.0),
        ("2008-02-29", 9.0),
        ("2008-03-08", 5.0),
    ]
    flights = [
        make_flight(day=day, delay=delay)
        for day, delay in [*delays, ("2008-03-09", None)]
    ]
    assert rows(
        routes.compute_rolling_airport_delay(create_flights_df(spark, flights))
    ) == [
        ("ORD", date(2008, 2, 28), 2, 2, 1.5),
        ("ORD", date(2008, 2, 29), 1, 3, 4.0),
        *[("ORD", date(2008, 3, day), 0, 3, 4.0) for day in range(1, 6)],
        ("ORD", date(2008, 3, 6), 0, 1, 9.0),
        ("ORD", date(2008, 3, 7), 0, 0, None),
        ("ORD", date(2008, 3, 8), 1, 1, 5.0),
    ]


def test_most_delayed_routes_require_twenty_flights_and_break_ties_by_airport(spark):
    delays = {"F": 9.0, "E": 4.0, "D": 4.0, "C": 4.0, "B": 4.0, "A": 4.0}
    flights = [
        make_flight(dest=dest, delay=delay) for dest, delay in delays.items()
    ] * 20
    flights += [make_flight(dest="G", delay=99.0)] * 19
    flights += [
        make_flight(dest="G", delay=None),
        make_flight(dest="G", day="2007-12-31"),
    ]
    assert rows(routes.get_most_delayed_routes(create_flights_df(spark, flights))) == [
        ("QZ", rank, "ORD", dest, 20, delays[dest])
        for rank, dest in enumerate("FABCD", start=1)
    ]


def test_service_gaps_use_flight_date_across_year_boundary(spark):
    flights = [
        make_flight(day=day)
        for day in ("2007-10-31", "2007-11-01", "2008-02-29", "2008-02-29")
    ]
    flights += [
        make_flight(day="2008-01-15", cancelled=1.0),
        make_flight(day="2008-04-01", flight_month=3),
    ]
    flights += [make_flight(flight_date=None)]
    assert rows(routes.find_service_gaps(create_flights_df(spark, flights))) == [
        ("QZ", "ORD", "ATL", date(2007, 12, 1), 2),
        ("QZ", "ORD", "ATL", date(2008, 3, 1), 1),
    ]


def test_funnel_assigns_first_matching_outcome_to_each_record(spark):
    flights = [
        make_flight(None, cancelled=None),
        make_flight(cancelled=1.0),
        make_flight(None, day="2008-06-01"),
        make_flight(None, "JFK", day="2007-06-01"),
        make_flight("ORD", "JFK", day="2008-05-31", delay=None),
        make_flight("ORD", "ORD", flight_month=0),
        make_flight("ord", "JFK"),
        make_flight("JFK", "ORD"),
    ]
    assert rows(audits.build_filter_funnel(create_flights_df(spark, flights))) == [
        ("monthly", "cancelled", 1),
        ("monthly", "kept", 3),
        ("monthly", "missing_field", 2),
        ("monthly", "out_of_window", 2),
        ("two_leg", "direct", 1),
        ("two_leg", "first_leg", 1),
        ("two_leg", "no_airport", 1),
        ("two_leg", "not_completed", 2),
        ("two_leg", "other_route", 1),
        ("two_leg", "out_of_window", 1),
        ("two_leg", "second_leg", 1),
    ]


def test_key_conflicts_distinguish_exact_duplicates_from_variants(spark):
    flights = [make_flight(delay=delay) for delay in (5.0, None, -1.0, None)]
    flights += [
        make_flight(delay=None, carrier=carrier) for carrier in (None, "", "qz")
    ]
    assert rows(audits.find_key_conflicts(create_flights_df(spark, flights))) == [
        (";2008;3;1;1;ORD;ATL", 2, 1, 6, None, None),
        ("QZ;2008;3;1;1;ORD;ATL", 4, 3, 4, -1.0, 5.0),
    ]


def test_versions_are_ordered_by_sent_time_then_update_id(spark):
    flights_df = create_flights_df(
        spark, [make_flight(delay=99.0), make_flight(delay=1.0)]
    )
    updates = [
        update(4, None, delay=None),
        *[update(1, "2008-03-02", delay=None)] * 2,
        update(2, "2008-03-02", delay=7.0),
        update(3, None, flight_num="new"),
    ]
    history_df = audits.build_flight_version_history(
        flights_df, create_df(spark, schemas.FLIGHT_UPDATES, updates)
    )
    select_exprs = [
        "update_id",
        "day(valid_from)",
        "day(valid_to)",
        *history_df.columns[4:],
    ]
    assert rows(history_df.selectExpr(*select_exprs)) == [
        (1, 2, 2, False, "same", None, None),
        (2, 2, None, True, "update", None, 7.0),
        (3, None, None, True, "insert", None, 0.0),
        (4, None, 2, False, "update", 1.0, None),
    ]


def test_reconciliation_reports_effect_of_duplicates_and_null_delays(spark):
    april_duplicates = [
        make_flight(delay=8.0, day="2008-04-01"),
        make_flight(delay=8.0, day="2008-04-01"),
    ]
    assert rows(
        audits.reconcile_monthly_reports(
            create_flights_df(spark, MULTI_MONTH_FLIGHTS + april_duplicates)
        )
    ) == [
        ("QZ", 1, 2, 3, 11, 7, True),
        ("QZ", 2, 0, 1, 0, 0, False),
        ("QZ", 3, 2, 1, -2, -3, True),
        ("QZ", 4, 2, 1, 8, 8, False),
    ]


def test_column_profile_counts_exact_distinct_values_and_handles_empty_tables(spark):
    tags = [("A", "pop"), ("A", "Pop"), ("A", ""), (None, None), (None, "pop")]
    tags_df = create_df(spark, schemas.ARTIST_TAGS, tags)
    assert rows(
        audits.profile_columns({"full": tags_df, "empty": tags_df.limit(0)})
    ) == [
        ("empty", "artist_id", 0, 0, 0),
        ("empty", "genre", 0, 0, 0),
        ("full", "artist_id", 5, 2, 1),
        ("full", "genre", 5, 1, 3),
    ]


def test_three_leg_trips_require_positive_layovers_and_four_distinct_airports(spark):
    flights = [
        make_flight("ORD", "ATL", 800, 1000, 1.0),
        make_flight("ATL", "DEN", 1000, 1100, 99.0),
        make_flight("ATL", "DEN", 1001, 1200, 10.0),
        make_flight("ATL", "DEN", 1001, 1200, None),
        make_flight("DEN", "JFK", 1200, 1500, 99.0),
        make_flight("DEN", "JFK", 1201, 1500, 100.0),
        make_flight("DEN", "JFK", 1300, None, 200.0),
        # Excluded: these would revisit an airport or depart on a different date.
        make_flight("ATL", "ATL", 1100, 1130),
        make_flight("ATL", "ORD", 1100, 1130),
        make_flight("ATL", "JFK", 1400, 1500),
        make_flight("ORD", "JFK", 1400, 1500),
        make_flight("DEN", "JFK", 1400, 1500, day="2008-03-02"),
    ]
    result_df = trips.compute_three_leg_delay(create_flights_df(spark, flights))
    assert rows(result_df) == [(date(2008, 3, 1), 4, (111 + 211) / 2)]
