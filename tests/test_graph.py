from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import make_flight, create_flights_df, create_df, rows, make_track
from wingbeat.operators.skew import ROWS_PER_TASK_SETTING
from wingbeat.reports import network, songs
from wingbeat.sources import schemas


def test_min_leg_counts_are_per_carrier_with_no_depth_limit(spark):
    chain = [make_flight(origin, dest) for origin, dest in pairwise("ABCDEFGHIJKLM")]
    flights_df = create_flights_df(
        spark, [*chain, make_flight("A", "M", carrier="XV"), make_flight("B", "A")]
    )
    actual = rows(
        network.find_min_leg_counts(flights_df).filter(
            "origin = 'A' AND dest IN ('A', 'M')"
        )
    )
    assert actual == [("QZ", "A", "M", 12), ("XV", "A", "M", 1)]


def test_earliest_arrival_breaks_ties_by_fewest_legs(spark):
    """DEN is reached earliest in two legs, but the slower direct flight also connects to SEA."""
    flights = [
        make_flight("ORD", "ATL", 600, 700),
        make_flight("ATL", "DEN", 701, 800),
        make_flight("ORD", "DEN", 600, 900),
        make_flight("DEN", "SEA", 1000, 1100),
        make_flight("SEA", "LAX", 1100, 1200),
        make_flight("SEA", "JFK", 2300, 500),
    ]
    result_df = network.find_earliest_arrivals(create_flights_df(spark, flights)).drop(
        "flight_date"
    )
    assert rows(result_df) == [("ATL", 700, 1), ("DEN", 800, 2), ("SEA", 1100, 2)]


def test_min_delay_path_search_terminates_with_zero_weight_cycles(spark):
    flights = [
        make_flight("ORD", "ATL", delay=-9.0),
        make_flight("ATL", "DEN"),
        make_flight("DEN", "ATL"),
        make_flight("ORD", "DEN", delay=1.0),
        make_flight("DEN", "SEA", delay=2.0),
        make_flight("DEN", "SEA", delay=3.0),
        make_flight("ORD", "SEA", delay=3.0),
    ]
    result_df = network.find_min_delay_paths(create_flights_df(spark, flights)).drop(
        "month_start"
    )
    assert rows(result_df) == [("ATL", 0, 1), ("DEN", 0, 2), ("SEA", 3, 1)]


def solve_exact_pagerank(routes, damping):
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    airports = sorted({airport for route in routes for airport in route})
    n_airports = len(airports)
    edge_counts = np.array(
        [[routes.count((origin, dest)) for dest in airports] for origin in airports],
        dtype=float,
    )
    edge_counts[edge_counts.sum(axis=1) == 0] = 1
    transition_matrix = edge_counts / edge_counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_airports) - damping * transition_matrix.T,
        np.full(n_airports, (1 - damping) / n_airports),
    )
    return dict(zip(airports, scores))


@pytest.mark.parametrize(
    ("rows_per_task", "damping"), [(1_000_000, 0.85), (800, 0.85), (7, 0.1)]
)
def test_airport_pagerank_matches_exact_solution(
    spark, configure, rows_per_task, damping
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    rng = random.Random(5)
    routes = [tuple(rng.sample("ABCDEFG", 2)) for _ in range(40)]
    routes += [("A", "dead end"), ("unreached", "B"), ("X", "Y"), ("Y", "X")]
    routes += [("C", f"outpost {i}") for i in range(30)]
    excluded_flights = [
        make_flight("A", "A"),
        make_flight("A", None),
        make_flight("A", "Z", cancelled=1.0),
    ]
    flights_df = create_flights_df(
        spark, [make_flight(*route) for route in routes] + excluded_flights
    )
    actual = network.compute_airport_pagerank(flights_df, damping).collect()
    scores = {row.airport: row.score for row in actual}
    assert scores == pytest.approx(solve_exact_pagerank(routes, damping), rel=1e-11)
    for row in actual:
        assert row.n_departures == sum(origin == row.airport for origin, _ in routes)


def test_identity_resolution_merges_long_shuffled_chain_into_one_component(spark):
    chain = [f"A{i:03d}" for i in random.Random(2).sample(range(300), 300)]
    tracks = [
        make_track(f"T{edge_id}{artist}", f"S{edge_id}", artist)
        for edge_id, pair in enumerate(pairwise(chain))
        for artist in pair
    ]
    tracks += [
        make_track("T-B", "", "B", artist_mbid="S1"),
        make_track("T-C", "", "C", artist_mbid=""),
    ]
    groups_df = songs.resolve_artist_identities(
        create_df(spark, schemas.TRACKS, tracks)
    )
    group_sizes_df = groups_df.groupBy("group_id", "group_size").count()
    assert rows(group_sizes_df) == [("A000", 300, 300), ("B", 1, 1), ("C", 1, 1)]
