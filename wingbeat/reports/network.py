"""Graph reports on the flight network. Flights are aggregated into routes before any traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.graph import find_shortest_paths
from wingbeat.operators.legs import DEFAULT_TRIP, filter_completed
from wingbeat.operators.monthly import drop_null_rows
from wingbeat.operators.page_rank import page_rank


def _build_flight_edges(flights: DataFrame) -> DataFrame:
    """Build ``node`` to ``target`` edges from completed flights between distinct, known airports."""
    valid_flights = filter_completed(flights).filter("origin != dest")
    return valid_flights.withColumnsRenamed({"origin": "node", "dest": "target"})


def find_min_leg_counts(flights: DataFrame) -> DataFrame:
    """Find the minimum number of legs between airports within each carrier's own network."""
    routes = drop_null_rows(_build_flight_edges(flights), "carrier").select(
        "carrier", "node", "target"
    )
    paths = find_shortest_paths(
        routes.distinct(),
        scope=["carrier"],
        start=lambda edges: edges.selectExpr(
            "carrier", "node AS origin", "target AS node", "1 AS cost"
        ),
        step="IF(target = origin, NULL, cost + 1)",
    )
    return paths.selectExpr("carrier", "origin", "node AS dest", "n_legs")


def find_earliest_arrivals(
    flights: DataFrame, origin: str = DEFAULT_TRIP.origin
) -> DataFrame:
    """Find the earliest arrival from ``origin`` per day and airport, and the fewest legs it takes.

    Flights that land on the next day are excluded.
    """
    departures = (
        drop_null_rows(_build_flight_edges(flights), "flight_date")
        .filter((F.col("target") != origin) & F.expr("dep_time < arr_time"))
        .groupBy("flight_date", "node", "target", "dep_time")
        .agg(F.expr("min(arr_time) AS arr_time"))
    )
    paths = find_shortest_paths(
        departures,
        scope=["flight_date"],
        start=lambda edges: edges.filter(F.col("node") == origin).selectExpr(
            "flight_date", "target AS node", "arr_time AS cost"
        ),
        step="IF(dep_time > cost, arr_time, NULL)",
    )
    return paths.selectExpr(
        "flight_date", "node AS airport", "cost AS arr_time", "n_legs"
    )


def find_min_delay_paths(
    flights: DataFrame, origin: str = DEFAULT_TRIP.origin
) -> DataFrame:
    """Find the minimum total delay from ``origin`` per month and airport, with its leg count.

    Edge weights are mean route delays, rounded up. Negative means are clamped to 0.
    """
    routes = (
        drop_null_rows(_build_flight_edges(flights), "flight_date", "arr_delay")
        .filter(F.col("target") != origin)
        .groupBy(F.expr("trunc(flight_date, 'month') AS month_start"), "node", "target")
        .agg(F.expr("greatest(ceil(avg(arr_delay)), 0) AS delay"))
    )
    paths = find_shortest_paths(
        routes,
        scope=["month_start"],
        start=lambda edges: edges.filter(F.col("node") == origin).selectExpr(
            "month_start", "target AS node", "delay AS cost"
        ),
        step="cost + delay",
    )
    return paths.selectExpr(
        "month_start", "node AS airport", "cost AS total_delay", "n_legs"
    )


def compute_airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's departure count and PageRank, weighting routes by flight count."""
    routes = (
        _build_flight_edges(flights)
        .groupBy("node", "target")
        .agg(F.expr("count(*) AS weight"))
    )
    ranks = page_rank(routes, damping)
    return ranks.selectExpr("node AS airport", "out_weight AS n_departures", "score")
