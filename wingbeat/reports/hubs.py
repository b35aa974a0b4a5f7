"""Network-wide reports on two-leg connections from any airport, via a hub, to a third airport."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions import tally
from wingbeat.functions.flights import YearMonth
from wingbeat.operators.connections import (
    HUB_DAY_KEYS,
    SLOT_KEYS,
    aggregate_connections_by_block,
    aggregate_connections,
    build_route_day_events,
    timetable,
    build_timetable_with_round_trips,
    with_total_delay,
)
from wingbeat.operators.legs import DEFAULT_TRIP, get_network_legs
from wingbeat.operators.quantiles import compute_histogram_quantiles
from wingbeat.workspace import materialize


def daily_connections(
    flights: DataFrame,
    start: YearMonth = DEFAULT_TRIP.start,
    end: YearMonth = DEFAULT_TRIP.end,
) -> DataFrame:
    """Compute the connection count and mean total delay per hub and day.

    Round trips do not count as connections. They are aggregated in a separate sweep and subtracted
    from the overall totals.
    """
    return (
        aggregate_connections(
            build_timetable_with_round_trips(get_network_legs(flights, start, end))
        )
        .withColumns(tally.subtract_tally("return_"))
        .groupBy(*HUB_DAY_KEYS)
        .agg(*tally.summary())
        .filter("n_pairs > 0")
    )


def all_routes(
    flights: DataFrame,
    start: YearMonth = DEFAULT_TRIP.start,
    end: YearMonth = DEFAULT_TRIP.end,
) -> DataFrame:
    """Compare connecting and direct delays for every airport pair with a two-leg connection."""
    events = build_route_day_events(get_network_legs(flights, start, end))
    slot_totals = events.groupBy(*SLOT_KEYS, "route_day", "other").agg(
        *tally.aggregate_flights()
    )
    slots = materialize(slot_totals.drop("route_day"))
    connections_by_hub = (
        aggregate_connections_by_block(slots, by=["other"], running=True)
        .groupBy(F.expr("first_other AS origin"), F.expr("second_other AS dest"), "hub")
        .agg(*tally.sum_tallies())
        .filter("origin != dest")
    )
    direct_routes = (
        slots.filter("arriving")
        .groupBy(F.expr("other AS origin"), F.expr("hub AS dest"))
        .agg(*tally.summary("n_direct"))
        .withColumnRenamed("avg_delay", "direct_delay")
    )
    return (
        connections_by_hub.groupBy("origin", "dest")
        .agg(*tally.summary(), F.expr("count(*) AS n_hubs"))
        .join(direct_routes, ["origin", "dest"], "left")
        .fillna(0, ["n_direct"])
    )


def compute_delay_quantiles(
    flights: DataFrame,
    start: YearMonth = DEFAULT_TRIP.start,
    end: YearMonth = DEFAULT_TRIP.end,
    percentiles: Sequence[int] = (50, 90),
) -> DataFrame:
    """Compute exact quantiles of the total delay over all connections through each hub.

    A quantile sketch would require enumerating the connections, which is too expensive. Their
    histogram is derived from the per-leg histograms instead, with no approximation error.
    """
    legs = get_network_legs(flights, start, end).filter("arr_delay IS NOT NULL")
    events = build_route_day_events(legs)
    slot_totals = timetable(
        events, by=["route_day", "other", "arr_delay"], in_place=True
    )
    slots = materialize(slot_totals.drop("route_day"))

    def build_histogram(sign: str, within: Sequence[str]) -> DataFrame:
        counts = with_total_delay(
            aggregate_connections_by_block(slots, by=["arr_delay"], within=within)
        )
        return counts.groupBy("hub", "total_delay").agg(F.expr(f"{sign}sum(n) AS n"))

    without_round_trips = (
        build_histogram("+", within=[])
        .unionByName(build_histogram("-", within=["other"]))
        .groupBy("hub", "total_delay")
        .agg(F.expr("sum(n) AS n"))
        .filter("n > 0")
    )
    return compute_histogram_quantiles(
        without_round_trips, ["hub"], "total_delay", percentiles
    ).drop("n")
