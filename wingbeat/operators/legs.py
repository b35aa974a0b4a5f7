"""Select the legs of a trip and convert them to events at the stopover airport.

An *event* is an arrival or departure at a ``hub``: ``arriving`` gives the direction, ``clock`` the
time and ``other`` the airport at the opposite end. Events retain all of the flight's columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import YearMonth, is_completed, is_in_month_range

WindowOn = Literal["both_legs", "first_leg"]


@dataclass(frozen=True)
class Trip:
    """The origin, destination and inclusive month range of a trip to analyze.

    With ``window_on="first_leg"`` the second leg's reported year and month are ignored. This only
    affects records where they are inconsistent with the flight date.
    """

    origin: str = "ORD"
    dest: str = "JFK"
    start: YearMonth = (2007, 6)
    end: YearMonth = (2008, 5)
    window_on: WindowOn = "both_legs"

    def __post_init__(self) -> None:
        if self.window_on not in get_args(WindowOn):
            raise ValueError(f"window_on must be one of {get_args(WindowOn)}")
        if self.start > self.end:
            raise ValueError(
                f"the window starts in {self.start}, after its end {self.end}"
            )

    def is_stopover(self, airport_col: str) -> Column:
        """Match rows where ``airport_col`` is neither the trip's origin nor its destination."""
        return ~F.col(airport_col).isin(self.origin, self.dest)

    def is_first_leg(self) -> Column:
        """Match completed flights from the origin to a stopover within the month range."""
        matches_route = (F.col("origin") == self.origin) & self.is_stopover("dest")
        return matches_route & is_completed() & is_in_month_range(self.start, self.end)

    def is_last_leg(self) -> Column:
        """Match completed flights from a stopover to the destination."""
        is_leg = (
            (F.col("dest") == self.dest) & self.is_stopover("origin") & is_completed()
        )
        return (
            is_leg
            if self.window_on == "first_leg"
            else is_leg & is_in_month_range(self.start, self.end)
        )

    def is_either_leg(self) -> Column:
        """Match first or last legs. Airports are checked first to avoid parsing most lines."""
        matches_endpoint = (F.col("origin") == self.origin) | (
            F.col("dest") == self.dest
        )
        return matches_endpoint & (self.is_first_leg() | self.is_last_leg())


DEFAULT_TRIP = Trip()


def filter_completed(flights: DataFrame) -> DataFrame:
    """Drop flights that were, or may have been, cancelled or diverted."""
    return flights.filter(is_completed())


def filter_by_month_range(
    flights: DataFrame, start: YearMonth, end: YearMonth
) -> DataFrame:
    """Keep the flights reported for the months from ``start`` to ``end``."""
    return flights.filter(is_in_month_range(start, end))


def get_network_legs(flights: DataFrame, start: YearMonth, end: YearMonth) -> DataFrame:
    """Return completed flights in the month range between two distinct, non-null airports."""
    return filter_by_month_range(filter_completed(flights), start, end).filter(
        "origin != dest"
    )


def get_trip_legs(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP
) -> tuple[DataFrame, DataFrame]:
    """Return the first legs and last legs of ``trip``, excluding direct flights."""
    return flights.filter(trip.is_first_leg()), flights.filter(trip.is_last_leg())


def _to_events(flights: DataFrame, is_arrival: Column) -> DataFrame:
    return flights.withColumn("arriving", is_arrival).selectExpr(
        "*",
        "IF(arriving, dest, origin) AS hub",
        "IF(arriving, origin, dest) AS other",
        "IF(arriving, arr_time, dep_time) AS clock",
    )


def to_arrival_events(flights: DataFrame) -> DataFrame:
    """Convert each flight to an arrival event at its destination."""
    return _to_events(flights, F.lit(True))


def to_departure_events(flights: DataFrame) -> DataFrame:
    """Convert each flight to a departure event at its origin."""
    return _to_events(flights, F.lit(False))


def to_arrival_and_departure_events(flights: DataFrame) -> DataFrame:
    """Explode each flight into an arrival event and a departure event in a single scan."""
    return _to_events(flights, F.explode(F.lit([True, False])))


def build_stopover_events(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Build first-leg arrival events and last-leg departure events in a single scan."""
    return _to_events(
        flights.filter(trip.is_either_leg()), F.col("origin") == trip.origin
    )


def build_three_leg_events(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Build the events of ``build_stopover_events``, plus arrivals of legs between two stopovers.

    ``first_stop`` (origin) and ``left_at`` (departure time) are set only for those middle legs.
    """
    is_middle_leg = trip.is_stopover("origin") & trip.is_stopover("dest")
    is_eligible = (
        is_completed()
        & is_in_month_range(trip.start, trip.end)
        & F.expr("origin != dest")
    )
    legs = flights.filter(trip.is_either_leg() | (is_middle_leg & is_eligible))
    return _to_events(legs, F.col("dest") != trip.dest).withColumns(
        {
            "first_stop": F.when(is_middle_leg, F.col("origin")),
            "left_at": F.when(is_middle_leg, F.col("dep_time")),
        }
    )
