"""Reports on connecting flights between two airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.functions import tally
from wingbeat.functions.flights import MINUTES_PER_DAY, minute_of_day
from wingbeat.operators.connections import (
    BLOCK_KEYS,
    HUB_DAY_KEYS,
    SLOT_KEYS,
    aggregate_connections_by_block,
    assign_time_blocks,
    aggregate_connections,
    join_blocks,
    timetable,
    build_two_leg_pairs,
    with_later_departures,
    with_total_delay,
)
from wingbeat.operators.legs import (
    DEFAULT_TRIP,
    Trip,
    to_arrival_events,
    to_departure_events,
    get_trip_legs,
    build_stopover_events,
    build_three_leg_events,
)
from wingbeat.operators.ordering import top_k_per_group
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize

_LEG_ID_EXPRS = ("first_record_id AS first_id", "second_record_id AS second_id")


def find_connections(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Return every two-leg connection with its legs' record IDs, date, hub and total delay."""
    pairs = build_two_leg_pairs(flights, trip, carry=["record_id"])
    return pairs.selectExpr(*_LEG_ID_EXPRS, "flight_date", "hub", "total_delay")


def delay_by_month(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Return connection counts and mean delay by first-leg month, for every month in range."""
    month_keys = ["flight_year", "flight_month"]
    start_index, end_index = (
        year * 12 + month - 1 for year, month in (trip.start, trip.end)
    )
    calendar = flights.sparkSession.range(
        start_index, end_index + 1, numPartitions=1
    ).selectExpr("int(id DIV 12) AS flight_year", "int(id % 12 + 1) AS flight_month")
    return (
        aggregate_connections(
            timetable(build_stopover_events(flights, trip), by=month_keys)
        )
        .filter("flight_month BETWEEN 1 AND 12")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(*month_keys)
        .agg(*tally.summary())
    )


def delay_by_hub(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Summarize same-day leg pairs, connections, mean delay and days with a connection per hub."""
    daily_departures = F.expr("sum(IF(arriving, 0, n))").over(
        Window.partitionBy(*HUB_DAY_KEYS)
    )
    slots = timetable(build_stopover_events(flights, trip))
    return (
        aggregate_connections(
            slots.withColumn("n_candidates", F.col("n") * daily_departures)
        )
        .groupBy(*HUB_DAY_KEYS)
        .agg(F.expr("sum(n_candidates) AS n_candidates"), *tally.sum_tallies())
        .filter("n_candidates > 0")
        .groupBy("hub")
        .agg(
            F.expr("sum(n_candidates) AS n_candidates"),
            *tally.summary(),
            F.expr("count_if(n > 0) AS n_days"),
        )
    )


def audit_overnight_connections(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP
) -> DataFrame:
    """Measure how infeasible overnight connections affect the mean delay at each hub.

    A first leg that arrives after midnight has an early time of day, so it matches flights on its
    flight date that departed before it arrived. ``n_overnight`` counts the connections with an
    overnight first leg, and ``daytime_delay`` is the mean delay excluding them.
    """
    is_overnight = F.expr("arriving AND coalesce(arr_time < dep_time, false)")
    events = build_stopover_events(flights, trip).withColumn("overnight", is_overnight)
    daytime_delay_sql = (
        "try_divide(sum(IF(overnight, 0, minutes)), sum(IF(overnight, 0, n_known)))"
    )
    return (
        aggregate_connections(timetable(events, by=["overnight"]))
        .groupBy("hub")
        .agg(
            *tally.summary(),
            F.expr("sum(IF(overnight, n, 0)) AS n_overnight"),
            F.expr(f"{daytime_delay_sql} AS daytime_delay"),
        )
        .filter("n_pairs > 0")
    )


def _build_leg_tallies(flights: DataFrame, trip: Trip) -> DataFrame:
    return build_stopover_events(flights, trip).withColumns(
        tally.single_flight_columns()
    )


def delay_by_carriers(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Return the connection count and the mean and maximum delay for each carrier pair."""
    events = _build_leg_tallies(flights.filter("carrier IS NOT NULL"), trip)
    return (
        aggregate_connections_by_block(
            events, by=["carrier"], extra=[F.expr("max(arr_delay) AS worst")]
        )
        .groupBy("first_carrier", "second_carrier")
        .agg(*tally.summary(), F.expr("max(first_worst + second_worst) AS max_delay"))
    )


def delay_distribution(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP, band_minutes: int = 15
) -> DataFrame:
    """Return a histogram of connections by total delay, with each band's cumulative share."""
    events = _build_leg_tallies(flights.filter("arr_delay IS NOT NULL"), trip)
    band_sql = (
        f"int(floor(total_delay / {band_minutes:d}) * {band_minutes:d}) AS band_start"
    )
    histogram = (
        with_total_delay(aggregate_connections_by_block(events, by=["arr_delay"]))
        .groupBy(F.expr(band_sql))
        .agg(F.expr("sum(n) AS n_pairs"))
    )
    # Unpartitioned windows are safe here: one row per band, about 100 per day of the longest delay.
    share_sql = "sum(n_pairs) OVER (ORDER BY band_start) / sum(n_pairs) OVER () AS cumulative_share"
    return histogram.selectExpr("*", share_sql)


def get_most_delayed_per_day(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP, k: int = 3
) -> DataFrame:
    """Return the ``k`` most delayed connections for each day.

    In a matching pair of time blocks, every arrival connects to every departure. A connection can
    therefore be in the top ``k`` only if both legs are in the top ``k`` of their blocks, so all
    other legs are pruned before the join.
    """

    def get_most_delayed_legs(events: DataFrame) -> DataFrame:
        blocks = assign_time_blocks(events).select(
            *BLOCK_KEYS, "record_id", "arr_delay"
        )
        return top_k_per_group(
            blocks, BLOCK_KEYS, [F.desc("arr_delay"), "record_id"], k
        ).drop("place")

    first_legs, second_legs = get_trip_legs(
        flights.filter("arr_delay IS NOT NULL"), trip
    )
    pairs = join_blocks(
        get_most_delayed_legs(to_arrival_events(first_legs)),
        get_most_delayed_legs(to_departure_events(second_legs)),
    )
    candidates = with_total_delay(pairs).selectExpr(
        "flight_date", *_LEG_ID_EXPRS, "hub", "total_delay"
    )
    order_by = [F.desc("total_delay"), "first_id", "second_id"]
    return top_k_per_group(candidates, ["flight_date"], order_by, k).select(
        "flight_date", "place", "first_id", "second_id", "hub", "total_delay"
    )


def find_next_connections(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Return the earliest connecting flight for each first leg, or nulls if there is none.

    Legs with the same hub, date and arrival time share a next departure, so it is computed once
    per time slot and joined back to the legs.
    """
    reverse_time_window = (
        Window.partitionBy(*HUB_DAY_KEYS)
        .orderBy(F.desc("clock"), F.desc("arriving"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    departure = F.expr("IF(arriving, NULL, struct(record_id, arr_delay))")
    next_departures = (
        build_stopover_events(flights, trip)
        .filter("flight_date IS NOT NULL AND clock IS NOT NULL")
        .groupBy(*SLOT_KEYS)
        .agg(
            F.expr("min(record_id) AS record_id"),
            F.expr("min_by(arr_delay, record_id) AS arr_delay"),
        )
        .withColumn(
            "onward", F.last(departure, ignorenulls=True).over(reverse_time_window)
        )
        .filter("arriving AND onward IS NOT NULL")
        .select(*HUB_DAY_KEYS, "clock", "onward")
    )
    join_keys = [*HUB_DAY_KEYS, "clock"]
    first_legs = to_arrival_events(flights.filter(trip.is_first_leg())).select(
        *join_keys, "record_id", "arr_delay"
    )
    return lookup_join(first_legs, next_departures, join_keys, "left").selectExpr(
        "record_id AS first_id",
        "hub",
        "onward.record_id AS second_id",
        "arr_delay + onward.arr_delay AS total_delay",
    )


def layovers(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP, max_minutes: int = 720
) -> DataFrame:
    """Summarize connections by hub and whole layover hours, including those that span midnight.

    Legs are pre-aggregated by epoch minute. The range join uses bins of ``max_minutes``, so each
    arrival is compared only with departures in its own bin and the next.
    """
    timed_flights = flights.withColumns(
        {"leaves": minute_of_day("dep_time"), "lands": minute_of_day("arr_time")}
    ).filter("flight_date IS NOT NULL AND leaves IS NOT NULL AND lands IS NOT NULL")
    first_legs, second_legs = get_trip_legs(timed_flights, trip)

    def aggregate_by_minute(
        events: DataFrame, prefix: str, day_sql: str, minute_col: str
    ) -> DataFrame:
        epoch_minute = F.expr(
            f"bigint({day_sql}) * {MINUTES_PER_DAY} + {minute_col} AS at"
        )
        tallies = events.groupBy(*HUB_DAY_KEYS, epoch_minute).agg(
            *tally.aggregate_flights()
        )
        return tallies.withColumnsRenamed(
            {name: prefix + name for name in tallies.columns[1:]}
        )

    arrival_day_sql = "unix_date(flight_date) + IF(arr_time < dep_time, 1, 0)"
    bin_sql = f"floor(first_at / {max_minutes:d})"
    arrivals = aggregate_by_minute(
        to_arrival_events(first_legs), "first_", arrival_day_sql, "lands"
    ).selectExpr("*", f"explode(array({bin_sql}, {bin_sql} + 1)) AS stretch")
    departures = aggregate_by_minute(
        to_departure_events(second_legs), "second_", "unix_date(flight_date)", "leaves"
    )
    departures = departures.selectExpr(
        "*", f"floor(second_at / {max_minutes:d}) AS stretch"
    )
    n_pairs, avg_delay = tally.summary()
    n_other_date = F.expr(
        "sum(IF(first_flight_date = second_flight_date, 0, n)) AS n_other_date"
    )
    return (
        arrivals.join(departures, ["hub", "stretch"])
        .filter(f"second_at - first_at BETWEEN 1 AND {max_minutes:d}")
        .select("*", *tally.cross_product("first_", "second_"))
        .groupBy("hub", F.expr("int((second_at - first_at) DIV 60) AS layover_hours"))
        .agg(n_pairs, n_other_date, avg_delay)
    )


def compute_three_leg_delay(flights: DataFrame, trip: Trip = DEFAULT_TRIP) -> DataFrame:
    """Return the number of three-leg trips and their mean total delay for each day.

    Middle legs are first combined with the aggregates of the final legs they connect to. Each
    result covers all ways to complete the trip and is matched to first legs as a regular departure.
    """
    slots = materialize(
        timetable(build_three_leg_events(flights, trip), by=["first_stop", "left_at"])
    )
    is_first_leg = F.expr("arriving AND first_stop IS NULL")
    second_stop_slots = (
        slots.filter(~is_first_leg).groupBy(*SLOT_KEYS).agg(*tally.sum_tallies())
    )
    final_leg_totals = (
        with_later_departures(second_stop_slots)
        .filter("later_n > 0")
        .drop(*tally.COLUMNS)
    )
    onward_slots = (
        slots.filter("first_stop IS NOT NULL")
        .join(final_leg_totals, list(SLOT_KEYS))
        .select(
            F.expr("first_stop AS hub"),
            "flight_date",
            F.expr("false AS arriving"),
            F.expr("left_at AS clock"),
            *tally.cross_product("", "later_"),
        )
        .groupBy(*SLOT_KEYS)
        .agg(*tally.sum_tallies())
    )
    first_leg_slots = slots.filter(is_first_leg).select(onward_slots.columns)
    return (
        aggregate_connections(first_leg_slots.union(onward_slots))
        .groupBy("flight_date")
        .agg(*tally.summary("n_trips"))
        .filter("n_trips > 0")
    )
