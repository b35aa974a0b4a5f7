"""Same-day flight connections.

An arrival connects to every departure with the same hub and flight date and a later clock time.
There is no minimum layover or handling of midnight rollover. The number of connections is
quadratic in traffic, so only ``build_two_leg_pairs``, which has to list them, enumerates them.
Everything else uses pre-aggregated leg tallies, whose row count is bounded by the number of
distinct clock times rather than by traffic.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.functions import tally
from wingbeat.operators.legs import (
    DEFAULT_TRIP,
    Trip,
    to_arrival_events,
    to_arrival_and_departure_events,
    to_departure_events,
    get_trip_legs,
    build_stopover_events,
)
from wingbeat.operators.skew import (
    repartition_by_size,
    repartition_across_cores,
    skew_join,
)

HUB_DAY_KEYS = ("hub", "flight_date")
SLOT_KEYS = (*HUB_DAY_KEYS, "arriving", "clock")
SPAN_KEYS = (*HUB_DAY_KEYS, "level", "span")
BLOCK_KEYS = (*SPAN_KEYS, "block")


def build_route_day_events(flights: DataFrame) -> DataFrame:
    """Return arrival and departure events partitioned by ``route_day``, a date and route hash.

    A map task may buffer all of its shuffle output, so each flight is exploded into two events
    only after the shuffle. Both directions of a route share a ``route_day``. Aggregations and
    windows that include it in their keys need no further shuffle.
    """
    route_day = F.expr(
        "xxhash64(flight_date, least(origin, dest), greatest(origin, dest))"
    )
    return to_arrival_and_departure_events(
        repartition_by_size(flights, route_day).withColumn("route_day", route_day)
    )


def timetable(
    events: DataFrame, by: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Aggregate arrivals and departures by hub, date, clock time and the ``by`` columns.

    Few events in a file share a slot, so the shuffle comes first, skipping map-side aggregation.
    Set ``in_place`` to skip the shuffle if ``events`` is already partitioned by a ``by`` column.
    """
    dated_events = events.filter("flight_date IS NOT NULL")
    # Partitioning by ``arriving`` would trigger a second shuffle when the column is a constant.
    partitioned = (
        dated_events
        if in_place
        else repartition_by_size(dated_events, *HUB_DAY_KEYS, "clock", *by)
    )
    return partitioned.groupBy(*SLOT_KEYS, *by).agg(*tally.aggregate_flights())


def build_timetable_with_round_trips(flights: DataFrame) -> DataFrame:
    """Build the timetable for all airports, with round-trip tallies in ``return_*``.

    A round trip connects one of a slot's arrivals back to its origin airport. Round trips are
    computed per route in the same tasks that aggregate the flights, before the rollup to hub level.
    """
    route_keys = ["route_day", "other"]
    round_trip_cols = [
        F.when(F.col("arriving"), total).alias(f"return_{name}")
        for name, total in zip(tally.COLUMNS, tally.cross_product("", "later_"))
    ]
    route_slots = (
        timetable(build_route_day_events(flights), by=route_keys, in_place=True)
        .select("*", *_sum_later_departures(route_keys))
        .select(*SLOT_KEYS, *tally.COLUMNS, *round_trip_cols)
    )
    return (
        repartition_by_size(route_slots, *HUB_DAY_KEYS)
        .groupBy(*SLOT_KEYS)
        .agg(*tally.sum_tallies(), *tally.sum_tallies("return_"))
    )


def _sum_later_departures(within: Sequence[str]) -> list[Column]:
    descending_window = (
        Window.partitionBy(*within, *HUB_DAY_KEYS)
        .orderBy(F.desc_nulls_first("clock"), F.desc("arriving"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return [
        F.expr(f"sum(IF(arriving OR clock IS NULL, 0, {name}))")
        .over(descending_window)
        .alias(f"later_{name}")
        for name in tally.COLUMNS
    ]


def with_later_departures(slots: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return a timetable's arrival rows with the tally of connecting departures in ``later_*``.

    Uses a single running sum per hub and date, in descending time order. An arrival connects only
    to departures that match it on the ``within`` columns.
    """
    later_totals = _sum_later_departures(within)
    return (
        repartition_by_size(slots, *HUB_DAY_KEYS, *within)
        .select("*", *later_totals)
        .filter("arriving")
    )


def aggregate_connections(slots: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each arrival row of a timetable with the tally of its onward connections."""
    dimension_cols = [name for name in slots.columns if name not in tally.COLUMNS]
    return with_later_departures(slots, within).select(
        *dimension_cols, *tally.cross_product("", "later_")
    )


def assign_time_blocks(events: DataFrame, shifts: Sequence[int] = (8, 4)) -> DataFrame:
    """Bucket each event into nested time blocks of width ``2 ** shift``, ending with width 1.

    ``span`` is the parent block from the level above. Any two distinct clock times have the same
    span but different blocks at exactly one level.
    """
    block_exprs = ["0", *[f"shiftright(clock, {shift:d})" for shift in shifts], "clock"]
    levels = [
        f"{level}, {span}, {block}"
        for level, (span, block) in enumerate(pairwise(block_exprs))
    ]
    return events.filter("flight_date IS NOT NULL AND clock IS NOT NULL").selectExpr(
        "*", f"stack({len(levels)}, {', '.join(levels)}) AS (level, span, block)"
    )


def join_blocks(
    inbound: DataFrame, outbound: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join aggregated arrival blocks to the later departure blocks in the same span.

    Every leg in the arrival block connects to every leg in the departure block, and each connection
    falls in exactly one output row. This supports queries on both legs, which a running sum cannot.
    Non-key columns from the two sides are prefixed with ``first_`` and ``second_``.
    """
    join_keys = [*SPAN_KEYS, *within]

    def prepare_join_side(blocks: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = [
            f"{name} AS {prefix}{name}"
            for name in blocks.columns
            if name not in join_keys
        ]
        return repartition_across_cores(
            blocks.selectExpr(*join_keys, *prefixed_cols), *join_keys
        )

    joined = prepare_join_side(inbound, "first_").join(
        prepare_join_side(outbound, "second_").hint("merge"), join_keys
    )
    return joined.filter("first_block < second_block")


def _with_later_blocks(
    blocks: DataFrame, by: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Sum tallies over each block and all later blocks with the same span and ``by`` values.

    ``previous`` is the nearest earlier block in that group. The output is partitioned on the join
    keys of ``join_blocks``, so the window and the join share one shuffle and one sort.
    """
    descending_window = Window.partitionBy(*SPAN_KEYS, *within, *by).orderBy(
        F.desc("block")
    )
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [F.sum(name).over(running_window).alias(name) for name in tally.COLUMNS]
    previous = F.lead("block").over(descending_window).alias("previous")
    return repartition_across_cores(blocks, *SPAN_KEYS, *within).select(
        *BLOCK_KEYS, *within, *by, previous, *totals
    )


def aggregate_connections_by_block(
    slots: DataFrame,
    by: Sequence[str],
    within: Sequence[str] = (),
    extra: Sequence[Column] = (),
    running: bool = False,
) -> DataFrame:
    """Aggregate connections by attributes of both legs.

    ``slots`` holds pre-aggregated events, such as a timetable. Output rows have ``hub``,
    ``flight_date``, a tally, and both legs' ``by`` columns and ``extra`` aggregates. They are
    partial aggregates that the caller must group and sum.

    Use ``running`` for a timetable split only by those attributes, where narrow blocks would barely
    reduce the row count. Departures then hold running totals, and each arrival matches only the
    next departure for each ``by`` group. Slots are joined directly, and only the widest blocks are
    aggregated.
    """
    if running and extra:
        raise ValueError("running tallies cannot carry extra aggregates")

    def aggregate_blocks(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy(*BLOCK_KEYS, *within, *by).agg(
            *tally.sum_tallies(), *extra
        )

    def build_coarse_blocks_and_slots(events: DataFrame) -> DataFrame:
        # Wider blocks would produce fewer rows, but too little parallelism for a busy hub and date.
        blocks = assign_time_blocks(events, shifts=[7])
        coarse_blocks = aggregate_blocks(blocks.filter("level = 0"))
        return coarse_blocks.union(
            blocks.filter("level = 1").select(coarse_blocks.columns)
        )

    sides = slots.filter("arriving"), slots.filter("NOT arriving")
    if running:
        inbound, outbound = [build_coarse_blocks_and_slots(side) for side in sides]
        candidates = join_blocks(
            inbound, _with_later_blocks(outbound, by, within), within
        )
        matches = candidates.filter(
            "second_previous IS NULL OR second_previous <= first_block"
        )
    else:
        inbound, outbound = [
            aggregate_blocks(assign_time_blocks(side)) for side in sides
        ]
        matches = join_blocks(inbound, outbound, within)
    return matches.select("*", *tally.cross_product("first_", "second_"))


def two_leg_average(
    flights: DataFrame, onward: DataFrame | None = None, trip: Trip = DEFAULT_TRIP
) -> DataFrame:
    """Return one row with the trip's two-leg connection count (``n_pairs``) and mean total delay.

    Second legs come from ``onward`` if given; otherwise both come from one scan of ``flights``.
    """
    if onward is None:
        slots = timetable(build_stopover_events(flights, trip))
    else:
        inbound = timetable(to_arrival_events(flights.filter(trip.is_first_leg())))
        slots = inbound.unionByName(
            timetable(to_departure_events(onward.filter(trip.is_last_leg())))
        )
    return aggregate_connections(slots).agg(*tally.summary())


def join_same_day_legs(
    inbound: DataFrame, outbound: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join inbound to outbound flights on hub and date, regardless of their times.

    Both legs' ``clock``, ``arr_delay`` and ``carry`` columns are prefixed ``first_``, ``second_``.
    """

    def prefix_columns(events: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = [
            f"{name} AS {prefix}{name}" for name in ("clock", "arr_delay", *carry)
        ]
        return events.selectExpr(*HUB_DAY_KEYS, *prefixed_cols)

    return skew_join(
        prefix_columns(to_arrival_events(inbound), "first_"),
        prefix_columns(to_departure_events(outbound), "second_"),
        HUB_DAY_KEYS,
    )


def join_connecting_legs(
    inbound: DataFrame, outbound: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter ``join_same_day_legs`` to pairs whose second leg departs after the first arrives."""
    return join_same_day_legs(inbound, outbound, carry).filter(
        "second_clock > first_clock"
    )


def with_total_delay(pairs: DataFrame) -> DataFrame:
    """Add ``total_delay``, the sum of both legs' arrival delays; null if either is null."""
    return pairs.selectExpr("*", "first_arr_delay + second_arr_delay AS total_delay")


def build_two_leg_pairs(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per two-leg connection of ``trip``, with its ``total_delay``."""
    return with_total_delay(join_connecting_legs(*get_trip_legs(flights, trip), carry))


def compute_average_delay(pairs: DataFrame) -> DataFrame:
    """Return one row with the connection count and the mean of the non-null total delays."""
    return pairs.selectExpr("count(*) AS n_pairs", "avg(total_delay) AS avg_delay")
