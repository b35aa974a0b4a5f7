"""Count scheduled connections missed due to delays and compute passengers' final arrival delay.

A *booking* pairs a first leg with any onward leg at the same hub and date that is scheduled to
depart after the first leg's scheduled arrival. It is missed unless the actual departure is after
the actual arrival. The passenger is then rebooked on the earliest-arriving onward leg of that day
that can still be caught, or is stranded if there is none.

Bookings grow quadratically with traffic, so they are counted with running sums, not materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingbeat.functions.flights import MINUTES_PER_DAY, minute_of_day
from wingbeat.operators.connections import HUB_DAY_KEYS
from wingbeat.operators.legs import DEFAULT_TRIP, Trip, build_stopover_events
from wingbeat.operators.monthly import drop_null_rows
from wingbeat.sources.filesystem import require_paths_absent
from wingbeat.sources.schemas import FLIGHT_POSITIONS, TIMETABLE_POSITIONS
from wingbeat.sources.sinks import write_delimited
from wingbeat.sources.text import scan_flights
from wingbeat.workspace import checkpoint_df

# Scheduled minutes span two days. The last bucket level holds every onward leg and no first legs.
_MINUTE_BITS = (2 * MINUTES_PER_DAY).bit_length()


def report_from_files(
    spark: SparkSession, input_dir: str, output_dir: str, trip: Trip = DEFAULT_TRIP
) -> DataFrame:
    """Run ``compute_missed_connections`` on flight files and write one TSV line per hub."""
    require_paths_absent(spark, output_dir)
    flights = scan_flights(
        spark, input_dir, positions={**FLIGHT_POSITIONS, **TIMETABLE_POSITIONS}
    )
    report = checkpoint_df(compute_missed_connections(flights, trip))
    write_delimited(report.orderBy("hub"), output_dir)
    return report


def compute_missed_connections(
    flights: DataFrame, trip: Trip = DEFAULT_TRIP
) -> DataFrame:
    """Return ``n_booked``, ``n_missed``, ``n_stranded`` and ``avg_delay`` for each ``hub``.

    Delay is actual minus booked arrival time. Stranded passengers count towards ``n_missed`` but
    not ``avg_delay``. ``flights`` must include the ``TIMETABLE_POSITIONS`` columns; legs with a
    null in any of them are ignored.
    """
    arrivals = (
        _aggregate_bookings(_get_leg_times(flights, trip))
        .withColumn("fallback", _aggregate_catchable_legs("min", "lands"))
        .filter("n_booked > 0")
        .withColumn("n_stranded", F.expr("IF(fallback IS NULL, n_missed, 0)"))
    )
    total_delay_sql = "caught_delay + coalesce(n_missed * fallback - missed_due, 0)"
    return arrivals.groupBy("hub").agg(
        F.expr("sum(n_booked) AS n_booked"),
        F.expr("sum(n_missed) AS n_missed"),
        F.expr("sum(n_stranded) AS n_stranded"),
        F.expr(
            f"try_divide(sum({total_delay_sql}), sum(n_booked - n_stranded)) AS avg_delay"
        ),
    )


def _get_leg_times(flights: DataFrame, trip: Trip) -> DataFrame:
    """Return each leg's scheduled and actual times, in minutes.

    ``planned`` and ``actual`` are the times at the hub; ``due`` and ``lands`` are the scheduled and
    actual arrival times at the leg's destination.
    """
    legs = build_stopover_events(flights, trip).withColumns(
        {"leaves": minute_of_day("planned_dep"), "due": minute_of_day("planned_arr")}
    )
    return (
        drop_null_rows(legs, "flight_date", "leaves", "due", "dep_shift", "arr_shift")
        .withColumn("due", F.expr(f"due + IF(due < leaves, {MINUTES_PER_DAY}, 0)"))
        .selectExpr(
            *HUB_DAY_KEYS,
            "arriving",
            "IF(arriving, due, leaves) AS planned",
            "IF(arriving, due + arr_shift, leaves + dep_shift) AS actual",
            "due",
            "due + arr_shift AS lands",
        )
    )


def _aggregate_bookings(legs: DataFrame) -> DataFrame:
    """Compute first-leg booking totals and the earliest onward arrival per actual minute.

    At the highest bit where two scheduled minutes differ, the later one has a 1. Each leg is
    therefore bucketed by the prefix above each of its 0 bits (arrivals) or 1 bits (departures).
    Within a bucket (``level``, ``span``), every arrival-departure pair is a booking, so only the
    actual times need to be compared.
    """
    bucket_keys = ["level", "span"]
    bucketed_legs = (
        legs.selectExpr("*", f"explode(sequence(0, {_MINUTE_BITS})) AS level")
        .filter(f"arriving = (level < {_MINUTE_BITS} AND getbit(planned, level) = 0)")
        .withColumn("span", F.expr("shiftright(planned, level + 1)"))
        .groupBy(*HUB_DAY_KEYS, *bucket_keys, "arriving", "actual")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(due) AS due"),
            F.expr("sum(lands - due) AS delay"),
            F.expr("min(lands) AS lands"),
        )
    )
    bucket_window = Window.partitionBy(*HUB_DAY_KEYS, *bucket_keys)
    booked = {
        name: _aggregate_onward_legs("sum", name).over(bucket_window)
        for name in ("n", "due")
    }
    caught = {
        name: F.zeroifnull(_aggregate_catchable_legs("sum", name, bucket_keys))
        for name in (*booked, "delay")
    }
    per_arrival_metrics = {
        "n_booked": booked["n"],
        "n_missed": booked["n"] - caught["n"],
        "missed_due": booked["due"] - caught["due"],
        "caught_delay": caught["delay"],
    }
    totals = [
        F.expr(f"sum(IF(arriving, n * {name}, NULL)) AS {name}")
        for name in per_arrival_metrics
    ]
    return (
        bucketed_legs.withColumns(per_arrival_metrics)
        .groupBy(*HUB_DAY_KEYS, "arriving", "actual")
        .agg(*totals, F.expr("min(lands) AS lands"))
    )


def _aggregate_onward_legs(agg_func: str, column: str) -> Column:
    return F.expr(f"{agg_func}(IF(arriving, NULL, {column}))")


def _aggregate_catchable_legs(
    agg_func: str, column: str, partition_keys: Sequence[str] = ()
) -> Column:
    """For each arrival, aggregate over the onward legs that actually depart after it."""
    later_departures_window = (
        Window.partitionBy(*HUB_DAY_KEYS, *partition_keys)
        .orderBy(F.desc("actual"), F.desc("arriving"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _aggregate_onward_legs(agg_func, column).over(later_departures_window)
