"""Delay and service reports by route and airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import is_flown
from wingbeat.operators.legs import filter_completed
from wingbeat.operators.monthly import REPORT_YEAR, drop_null_rows
from wingbeat.operators.ordering import top_k_per_group
from wingbeat.operators.quantiles import compute_histogram_quantiles

_ROUTE_KEYS = ("origin", "dest")


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay for each route."""
    histogram = (
        drop_null_rows(filter_completed(flights), *_ROUTE_KEYS, "arr_delay")
        .groupBy(*_ROUTE_KEYS, "arr_delay")
        .agg(F.expr("count(*) AS n"))
    )
    quantiles = compute_histogram_quantiles(
        histogram, _ROUTE_KEYS, "arr_delay", [50, 90, 99, 100]
    )
    return quantiles.withColumnsRenamed({"n": "n_flights", "p100": "max_delay"})


def compute_rolling_airport_delay(flights: DataFrame) -> DataFrame:
    """Compute the seven-day rolling mean arrival delay per origin airport and day.

    Missing dates between an airport's first and last flight are filled in.
    """
    daily_totals = (
        drop_null_rows(flights.filter(is_flown()), "origin", "flight_date", "arr_delay")
        .groupBy("origin", F.expr("flight_date AS busy_day"))
        .agg(F.expr("count(*) AS n"), F.expr("sum(arr_delay) AS minutes"))
    )
    next_active_day_sql = "lead(busy_day) OVER (PARTITION BY origin ORDER BY busy_day)"
    gap_filled = (
        daily_totals.selectExpr(
            "*", f"coalesce(datediff({next_active_day_sql}, busy_day), 1) AS n_days"
        )
        .selectExpr("*", "explode(sequence(0, n_days - 1)) AS days_on")
        .selectExpr(
            "origin",
            "busy_day + days_on AS flight_date",
            "IF(days_on = 0, n, 0) AS n_flights",
            "IF(days_on = 0, minutes, 0) AS minutes",
        )
    )
    week_window = "(PARTITION BY origin ORDER BY flight_date ROWS 6 PRECEDING)"
    return gap_filled.selectExpr(
        "origin",
        "flight_date",
        "n_flights",
        f"sum(n_flights) OVER {week_window} AS n_week",
        f"try_divide(sum(minutes) OVER {week_window}, sum(n_flights) OVER {week_window}) AS week_delay",
    )


def get_most_delayed_routes(
    flights: DataFrame, year: int = REPORT_YEAR, k: int = 5, min_flights: int = 20
) -> DataFrame:
    """Return each carrier's ``k`` most delayed routes with at least ``min_flights`` in ``year``."""
    routes = (
        drop_null_rows(flights.filter(is_flown()), "carrier", *_ROUTE_KEYS, "arr_delay")
        .filter(f"flight_year = {year:d}")
        .groupBy("carrier", *_ROUTE_KEYS)
        .agg(F.expr("count(*) AS n_flights"), F.expr("avg(arr_delay) AS avg_delay"))
        .filter(f"n_flights >= {min_flights:d}")
    )
    most_delayed = top_k_per_group(
        routes, ["carrier"], [F.desc("avg_delay"), *_ROUTE_KEYS], k
    )
    return most_delayed.select(
        "carrier", "place", *_ROUTE_KEYS, "n_flights", "avg_delay"
    )


def find_service_gaps(flights: DataFrame) -> DataFrame:
    """Find the gaps between the months in which each carrier operated a route."""
    active_months = (
        drop_null_rows(
            flights.filter(is_flown()), "carrier", *_ROUTE_KEYS, "flight_date"
        )
        .selectExpr("carrier", *_ROUTE_KEYS, "trunc(flight_date, 'month') AS served")
        .distinct()
    )
    next_active_month_sql = (
        "lead(served) OVER (PARTITION BY carrier, origin, dest ORDER BY served)"
    )
    return active_months.selectExpr(
        "carrier",
        *_ROUTE_KEYS,
        "add_months(served, 1) AS gap_start",
        f"int(months_between({next_active_month_sql}, served)) - 1 AS n_months",
    ).filter("n_months > 0")
