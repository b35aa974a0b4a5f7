"""Monthly carrier reports. Window functions run on aggregates, one row per carrier and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import KEY_FIELDS, has_calendar_month
from wingbeat.operators import keyed
from wingbeat.operators.monthly import (
    CARRIER_YEAR_KEYS,
    REPORT_YEAR,
    fill_missing_months,
    filter_operated_flights,
    compute_monthly_average,
    compute_monthly_delay_pattern,
    build_monthly_series,
    drop_null_rows,
)

_CARRIER_MONTH_KEYS = (*CARRIER_YEAR_KEYS, "flight_month")


def compute_keyed_delay_pattern(
    flights: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the monthly delay pattern from each flight's latest record, with null delays as 0."""
    latest_records = keyed.get_latest_records(
        keyed.filter_reportable_records(flights, year), *KEY_FIELDS
    )
    return compute_monthly_delay_pattern(
        latest_records.filter("cancelled = 0"), year, blanks="zero"
    )


def build_delay_grid(flights: DataFrame) -> DataFrame:
    """Build a twelve-month grid of mean delays per carrier and year, with nulls skipped and as 0.

    Months without flights have null means, to distinguish them from months with zero delay.
    """
    monthly = (
        filter_operated_flights(flights)
        .groupBy(*_CARRIER_MONTH_KEYS)
        .agg(
            F.expr("count(*) AS n_flights"),
            F.expr("count_if(arr_delay IS NULL) AS n_blank"),
            F.expr("avg(arr_delay) AS avg_skip"),
            F.expr("avg(coalesce(arr_delay, 0)) AS avg_zero"),
        )
    )
    return fill_missing_months(
        monthly, CARRIER_YEAR_KEYS, zero=["n_flights", "n_blank"]
    )


def build_delay_series(flights: DataFrame) -> DataFrame:
    """Collect the twelve monthly mean delays into an ordered ``series`` per carrier and year."""
    return build_monthly_series(
        compute_monthly_average(filter_operated_flights(flights), by=CARRIER_YEAR_KEYS),
        CARRIER_YEAR_KEYS,
    )


def rank_carriers_by_month(flights: DataFrame) -> DataFrame:
    """Rank carriers by mean delay in each month and add the previous calendar month's rank."""
    rank_sql = "rank() OVER (PARTITION BY flight_year, flight_month ORDER BY avg_delay)"
    prior_month_window = """PARTITION BY carrier ORDER BY bigint(flight_year) * 12 + flight_month
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return (
        compute_monthly_average(filter_operated_flights(flights), by=CARRIER_YEAR_KEYS)
        .select("flight_year", "flight_month", "carrier", "n_flights", "avg_delay")
        .selectExpr("*", f"{rank_sql} AS delay_rank")
        .selectExpr(
            "*", f"max(delay_rank) OVER ({prior_month_window}) AS previous_rank"
        )
    )


def compare_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each carrier's monthly mean delay with its prior-year and year-to-date values."""
    prior_year_window = """PARTITION BY carrier ORDER BY bigint(flight_year) * 12 + flight_month
                     RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"""
    ytd_window = "PARTITION BY carrier, flight_year ORDER BY flight_month"
    return (
        drop_null_rows(filter_operated_flights(flights), "arr_delay")
        .groupBy(*_CARRIER_MONTH_KEYS)
        .agg(F.expr("count(*) AS n"), F.expr("sum(arr_delay) AS minutes"))
        .selectExpr("*", f"max(minutes / n) OVER ({prior_year_window}) AS prior_delay")
        .selectExpr(
            *_CARRIER_MONTH_KEYS,
            "minutes / n AS avg_delay",
            "prior_delay",
            f"sum(minutes) OVER ({ytd_window}) / sum(n) OVER ({ytd_window}) AS year_to_date_delay",
        )
    )


def build_delay_rollup(flights: DataFrame) -> DataFrame:
    """Roll up flights, cancellations, diversions and mean delay by month, year, carrier and overall.

    A rollup replicates each input row once per grain, so flights are pre-aggregated by month.
    """
    count_exprs = {
        "n_flights": "count(*)",
        "n_cancelled": "count_if(cancelled = 1)",
        "n_diverted": "count_if(diverted = 1)",
    }
    monthly = (
        drop_null_rows(flights, "carrier")
        .filter(has_calendar_month())
        .groupBy(*_CARRIER_MONTH_KEYS)
        .agg(
            *[F.expr(sql).alias(name) for name, sql in count_exprs.items()],
            F.expr("count(arr_delay) FILTER (WHERE cancelled != 1) AS n_known"),
            F.expr("sum(arr_delay) FILTER (WHERE cancelled != 1) AS minutes"),
        )
    )
    grain_sql = (
        "array('month', 'year', 'carrier', 'all')[bit_count(grouping_id())] AS grain"
    )
    return (
        monthly.rollup(*_CARRIER_MONTH_KEYS)
        .agg(
            F.expr(grain_sql),
            *[F.sum(name).alias(name) for name in count_exprs],
            F.expr("try_divide(sum(minutes), sum(n_known)) AS avg_delay"),
        )
        .select("grain", *_CARRIER_MONTH_KEYS, *count_exprs, "avg_delay")
    )


def estimate_monthly_delay_quantiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate delay quantiles per carrier and month, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "arr_delay", [p / 100 for p in percentiles], accuracy
    )
    return (
        drop_null_rows(filter_operated_flights(flights), "arr_delay")
        .groupBy(*_CARRIER_MONTH_KEYS)
        .agg(F.expr("count(*) AS n_flights"), quantiles.alias("quantiles"))
        .selectExpr(
            *_CARRIER_MONTH_KEYS,
            "n_flights",
            *[f"quantiles[{index}] AS p{p:d}" for index, p in enumerate(percentiles)],
        )
    )
