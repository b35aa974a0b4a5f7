"""Delay queries by carrier, month, route and airport, and audits of the flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.operators import monthly
from wingbeat.reports import audits, carriers, routes
from wingbeat.sources.tables import load


def monthly_delay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's mean arrival delay for every month of 2008, ignoring null delays."""
    return monthly.compute_monthly_delay_pattern(load(spark, data_dir, "flights"))


def monthly_delay_pattern_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly delay pattern from deduplicated flights, treating null delays as 0."""
    return carriers.compute_keyed_delay_pattern(load(spark, data_dir, "flights"))


def monthly_delay_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 12-month grid per carrier and year, with null delays both ignored and zero-filled."""
    return carriers.build_delay_grid(load(spark, data_dir, "flights"))


def monthly_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ordered array of twelve monthly delays for each carrier and year."""
    return carriers.build_delay_series(load(spark, data_dir, "flights"))


def carrier_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean delay in each month, and include the previous month's rank."""
    return carriers.rank_carriers_by_month(load(spark, data_dir, "flights"))


def carrier_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly delay with its prior-year and year-to-date values."""
    return carriers.compare_year_over_year(load(spark, data_dir, "flights"))


def flight_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flights, cancellations, diversions and mean delay by carrier, year and month."""
    return carriers.build_delay_rollup(load(spark, data_dir, "flights"))


def approx_monthly_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delays for each carrier and month."""
    return carriers.estimate_monthly_delay_quantiles(load(spark, data_dir, "flights"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail arrival delays for each route."""
    return routes.compute_delay_percentiles(load(spark, data_dir, "flights"))


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean delay for each origin airport and day."""
    return routes.compute_rolling_airport_delay(load(spark, data_dir, "flights"))


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's five most delayed routes of 2008."""
    return routes.get_most_delayed_routes(load(spark, data_dir, "flights"))


def route_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of consecutive months in which a carrier suspended a route."""
    return routes.find_service_gaps(load(spark, data_dir, "flights"))


def flight_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped by each two-leg and monthly query filter, and those remaining."""
    return audits.build_filter_funnel(load(spark, data_dir, "flights"))


def flight_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row keys, whose flight records overwrite each other in the keyed table."""
    return audits.find_key_conflicts(load(spark, data_dir, "flights"))


def keyed_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flight version history, with each update's change type and validity interval."""
    updates = load(spark, data_dir, "flight_updates")
    return audits.build_flight_version_history(
        load(spark, data_dir, "flights"), updates
    )


def monthly_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the plain and keyed monthly reports, flagging mismatches."""
    return audits.reconcile_monthly_reports(load(spark, data_dir, "flights"))
