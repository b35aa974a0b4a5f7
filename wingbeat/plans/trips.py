"""Query plans for flight connections: ORD to JFK (June 2007 to May 2008) and network-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.operators import connections
from wingbeat.reports import hubs, trips
from wingbeat.sources.tables import load


def two_leg_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean total delay of same-day two-leg trips from ORD to JFK."""
    return connections.two_leg_average(load(spark, data_dir, "flights"))


def two_leg_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every same-day two-leg trip with its legs, hub and total delay."""
    return trips.find_connections(load(spark, data_dir, "flights"))


def two_leg_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-leg trip count and mean delay for each month in the date range."""
    return trips.delay_by_month(load(spark, data_dir, "flights"))


def two_leg_delay_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-day candidate pair count, connection count and mean delay per hub."""
    return trips.delay_by_hub(load(spark, data_dir, "flights"))


def two_leg_midnight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched trips that are infeasible because the first leg arrives after midnight."""
    return trips.audit_overnight_connections(load(spark, data_dir, "flights"))


def two_leg_delay_by_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total delay by first-leg and second-leg carrier."""
    return trips.delay_by_carriers(load(spark, data_dir, "flights"))


def two_leg_next_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next feasible connection to JFK, if any, for each flight from ORD."""
    return trips.find_next_connections(load(spark, data_dir, "flights"))


def two_leg_overnight_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group two-leg trips by hub and layover duration, using absolute times to span midnight."""
    return trips.layovers(load(spark, data_dir, "flights"))


def two_leg_worst_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most delayed two-leg trips per day."""
    return trips.get_most_delayed_per_day(load(spark, data_dir, "flights"))


def two_leg_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of total delay for two-leg trips, in 15-minute buckets."""
    return trips.delay_distribution(load(spark, data_dir, "flights"))


def three_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and mean total delay of three-leg trips from ORD to JFK."""
    return trips.compute_three_leg_delay(load(spark, data_dir, "flights"))


def two_leg_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two-leg trip counts and delays with direct flights for every airport pair."""
    return hubs.all_routes(load(spark, data_dir, "flights"))


def hub_daily_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection count and mean total delay per hub and day."""
    return hubs.daily_connections(load(spark, data_dir, "flights"))


def approx_hub_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile of total connection delay per hub."""
    return hubs.compute_delay_quantiles(load(spark, data_dir, "flights"))
