"""Query plans for shortest paths and centrality in the flight network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.reports import network
from wingbeat.sources.tables import load


def carrier_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs between each airport pair on a single carrier."""
    return network.find_min_leg_counts(load(spark, data_dir, "flights"))


def same_day_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival from ORD per day and airport, with any number of connections."""
    return network.find_earliest_arrivals(load(spark, data_dir, "flights"))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum sum of mean route delays from ORD to each airport, per month."""
    return network.find_min_delay_paths(load(spark, data_dir, "flights"))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality."""
    return network.compute_airport_pagerank(load(spark, data_dir, "flights"))
