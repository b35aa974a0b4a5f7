"""Registry of named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wingbeat.plans import (
    delays,
    delays_sql,
    jobs,
    jobs_sql,
    models,
    music,
    music_sql,
    network,
    network_sql,
    streams,
    streams_sql,
    trips,
    trips_sql,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (trips, delays, network, music, jobs, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql() -> dict[str, str]:
    """Map query names to their DuckDB SQL, where a matching uppercase constant exists."""
    return {
        name: getattr(module, name.upper())
        for name in get_named_queries()
        for module in (
            trips_sql,
            delays_sql,
            network_sql,
            music_sql,
            jobs_sql,
            streams_sql,
        )
        if hasattr(module, name.upper())
    }
