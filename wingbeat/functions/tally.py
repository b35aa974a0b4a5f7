"""Mergeable partial aggregates (tallies) for sets of legs or trips.

``n`` is the row count, ``n_known`` the count of non-null delays, and ``minutes`` their sum.
Tallies are additive over unions, and the tally of a Cartesian product can be derived from the
tallies of its inputs. Trip counts and mean delays can thus be computed without materializing trips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLUMNS = ("n", "n_known", "minutes")


def single_flight_columns() -> dict[str, Column]:
    """Return the tally columns for a single flight."""
    exprs = ("1L", "bigint(arr_delay IS NOT NULL)", "coalesce(arr_delay, 0)")
    return dict(zip(COLUMNS, map(F.expr, exprs)))


def aggregate_flights() -> list[Column]:
    """Return aggregate expressions that compute the tally for a group of flights."""
    return [
        F.expr("count(*) AS n"),
        F.expr("count(arr_delay) AS n_known"),
        F.expr("coalesce(sum(arr_delay), 0) AS minutes"),
    ]


def sum_tallies(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that sum the tally columns named with an optional ``prefix``."""
    return [F.expr(f"sum({prefix}{name}) AS {prefix}{name}") for name in COLUMNS]


def subtract_tally(prefix: str) -> dict[str, Column]:
    """Return expressions that subtract the prefixed tally columns from the unprefixed ones."""
    return {name: F.expr(f"{name} - {prefix}{name}") for name in COLUMNS}


def cross_product(left: str, right: str) -> list[Column]:
    """Return the tally columns for the Cartesian product of two sets.

    ``left`` and ``right`` are the column name prefixes of the two input tallies.
    """
    return [
        F.expr(f"{left}n * {right}n AS n"),
        F.expr(f"{left}n_known * {right}n_known AS n_known"),
        F.expr(
            f"{left}minutes * {right}n_known + {left}n_known * {right}minutes AS minutes"
        ),
    ]


def summary(count_name: str = "n_pairs") -> list[Column]:
    """Return aggregate expressions for the total count and mean non-null delay (``avg_delay``)."""
    return [
        F.expr(f"coalesce(sum(n), 0) AS {count_name}"),
        F.expr("try_divide(sum(minutes), sum(n_known)) AS avg_delay"),
    ]
