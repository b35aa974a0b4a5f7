"""Shortest paths and connected components using iterative joins.

Each iteration is written to shared storage, so query plans stay short and losing an executor costs
at most one iteration. Both algorithms run until convergence, with no iteration limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import checkpoint_with_metrics, materialize


def find_shortest_paths(
    edges: DataFrame,
    scope: Sequence[str],
    start: Callable[[DataFrame], DataFrame],
    step: str,
) -> DataFrame:
    """Find the minimum ``cost`` to each ``node``, and ``n_legs``, the fewest edges at that cost.

    ``edges`` are directed from ``node`` to ``target``, with one graph per value of ``scope``.
    ``start`` selects the initial single-edge paths from them, returning ``node``, ``cost``,
    ``scope`` and any other columns that identify a search. ``step`` is a SQL expression for the
    cost at an edge's target, or null if the edge cannot be traversed. It must be at least ``cost``
    and non-decreasing in ``cost``.

    All searches run together, and each iteration extends only the paths improved by the previous
    one (Bellman-Ford).
    """
    edges = materialize(edges)
    initial_paths = start(edges)
    search_keys = [
        name for name in initial_paths.columns if name not in ("node", "cost")
    ]
    candidates = initial_paths.selectExpr("*", "1 AS n_legs", "true AS fresh")
    while True:
        best_paths, metrics = checkpoint_with_metrics(
            _select_cheapest_paths(candidates, search_keys), n_fresh="count_if(fresh)"
        )
        if not metrics["n_fresh"]:
            return best_paths.drop("fresh")
        frontier = best_paths.filter("fresh")
        extended = lookup_join(
            edges, frontier, [*scope, "node"], n_lookup=metrics["n_fresh"]
        )
        candidates = (
            extended.selectExpr(
                *search_keys,
                "target AS node",
                f"{step} AS cost",
                "n_legs + 1 AS n_legs",
                "fresh",
            )
            .filter("cost IS NOT NULL")
            .unionByName(best_paths.withColumn("fresh", F.lit(False)))
        )


def _select_cheapest_paths(
    candidates: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Keep each node's current path unless a new one, which has more legs, is strictly cheaper."""
    is_improved = "coalesce(min(cost) < min(cost) FILTER (WHERE NOT fresh), true)"
    return candidates.groupBy(*search_keys, "node").agg(
        F.expr("min(cost) AS cost"),
        F.expr(f"IF({is_improved}, max(n_legs), min(n_legs)) AS n_legs"),
        F.expr(f"{is_improved} AS fresh"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its component; roots are omitted.

    Each edge must link a ``node`` to a smaller ``root``. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), shorten paths by a
    constant factor per iteration and never collect a node's neighbours in one place.

    Iterations are materialized as Parquet. A checkpoint would inherit Spark's size estimate, which
    the joins square on every iteration until query planning stalls on the arithmetic.
    """
    current_edges = edges.distinct().selectExpr("node", "root", "true AS moved")
    while True:
        current_edges = materialize(current_edges)
        n_edges, n_moved = current_edges.selectExpr(
            "count(*)", "count_if(moved)"
        ).first()
        if not n_moved:
            return current_edges.drop("moved")
        current_edges = _small_star(
            _large_star(current_edges.drop("moved"), n_edges), n_edges
        )


def _with_min_root(edges: DataFrame, n_edges: int, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum root of the node in ``endpoint_col``, or null if it has none."""
    min_roots = edges.groupBy(F.expr(f"node AS {endpoint_col}")).agg(
        F.expr("min(root) AS least")
    )
    return lookup_join(edges, min_roots, [endpoint_col], "left", n_lookup=n_edges)


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = _with_min_root(edges, n_edges, "root")
    return joined.selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Keep only each node's minimum root, and link its other roots to that minimum."""
    joined = _with_min_root(edges, n_edges, "node")
    return (
        joined.selectExpr(
            "IF(root = least, node, root) AS node",
            "least AS root",
            "moved OR root != least AS moved",
        )
        .groupBy("node", "root")
        .agg(F.expr("bool_or(moved) AS moved"))
    )
