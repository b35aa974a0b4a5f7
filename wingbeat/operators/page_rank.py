"""Iterative PageRank using joins on the edge list, run until convergence.

A node's score is proportional to its expected visit count over random walks that start once at each
node and end at their first teleport. This gives ``visits = 1 + transitions * visits``, so teleports
need no rows. Each pass applies that equation several times and then takes the linear combination of
iterates that minimizes the residual (reduced rank extrapolation), which needs a fraction of the
joins of plain power iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import checkpoint_df, checkpoint_with_metrics, materialize

_STEPS_PER_PASS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the ``out_weight`` and PageRank ``score`` of each ``node``. Scores sum to 1.

    ``edges`` has one row per ``node`` and ``target``, with a positive ``weight``. The random walk
    follows an edge with probability ``damping``. Otherwise, or at a dangling node, it teleports to
    a random node. The score is the stationary probability, with a relative error of at most about
    ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = checkpoint_df(edges)
    nodes, metrics = checkpoint_with_metrics(
        edges.selectExpr("stack(2, node, weight, target, weight * 0) AS (node, weight)")
        .groupBy("node")
        .agg(F.expr("sum(weight) AS out_weight")),
        n="count(*)",
    )
    normalized_edges = lookup_join(
        edges, nodes, ["node"], n_lookup=metrics["n"]
    ).select(
        "node", "target", (F.expr("weight / out_weight") * damping).alias("chance")
    )
    # Add a self-loop with a null probability to carry each node's earlier iterates forward.
    transitions = materialize(
        normalized_edges.union(nodes.selectExpr("node", "node", "NULL"))
    )

    visits = nodes.selectExpr("node", "1D AS x0")
    while True:
        for step in range(_STEPS_PER_PASS):
            visits = _with_next_iterate(visits, transitions, step)
        iterates = materialize(visits)
        max_residual, gram_matrix = _compute_residuals(iterates)
        if max_residual <= tolerance * (1 - damping):
            last_iterate = F.col(f"x{_STEPS_PER_PASS}")
            score = (last_iterate / iterates.agg(F.sum(last_iterate)).scalar()).alias(
                "score"
            )
            return nodes.join(iterates, "node").select("node", "out_weight", score)
        weights = _solve_extrapolation_weights(gram_matrix)
        extrapolated = sum(
            w * F.col(f"x{step}") for step, w in enumerate(weights, start=1)
        )
        visits = iterates.select(
            "node", F.greatest(extrapolated, F.lit(1.0)).alias("x0")
        )


def _with_next_iterate(
    visits: DataFrame, transitions: DataFrame, step: int
) -> DataFrame:
    previous_iterates = [
        f"max(IF(chance IS NULL, x{i}, NULL)) AS x{i}" for i in range(step + 1)
    ]
    next_iterate = f"1 + coalesce(sum(chance * x{step}), 0) AS x{step + 1}"
    return (
        lookup_join(transitions, visits, ["node"])
        .groupBy(F.expr("target AS node"))
        .agg(*map(F.expr, [*previous_iterates, next_iterate]))
    )


def _compute_residuals(iterates: DataFrame) -> tuple[float, np.ndarray]:
    """Return the last step's maximum relative residual and the Gram matrix of all residuals.

    Nodes are weighted by inverse visit count. In that norm, every step reduces the residual.
    """
    last_col = f"x{_STEPS_PER_PASS}"
    residuals = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_PASS)]
    gram_exprs = ", ".join(
        f"sum({a} * {b} / {last_col})" for a in residuals for b in residuals
    )
    max_residual_expr = f"max(abs({residuals[-1]}) / {last_col})"
    max_residual, entries = iterates.selectExpr(
        max_residual_expr, f"array({gram_exprs})"
    ).first()
    return max_residual or 0.0, np.reshape(entries, (_STEPS_PER_PASS, _STEPS_PER_PASS))


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights for the iterates after ``x0`` that sum to 1 and minimize the residual."""
    # Successive residuals are nearly collinear, so regularize the diagonal to avoid singularity.
    regularized = gram_matrix + 1e-13 * np.diag(gram_matrix.diagonal())
    weights = np.linalg.solve(regularized, np.ones(len(gram_matrix)))
    return (weights / weights.sum()).tolist()
