"""Community detection on a bipartite graph of listeners and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize_with_count, materialize


def find_communities(
    edges: DataFrame, item_col: str, min_gain: float = 0.005
) -> DataFrame:
    """Cluster listeners and items into communities by greedily maximizing bipartite modularity.

    ``edges`` must be unique on ``user_id`` and ``item_col``. Each item starts in its own community
    and labels propagate only along edges, so the number of communities is not fixed in advance and
    no community spans multiple connected components.

    The two sides are updated alternately: each node moves to the community where its edge count
    most exceeds the expected count (Barber, "Modularity and community detection in bipartite
    networks", 2007). Between updates, communities merge into larger ones by the same criterion.
    The search stops when an iteration improves modularity by less than ``min_gain`` and retains at
    least three quarters of the communities. Items are never compared pairwise.

    Returns each item with its ``community``, ``degree`` and intra-community edge count,
    ``n_inside``.
    """
    graph = _BipartiteGraph(edges, item_col)
    items = graph.lone_items
    n_communities = graph.sizes[item_col]
    modularity = 0.0
    while True:
        listeners = graph.best_reply(items, item_col, "user_id", n_communities)
        listeners = graph.merged(listeners, items, n_communities)
        items = graph.best_reply(listeners, "user_id", item_col, n_communities)
        prev_n_communities = n_communities
        prev_modularity = modularity
        n_communities, modularity = items.selectExpr(
            "count(DISTINCT community)", f"coalesce(sum(surplus), 0) / {graph.n_edges}"
        ).first()
        if (
            4 * n_communities >= 3 * prev_n_communities
            and modularity - prev_modularity < min_gain
        ):
            return items.drop("surplus")


class _BipartiteGraph:
    """An edge list annotated with the degrees of both endpoints.

    Each side of the graph is represented as a DataFrame of nodes with their community and degree.
    """

    def __init__(self, edges: DataFrame, item_col: str) -> None:
        self._item, self.sizes = item_col, {}
        for key in ("user_id", item_col):
            degrees, self.sizes[key] = materialize_with_count(
                edges.groupBy(key).count()
            )
            degree_lookup = degrees.toDF(key, f"{key}_degree")
            edges = lookup_join(edges, degree_lookup, [key], n_lookup=self.sizes[key])
        self.lone_items = degrees.selectExpr(
            item_col, f"{item_col} AS community", "count AS degree"
        )
        self._edges, n_edges = materialize_with_count(edges)
        self.n_edges = max(n_edges, 1)

    def best_reply(
        self, nodes: DataFrame, key: str, other_key: str, max_communities: int
    ) -> DataFrame:
        """Assign each node on the opposite side to its highest-scoring community in ``nodes``.

        ``max_communities`` is an upper bound on the number of communities in ``nodes``.
        """
        edge_counts = (
            self._labelled(self._edges, nodes, key, "community")
            .groupBy(
                other_key, F.col(f"{other_key}_degree").alias("degree"), "community"
            )
            .agg(F.expr("count(*) AS n"))
        )
        volumes = nodes.groupBy("community").agg(F.expr("sum(degree) AS volume"))
        surplus_expr = f"n - degree * (volume / {self.n_edges})"
        return materialize(
            lookup_join(edge_counts, volumes, ["community"], n_lookup=max_communities)
            .groupBy(other_key, "degree")
            .agg(
                F.expr(
                    f"max(struct({surplus_expr} AS surplus, community, n AS n_inside)) AS best"
                )
            )
            .select(other_key, "degree", "best.*")
        )

    def merged(
        self, listeners: DataFrame, items: DataFrame, max_communities: int
    ) -> DataFrame:
        """Relabel ``listeners`` by merging each community into its highest-gain neighbour.

        A merge happens only if the modularity gain is positive and the neighbour is larger.
        """
        volumes = materialize(
            listeners.selectExpr("community", "degree AS a", "0 AS b")
            .union(items.selectExpr("community", "0", "degree"))
            .groupBy("community")
            .agg(
                F.expr(
                    "struct(sum(a + b) total, community, sum(a) listeners, sum(b) items) own"
                )
            )
        )
        labelled_edges = self._labelled(self._edges, listeners, "user_id", "community")
        community_edges = (
            self._labelled(labelled_edges, items, self._item, "partner")
            .filter("community != partner")
            .selectExpr(
                "stack(2, community, partner, partner, community) AS (community, partner)"
            )
            .groupBy("community", "partner")
            .agg(F.expr("count(*) AS n"))
        )
        for lookup in (volumes, volumes.toDF("partner", "other")):
            community_edges = lookup_join(
                community_edges, lookup, lookup.columns[:1], n_lookup=max_communities
            )
        volume_products = (
            "1D * own.listeners * other.items + 1D * own.items * other.listeners"
        )
        merge_targets = materialize(
            community_edges.groupBy("community", "own")
            .agg(
                F.expr(
                    f"max(struct(n - ({volume_products}) / {self.n_edges} AS gain, other)) AS best"
                )
            )
            .filter("best.gain > 0 AND best.other > own")
            .selectExpr("community", "best.other.community AS joined")
        )
        with_targets = lookup_join(
            listeners, merge_targets, ["community"], "left", max_communities
        )
        return with_targets.withColumn("community", F.coalesce("joined", "community"))

    def _labelled(
        self, edges: DataFrame, nodes: DataFrame, key: str, label_col: str
    ) -> DataFrame:
        labels = nodes.select(key, F.col("community").alias(label_col))
        return lookup_join(edges, labels, [key], n_lookup=self.sizes[key])
