"""Build MLlib feature vectors without Python UDFs, and cluster them."""

from __future__ import annotations

from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from wingbeat.workspace import materialize


def with_sparse_features(df: DataFrame, size: int, entries_column: str) -> DataFrame:
    """Materialize ``df`` with a sparse ``features`` vector built from ``entries_column``.

    That column is an array of structs of an integer ``axis`` and a ``value``, sorted by axis. The
    entries are written in the Parquet layout of ``VectorUDT`` and read back as vectors.
    """
    vector_fields = f"0Y AS type, {size} AS size, {entries_column}.axis AS indices, {entries_column}.value AS values"
    schema = StructType([*df.schema, StructField("features", VectorUDT())])
    return materialize(
        df.selectExpr("*", f"struct({vector_fields}) AS features"), schema
    )


def build_kmeans(cluster_column: str, **params: Any) -> KMeans:
    """Build a ``KMeans`` with the row solver; the block solver fails below k distinct points."""
    return KMeans(predictionCol=cluster_column, solver="row", **params)
