"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wingbeat.sources import filesystem

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under the cluster's checkpoint location.

    Configuring a checkpoint directory is optional only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            filesystem.qualified(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wingbeat-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that lasts until the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, path)
    return path


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named SQL aggregates over it in the same pass.

    Metrics are read from the executed plan. An ``Observation`` would wait for a listener event
    that a busy application may drop, and in Spark 4.1 it makes MLlib models unserializable.
    """
    metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    observed = df.observe("found", *metric_exprs)
    checkpointed = checkpoint_df(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("found")
    return checkpointed, json.loads(metrics.json())


def materialize(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, using ``schema`` if given.

    Unlike a checkpoint, the Parquet copy has size statistics and supports column pruning, which
    helps when a large result is reused in several joins.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, for deciding whether to broadcast it."""
    materialized = materialize(df)
    return materialized, materialized.count()
