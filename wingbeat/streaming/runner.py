"""Shared helpers for starting streaming queries and accessing their state directories."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wingbeat.sources.versioned import IdempotencyKey, VersionedTable

# Retain each result version for this many more batches so in-progress reads can finish.
RESULT_HISTORY = 8


def get_result_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    """Return the result table that a job updates after each batch."""
    return VersionedTable(spark, f"{state_dir}/result", history=RESULT_HISTORY)


def current_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read a job's result as of its last committed batch. Safe to call while the job runs."""
    return get_result_table(spark, state_dir).read()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, IdempotencyKey], None],
    state_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` every ``interval``, such as ``"1 minute"``.

    If ``interval`` is None, the query processes all available input and stops. On restart, Spark
    replays the unfinished batch with the same ``IdempotencyKey``, so each table can check whether
    it has already committed that batch.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, IdempotencyKey("stream", batch_id)
            )
        )
        .start()
    )


def with_state_partitions(stream: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``stream`` in an isolated session whose queries use ``n_partitions`` state stores.

    Spark keeps one state store per shuffle partition and commits all of them in every batch,
    regardless of state size. The caller's session is not modified.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
