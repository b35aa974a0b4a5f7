"""Partition count must scale with flight volume so that rows per task stay bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wingbeat.operators.connections import aggregate_connections, timetable
from wingbeat.operators.skew import ROWS_PER_TASK_SETTING


def swept(events):
    return aggregate_connections(timetable(events))


@pytest.mark.parametrize("step", [timetable, swept])
def test_partition_size_stays_bounded_as_input_grows(spark, configure, step):
    configure({ROWS_PER_TASK_SETTING: 10_000})

    def get_max_partition_size(n_events):
        events = spark.range(n_events).selectExpr(
            "string(id DIV 4) AS hub",
            "date_add(DATE '2008-03-01', int(id DIV 4 % 30)) AS flight_date",
            "id % 2 = 0 AS arriving",
            "int(id % 4) AS clock",
            "1D AS arr_delay",
        )
        return (
            step(events)
            .groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    n_events = 2_000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(4 * n_events) < 1.5 * get_max_partition_size(n_events)
