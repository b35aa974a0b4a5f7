from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from wingbeat.operators import skew

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, n_rows, id_col):
    """Create a DataFrame where a third of the keys are 0 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(n_rows, numPartitions=4).selectExpr(key_expr, f"id AS {id_col}")


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    facts = create_skewed_df(spark, 300, "fact")
    lookup = spark.range(200).selectExpr("id DIV 2 AS key", "id AS detail")
    joined = skew.lookup_join(facts, lookup, ["key"], how)
    assert rows(joined) == rows(facts.join(lookup, "key", how))


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    facts = create_skewed_df(spark, 6000, "fact")
    lookup = spark.range(6000).toDF("key")
    assert max_partition_fraction(facts.join(lookup, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(skew.lookup_join(facts, lookup, ["key"], "left")) < 0.1
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    duplicates = spark.range(3200, numPartitions=32).selectExpr("id DIV 5000 AS key")
    assert (
        max_partition_fraction(
            skew.lookup_join(duplicates, spark.range(5).toDF("key"), ["key"])
        )
        < 0.25
    )


@pytest.mark.parametrize("broadcast_below", [-1, "10MB"])
@pytest.mark.parametrize(("n_left", "n_right"), [(600, 120), (120, 600)])
def test_skew_join_matches_standard_join_and_balances_partitions(
    spark, configure, broadcast_below, n_left, n_right
):
    configure(
        {
            skew.ROWS_PER_TASK_SETTING: 25,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_below,
        }
    )
    left = create_skewed_df(spark, n_left, "left_id")
    right = create_skewed_df(spark, n_right, "right_id")
    joined = skew.skew_join(left, right, ["key"])
    assert rows(joined) == rows(left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.15


def test_hot_keys_beyond_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", 2)
    df = spark.range(200).selectExpr("id % 10 AS key")
    assert skew.skew_join(df, df, ["key"]).count() == 10 * 20 * 20


def test_broadcast_if_small_respects_row_threshold(spark, configure):
    configure({skew.ROWS_PER_TASK_SETTING: 800})
    df = spark.range(10)
    assert skew.broadcast_if_small(df, 101) is df
    assert skew.broadcast_if_small(df, 100) is not df
