"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, get_physical_plan, settings
from venuerec.operators.joins import lookup_join, prefilter_by_keys, tiled_join
from venuerec.operators.salting import Salts

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 90 + [None] * 30 + ["missing"] * 30 + list("abcdef")
    return create_df(
        spark, [(key, i % 40) for i, key in enumerate(keys)], "key string, value int"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(2_000_000).selectExpr("if(id % 2 = 0, 0, id % 1000) AS key", "id")
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert (
            max_partition_fraction(
                lookup_join(df, spark.range(1000).toDF("key"), ["key"])
            )
            < 0.25
        )


def test_tiled_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df, right_df = (
        spark.range(9_000).selectExpr("id div 8000 AS key", f"id AS {name}")
        for name in ("a", "b")
    )
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert (
            max_partition_fraction(
                tiled_join(left_df, right_df, ["key"]).filter("(a + b) % 100 = 0")
            )
            < 0.4
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10_000).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(df, spark.range(500).toDF("key"), ["key"])
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            lookup_join(df, spark.range(5_000).toDF("key"), ["key"])
        )


def test_salts_all_hot_keys_regardless_of_cardinality(spark):
    df = spark.range(90_000).selectExpr("id % 30000 AS key")
    assert Salts.estimate(df, ["key"], 2).replicated(df.distinct()).count() == 60_000


def test_salting_rejects_mismatched_key_types_that_hash_differently(spark, skewed):
    with pytest.raises(TypeError):
        Salts.estimate(skewed, ["key"], 10).replicated(spark.range(1).toDF("key"))


def test_lookup_join_rejects_full_outer_join_to_avoid_duplicates(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, ["key"], "full")


def test_prefilter_applies_only_when_batch_is_much_smaller_than_table(spark):
    table_df = spark.range(10_000)
    assert_same_rows(
        prefilter_by_keys(table_df, spark.range(3), ["id"]), spark.range(3)
    )
    assert prefilter_by_keys(table_df, spark.range(5_000), ["id"]) is table_df
