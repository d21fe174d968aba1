"""Tests for row numbering, running totals and connected components across partitions."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, settings
from venuerec.operators import components
from venuerec.operators.ranking import (
    with_row_number,
    with_running_aggregate,
    top_overall,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_for_groups_spanning_partitions(spark):
    groups = {
        "large": [f"{n:x}" for n in range(500)],
        "odd": ["", "Z", "a", "é", "￮", "😀"],
        "single": ["x"],
    }
    expected = [
        (group, key, n)
        for group, keys in groups.items()
        for n, key in enumerate(sorted(keys), 1)
    ]
    shuffled_rows = random.Random(1).sample(expected, len(expected))
    df = create_df(spark, [row[:2] for row in shuffled_rows], "kind string, key string")
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(with_row_number(df, ["kind"], ["key"], "number"), expected)


def test_top_overall_returns_all_rows_when_fewer_than_k(spark):
    assert_same_rows(top_overall(spark.range(2), [F.desc("id")], 5), [(1, 1), (0, 2)])


def test_connected_components_merges_long_chains_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    edges = (
        [(n, n + 1) for n in range(300) if n != 149]
        + [(1000, n) for n in range(1001, 1050)]
        + [(2000, 2000)]
    )
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        labels_df = components.connected_components(
            create_df(spark, edges, "a int, b int")
        )
        component_stats_df = (
            labels_df.groupBy("component")
            .agg(F.min("node"), F.max("node"), F.count("*"))
            .drop("component")
        )
        assert_same_rows(
            component_stats_df, [(0, 149, 150), (150, 300, 151), (1000, 1049, 50)]
        )
