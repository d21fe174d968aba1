"""Tests for scratch storage, concurrent execution and size checks."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from venuerec.runtime.scratch import (
    RollingScratch,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    shared_folder,
)
from venuerec.runtime.sizing import materialize_unless_scan, ensure_parallelism
from venuerec.runtime.threads import run_concurrently


@pytest.fixture
def configured(spark, tmp_path):
    """Return a new Spark session that uses `tmp_path` as its shared checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_intermediate_results_are_written_to_checkpoint_dir(configured, tmp_path):
    df, metrics = materialize_with_metrics(
        configured.range(5), "numbers", highest=F.max("id")
    )
    assert metrics == {"highest": 4} and df.count() == 5
    assert all(str(tmp_path) in file for file in df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scratch_scope_deletes_only_files_written_by_it_and_its_threads(
    configured, tmp_path
):
    materialize(configured.range(1))
    files_before = parquet_files(tmp_path)
    with scratch_scope(configured):
        run_concurrently(configured, lambda: materialize(configured.range(1)))
        assert parquet_files(tmp_path) > files_before
    assert parquet_files(tmp_path) == files_before


def test_rolling_scratch_retains_only_latest_generation(configured, tmp_path):
    scratch = RollingScratch(configured)
    df = configured.range(1, numPartitions=1)
    for _ in range(3):
        with scratch.next():
            df = materialize(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3 and len(parquet_files(tmp_path)) == 1


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_materializes_shuffled_input_but_not_scans(spark):
    filtered_df = spark.range(9).filter("id > 3")
    assert materialize_unless_scan(filtered_df) is filtered_df
    assert materialize_unless_scan(
        filtered_df.groupBy(F.expr("id % 2 AS odd")).count()
    ).inputFiles()


def test_ensure_parallelism_does_not_repartition_large_input(spark):
    large_df = spark.range(10**12)
    assert ensure_parallelism(large_df) is large_df
