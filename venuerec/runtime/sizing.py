"""DataFrame size estimates from query plan statistics, without running a job.

These are the estimates that `explain("cost")` prints. PySpark has no API for them, so they are read
from the underlying JVM DataFrame. That access is confined to this module.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.runtime.scratch import materialize

# Minimum compressed input per task; below this, task overhead outweighs the extra parallelism.
MIN_TASK_BYTES = 128 * 1024

# Compressed input size that takes one task a few seconds to process in a many-to-many operation.
HEAVY_TASK_BYTES = 4 * 1024 * 1024

# Plan nodes that are cheaper to recompute than to materialize.
NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "Union")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative forbids broadcasts."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Spark overestimates joins and filters."""
    return _estimated_bytes(
        rows._jdf.queryExecution().optimizedPlan()
    ) <= get_broadcast_threshold(rows.sparkSession)


def scanned_bytes(rows: DataFrame) -> int:
    """Return the estimated total size of the DataFrame's sources in bytes."""
    return sum(
        map(
            _estimated_bytes,
            _seq_to_list(rows._jdf.queryExecution().analyzed().collectLeaves()),
        )
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total source size is within the broadcast threshold, so that skew is not a concern."""
    return scanned_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame for cheap reuse, unless its plan has only scans and narrow transformations."""
    return (
        rows
        if _is_narrow(rows._jdf.queryExecution().optimizedPlan())
        else materialize(rows)
    )


def task_count(*inputs: DataFrame) -> int:
    """Return the partition count for a compute-heavy shuffle that must not be coalesced by size.

    Uses at least one partition per core, scaling with input size up to `spark.sql.shuffle.partitions`.
    """
    spark = inputs[0].sparkSession
    input_bytes = sum(map(scanned_bytes, inputs))
    target_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        input_bytes // HEAVY_TASK_BYTES,
    )
    return max(target_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(
    rows: DataFrame, min_task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Repartition an input before expensive per-row work if it has too few splits to use the available cores.

    Large inputs are returned unchanged, without a shuffle.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = scanned_bytes(rows)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_partitions = min(num_cores, math.ceil(input_bytes / min_task_bytes))
    if input_bytes >= num_cores * split_bytes or num_partitions <= max(
        1, len(rows.inputFiles())
    ):
        return rows
    return rows.repartition(num_partitions)


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that the optimizer does not inline it into later filters."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _estimated_bytes(step) -> int:
    return int(str(step.stats().sizeInBytes()))


def _is_narrow(step) -> bool:
    children = _seq_to_list(step.children())
    return not children or (
        step.nodeName() in NARROW_PLAN_NODES and all(map(_is_narrow, children))
    )


def _seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
