"""Scratch space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results written here outlive any executor. The space belongs to one application and is
removed when that application ends.
"""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from venuerec.runtime.folders import Folder, get_hadoop_conf

_application_folders: dict[str, str] = {}
_folder_setup_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    In local mode, falls back to Hadoop's `hadoop.tmp.dir` if no checkpoint directory is configured.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return get_hadoop_conf(spark, "hadoop.tmp.dir")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_current_folder(spark)}/{_unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in streaming jobs."""
    parent = Folder(spark, _current_folder(spark))
    name = _unique_name("scope")
    try:
        with _use_scratch_folder(parent.child(name)):
            yield
    finally:
        parent.remove(name)


class RollingScratch:
    """Scratch space for loops in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._parent = Folder(spark, _current_folder(spark))
        self._last: str | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's scratch data."""
        name = _unique_name("generation")
        with _use_scratch_folder(self._parent.child(name)):
            yield
        if self._last:
            self._parent.remove(self._last)
        self._last = name


def materialize(
    rows: DataFrame, label: str = "rows", compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back.

    This truncates lineage like `checkpoint()`, and also gives downstream steps column pruning and accurate size stats.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the named aggregate metrics in the same pass."""
    observation = Observation()
    result = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        label,
    )
    return result, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


def _current_folder(spark: SparkSession) -> str:
    with _folder_setup_lock:
        shared_dir = shared_folder(spark)
        if shared_dir not in _application_folders:
            _application_folders[shared_dir] = Folder(
                spark, shared_dir
            ).create_temporary(_unique_name("venuerec"))
    return _scope_folder.get() or _application_folders[shared_dir]
