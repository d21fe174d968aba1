"""Run a stream in micro-batches so that it can stop at any point without data loss or duplicates.

Spark checkpoints a batch's offsets before the batch runs and commits them after it completes. An
interrupted batch is therefore replayed with the same rows and the same idempotency token, and tables
skip writes whose token they have already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from venuerec import defaults
from venuerec.runtime.scratch import scratch_scope


class Batch(NamedTuple):
    """A micro-batch with an idempotency `token` that is unique to the batch and stable across replays."""

    rows: DataFrame
    number: int
    token: str


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval, in seconds, for a streaming query."""

    progress_path: str
    interval_seconds: float | None = defaults.BATCH_SECONDS

    @classmethod
    def backlog(cls, checkpoint_path: str) -> "Schedule":
        """Create an `availableNow` schedule that processes all available data and then stops."""
        return cls(checkpoint_path, None)

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[Batch], object]
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` for each micro-batch, resuming from the checkpoint."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it distinguishes a restart from a different stream.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(batch_df.sparkSession):
                batch_handler(
                    Batch(batch_df, batch_id, f"{query_id.replace('-', '')}.{batch_id}")
                )

        writer = stream_df.writeStream.foreachBatch(run_batch).option(
            "checkpointLocation", self.progress_path
        )
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        ).start()
