"""Fault injection: crash a stream between a batch's write and its checkpoint commit to verify recovery."""

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from venuerec.streaming.runner import Batch, Schedule


def run_until_crash(
    job: Callable[[Schedule], StreamingQuery], checkpoint_path: str, batches: int
) -> None:
    """Run the job on its backlog and crash it after writing `batches` batches, before the last is checkpointed.

    A job with fewer batches finishes normally. Any failure other than the injected one is re-raised.
    """
    schedule = _CrashingSchedule(checkpoint_path, None, batches)
    try:
        job(schedule).awaitTermination()
    except StreamingQueryException:
        if not schedule.crashed.is_set():
            raise


@dataclass(frozen=True)
class _CrashingSchedule(Schedule):
    batches: int = 1
    crashed: Event = field(default_factory=Event)

    def start(
        self, stream: DataFrame, process_batch: Callable[[Batch], object]
    ) -> StreamingQuery:
        def process_and_crash(batch: Batch) -> None:
            process_batch(batch)
            if batch.number + 1 == self.batches:
                self.crashed.set()
                raise InterruptedError(
                    f"recovery drill: planned stop after batch {batch.number}"
                )

        return super().start(stream, process_and_crash)
