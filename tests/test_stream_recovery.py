"""Streams that crash between their writes end up with what an undisturbed run gives."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Crash,
    assert_same_rows,
    crash_after_writes,
    parametrize_queries,
    sql_rows,
)
from venuerec.plans import sql
from venuerec.streaming.runner import Schedule

STREAMS = [
    name
    for name in sql.get_all_query_sql()
    if name.startswith("stream_") and name != "stream_ingest_restart"
]


@pytest.fixture(scope="module", autouse=True)
def every_stream_crashes_twice():
    """Crash each stream after its second and its third table write, and start it again each time."""
    start, writes = Schedule.start, Counter()

    def is_due(token: str | None) -> bool:
        stream = token.partition(".")[0]
        writes[stream] += 1
        return writes[stream] in (2, 3)

    def start_three_times(schedule, stream, handle):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match=Crash.__name__):
                start(schedule, stream, handle).awaitTermination()
        return start(schedule, stream, handle)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Schedule, "start", start_three_times)
        crash_after_writes(patch, is_due)
        yield


@parametrize_queries(STREAMS)
@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_crashes_between_writes_lose_and_double_nothing(name, data_dir, result):
    assert_same_rows(result.rows, sql_rows(data_dir, sql.get_query_sql(name)))
