"""Tests for the side effects of streaming jobs: published messages, stored state and metrics."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.support import Crash, assert_same_rows, crash_after_writes
from venuerec.sources.inputs import DOCUMENT_FIELDS, load
from venuerec.sources.tables import resolve_current_paths
from venuerec.sources.topics import FolderBroker, to_broker_records
from venuerec.streaming.chain import StreamingPipeline
from venuerec.streaming.ingest import RawIndex, ingest
from venuerec.streaming.live_tables import CurrentBusinesses
from venuerec.streaming.publish import publish_lines
from venuerec.streaming.runner import Schedule


@pytest.fixture
def backlog(tmp_path):
    return Schedule.backlog(str(tmp_path / "progress"))


def test_pipeline_recovers_from_crash_in_any_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = load(spark, odd_dir, "dump_lines")
    expected_df = StreamingPipeline(spark, str(tmp_path / "calm")).run(lines)
    pipeline = StreamingPipeline(spark, str(tmp_path / "crashing"))
    crash_points = (3, 4, 5, 6, 7, 9)
    write_counter = itertools.count(1)
    crash_after_writes(monkeypatch, lambda token: next(write_counter) in crash_points)
    for _ in crash_points:
        with pytest.raises((Crash, StreamingQueryException)):
            pipeline.run(lines)
    assert_same_rows(pipeline.run(lines), expected_df)
    baseline_df, recovered_df = (
        RawIndex(spark, str(tmp_path / run / "index")).documents.read()
        for run in ("calm", "crashing")
    )
    assert_same_rows(
        recovered_df.select(*DOCUMENT_FIELDS), baseline_df.select(*DOCUMENT_FIELDS)
    )


def create_numbered_lines(spark, count: int, prefix: str = ""):
    return (
        spark.range(count)
        .repartition(3)
        .selectExpr("id AS line_id", "'t' AS dataset", f"'{prefix}' || id AS line")
    )


def test_publish_respects_rate_limit_and_order(spark, tmp_path, backlog):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    publish_lines(
        create_numbered_lines(spark, 10), broker, 4, backlog
    ).awaitTermination()
    batches = (
        spark.read.parquet(path).collect()
        for path in resolve_current_paths(spark, str(tmp_path / "topics"))
    )
    assert [sorted(int(row.value) for row in batch) for batch in batches] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
    assert_same_rows(
        broker.contents(), [("t", None, f"{number}\n") for number in range(10)]
    )


def test_rerun_publishes_new_lines_and_changed_sources_without_duplicates(
    spark, tmp_path, backlog
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    index = RawIndex(spark, str(tmp_path / "index"))
    for count, prefix in ((5, ""), (9, ""), (9, ""), (2, "new ")):
        publish_lines(
            create_numbered_lines(spark, count, prefix), broker, 3, backlog
        ).awaitTermination()
    ingest(
        broker.subscribe("t"), index, Schedule.backlog(str(tmp_path / "ingesting"))
    ).awaitTermination()
    payloads = [
        row.payload for row in index.quarantine.read().orderBy("message_id").collect()
    ]
    assert payloads == [f"{line}\n" for line in (*range(9), "new 0", "new 1")]


def test_running_consumer_ingests_new_messages(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    index = RawIndex(spark, str(tmp_path / "index"))
    query = ingest(
        broker.subscribe("t"),
        index,
        Schedule(str(tmp_path / "progress"), interval_seconds=0.1),
    )
    try:
        for token, topic, line in (
            ("1", "t", '{"name": "Oak"}'),
            ("2", "other", "{}"),
            ("3", "t", "not json"),
        ):
            broker.send(
                to_broker_records(spark.range(1), F.lit(topic), F.lit(line)), token
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(index.documents.read().select("name"), [("Oak",)])
    assert_same_rows(
        index.quarantine.read().select("payload", "reason"), [("not json\n", "broken")]
    )
