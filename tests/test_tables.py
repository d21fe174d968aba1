"""Tests that table writes are atomic and idempotent, and that writers clean up only their own files."""

from unittest.mock import create_autospec

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from venuerec.runtime.folders import Folder
from venuerec.sources.tables import (
    Commit,
    MergingTable,
    Table,
    WatchedTable,
    read_table,
    overwrite_table,
    write_parquet,
)


def test_missing_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path / "none"), "id bigint").read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "none")).read()


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    overwrite_table(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException):
        overwrite_table(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            str(tmp_path),
        )
    assert_same_rows(read_table(spark, str(tmp_path)), spark.range(3))


def test_self_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    table = (
        Table(spark, str(tmp_path)).replace(spark.range(2)).append(spark.range(2, 3))
    )
    snapshot_df = table.read()
    assert_same_rows(
        table.replace(snapshot_df.selectExpr("id * 10 AS id")).read(),
        [(0,), (10,), (20,)],
    )
    assert_same_rows(snapshot_df, spark.range(3))


def test_append_with_same_token_is_idempotent(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(3), "delivery-1")
    assert read_table(spark, str(tmp_path)).count() == 3


def test_cleanup_removes_only_stale_commits_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    Table(spark, str(tmp_path)).replace(spark.range(1), "earlier")
    table = Table(spark, str(tmp_path))
    for token in ("first", "second", "third"):
        table.replace(spark.range(1), token)
    commits = [Commit.parse(path.name) for path in tmp_path.glob("commit=*")]
    assert {commit.token for commit in commits} == {"earlier", "second", "third"}
    other_entries = {path.name for path in tmp_path.glob("[!.]*")} - {
        commit.name for commit in commits
    }
    assert other_entries == {
        "notes.txt",
        "_claims",
        *(commit.folder for commit in commits),
    }


def test_rows_are_visible_only_after_commit_marker_is_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "rename")
    Table(spark, str(tmp_path)).append(spark.range(1), "a@b-1")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            Folder,
            "write_text",
            create_autospec(Folder.write_text, side_effect=OSError),
        )
        Table(spark, str(tmp_path)).append(spark.range(1, 3), "a@b-2")
    assert_same_rows(read_table(spark, str(tmp_path)), spark.range(1))
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(1, 3), "a@b-2")
    assert_same_rows(read_table(spark, str(tmp_path)), spark.range(3))


def test_watched_table_exposes_only_committed_writes_to_streams(spark, tmp_path):
    def write_and_assert_uncommitted(rows, path):
        write_parquet(rows, path)
        assert not list(tmp_path.glob("commit=*"))

    WatchedTable(spark, str(tmp_path)).append(
        spark.range(3), write=write_and_assert_uncommitted
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/commit=*"), spark.range(3))
    assert_same_rows(read_table(spark, str(tmp_path)), spark.range(3))


def test_commit_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    names_spy = create_autospec(Folder.names, side_effect=Folder.names)
    monkeypatch.setattr(Folder, "names", names_spy)
    table = Table(spark, str(tmp_path))
    for token in ("first", "second", "third"):
        table.append(spark.range(1), token)
    assert (table.read().count(), names_spy.call_count) == (3, 1)
    Table(spark, str(tmp_path)).append(spark.range(1))
    assert table.read().count() == 4


def test_detects_concurrent_write_conflict(spark, tmp_path):
    def write_with_conflict(rows, path):
        write_parquet(rows, path)
        overwrite_table(spark.range(7), str(tmp_path))

    with pytest.raises(RuntimeError, match="another writer"):
        Table(spark, str(tmp_path)).replace(spark.range(1), write=write_with_conflict)
    assert read_table(spark, str(tmp_path)).count() == 7


def summed(rows):
    return rows.groupBy("id").agg(F.sum("count").alias("count"))


def test_compacts_small_upserts_without_rewriting_large_commit(spark, tmp_path):
    def open_table():
        return MergingTable(
            spark, str(tmp_path), "id bigint, count bigint", summed, compact_after=4
        )

    (large_commit_dir,) = (
        open_table()
        .upsert(spark.range(100_000).selectExpr("id", "1L AS count"))
        .folders()
    )
    open_table().upsert(spark.range(10_000).selectExpr("id", "1L AS count"))
    for num_upserts in (2, 9):
        table = open_table()
        for _ in range(num_upserts):
            table.upsert(
                spark.range(1, numPartitions=1).selectExpr("id", "1L AS count")
            )
    assert (
        open_table().folders()[0] == large_commit_dir
        and len(open_table().folders()) <= 4
    )
    assert_same_rows(
        open_table().read().groupBy("count").agg(F.count("*")),
        [(1, 90_000), (2, 9_999), (13, 1)],
    )


def test_compaction_preserves_merged_data_and_last_token(spark, tmp_path):
    table = MergingTable(
        spark, str(tmp_path), "id bigint, count bigint", summed, compact_after=2
    )
    for batch_id in (1, 2, 3, 3, 4, 5, 5):
        table.upsert(spark.range(2).selectExpr("id", "1L AS count"), f"batch{batch_id}")
    assert len(table.folders()) <= 2
    assert_same_rows(table.read(), [(0, 5), (1, 5)])
