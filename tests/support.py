"""Test helpers for running queries under controlled conditions and comparing their results."""

import datetime
import io
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tests.odd_tables import to_arrow_table
from venuerec.operators import ranking
from venuerec.plans import sql
from venuerec.sources.inputs import SCHEMAS, input_path
from venuerec.sources.tables import Table


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]


class Crash(Exception):
    """A failure injected by a test."""


def parametrize_queries(names: Iterable[str]) -> pytest.MarkDecorator:
    """Parametrize a test over the named queries, providing each query's `name` and `result`."""
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in names]
    )


def crash_after_writes(
    monkeypatch: pytest.MonkeyPatch, should_crash: Callable[[str | None], bool]
) -> None:
    """Raise `Crash` right after a table commit if `should_crash(token)` is true. Replays never crash."""
    original_commit = Table._commit

    def commit_and_crash(table, rows, kind, token, write):
        is_replay = table.has(token)
        result = original_commit(table, rows, kind, token, write)
        if not is_replay and should_crash(token):
            raise Crash
        return result

    monkeypatch.setattr(Table, "_commit", commit_and_crash)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame that has size statistics, as a file-based source would."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def rows_produced(spark: SparkSession) -> Iterator[Counter]:
    """Count output rows per plan operator across all queries in the block. The counter is populated on exit."""
    row_counts = Counter()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList(status_store.executionsCount() - 1, 1)
            .head()
            .executionId()
        )

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    yield row_counts
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        values = status_store.executionMetrics(execution_id).mkString("\n")
        counts = dict(re.findall(r"(?m)^(\d+) -> ([\d,]+)$", values))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric_id in re.findall(
                r"number of output rows,(\d+)", node.metrics().toString()
            ):
                row_counts[node.name().strip()] += int(
                    counts.get(metric_id, "0").replace(",", "")
                )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `job` with automatic broadcast joins disabled."""

    def get_total_shuffle_bytes() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
        )

    baseline_bytes = get_total_shuffle_bytes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    return get_total_shuffle_bytes() - baseline_bytes


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on the input tables, expanding shared `${...}` fragments, and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(sql.expand_sql_fragments(statement))
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC).isoformat()
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_top_k_lists(
    entries: Iterable[tuple], scores: Mapping[object, Mapping], tolerance: float = 1e-3
) -> None:
    """Assert that the (key, rank, item, score) entries are the top five of each key's {item: score} candidates."""
    ranked_by_key = defaultdict(list)
    for key, rank, item, score in sorted(entries):
        ranked_by_key[key].append((-score, item))
        assert rank == len(ranked_by_key[key])
    assert set(ranked_by_key) == {
        key for key, candidates in scores.items() if candidates
    }
    for key, ranked in ranked_by_key.items():
        assert ranked == sorted(ranked)
        actual_scores = {item: -negated_score for negated_score, item in ranked}
        assert actual_scores == pytest.approx(
            {item: scores[key][item] for item in actual_scores}, abs=tolerance
        )
        assert list(actual_scores.values()) == pytest.approx(
            sorted(scores[key].values(), reverse=True)[:5], abs=tolerance
        )


def assert_shown_score_is_rescaled(rows: Iterable[Row], group_col: str) -> None:
    top_scores = {row[group_col]: max(0, row.score) for row in rows if row["rank"] == 1}
    for row in rows:
        assert row.shown == pytest.approx(
            row.score * 5 / (1 + top_scores[row[group_col]])
        )


def haversine_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    half_dlat, half_dlon = (math.radians(b - a) / 2 for a, b in zip(start, end))
    cos_lat_product = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                min(
                    1.0,
                    math.sin(half_dlat) ** 2
                    + cos_lat_product * math.sin(half_dlon) ** 2,
                )
            )
        )
    )
