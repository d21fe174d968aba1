"""Tests that city feeds are balanced across write tasks and preserve row order."""

from collections import Counter
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df, settings
from venuerec.jobs.feeds import write_city_feeds
from venuerec.runtime import sizing
from venuerec.runtime.scratch import materialize
from venuerec.sources.inputs import DOCUMENT_FIELDS, SCHEMAS


@pytest.fixture(autouse=True)
def several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "HEAVY_TASK_BYTES", 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def documents(spark, rows: list[tuple]):
    """Create a DataFrame of synthetic restaurant documents from (doc_id, state, city, text) tuples."""

    def build_document(doc_id, state, city, text) -> tuple:
        values = {
            "state": state,
            "city": city,
            "text": text,
            "categories": "Restaurants",
        }
        return doc_id, *map(values.get, DOCUMENT_FIELDS)

    return create_df(
        spark, [build_document(*row) for row in rows], SCHEMAS["index_docs"]
    )


def test_small_cities_with_similar_names_are_distributed_across_tasks(spark, tmp_path):
    cities = [("a", f"hamlet {i}") for i in range(120)]
    cities += [("b", f"town {i % 20}") for i in range(1_480)] + [("c", "capital")] * 400
    df = materialize(
        documents(spark, [(doc_id, *city, "") for doc_id, city in enumerate(cities)])
    )
    files = list(Path(write_city_feeds(df, str(tmp_path)).root).glob("lines/*/part-*"))
    files_per_task = Counter(file.name.split("-")[1] for file in files)
    assert max(files_per_task.values()) < len(files) / 3
    assert sum("capital" in file.parent.name for file in files) > 1


@pytest.mark.parametrize(
    "source", [materialize, lambda df: df], ids=["files", "memory"]
)
def test_feeds_split_across_tasks_preserve_order_duplicates_and_nulls(
    spark, tmp_path, source
):
    blank_locations = [(None, None), ("", " "), (" ", None)]
    blank_city_rows = [
        (doc_id, *blank_locations[doc_id % 3], str(doc_id))
        for doc_id in sorted([*range(-50, 250)] * 2)
    ]
    named_city_rows = [
        (None, "QZ", "Quenmora", ""),
        (300, "qz ", "QUENMORA", None),
        (301, "Qz", " quenmora", 'a\n"b"'),
    ]
    actual_df = write_city_feeds(
        source(documents(spark, (blank_city_rows + named_city_rows)[::-1])),
        str(tmp_path),
    ).contents()
    expected = [
        (*feed_key, line_no, *row[1:])
        for feed_key, rows in {
            ("", ""): blank_city_rows,
            ("qz", "quenmora"): named_city_rows,
        }.items()
        for line_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        actual_df.select("feed_state", "feed_city", "line_no", "state", "city", "text"),
        expected,
    )


def test_empty_input_produces_no_feeds(spark, tmp_path):
    assert write_city_feeds(documents(spark, []), str(tmp_path)).contents().isEmpty()
