"""Helpers for building small test corpora. All words, texts and URLs are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from venuerec.runtime.scratch import materialize

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "doc _doc row key spans fields hits hashes decision count copies bucket start end offset offsets size weight "
    "queue place part copy first fingerprint leader toxic terms a.b"
).split()

MAX_CONCURRENT_CASES = 6


def random_words(seed: object, count: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed: object, count: int, vocabulary: int = 100_000) -> str:
    return " ".join(random_words(seed, count, vocabulary))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def table(
    spark, rows: Iterable[tuple], schema: pa.Schema, partitions: int = 3
) -> DataFrame:
    """Create a Parquet-backed DataFrame from `rows`, filling missing trailing columns with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(partitions))


def documents(spark, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, adding a map column and `CLASHING_COLUMNS`."""
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS} | {
        "notes": F.create_map(F.lit("id"), F.col("doc_id"))
    }
    return table(spark, rows, DOCUMENT_SCHEMA, partitions).withColumns(extra_columns)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \t\n",
        "123 456",
        "Ünï\u00a0cödé 😀",
        random_text("long", 60_000),
        random_text("twice", 70),
    ]
    rows = [(first_id + i, text, None, None) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text("same id", 70), None, None),
        (None, random_text("no id", 70), None, None),
    ]


def preserves_extra_columns(rows: list[Row]) -> bool:
    return all(
        row[name] == name and row.notes == {"id": row.doc_id}
        for row in rows
        for name in CLASHING_COLUMNS
    )


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def submit_cases(**cases: Callable[[], object]) -> dict[str, Future]:
    """Run the cases concurrently, since each leaves most cores idle. Exceptions are raised by `result()`."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {name: pool.submit(case) for name, case in cases.items()}
