from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_text,
    submit_cases,
)
from venuerec.llm.corpus import COPIES_PER_TASK
from venuerec.llm.sharding import fisher_yates, write_shards

ROWS = [(n, random_text(n, 5), "en", "a") for n in range(3003)]
ROWS_WITH_DUPLICATES = ROWS + [(7, "again", None, None)] * (COPIES_PER_TASK + 9)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shards")


@pytest.fixture(scope="module")
def cases(spark, folder):
    def run_sharding(name, rows, shards=8, partitions=3, **options):
        return write_shards(
            documents(spark, rows, partitions), str(folder / name), shards, **options
        ).collect()

    return submit_cases(
        plain=lambda: run_sharding("plain", ROWS),
        repartitioned=lambda: run_sharding("repartitioned", ROWS[::-1], partitions=5),
        reseeded=lambda: run_sharding("reseeded", ROWS, seed=-1, bucket_bytes=1000),
        repeated=lambda: run_sharding("repeated", ROWS_WITH_DUPLICATES),
        odd=lambda: run_sharding("odd", make_edge_case_rows(), shards=16),
        empty=lambda: run_sharding("empty", []),
    )


@pytest.mark.parametrize(
    ("case", "given", "shards"),
    [
        ("plain", ROWS, 8),
        ("reseeded", ROWS, 8),
        ("repeated", ROWS_WITH_DUPLICATES, 8),
        ("odd", make_edge_case_rows(), 16),
        ("empty", [], 8),
    ],
)
def test_preserves_all_rows_in_balanced_shards_with_contiguous_slots(
    cases, case, given, shards
):
    rows = cases[case].result()
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(given)
    assert preserves_extra_columns(rows)
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(given)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def doc_ids_in_shard_order(rows) -> list[int]:
    return [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


def test_shuffle_depends_on_seed_not_input_order_or_partitioning(cases):
    baseline, repartitioned, reseeded = (
        doc_ids_in_shard_order(cases[name].result())
        for name in ("plain", "repartitioned", "reseeded")
    )
    assert baseline == repartitioned != reseeded
    assert abs(np.corrcoef(baseline, range(len(baseline)))[0, 1]) < 0.1


def test_duplicate_rows_are_spread_across_all_shards(cases):
    copies_per_shard = Counter(
        row.shard for row in cases["repeated"].result() if row.text == "again"
    )
    assert len(copies_per_shard) == 8 and max(copies_per_shard.values()) < 1.2 * min(
        copies_per_shard.values()
    )


def test_shard_files_are_sorted_by_slot(cases, folder):
    cases["plain"].result()
    files = sorted((folder / "plain" / "shard=3").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.read_table(file, columns=["slot"])["slot"].to_pylist()
    ]
    assert slots == list(range(len(slots))) and len(slots) >= 375


def test_fisher_yates_samples_permutations_uniformly():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )
