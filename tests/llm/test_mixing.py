from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_text,
    split,
    submit_cases,
    table,
)
from venuerec.llm.mixing import assign_cyclic_weights, mix_sources

SOURCES = ["big"] * 6 + ["Zed", "mid", "mid", "été"]
MAX_DOC_WORDS = 30
ROWS = [
    (n, random_text(n, 1 + n * 7 % MAX_DOC_WORDS), None, SOURCES[n % 10])
    for n in range(600)
]
ROWS += [
    (600, random_text(600, 9), None, "tiny"),
    (601, random_text(601, 8), None, None),
]
WEIGHTS = {"Zed": 1, "big": 2, "mid": 3, "tiny": 1, "été": 2, None: 3}


def run_mix(spark, rows, partitions=3, weights=None, **options):
    docs = documents(spark, rows, partitions)
    schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
    mix = mix_sources(
        docs,
        table(spark, weights, schema) if weights else assign_cyclic_weights(docs),
        **options,
    )
    plan = mix.documents()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert mix.documents().columns == docs.columns
    return mix.report().collect(), mix.documents("words_ahead").collect()


@pytest.fixture(scope="module")
def cases(spark):
    return submit_cases(
        plain=lambda: run_mix(spark, ROWS),
        repartitioned=lambda: run_mix(spark, ROWS[::-1], partitions=7),
        reseeded=lambda: run_mix(spark, ROWS, seed=1),
        chosen=lambda: run_mix(
            spark,
            ROWS,
            weights=[("mid", 1), ("big", 0), ("Zed", None)],
            budget=10**6,
            max_epochs=2,
        ),
        odd=lambda: run_mix(spark, make_edge_case_rows()),
        empty=lambda: run_mix(spark, []),
    )


def expected_targets() -> dict:
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split(text))
    capped = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            WEIGHTS[source] for source in sizes.keys() - capped
        )
        targets = {
            source: capped.get(source, WEIGHTS[source] * words_per_weight)
            for source in sizes
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_targets_redistribute_shortfall_from_small_sources(cases):
    report, _ = cases["plain"].result()
    assert {row.source: row.target for row in report} == pytest.approx(
        expected_targets()
    )


def test_sources_approximate_targets_within_budget(cases):
    report, _ = cases["plain"].result()
    for source, target in expected_targets().items():
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target)
            <= 2 * MAX_DOC_WORDS
        )
    assert 0 <= sum(row.size - row.taken for row in report) < MAX_DOC_WORDS


def test_source_completes_an_epoch_before_repeating(cases):
    copies = defaultdict(set)
    for row in cases["plain"].result()[0]:
        copies[row.source].add(row.copies)
    assert copies["big"] == {0, 1} and copies["tiny"] == {3}
    assert all(max(counts) - min(counts) <= 1 for counts in copies.values())


def test_stream_is_contiguous_and_ordered_by_virtual_finish_time(cases):
    report, stream = cases["plain"].result()
    emitted_words, finish_times = Counter(), []
    for row in sorted(stream, key=lambda row: row.words_ahead):
        assert row.words_ahead == emitted_words.total()
        emitted_words[row.source] += len(split(row.text))
        finish_times.append(emitted_words[row.source] / WEIGHTS[row.source])
    assert finish_times == sorted(finish_times)
    assert Counter(row.doc_id for row in stream) == {
        row.doc_id: row.copies for row in report if row.copies
    }


def test_sampling_depends_on_seed_not_input_order_or_partitioning(cases):
    baseline, repartitioned, reseeded = (
        cases[name].result()[0] for name in ("plain", "repartitioned", "reseeded")
    )
    assert sorted_rows(baseline) == sorted_rows(repartitioned) != sorted_rows(reseeded)


def test_excludes_unweighted_sources_and_caps_others_at_max_epochs(cases):
    for row in cases["chosen"].result()[0]:
        assert (row.copies, row.target) == (
            (2, 2 * row.source_size) if row.source == "mid" else (0, 0)
        )


def test_single_source_emits_edge_case_rows_once_and_drops_blank_texts(cases):
    report, stream = cases["odd"].result()
    sizes = [(doc_id, len(split(text))) for doc_id, text, _, _ in make_edge_case_rows()]
    assert sorted_rows((row.doc_id, row.taken) for row in report) == sorted_rows(sizes)
    assert sorted_rows(row[:4] for row in stream) == sorted_rows(
        row for row in make_edge_case_rows() if split(row[1])
    )
    assert preserves_extra_columns(stream)


def test_empty_input_returns_empty_mix(cases):
    assert cases["empty"].result() == ([], [])
