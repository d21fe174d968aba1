"""Tests for the corpus queries and pipeline on the sample tables."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    split,
    submit_cases,
)
from venuerec.llm import queries, sql
from venuerec.llm.corpus import load
from venuerec.runtime.scratch import materialize

REFERENCE_SQL = {
    "passage_dedup": sql.PASSAGE_DEDUP,
    "nearest_vectors": sql.NEAREST_VECTORS,
    "benchmark_overlap": sql.BENCHMARK_OVERLAP,
    "url_verdicts": sql.URL_VERDICTS,
}
QUERIES_WITHOUT_SQL = (
    "line_dedup",
    "toxicity_scores",
    "source_mix",
    "shuffled_shards",
    "document_languages",
    "near_duplicates",
)


@pytest.fixture(scope="module")
def sample(data_dirs) -> str:
    return data_dirs["given"]


@pytest.fixture(scope="module")
def docs(sample) -> dict[int, dict]:
    return {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def exported(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("export") / "shards")


@pytest.fixture(scope="module")
def cases(spark, sample, exported):
    def collect_stage_outputs(df):
        stage_outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            input_columns = df.columns
            df = materialize(stage(spark, df, sample))
            assert df.drop("shard", "slot").columns == input_columns
            stage_outputs[name] = df.collect()
        return stage_outputs

    def run_query(name):
        return getattr(queries, name)(spark, sample).collect()

    return submit_cases(
        stages=lambda: collect_stage_outputs(load(spark, sample, "documents")),
        pipeline=lambda: corpus_pipeline.run(spark, sample).collect(),
        export=lambda: corpus_pipeline.export(spark, sample, exported),
        odd_stages=lambda: collect_stage_outputs(
            documents(spark, [(*row[:2], "ww") for row in make_edge_case_rows()])
        ),
        empty_stages=lambda: collect_stage_outputs(documents(spark, [])),
        **{
            name: partial(run_query, name)
            for name in (*QUERIES_WITHOUT_SQL, *REFERENCE_SQL)
        },
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(cases, sample, name):
    with duckdb.connect() as conn:
        for view in ("documents", "embeddings", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {view} AS FROM '{sample}/{view}.parquet'")
        expected = conn.sql(REFERENCE_SQL[name])
        actual = cases[name].result()
        assert list(actual[0].asDict()) == expected.columns
        assert sorted_rows(actual) == sorted_rows(expected.fetchall())


def test_source_mix_meets_targets(cases, docs):
    rows = cases["source_mix"].result()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split(doc["text"])) for doc_id, doc in docs.items()
    }
    for source, target in {row.source: row.target for row in rows}.items():
        assert abs(
            sum(row.taken for row in rows if row.source == source) - target
        ) < max(row.size for row in rows)


def test_shards_contain_every_document(cases, docs):
    rows = cases["shuffled_shards"].result()
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(8), len(docs) // 8)


def test_language_id_accuracy_on_held_out_documents(cases, docs):
    held_out = [row for row in cases["document_languages"].result() if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    correct = [
        row
        for row in held_out
        if row.lang_pred == docs[row.doc_id]["lang"] and not row.rejected
    ]
    assert len(correct) > 0.97 * len(held_out)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(cases, sample):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    held_out = [
        row
        for row in cases["toxicity_scores"].result()
        if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    )


def test_line_dedup_keeps_each_line_exactly_once(cases, docs):
    def count_lines(texts):
        return Counter(
            line.strip()
            for text in texts
            for line in text.encode().split(b"\n")
            if line.strip()
        )

    before = count_lines(doc["text"] for doc in docs.values())
    after = count_lines(row.text for row in cases["line_dedup"].result())
    assert after.keys() == before.keys() and after.total() < before.total()
    assert set(after.values()) == {1}


def test_each_stage_processes_previous_stage_output(cases, docs):
    identified, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows)
        for rows in cases["stages"].result().values()
    )
    assert len(identified) > 0.97 * len(docs)
    components = {
        row.doc_id: row.component_id for row in cases["near_duplicates"].result()
    }
    assert sorted(components[doc_id] for doc_id in deduplicated) == sorted(
        {components[doc_id] for doc_id in identified}
    )
    contaminated = {
        row.doc_id for row in cases["benchmark_overlap"].result() if row.contaminated
    }
    assert (
        decontaminated.keys()
        == deduplicated.keys() - contaminated
        != deduplicated.keys()
    )
    assert mixed.keys() < decontaminated.keys() and 1 < max(mixed.values()) <= 3
    assert sharded == mixed


def test_pipeline_matches_running_stages_individually(cases):
    assert sorted_rows(cases["pipeline"].result()) == sorted_rows(
        cases["stages"].result()["sharding"]
    )


def test_export_writes_shards_and_returns_stage_row_counts(
    spark, cases, docs, exported
):
    stage_outputs = cases["stages"].result()
    assert cases["export"].result() == {"documents": len(docs)} | {
        name: len(rows) for name, rows in stage_outputs.items()
    }
    exported_df = spark.read.parquet(exported).select(
        *stage_outputs["sharding"][0].asDict()
    )
    assert sorted_rows(exported_df.collect()) == sorted_rows(stage_outputs["sharding"])


def test_stages_handle_edge_case_rows_and_empty_input(cases):
    rows = cases["odd_stages"].result()["sharding"]
    assert preserves_extra_columns(rows)
    assert Counter(row.doc_id for row in rows if row.doc_id != 9005) == {
        9004: 1,
        9006: 2,
        None: 1,
    }
    assert not any(cases["empty_stages"].result().values())
