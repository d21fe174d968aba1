"""A row duplicated many thousands of times must not cause task skew or make other rows costlier to process."""

from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    random_text,
)
from venuerec.llm.corpus import COPIES_PER_TASK, doc_key
from venuerec.llm.findings import (
    merge_spans,
    deduplicate_by_doc_key,
    split_by_bloom_filter,
)
from venuerec.llm.mixing import assign_cyclic_weights, mix_sources

COPIES = 10 * COPIES_PER_TASK


def test_mix_shuffles_duplicates_independently_and_spreads_them_across_tasks(spark):
    docs = documents(
        spark, [(max(doc_id, 0), "word") for doc_id in range(1 - COPIES, COPIES + 1)]
    )
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs), budget=COPIES).documents(
        "ahead"
    )
    rows = mixed_df.select(
        "doc_id", "ahead", F.spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(rows.ahead) == list(range(COPIES))
    duplicates = rows[rows.doc_id == 0]
    assert (duplicates.ahead // 1024).value_counts().between(
        412, 612
    ).sum() == COPIES // 1024
    assert duplicates.task.value_counts().max() < 0.6 * len(duplicates)


def test_merges_duplicate_and_adjacent_spans(spark):
    spans = spark.range(COPIES).selectExpr(
        "1 AS doc", "stack(4, 7, 9, 0, 3, 1, 2, 3, 5) AS (start, end)"
    )
    assert merge_spans(spans).collect() == [(1, [(0, 5), (7, 9)])]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(COPIES)
    candidate_ids, unmatched_ids = (
        set(split_df.toPandas().id)
        for split_df in split_by_bloom_filter(df, df.where("id % 100 = 0"), "id")
    )
    assert (
        candidate_ids >= set(range(0, COPIES, 100))
        and len(candidate_ids) < 0.02 * COPIES
    )
    assert unmatched_ids == set(range(COPIES)) - candidate_ids


def test_deduplicate_by_doc_key_is_independent_of_row_order(spark):
    unique_rows = [(n, random_text(n, 5), "en", "a") for n in range(50)]
    rows = unique_rows + [
        (doc_id, "again", None, f"source {n}") for doc_id in (7, None) for n in range(9)
    ]

    def run_dedup(input_rows, partitions):
        docs = documents(spark, input_rows, partitions)
        return deduplicate_by_doc_key(
            docs, docs.groupBy(doc_key().alias("doc")).count().where("count > 1")
        ).collect()

    deduplicated = run_dedup(rows, 1)
    assert sorted_rows(row[:2] for row in deduplicated) == sorted_rows(
        {row[:2] for row in rows}
    )
    assert sorted_rows(deduplicated) == sorted_rows(run_dedup(rows[::-1], 5))
    assert preserves_extra_columns(deduplicated)
