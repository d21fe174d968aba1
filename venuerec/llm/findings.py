"""Join findings, keyed by `doc`, back to their documents.

Most documents have no findings. A bounded-size Bloom filter lets them bypass the join, so only candidate
texts are shuffled, and a shuffle hash join avoids sorting those. The plan is the same for any input size.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuerec.llm.batches import iter_utf8_bytes
from venuerec.llm.bloom import build_bloom_filter
from venuerec.llm.corpus import doc_key, row_key, unique_column_name
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import ensure_parallelism

SPANS_TYPE = "array<struct<start: int, end: int>>"

SpanRemover = Callable[[bytes, list[tuple[int, int]]], bytes]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` might be in `keys` and all other rows, without shuffling it."""
    hits_col = unique_column_name(df, "hits")
    probed = build_bloom_filter(keys.select(key))(df, F.array(key), hits_col)
    return probed.filter(F.size(hits_col) > 0).drop(hits_col), probed.filter(
        F.size(hits_col) == 0
    ).drop(hits_col)


def join_findings(
    texts: DataFrame, findings: DataFrame, key: str, how: str
) -> tuple[DataFrame, DataFrame]:
    """Join Bloom filter candidates to `findings`, returning the join result and the rows that bypassed it."""
    findings = materialize(findings, "findings")
    candidates, unmatched = split_by_bloom_filter(texts, findings, key)
    return candidates.join(findings.hint("shuffle_hash"), key, how), unmatched


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remover: SpanRemover,
    unit_regex: str,
    count_col: str,
) -> DataFrame:
    """Replace `text` with `remover(text, merged spans)` in documents that have (doc, start, end) rows in `spans`.

    Span offsets are measured in matches of `unit_regex`. Adds `count_col` (the match count in the original
    text), `removed` (the merged spans) and `n_removed` (their total length).
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        offsets = (
            [(span["start"], span["end"]) for span in doc_spans or []]
            for doc_spans in removed.to_pylist()
        )
        return pa.array(
            map(remover, iter_utf8_bytes(texts), offsets), pa.binary()
        ).view(pa.string())

    key = unique_column_name(docs, "doc")
    text = F.col("text").cast("string")
    keyed = ensure_parallelism(docs).drop("removed").withColumn(key, doc_key())
    joined, unmatched = join_findings(
        keyed, merge_spans(spans).toDF(key, "removed"), key, "left"
    )
    count_exprs = {
        count_col: F.coalesce(F.regexp_count(text, F.lit(unit_regex)), F.lit(0)).cast(
            "bigint"
        )
    }
    edited = joined.withColumns(
        count_exprs
        | {"text": F.when(text.isNotNull(), remove_spans_udf(text, "removed"))}
    )
    return (
        unmatched.withColumns(count_exprs)
        .unionByName(edited, allowMissingColumns=True)
        .withColumn("removed", F.coalesce("removed", F.array().cast(SPANS_TYPE)))
        .withColumn("n_removed", total_span_length("removed"))
        .drop(key)
    )


def drop_documents(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the `doc` column of `to_drop`."""
    key = unique_column_name(docs, "doc")
    keys = to_drop.select(F.col("doc").alias(key)).distinct()
    return DataFrame.unionByName(
        *join_findings(docs.withColumn(key, doc_key()), keys, key, "anti")
    ).drop(key)


def deduplicate_by_doc_key(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row per document key, shuffling only candidate duplicates.

    `duplicate_keys` must list every duplicated key in its `doc` column. When rows share an id and text but
    differ in other columns, a hash of the whole row breaks the tie.
    """
    key = unique_column_name(docs, "doc")
    keys = materialize(duplicate_keys.select(F.col("doc").alias(key)), "repeated")
    if keys.isEmpty():
        return docs
    candidates, unmatched = split_by_bloom_filter(
        docs.withColumn(key, doc_key()), keys, key
    )
    deduplicated = (
        candidates.groupBy(key)
        .agg(F.min_by(F.struct("*"), row_key(docs)).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(unmatched).drop(key)


def total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (doc, start, end) rows into (doc, spans), with each array sorted.

    Identical spans are deduplicated map-side, so duplicates of a row add no shuffle data within a task.
    """
    distinct_spans = spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        distinct_spans.select("doc", F.inline("spans"))
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("start"))).over(doc_window)
        )
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )
