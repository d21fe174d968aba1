"""Detect benchmark contamination in a training corpus using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.findings import merge_spans, total_span_length, drop_documents
from venuerec.llm.positional_index import PositionalIndex, extract_terms
from venuerec.runtime.scratch import materialize, scratch_path
from venuerec.runtime.sizing import with_computed_once

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return every occurrence of a benchmark n-gram as (item_id, doc, start, end, exact).

    An n-gram is `window` consecutive words of an item's `text`, or all its words if it has fewer. Items with
    null text or no words never match. A match may contain up to `slop` intervening words.
    """
    items = with_computed_once(
        benchmark.select("item_id", "text"),
        "words",
        extract_terms(F.col("text").cast("string")),
    )
    starts_expr = f"sequence(1, greatest(size(words) - {window:d} + 1, 1))"
    ngrams_expr = f"transform({starts_expr}, start -> slice(words, start, {window:d}))"
    ngrams = items.selectExpr("item_id AS label", f"explode({ngrams_expr}) AS terms")
    return index.search(ngrams, slop).withColumnRenamed("label", "item_id")


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return contamination statistics for each indexed row as (doc_id, n_words, spans, n_hit, items).

    `spans` holds the matched word ranges, `n_hit` the number of words they cover, and `items` the sorted,
    distinct ids of the matching benchmark items. Items with a null id count towards `spans` and `n_hit` but
    are not listed. Null and empty texts have zero words. Duplicate rows and rows with a null id are measured
    like any other.
    """
    matches = materialize(
        find_benchmark_matches(index, benchmark, window, slop), "matches"
    )
    items_per_doc = matches.groupBy("doc").agg(
        F.expr("sort_array(collect_set(item_id)) AS items")
    )
    return (
        index.documents()
        .join(merge_spans(matches).join(items_per_doc, "doc"), "doc", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("spans", "items")})
        .select(
            F.col("doc.id").alias("doc_id"),
            "n_words",
            "spans",
            total_span_length("spans").alias("n_hit"),
            "items",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents containing a benchmark n-gram, leaving the rest unchanged. An empty benchmark drops nothing."""
    index = PositionalIndex.build(docs, scratch_path(docs.sparkSession, "index"))
    return drop_documents(docs, find_benchmark_matches(index, benchmark, window, slop))
