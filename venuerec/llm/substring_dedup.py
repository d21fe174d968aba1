"""Exact substring deduplication against earlier documents, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so shards are partitioned by
content. The anchor of a word window is the minimum hash of its word n-grams (winnowing; Schleimer,
Wilkerson and Aiken, 2003), and consecutive windows with the same anchor form a passage. Identical windows
have identical anchors, so a passage only needs to be checked in its anchor's shard, and can be skipped if
its anchor occurs in only one document.

Each shard indexes its passages and then queries the index with them. Their matching statistics against
earlier documents give the duplicate spans that are at least one window long. Identical passages are indexed
once, and queried once for their first document and once for all later ones.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.batches import (
    concat_ranges,
    rebatch_by_text_size,
    iter_utf8_bytes,
    rebatch_by_key,
    dictionary_encode_words,
)
from venuerec.llm.corpus import WORD, select_keyed_texts
from venuerec.llm.findings import remove_spans, join_findings
from venuerec.llm.fm_index import FMIndex
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import task_count, with_computed_once

WINDOW_WORDS = 50

# Approximate number of words per index.
SHARD_WORDS = 400_000

# Maximum distinct passages per anchor. Above this, the anchor is a hot key and each window becomes its own anchor.
MAX_VARIANTS = 128

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed` and `removed`, the removed word positions. Words are compared verbatim, always
    against the original input rather than the deduplicated text. Whitespace following a removed span is also
    removed; everything else is preserved. Texts that are null, empty or shorter than a window are unchanged.
    Repeats within a document are kept, as are repeats between rows with the same id, since neither is
    earlier. Rows with a null id are passed through and excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_keyed_texts(docs.filter(F.isnotnull("doc_id")))
    repeated_spans = _find_repeated_spans(
        texts, window, max(1, window // 3), max_variants
    )
    return remove_spans(docs, repeated_spans, _remove_word_spans, WORD, "n_words")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_words: int, max_variants: int
) -> DataFrame:
    """Return possibly overlapping word spans (doc, start, end) that together cover all repeated windows."""
    passages = _find_shared_passages(texts, window, anchor_words)
    variants = passages.groupBy("anchor", "content").agg(
        F.expr("min(struct(doc, offset, length)) AS first"),
        F.expr("max(doc.id) AS last_id"),
    )
    variants = materialize(variants, "variants")
    hot_anchors, metrics = materialize_with_metrics(
        variants.groupBy("anchor").count().filter(F.col("count") > max_variants),
        "crowded",
        anchors=F.count("*"),
    )
    variants = lookup_join(variants, hot_anchors, ["anchor"], "left").selectExpr(
        "first.*",
        "content",
        "last_id",
        "count IS NOT NULL AS crowded",
        "if(count IS NULL, anchor, xxhash64(content)) AS shard",
    )
    variants = materialize(_with_passage_text(variants, texts), "passages")

    spans = (
        variants.repartition(task_count(variants), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_search_shards, window=window),
            "content binary, first_id bigint, later boolean, start int, end int",
        )
    )
    if metrics["anchors"] and anchor_words < window:
        # Passages with a hot anchor were spread across shards, so compare them with each other in a second pass.
        hot_passages = variants.filter("crowded").selectExpr(
            "struct(first_id AS id, content) AS doc", "text"
        )
        hot_spans = materialize(
            _find_repeated_spans(hot_passages, window, window, max_variants), "repeats"
        )
        spans = spans.union(
            hot_spans.selectExpr("doc.content", "doc.id", "false", "start", "end")
        )
    matches = lookup_join(passages, spans, ["content"]).filter(
        "later = (doc.id > first_id)"
    )
    return matches.selectExpr("doc", "offset + start AS start", "offset + end AS end")


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return (doc, offset, length, anchor, content) for passages whose anchor is shared by multiple document ids."""
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, offset int, length int, anchor bigint, content binary"
    extract_fn = partial(_extract_passages, window=window, anchor_words=anchor_words)
    passages = materialize(texts.mapInArrow(extract_fn, schema), "anchors")
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(F.expr("min(doc.id) < max(doc.id) AS shared"))
        .filter("shared")
    )
    return materialize(
        lookup_join(passages, shared_anchors.select("anchor"), ["anchor"], "semi"),
        "shared",
    )


def _with_passage_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each passage's `text` from its first document."""
    passage_list = F.collect_list(
        F.struct("offset", "length", "content", "last_id", "crowded", "shard")
    ).alias("wanted")
    source_docs, _ = join_findings(
        texts, variants.groupBy("doc").agg(passage_list), "doc", "inner"
    )
    return (
        with_computed_once(
            source_docs, "words", F.regexp_extract_all("text", F.lit(WORD), 0)
        )
        .selectExpr("doc.id AS first_id", "words", "inline(wanted)")
        .withColumn("text", F.expr("array_join(slice(words, offset + 1, length), ' ')"))
        .drop("words", "offset", "length")
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    ngrams_per_window = window - anchor_words + 1
    for batch in rebatch_by_text_size(batches):
        vocabulary, codes, word_counts = dictionary_encode_words(
            iter_utf8_bytes(batch["text"])
        )
        window_counts = np.maximum(word_counts - window + 1, 0)
        if not window_counts.any():
            continue
        word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary.view(pa.binary()).to_pylist()),
            np.uint64,
        )[codes]
        ngram_hashes = _rolling_reduce(
            word_hashes,
            anchor_words,
            lambda left, right: (left ^ left >> 29) * np.uint64(HASH_MULTIPLIER)
            + right,
        )
        starts = concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)
        offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
        anchors = _rolling_reduce(ngram_hashes, ngrams_per_window, np.minimum)[starts]

        # Repetitive text can keep the same anchor indefinitely, so also cap passages at `ngrams_per_window` windows.
        window_ids = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where((offsets == 0) | (anchors != np.roll(anchors, 1)), window_ids, 0)
        )
        first_windows = np.flatnonzero(
            (window_ids - run_starts) % ngrams_per_window == 0
        )
        lengths = np.diff(first_windows, append=len(starts)) + window - 1
        spans = zip(
            starts[first_windows].tolist(), (starts[first_windows] + lengths).tolist()
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(
                    np.repeat(np.arange(len(batch)), window_counts)[first_windows]
                ),
                "offset": offsets[first_windows].astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "content": [
                    xxhash.xxh3_128_digest(word_hashes[start:end])
                    for start, end in spans
                ],
            }
        )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the range each result covers."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "shard", max(1, SHARD_WORDS // (2 * window))):
        _, codes, lengths = dictionary_encode_words(iter_utf8_bytes(shard["text"]))
        first_ids = shard["first_id"].to_numpy()
        last_ids = shard["last_id"].to_numpy()
        unique_ids, doc_ranks = np.unique(first_ids, return_inverse=True)
        index = FMIndex(codes + 1, lengths, doc_ranks)

        duplicated_rows = np.flatnonzero(last_ids > first_ids)
        query_rows = np.append(np.arange(len(shard)), duplicated_rows)
        query_ranks = np.append(
            doc_ranks, np.searchsorted(unique_ids, last_ids[duplicated_rows])
        )
        starts = (np.cumsum(lengths) - lengths)[query_rows]
        lengths = lengths[query_rows]
        match_lengths = index.matching_statistics(
            codes[concat_ranges(starts, lengths)] + 1, lengths, query_ranks
        )

        # A match that is a suffix of the previous match is redundant.
        is_maximal = (match_lengths >= window) & (
            match_lengths >= np.roll(match_lengths, 1)
        )
        query_ids = np.repeat(np.arange(len(query_rows)), lengths)[is_maximal]
        offsets = concat_ranges(np.zeros_like(lengths), lengths)[is_maximal].astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "content": shard["content"].take(query_rows[query_ids]),
                "first_id": first_ids[query_rows[query_ids]],
                "later": query_ids >= len(shard),
                "start": offsets,
                "end": offsets + match_lengths[is_maximal],
            }
        )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
