"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table of posting lists. It is partitioned by document: a segment covers a few
megabytes of text, so even the most frequent term has a short posting list. A search reads only the posting
lists of the query terms, routes each phrase to the segments containing its rarest term, and intersects the
lists there, rarest first, each shifted by its term's offset in the phrase.

A term is a run of digits, letters and non-ASCII characters, with A to Z lower-cased.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuerec.llm.batches import (
    to_list_array,
    concat_ranges,
    slice_by_weight,
    rebatch_by_text_size,
    iter_utf8_bytes,
    dictionary_encode_words,
)
from venuerec.llm.corpus import DOC_KEY_TYPE, ascii_lower, select_keyed_texts
from venuerec.operators.joins import lookup_join, tiled_join
from venuerec.runtime.scratch import materialize, materialize_with_metrics

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each row holds one term's delta-encoded positions in one segment. The row with a null term is the
# segment's directory: it lists the documents in order and stores their word counts in `gaps`.
INDEX_SCHEMA = f"segment bigint, term string, count int, gaps array<int>, docs array<{DOC_KEY_TYPE}>"

SEGMENT_BYTES = 6 * 1024 * 1024

# Batch sizes for the phrases searched in a segment and for the candidate positions intersected.
PHRASES_PER_BLOCK = 100_000
CANDIDATE_BATCH_SIZE = 500_000

# Greater than any position in a segment. Concatenated posting lists are spaced four strides apart.
POSITION_STRIDE = 2**31


def extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    table: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every word of every document in one pass without a shuffle, writing to a new directory `path`."""
        select_keyed_texts(docs).mapInArrow(
            _build_index_segments, INDEX_SCHEMA
        ).withColumn(
            "segment", F.expr("shiftleft(bigint(spark_partition_id()), 32) + segment")
        ).write.parquet(
            path, compression="zstd"
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return (doc, n_words) for every indexed row."""
        directories = self.table.where("term IS NULL").selectExpr(
            "inline(arrays_zip(docs, gaps))"
        )
        return directories.selectExpr("docs AS doc", "bigint(gaps) AS n_words")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Search for phrases (label, terms) and return (label, doc, start, end, exact), in word positions.

        A match contains the terms in order, with at most `slop` intervening words in total and no shorter
        match inside it. It is `exact` if there are no intervening words. Empty phrases match nothing.
        """
        phrases, metrics = materialize_with_metrics(
            phrases.select("label", "terms").where("size(terms) > 0").distinct(),
            "phrases",
            count=F.count("*"),
        )
        num_blocks = max(1, math.ceil(metrics["count"] / phrases_per_block))
        phrases = phrases.withColumn(
            "block", F.pmod(F.xxhash64("label", "terms"), F.lit(num_blocks))
        )
        phrase_terms = phrases.withColumn("term", F.explode(F.array_distinct("terms")))
        postings = self.table.where("term IS NOT NULL").drop("docs")
        query_postings = materialize(
            lookup_join(
                postings, phrase_terms.select("term", "block").distinct(), ["term"]
            ),
            "lists",
        )

        frequencies = query_postings.groupBy("block", "term").agg(
            F.sum("count").alias("frequency")
        )
        rarest_terms = (
            lookup_join(phrase_terms, frequencies, ["block", "term"], "left")
            .groupBy("block", "label", "terms")
            .agg(F.expr("min(struct(nvl(frequency, 0), term)).term AS term"))
        )
        probes = tiled_join(
            query_postings.select("segment", "block", "term"),
            rarest_terms,
            ["block", "term"],
        )
        directories = self.table.where("term IS NULL").selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )

        match_schema = StructType.fromDDL(
            f"doc {DOC_KEY_TYPE}, start int, end int, exact boolean"
        )
        schema = StructType([phrases.schema["label"], *match_schema.fields])
        empty_result = to_arrow_schema(schema).empty_table()

        def search_segment(segment: pa.Table, queries: pa.Table) -> pa.Table:
            matches = (
                list(_find_phrase_matches(segment, queries, slop))
                if len(queries)
                else []
            )
            return pa.Table.from_batches(matches) if matches else empty_result

        segments = query_postings.unionByName(
            directories, allowMissingColumns=True
        ).groupBy("segment", "block")
        probes = probes.selectExpr(
            "segment AS asked_segment", "block AS asked_block", "label", "terms"
        )
        return segments.cogroup(
            probes.groupBy("asked_segment", "asked_block")
        ).applyInArrow(search_segment, schema)


def _build_index_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    translation_table = bytes(range(256)).lower()
    translation_table = bytes(
        byte if re.match(TERM_PATTERN, chr(byte)) else ord(" ")
        for byte in translation_table
    )
    for segment_id, batch in enumerate(rebatch_by_text_size(batches, SEGMENT_BYTES)):
        terms, term_ids, word_counts = dictionary_encode_words(
            text.translate(translation_table) for text in iter_utf8_bytes(batch["text"])
        )
        positions = (
            np.sort(
                term_ids.astype(np.int64) * POSITION_STRIDE + np.arange(len(term_ids))
            )
            % POSITION_STRIDE
        )
        counts = np.bincount(term_ids)
        gaps = np.diff(positions, prepend=0)
        list_starts = np.cumsum(counts) - counts
        gaps[list_starts] = positions[list_starts]

        counts = np.append(len(batch), counts).astype(np.int32)
        yield pa.record_batch(
            {
                "segment": np.full(len(counts), segment_id),
                "term": pa.concat_arrays([pa.nulls(1, pa.string()), terms]),
                "count": counts,
                "gaps": to_list_array(
                    np.append(word_counts, gaps).astype(np.int32), counts
                ),
                "docs": to_list_array(
                    batch["doc"], counts * (np.arange(len(counts)) == 0)
                ),
            }
        )


class _Postings:
    """A segment's posting lists, packed into one sorted array so a single binary search can query any list."""

    def __init__(self, gaps: pa.ListArray):
        self.counts = gaps.value_lengths().to_numpy()
        self._firsts = np.cumsum(self.counts) - self.counts
        prefix_sums = np.cumulative_sum(
            gaps.flatten().to_numpy(), dtype=np.int64, include_initial=True
        )
        self._positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._firsts], self.counts
        )
        base_offsets = np.arange(-1, len(gaps) + 1) * 4 * POSITION_STRIDE
        keys = np.repeat(base_offsets[1:-1], self.counts) + self._positions
        self._keys = np.concatenate([base_offsets[:1], keys, base_offsets[-1:]])

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        return self._positions[
            concat_ranges(self._firsts[list_ids], self.counts[list_ids])
        ]

    def after(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base_offsets = list_ids * 4 * POSITION_STRIDE
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base_offsets + positions, "right")]
            - base_offsets,
            POSITION_STRIDE,
        )

    def before(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base_offsets = list_ids * 4 * POSITION_STRIDE
        return np.maximum(
            self._keys[np.searchsorted(self._keys, base_offsets + positions) - 1]
            - base_offsets,
            -POSITION_STRIDE,
        )


def _find_phrase_matches(
    segment: pa.Table, queries: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    directory = segment.filter(pc.field("term").is_null())
    posting_lists = segment.filter(pc.field("term").is_valid())
    docs = directory["docs"][0].values
    word_counts = directory["gaps"][0].values.to_numpy()
    doc_ends = np.cumsum(word_counts)
    postings = _Postings(posting_lists["gaps"].combine_chunks())

    terms = queries["terms"].combine_chunks()
    labels = queries["label"].combine_chunks()
    phrase_lengths = terms.value_lengths().to_numpy()
    flat_list_ids = (
        pc.index_in(terms.flatten(), posting_lists["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    for phrase_length in np.unique(phrase_lengths):
        phrase_ids = np.flatnonzero(phrase_lengths == phrase_length)
        list_ids = flat_list_ids[
            (np.cumsum(phrase_lengths) - phrase_lengths)[phrase_ids, None]
            + np.arange(phrase_length)
        ]
        has_all_terms = (list_ids >= 0).all(axis=1)
        phrase_ids = phrase_ids[has_all_terms]
        list_ids = list_ids[has_all_terms]
        for batch_slice in slice_by_weight(
            postings.counts[list_ids].min(axis=1), CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, first_pos, last_pos = _intersect_postings(
                postings, list_ids[batch_slice], slop
            )
            doc_idx = np.searchsorted(doc_ends, first_pos, "right")
            doc_start = doc_ends[doc_idx] - word_counts[doc_idx]
            matches = {
                "label": labels.take(phrase_ids[batch_slice][phrase_idx]),
                "doc": docs.take(doc_idx),
                "start": (first_pos - doc_start).astype(np.int32),
                "end": (last_pos + 1 - doc_start).astype(np.int32),
                "exact": last_pos + 1 - first_pos == phrase_length,
            }
            yield pa.record_batch(matches).filter(last_pos < doc_ends[doc_idx])


def _intersect_postings(
    postings: _Postings, list_ids: np.ndarray, slop: int
) -> np.ndarray:
    """Return each match's phrase index, first and last position, given one row of posting list ids per phrase."""
    phrase_length = list_ids.shape[1]
    frequency_order = np.argsort(postings.counts[list_ids], axis=1)
    rarest_ids = list_ids[np.arange(len(list_ids)), frequency_order[:, 0]]
    phrase_idx = np.repeat(np.arange(len(list_ids)), postings.counts[rarest_ids])
    positions = postings.positions(rarest_ids)
    for rank in range(1, phrase_length):
        offset = frequency_order[phrase_idx, rank]
        shift = offset - frequency_order[phrase_idx, 0]
        window_start = positions + shift - slop * (shift < 0)
        in_window = (
            postings.after(list_ids[phrase_idx, offset], window_start - 1)
            <= window_start + slop
        )
        phrase_idx = phrase_idx[in_window]
        positions = positions[in_window]

    # Scan forward to the last term, back to the first, then forward again to find the minimal matching span.
    for offset in range(1, phrase_length):
        positions = np.where(
            offset > frequency_order[phrase_idx, 0],
            postings.after(list_ids[phrase_idx, offset], positions),
            positions,
        )
    for offset in reversed(range(phrase_length - 1)):
        positions = postings.before(list_ids[phrase_idx, offset], positions)
    first_pos = positions
    for offset in range(1, phrase_length):
        positions = postings.after(list_ids[phrase_idx, offset], positions)
    return np.unique(
        np.stack([phrase_idx, first_pos, positions])[
            :, positions - first_pos < phrase_length + slop
        ],
        axis=1,
    )
