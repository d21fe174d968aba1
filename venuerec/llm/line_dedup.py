"""Line-level deduplication: remove later occurrences of repeated runs of lines using a corpus-wide suffix array.

Lines are trimmed before comparison, and blank lines are skipped. A line's `opening` is the number of lines a
run starting there needs to meet the length thresholds. Each suffix's longest common prefix with any earlier
suffix is removed if it spans at least `opening` lines.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuerec.llm.batches import rebatch_by_text_size, iter_utf8_bytes
from venuerec.llm.corpus import DOC_KEY_TYPE, select_keyed_texts
from venuerec.llm.findings import remove_spans
from venuerec.llm.previous_factors import previous_factors
from venuerec.llm.suffix_array import suffix_array
from venuerec.runtime.scratch import materialize

NON_BLANK_LINE_PATTERN = r"[^\x20\x09-\x0D][^\n]*"

MIN_LINES = 1

# Boilerplate can be of any length, so every repeated line counts unless the caller asks for longer runs.
MIN_BYTES = 1


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Find the maximal runs of at least `min_lines` lines and `min_bytes` bytes that have an earlier occurrence.

    Returns (doc, start, end, source_id, source_start), with zero-based offsets in non-blank lines. Occurrences
    are ordered by document id, then by position within the document. Runs never cross document boundaries.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hash_lines = partial(_hash_lines, min_lines=min_lines, min_bytes=min_bytes)
    texts = select_keyed_texts(docs.filter(F.isnotnull("doc_id")))
    lines = texts.mapInArrow(
        hash_lines,
        f"doc {DOC_KEY_TYPE}, lines array<struct<symbol: binary, opening: int>>",
    )
    lines = lines.dropDuplicates(["doc"]).select(
        "doc", F.posexplode("lines").alias("position", "line")
    )
    suffixes = suffix_array(
        materialize(lines.select("doc", "position", "line.*"), "lines")
    )
    runs = previous_factors(suffixes)
    max_previous_end = F.max("end").over(
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("reached", max_previous_end)
        .filter("end > nvl(reached, 0)")
        .drop("reached")
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the runs returned by `find_repeated_runs` from `text`, including blank lines inside them.

    Adds `n_lines`, `n_removed` and the `removed` spans, all measured in non-blank lines. At least one
    occurrence of every distinct line is retained. Null and empty texts are unchanged. Rows with the same id
    and text are one document and get the same result; other rows sharing an id are ordered by text hash.
    Rows with a null id are neither modified nor used as match sources.
    """
    return remove_spans(
        docs,
        find_repeated_runs(docs, min_lines, min_bytes),
        _remove_line_spans,
        NON_BLANK_LINE_PATTERN,
        "n_lines",
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_lines: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compute each non-blank line's 128-bit hash and the minimum length, in lines, of a run starting there."""

    def encode_lines(text: bytes) -> list[tuple[bytes, int]]:
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        byte_offsets = list(accumulate(map(len, lines), initial=0))
        return [
            (
                xxhash.xxh3_128_digest(line),
                max(
                    min_lines,
                    bisect_left(byte_offsets, byte_offsets[i] + min_bytes) - i,
                ),
            )
            for i, line in enumerate(lines)
        ]

    lines_type = pa.list_(pa.struct({"symbol": pa.binary(), "opening": pa.int32()}))
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "lines": pa.array(
                    map(encode_lines, iter_utf8_bytes(batch["text"])), lines_type
                ),
            }
        )


def _remove_line_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    lines = text.split(b"\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    for start, end in reversed(spans):
        del lines[non_blank_indices[start] : non_blank_indices[end - 1] + 1]
    return b"\n".join(lines)
