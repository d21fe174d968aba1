"""Compute each suffix's longest previous factor: its longest common prefix (LCP) with any earlier suffix.

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest. A suffix's longest
previous match is in the innermost interval in which it is not the earliest member in corpus order.

The array is processed in bounded-size blocks, regardless of interval size. Each block receives as context one
summary of all preceding slots and one of all following slots: the few suffixes that can be its match sources.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.corpus import DOC_KEY_TYPE

BLOCK_SLOTS = 250_000

FACTOR_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, start int, end int, source_id bigint, source_start int"
)


def previous_factors(suffixes: DataFrame, block_slots: int = BLOCK_SLOTS) -> DataFrame:
    """Find the longest previous factor at each (slot, doc, position, lcp), if at least `opening` symbols long.

    Returns (doc, start, end, source_id, source_start). The source is the first occurrence of the whole factor.
    """
    block_id = F.expr(f"slot div {block_slots:d}").alias("block")
    block_suffixes = suffixes.select(
        "slot", "doc", "position", "lcp", "opening", block_id, block_id.alias("home")
    )
    summaries = block_suffixes.groupBy("block").applyInArrow(
        _summarize_block, block_suffixes.schema
    )
    contexts = summaries.groupBy().applyInArrow(
        _build_block_contexts, block_suffixes.schema
    )
    return (
        block_suffixes.unionByName(contexts)
        .groupBy("block")
        .applyInArrow(_compute_block_factors, FACTOR_SCHEMA)
    )


def _summarize_block(suffixes: pa.Table) -> pa.Table:
    """Select the suffixes whose LCP with either boundary of a slot range exceeds that of all earlier suffixes.

    The last slot is always included, and `lcp` is recomputed across the omitted slots, so summaries of
    adjacent ranges can be concatenated and summarized again.
    """
    suffixes = suffixes.sort_by("slot")
    lcp = suffixes["lcp"].to_numpy()
    corpus_order = _argsort_by_corpus_order(suffixes)
    start_lcp = np.minimum.accumulate(lcp)
    end_lcp = np.minimum.accumulate(np.append(lcp.max() + 1, lcp[:0:-1]))[::-1]
    new_max_masks = (
        np.diff(np.maximum.accumulate(boundary_lcp[corpus_order]), prepend=0) > 0
        for boundary_lcp in (start_lcp, end_lcp)
    )
    summary_indices = np.sort(corpus_order[np.logical_or(*new_max_masks)])
    return _replace_column(
        suffixes.take(summary_indices),
        "lcp",
        np.minimum.reduceat(lcp, np.append(0, summary_indices[:-1] + 1)),
    )


def _build_block_contexts(outlines: pa.Table) -> pa.Table:
    """Build each block's context: one summary of all preceding blocks and one of all following blocks."""
    outlines = outlines.sort_by("slot")
    block_ids, starts, sizes = np.unique(
        outlines["block"].to_numpy(), return_index=True, return_counts=True
    )
    block_summaries = list(map(outlines.slice, starts, sizes))
    contexts = [outlines.slice(0, 0)]
    for step in (1, -1):
        cumulative_summaries = accumulate(
            block_summaries[::step],
            lambda *pair: _summarize_block(pa.concat_tables(pair)),
        )
        for block_id, summary in zip(block_ids[::step][1:], cumulative_summaries):
            contexts.append(
                _replace_column(summary, "block", np.full(len(summary), block_id))
            )
    return pa.concat_tables(contexts).combine_chunks()


def _compute_block_factors(suffixes: pa.Table) -> pa.Table:
    """Compute the factors of a block's own suffixes, using its context rows only as match sources."""
    suffixes = suffixes.sort_by("slot")
    corpus_order = _argsort_by_corpus_order(suffixes)
    lengths, sources = _find_longest_previous_matches(
        np.argsort(corpus_order).tolist(), suffixes["lcp"].to_numpy().tolist()
    )
    suffixes = suffixes.take(corpus_order)
    in_block = suffixes["home"].to_numpy() == suffixes["block"].to_numpy()
    match_indices = np.flatnonzero(
        in_block & (lengths >= suffixes["opening"].to_numpy())
    )
    duplicates = suffixes.take(match_indices)
    originals = suffixes.take(sources[match_indices]).flatten()
    return pa.table(
        {
            "doc": duplicates["doc"],
            "start": duplicates["position"],
            "end": duplicates["position"].to_numpy() + lengths[match_indices],
            "source_id": originals["doc.id"],
            "source_start": originals["position"],
        }
    )


def _find_longest_previous_matches(
    corpus_ranks: list[int], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source of each suffix's longest previous match, indexed by corpus rank.

    When an LCP interval closes, its earliest member becomes the source for the rest and moves to the parent interval.
    """
    lengths = [0] * len(corpus_ranks)
    sources = [0] * len(corpus_ranks)
    interval_stack = [(0, [])]
    for earliest, next_lcp in zip(corpus_ranks, [*lcp[1:], 0]):
        while interval_stack[-1][0] > next_lcp:
            depth, members = interval_stack.pop()
            earliest, *duplicates = sorted([*members, earliest])
            for duplicate in duplicates:
                lengths[duplicate], sources[duplicate] = depth, earliest
        if interval_stack[-1][0] < next_lcp:
            interval_stack.append((next_lcp, []))
        interval_stack[-1][1].append(earliest)
    return np.array(lengths, np.int32), np.array(sources)


def _argsort_by_corpus_order(suffixes: pa.Table) -> np.ndarray:
    flat = suffixes.flatten()
    return np.lexsort(
        [flat[name].to_numpy() for name in ("position", "doc.text_hash", "doc.id")]
    )


def _replace_column(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return table.set_column(
        table.schema.get_field_index(name), table.field(name), pa.array(values)
    )
