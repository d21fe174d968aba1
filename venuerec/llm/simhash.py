"""Near-duplicate detection by 64-bit SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints that differ in at most d bits agree in at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. Scanning those lists counts the matching bytes of each
pair, and pairs that reach the minimum become candidates, which are verified by Hamming distance.

A single global index would still compare a fixed fraction of all pairs, so it is sharded: each fingerprint
is replicated to a few shards, each keyed by three of its bytes, chosen so that every near-duplicate pair
shares at least one shard. Identical fingerprints are indexed once, oversized shards are split into tiles,
and each task emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.batches import (
    concat_ranges,
    slice_by_weight,
    iter_utf8_bytes,
    rebatch_by_key,
)
from venuerec.llm.corpus import DOC_KEY_TYPE, select_keyed_texts
from venuerec.llm.findings import deduplicate_by_doc_key, drop_documents
from venuerec.operators.components import connected_components, min_component_labels
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
FINGERPRINT_BYTES = 8
SHARD_BYTES = 3

# Target number of fingerprints on each side of a tile when splitting an oversized shard.
TILE_ROWS = 2048

# Per-task batch sizes for indexing fingerprints and counting candidate pairs.
INDEX_ROWS = 50_000
PAIR_BATCH_SIZE = 1_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text: the bitwise strict majority of its shingle hashes, including duplicates.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle; one without words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint 0 and are matched normally. Rows with a null id are matched too; a group containing only such
    rows has a null `component_id`.
    """
    return _with_representatives(docs, shingle_words, max_distance).selectExpr(
        "doc.id AS doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "leader.id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id."""
    members = materialize(
        _with_representatives(docs, shingle_words, max_distance), "members"
    )
    representatives = drop_documents(docs, members.filter("doc != leader"))
    return deduplicate_by_doc_key(
        representatives,
        members.filter("doc = leader").groupBy("doc").count().filter("count > 1"),
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build edges (a, b) between distinct fingerprints that preserve the near-duplicate graph's components."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}")
    masks = F.lit(
        [
            int(np.uint64(mask).view(np.int64))
            for mask in _shard_masks(FINGERPRINT_BYTES - max_distance)
        ]
    )
    members = fingerprints.select(
        "fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask")
    )
    members = members.withColumn("shard", F.expr("xxhash64(mask, fingerprint & mask)"))
    skewed_shards = (
        members.groupBy("shard")
        .agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    return (
        lookup_join(members, skewed_shards, ["shard"], "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), nvl(parts, 1)) AS part",
            "explode(sequence(0L, nvl(parts, 1) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(shard, least(part, other), greatest(part, other)) AS tile",
            "mask",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            partial(_find_edges_in_tiles, max_distance=max_distance),
            "a bigint, b bigint",
        )
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc`, `fingerprint` and `leader`, the representative document of its group."""
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = materialize(
        select_keyed_texts(docs).mapInArrow(
            fingerprint_fn, f"doc {DOC_KEY_TYPE}, fingerprint bigint"
        ),
        "fingerprints",
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(doc.id IS NULL AS unnamed, doc)) AS first")
        ),
        "distinct",
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    labeled = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.expr("nvl(component, fingerprint)")
        )
    )
    representatives = labeled.groupBy("component").agg(
        F.min("first")["doc"].alias("leader")
    )
    representative_lookup = lookup_join(labeled, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints, representative_lookup, ["fingerprint"])


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = np.array(
            [
                fingerprint(text, shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            ],
            np.uint64,
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": fingerprints.view(np.int64)}
        )


def _shard_masks(shared_bytes: int) -> list[int]:
    """Return byte masks such that any set of `shared_bytes` positions fully contains at least one mask.

    Positions are assigned round-robin to few enough groups that, by the pigeonhole principle, some group
    has enough shared positions to form a mask.
    """
    key_bytes = min(SHARD_BYTES, shared_bytes)
    num_groups = max(1, (shared_bytes - 1) // max(1, key_bytes - 1))
    return [
        sum(0xFF << 8 * position for position in positions)
        for group in range(num_groups)
        for positions in combinations(
            range(group, FINGERPRINT_BYTES, num_groups), key_bytes
        )
    ]


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", INDEX_ROWS):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ids = np.unique(batch["tile"].to_numpy(), return_inverse=True)[1]
        roots = np.arange(len(fingerprints))
        for a, b in _find_candidate_pairs(
            fingerprints,
            tile_ids,
            batch["mask"].to_numpy(),
            FINGERPRINT_BYTES - max_distance,
        ):
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = min_component_labels(
                roots[a[is_match]], roots[b[is_match]], len(fingerprints)
            )[roots]
        edges = np.unique(
            np.stack([fingerprints, fingerprints[roots]])[
                :, fingerprints != fingerprints[roots]
            ],
            axis=1,
        )
        yield pa.record_batch({"a": edges[0], "b": edges[1]})


def _find_candidate_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, shared_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints in the same tile that match in at least `shared_bytes` bytes."""
    num_rows = len(fingerprints)
    key_bytes = min(SHARD_BYTES, shared_bytes)
    # Shard key bytes always match within a tile, so scan their posting lists only if no other byte must match.
    skip_masks = masks if shared_bytes > key_bytes else np.zeros_like(masks)
    min_matches = shared_bytes - key_bytes or shared_bytes
    row_ids, positions = np.nonzero(
        (skip_masks[:, None] >> 8 * np.arange(FINGERPRINT_BYTES) & 0xFF) == 0
    )
    terms = (tile_ids[row_ids] * FINGERPRINT_BYTES + positions) << 8 | fingerprints[
        row_ids
    ] >> 8 * positions & 0xFF

    order = np.argsort(terms, kind="stable")
    postings = row_ids[order]
    scan_starts = np.argsort(order) + 1
    scan_lengths = np.searchsorted(terms[order], terms, "right") - scan_starts
    terms_per_row = len(row_ids) // num_rows
    for row_slice in slice_by_weight(
        scan_lengths.reshape(num_rows, terms_per_row).sum(axis=1), PAIR_BATCH_SIZE
    ):
        term_slice = slice(
            row_slice.start * terms_per_row, row_slice.stop * terms_per_row
        )
        pair_keys = (
            np.repeat(row_ids[term_slice], scan_lengths[term_slice]) * num_rows
            + postings[concat_ranges(scan_starts[term_slice], scan_lengths[term_slice])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(pairs[match_counts >= min_matches], num_rows)
