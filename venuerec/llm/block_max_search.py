"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are sorted by id and split into small blocks that store the min and max of each dimension. These
give an upper bound on a query's score for any vector in the block. Blocks are fully scored in descending
bound order until the bound can no longer beat the current k-th score. Queries process their blocks in
steps of doubling size, so one matrix product scores a block for all queries that need it in that step.

Each task searches a bounded range of vectors for a bounded batch of queries and emits only k rows per
query, so neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.batches import rebatch_by_key
from venuerec.operators.ranking import with_row_number, top_per_group
from venuerec.runtime.scratch import materialize_with_metrics

BLOCK_ROWS = 16
RANGE_ROWS = 16_384
QUERY_ROWS = 16_384

# Maximum queries that a task processes together, and maximum blocks scored per query in one step.
QUERIES_PER_STEP = 2_048
BLOCKS_PER_STEP = 128

# Squared norms below this limit guarantee that every inner product fits in 64 bits.
MAX_SQUARED_NORM = 9e18

NO_SCORE = -np.iinfo(np.int64).max


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize (vec_id, embedding) to (id, vector), mapping each component x to floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough for
    scores to overflow 64 bits.
    """
    scaled = embeddings.selectExpr(
        "bigint(vec_id) AS id",
        f"transform(embedding, x -> double(x) * {scale:d}) AS vector",
    )
    is_valid = f"id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + x * x) < {MAX_SQUARED_NORM}"
    return scaled.filter(is_valid).selectExpr(
        "id", "transform(vector, x -> floor(x)) AS vector"
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    range_rows: int = RANGE_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """Return up to `k` highest inner products per query as (query_id, rank, vec_id, score).

    Both inputs are integer (id, vector) rows, as produced by `quantize`. A vector with the same id as the
    query is excluded, and ties go to the smaller id. Shorter vectors are zero-padded. Inputs are deduplicated
    by id, keeping the vector that sorts last. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, vector_count = _deduplicate_by_id(vectors)
    queries, query_count = _deduplicate_by_id(queries)
    num_batches = max(1, math.ceil(query_count / query_rows))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        math.ceil(vector_count / range_rows), math.ceil(cores / num_batches)
    )

    tiled_vectors = with_row_number(
        vectors.withColumn("all", F.lit(0)), ["all"], ["id"], "number"
    ).selectExpr(
        f"(number - 1) div {max(1, math.ceil(vector_count / num_ranges))} AS id_range",
        f"explode(sequence(0L, {num_batches - 1})) AS batch",
        "false AS is_query",
        "id",
        "vector",
    )
    tiled_queries = queries.selectExpr(
        f"explode(sequence(0L, {num_ranges - 1})) AS id_range",
        f"pmod(xxhash64(id), {num_batches}) AS batch",
        "true AS is_query",
        "id",
        "vector",
    )
    num_tasks = min(
        num_ranges * num_batches,
        max(cores, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    candidates = (
        tiled_vectors.unionByName(tiled_queries)
        .selectExpr(
            f"id_range * {num_batches} + batch AS tile", "is_query", "id", "vector"
        )
        .repartitionById(num_tasks, F.expr(f"int(tile % {num_tasks})"))
        .sortWithinPartitions("tile", "id")
        .mapInArrow(
            partial(_search_tiles, k=k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class BlockIndex:
    """Block-max index over id-sorted vectors, storing each block's forward index and per-dimension min and max."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        num_blocks = math.ceil(len(ids) / BLOCK_ROWS)
        slots = np.arange(num_blocks * BLOCK_ROWS).reshape(num_blocks, BLOCK_ROWS)
        self._filled = slots < len(ids)
        rows = np.minimum(slots, len(ids) - 1)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        ).T.astype(np.float64)
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` ids and scores in rank order, padding missing scores with `NO_SCORE`."""
        bounds, dtype = self._bounds(queries)
        queries, forward = queries.astype(dtype), self._forward.astype(dtype)
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        pending = np.argsort(-bounds, axis=1, kind="stable")
        step_size = 1
        while True:
            step_blocks = pending[:, :step_size]
            pending = pending[:, step_size:]
            step_size = min(2 * step_size, BLOCKS_PER_STEP)
            bound = np.take_along_axis(bounds, step_blocks, axis=1)
            threshold = best_scores[:, -1:]
            can_improve = (bound > threshold) | (bound == threshold) & (
                self._ids[step_blocks, 0] < best_ids[:, -1:]
            )
            if not can_improve.any():
                return best_ids, best_scores
            block_order = np.argsort(step_blocks[can_improve])
            query_idx, blocks = (
                np.nonzero(can_improve)[0][block_order],
                step_blocks[can_improve][block_order],
            )
            self.blocks_scored += len(blocks)
            unique_blocks, starts = np.unique(blocks, return_index=True)
            products = [
                queries[idx] @ forward[block].T
                for block, idx in zip(unique_blocks, np.split(query_idx, starts[1:]))
            ]
            scores = np.concatenate(products).astype(np.int64)

            pair, slot = np.nonzero(
                (scores >= threshold[query_idx]) & self._filled[blocks]
            )
            query_idx, ids, scores = (
                query_idx[pair],
                self._ids[blocks[pair], slot],
                scores[pair, slot],
            )
            not_self = ids != query_ids[query_idx]
            best_ids, best_scores = _merge_top_k(
                best_ids,
                best_scores,
                query_idx[not_self],
                ids[not_self],
                scores[not_self],
            )

    def _bounds(self, queries: np.ndarray) -> tuple[np.ndarray, type]:
        """Return score upper bounds per query and block, and the fastest dtype that keeps scores exact."""
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(
            np.float64
        )
        # The rounding margin is zero unless the sums are too large to represent exactly in float64.
        max_abs_sum = np.abs(signed).sum(axis=1, keepdims=True) * np.abs(
            self._extremes
        ).max(initial=0)
        rounding_margin = np.floor(
            max_abs_sum * signed.shape[1] * np.finfo(np.float64).eps
        )
        return signed @ self._extremes + rounding_margin, (
            np.int64 if rounding_margin.any() else np.float64
        )


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into each query's current top k. `query_idx` maps each candidate to its query."""
    queries = np.arange(len(best_ids))
    k = best_ids.shape[1]
    query_idx = np.append(queries.repeat(k), query_idx)
    ids = np.append(best_ids, ids)
    scores = np.append(best_scores, scores)
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[np.searchsorted(query_idx[order], queries)[:, None] + np.arange(k)]
    return ids[top_idx], scores[top_idx]


def _deduplicate_by_id(vectors: DataFrame) -> tuple[DataFrame, int]:
    deduplicated = vectors.groupBy("id").agg(F.max("vector").alias("vector"))
    materialized, metrics = materialize_with_metrics(
        deduplicated, "vectors", count=F.count("*")
    )
    return materialized, metrics["count"]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for tile in rebatch_by_key(batches, "tile"):
        lengths = pc.list_value_length(tile["vector"]).to_numpy()
        matrix = np.zeros((len(tile), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            tile["vector"].flatten().to_numpy()
        )
        ids = tile["id"].to_numpy()
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            continue
        index = BlockIndex(ids[~is_query], matrix[~is_query])
        for rows in np.array_split(
            np.flatnonzero(is_query), math.ceil(is_query.sum() / QUERIES_PER_STEP)
        ):
            best_ids, scores = index.search(ids[rows], matrix[rows], k)
            has_score = scores != NO_SCORE
            query_ids = np.repeat(ids[rows], has_score.sum(axis=1))
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": best_ids[has_score],
                    "score": scores[has_score],
                }
            )
