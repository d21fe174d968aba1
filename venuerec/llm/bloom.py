"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built by Spark and probed inside tasks.

A key sets one bit in each of the eight 32-bit words of one block, so a probe touches one cache line.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.batches import to_list_array
from venuerec.llm.corpus import unique_column_name
from venuerec.runtime.sizing import with_computed_once

BLOCK_WORDS = 8
BLOCK_BYTES = 32

# The low bits of a key's hash select one bit per word (five hash bits each); the high bits select the block.
BLOCK_SHIFT = 5 * BLOCK_WORDS

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Caps the broadcast size. Exceeding capacity raises the false positive rate but never causes false negatives.
MAX_FILTER_BYTES = 64 * 1024 * 1024


def build_bloom_filter(
    keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[DataFrame, Column, str], DataFrame]:
    """Build and broadcast a Bloom filter from the single-column DataFrame `keys`.

    Returns a function of (df, candidates, output_col) that adds a column holding the elements of the
    `candidates` array that might be in `keys`.
    """
    num_blocks = max(
        1,
        min(
            math.ceil(keys.count() * BITS_PER_KEY / 8 / BLOCK_BYTES),
            max_bytes // BLOCK_BYTES,
        ),
    )
    block_masks = (
        keys.select(F.xxhash64(keys[0]).alias("hash"))
        .groupBy(
            F.expr(f"shiftrightunsigned(hash, {BLOCK_SHIFT}) % {num_blocks} AS block")
        )
        .agg(
            *(
                F.expr(f"bit_or(shiftleft(1, int(shiftright(hash, {5 * word}) & 31)))")
                for word in range(BLOCK_WORDS)
            )
        )
        .toArrow()
    )
    bitset = np.zeros((num_blocks, BLOCK_WORDS), np.int32)
    bitset[block_masks["block"].to_numpy()] = np.column_stack(
        [words.to_numpy() for words in block_masks.columns[1:]]
    )
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(bitset)

    @F.arrow_udf("array<boolean>")
    def probe(hashes: pa.Array) -> pa.Array:
        flags = _all_bits_set(broadcast_bitset.value, hashes.flatten().to_numpy())
        return to_list_array(flags, hashes.value_lengths().fill_null(0).to_numpy())

    def with_possible_matches(
        df: DataFrame, candidates: Column, output_col: str
    ) -> DataFrame:
        df = with_computed_once(df, output_col, candidates)
        hashes_col = unique_column_name(df, "hashes")
        df = with_computed_once(
            df, hashes_col, F.transform(output_col, lambda key: F.xxhash64(key))
        )
        matches = F.zip_with(
            output_col, probe(hashes_col), lambda key, is_hit: F.when(is_hit, key)
        )
        return df.withColumn(output_col, F.array_compact(matches)).drop(hashes_col)

    return with_possible_matches


def _all_bits_set(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    blocks = bitset[(hashes.view(np.uint64) >> BLOCK_SHIFT) % len(bitset)]
    bits = hashes[:, None] >> 5 * np.arange(BLOCK_WORDS) & 31
    return (blocks >> bits & 1).all(axis=1)
