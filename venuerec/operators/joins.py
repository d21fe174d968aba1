"""Skew-resistant equi-joins.

A side is broadcast only after its size has been checked against `spark.sql.autoBroadcastJoinThreshold`.
Above that threshold both sides are shuffled, with their hot keys salted.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.operators.salting import Salts
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import (
    fits_broadcast,
    is_small,
    materialize_unless_scan,
    scanned_bytes,
    ensure_parallelism,
    task_count,
)
from venuerec.runtime.threads import run_concurrently

LOOKUP_JOIN_TYPES = ("inner", "left", "semi", "anti")

# Target number of rows per salted key in a lookup join.
LOOKUP_ROWS_PER_SALT = 20_000

# Rows per key, from each side, that a many-to-many join pairs in one task.
TILE_ROWS = 2_048

# Input bytes per task for high fan-out joins; small because each row matches many others.
FAN_OUT_TASK_BYTES = 32 * 1024

# Table-to-batch size ratio above which prefiltering the table is worthwhile.
PREFILTER_SIZE_RATIO = 32

# Maximum number of batch keys to push down to the Parquet reader as a filter.
MAX_PUSHDOWN_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Iterable[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a `lookup` table that has only a few rows per key.

    `skewed_like` is an optional cheaper source of the same join keys, used to detect hot keys.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup must be one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    if not fits_broadcast(lookup):
        if is_small(df) and is_small(lookup):
            # Without the hint, Spark would broadcast `df` and produce the whole result in the lookup's single task.
            return df.join(lookup.hint("merge"), keys, how)
        # Materialize the lookup to get its actual size, as the estimate may be far too high.
        lookup = materialize_unless_scan(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    if is_small(df):
        return df.join(lookup, keys, how)
    if skewed_like is None:
        df = skewed_like = materialize_unless_scan(df)
    salts = Salts.estimate(skewed_like, keys, LOOKUP_ROWS_PER_SALT)
    return (
        salts.salted(df)
        .join(salts.replicated(lookup), keys + salts.columns, how)
        .drop(salts.column)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fan_out: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, salting them into tiles of bounded size.

    A filter on the result is pushed into the join, so rejected pairs are never materialized.
    `fan_out` adds the join keys to left rows that each match many rows; a small input is repartitioned first.
    """
    keys = list(keys)
    if not fits_broadcast(right):
        right = materialize_unless_scan(right)
    if fits_broadcast(right):
        return (
            fan_out(ensure_parallelism(left, FAN_OUT_TASK_BYTES)) if fan_out else left
        ).join(F.broadcast(right), keys)
    left = materialize_unless_scan(fan_out(left) if fan_out else left)
    left_salts, right_salts = run_concurrently(
        left.sparkSession,
        lambda: Salts.estimate(left, keys, TILE_ROWS, "_left_salt"),
        lambda: Salts.estimate(right, keys, TILE_ROWS, "_right_salt"),
    )
    tile_keys = keys + left_salts.columns + right_salts.columns
    num_tasks = task_count(left, right)
    left_tiles = right_salts.replicated(left_salts.salted(left)).repartition(
        num_tasks, *tile_keys
    )
    right_tiles = left_salts.replicated(right_salts.salted(right)).repartition(
        num_tasks, *tile_keys
    )
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        left_salts.column, right_salts.column
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the table rows whose keys occur in the batch.

    Filtering a large table's scan by a small batch avoids shuffling the whole table in the next step.
    If the table is clustered by the first key, the scan also reads only the pages that the batch touches.
    """
    if scanned_bytes(table) <= PREFILTER_SIZE_RATIO * scanned_bytes(batch):
        return table
    batch_keys = materialize(batch.select(*keys).dropna().distinct(), "keys")
    pushdown_values = [
        value
        for (value,) in batch_keys.select(keys[0])
        .distinct()
        .take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(pushdown_values) <= MAX_PUSHDOWN_KEYS:
        table = table.filter(F.col(keys[0]).isin(pushdown_values))
    return (
        table.join(F.broadcast(batch_keys), list(keys), "semi")
        if fits_broadcast(batch_keys)
        else table
    )
