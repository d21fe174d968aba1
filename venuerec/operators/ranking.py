"""Top-k selection, consecutive row numbering and running aggregates that avoid sending a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id above them.
ROW_INDEX_BITS = 33

# Number of consecutive rows that a running aggregate processes in one task.
ROWS_PER_CHUNK = 1_000_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    return top_per_group(df, keys, order_by, 1).drop("rank")


def top_overall(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top `k` rows with a 1-based `rank`. Only those `k` rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_increasing_id(
    df: DataFrame, order_by: Order, output_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add an id that increases with the total ordering `order_by`, with gaps only between partitions."""
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned.sortWithinPartitions(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number per group. `order_by` must be unique within each group.

    A distributed sort spreads each group over as many partitions as needed. The row numbers in each
    partition are then offset by the group's row count in the preceding partitions.
    """
    sorted_df = materialize(
        with_increasing_id(df, [*keys, *order_by], "_row"), "sorted"
    )
    sorted_df = sorted_df.withColumn("_partition", F.shiftright("_row", ROW_INDEX_BITS))
    running_window = Window.partitionBy(*keys).orderBy("_partition")
    offsets = (
        sorted_df.groupBy(*keys, "_partition")
        .agg(F.expr("count(*) AS _size"), F.expr("max(_row) AS _last_row"))
        .select(
            *keys,
            "_partition",
            (F.sum("_size").over(running_window) - F.col("_last_row")).alias("_shift"),
        )
    )
    return lookup_join(sorted_df, offsets, [*keys, "_partition"]).selectExpr(
        *df.columns, f"_row + _shift AS {output_col}"
    )


def with_running_aggregate(
    df: DataFrame,
    index_col: str,
    agg_func: Callable[..., Column],
    value: Column,
    output_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running `F.sum`, `F.min` or `F.max` of `value`, ordered by the unique numeric `index_col`.

    The current row is included only if `inclusive` is true. Each chunk of the index range is aggregated
    independently and combined with the aggregate of the preceding chunks.
    """
    chunked = df.withColumns(
        {"_stretch": F.expr(f"{index_col} div {ROWS_PER_CHUNK}"), "_value": value}
    )
    preceding_window = Window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals = (
        chunked.groupBy("_stretch")
        .agg(agg_func("_value").alias("_total"))
        .select("_stretch", agg_func("_total").over(preceding_window).alias("_value"))
    )
    chunk_window = Window.partitionBy("_stretch").orderBy(F.asc_nulls_first(index_col))
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    totals = chunked.unionByName(prefix_totals, allowMissingColumns=True).select(
        *df.columns, agg_func("_value").over(running_window).alias(output_col)
    )
    return materialize(totals.filter(F.isnotnull(index_col)), "running")
