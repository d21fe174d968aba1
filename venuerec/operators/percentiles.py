"""Approximate weighted percentiles with a bounded rank error.

Spark's percentile sketch does not support weights and sorts its input once a task sees many groups. A
histogram is a plain sum, so map-side aggregation reduces billions of values to a few rows.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize, materialize_with_metrics

BINS = 4_096


def weighted_percentiles(
    sources: DataFrame,
    values_fn: Callable[[DataFrame], DataFrame],
    key: str,
    percents: Sequence[int],
    value_range: tuple[float, float],
) -> DataFrame:
    """Return (key, total, percent, estimate) for the (key, value, weight) rows of `values_fn(sources)`.

    Weights must be positive integers. Each estimate is a bin's minimum or maximum value, with a rank
    within half a percentile of the target. If a bin is too large for either to qualify, another pass
    recomputes the values for that key only and subdivides the bin.
    """
    low, high = (F.lit(bound) for bound in value_range)
    bins = _histogram(values_fn(sources).withColumns({"low": low, "high": high}), [key])
    bins = bins.withColumn("total", F.sum("size").over(Window.partitionBy(key)))
    bins = bins.withColumn("percent", F.explode(F.lit(list(percents))))
    estimates = []
    while True:
        targets, metrics = materialize_with_metrics(
            _target_bins(bins, key),
            "percentiles",
            too_full=F.count_if(F.isnull("estimate")),
        )
        estimates.append(
            targets.filter("estimate IS NOT NULL").select(
                key, "total", "percent", "estimate"
            )
        )
        if not metrics["too_full"]:
            return reduce(DataFrame.union, estimates)
        oversized_bins = targets.filter("estimate IS NULL")
        values = values_fn(
            materialize(lookup_join(sources, oversized_bins, [key], "semi"), "sources")
        )
        bin_values = lookup_join(values, oversized_bins, [key]).filter(
            "value BETWEEN low AND high"
        )
        bins = _histogram(bin_values, [key, "total", "percent", "before"]).withColumn(
            "last", F.expr("last + before")
        )


def _histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-empty bins between `low` and `high`, with the cumulative weight in `last`."""
    return (
        values.groupBy(
            *keys, F.expr(f"floor((value - low) / (high - low) * {BINS}) AS bin")
        )
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "last", F.sum("size").over(Window.partitionBy(*keys).orderBy("bin"))
        )
    )


def _target_bins(bins: DataFrame, key: str) -> DataFrame:
    estimate = """CASE
        WHEN low = high OR last - size + 1 >= total * (2 * percent - 1) div 200 THEN low
        WHEN last <= (total * (2 * percent + 1) + 199) div 200 THEN high
    END"""
    target_rank = "greatest((total * percent + 99) div 100, 1)"
    return bins.filter(f"{target_rank} BETWEEN last - size + 1 AND last").selectExpr(
        key,
        "total",
        "percent",
        "low",
        "high",
        "last - size AS before",
        f"{estimate} AS estimate",
    )
