"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated for up to `max_epochs` epochs. A document's virtual
finish time is its source's cumulative word count divided by the source's weight. When sorted by finish
time, every prefix of the stream contains the sources in proportion to their weights, and an exhausted
source's share is redistributed to the others. The mix is the longest prefix within the word budget.

Only DataFrame operations are used. Both running totals use range-partitioned sorts, so a large source is
distributed over as many tasks as it needs. Sources can be numerous, so they are never collected to the
driver. Duplicate rows are counted first, then shuffled by copy index so they also spread across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.corpus import (
    COPIES_PER_TASK,
    WORD,
    estimate_explode_tasks,
    explode_copies,
    row_key,
    unique_column_name,
)
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import (
    Order,
    with_row_number,
    with_running_aggregate,
    with_increasing_id,
)
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import ensure_parallelism


@dataclass(frozen=True)
class Mix:
    """Result of mixing `docs`: `queued` holds its rows with per-source statistics, `stream` the selected copies."""

    docs: DataFrame
    queued: DataFrame
    stream: DataFrame
    most_copies: int

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, source target, selected word count, source and copies per input row."""
        copy_counts = self.stream.groupBy("place").count()
        return self.queued.join(copy_counts, "place", "left").selectExpr(
            "row.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * nvl(count, 0) AS taken",
            "queue[0] AS source",
            "int(nvl(count, 0)) AS copies",
        )

    def documents(self, offset_column: str | None = None) -> DataFrame:
        """Return each input row once per selected copy, optionally with its word offset in the stream."""
        key_col, chunk_col, offsets_col = (
            unique_column_name(self.docs, name) for name in ("row", "part", "offsets")
        )
        output_col = offset_column or unique_column_name(self.docs, "offset")
        keyed = self.docs.withColumn(key_col, row_key(self.docs))
        if self.most_copies > 1:
            keyed = keyed.dropDuplicates([key_col])
        chunk_offsets = self.stream.groupBy(
            "row", F.expr(f"copy div {COPIES_PER_TASK}")
        ).agg(F.collect_list("offset"))
        chunks = keyed.join(
            chunk_offsets.toDF(key_col, chunk_col, offsets_col).hint("shuffle_hash"),
            key_col,
        )
        if self.most_copies > COPIES_PER_TASK:
            chunks = chunks.repartition(
                estimate_explode_tasks(self.docs, self.most_copies), key_col, chunk_col
            )
        copies = chunks.withColumn(output_col, F.explode(offsets_col)).drop(
            key_col, chunk_col, offsets_col
        )
        return copies if offset_column else copies.drop(output_col)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = docs.select(F.lit(0).alias("all"), "source").distinct()
    cycle_index = (F.col("number") - 1) % len(cycle)
    weight = F.lit([float(weight) for weight in cycle])[cycle_index]
    return with_row_number(
        sources, ["all"], [F.asc_nulls_last("source")], "number"
    ).select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Mix whole documents by the given (source, weight) rows, up to `budget` words (default: the input word count).

    Null is treated as a regular source. Sources without a positive weight contribute nothing; if a source has
    several weights, the maximum is used. Null and empty texts have size 0 and are never selected. Duplicate rows
    and rows without an id count as separate documents. Ties are broken by source sort order. The result
    depends on the rows and the seed, not on partitioning. Empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    # Wrap the source in an array to make the join key null-safe.
    source_key = F.array(F.col("source").cast("string")).alias("queue")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    row_counts = (
        ensure_parallelism(docs)
        .groupBy(row_key(docs).alias("key"), source_key, word_count)
        .agg(F.count("*").alias("copies"))
    )
    row_counts, metrics = materialize_with_metrics(
        row_counts,
        "sized",
        words=F.expr("sum(size * copies)"),
        most_copies=F.expr("nvl(max(copies), 1)"),
    )
    doc_sizes = explode_copies(row_counts, metrics["most_copies"]).selectExpr(
        "key AS row", "copy", "queue", "size"
    )
    budget = (metrics["words"] or 0) if budget is None else budget

    shuffle_key = F.xxhash64(F.lit(seed), "row", F.nullif("copy", F.lit(0)))
    shuffled = _with_cumulative_words(
        doc_sizes, ["queue", shuffle_key, "row", "copy"], "place", "sent"
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        shuffled.groupBy("queue")
        .agg(
            F.sum("size").alias("source_size"),
            F.expr("min(sent - size) AS sent_by_others"),
        )
        .join(source_weights, "queue", "left")
        .withColumns(
            {
                "weight": F.expr("nvl(weight, 0)"),
                "supply": F.col("source_size") * max_epochs,
            }
        ),
        "sources",
    )
    target = F.least(
        F.col("supply").cast("double"),
        F.col("weight") * _words_per_weight(sources, budget),
    )
    queued = lookup_join(shuffled, sources.withColumn("target", target), ["queue"])

    candidates = (
        queued.filter("size > 0 AND weight > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "finish", F.expr("(epoch * source_size + sent - sent_by_others) / weight")
        )
        .select("row", "copy", "place", "epoch", "size", "finish")
    )
    scheduled = _with_cumulative_words(
        candidates, ["finish", "place", "epoch"], "turn", "served"
    )
    within_budget = scheduled.filter(F.col("served") <= budget)
    stream = within_budget.selectExpr(
        "row", "copy", "place", "epoch", "served - size AS offset"
    )
    return Mix(docs, queued, stream, metrics["most_copies"])


def _with_cumulative_words(
    df: DataFrame, order: Order, id_col: str, total: str
) -> DataFrame:
    sorted_df = materialize(with_increasing_id(df, order, id_col), "sorted")
    return with_running_aggregate(sorted_df, id_col, F.sum, F.col("size"), total)


def _words_per_weight(sources: DataFrame, budget: int) -> float:
    """Return the words allocated per unit of weight after redistributing exhausted sources' unused shares."""
    allocation = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * allocation
        totals = sources.agg(
            F.sum(F.when(is_exhausted, F.col("supply"))),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        )
        exhausted_words, active_weight = totals.first()
        if (
            not active_weight
            or (next_allocation := (budget - (exhausted_words or 0)) / active_weight)
            <= allocation
        ):
            return allocation
        allocation = next_allocation
