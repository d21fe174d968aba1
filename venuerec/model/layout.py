"""Block-partitioned ratings cached on the executors, for algorithms that alternate between users and businesses.

Each half-iteration shuffles only factors, once per block that needs them. Nothing is broadcast, since that
would route all factors through the driver on every half-iteration.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from venuerec.model import blocks
from venuerec.model.dictionary import SIDES, Side, opposite_side
from venuerec.model.sums import UpdateRule, fitted_schema, merge_split_entities
from venuerec.operators.salting import Salts
from venuerec.runtime.scratch import RollingScratch, cached, materialize_with_metrics
from venuerec.runtime.threads import run_concurrently

# Number of iterations chained into one query plan before the factors are checkpointed.
ROUNDS_PER_CHECKPOINT = 5

LABELS_TRIED_PER_BLOCK = 32


class FitResult(NamedTuple):
    """The final factors of both sides and the loss history, with one entry per checkpoint or traced iteration."""

    users: DataFrame
    businesses: DataFrame
    losses: list[tuple[float, ...]]


@dataclass(frozen=True)
class Layout:
    """Two `copies` of the ratings, blocked by user and by business. Hot keys are salted across several blocks."""

    copies: dict[Side, DataFrame]
    salts: dict[Side, Salts]
    partitions: int
    labels: list[int]

    @classmethod
    @contextmanager
    def of(
        cls, cells: DataFrame, salts: dict[Side, Salts], num_partitions: int
    ) -> Iterator["Layout"]:
        """Cache the (user_no, item_no, stars) cells on the executors, with one block per side and partition."""
        layout = cls(
            {},
            salts,
            num_partitions,
            _find_partition_labels(cells.sparkSession, num_partitions),
        )
        for side, side_salts in salts.items():
            cells = side_salts.salted(cells, by=[opposite_side(side).number])
        with ExitStack() as stack:
            for side in SIDES:
                layout.copies[side] = stack.enter_context(
                    cached(layout._packed(cells, side))
                )
            # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
            run_concurrently(
                cells.sparkSession, *(df.count for df in layout.copies.values())
            )
            yield layout

    def alternate(
        self,
        rule: UpdateRule,
        side: Side,
        initial_factors: DataFrame,
        iterations: int,
        trace_losses: bool = False,
    ) -> FitResult:
        """Starting from `factors` for every entity of `side`, fit the opposite side and then `side` in each iteration.

        With `trace_losses`, each iteration's losses are forwarded with the messages to the next checkpoint. No
        single block can compute a salted entity's losses, so tracing with salting checkpoints every iteration.
        """
        checkpoint_interval = (
            1 if trace_losses and self.salts else ROUNDS_PER_CHECKPOINT
        )
        other_side = opposite_side(side)
        scratch = RollingScratch(initial_factors.sparkSession)
        factors, losses = {side: initial_factors}, []
        metric_aggs = {name: F.sum(name) for name in ("rating_count", *rule.loss_names)}
        for remaining in range(iterations, 0, -checkpoint_interval):
            inner_iterations = range(min(remaining, checkpoint_interval) - 1)
            trace_names = [
                [f"{name}_{iteration}" for name in rule.loss_names]
                for iteration in inner_iterations
                if trace_losses
            ]
            trace_aggs = {
                name: F.sum(F.get("noted", index))
                for index, name in enumerate(chain(*trace_names))
            }
            with scratch.next():
                messages, other_metrics = self._sent(side, factors[side]), {}
                for iteration in inner_iterations:
                    messages = self._relayed(
                        side,
                        self._relayed(other_side, messages, rule),
                        rule,
                        iteration if trace_losses else None,
                    )
                if remaining > checkpoint_interval:
                    messages = self._relayed(other_side, messages, rule)
                else:
                    factors[other_side], other_metrics = _checkpoint_factors(
                        self._fitted(other_side, messages, rule).drop(*metric_aggs),
                        other_side,
                        trace_aggs,
                    )
                    messages, trace_aggs = (
                        self._sent(other_side, factors[other_side]),
                        {},
                    )
                factors[side], side_metrics = _checkpoint_factors(
                    self._fitted(side, messages, rule), side, metric_aggs | trace_aggs
                )
            losses += [
                tuple((other_metrics | side_metrics)[name] for name in names)
                for names in (*trace_names, rule.loss_names)
            ]
        return FitResult(*map(factors.get, SIDES), losses)

    def _packed(self, cells: DataFrame, side: Side) -> DataFrame:
        keyed_cells = cells.select(
            self._block(side).alias("block"),
            F.col(side.number).alias("number"),
            (self._salt(side) > 0).alias("split"),
            F.col(opposite_side(side).number).alias("other"),
            self._block(opposite_side(side)).alias("other_block"),
            "stars",
        )
        messages = keyed_cells.mapInArrow(blocks.deliver, blocks.MESSAGE_SCHEMA)
        packed = (
            self._in_place(messages)
            .groupBy("block")
            .applyInArrow(blocks.pack, blocks.CHUNK_SCHEMA)
        )
        return self._in_place(packed).sortWithinPartitions("block")

    def _sent(self, side: Side, factors: DataFrame) -> DataFrame:
        """Build the messages that send the `factors` of `side` to the opposite side."""
        if side in self.salts:
            factors = self.salts[side].replicated(factors)
        keyed_factors = factors.select(
            self._block(side).alias("block"),
            F.col(side.number).alias("number"),
            "factors",
        )
        return self._meeting(side, keyed_factors).applyInArrow(
            blocks.send, blocks.CHUNK_SCHEMA
        )

    def _fitted(self, side: Side, messages: DataFrame, rule: UpdateRule) -> DataFrame:
        """Fit `side` to the opposite side's messages, returning one row per entity."""
        key = side.number
        fitted = self._meeting(side, messages).applyInArrow(
            lambda block, incoming: blocks.fit(block, incoming, rule, key),
            f"{fitted_schema(key, 'bigint', rule)}, noted array<double>",
        )
        return (
            merge_split_entities(fitted.drop("noted"), key, rule)
            if side in self.salts
            else fitted
        ).drop("sums")

    def _relayed(
        self,
        side: Side,
        messages: DataFrame,
        rule: UpdateRule,
        traced_iteration: int | None = None,
    ) -> DataFrame:
        """Fit `side` and build its outgoing messages. If the side is unsalted, both steps run in the same task."""
        if side in self.salts:
            return self._sent(side, self._fitted(side, messages, rule))
        return self._meeting(side, messages).applyInArrow(
            lambda key, block, incoming: blocks.update_block(
                key, block, incoming, rule, traced_iteration
            ),
            blocks.CHUNK_SCHEMA,
        )

    def _meeting(self, side: Side, df: DataFrame) -> PandasCogroupedOps:
        return (
            self.copies[side]
            .groupBy("block")
            .cogroup(self._in_place(df).groupBy("block"))
        )

    def _in_place(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions, "block")

    def _block(self, side: Side) -> Column:
        return F.lit(self.labels)[
            F.pmod(F.col(side.number) + self._salt(side), F.lit(len(self.labels))).cast(
                "int"
            )
        ]

    def _salt(self, side: Side) -> Column:
        return F.col(self.salts[side].column) if side in self.salts else F.lit(0)


def _checkpoint_factors(
    fitted: DataFrame, side: Side, aggregations: dict[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    checkpointed, metrics = materialize_with_metrics(
        fitted, side.kind, entities=F.count("*"), **aggregations
    )
    return checkpointed.drop("noted"), metrics


def _find_partition_labels(spark: SparkSession, num_partitions: int) -> list[int]:
    """Find block labels that hash to distinct partitions; consecutive labels would leave a third of them empty."""
    candidates = spark.range(
        LABELS_TRIED_PER_BLOCK * num_partitions, numPartitions=1
    ).selectExpr("int(id) AS block")
    partition_labels = candidates.groupBy(
        F.pmod(F.hash("block"), F.lit(num_partitions))
    ).agg(F.min("block"))
    return sorted(label for _, label in partition_labels.collect())
