"""Fit user or business factors from sums aggregated over their ratings.

Each task aggregates and solves the entities whose ratings are all in its partition. A hot entity's ratings
are `split` across several tasks, so its partial sums are merged in a second stage.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from venuerec.functions.vectors import to_list_array, to_matrix
from venuerec.runtime.scratch import materialize

# A batch of (key, split) records and a matrix with one row of sums per record.
KeyedSums = tuple[pa.RecordBatch, np.ndarray]


class UpdateRule(ABC):
    """Rule for computing an entity's factors from its ratings and the opposite side's factors."""

    loss_names: tuple[str, ...] = ()

    @abstractmethod
    def terms(self, other_factors: np.ndarray, stars: np.ndarray) -> np.ndarray:
        """Return each rating's contribution to its entity's sums."""

    @abstractmethod
    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve for each entity's factors given its sums."""

    def losses(self, sums: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each entity's contribution to the losses in `loss_names`."""
        return ()


def fitted_schema(key: str, key_type: str, rule: UpdateRule) -> str:
    loss_fields = "".join(f"{name} double, " for name in rule.loss_names)
    return f"{key} {key_type}, rating_count bigint, factors array<double>, {loss_fields}sums array<double>"


def solve_factors(
    keyed_sums: Iterable[KeyedSums], rule: UpdateRule
) -> Iterator[pa.RecordBatch]:
    """Yield batches matching `fitted_schema`. The last sum is the rating count; split entities keep their `sums`."""
    for keys, sums in keyed_sums:
        factors = rule.solve(sums)
        yield pa.record_batch(
            {
                keys.column_names[0]: keys[0],
                "rating_count": sums[:, -1].astype(np.int64),
                "factors": to_list_array(factors),
                **dict(zip(rule.loss_names, rule.losses(sums, factors))),
                "sums": pc.if_else(keys["split"], to_list_array(sums), None),
            }
        )


def merge_split_entities(fitted: DataFrame, key: str, rule: UpdateRule) -> DataFrame:
    """Merge each split entity's rows from `solve_factors` into one, refitting on the combined partial sums."""
    fitted = materialize(fitted, "fitted")
    partial_sums = fitted.filter("sums IS NOT NULL").selectExpr(
        key, "false AS split", "sums"
    )
    sorted_sums = partial_sums.repartition(key).sortWithinPartitions(key, "sums")
    return fitted.filter("sums IS NULL").union(
        sorted_sums.mapInArrow(
            lambda batches: solve_factors(
                sum_by_key(map(_extract_partial_sums, batches)), rule
            ),
            fitted.schema,
        )
    )


def sum_by_key(terms: Iterable[KeyedSums]) -> Iterator[KeyedSums]:
    """Sum consecutive rows with equal keys. Each batch's last key is buffered, as the next batch may continue it."""
    pending = None
    for keys, sums in terms:
        keys, sums = _sum_consecutive_keys(keys, sums)
        if pending:
            keys, sums = _sum_consecutive_keys(
                pa.concat_batches([pending[0], keys]), np.vstack([pending[1], sums])
            )
        pending = keys[-1:], sums[-1:]
        if len(keys) > 1:
            yield keys[:-1], sums[:-1]
    if pending:
        yield pending


def _extract_partial_sums(parts: pa.RecordBatch) -> KeyedSums:
    return parts.select([0, 1]), to_matrix(parts["sums"])


def _sum_consecutive_keys(keys: pa.RecordBatch, sums: np.ndarray) -> KeyedSums:
    run_starts = np.append(0, pc.run_end_encode(keys[0]).run_ends.to_numpy()[:-1])
    return keys.take(run_starts), np.add.reduceat(sums, run_starts)
