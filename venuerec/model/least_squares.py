"""Alternating least squares (ALS) that behaves the same at any scale.

An entity's normal equations are plain sums over its ratings, so the factors do not depend on how the
ratings are partitioned. Spark ML's factors do, because its random initialization is seeded per block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from venuerec.functions.vectors import to_matrix
from venuerec.model.dictionary import BUSINESS
from venuerec.model.layout import FitResult
from venuerec.model.matrix import RatingMatrix
from venuerec.model.settings import Settings
from venuerec.model.sums import (
    UpdateRule,
    KeyedSums,
    sum_by_key,
    fitted_schema,
    solve_factors,
    merge_split_entities,
)


@dataclass(frozen=True)
class LeastSquares(UpdateRule):
    """Least squares update of an entity's factors, with L2 regularization weighted by its rating count."""

    settings: Settings
    loss_names = ("squared_error", "penalty")

    def terms(self, other_factors: np.ndarray, stars: np.ndarray) -> np.ndarray:
        """Return the upper triangle of the outer product of [*other_factors, stars, 1] with itself, per rating."""
        augmented = np.ones((self.settings.rank + 2, len(stars)))
        augmented[:-2], augmented[-2] = other_factors.T, stars
        rows, columns = np.triu_indices(len(augmented))
        products = np.empty((len(rows), len(stars)))
        for row, column, product in zip(rows, columns, products):
            np.multiply(augmented[row], augmented[column], out=product)
        return products.T

    def solve(self, sums: np.ndarray) -> np.ndarray:
        gram, moments, _, reg_weight = self._equations(sums)
        return np.linalg.solve(
            gram + reg_weight[:, None, None] * np.eye(self.settings.rank),
            moments[..., None],
        )[..., 0]

    def losses(self, sums: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each entity's squared error and L2 penalty. The penalty covers the factors of both sides."""
        gram, moments, sum_squares, reg_weight = self._equations(sums)
        explained = factors * (2 * moments - np.einsum("nij,nj->ni", gram, factors))
        penalty = reg_weight * np.square(factors).sum(
            axis=1
        ) + self.settings.regularization * np.einsum("nii->n", gram)
        return np.maximum(sum_squares - explained.sum(axis=1), 0), penalty

    def _equations(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        rank = self.settings.rank
        rows, columns = np.triu_indices(rank + 2)
        indices = np.empty((rank + 2, rank + 2), int)
        indices[rows, columns] = indices[columns, rows] = np.arange(len(rows))
        reg_weight = sums[:, -1] * self.settings.regularization
        return (
            sums[:, indices[:rank, :rank]],
            sums[:, indices[rank, :rank]],
            sums[:, indices[rank, rank]],
            reg_weight,
        )


def alternate(
    matrix: RatingMatrix,
    initial_factors: DataFrame,
    settings: Settings,
    trace_losses: bool = False,
) -> FitResult:
    """Run ALS from initial business factors (item_no, factors), updating users and then businesses in each iteration.

    Losses are (squared_error, penalty) pairs, recorded for every iteration if `trace_losses` is set.
    """
    with matrix.laid_out() as layout:
        return layout.alternate(
            LeastSquares(settings),
            BUSINESS,
            initial_factors,
            settings.iterations,
            trace_losses,
        )


def fit_vectors(
    ratings_with_factors: DataFrame, key: str, settings: Settings
) -> DataFrame:
    """For each `key`, solve for the `factors` that best predict `stars` from the opposite side's `factors`.

    Each partition must be sorted by key, and a `split` column must flag any keys that span partitions.
    Regularization is weighted by `rating_count`. `squared_error` and `penalty` are the key's
    contribution to the loss; `penalty` covers the factors of both sides.
    """
    rule = LeastSquares(settings)

    def compute_terms(batch: pa.RecordBatch) -> KeyedSums:
        return batch.select([0, 1]), rule.terms(
            to_matrix(batch["factors"]), batch["stars"].to_numpy()
        )

    schema = fitted_schema(
        key, ratings_with_factors.schema[key].dataType.simpleString(), rule
    )
    has_split_column = "split" in ratings_with_factors.columns
    ratings = ratings_with_factors.selectExpr(
        key,
        "split" if has_split_column else "false AS split",
        "factors",
        "double(stars) AS stars",
    )
    fitted = ratings.mapInArrow(
        lambda batches: solve_factors(sum_by_key(map(compute_terms, batches)), rule),
        schema,
    )
    return (
        merge_split_entities(fitted, key, rule) if has_split_column else fitted
    ).drop("sums")
