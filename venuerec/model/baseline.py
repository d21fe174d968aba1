"""Baseline predictor: a rating is modeled as the global mean plus a business bias and a user bias."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.model.dictionary import USER, get_side_entries
from venuerec.model.matrix import RatingMatrix
from venuerec.model.sums import UpdateRule


@dataclass(frozen=True)
class DampedBias(UpdateRule):
    """Single-factor update: the damped mean residual after subtracting the global mean and the opposite side's bias."""

    mean: float
    damping: float

    def terms(self, other_factors: np.ndarray, stars: np.ndarray) -> np.ndarray:
        return np.vstack(
            [stars - other_factors[:, 0] - self.mean, np.ones(len(stars))]
        ).T

    def solve(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, :1] / (sums[:, 1:] + self.damping)


def adjusted_means(
    ratings: DataFrame, iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Return the global mean plus each user or business bias as (kind, entity_id, rating_count, adjusted_mean).

    Each iteration updates the business biases, then the user biases. `damping` acts as that many extra
    ratings at the global mean, shrinking entities with few ratings toward it.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    matrix = RatingMatrix.of(ratings)
    mean = matrix.cells.agg(F.avg("stars")).first()[0] or 0.0
    initial_biases = get_side_entries(matrix.dictionary, USER).selectExpr(
        "user_no", "array(0D) AS factors"
    )
    with matrix.laid_out() as layout:
        result = layout.alternate(
            DampedBias(mean, damping), USER, initial_biases, iterations
        )
    return matrix.with_ids(result.users, result.businesses, "factors").select(
        "kind",
        "entity_id",
        "rating_count",
        (F.col("factors")[0] + mean).alias("adjusted_mean"),
    )
