"""In-memory ratings and factors for checking the model jobs against brute-force reference results."""

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from tests.support import create_df, sql_rows
from venuerec.model.dictionary import SIDES
from venuerec.model.factors import FactorModel, train

RATING_SCHEMA = "user_id string, business_id string, stars double"
IN_SCOPE = "business_id IN (SELECT business_id FROM ${scope})"


class Factors(NamedTuple):
    users: dict[str, np.ndarray]
    businesses: dict[str, np.ndarray]

    @classmethod
    def of(cls, model: FactorModel) -> "Factors":
        return cls(
            *(
                {key: np.array(vector) for key, vector in model.vectors(side).collect()}
                for side in SIDES
            )
        )

    def score(self, user_id: str, business_id: str) -> float:
        return float(self.users[user_id] @ self.businesses[business_id])

    def scores(self, user_id: str, business_ids) -> dict[str, float]:
        """Return the user's predicted score for each business, skipping businesses without factors."""
        return {
            key: self.score(user_id, key)
            for key in business_ids
            if key in self.businesses
        }


def load_ratings(data_dir: str, condition: str = "true") -> dict[tuple[str, str], int]:
    rows = sql_rows(
        data_dir,
        "SELECT user_id, business_id, stars FROM ${ratings} WHERE " + condition,
    )
    return {(user_id, business_id): stars for user_id, business_id, stars in rows}


def fit(
    spark: SparkSession, ratings: dict[tuple, float], schema: str = RATING_SCHEMA
) -> Factors:
    """Train factors on `ratings`. Training is deterministic, so any job with the same ratings gets the same factors."""
    return Factors.of(
        train(
            create_df(
                spark, [(*pair, stars) for pair, stars in ratings.items()], schema
            )
        )
    )


@cache
def factors_of(spark: SparkSession, data_dir: str, condition: str = "true") -> Factors:
    return fit(spark, load_ratings(data_dir, condition))


def solve_ridge(
    fixed_factors: list[np.ndarray], stars: list[float], regularization: float = 0.01
) -> np.ndarray:
    """Solve the ridge regression of `stars` on `fixed_factors`, scaling regularization by the number of ratings."""
    features = np.array(fixed_factors)
    return np.linalg.solve(
        features.T @ features
        + regularization * len(features) * np.eye(features.shape[1]),
        features.T @ stars,
    )


def get_initial_factors(spark: SparkSession, business_ids) -> dict[str, np.ndarray]:
    init_expr = (
        "transform(sequence(1, 5), k -> pmod(xxhash64(id, k, 0), 1000003) / 1000003D)"
    )
    rows = (
        create_df(spark, zip(business_ids), "id string")
        .selectExpr("id", init_expr)
        .collect()
    )
    return {key: np.array(vector) for key, vector in rows}


def fit_in_memory(
    ratings: dict[tuple, float], initial_factors: dict[str, np.ndarray]
) -> Factors:
    """Run ten ALS iterations on the dense rating matrix."""
    (users, rows), (businesses, columns) = (
        np.unique(side, return_inverse=True) for side in zip(*ratings)
    )
    rated_mask, stars = np.zeros((2, len(users), len(businesses)))
    rated_mask[rows, columns], stars[rows, columns] = 1, list(ratings.values())

    def solve_factors(fixed_factors, rated_mask, stars):
        gram_matrices = np.tensordot(
            rated_mask,
            fixed_factors[:, :, None] * fixed_factors[:, None] + 0.01 * np.eye(5),
            1,
        )
        return np.linalg.solve(gram_matrices, (stars @ fixed_factors)[..., None])[
            ..., 0
        ]

    business_factors = np.array([initial_factors[key] for key in businesses])
    for _ in range(10):
        user_factors = solve_factors(business_factors, rated_mask, stars)
        business_factors = solve_factors(user_factors, rated_mask.T, stars.T)
    return Factors(
        dict(zip(users, user_factors)), dict(zip(businesses, business_factors))
    )


def correlation(pairs: list[tuple[float, float]]) -> float:
    return float(np.corrcoef(np.array(pairs).T)[0, 1])
