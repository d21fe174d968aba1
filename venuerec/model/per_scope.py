"""Train one model per scope, using only the ratings of that scope's businesses. Scopes may overlap.

Most scopes are small. Their ratings are shuffled once into batches of scopes, and a single task runs all
iterations for a batch. Larger scopes are fitted together in a distributed job, as disconnected blocks of
one matrix. Both paths use the same initial factors and solve the same equations.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.functions.vectors import to_list_array, to_matrix
from venuerec.model.blocks import Runs, encode_keys
from venuerec.model.dictionary import BUSINESS, SIDES, USER, opposite_side
from venuerec.model.factors import FactorModel, factorize, initial_factors
from venuerec.model.least_squares import LeastSquares
from venuerec.model.matrix import RatingMatrix
from venuerec.model.settings import Settings
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize, materialize_with_metrics

# Maximum number of ratings for a scope to be fitted in a single task.
MAX_BUNDLED_SCOPE_RATINGS = 2_000_000

# Target average number of ratings per batch.
RATINGS_PER_BATCH = 400_000


def train_per_scope(
    ratings: DataFrame, scopes: DataFrame, users: DataFrame, settings: Settings
) -> FactorModel:
    """Train a model per scope (scope_no, business_id), returning all rated businesses but only the given users.

    `users` must hold distinct (scope_no, user_id) pairs, and each user must have rated a business in that scope.
    """
    rating_counts = ratings.groupBy("business_id").count()
    scopes = materialize(lookup_join(scopes, rating_counts, ["business_id"]), "scopes")
    is_large = F.col("size") > MAX_BUNDLED_SCOPE_RATINGS
    scope_sizes, metrics = materialize_with_metrics(
        scopes.groupBy("scope_no").agg(F.sum("count").alias("size")),
        "sizes",
        large=F.count_if(is_large),
        bundled=F.sum(F.when(~is_large, F.col("size"))),
    )

    def select_scope_inputs(large: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
        members, scope_users = scopes.drop("count"), users
        if metrics["large"]:
            large_scopes = scope_sizes.filter(is_large).select("scope_no")
            how = "semi" if large else "anti"
            members, scope_users = (
                lookup_join(df, large_scopes, ["scope_no"], how)
                for df in (members, scope_users)
            )
        return lookup_join(ratings, members, ["business_id"]), members, scope_users

    table = _fit_in_batches(
        *select_scope_inputs(large=False), metrics["bundled"] or 0, settings
    )
    if metrics["large"]:
        scope_ratings, _, scope_users = select_scope_inputs(large=True)
        matrix = RatingMatrix.of(scope_ratings, by=["scope_no"]).reporting_only(
            scope_users
        )
        table = table.unionByName(factorize(matrix, settings).table)
    return FactorModel(table, settings.rank).materialized()


def _fit_in_batches(
    ratings: DataFrame,
    scopes: DataFrame,
    users: DataFrame,
    size: int,
    settings: Settings,
) -> DataFrame:
    num_batches = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size / RATINGS_PER_BATCH),
    )
    initial = scopes.withColumn("factors", initial_factors(settings))
    entities = initial.selectExpr(
        f"'{BUSINESS.kind}' AS kind", "scope_no", "business_id AS entity_id", "factors"
    ).union(users.selectExpr(f"'{USER.kind}'", "scope_no", "user_id", "NULL"))
    entities = materialize(entities, "entities")
    rating_groups, entity_groups = (
        df.withColumn("bundle", F.pmod(F.xxhash64("scope_no"), F.lit(num_batches)))
        .repartition(num_batches, "bundle")
        .groupBy("bundle")
        for df in (
            ratings.selectExpr(
                "scope_no", "user_id", "business_id", "double(stars) AS stars"
            ),
            entities,
        )
    )
    schema = entities.selectExpr(
        "kind", "scope_no", "entity_id", "0L AS rating_count", "factors"
    ).schema.toNullable()
    fitted = rating_groups.cogroup(entity_groups).applyInArrow(
        lambda left, right: _fit_batch(left, right, settings), schema
    )
    return fitted.withColumn("entity_no", F.lit(None).cast("bigint"))


def _fit_batch(ratings: pa.Table, entities: pa.Table, settings: Settings) -> pa.Table:
    """Return fitted factors for `entities`, which must include every business with its initial factors."""
    scope_numbers, scope_codes = encode_keys(ratings["scope_no"].to_numpy())
    codes, side_entities, indices = {}, {}, {}
    for side in SIDES:
        ids = pc.unique(ratings[side.id]).sort()
        keys, codes[side] = encode_keys(_keys(scope_codes, ratings[side.id], ids))
        rows = side_entities[side] = entities.filter(
            pc.equal(entities["kind"], side.kind)
        )
        indices[side] = keys.searchsorted(
            _keys(scope_numbers.searchsorted(rows["scope_no"]), rows["entity_id"], ids)
        )

    runs = {
        side: Runs.of(
            codes[side], codes[opposite_side(side)], ratings["stars"].to_numpy()
        )
        for side in SIDES
    }
    factors = {
        BUSINESS: to_matrix(side_entities[BUSINESS]["factors"])[
            np.argsort(indices[BUSINESS])
        ]
    }
    for side in SIDES * settings.iterations:
        factors[side] = runs[side].fit(
            factors[opposite_side(side)], LeastSquares(settings)
        )
    return pa.concat_tables(
        side_entities[side]
        .select(["kind", "scope_no", "entity_id"])
        .append_column(
            "rating_count", pa.array(np.diff(runs[side].ends, prepend=0)[indices[side]])
        )
        .append_column("factors", to_list_array(factors[side][indices[side]]))
        for side in SIDES
    )


def _keys(
    scope_codes: np.ndarray, ids: pa.ChunkedArray, unique_ids: pa.Array
) -> np.ndarray:
    return (
        scope_codes.astype(np.int64) * len(unique_ids)
        + pc.index_in(ids.cast(unique_ids.type), unique_ids).to_numpy()
    )
