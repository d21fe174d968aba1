"""Tests that training iterations shuffle only factors, not ratings, and send no data through the driver."""

from itertools import groupby

import numpy as np
import pytest

from tests.model_support import RATING_SCHEMA, fit_in_memory, get_initial_factors
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    create_df,
    rows_produced,
    settings,
)
from tests.test_work_done import reviews
from venuerec.jobs.ratings import RatingStore, latest_ratings
from venuerec.model import blocks, per_scope
from venuerec.model.factors import FactorModel, score_known_pairs
from venuerec.model.matrix import RatingMatrix
from venuerec.model.recommend import recommend_from_catalog
from venuerec.model.settings import Settings
from venuerec.plans import models, discover_queries
from venuerec.runtime.sizing import scanned_bytes
from venuerec.sources.inputs import input_path, load

USERS, BUSINESSES = 300, 200
RATINGS = USERS * BUSINESSES

# Maximum shuffle bytes per rating for each query: enough to read, index and partition the ratings once.
SHUFFLE_BUDGETS = {
    "recommend_requests_per_scope": 150,
    "approx_catalog_top_five": 150,
    "als_unrated_per_user": 250,
    "als_similar_restaurants": 150,
    "als_train_factors": 150,
    "als_convergence": 150,
    "recommend_requests_global": 150,
    "nearby_personalised": 150,
    "stream_model_refresh": 300,
    "als_score_pairs": 150,
    "als_ranking_quality": 150,
    "als_holdout_predictions": 150,
}

QUERIES_WITH_FEW_FACTORS = [
    "als_fold_in_users",
    "rating_bias_baseline",
    "rating_files_recommend",
]


@pytest.fixture(scope="module")
def dense_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables in which every user has rated every restaurant in a single city."""
    user_expr = f"id div {BUSINESSES}"
    business_expr = f"id % {BUSINESSES}"
    stars_expr = "pmod(hash(id), 5) + 1"
    id_columns = f"string({user_expr}) user_id, string({business_expr}) business_id"
    request_columns = (
        "id request_id, string(id) user_id, TIMESTAMP '2017-01-01' requested_at"
    )
    location_columns = "'quenmora' city, 'qz' state"
    date_expr = "date_add(DATE '2012-01-01', pmod(hash(id, 1), 1800))"
    line_expr = f"concat_ws('::', {user_expr}, {business_expr}, {stars_expr}, 0)"
    tables = {
        "reviews": (
            RATINGS,
            f"id review_id, {id_columns}, {stars_expr} stars, {date_expr} review_date",
        ),
        "rating_lines": (RATINGS, f"id line_id, 'rating' dataset, {line_expr} line"),
        "tips": (10, id_columns),
        "search_requests": (10, f"{request_columns}, '' food, {location_columns}"),
        "nearby_requests": (10, f"{request_columns}, 0D ulat, 0D ulon, '' category"),
        "businesses": (
            BUSINESSES,
            f"{id_columns}, string(id) name, {location_columns}, 'Indian Restaurants' categories, 3D stars, 0D latitude, 0D longitude",
        ),
    }
    data_dir = str(tmp_path_factory.mktemp("dense"))
    for name, (count, columns) in tables.items():
        spark.sql(f"SELECT {columns} FROM range(0, {count}, 1, 2)").write.parquet(
            input_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_iterations_do_not_shuffle_ratings(spark, dense_dir, name):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: discover_queries()[name](spark, dense_dir).collect()
    )
    assert 0 < shuffle_bytes / RATINGS < SHUFFLE_BUDGETS[name]


@pytest.mark.parametrize("most_bundled", [0, 100, 1_000])
def test_bundled_and_large_scopes_are_trained_independently(
    spark, most_bundled, monkeypatch
):
    monkeypatch.setattr(per_scope, "MAX_BUNDLED_SCOPE_RATINGS", most_bundled)
    ratings = {
        (f"u{u}", f"b{b}"): 1.1 + (u + b * b) % 4
        for u in range(30)
        for b in range(12)
        if u * b % 5 < 3
    }
    scope_businesses = [
        (scope, f"b{b}") for scope in range(1, 13) for b in range(scope)
    ]
    model = per_scope.train_per_scope(
        create_df(
            spark, [(*pair, stars) for pair, stars in ratings.items()], RATING_SCHEMA
        ),
        create_df(
            spark,
            [*scope_businesses, (1, "unrated")],
            "scope_no bigint, business_id string",
        ),
        create_df(
            spark,
            [(scope, "u7") for scope in range(1, 13)],
            "scope_no bigint, user_id string",
        ),
        Settings(),
    )
    initial_factors = get_initial_factors(spark, {key for _, key in scope_businesses})
    expected = []
    for scope in range(1, 13):
        scope_ratings = {
            pair: stars
            for pair, stars in ratings.items()
            if (scope, pair[1]) in scope_businesses
        }
        user_factors, business_factors = fit_in_memory(scope_ratings, initial_factors)
        for key, vector in (business_factors | {"u7": user_factors["u7"]}).items():
            expected.append(
                (
                    scope,
                    str(key),
                    sum(key in pair for pair in scope_ratings),
                    vector.tolist(),
                )
            )
    assert_same_rows(
        model.table.select("scope_no", "entity_id", "rating_count", "factors"),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_FEW_FACTORS)
def test_iterations_do_not_broadcast_small_factor_tables(spark, dense_dir, name):
    with rows_produced(spark) as row_counts:
        discover_queries()[name](spark, dense_dir).collect()
    assert row_counts["BroadcastExchange"] < 4 * (USERS + BUSINESSES)


def test_ratings_are_compressed_when_shuffled_to_blocks(spark, dense_dir):
    matrix = RatingMatrix.of(load(spark, dense_dir, "reviews"))

    def build_layout() -> None:
        with matrix.laid_out() as layout:
            assert layout.partitions > 1

    assert 0 < measure_shuffle_bytes(spark, build_layout) / RATINGS < 10


def test_training_ratings_are_clustered_by_user(spark, dense_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ratings_df = models._ratings(spark, dense_dir)
    assert len(list(groupby(ratings_df.select("user_id").collect()))) == USERS
    assert_same_rows(ratings_df, latest_ratings(load(spark, dense_dir, "reviews")))


def test_factor_messages_are_compressed_losslessly():
    factors = np.random.default_rng(0).normal(size=(20_000, 5))
    indices = np.arange(20_000)
    factors[0] = [np.nan, np.inf, -0.0, 5e-324, 1e308]
    messages = blocks.RoutingTable(
        indices, indices < 0, np.array([3]), np.array([0]), indices
    ).parcels(1, factors)
    assert messages["content"].nbytes < 0.95 * factors.nbytes
    decoded = blocks._decode_received_factors(
        messages[::-1], blocks.Runs.of(indices, indices, np.ones(len(indices)))
    )
    assert decoded.tobytes() == factors.tobytes()


def test_rating_store_snapshot_preserves_user_clustering(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    for batch_id, (count, stars) in enumerate([(5_000, 3), (500, 5), (8_000, 1)]):
        store.apply(reviews(spark, count, stars), batch_id)
    snapshot_rows = []
    merged_df = store.read().select("user_id", "business_id", "review_date", "stars")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: snapshot_rows.extend(store.snapshot().collect())
    )
    assert shuffle_bytes < 0.8 * measure_shuffle_bytes(spark, merged_df.collect)
    assert_same_rows(snapshot_rows, merged_df)


def test_joining_ratings_to_scored_pairs_needs_no_extra_shuffle(spark):
    rows = [
        ("user", "u", 1, [2.0]),
        ("business", "a", 1, [1.5]),
        ("business", "b", 2, [0.5]),
    ]
    model = FactorModel(
        create_df(
            spark,
            rows,
            "kind string, entity_id string, entity_no bigint, factors array<double>",
        ),
        1,
    )
    tip_pairs = [("u", "a"), ("u", "a"), ("u", "b"), ("u", "unknown"), (None, "a")]
    pairs_df = create_df(spark, tip_pairs, "user_id string, business_id string")
    scored_df, metrics = score_known_pairs(
        model, pairs_df, create_df(spark, [("u", "a", 4.0)], RATING_SCHEMA)
    )
    assert measure_shuffle_bytes(spark, scored_df.collect) == 0
    assert_same_rows(
        scored_df.select("business_id", "stars", "score"),
        [("a", 4.0, 3.0), ("b", None, 1.0)],
    )
    assert metrics == {"dropped_pairs": 2}


def test_materialized_ratings_are_smaller_than_raw_business_ids(spark, tmp_path):
    count, id_bytes = 20_000, 32
    reviews_df = reviews(spark, count).selectExpr(
        "user_id", "md5(business_id) AS business_id", "stars", "review_date"
    )
    reviews_df.write.parquet(input_path(tmp_path, "reviews"))
    ratings_df = models._ratings(spark, str(tmp_path))
    assert ratings_df.count() == count
    assert scanned_bytes(ratings_df) < 0.8 * id_bytes * count
