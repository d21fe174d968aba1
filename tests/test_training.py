"""Tests for model training and evaluation against NumPy reference implementations."""

from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.model_support import (
    RATING_SCHEMA,
    Factors,
    correlation,
    factors_of,
    load_ratings,
    solve_ridge,
)
from tests.support import assert_same_rows, create_df, settings, sql_rows
from venuerec.model import factors
from venuerec.model.factors import FactorModel
from venuerec.model.settings import Settings
from venuerec.sources.tables import Table

TRAINING = "review_date < '2016-07-01'"
HELD_OUT = "review_date >= '2016-07-01'"


def group_by_user_and_business(ratings: dict) -> tuple[dict, dict]:
    """Group ratings into {user: {business: stars}} and {business: {user: stars}}."""
    by_user = defaultdict(dict)
    by_business = defaultdict(dict)
    for (user, business), stars in ratings.items():
        by_user[user][business] = by_business[business][user] = stars
    return by_user, by_business


def expected_trace(ratings: dict, iterations: int) -> list[tuple]:
    by_user, by_business = group_by_user_and_business(ratings)
    businesses = {
        key: 0.5 + 0.5 * np.sin(n * np.arange(1, 6))
        for n, key in enumerate(sorted(by_business), 1)
    }
    trace = []
    for iteration in range(1, iterations + 1):
        users = {
            key: solve_ridge([businesses[b] for b in group], list(group.values()))
            for key, group in by_user.items()
        }
        businesses = {
            key: solve_ridge([users[u] for u in group], list(group.values()))
            for key, group in by_business.items()
        }
        error = sum(
            (users[u] @ businesses[b] - stars) ** 2 for (u, b), stars in ratings.items()
        )
        penalty = sum(
            users[u] @ users[u] + businesses[b] @ businesses[b] for u, b in ratings
        )
        trace.append((iteration, error + 0.01 * penalty, np.sqrt(error / len(ratings))))
    return trace


def expected_means(ratings: dict, iterations: int) -> list[tuple]:
    global_mean = mean(ratings.values())
    groups = dict(zip(("user", "business"), group_by_user_and_business(ratings)))
    bias = defaultdict(float)
    for kind, other_kind in [("business", "user"), ("user", "business")] * iterations:
        for key, group in groups[kind].items():
            bias[kind, key] = sum(
                stars - global_mean - bias[other_kind, other_key]
                for other_key, stars in group.items()
            ) / (10 + len(group))
    return [
        (kind, key, len(group), global_mean + bias[kind, key])
        for kind in groups
        for key, group in groups[kind].items()
    ]


def mean_absolute_errors(model: Factors, ratings: dict) -> tuple[float, float]:
    """Return the MAE of the model and of a baseline that always predicts the global mean."""
    global_mean = mean(ratings.values())
    errors = [
        (abs(model.score(*pair) - stars), abs(global_mean - stars))
        for pair, stars in ratings.items()
    ]
    return tuple(np.mean(errors, axis=0))


@pytest.fixture
def odd_ratings(spark, data_dirs):
    ratings = load_ratings(data_dirs["odd"])
    return ratings, create_df(
        spark, [(*pair, stars) for pair, stars in ratings.items()], RATING_SCHEMA
    )


@pytest.mark.query("als_convergence")
def test_convergence_trace_matches_reference_als(data_dir, result):
    assert_same_rows(
        result.rows, expected_trace(load_ratings(data_dir), 10), tolerance=1e-7
    )


@pytest.mark.query("als_parameter_search")
def test_parameter_search_selects_lowest_test_rmse(spark, data_dir, result):
    train_ratings = load_ratings(data_dir, TRAINING)
    model = factors_of(spark, data_dir, TRAINING)
    held_out = load_ratings(data_dir, HELD_OUT)
    test_ratings = {
        (u, b): stars
        for (u, b), stars in held_out.items()
        if u in model.users and b in model.businesses
    }
    global_mean = mean(train_ratings.values())
    rows = sorted(result.rows)

    assert [row[:3] for row in rows] == list(
        zip(range(1, 7), [5] * 3 + [10] * 3, [0.01, 0.1, 0.3] * 2)
    )
    assert {row.test_ratings for row in rows} == {len(test_ratings)}
    assert rows[0].baseline_rmse == pytest.approx(
        mean((global_mean - stars) ** 2 for stars in test_ratings.values()) ** 0.5
    )
    for rmse, ratings in (
        (rows[0].train_rmse, train_ratings),
        (rows[0].test_rmse, test_ratings),
    ):
        errors = [model.score(*pair) - stars for pair, stars in ratings.items()]
        assert rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))), abs=1e-3)
    (best,) = (row for row in rows if row.best)
    assert best.test_rmse == min(row.test_rmse for row in rows)
    assert len(test_ratings) < 1_000 or best.test_rmse < best.baseline_rmse


@pytest.mark.query("als_train_factors")
def test_factors_are_reproducible_and_outperform_mean_baseline(spark, data_dir, result):
    ratings = load_ratings(data_dir)
    model = factors_of(spark, data_dir)
    expected = [
        (kind, key, len(group), tuple(vectors[key]))
        for kind, groups, vectors in zip(
            ("user", "business"), group_by_user_and_business(ratings), model
        )
        for key, group in groups.items()
    ]
    assert_same_rows(result.rows, expected, tolerance=1e-3)
    model_mae, baseline_mae = mean_absolute_errors(model, ratings)
    assert model_mae < baseline_mae


@pytest.mark.query("als_score_pairs")
def test_saved_model_scores_tip_pairs_with_known_user_and_business(
    spark, data_dir, result
):
    ratings = load_ratings(data_dir)
    model = factors_of(spark, data_dir)
    expected = [
        (
            u,
            b,
            ratings.get((u, b)),
            tuple(model.users[u]),
            tuple(model.businesses[b]),
            model.score(u, b),
        )
        for u, b in sql_rows(data_dir, "SELECT DISTINCT user_id, business_id FROM tips")
        if u in model.users and b in model.businesses
    ]
    assert_same_rows(result.rows, expected, tolerance=1e-3)


@pytest.mark.query("als_fold_in_users")
def test_fold_in_fits_new_users_to_fixed_business_factors(spark, data_dir, result):
    model = factors_of(spark, data_dir, "review_date < '2016-01-01'")
    ratings = load_ratings(data_dir)
    new_ratings = {
        (u, b): stars
        for (u, b), stars in ratings.items()
        if u not in model.users and b in model.businesses
    }
    expected = []
    for user, user_ratings in group_by_user_and_business(new_ratings)[0].items():
        business_vectors = [model.businesses[business] for business in user_ratings]
        user_vector = solve_ridge(business_vectors, list(user_ratings.values()))
        for (business, stars), vector in zip(user_ratings.items(), business_vectors):
            expected.append(
                (
                    user,
                    business,
                    stars,
                    len(user_ratings),
                    tuple(user_vector),
                    tuple(vector),
                    user_vector @ vector,
                )
            )
    assert expected
    assert_same_rows(result.rows, expected, tolerance=1e-3)


@pytest.mark.query("als_holdout_predictions")
def test_holdout_predictions_use_only_training_ratings(spark, data_dir, result):
    model = factors_of(spark, data_dir, TRAINING)
    global_mean = mean(load_ratings(data_dir, TRAINING).values())
    expected = []
    for (u, b), stars in load_ratings(data_dir, HELD_OUT).items():
        status = (
            "new_user"
            if u not in model.users
            else "new_business" if b not in model.businesses else "scored"
        )
        prediction = np.clip(model.score(u, b), 1, 5) if status == "scored" else None
        expected.append((u, b, stars, status, global_mean, prediction))
    assert_same_rows(result.rows, expected, tolerance=1e-3)
    scored = [
        (row.prediction, row.stars) for row in result.rows if row.status == "scored"
    ]
    assert len(scored) < 1_000 or correlation(scored) > 0


@pytest.mark.query("als_ranking_quality")
def test_averages_top_five_ratings_per_user_and_ranking_strategy(
    spark, data_dir, result
):
    model = factors_of(spark, data_dir, TRAINING)
    business_stars = dict(
        sql_rows(
            data_dir, "SELECT business_id, stars FROM businesses WHERE isfinite(stars)"
        )
    )
    expected = []
    for user, held_out in group_by_user_and_business(load_ratings(data_dir, HELD_OUT))[
        0
    ].items():
        ratings = {
            key: stars
            for key, stars in held_out.items()
            if key in business_stars and key in model.businesses
        }
        if user in model.users and len(ratings) > 5:
            strategy_scores = (
                model.scores(user, ratings),
                business_stars,
                ratings,
                {key: -stars for key, stars in ratings.items()},
            )
            rankings = (
                sorted((-scores[key], key) for key in ratings)[:5]
                for scores in strategy_scores
            )
            expected.append(
                (
                    user,
                    len(ratings),
                    *(
                        sum(ratings[key] for _, key in top_five) / 5
                        for top_five in rankings
                    ),
                )
            )
    assert expected
    assert_same_rows(result.rows, expected)


@pytest.mark.query("rating_bias_baseline")
def test_biases_match_reference_after_ten_iterations(data_dir, result):
    assert_same_rows(result.rows, expected_means(load_ratings(data_dir), 10))


@pytest.mark.query("rating_graph_components")
def test_islands_equal_a_flood_fill(data_dir, result):
    by_user, by_business = group_by_user_and_business(load_ratings(data_dir))
    component_ids = {}
    for start in sorted(by_business):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            raters = {user for business in frontier for user in by_business[business]}
            frontier = {
                business for user in raters for business in by_user[user]
            } - component_ids.keys()
    business_counts = Counter(component_ids.values())
    user_counts = Counter(component_ids[min(group)] for group in by_user.values())
    assert_same_rows(
        result.rows,
        [
            (key, root, business_counts[root], user_counts[root])
            for key, root in component_ids.items()
        ],
    )


def test_fold_in_appends_to_saved_model_idempotently(spark, odd_ratings, tmp_path):
    before = Factors.of(
        factors.train_and_save(odd_ratings[1], Table(spark, str(tmp_path)))
    )
    new_ratings = create_df(
        spark,
        [("arrival", "hot", 4.0), ("u1", "hot", 1.0), ("lost", "unknown", 2.0)],
        RATING_SCHEMA,
    )
    assert factors.fold_in_users(str(tmp_path), new_ratings).count() == 1
    assert factors.fold_in_users(str(tmp_path), new_ratings).count() == 0
    after = Factors.of(FactorModel.load(spark, str(tmp_path)))
    assert after.score("arrival", "hot") == pytest.approx(4.0, abs=0.1)
    del after.users["arrival"]
    np.testing.assert_equal(after, before)


@pytest.mark.parametrize("setting", ["rank", "iterations", "regularization"])
def test_settings_must_be_positive(setting):
    with pytest.raises(ValueError):
        Settings(**{setting: 0})
