"""Tests that compare personalized recommendations with brute-force scoring using the same latent factors."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.model_support import (
    IN_SCOPE,
    Factors,
    correlation,
    factors_of,
    fit,
    fit_in_memory,
    load_ratings,
    get_initial_factors,
)
from tests.support import (
    assert_top_k_lists,
    assert_same_rows,
    assert_shown_score_is_rescaled,
    sql_rows,
)
from venuerec.model.recommend import recommend_from_catalog
from venuerec.plans import sql
from venuerec.plans.presets import USER_ID
from venuerec.sources.inputs import load

RESTAURANT_IDS_SQL = (
    "SELECT business_id FROM ${listed} WHERE contains(lower(categories), 'restaurant')"
)


def to_ranked_entries(
    rows, group_col: str, item_col: str = "business_id", score_col: str = "score"
) -> list[tuple]:
    return [
        (row[group_col], row["rank"], row[item_col], row[score_col]) for row in rows
    ]


def load_personalized_requests(data_dir: str) -> dict[int, tuple[str, list[str]]]:
    """Map request ID to (user ID, matching business IDs) for requests whose user rated at least one match."""
    ratings = load_ratings(data_dir)
    matches = sql_rows(
        data_dir,
        "SELECT request_id, user_id, list(business_id) FROM ${matches} GROUP BY ALL",
    )
    return {
        request: (user, ids)
        for request, user, ids in matches
        if any((user, business) in ratings for business in ids)
    }


def assert_names_match_catalog(rows, data_dir: str) -> None:
    names_by_id = dict(sql_rows(data_dir, "SELECT business_id, name FROM businesses"))
    assert [row.name for row in rows] == [names_by_id[row.business_id] for row in rows]


def assert_scores_correlate_with_ratings(
    rows, data_dir: str, requests_table: str | None = None
) -> None:
    """Assert that scores correlate with the users' own ratings, provided at least 100 rows have a rating."""
    ratings = load_ratings(data_dir)
    user_by_request = requests_table and dict(
        sql_rows(data_dir, f"SELECT request_id, user_id FROM {requests_table}")
    )
    pairs = (
        (
            user_by_request[row.request_id] if requests_table else row.user_id,
            row.business_id,
        )
        for row in rows
    )
    score_rating_pairs = [
        (row.score, ratings[pair]) for row, pair in zip(rows, pairs) if pair in ratings
    ]
    assert len(score_rating_pairs) < 100 or correlation(score_rating_pairs) > 0.3


def assert_ranked_by_model_or_stars(rows, model: Factors, data_dir: str) -> None:
    personalized_requests = load_personalized_requests(data_dir)
    model_rows = [row for row in rows if row.route == "model"]
    assert_top_k_lists(
        to_ranked_entries(model_rows, "request_id"),
        {
            request: model.scores(*args)
            for request, args in personalized_requests.items()
        },
    )
    assert_shown_score_is_rescaled(model_rows, "request_id")
    assert_names_match_catalog(model_rows, data_dir)
    assert_scores_correlate_with_ratings(model_rows, data_dir, "search_requests")

    star_rankings = sql_rows(
        data_dir,
        "SELECT request_id, rank, 'stars', NULL, name, stars, stars FROM ${star_lists}",
    )
    fallback_rows = [row[:7] for row in rows if row.route != "model"]
    assert_same_rows(
        fallback_rows,
        [entry for entry in star_rankings if entry[0] not in personalized_requests],
    )
    assert model_rows and fallback_rows


@pytest.mark.query("recommend_requests_global")
def test_requests_use_model_or_fall_back_to_star_ranking(spark, data_dir, result):
    assert_ranked_by_model_or_stars(result.rows, factors_of(spark, data_dir), data_dir)


@pytest.mark.query("recommend_requests_per_scope")
def test_each_scope_uses_model_trained_on_its_own_ratings(spark, data_dir, result):
    ratings = load_ratings(data_dir)
    personalized_requests = load_personalized_requests(data_dir)
    rating_counts = Counter(business for _, business in ratings)
    rows_by_request = defaultdict(list)
    for row in sorted(result.rows):
        rows_by_request[row.request_id].append(row)
    assert set(rows_by_request) == set(personalized_requests)
    for request, rows in rows_by_request.items():
        rated_ids = {
            business
            for business in personalized_requests[request][1]
            if business in rating_counts
        }
        assert [row["rank"] for row in rows] == list(
            range(1, min(5, len(rated_ids)) + 1)
        )
        assert len({row.business_id for row in rows} & rated_ids) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.business_id))
        assert {row.training_ratings for row in rows} == {
            sum(rating_counts[business] for business in rated_ids)
        }
    initial_factors = get_initial_factors(spark, rating_counts)
    models = {}
    scores = {}
    for request, (user, matches) in personalized_requests.items():
        if (scope := frozenset(matches)) not in models:
            models[scope] = fit_in_memory(
                {pair: stars for pair, stars in ratings.items() if pair[1] in scope},
                initial_factors,
            )
        scores[request] = models[scope].scores(user, matches)
    assert_top_k_lists(to_ranked_entries(result.rows, "request_id"), scores)
    assert_shown_score_is_rescaled(result.rows, "request_id")
    score_rating_pairs = [
        (
            row.score,
            ratings.get((personalized_requests[row.request_id][0], row.business_id)),
        )
        for row in result.rows
    ]
    assert (
        correlation([pair for pair in score_rating_pairs if pair[1] is not None]) > 0.3
    )


@pytest.mark.query("nearby_personalised")
def test_nearby_businesses_are_ranked_by_prediction_for_known_users(
    spark, data_dir, result
):
    model = factors_of(spark, data_dir)
    scores = defaultdict(dict)
    expected_route_and_distance = {}
    nearby_rows = sql_rows(
        data_dir,
        "SELECT request_id, user_id, business_id, stars, distance_km FROM ${near}",
    )
    for request, user, business, stars, km in nearby_rows:
        expected_route_and_distance[request, business] = (
            "model" if user in model.users else "stars",
            km,
        )
        if user in model.users:
            scores[request] |= model.scores(user, [business])
        elif stars is not None and np.isfinite(stars):
            scores[request][business] = stars
    assert_top_k_lists(to_ranked_entries(result.rows, "request_id"), scores)
    assert_scores_correlate_with_ratings(result.rows, data_dir, "nearby_requests")
    for row in result.rows:
        assert (row.route, row.distance_km) == pytest.approx(
            expected_route_and_distance[row.request_id, row.business_id]
        )


@pytest.mark.query("als_unrated_per_user")
def test_recommends_unrated_restaurants_in_home_city(spark, data_dir, result):
    model = factors_of(spark, data_dir)
    ratings = load_ratings(data_dir)
    locations_sql = "SELECT business_id, lower(trim(coalesce(state, ''))), lower(trim(coalesce(city, ''))) FROM businesses"
    city_by_business = {
        business: (state, city)
        for business, state, city in sql_rows(data_dir, locations_sql)
    }
    restaurants_by_city = defaultdict(list)
    city_counts_by_user = defaultdict(Counter)
    for (restaurant,) in sql_rows(data_dir, RESTAURANT_IDS_SQL):
        restaurants_by_city[city_by_business[restaurant]].append(restaurant)
    for user, business in ratings:
        if business in city_by_business:
            city_counts_by_user[user][city_by_business[business]] += 1
    home_cities = {
        user: max(sorted(counts), key=counts.get)
        for user, counts in city_counts_by_user.items()
    }
    scores = {
        user: model.scores(
            user,
            (
                restaurant
                for restaurant in restaurants_by_city[home_city]
                if (user, restaurant) not in ratings
            ),
        )
        for user, home_city in home_cities.items()
    }
    assert_top_k_lists(to_ranked_entries(result.rows, "user_id"), scores)
    assert all((row.state, row.city) == home_cities[row.user_id] for row in result.rows)


@pytest.mark.query("approx_catalog_top_five")
def test_approximate_catalog_search_has_high_recall_and_stays_within_tolerance(
    spark, data_dir, result
):
    model = factors_of(spark, data_dir)
    restaurants = [
        restaurant for (restaurant,) in sql_rows(data_dir, RESTAURANT_IDS_SQL)
    ]
    exact_top_scores = {
        user: sorted(model.scores(user, restaurants).values(), reverse=True)[:5]
        for user in model.users
    }
    assert Counter(row.user_id for row in result.rows) == dict.fromkeys(model.users, 5)
    for row in result.rows:
        assert row.score == pytest.approx(model.score(row.user_id, row.business_id))
        assert (
            row.score + 0.1 * abs(row.score)
            >= exact_top_scores[row.user_id][row["rank"] - 1] - 1e-6
        )
    assert (
        np.mean(
            [
                row.score >= exact_top_scores[row.user_id][4] - 1e-6
                for row in result.rows
            ]
        )
        > 0.99
    )


@pytest.mark.query("als_scope_top_five")
def test_users_with_ratings_in_scope_get_its_top_scoring_restaurants(
    spark, data_dir, result
):
    model = factors_of(spark, data_dir, IN_SCOPE)
    scores = {user: model.scores(user, model.businesses) for user in model.users}
    assert_top_k_lists(to_ranked_entries(result.rows, "user_id"), scores)
    assert_shown_score_is_rescaled(result.rows, "user_id")
    assert_names_match_catalog(result.rows, data_dir)
    ratings = load_ratings(data_dir, IN_SCOPE)
    assert {row.user_id: row.own_rated for row in result.rows} == Counter(
        user for user, _ in ratings
    )
    score_rating_pairs = [
        (row.score, ratings.get((row.user_id, row.business_id))) for row in result.rows
    ]
    assert (
        correlation([pair for pair in score_rating_pairs if pair[1] is not None]) > 0.3
    )


@pytest.mark.query("als_similar_restaurants")
def test_similar_restaurants_are_ranked_by_cosine_similarity(spark, data_dir, result):
    model = factors_of(spark, data_dir)
    vectors = {
        business: model.businesses[business]
        for _, business in load_ratings(data_dir, IN_SCOPE)
    }
    unit_vectors = {
        business: vector / (np.linalg.norm(vector) or 1)
        for business, vector in vectors.items()
    }
    similarities = {
        business: {
            other: vector @ unit_vectors[other]
            for other in unit_vectors
            if other != business
        }
        for business, vector in unit_vectors.items()
    }
    assert_top_k_lists(
        to_ranked_entries(result.rows, "business_id", "similar_id", "similarity"),
        similarities,
    )
    assert all(
        row.factors == pytest.approx(vectors[row.business_id], abs=1e-3)
        for row in result.rows
    )


@pytest.mark.query("rating_files_recommend")
def test_candidate_lines_are_scored_using_latest_ratings(spark, data_dir, result):
    valid_lines_sql = f"SELECT dataset, user_no, item_no, rating FROM ({sql.get_query_sql('rating_file_load')}) WHERE valid"
    lines = sql_rows(data_dir, f"{valid_lines_sql} ORDER BY rated_ms, rating")
    ratings = {
        (user, item): rating
        for dataset, user, item, rating in lines
        if dataset == "rating"
    }
    model = fit(spark, ratings, "user_id int, business_id int, stars double")
    scores = defaultdict(dict)
    for dataset, user, item, _ in lines:
        if dataset == "candidate" and user in model.users:
            scores[user] |= model.scores(user, [item])
    assert_top_k_lists(to_ranked_entries(result.rows, "user_no", "item_no"), scores)
    assert_shown_score_is_rescaled(result.rows, "user_no")
    assert result.rows and all(
        row.candidates == len(scores[row.user_no]) for row in result.rows
    )


@pytest.mark.query("search_recommend")
def test_single_search_recommends_from_csv_records(spark, data_dir, result):
    scope_sql = """SELECT trim(f[15], ' ') AS id, min(f[23]) FROM ${csv_fields}
               WHERE dataset = 'business' AND id <> '' AND regexp_full_match(f[2], ' *-?[0-9]+([.][0-9]+)? *')
                 AND f[20] ILIKE '%restaurant%' AND f[20] ILIKE '%indian%' AND f[1] ILIKE '%quenmora%'
                 AND f[38] ILIKE '%qz%' GROUP BY id"""
    names_by_id = dict(sql_rows(data_dir, scope_sql))
    reviews_sql = f"SELECT user_id, business_id, stars FROM ({sql.get_query_sql('review_csv_load')})"
    sorted_reviews = sql_rows(data_dir, f"{reviews_sql} ORDER BY review_date, stars")
    model = fit(
        spark,
        {
            (user, business): stars
            for user, business, stars in sorted_reviews
            if business in names_by_id
        },
    )
    assert_top_k_lists(
        to_ranked_entries(result.rows, "route"),
        {"model": model.scores(USER_ID, names_by_id)},
    )
    assert_shown_score_is_rescaled(result.rows, "route")
    assert all(row.name == names_by_id[row.business_id] for row in result.rows)


@pytest.mark.query("rating_files_export")
def test_export_contains_scoped_ratings_and_encodes_requesting_user_as_one(
    data_dir, result
):
    expected_sql = f"""WITH scoped AS (SELECT * FROM ${{ratings}} WHERE {IN_SCOPE})
        SELECT 'rating', user_id, business_id, stars::DOUBLE, epoch_ms(review_date::TIMESTAMP) FROM scoped
        UNION SELECT 'candidate', '{USER_ID}', business_id, 0, NULL FROM scoped"""
    assert_same_rows(
        [(*row[:3], *row[5:]) for row in result.rows], sql_rows(data_dir, expected_sql)
    )
    for id_col, encoded_col in (("user_id", "user_no"), ("business_id", "item_no")):
        ids, encoded_ids = zip(
            *{(row[id_col], row[encoded_col]) for row in result.rows}
        )
        assert (
            len(set(ids)) == len(set(encoded_ids)) == len(ids) and min(encoded_ids) >= 1
        )
    assert all((row.user_no == 1) == (row.user_id == USER_ID) for row in result.rows)
