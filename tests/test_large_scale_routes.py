"""Tests that the shuffle, salted and tiled join strategies return the same results as broadcast joins."""

import pytest

from tests import test_estimates, test_recommendations, test_training
from tests.support import assert_same_rows, parametrize_queries, sql_rows
from venuerec.plans import sql

QUERIES_WITH_MULTIPLE_STRATEGIES = [
    "nearest_five_restaurants",
    "recommendation_exposure",
    "nearby_per_request",
    "nearby_unreviewed_per_user",
    "nearby_join",
    "request_routes",
    "rescaled_mean_per_request",
    "empty_search_causes",
    "business_categories",
    "business_tip_incremental",
    "csv_business_tip_merge",
    "id_dictionary_extend",
    "latest_rating",
    "misplaced_businesses",
    "rating_encoding",
    "scope_reviews",
    "stream_tip_enrich",
]


@pytest.mark.query("nearby_personalised")
@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_personalized_recommendations_in_dense_city(spark, data_dir, result):
    test_recommendations.test_nearby_businesses_are_ranked_by_prediction_for_known_users(
        spark, data_dir, result
    )


@parametrize_queries(QUERIES_WITH_MULTIPLE_STRATEGIES)
@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_query_matches_reference_sql_without_broadcasts(name, data_dir, result):
    assert_same_rows(result.rows, sql_rows(data_dir, sql.get_query_sql(name)))


@pytest.mark.query("approx_distance_percentiles")
@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_distance_percentiles_in_dense_city(data_dir, result):
    test_estimates.test_distance_percentiles_are_within_one_percentile(data_dir, result)


@pytest.mark.query("rating_graph_components")
@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_connected_components_without_broadcasts(data_dir, result):
    test_training.test_islands_equal_a_flood_fill(data_dir, result)
