"""Queries that search and browse businesses by category, city and state."""

from pyspark.sql import DataFrame, SparkSession

from venuerec.jobs import catalog, search, search_batch
from venuerec.plans.presets import SEARCH, USER_ID
from venuerec.runtime.scratch import scratch_path
from venuerec.sources.inputs import load, load_all
from venuerec.sources.tables import overwrite_table


def business_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the restaurants that match a food category, city and state."""
    return search.find_restaurants(load(spark, data_dir, "businesses"), SEARCH)


def scope_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reviews of the restaurants matching a search."""
    return search.reviews_in_scope(
        *load_all(spark, data_dir, "businesses", "reviews"), SEARCH
    )


def scope_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's candidate restaurants for a search, with the user's own rating."""
    return search.candidates(
        *load_all(spark, data_dir, "businesses", "reviews"), SEARCH, USER_ID
    )


def fallback_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated restaurant names for a search, as the cold-start fallback."""
    return search.top_rated_names(load(spark, data_dir, "businesses"), SEARCH)


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each search request, including requests with no results."""
    return search_batch.count_matches(
        *load_all(spark, data_dir, "search_requests", "businesses")
    )


def empty_search_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zero-result search by cause: its location, its food category or their combination."""
    return search_batch.explain_empty_searches(
        *load_all(spark, data_dir, "search_requests", "businesses")
    )


def request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each search request to either the model or the star-rating fallback."""
    return search_batch.route_requests(
        *load_all(spark, data_dir, "search_requests", "businesses", "reviews")
    )


def fallback_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five restaurant names by stars for each search request."""
    return search_batch.rank_by_stars(
        *load_all(spark, data_dir, "search_requests", "businesses")
    )


def rescaled_mean_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five restaurants by mean rating for each search request, with their display scores."""
    return search_batch.rank_by_mean_rating(
        *load_all(spark, data_dir, "search_requests", "businesses", "reviews")
    )


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category string into one row per business and category, for filter menus."""
    return catalog.explode_categories(load(spark, data_dir, "businesses"))


def stars_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restaurants with the same name into a single star rating."""
    return catalog.aggregate_restaurant_chains(load(spark, data_dir, "businesses"))


def city_category_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five top-rated restaurants per state, city and category."""
    top_restaurants = catalog.top_k_per_city_and_category(
        load(spark, data_dir, "businesses")
    )
    return overwrite_table(top_restaurants, scratch_path(spark, "lists"))


def approx_scope_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reviewer, restaurant and rating counts per city, to show which have enough training data."""
    return catalog.estimate_city_sizes(
        *load_all(spark, data_dir, "businesses", "reviews")
    )
