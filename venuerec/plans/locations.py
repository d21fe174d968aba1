"""Geospatial queries for businesses near a user."""

from pyspark.sql import DataFrame, SparkSession

from venuerec.jobs import index, nearby, reach
from venuerec.plans.presets import RESTAURANTS_NEARBY, SEARCH
from venuerec.runtime.scratch import scratch_path
from venuerec.sources.inputs import load, load_all
from venuerec.sources.tables import overwrite_table


def nearby_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five nearby businesses in one category, then overwrite them with the overall top five."""
    documents = load(spark, data_dir, "index_docs")
    result_path = scratch_path(spark, "result")
    index.recommend_nearby(documents, result_path, index.Vicinity(category=SEARCH.food))
    return index.recommend_nearby(documents, result_path).rows


def nearby_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexed restaurant documents within 5 km of the user, with their distance."""
    documents = RESTAURANTS_NEARBY.documents(load(spark, data_dir, "index_docs"))
    return documents.selectExpr(
        "doc_id", "business_id", "name", "star_value AS stars", "distance_km"
    )


def nearby_top_five_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five nearby businesses from the 150 top-rated documents, showing which ones dominate that set."""
    return index.top_k_from_top_documents(load(spark, data_dir, "index_docs"))


def result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one map-ready result document per business in the raw index."""
    return overwrite_table(
        index.build_map_documents(load(spark, data_dir, "index_docs")),
        scratch_path(spark, "documents"),
    )


def index_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw index into map cells at three zoom levels."""
    return index.aggregate_map_cells(load(spark, data_dir, "index_docs"))


def nearby_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user location to all businesses in the requested category within 5 km."""
    return nearby.join_nearby_businesses(
        *load_all(spark, data_dir, "nearby_requests", "businesses")
    )


def nearby_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five top-rated businesses within 5 km of each user location."""
    requests, businesses = load_all(spark, data_dir, "nearby_requests", "businesses")
    return nearby.publish_top_rated(
        requests, businesses, scratch_path(spark, "lists")
    ).rows


def nearby_unreviewed_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five restaurants near each user's latest location that they have not reviewed."""
    return nearby.top_k_unreviewed(
        *load_all(spark, data_dir, "nearby_requests", "businesses", "reviews")
    )


def nearest_five_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest restaurants to each user location, with no distance limit."""
    return nearby.find_nearest_businesses(
        *load_all(spark, data_dir, "nearby_requests", "businesses")
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each business is within a request's radius, in its top five, and ranked first."""
    return reach.compute_exposure(
        *load_all(spark, data_dir, "nearby_requests", "businesses")
    )


def approx_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the distance from users to nearby businesses per category, to evaluate the radius."""
    return reach.estimate_distance_percentiles(
        *load_all(spark, data_dir, "nearby_requests", "businesses")
    )


def nearby_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where requests for a category match fewer than five businesses within 5 km."""
    return reach.find_unmet_demand(
        *load_all(spark, data_dir, "nearby_requests", "businesses")
    )
