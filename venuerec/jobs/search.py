"""Single-query restaurant search by food, city and state."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.text import fold_case
from venuerec.jobs.catalog import (
    max_stars_per_name,
    is_restaurant,
    deduplicate_businesses,
)
from venuerec.jobs.ratings import latest_ratings
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import top_overall


@dataclass(frozen=True)
class Search:
    """A user's search terms. Each is a case-insensitive literal substring; an empty one matches all."""

    food: str = ""
    city: str = ""
    state: str = ""

    def matches(self) -> Column:
        return (
            is_restaurant()
            & fold_case("categories").contains(fold_case(F.lit(self.food)))
            & fold_case("city").contains(fold_case(F.lit(self.city)))
            & fold_case("state").contains(fold_case(F.lit(self.state)))
        )


def find_restaurants(businesses: DataFrame, query: Search) -> DataFrame:
    """Return the deduplicated restaurants that match the query, which make up its scope."""
    return deduplicate_businesses(
        businesses.filter(query.matches()),
        "name",
        "city",
        "state",
        "categories",
        "stars",
    )


def reviews_in_scope(
    businesses: DataFrame, reviews: DataFrame, query: Search
) -> DataFrame:
    """Filter `reviews` to restaurants that match the query, leaving the columns unchanged."""
    matching_ids = deduplicate_businesses(businesses.filter(query.matches()))
    return lookup_join(reviews, matching_ids, ["business_id"], "semi").select(
        *reviews.columns
    )


def ratings_in_scope(
    businesses: DataFrame, reviews: DataFrame, query: Search
) -> DataFrame:
    """Return the latest ratings of matching restaurants. Other reviews are filtered out before any shuffle."""
    return latest_ratings(reviews_in_scope(businesses, reviews, query))


def candidates(
    businesses: DataFrame, reviews: DataFrame, query: Search, user_id: str
) -> DataFrame:
    """Return the rated restaurants that match the query, with their rater count and the user's own rating."""
    own_stars = F.when(F.col("user_id") == user_id, F.col("stars"))
    rating_stats = (
        ratings_in_scope(businesses, reviews, query)
        .groupBy("business_id")
        .agg(F.count("*").alias("raters"), F.max(own_stars).alias("own_stars"))
    )
    return deduplicate_businesses(businesses.filter(query.matches()), "name").join(
        rating_stats, "business_id"
    )


def top_rated_names(
    businesses: DataFrame, query: Search, k: int = defaults.TOP_K
) -> DataFrame:
    """Return the `k` highest-rated distinct names as (rank, name, stars), the fallback for cold-start users."""
    names = max_stars_per_name(businesses.filter(query.matches()))
    return top_overall(names, [F.desc("stars"), "name"], k).select(
        "rank", "name", "stars"
    )
