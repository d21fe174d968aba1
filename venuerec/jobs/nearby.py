"""Batch proximity search over many user locations.

A business is near a request if it lies within the radius and its categories contain the request's
category as a case-sensitive substring. Rows without valid coordinates are ignored.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.geo import is_valid_point
from venuerec.functions.text import is_finite, null_to_empty
from venuerec.jobs.catalog import deduplicate_businesses
from venuerec.jobs.outcome import JobResult, report
from venuerec.operators.joins import lookup_join
from venuerec.operators.metrics import GreatCircle
from venuerec.operators.radius import (
    PLACE,
    PROBE,
    is_dense,
    radius_join,
    sum_weights_within_radius,
)
from venuerec.operators.radius_search import RadiusSearch, Ranking
from venuerec.operators.ranking import first_per_group
from venuerec.operators.substrings import substring_join
from venuerec.operators.vector_search import VectorSearch
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import materialize_unless_scan
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.tables import overwrite_table

RESTAURANT_CATEGORY = "Restaurants"


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with valid coordinates. A null category becomes an empty string, which matches all."""
    return requests.filter(is_valid_point(PROBE)).withColumn(
        "category", null_to_empty("category")
    )


def latest_request_per_user(requests: DataFrame) -> DataFrame:
    """Return the latest request with valid coordinates for each non-null `user_id`."""
    user_requests = filter_valid_requests(requests).filter("user_id IS NOT NULL")
    return first_per_group(
        user_requests, ["user_id"], [F.desc("requested_at"), F.desc("request_id")]
    )


def get_business_locations(businesses: DataFrame) -> DataFrame:
    """Return deduplicated businesses that have a valid location, with coordinates, `categories` and `stars`."""
    return deduplicate_businesses(
        businesses.filter(is_valid_point(PLACE)),
        *PLACE,
        null_to_empty("categories").alias("categories"),
        "stars"
    )


@dataclass(frozen=True)
class Surroundings:
    """Places prepared for spatial joins with one table of requests, given as probes with coordinates and a `category`.

    For sparse data, each request is compared with the places in its neighbouring grid cells. Where that
    would be quadratic, `dense` mode replicates each place for every requested category that it matches.
    This makes the category a join key and lets rankings and counts avoid enumerating every pair.
    """

    places: DataFrame
    radius_km: float
    dense: bool

    @classmethod
    def of(
        cls, requests: DataFrame, places: DataFrame, radius_km: float
    ) -> "Surroundings":
        if not is_dense(filter_valid_requests(requests), places, radius_km):
            return cls(places, radius_km, dense=False)
        return cls.by_category(requests, places, radius_km)

    @classmethod
    def by_category(
        cls, requests: DataFrame, places: DataFrame, radius_km: float
    ) -> "Surroundings":
        """Build an instance in dense mode, regardless of how the places and requests are distributed."""
        category_matches = substring_join(
            filter_valid_requests(requests), places, {"category": "categories"}
        )
        return cls(
            lookup_join(
                materialize_unless_scan(places), category_matches, ["categories"]
            ).drop("categories"),
            radius_km,
            dense=True,
        )

    @property
    def matched_on(self) -> list[str]:
        """The columns of `places` used to match probes."""
        return ["category" if self.dense else "categories", *PLACE]

    def with_places(self, places: DataFrame) -> "Surroundings":
        """Return a copy that uses a filtered or aggregated version of the places."""
        return replace(self, places=places)

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Join each probe to every nearby place. The output has the schema of `radius_join`."""
        if self.dense:
            return radius_join(probes, self.places, self.radius_km, ["category"])
        return radius_join(probes, self.places, self.radius_km).filter(
            "contains(categories, category)"
        )

    def best(self, probes: DataFrame, ranking: Ranking, k: int) -> DataFrame:
        """Return the top `k` places near each probe as (request_id, rank, business_id, score, distance_km)."""
        search = RadiusSearch(
            "request_id", "business_id", ranking, self.radius_km, k, ["category"]
        )
        return (
            search.run(probes, self.places)
            if self.dense
            else search.among(self.pairs(probes))
        )

    def best_starred(self, requests: DataFrame, k: int) -> DataFrame:
        """Like `best`, with `stars` as the score."""
        probes = filter_valid_requests(requests).select(
            "request_id", "category", *PROBE
        )
        rated_places = self.places.filter(is_finite("stars")).select(
            "business_id", "stars", *self.matched_on
        )
        return (
            self.with_places(rated_places)
            .best(probes, Ranking(F.col("stars")), k)
            .withColumnRenamed("score", "stars")
        )

    def demand(self, probes: DataFrame) -> DataFrame:
        """Sum the `weight` of nearby probes for each business that has any. Probes must be distinct."""
        if self.dense:
            matches = sum_weights_within_radius(
                probes, self.places, self.radius_km, ["category"]
            )
        else:
            matches = self.pairs(probes)
        return matches.groupBy("business_id").agg(F.sum("weight").alias("weight"))


def join_nearby_businesses(
    requests: DataFrame, businesses: DataFrame, radius_km: float = defaults.RADIUS_KM
) -> DataFrame:
    """Join each request to every nearby business."""
    surroundings = Surroundings.of(
        requests, get_business_locations(businesses).drop("stars"), radius_km
    )
    pairs = surroundings.pairs(
        filter_valid_requests(requests).select("request_id", "category", *PROBE)
    )
    return pairs.select("request_id", "business_id", "distance_km")


def publish_top_rated(
    requests: DataFrame,
    businesses: DataFrame,
    result_path: str,
    radius_km: float = defaults.RADIUS_KM,
    k: int = defaults.TOP_K,
) -> JobResult:
    """Overwrite the result table with each request's top `k` businesses, and count requests without valid coordinates."""
    recommendations, invalid_count = run_concurrently(
        requests.sparkSession,
        lambda: Surroundings.of(
            requests, get_business_locations(businesses), radius_km
        ).best_starred(requests, k),
        lambda: requests.filter(~is_valid_point(PROBE).eqNullSafe(True)).count(),
    )
    with_names = lookup_join(
        recommendations, deduplicate_businesses(businesses, "name"), ["business_id"]
    )
    stored = overwrite_table(
        with_names.select(
            "request_id", "rank", "business_id", "name", "stars", "distance_km"
        ),
        result_path,
    )
    return report("nearby lists", stored, unusable_positions=invalid_count)


def top_k_unreviewed(
    requests: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
    category: str = RESTAURANT_CATEGORY,
    radius_km: float = defaults.RADIUS_KM,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return the `k` highest-rated businesses near each user's latest location, excluding those the user reviewed."""
    user_locations = materialize(
        latest_request_per_user(requests).select("user_id", "request_id", *PROBE),
        "users",
    )
    candidates = _get_locations_in_category(businesses, category).filter(
        is_finite("stars")
    )
    search = RadiusSearch(
        "user_id", "business_id", Ranking(F.col("stars")), radius_km, k
    )
    recommendations = search.run(
        user_locations.drop("request_id"), candidates, excluded=reviews
    ).join(user_locations, "user_id")
    return recommendations.selectExpr(
        "user_id", "rank", "request_id", "business_id", "score AS stars", "distance_km"
    )


def find_nearest_businesses(
    requests: DataFrame,
    businesses: DataFrame,
    category: str = RESTAURANT_CATEGORY,
    radius_km: float = defaults.RADIUS_KM,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Find each request's `k` nearest businesses in a category, at any distance, with an `in_radius` flag."""
    probes = requests.filter(is_valid_point(PROBE)).withColumn(
        "vector", GreatCircle.vector(PROBE)
    )
    places = _get_locations_in_category(businesses, category).withColumn(
        "vector", GreatCircle.vector(PLACE)
    )
    neighbours = VectorSearch(GreatCircle(), k).run(
        probes.selectExpr("0 AS pool", "request_id AS probe", "vector"),
        places.selectExpr("0 AS pool", "business_id AS item", "vector"),
    )
    results = neighbours.selectExpr(
        "probe AS request_id",
        "rank",
        "item AS business_id",
        "abs(score) AS distance_km",
    )
    return results.withColumn("in_radius", F.col("distance_km") < radius_km)


def _get_locations_in_category(businesses: DataFrame, category: str) -> DataFrame:
    return (
        get_business_locations(businesses)
        .filter(F.col("categories").contains(category))
        .drop("categories")
    )
