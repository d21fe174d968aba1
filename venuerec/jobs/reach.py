"""Dashboard metrics for the nearby search: business exposure, distance percentiles and unmet demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.geo import km_to_chord, chord_to_km
from venuerec.functions.text import is_finite
from venuerec.jobs.nearby import (
    Surroundings,
    get_business_locations,
    filter_valid_requests,
)
from venuerec.operators.joins import lookup_join
from venuerec.operators.percentiles import weighted_percentiles
from venuerec.operators.radius import PROBE, cluster_probes_by_weight, weighted_chords
from venuerec.runtime.scratch import materialize
from venuerec.runtime.threads import run_concurrently

# Maximum pairs represented by one sampled distance, the tolerated rank error, and the probability of exceeding it.
MAX_SAMPLED_PAIRS = 1_024
SAMPLE_RANK_ERROR = 0.005
SAMPLE_FAILURE_PROBABILITY = 1e-9


def compute_exposure(
    requests: DataFrame,
    businesses: DataFrame,
    radius_km: float = defaults.RADIUS_KM,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Count each rated business's nearby requests, top-k appearances, first-place rankings and distinct users reached."""
    surroundings = Surroundings.of(
        requests,
        get_business_locations(businesses).filter(is_finite("stars")),
        radius_km,
    )
    nearby_request_counts, recommendations = run_concurrently(
        requests.sparkSession,
        lambda: surroundings.demand(
            _aggregate_request_locations(requests)
        ).withColumnRenamed("weight", "in_reach"),
        lambda: surroundings.best_starred(requests, k),
    )
    recommendation_counts = (
        recommendations.join(requests.select("request_id", "user_id"), "request_id")
        .groupBy("business_id")
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("count_if(rank = 1) AS first_place"),
            F.expr("count(DISTINCT user_id) AS users_reached"),
        )
    )
    return nearby_request_counts.join(
        recommendation_counts, "business_id", "left"
    ).fillna(0)


def estimate_distance_percentiles(
    requests: DataFrame,
    businesses: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    radius_km: float = defaults.RADIUS_KM,
) -> DataFrame:
    """Count nearby request-business `pairs` and estimate their distance percentiles per requested category.

    Pairs are counted exactly without enumerating them all: neighbouring requests are clustered, and a cluster
    entirely within a business's radius is represented by one randomly sampled member. By Hoeffding's inequality,
    the rank error exceeds half a percentile with probability below 1e-9. Categories with too few pairs for this
    bound have their clusters fully expanded instead. The histogram may add another half a percentile of error.
    """
    clusters, surroundings = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            cluster_probes_by_weight(
                _aggregate_request_locations(requests), radius_km, ["category"]
            ),
            "bundles",
        ),
        lambda: Surroundings.by_category(
            requests, get_business_locations(businesses), radius_km
        ),
    )
    location_counts = materialize(
        surroundings.places.groupBy(*surroundings.matched_on).agg(
            F.count("*").alias("size")
        ),
        "spots",
    )

    def compute_distances(probe_clusters: DataFrame) -> DataFrame:
        chords = weighted_chords(
            probe_clusters, location_counts, radius_km, ["category"], F.col("max_drawn")
        )
        return chords.withColumnRenamed("chord", "value")

    sum_squared_weights = "sum(if(drawn, weight * double(weight), 0))"
    meets_error_bound = f"2 * pow({SAMPLE_RANK_ERROR} * sum(weight), 2) >= ln(2 / {SAMPLE_FAILURE_PROBABILITY:e}) * {sum_squared_weights}"
    sampling_limits = (
        compute_distances(clusters.withColumn("max_drawn", F.lit(MAX_SAMPLED_PAIRS)))
        .groupBy("category")
        .agg(F.expr(f"if({meets_error_bound}, {MAX_SAMPLED_PAIRS}, 0) AS max_drawn"))
    )
    clusters_with_limits = materialize(
        lookup_join(clusters, materialize(sampling_limits, "limits"), ["category"]),
        "bundles",
    )
    return (
        weighted_percentiles(
            clusters_with_limits,
            compute_distances,
            "category",
            percentiles,
            (0.0, km_to_chord(radius_km)),
        )
        .withColumn("km", chord_to_km(F.col("estimate")))
        .groupBy("category", F.col("total").alias("pairs"))
        .agg(
            *(
                F.expr(f"max(km) FILTER (WHERE percent = {p:d}) AS p{p:d}_km")
                for p in percentiles
            )
        )
    )


def find_unmet_demand(
    requests: DataFrame,
    businesses: DataFrame,
    cells_per_degree: int = 16,
    radius_km: float = defaults.RADIUS_KM,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Find the map cells and categories where requests get fewer than `k` results.

    Returns one row per affected cell and category, with the total number of `requests`, how many got
    fewer than `k` results (`short_lists`) and how many of those got none (`empty_lists`).
    """
    recommendations = Surroundings.of(
        requests, get_business_locations(businesses), radius_km
    ).best_starred(requests, k)
    return (
        filter_valid_requests(requests)
        .join(
            recommendations.groupBy("request_id").agg(F.count("*").alias("entries")),
            "request_id",
            "left",
        )
        .groupBy(
            F.expr(f"int(floor(ulat * {cells_per_degree:d})) AS cell_y"),
            F.expr(f"int(floor(ulon * {cells_per_degree:d})) AS cell_x"),
            "category",
        )
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(f"count_if(nvl(entries, 0) < {k:d}) AS short_lists"),
            F.expr("count_if(entries IS NULL) AS empty_lists"),
        )
        .filter("short_lists > 0")
    )


def _aggregate_request_locations(requests: DataFrame) -> DataFrame:
    """Group valid requests by category and coordinates, with the request count as `weight`."""
    return materialize(
        filter_valid_requests(requests)
        .groupBy("category", *PROBE)
        .agg(F.count("*").alias("weight")),
        "spots",
    )
