"""Top-k recommendations from the factor model. Ties are always broken by the smallest business id."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.scores import shown_score
from venuerec.functions.vectors import vector_to_columns, dot, l2_norm, sum_of_terms
from venuerec.jobs.catalog import (
    is_restaurant,
    deduplicate_businesses,
    normalized_place_columns,
)
from venuerec.jobs.nearby import (
    Surroundings,
    get_business_locations,
    filter_valid_requests,
)
from venuerec.jobs.ratings import RATING_KEYS
from venuerec.jobs.search import Search, ratings_in_scope
from venuerec.model.dictionary import BUSINESS, USER, get_side_entries
from venuerec.model.factors import FactorModel, train
from venuerec.model.settings import Settings
from venuerec.operators.joins import lookup_join
from venuerec.operators.metrics import LEEWAY, Closeness, DotProduct
from venuerec.operators.radius import PROBE
from venuerec.operators.radius_search import Ranking
from venuerec.operators.ranking import first_per_group, top_per_group
from venuerec.operators.vector_search import TILE_ITEMS, VectorSearch
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.threads import run_concurrently

# The shortlist grows to the catalog size divided by this ratio, capped at one tile. That is enough for most
# users, whereas the low scores from a shorter list would force every user to scan many more tiles.
CATALOG_TO_SHORTLIST_RATIO = 32


class HomeTowns(NamedTuple):
    """Each user's home `town`, the restaurants in each town, and the restaurants each user has rated."""

    users: DataFrame
    restaurants: DataFrame
    rated: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, businesses: DataFrame) -> "HomeTowns":
        """Assign each user the town where they rated the most catalog businesses; break ties by state, then city."""
        town = F.to_json(F.array("state", "city"))
        catalog = deduplicate_businesses(
            businesses,
            *normalized_place_columns(),
            is_restaurant().alias("is_restaurant"),
        )
        catalog = materialize(
            catalog.withColumn("town", town).drop("state", "city"), "towns"
        )
        rated = materialize(
            lookup_join(ratings.select(*RATING_KEYS), catalog, ["business_id"]), "rated"
        )
        town_counts = (
            rated.groupBy("user_id", "town")
            .count()
            .withColumn("place", F.from_json("town", "array<string>"))
        )
        home_towns = first_per_group(
            town_counts, ["user_id"], [F.desc("count"), "place"]
        ).select("user_id", "town")
        return cls(
            materialize(home_towns, "homes"),
            catalog.filter("is_restaurant"),
            rated.filter("is_restaurant"),
        )


def recommend_for_raters_in_scope(
    businesses: DataFrame,
    reviews: DataFrame,
    query: Search,
    settings: Settings = Settings(),
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Train on the restaurants matching `query` and return the top `k` for each user who rated any of them."""
    model = train(ratings_in_scope(businesses, reviews, query), settings)
    top_k = (
        search_top_businesses(
            VectorSearch(DotProduct(model.rank), k).run,
            model.vectors(USER),
            model.vectors(BUSINESS),
        )
        .join(
            get_side_entries(model.table, USER, "rating_count AS own_rated"), "user_id"
        )
        .select(
            "user_id",
            "rank",
            "own_rated",
            "business_id",
            "score",
            shown_score(["user_id"]),
        )
    )
    with_names = lookup_join(
        top_k,
        deduplicate_businesses(businesses.filter(query.matches()), "name"),
        ["business_id"],
    )
    return with_names.select(
        "user_id", "rank", "own_rated", "business_id", "name", "score", "shown"
    )


def recommend_unrated_in_home_town(
    model: FactorModel, towns: HomeTowns, k: int = defaults.TOP_K
) -> DataFrame:
    """Return the top `k` restaurants in each user's home town, excluding those the user has already rated."""
    renames = {"town": "pool", "user_id": "probe", "business_id": "item"}
    top_k = VectorSearch(DotProduct(model.rank), k).run(
        probes=towns.users.join(
            model.vectors(USER, "vector"), "user_id"
        ).withColumnsRenamed(renames),
        items=towns.restaurants.join(
            model.vectors(BUSINESS, "vector"), "business_id"
        ).withColumnsRenamed(renames),
        excluded=towns.rated.select(*renames).withColumnsRenamed(renames),
    )
    return top_k.withColumn("town", F.from_json("pool", "array<string>")).selectExpr(
        "probe AS user_id",
        "rank",
        "town[0] AS state",
        "town[1] AS city",
        "item AS business_id",
        "score",
    )


def recommend_from_catalog(
    model: FactorModel,
    businesses: DataFrame,
    k: int = defaults.TOP_K,
    tolerance: float = 0.1,
    shortlist_size: int = 32,
) -> DataFrame:
    """Return the approximate top `k` restaurants from the full catalog for each user.

    Each user is scored against at least the `shortlist_size` restaurants with the largest norms, and against
    others only while they could score higher by more than `tolerance`. No omitted restaurant therefore exceeds
    the last result's score by more than that fraction; 0 gives exact results. The bound holds at any data size.
    """
    restaurants = model.vectors(BUSINESS).join(
        deduplicate_businesses(businesses.filter(is_restaurant())),
        "business_id",
        "semi",
    )
    restaurants, metrics = materialize_with_metrics(
        restaurants, "catalog", size=F.count("*")
    )
    first_tile = max(
        shortlist_size, min(metrics["size"] // CATALOG_TO_SHORTLIST_RATIO, TILE_ITEMS)
    )
    search = VectorSearch(DotProduct(model.rank, tolerance), k)
    return search_top_businesses(
        partial(search.run_pruned, first_tile=first_tile),
        model.vectors(USER),
        restaurants,
    )


def find_similar_restaurants(
    model: FactorModel, businesses: DataFrame, query: Search, k: int = defaults.TOP_K
) -> DataFrame:
    """For each rated restaurant matching `query`, return the top `k` other matches by factor cosine similarity."""
    scope = model.vectors(BUSINESS).join(
        deduplicate_businesses(businesses.filter(query.matches())),
        "business_id",
        "semi",
    )
    unit = F.expr("transform(factors, x -> nvl(try_divide(x, norm), 0D))")
    vectors = materialize(
        scope.withColumn("norm", l2_norm("factors", model.rank)).withColumn(
            "unit", unit
        ),
        "vectors",
    )
    pairs = lookup_join(
        _find_cosine_candidates(vectors, model.rank, k).selectExpr(
            "probe AS business_id", "item AS similar_id"
        ),
        vectors.selectExpr("business_id AS similar_id", "unit AS other"),
        ["similar_id"],
    )
    scored = pairs.join(vectors, "business_id").withColumn(
        "similarity", dot("unit", "other", model.rank)
    )
    return top_per_group(
        scored, ["business_id"], [F.desc("similarity"), "similar_id"], k
    ).select("business_id", "rank", "similar_id", "similarity", "factors")


def recommend_near_requests(
    model: FactorModel,
    requests: DataFrame,
    businesses: DataFrame,
    radius_km: float = defaults.RADIUS_KM,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Rank businesses near each request by predicted rating, falling back to stars for cold-start users."""
    user_factors = model.vectors(USER, "taste").select(
        "user_id", *vector_to_columns("taste", model.rank)
    )
    item_factors = model.vectors(BUSINESS, "trait").select(
        "business_id", *vector_to_columns("trait", model.rank)
    )
    valid_requests = filter_valid_requests(requests).select(
        "request_id", "user_id", "category", *PROBE
    )
    places = get_business_locations(businesses).join(
        item_factors, "business_id", "left"
    )
    probes, nearby = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            lookup_join(valid_requests, user_factors, ["user_id"], "left").drop(
                "user_id"
            ),
            "probes",
        ),
        lambda: Surroundings.of(requests, materialize(places, "places"), radius_km),
    )
    nearby_rated = nearby.with_places(nearby.places.filter("trait_length IS NOT NULL"))
    model_ranking = Ranking(
        merit=F.col("trait_length"),
        score=sum_of_terms("taste_{i} * trait_{i}", model.rank),
        ceiling=F.col("taste_length") * F.col("trait_length") * LEEWAY,
    )
    by_model, by_stars = run_concurrently(
        requests.sparkSession,
        lambda: nearby_rated.best(
            probes.filter("taste_length IS NOT NULL"), model_ranking, k
        ),
        lambda: nearby.best_starred(probes.filter("taste_length IS NULL"), k),
    )
    top_k = by_model.withColumn("route", F.lit("model")).union(
        by_stars.withColumn("route", F.lit("stars"))
    )
    return top_k.select(
        "request_id", "rank", "route", "business_id", "score", "distance_km"
    )


def search_top_businesses(
    search_fn: Callable[..., DataFrame], users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Run a vector search of users against businesses and return (user_id, rank, business_id, score)."""
    top_k = search_fn(
        users.selectExpr("0 AS pool", "user_id AS probe", "factors AS vector"),
        businesses.selectExpr("0 AS pool", "business_id AS item", "factors AS vector"),
    )
    return top_k.selectExpr("probe AS user_id", "rank", "item AS business_id", "score")


def _find_cosine_candidates(vectors: DataFrame, dim: int, k: int) -> DataFrame:
    """Return (probe, item) pairs guaranteed to include each business's top `k` by cosine similarity.

    For unit vectors, the highest similarity is the shortest distance. A zero vector has similarity 0 with
    everything, so in pools with zero vectors on either side all pairs tie and only the smallest ids matter.
    """
    nonzero = vectors.filter("norm > 0")
    zero = vectors.filter("norm = 0")
    zero_vector = f"array_repeat(0D, {dim})"
    pools = [
        (nonzero, nonzero, "unit"),
        (nonzero, zero, zero_vector),
        (zero, vectors, zero_vector),
    ]
    probes, items = [], []
    for pool_id, (pool_probes, pool_items, vector) in enumerate(pools):
        probes.append(
            pool_probes.selectExpr(
                f"{pool_id} AS pool", "business_id AS probe", f"{vector} AS vector"
            )
        )
        items.append(
            pool_items.selectExpr(
                f"{pool_id} AS pool", "business_id AS item", f"{vector} AS vector"
            )
        )
    candidates = VectorSearch(Closeness(dim), k + 1).run(
        reduce(DataFrame.union, probes), reduce(DataFrame.union, items)
    )
    return candidates.filter("probe != item")
