"""Derived views of the business catalog and referential integrity checks against it."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.geo import Point, distance_km, is_valid_point
from venuerec.functions.text import (
    parse_categories,
    first_failed_check,
    fold_case,
    is_finite,
    normalize_place_name,
)
from venuerec.operators.joins import lookup_join
from venuerec.operators.radius import PROBE, radius_join
from venuerec.operators.ranking import first_per_group, top_per_group
from venuerec.runtime.scratch import materialize

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

REQUIRED_REVIEW_COLUMNS = ["user_id", "business_id", "stars", "review_date"]


def deduplicate_businesses(businesses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per business with the given columns. Assumes rows that share an id are exact duplicates."""
    return businesses.select("business_id", *columns).distinct()


def is_restaurant() -> Column:
    return fold_case("categories").contains("restaurant")


def normalized_place_columns() -> list[Column]:
    """Return the `state` and `city` columns normalised for grouping."""
    return [
        normalize_place_name("state").alias("state"),
        normalize_place_name("city").alias("city"),
    ]


def explode_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per business and category, with the number of businesses in that category."""
    exploded = deduplicate_businesses(businesses, "categories").select(
        "business_id", F.explode(parse_categories("categories")).alias("category")
    )
    category_sizes = exploded.groupBy("category").agg(
        F.count("*").alias("category_size")
    )
    return lookup_join(exploded, category_sizes, ["category"]).select(
        "business_id", "category", "category_size"
    )


def max_stars_per_name(businesses: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Group deduplicated businesses by `keys` and name, returning each chain's maximum `stars` and `branches` count."""
    return (
        businesses.filter((F.col("name") != "") & is_finite("stars"))
        .groupBy(*keys, "name")
        .agg(F.max("stars").alias("stars"), F.count("*").alias("branches"))
    )


def aggregate_restaurant_chains(businesses: DataFrame) -> DataFrame:
    """Return one row per restaurant name, with its highest star rating and branch count."""
    return max_stars_per_name(
        deduplicate_businesses(businesses.filter(is_restaurant()), "name", "stars")
    )


def top_k_per_city_and_category(
    businesses: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Return the `k` highest-rated restaurants per state, city and category, with all three keys lowercased."""
    restaurants = businesses.filter(is_restaurant() & is_finite("stars"))
    exploded = deduplicate_businesses(
        restaurants, *normalized_place_columns(), "categories", "name", "stars"
    ).withColumn(
        "category",
        F.explode(
            F.array_distinct(F.transform(parse_categories("categories"), F.lower))
        ),
    )
    keys = ["state", "city", "category"]
    ranked = top_per_group(exploded, keys, [F.desc("stars"), "business_id"], k)
    return ranked.select(*keys, "rank", "business_id", "name", "stars")


def find_location_anomalies(
    businesses: DataFrame, city_radius_km: float = 100.0
) -> DataFrame:
    """Find businesses whose coordinates do not match their city, skipping those with no city.

    The `problem` column is 'missing', 'swapped' (exchanging latitude and longitude would fix it),
    'out_of_range', 'elsewhere' or 'undecided' (the city centre could not be estimated).

    The city centre is the centre of the quarter-degree grid cell with the most of the city's businesses
    in cells within `city_radius_km`, provided they form a majority. Unlike a mean, this estimate is
    robust to outliers. The point (0, 0) is a placeholder for missing coordinates and is excluded from it.
    """
    city_keys = ["state", "city"]
    coords = ("latitude", "longitude")
    centre = ("town_latitude", "town_longitude")
    locations = deduplicate_businesses(
        businesses, *normalized_place_columns(), *coords
    ).filter("city != ''")
    valid_locations = locations.filter(
        is_valid_point(coords) & F.expr("latitude != 0 OR longitude != 0")
    )
    bounds = zip(coords, (90, 180))
    cell_keys = [
        F.expr(f"least((floor({coord} * 4) + 0.5D) / 4, {bound}) AS {coord}")
        for coord, bound in bounds
    ]
    cell_counts = materialize(
        valid_locations.groupBy(*city_keys, *cell_keys).count(), "cells"
    )
    cell_support = (
        radius_join(
            cell_counts.toDF(*city_keys, *PROBE, "own"),
            cell_counts,
            city_radius_km,
            city_keys,
        )
        .groupBy(*city_keys, *PROBE, "own")
        .agg(F.sum("count").alias("support"))
    )
    city_centres = (
        first_per_group(
            cell_support, city_keys, [F.desc("support"), F.desc("own"), *PROBE]
        )
        .join(
            cell_counts.groupBy(*city_keys).agg(F.sum("count").alias("votes")),
            city_keys,
        )
        .filter("2 * support > votes")
        .select(*city_keys, *PROBE)
        .toDF(*city_keys, *centre)
    )

    def is_in_city(point: Point) -> Column:
        return (
            F.isnotnull(centre[0])
            & is_valid_point(point)
            & (distance_km(centre, point) <= city_radius_km)
        )

    checks = {
        "ok": is_in_city(coords),
        "missing": F.expr("latitude IS NULL OR longitude IS NULL"),
        "swapped": is_in_city(coords[::-1]),
        "out_of_range": ~is_valid_point(coords),
        "undecided": F.isnull(centre[0]),
        "elsewhere": F.lit(True),
    }
    checked = lookup_join(locations, city_centres, city_keys, "left").withColumn(
        "problem", first_failed_check(checks)
    )
    return checked.filter("problem != 'ok'").select(
        "business_id", *city_keys, "problem", *coords, *centre
    )


def count_orphans(businesses: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each source table with and without a matching `business_id` in `businesses`.

    All tables are counted per id in a single aggregation, which avoids join skew on hot keys.
    """
    tables = [*sources.values(), businesses]
    tagged_ids = reduce(
        DataFrame.union,
        (
            table.selectExpr("business_id", f"{index} AS origin")
            for index, table in enumerate(tables)
        ),
    )
    counts_per_id = tagged_ids.groupBy("business_id").agg(
        F.expr(f"bool_or(origin = {len(sources)}) AS is_listed"),
        *(
            F.expr(f"count_if(origin = {index}) AS rows_{index}")
            for index in range(len(sources))
        ),
    )

    def build_summary(name: str, count_column: str) -> Column:
        is_orphan = "business_id IS NOT NULL AND NOT is_listed"
        metrics = {
            "total_rows": f"sum({count_column})",
            "null_rows": f"sum({count_column}) FILTER (WHERE business_id IS NULL)",
            "matched_rows": f"sum({count_column}) FILTER (WHERE is_listed)",
            "orphan_rows": f"sum({count_column}) FILTER (WHERE {is_orphan})",
            "orphan_ids": f"count_if({is_orphan} AND {count_column} > 0)",
            "unreferenced_businesses": f"count_if(is_listed AND {count_column} = 0)",
        }
        counts = (
            F.expr(f"nvl({agg_expr}, 0) AS {column}")
            for column, agg_expr in metrics.items()
        )
        return F.struct(F.lit(name).alias("source"), *counts)

    summaries = F.array(
        *(build_summary(name, f"rows_{index}") for index, name in enumerate(sources))
    )
    return counts_per_id.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def estimate_city_sizes(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count restaurant reviews per city and estimate the distinct users, restaurants and user-restaurant pairs."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    pairs = reviews.dropna(subset=REQUIRED_REVIEW_COLUMNS).select(
        "user_id", "business_id"
    )
    return (
        lookup_join(
            pairs,
            deduplicate_businesses(
                businesses.filter(is_restaurant()), *normalized_place_columns()
            ),
            ["business_id"],
        )
        .groupBy("state", "city")
        .agg(
            F.count("*").alias("review_rows"),
            approx_distinct("user_id").alias("users"),
            approx_distinct("business_id").alias("restaurants"),
            approx_distinct("user_id", "business_id").alias("ratings"),
        )
    )
