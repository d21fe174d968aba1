"""Test that approximate aggregates match exact results within each job's error bounds."""

import math

import numpy as np
import pytest

from tests.support import create_df, rows_produced, sql_rows
from venuerec.jobs.index import find_heavy_hitters
from venuerec.jobs.reach import estimate_distance_percentiles
from venuerec.operators.percentiles import weighted_percentiles


def assert_within_one_percentile(
    estimate: float, percentile: int, sorted_values: list[float]
) -> None:
    min_rank = max(len(sorted_values) * (percentile - 1) // 100, 1)
    max_rank = math.ceil(len(sorted_values) * (percentile + 1) / 100)
    assert (
        sorted_values[min_rank - 1] - 1e-10
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-10
    )


@pytest.mark.query("approx_scope_sizes")
def test_distinct_counts_per_city_are_within_five_percent(data_dir, result):
    exact = sql_rows(
        data_dir,
        """SELECT lower(trim(coalesce(state, ''))), lower(trim(coalesce(city, ''))), count(*), count(DISTINCT user_id),
                  count(DISTINCT business_id), count(DISTINCT (user_id, business_id))
           FROM ${complete_reviews} JOIN ${listed} USING (business_id)
           WHERE contains(lower(categories), 'restaurant') GROUP BY 1, 2""",
    )
    for actual, expected in zip(sorted(result.rows), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


@pytest.mark.query("approx_distance_percentiles")
def test_distance_percentiles_are_within_one_percentile(data_dir, result):
    exact = dict(
        sql_rows(
            data_dir,
            "SELECT category, list(distance_km ORDER BY distance_km) FROM ${near} GROUP BY 1",
        )
    )
    assert {row.category: row.pairs for row in result.rows} == {
        category: len(distances) for category, distances in exact.items()
    }
    for row in result.rows:
        assert row.p10_km <= row.p50_km <= row.p90_km < 5
        for percentile in (10, 50, 90):
            assert_within_one_percentile(
                row[f"p{percentile}_km"], percentile, exact[row.category]
            )


def test_dense_city_pair_count_is_exact_without_materializing_all_pairs(spark):
    request_coords, business_coords = np.random.default_rng(0).uniform(
        0, 0.034, (2, 4_500, 2)
    )
    requests_df = create_df(
        spark,
        [("", *point) for point in request_coords.tolist()],
        "category string, ulat double, ulon double",
    )
    schema = "business_id string, categories string, stars double, latitude double, longitude double"
    businesses_df = create_df(
        spark,
        [(str(n), "", 3.0, *point) for n, point in enumerate(business_coords.tolist())],
        schema,
    )
    with rows_produced(spark) as row_counts:
        (row,) = estimate_distance_percentiles(requests_df, businesses_df).collect()

    hav_dlat, hav_dlon = (
        np.sin(np.radians(request_coords[:, None, axis] - business_coords[:, axis]) / 2)
        ** 2
        for axis in (0, 1)
    )
    cos_lat_product = np.outer(
        np.cos(np.radians(request_coords[:, 0])),
        np.cos(np.radians(business_coords[:, 0])),
    )
    distances = 2 * 6371 * np.arcsin(np.sqrt(hav_dlat + cos_lat_product * hav_dlon))
    nearby_distances = np.sort(distances[distances < 5])
    assert (
        row.pairs == len(nearby_distances) < distances.size
        and row_counts["Generate"] < len(nearby_distances) / 10
    )
    for percentile in (10, 50, 90):
        assert_within_one_percentile(
            row[f"p{percentile}_km"], percentile, nearby_distances
        )


@pytest.mark.query("approx_crowding_businesses")
def test_finds_all_heavy_hitters(data_dir, result):
    exact = sql_rows(
        data_dir,
        """SELECT *, sum(docs) OVER (PARTITION BY town)
           FROM (SELECT lower(trim(coalesce(city, ''))) AS town, business_id, count(*) AS docs
                 FROM index_docs WHERE business_id IS NOT NULL GROUP BY ALL)""",
    )
    heavy_hitters = {(row.city, row.business_id): row for row in result.rows}
    for city, business_id, doc_count, city_total in exact:
        if row := heavy_hitters.pop((city, business_id), None):
            assert (
                row.city_docs == city_total
                and doc_count >= 0.04 * city_total
                and abs(row.docs - doc_count) <= 0.01 * city_total
            )
        else:
            assert doc_count < 0.05 * city_total
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    business_id_expr = "CASE WHEN id % 1000 < 50 THEN 'five' WHEN id % 1000 < 89 THEN 'under four' ELSE string(id) END"
    documents_df = spark.range(200_000).selectExpr(
        "'x' AS city", f"{business_id_expr} AS business_id"
    )
    (row,) = find_heavy_hitters(documents_df).collect()
    assert row.business_id == "five" and row.docs == pytest.approx(10_000, abs=2_000)


def test_weighted_percentiles_refine_values_clustered_in_one_bin(spark):
    rows = [("heaped", 0.5 + n * 1e-9, 1 + n % 3) for n in range(300)] + [
        ("even", n / 50, 1) for n in range(50)
    ]
    values_df = create_df(spark, rows, "key string, value double, weight bigint")
    estimates = weighted_percentiles(
        values_df, lambda x: x, "key", [10, 50, 90], (0.0, 1.0)
    ).collect()
    assert len(estimates) == 6
    for key, total_weight, percentile, estimate in estimates:
        sorted_values = sorted(
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        )
        assert total_weight == len(sorted_values)
        assert_within_one_percentile(estimate, percentile, sorted_values)
