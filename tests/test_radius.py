"""Tests that compare grid-based radius joins and searches with brute-force pairwise distances worldwide."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import random_point_near
from tests.support import (
    assert_same_rows,
    create_df,
    haversine_km,
    rows_produced,
    settings,
)
from venuerec.functions.geo import distance_km
from venuerec.operators.grid import Grid
from venuerec.operators.radius import PLACE, PROBE, is_dense, radius_join
from venuerec.operators.radius_search import RadiusSearch, Ranking

CENTRES = [
    (0, 0),
    (36.1, -115.2),
    (-16.5, 180),
    (71, -180),
    (89.99, 0),
    (-89.97, 0),
    (88, 90),
]
BOUNDARY_POINTS = [
    (90.0, 0.0),
    (90.0, 77.0),
    (-90.0, 180.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (0.0, 0.0),
]
PROBE_SCHEMA = "probe int, ulat double, ulon double, weight bigint"
PLACE_SCHEMA = "place int, latitude double, longitude double, stars double"


def random_points(seed: int, count: int, spread_degrees: float = 0.06) -> list[tuple]:
    """Return the boundary points plus `count` random points as (id, latitude, longitude, random int from 1 to 4)."""
    rng = random.Random(seed)
    points = BOUNDARY_POINTS + [
        random_point_near(rng, rng.choice(CENTRES), spread_degrees)
        for _ in range(count)
    ]
    return [
        (point_id, *point, rng.randint(1, 4)) for point_id, point in enumerate(points)
    ]


def pairs_within_radius(
    probes: list[tuple], places: list[tuple], radius_km: float
) -> list[tuple]:
    all_pairs = (
        (probe, place, haversine_km(probe[1:3], place[1:3]))
        for probe in probes
        for place in places
    )
    return [pair for pair in all_pairs if pair[2] < radius_km]


def expected_top_three(candidates: list[tuple]) -> list[tuple]:
    """Rank (probe, place, score, km) candidates and return each probe's top three as (probe, rank, place, score, km)."""
    entries_by_probe = defaultdict(list)
    for probe, *entry in sorted(
        candidates, key=lambda candidate: (-candidate[2], candidate[1])
    ):
        entries_by_probe[probe].append(entry)
    return [
        (probe, rank, *entry)
        for probe, entries in entries_by_probe.items()
        for rank, entry in enumerate(entries[:3], 1)
    ]


@pytest.mark.parametrize(
    "radius_km, degrees",
    [(0.01, 0.0002), (5, 0.06), (400, 5), (9_000, 80), (30_000, 80)],
)
def test_radius_join_matches_brute_force(spark, radius_km, degrees):
    probes = random_points(1, 150, degrees)
    places = random_points(2, 150, degrees)
    actual_df = radius_join(
        create_df(spark, probes, PROBE_SCHEMA),
        create_df(spark, places, PLACE_SCHEMA),
        radius_km,
    )
    expected = [
        (probe[0], place[0], km)
        for probe, place, km in pairs_within_radius(probes, places, radius_km)
    ]
    assert_same_rows(actual_df.select("probe", "place", "distance_km"), expected)


def test_radius_boundary_is_exclusive(spark):
    probes_df = create_df(spark, [(1, 36.1, -115.2, 1)], PROBE_SCHEMA)
    places_df = create_df(spark, [(1, 36.13, -115.17, 1)], PLACE_SCHEMA)
    (km,) = (
        probes_df.join(places_df, F.expr("probe = place"))
        .select(distance_km(PROBE, PLACE))
        .first()
    )
    assert radius_join(probes_df, places_df, km).count() == 0
    assert radius_join(probes_df, places_df, math.nextafter(km, math.inf)).count() == 1


def test_is_dense_requires_high_density_of_both_probes_and_places(spark):
    def create_points_df(count: int, spacing_degrees: float, columns):
        return (
            spark.range(count)
            .selectExpr("10D", f"id * {spacing_degrees}D")
            .toDF(*columns)
        )

    assert is_dense(
        create_points_df(3_000, 1e-5, PROBE), create_points_df(3_000, 1e-5, PLACE), 5
    )
    assert not is_dense(
        create_points_df(3_000, 0.01, PROBE), create_points_df(3_000, 0.01, PLACE), 5
    )
    assert not is_dense(
        create_points_df(10, 1e-5, PROBE), create_points_df(3_000, 1e-5, PLACE), 5
    )


def test_search_in_dense_cells_is_exact_with_ties_and_exclusions(spark):
    probes = random_points(5, 60, 0.08)
    places = random_points(6, 6_000, 0.004)
    excluded_pairs = {
        (probe[0], place[0])
        for probe in probes[::3]
        for place in places
        if place[3] > 1
    }
    search = RadiusSearch("probe", "place", Ranking(F.col("stars")), radius_km=5, k=3)
    actual_df = search.run(
        create_df(spark, probes, PROBE_SCHEMA),
        create_df(spark, places, PLACE_SCHEMA),
        create_df(spark, excluded_pairs, "probe int, place int"),
    )
    candidates = [
        (probe[0], place[0], float(place[3]), km)
        for probe, place, km in pairs_within_radius(probes, places, 5)
    ]
    assert_same_rows(
        actual_df,
        expected_top_three(
            [
                candidate
                for candidate in candidates
                if candidate[:2] not in excluded_pairs
            ]
        ),
    )


def test_exclusions_keep_candidates_colocated_by_probe(spark):
    probes_df = create_df(
        spark, [(probe, 10.0, 10.0, 1) for probe in range(200)], PROBE_SCHEMA
    )
    places_df = create_df(
        spark, [(place, 10.0, 10.0, 1) for place in range(100)], PLACE_SCHEMA
    )
    excluded_df = create_df(
        spark, [(probe, probe % 7) for probe in range(200)], "probe int, place int"
    )
    search = RadiusSearch("probe", "place", Ranking(F.col("stars")), radius_km=5, k=3)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf), rows_produced(spark) as operator_row_counts:
        result_count = search.run(probes_df, places_df, excluded_df).count()
    assert result_count == 200 * 3
    assert result_count <= operator_row_counts["WindowGroupLimit"] < 5 * result_count


@pytest.mark.parametrize("radius_km", [0, -1, math.nan])
def test_radius_must_be_positive(radius_km):
    with pytest.raises(ValueError):
        Grid(radius_km)
