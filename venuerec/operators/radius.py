"""Radius joins between probes (query points) at (ulat, ulon) and places at (latitude, longitude).

Both sides must have valid coordinates. `keys` are additional equi-join columns.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.functions.geo import (
    Point,
    km_to_chord,
    distance_km,
    sql_double,
    unit_vector,
)
from venuerec.functions.vectors import sum_of_terms, z_order
from venuerec.operators.grid import Grid
from venuerec.operators.joins import tiled_join
from venuerec.operators.ranking import with_increasing_id
from venuerec.runtime.sizing import task_count

PROBE: Point = ("ulat", "ulon")
PLACE: Point = ("latitude", "longitude")

# The same positions as Cartesian (x, y, z) coordinates on the unit sphere.
PROBE_AXES = ("_probe_0", "_probe_1", "_probe_2")
PLACE_AXES = ("_place_0", "_place_1", "_place_2")

# Chord lengths within this margin of the radius (about six micrometres) fall back to the haversine formula.
CHORD_MARGIN = 1e-12

# Up to this many pairs per row, testing all pairs in neighbouring cells is cheaper than pruning them.
DENSE_PAIRS_PER_ROW = 500

# Nearby probes per cluster. A cluster is treated as one unit unless a circle's boundary crosses it.
PROBES_PER_CLUSTER = 32


def is_dense(probes: DataFrame, places: DataFrame, radius_km: float) -> bool:
    """Return whether a join on cells might test more than `DENSE_PAIRS_PER_ROW` pairs per input row.

    A circle overlaps about nine cells. By the Cauchy-Schwarz inequality, the sums of squared cell counts
    on the two sides therefore bound the number of pairs, regardless of where those cells are.
    """
    points = probes.selectExpr(*PROBE, "1D AS probes", "0D AS places").union(
        places.selectExpr(*PLACE, "0D", "1D")
    )
    cells = Grid(radius_km).locate(points, PROBE).groupBy("cell")
    counts = cells.agg(F.sum("probes").alias("probes"), F.sum("places").alias("places"))
    max_pairs = "9 * sqrt(sum(probes * probes) * sum(places * places))"
    return bool(
        counts.selectExpr(
            f"{max_pairs} > {DENSE_PAIRS_PER_ROW} * sum(probes + places)"
        ).first()[0]
    )


def radius_join(
    probes: DataFrame, places: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each probe to every place less than `radius_km` away, adding `distance_km`.

    Also adds `chord`, the straight-line distance through the unit sphere, which is cheaper to compute.
    """
    grid = Grid(radius_km)
    pairs = tiled_join(
        probes,
        located(places, grid),
        [*keys, "cell"],
        fan_out=partial(covering, grid=grid),
    )
    return (
        pairs.filter(within_radius(radius_km))
        .withColumns(
            {
                "distance_km": distance_km(PROBE, PLACE),
                "chord": F.sqrt(_squared_chord()),
            }
        )
        .drop("cell", *PROBE_AXES, *PLACE_AXES)
    )


def sum_weights_within_radius(
    probes: DataFrame, places: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the `weight` of the probes within the radius of each place, omitting places with no such probe.

    Both inputs must be distinct. To avoid generating all pairs in dense areas, probes are clustered along a
    Z-order curve. A cluster fully inside the radius adds its total; only those on the boundary are exploded.
    """
    grid = Grid(radius_km)
    inner, outer = _squared_chord_limits(radius_km)
    nearest, farthest = _squared_chords_to_box()
    return (
        tiled_join(
            places,
            _cluster_probes(probes, grid, keys),
            [*keys, "cell"],
            fan_out=partial(located, grid=grid),
        )
        .filter(nearest < outer)
        .select(
            *places.columns,
            *PLACE_AXES,
            "_total",
            F.inline_outer(F.when(farthest >= inner, F.col("_members"))),
        )
        .filter(F.isnull("weight") | within_radius(radius_km))
        .groupBy(*places.columns)
        .agg(F.expr("sum(nvl(weight, _total)) AS weight"))
    )


def cluster_probes_by_weight(
    probes: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Group distinct probes into clusters whose members have equal `weight`, as input to `weighted_chords`."""
    return _cluster_probes(
        probes.withColumn("_each", F.col("weight")), Grid(radius_km), [*keys, "_each"]
    ).drop("_each")


def weighted_chords(
    clusters: DataFrame,
    places: DataFrame,
    radius_km: float,
    keys: Sequence[str],
    max_sample_weight: Column,
) -> DataFrame:
    """Return (keys, chord, weight, drawn) rows representing all probe-place pairs within the radius.

    `places` must have a `size` column. The weights sum to the exact number of pairs. A cluster fully inside a
    place's radius yields one row, flagged `drawn`, with the chord of a randomly sampled member, unless it
    represents more than `max_sample_weight` pairs. All other clusters are exploded into their members.
    """
    (inner, outer), (nearest, farthest) = (
        _squared_chord_limits(radius_km),
        _squared_chords_to_box(),
    )
    is_sampled = (
        (farthest < inner)
        & (F.col("_total") * F.col("size") <= max_sample_weight)
        & (F.size("_members") > 1)
    )
    sample_index = f"int(pmod(xxhash64(_bundle, {', '.join(PLACE)}), size(_members)))"
    return (
        tiled_join(
            places,
            clusters,
            [*keys, "cell"],
            fan_out=partial(located, grid=Grid(radius_km)),
        )
        .filter(nearest < outer)
        .withColumn("drawn", is_sampled)
        .selectExpr(
            "*", f"inline(if(drawn, slice(_members, {sample_index} + 1, 1), _members))"
        )
        .filter(within_radius(radius_km))
        .select(
            *keys,
            F.sqrt(_squared_chord()),
            F.expr("size * if(drawn, _total, weight)"),
            "drawn",
        )
        .toDF(*keys, "chord", "weight", "drawn")
    )


def located(places: DataFrame, grid: Grid) -> DataFrame:
    """Add unit-vector coordinates and the grid `cell` to each place."""
    return grid.locate(_with_unit_vector(places, PLACE, PLACE_AXES), PLACE)


def covering(probes: DataFrame, grid: Grid) -> DataFrame:
    """Add unit-vector coordinates and explode each probe into one row per `cell` that its circle overlaps."""
    return grid.cover(_with_unit_vector(probes, PROBE, PROBE_AXES), PROBE)


def within_radius(radius_km: float) -> Column:
    """Return a `distance_km < radius_km` predicate that needs only three multiplications except near the boundary."""
    squared_chord, (inner, outer) = _squared_chord(), _squared_chord_limits(radius_km)
    return (squared_chord < outer) & (
        (squared_chord < inner) | (distance_km(PROBE, PLACE) < radius_km)
    )


def _with_unit_vector(df: DataFrame, point: Point, axes: Sequence[str]) -> DataFrame:
    return df.withColumns(dict(zip(axes, unit_vector(point))))


def _squared_chord() -> Column:
    return sum_of_terms("(_probe_{i} - _place_{i}) * (_probe_{i} - _place_{i})", 3)


def _squared_chords_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distances from a place to a cluster's bounding box."""
    nearest = sum_of_terms(
        "pow(greatest(_low_{i} - _place_{i}, _place_{i} - _high_{i}, 0D), 2)", 3
    )
    return nearest, sum_of_terms(
        "pow(greatest(_place_{i} - _low_{i}, _high_{i} - _place_{i}), 2)", 3
    )


def _squared_chord_limits(radius_km: float) -> tuple[Column, Column]:
    """Return squared chord thresholds: a pair is inside the radius below `inner`, and outside at or above `outer`."""
    inner = max(km_to_chord(radius_km) - CHORD_MARGIN, 0)
    outer = km_to_chord(radius_km) + CHORD_MARGIN
    return F.expr(sql_double(inner**2)), F.expr(sql_double(outer**2))


def _cluster_probes(probes: DataFrame, grid: Grid, keys: Sequence[str]) -> DataFrame:
    """Cluster the probes whose circles overlap each cell, returning `_members`, `_total` and a bounding box."""
    with_z_order = probes.withColumn("_unit", F.array(*unit_vector(PROBE))).withColumn(
        "_curve", z_order("_unit", 3)
    )
    numbered = with_increasing_id(
        with_z_order, [*keys, "_curve", *PROBE], "_number", task_count(probes)
    )
    bounding_box = [
        F.expr(f"{aggregate}({name}) AS _{bound}_{axis}")
        for bound, aggregate in (("low", "min"), ("high", "max"))
        for axis, name in enumerate(PROBE_AXES)
    ]
    members = F.collect_list(F.struct(*PROBE, *PROBE_AXES, "weight"))
    return (
        covering(numbered, grid)
        .groupBy(*keys, "cell", F.expr(f"_number div {PROBES_PER_CLUSTER} AS _bundle"))
        .agg(members.alias("_members"), F.sum("weight").alias("_total"), *bounding_box)
    )
