"""Top-k radius search that avoids generating every probe-place pair in dense areas.

Each grid cell contributes only its top places by merit as candidates, plus a marker row carrying an
upper bound on the scores of the pruned places. A probe's top k is final if it contains no marker. The
few remaining probes are retried on a finer grid and finally without pruning, so the result is exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuerec.functions.geo import distance_km
from venuerec.operators.grid import Grid
from venuerec.operators.joins import lookup_join, prefilter_by_keys, tiled_join
from venuerec.operators.radius import PLACE, PROBE, covering, within_radius, located
from venuerec.operators.ranking import top_per_group
from venuerec.operators.salting import Salts
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import fits_broadcast, task_count

# (cells per radius, max candidates per cell) for each pass; None disables pruning.
SEARCH_PASSES = ((1, 128), (8, 32), (8, None))

# Target size of the exclusion set checked per candidate. Larger sets are split by salting.
EXCLUSIONS_PER_SET = 2_000


@dataclass(frozen=True)
class Ranking:
    """Ranking criteria for places: `score` descending, with ties broken by ascending id.

    `merit` references only place columns and is the default score. If the score also depends on the
    probe, `ceiling` must be an upper bound, for that probe, on the score of this place and of every
    place with lower merit.
    """

    merit: Column
    score: Column | None = None
    ceiling: Column | None = None


@dataclass(frozen=True)
class RadiusSearch:
    """A search for the top `k` places that are closer than `radius_km` to each probe and match it on `keys`."""

    probe_id: str
    place_id: str
    ranking: Ranking
    radius_km: float
    k: int
    keys: Sequence[str] = ()

    def run(
        self, probes: DataFrame, places: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return (probe id, rank, place id, score, distance_km) rows, omitting the id pairs in `excluded`."""
        if excluded is not None:
            # A candidate and its exclusion hash to the same salt only if their place ids have the same type.
            place_id_col = F.col(self.place_id).try_cast(
                places.schema[self.place_id].dataType
            )
            excluded = excluded.select(self.probe_id, place_id_col)
            salts = Salts.estimate(
                excluded, [self.probe_id], EXCLUSIONS_PER_SET, "_set"
            )
        pending = probes.withColumn("_floor", F.lit(-math.inf))
        results = []
        for cells_per_radius, cell_limit in SEARCH_PASSES:
            candidates = self._offers(
                pending, places, Grid(self.radius_km, cells_per_radius), cell_limit
            )
            if excluded is not None:
                candidates = self._without(
                    candidates, self._exclusion_sets(excluded, pending, salts), salts
                )
            top_k, metrics = materialize_with_metrics(
                self._shortlists(candidates), "lists", open=F.count_if("_open")
            )
            results.append(top_k.filter("NOT _open"))
            if not metrics["open"]:
                break
            lower_bounds = top_k.filter("_open AND rank = 1").select(
                self.probe_id, "_floor"
            )
            pending = materialize(probes.join(lower_bounds, self.probe_id), "pending")
        return self._with_distance(reduce(DataFrame.union, results))

    def among(self, pairs: DataFrame) -> DataFrame:
        """Compute the top k directly from all pairs within the radius, for inputs known to have few pairs."""
        score = self.ranking.merit if self.ranking.score is None else self.ranking.score
        scored = pairs.withColumn("score", score)
        return self._with_distance(
            top_per_group(
                scored, [self.probe_id], [F.desc("score"), self.place_id], self.k
            )
        )

    def _with_distance(self, top_k: DataFrame) -> DataFrame:
        distance = distance_km(PROBE, PLACE).alias("distance_km")
        return top_k.select(self.probe_id, "rank", self.place_id, "score", distance)

    def _offers(
        self, probes: DataFrame, places: DataFrame, grid: Grid, cell_limit: int | None
    ) -> DataFrame:
        """Return the scored candidates within each probe's radius, plus the markers of its covering cells."""
        cell_keys = [*self.keys, "cell"]
        is_marker = F.col("_marker")
        explode_cells = partial(covering, grid=grid)
        cell_places = prefilter_by_keys(
            located(places, grid), explode_cells(probes), cell_keys
        ).withColumn("score", self.ranking.merit)
        if cell_limit is None:
            cell_places = cell_places.withColumn("_marker", F.lit(False))
        else:
            cell_places = top_per_group(
                cell_places, cell_keys, [F.desc("score"), self.place_id], cell_limit + 1
            )
            cell_places = cell_places.withColumn(
                "_marker", F.col("rank") > cell_limit
            ).drop("rank")

        candidates = tiled_join(
            probes, cell_places, cell_keys, fan_out=explode_cells
        ).filter(is_marker | within_radius(self.radius_km))
        if self.ranking.score is not None:
            # Null out the marker's id, since any of the pruned places it represents could win a tie.
            candidates = candidates.withColumns(
                {
                    "score": F.when(is_marker, self.ranking.ceiling).otherwise(
                        self.ranking.score
                    ),
                    self.place_id: F.when(~is_marker, F.col(self.place_id)),
                }
            )
        return candidates.filter("score >= _floor").select(
            self.probe_id, self.place_id, *PROBE, *PLACE, "score", is_marker
        )

    def _exclusion_sets(
        self, excluded: DataFrame, probes: DataFrame, salts: Salts
    ) -> DataFrame:
        """Collect each probe's excluded place ids into `_excluded`, salting hot probes by place id."""
        join_keys = [self.probe_id, *salts.columns]
        probe_keys = salts.replicated(probes.select(self.probe_id))
        # Salting removes the hot keys, so the pairs do not need to be scanned for skew.
        pairs = lookup_join(
            salts.salted(excluded.dropna()),
            probe_keys,
            join_keys,
            "semi",
            skewed_like=probe_keys,
        )
        salted_pairs = salts.salted(pairs, by=[self.place_id])
        exclusion_sets = salted_pairs.groupBy(*join_keys).agg(
            F.collect_set(self.place_id).alias("_excluded")
        )
        # Without salts no shuffle would follow, and one task would hold both the pairs and the candidates.
        return exclusion_sets if salts.hot else materialize(exclusion_sets, "excluded")

    def _without(
        self, candidates: DataFrame, exclusion_sets: DataFrame, salts: Salts
    ) -> DataFrame:
        """Filter out excluded candidates. Markers are kept because they also represent other places.

        Joining on the probe id keeps its candidates co-located, so only the top few are shuffled again.
        Joining on both ids would spread them across all tasks, each of which would emit its own top k.
        """
        join_keys = [self.probe_id, *salts.columns]
        salted = salts.salted(candidates, by=[self.place_id])
        if not fits_broadcast(exclusion_sets):
            # A probe's candidates compress so well that size-based coalescing would put too many in one task.
            salted = salted.repartition(
                task_count(candidates, exclusion_sets), *join_keys
            )
        is_excluded = F.array_contains("_excluded", F.col(self.place_id)).eqNullSafe(
            True
        )
        return (
            salted.join(exclusion_sets, join_keys, "left")
            .filter(F.col("_marker") | ~is_excluded)
            .select(*candidates.columns)
        )

    def _shortlists(self, candidates: DataFrame) -> DataFrame:
        """Return each probe's top k with `_open` (needs another pass) and `_floor` (score lower bound)."""
        order_by = [F.desc("score"), self.place_id]
        top_candidates = top_per_group(
            candidates, [self.probe_id, "_marker"], order_by, self.k
        )
        rank_window = Window.partitionBy(self.probe_id).orderBy(*order_by)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_place_score = F.expr(
            f"max(if(rank = {self.k} AND NOT _marker, score, double('-inf')))"
        )
        return (
            top_candidates.withColumns(
                {
                    "_floor": kth_place_score.over(full_window),
                    "rank": F.row_number().over(rank_window),
                }
            )
            .filter(f"rank <= {self.k}")
            .withColumn("_open", F.max("_marker").over(full_window))
        )
