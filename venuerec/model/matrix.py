"""Sparse rating matrix and its partition layout for alternating solvers such as ALS.

Rows and columns are indexed by a hash of their id, so encoding the ratings needs no sort and no join
with the full dictionary. On a hash collision, every id except the first gets a negative index instead,
and only those few ids need a lookup.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuerec.model.dictionary import (
    SIDES,
    USER,
    Side,
    count_ratings_per_entity,
    get_side_entries,
)
from venuerec.model.layout import Layout
from venuerec.operators.joins import lookup_join
from venuerec.operators.salting import Salts
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import materialize_unless_scan

HASH_RANGE = 2**31

# Independent sequences of negative indices for hash collisions; a billion ids put 60,000 into each.
SEQUENCES = 16_384

MIN_PARTITION_RATINGS = 50_000
MAX_PARTITION_RATINGS = 16_000_000

# Each partition adds copies of the factors to every shuffle, so exceed this count only when data size requires it.
MIN_PARALLELISM = 4


class SideStats(NamedTuple):
    """Summary statistics for one side of the matrix (users or businesses)."""

    entities: int
    lowest_number: int
    most_ratings: int
    ratings: int


@dataclass(frozen=True)
class RatingMatrix:
    """Sparse matrix `cells` (user_no, item_no, stars) and the `dictionary` that maps ids to indices."""

    cells: DataFrame
    dictionary: DataFrame
    extents: dict[Side, SideStats]
    layout: Layout | None = None

    @classmethod
    def of(cls, ratings: DataFrame, by: Sequence[str] = ()) -> "RatingMatrix":
        """Encode (user_id, business_id, stars). Ratings that differ in `by` share no row or column."""
        cells = ratings = materialize_unless_scan(
            ratings.select(*by, "user_id", "business_id", "stars")
        )
        dictionary, stats = _materialize_with_stats(
            _build_hashed_dictionary(ratings, by)
        )
        for side in SIDES:
            index = _hash_columns(*by, side.id)
            if stats[side].lowest_number < 0:
                collisions = materialize(
                    get_side_entries(dictionary.filter("entity_no < 0"), side, *by),
                    "displaced",
                )
                cells = lookup_join(
                    cells, collisions, [*by, side.id], "left", skewed_like=ratings
                )
                index = F.coalesce(side.number, index)
            cells = cells.withColumn(side.number, index)
        return cls(
            cells.selectExpr("user_no", "item_no", "double(stars) AS stars"),
            dictionary,
            stats,
        )

    @property
    def rating_count(self) -> int:
        return self.extents[USER].ratings

    def reporting_only(self, users: DataFrame) -> "RatingMatrix":
        """Restrict the dictionary to the given distinct users, keeping all businesses and all cells."""
        is_user = F.col("kind") == USER.kind
        user_keys = users.withColumnRenamed(USER.id, "entity_id")
        user_entries = lookup_join(
            self.dictionary.filter(is_user), user_keys, user_keys.columns, "semi"
        )
        return replace(
            self, dictionary=self.dictionary.filter(~is_user).unionByName(user_entries)
        )

    def with_ids(
        self, users: DataFrame, businesses: DataFrame, value_col: str
    ) -> DataFrame:
        """Join `value_col` onto the dictionary from `users` (keyed by user_no) and `businesses` (by item_no)."""
        user_rows, business_rows = (
            df.selectExpr(
                f"'{side.kind}' AS kind", f"{side.number} AS entity_no", value_col
            )
            for side, df in zip(SIDES, (users, businesses))
        )
        return self.dictionary.join(
            user_rows.union(business_rows), ["kind", "entity_no"]
        )

    @contextmanager
    def laid_out(self) -> Iterator[Layout]:
        """Cache the cells on the executors, partitioned once by user and once by business."""
        if self.layout:
            yield self.layout
            return
        cores = self.cells.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            cores, MIN_PARALLELISM, math.ceil(self.rating_count / MIN_PARTITION_RATINGS)
        )
        num_partitions = max(
            1, num_tasks, math.ceil(self.rating_count / MAX_PARTITION_RATINGS)
        )
        rows_per_salt = max(
            MIN_PARTITION_RATINGS, self.rating_count // num_partitions // 2
        )
        cells = materialize_unless_scan(self.cells)
        salts = {}
        for side in SIDES:
            if self.extents[side].most_ratings > rows_per_salt:
                side_salts = Salts.estimate(
                    cells, [side.number], rows_per_salt, f"{side.kind}_salt"
                )
                salts |= {side: side_salts} if side_salts.hot else {}
        with Layout.of(cells, salts, num_partitions) as layout:
            yield layout

    @contextmanager
    def held(self) -> Iterator["RatingMatrix"]:
        """Yield the matrix with a cached layout that every fit inside the `with` block reuses."""
        with self.laid_out() as layout:
            yield replace(self, layout=layout)


def _hash_columns(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_RANGE))


def _build_hashed_dictionary(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    entities = count_ratings_per_entity(ratings, by)
    sequence_window = Window.partitionBy("kind", "sequence").orderBy(
        "hashed", *by, "entity_id"
    )
    cumulative_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        entities.withColumn("hashed", _hash_columns(*by, "entity_id"))
        .withColumn("sequence", F.col("hashed") % SEQUENCES)
        .withColumn(
            "taken", F.lag("hashed").over(sequence_window).eqNullSafe(F.col("hashed"))
        )
        .withColumn("place", F.count_if("taken").over(cumulative_window))
        .selectExpr(
            *entities.columns,
            f"if(taken, sequence - place * {SEQUENCES}, hashed) AS entity_no",
        )
    )


def _materialize_with_stats(
    dictionary: DataFrame,
) -> tuple[DataFrame, dict[Side, SideStats]]:
    metric_exprs = {}
    for side in SIDES:
        index, count = (
            F.expr(f"if(kind = '{side.kind}', {name}, NULL)")
            for name in ("entity_no", "rating_count")
        )
        aggregates = (F.count(index), F.min(index), F.max(count), F.sum(count))
        metric_exprs |= {
            f"{side.kind}_{field}": aggregate
            for field, aggregate in zip(SideStats._fields, aggregates)
        }
    df, metrics = materialize_with_metrics(dictionary, "dictionary", **metric_exprs)
    return df, {
        side: SideStats(
            *(metrics[f"{side.kind}_{field}"] or 0 for field in SideStats._fields)
        )
        for side in SIDES
    }
