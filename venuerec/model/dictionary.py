"""Dictionary encoding of user and business ids as the integers used by the model.

A dictionary has one (kind, entity_id, entity_no) row per user and per business. Each kind is numbered
separately, and the numbering depends only on the ids, not on row order or cluster configuration.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.jobs.ratings import select_rated_pairs
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import with_row_number
from venuerec.sources.tables import Table


class Side(NamedTuple):
    """One side of the rating matrix: its dictionary `kind` and its column names in the ratings."""

    kind: str
    id: str
    number: str


USER = Side("user", "user_id", "user_no")
BUSINESS = Side("business", "business_id", "item_no")
SIDES = (USER, BUSINESS)

STORED_SCHEMA = "kind string, entity_id string, entity_no bigint, added_in int"


def opposite_side(side: Side) -> Side:
    return BUSINESS if side == USER else USER


def get_side_entries(dictionary: DataFrame, side: Side, *columns: str) -> DataFrame:
    """Return one side's dictionary entries, with the id and number columns renamed to match the ratings."""
    return dictionary.filter(f"kind = '{side.kind}'").selectExpr(
        f"entity_id AS {side.id}", f"entity_no AS {side.number}", *columns
    )


def count_ratings_per_entity(
    ratings: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ratings per user and per business as (kind, entity_id, rating_count), grouped by `group_cols`."""
    users, businesses = (
        ratings.groupBy(*group_cols, side.id)
        .count()
        .selectExpr(
            f"'{side.kind}' AS kind",
            *group_cols,
            f"{side.id} AS entity_id",
            "count AS rating_count",
        )
        for side in SIDES
    )
    return users.union(businesses)


def build_dictionary(ratings: DataFrame) -> DataFrame:
    """Build a dictionary with `rating_count`, numbering ids consecutively from 1 in code point order."""
    return with_row_number(
        count_ratings_per_entity(ratings), ["kind"], ["entity_id"], "entity_no"
    )


def build_dictionary_for(ratings: DataFrame, user_id: str) -> DataFrame:
    """Build a dictionary that reserves user number 1 for `user_id`, even if that user has no ratings."""
    is_other = (F.col("kind") != USER.kind) | (F.col("entity_id") != user_id)
    target_user = ratings.sparkSession.range(1, numPartitions=1).select(
        F.lit(USER.kind), F.lit(user_id)
    )
    entities = (
        count_ratings_per_entity(ratings)
        .select("kind", "entity_id")
        .filter(is_other)
        .union(target_user)
    )
    return with_row_number(entities, ["kind"], [is_other, "entity_id"], "entity_no")


def encode(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `user_no` and `item_no` to the ratings."""
    encoded = ratings
    for side in SIDES:
        encoded = lookup_join(
            encoded, get_side_entries(dictionary, side), [side.id], skewed_like=ratings
        )
    return encoded


def extend_dictionary(
    reviews: DataFrame, dictionary_path: str, run_no: int
) -> DataFrame:
    """Append new users and businesses from the reviews to the stored dictionary, and return it.

    New ids are numbered in code point order, continuing from the highest stored number of their kind.
    """
    table = Table(reviews.sparkSession, dictionary_path, STORED_SCHEMA)
    existing = table.read()
    new_entities = (
        count_ratings_per_entity(select_rated_pairs(reviews))
        .drop("rating_count")
        .join(existing, ["kind", "entity_id"], "anti")
    )
    max_numbers = existing.groupBy("kind").agg(F.max("entity_no").alias("highest"))
    new_entries = lookup_join(
        with_row_number(new_entities, ["kind"], ["entity_id"], "place"),
        max_numbers,
        ["kind"],
        "left",
    ).selectExpr(
        "kind",
        "entity_id",
        "nvl(highest, 0) + place AS entity_no",
        f"{run_no:d} AS added_in",
    )
    return table.append(new_entries).read()
