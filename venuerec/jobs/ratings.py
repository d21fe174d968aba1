"""Ratings derived from the latest complete review per user and business, with ties broken by highest stars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from venuerec.functions.text import date_to_epoch_ms
from venuerec.jobs.catalog import REQUIRED_REVIEW_COLUMNS
from venuerec.operators.components import connected_components
from venuerec.operators.joins import lookup_join, prefilter_by_keys
from venuerec.operators.ranking import first_per_group
from venuerec.operators.salting import repartition_unless_skewed
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import materialize_unless_scan
from venuerec.sources.tables import MergingTable

RATING_KEYS = ["user_id", "business_id"]

# Packs a review's date and integer stars into one bigint; the highest takes precedence. Unlike a struct,
# a bigint lets Spark find the maximum with a hash aggregate, without sorting the reviews.
PRECEDENCE = f"shiftleft(bigint(unix_date(review_date)), 32) + (stars + {2**31})"

# Skew threshold: the most reviews from a single user that one task handles when partitioning by user.
USER_REVIEWS_PER_TASK = 2_000_000


def filter_complete_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a missing user, business, star rating or date."""
    return reviews.dropna(subset=REQUIRED_REVIEW_COLUMNS)


def select_rated_pairs(reviews: DataFrame) -> DataFrame:
    """Return one (user_id, business_id) row per complete review."""
    return filter_complete_reviews(reviews).select(*RATING_KEYS)


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest (user_id, business_id, review_date, stars) per pair. Stars may be integer or fractional."""
    reviews = filter_complete_reviews(reviews).select(
        *RATING_KEYS, "review_date", "stars"
    )
    if reviews.schema["stars"].dataType != IntegerType():
        return first_per_group(
            reviews, RATING_KEYS, [F.desc("review_date"), F.desc("stars")]
        )
    return _aggregate_latest(reviews)


def materialize_ratings_by_user(reviews: DataFrame) -> DataFrame:
    """Materialize `latest_ratings` to scratch storage, clustered by user.

    Repeated ids then compress well on disk and in later shuffles, and each task can count its users locally.
    """
    partitioned = repartition_unless_skewed(
        filter_complete_reviews(reviews).select(*REQUIRED_REVIEW_COLUMNS),
        ["user_id"],
        USER_REVIEWS_PER_TASK,
    )
    # Snappy only compresses repeated sequences; Zstandard also shrinks random ids, as they use a small alphabet.
    return materialize(
        latest_ratings(partitioned).sortWithinPartitions("user_id"),
        "ratings",
        compression="zstd",
    )


def _aggregate_latest(reviews: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return the date and stars of the latest rating per user and business, plus any extra SQL aggregates."""
    aggregates = {"winner": f"max({PRECEDENCE})", **extra_aggregates}
    return (
        reviews.groupBy(*RATING_KEYS)
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            )
        )
        .selectExpr(
            *RATING_KEYS,
            "date_from_unix_date(int(shiftright(winner, 32))) AS review_date",
            f"{_unpack_stars('winner')} AS stars",
            *extra_aggregates,
        )
    )


def _unpack_stars(precedence: str) -> str:
    return f"int(({precedence} & {2**32 - 1}) - {2**31})"


def rating_history(reviews: DataFrame) -> DataFrame:
    """Return the latest ratings with their date in epoch milliseconds and their distinct review count."""
    ratings = _aggregate_latest(
        repartition_unless_skewed(filter_complete_reviews(reviews), RATING_KEYS),
        versions="count(DISTINCT review_id)",
    )
    return ratings.select(
        *RATING_KEYS,
        "stars",
        "review_date",
        date_to_epoch_ms("review_date").alias("rated_ms"),
        "versions",
    )


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the number of `raters` and the `mean_rating` for each rated business."""
    return ratings.groupBy("business_id").agg(
        F.count("*").alias("raters"), F.avg("stars").alias("mean_rating")
    )


def refresh_stars(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Set each business's `stars` to its mean rating, rounded to the nearest half.

    Unrated businesses keep their stars. The original value is preserved as `listed_stars`.
    """
    rounded_mean = F.floor(F.col("mean_rating") * 2 + 0.5) / 2
    return (
        businesses.distinct()
        .join(mean_ratings(latest_ratings(reviews)), "business_id", "left")
        .withColumns(
            {"listed_stars": F.col("stars"), "stars": F.coalesce(rounded_mean, "stars")}
        )
        .fillna(0, "raters")
    )


def rating_connected_components(reviews: DataFrame) -> DataFrame:
    """Return the id and size of each rated business's connected component in the user-business rating graph."""
    edges = select_rated_pairs(reviews).selectExpr(
        "concat('u', user_id) AS a", "concat('b', business_id) AS b"
    )
    members = materialize_unless_scan(
        connected_components(edges).selectExpr(
            "if(startswith(node, 'b'), substring(node, 2), NULL) AS business_id",
            "component",
        )
    )
    component_stats = members.groupBy("component").agg(
        F.expr("min(business_id) AS component_id"),
        F.expr("count(business_id) AS component_businesses"),
        F.expr("count_if(business_id IS NULL) AS component_users"),
    )
    return lookup_join(
        members.filter("business_id IS NOT NULL"), component_stats, ["component"]
    ).drop("component")


class RatingStore:
    """The persistent rating table. Batches may arrive out of order and can safely be replayed."""

    SCHEMA = (
        "user_id string, business_id string, review_date date, stars int, "
        "inserted_in int, written_in int, replaced_stars int"
    )

    def __init__(self, spark: SparkSession, path: str):
        audit_aggregates = {
            name: f"max_by({name}, {PRECEDENCE})"
            for name in ("inserted_in", "written_in", "replaced_stars")
        }
        self.table = MergingTable(
            spark,
            path,
            self.SCHEMA,
            lambda df: _aggregate_latest(df, **audit_aggregates),
            clustered_by="user_id",
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *RATING_KEYS, "stars", "review_date", "inserted_in", "written_in"
        )

    def snapshot(self) -> DataFrame:
        """Return current ratings via `materialize_ratings_by_user`. The table's clustering by user keeps the shuffle small."""
        return materialize_ratings_by_user(self.table.read_unmerged())

    def apply(
        self, reviews: DataFrame, batch_id: int, token: str | None = None
    ) -> None:
        """Upsert a batch of reviews, writing only ratings that are new or supersede the stored ones."""
        incoming = filter_complete_reviews(reviews).select(*REQUIRED_REVIEW_COLUMNS)
        existing = prefilter_by_keys(self.table.read_unmerged(), incoming, RATING_KEYS)
        existing_precedence = f"max({PRECEDENCE}) FILTER (WHERE written_in IS NOT NULL)"
        merged = _aggregate_latest(
            incoming.unionByName(existing, allowMissingColumns=True),
            unchanged=f"max({PRECEDENCE}) <=> {existing_precedence}",
            inserted_in=f"nvl(max(inserted_in), {batch_id:d})",
            written_in=f"{batch_id:d}",
            replaced_stars=_unpack_stars(existing_precedence),
        )
        self.table.upsert(merged.filter("NOT unchanged").drop("unchanged"), token)
