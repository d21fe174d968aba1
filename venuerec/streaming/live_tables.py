"""Tables updated incrementally from a stream. Results are independent of batch boundaries and arrival order.

There is no watermark, since late data must never be dropped. State is persisted in tables, and each
batch writes only its own changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuerec.functions.text import normalize_place_name
from venuerec.jobs.index import with_validity
from venuerec.jobs.ratings import RatingStore
from venuerec.runtime.scratch import materialize
from venuerec.sources.messages import decode_messages
from venuerec.sources.tables import MergingTable, Table
from venuerec.streaming.runner import Batch, Schedule

SECONDS_PER_HOUR = 3_600


class CurrentBusinesses:
    """The latest valid record for each business by `sent_at`, with ties broken by the highest message id."""

    SCHEMA = (
        "business_id string, sent_at timestamp, message_id bigint, name string, categories string, "
        "stars double, latitude double, longitude double, messages bigint"
    )
    RECORD = (
        "sent_at",
        "message_id",
        "name",
        "categories",
        "stars",
        "latitude",
        "longitude",
    )

    def __init__(self, spark: SparkSession, path: str):
        # Invalid messages are counted under a null id, so their count has the same exactly-once guarantee.
        self._table = MergingTable(spark, path, self.SCHEMA, self._merge)

    def follow(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        records = with_validity(decode_messages(messages)).selectExpr(
            "if(reason IS NULL AND is_usable, business_id, NULL) AS business_id",
            "sent_at",
            "message_id",
            "name",
            "categories",
            "star_value AS stars",
            "lat AS latitude",
            "lon AS longitude",
            "1L AS messages",
        )
        return schedule.start(
            records,
            lambda batch: self._table.upsert(self._merge(batch.rows), batch.token),
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("business_id IS NOT NULL")

    def unusable_messages(self) -> int:
        return (
            self._table.read_unmerged()
            .filter("business_id IS NULL")
            .agg(F.sum("messages"))
            .first()[0]
            or 0
        )

    @classmethod
    def _merge(cls, records: DataFrame) -> DataFrame:
        return (
            records.groupBy("business_id")
            .agg(
                F.max(F.struct(*cls.RECORD)).alias("latest"),
                F.sum("messages").alias("messages"),
            )
            .select("business_id", "latest.*", "messages")
        )


class BusinessRatings:
    """Rater count, mean rating and last rating date per business, using each user's latest review of it."""

    SCHEMA = "business_id string, raters bigint, star_sum bigint, last_date date"

    def __init__(self, spark: SparkSession, path: str):
        self._ratings = RatingStore(spark, f"{path}/ratings")
        self._figures = MergingTable(spark, f"{path}/figures", self.SCHEMA, self._merge)

    def follow(self, reviews: DataFrame, schedule: Schedule) -> StreamingQuery:
        return schedule.start(reviews, self._apply)

    def read(self) -> DataFrame:
        return self._figures.read().selectExpr(
            "business_id", "raters", "star_sum / raters AS mean_rating", "last_date"
        )

    def _apply(self, batch: Batch) -> None:
        self._ratings.apply(batch.rows, batch.number, batch.token)
        increments = self._ratings.table.read_commit(batch.token).selectExpr(
            "business_id",
            "if(replaced_stars IS NULL, 1, 0) AS raters",
            "bigint(stars) - nvl(replaced_stars, 0) AS star_sum",
            "review_date AS last_date",
        )
        self._figures.upsert(self._merge(increments), batch.token)

    @staticmethod
    def _merge(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("business_id").agg(
            F.sum("raters").alias("raters"),
            F.sum("star_sum").alias("star_sum"),
            F.max("last_date").alias("last_date"),
        )


class CityActivity:
    """Document counts and exact distinct business counts per city and UTC hour of `sent_at`."""

    SLOT = ("hour", "city")

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "hour bigint, city string"
        self._seen = Table(spark, f"{path}/seen", f"{key_schema}, business_id string")
        self._counts = MergingTable(
            spark,
            f"{path}/counts",
            f"{key_schema}, messages bigint, businesses bigint",
            self._merge,
        )

    def follow(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        hour = F.floor(F.unix_seconds("sent_at") / SECONDS_PER_HOUR).alias("hour")
        documents = decode_messages(messages).filter("reason IS NULL")
        return schedule.start(
            documents.select(
                hour, normalize_place_name("city").alias("city"), "business_id"
            ),
            self._apply,
        )

    def read(self) -> DataFrame:
        hour_start = f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS hour_start"
        return self._counts.read().selectExpr(
            hour_start, "city", "messages", "businesses"
        )

    def _apply(self, batch: Batch) -> None:
        dedup_keys = [*self.SLOT, "business_id"]
        activity = materialize(
            batch.rows.groupBy(*dedup_keys).agg(F.count("*").alias("messages")),
            "activity",
        )
        # Predicate pushdown uses Parquet statistics to skip state older than the batch's earliest hour.
        seen = self._seen.read().filter(
            F.col("hour") >= activity.agg(F.min("hour")).first()[0]
        )
        unseen = activity.filter("business_id IS NOT NULL").join(
            seen, dedup_keys, "anti"
        )
        self._seen.append(unseen.select(*dedup_keys), batch.token)
        increments = activity.selectExpr(
            *self.SLOT, "messages", "0 AS businesses"
        ).union(self._seen.read_commit(batch.token).selectExpr(*self.SLOT, "0", "1"))
        self._counts.upsert(self._merge(increments), batch.token)

    @classmethod
    def _merge(cls, counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("messages", "businesses"))
        return counts.groupBy(*cls.SLOT).agg(*sums)
