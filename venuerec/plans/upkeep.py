"""Data quality and maintenance queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.jobs import catalog, index, ratings
from venuerec.model import dictionary
from venuerec.plans.presets import SECOND_DICTIONARY_RUN_FROM
from venuerec.runtime.scratch import materialize, scratch_path
from venuerec.runtime.sizing import ensure_parallelism
from venuerec.sources.inputs import load
from venuerec.sources.messages import decode_messages, recover_documents
from venuerec.sources.tables import overwrite_table


def index_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexed document's numeric fields, with a rejection reason if nearby search cannot use it."""
    return index.validate_documents(load(spark, data_dir, "index_docs")).rows


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw index without the duplicates introduced by replays."""
    compacted = overwrite_table(
        index.deduplicate_documents(load(spark, data_dir, "index_docs")),
        scratch_path(spark, "index"),
    )
    return compacted.select("doc_id", "business_id", "stars", "text", "copies")


def index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw index with the business table, flagging missing, extra and mismatched businesses."""
    return index.reconcile(
        load(spark, data_dir, "index_docs"), load(spark, data_dir, "businesses")
    )


def approx_crowding_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: businesses that account for at least 5% of their city's documents."""
    return index.find_heavy_hitters(load(spark, data_dir, "index_docs"))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews, tips and documents that have no match in the business table."""
    sources = {
        name: load(spark, data_dir, name) for name in ("reviews", "tips", "index_docs")
    }
    return catalog.count_orphans(load(spark, data_dir, "businesses"), sources)


def misplaced_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List businesses whose incorrect coordinates exclude them from nearby searches in their own city."""
    return catalog.find_location_anomalies(load(spark, data_dir, "businesses"))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover documents from messages that ingestion rejects only because of their quoting or framing."""
    rejected = decode_messages(
        ensure_parallelism(load(spark, data_dir, "topic_messages"))
    ).filter("reason IS NOT NULL")
    return recover_documents(rejected)


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each (user, business) pair."""
    return ratings.rating_history(load(spark, data_dir, "reviews"))


def latest_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all reviews in three batches with overlapping date ranges, then replay the second batch."""
    reviews = load(spark, data_dir, "reviews")
    store = ratings.RatingStore(spark, scratch_path(spark, "ratings"))
    for batch_id in (0, 1, 2, 1):
        store.apply(reviews.filter(F.pmod("review_id", 3) == batch_id), batch_id)
    return store.read()


def business_stars_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the listed stars from users' latest ratings and write the updated business table."""
    refreshed = ratings.refresh_stars(
        load(spark, data_dir, "businesses"), load(spark, data_dir, "reviews")
    )
    return overwrite_table(refreshed, scratch_path(spark, "businesses")).selectExpr(
        "business_id", "listed_stars", "raters", "mean_rating", "stars AS new_stars"
    )


def rating_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ID dictionaries and encode all ratings with dense integer IDs."""
    latest = materialize(
        ratings.latest_ratings(load(spark, data_dir, "reviews")).drop("review_date"),
        "ratings",
    )
    id_dictionary = overwrite_table(
        dictionary.build_dictionary(latest), scratch_path(spark, "dictionary")
    )
    return dictionary.encode(latest, id_dictionary).selectExpr(
        "user_id",
        "business_id",
        "int(user_no) AS user_no",
        "int(item_no) AS item_no",
        "stars",
    )


def id_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ID dictionaries from the earlier reviews, then extend them twice with the same later reviews."""
    reviews = load(spark, data_dir, "reviews")
    is_second_run = F.col("review_date") >= SECOND_DICTIONARY_RUN_FROM
    path = scratch_path(spark, "dictionary")
    dictionary.extend_dictionary(reviews.filter(~is_second_run), path, run_no=1)
    for _ in range(2):
        extended = dictionary.extend_dictionary(
            reviews.filter(is_second_run), path, run_no=2
        )
    return extended.selectExpr(
        "kind", "entity_id", "int(entity_no) AS entity_no", "added_in"
    )
