"""Queries that replay an input table through a streaming job and return the job's persisted output."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.jobs.index import with_storage_order
from venuerec.jobs.outcome import report
from venuerec.model.requests import MatchedSearches
from venuerec.operators.ranking import with_row_number
from venuerec.plans.presets import RESTAURANTS_NEARBY
from venuerec.runtime.scratch import materialize, scratch_path
from venuerec.sources.connectors import Connector
from venuerec.sources.inputs import DOCUMENT_FIELDS, load, load_all, load_dataset
from venuerec.sources.topics import FolderBroker
from venuerec.streaming import ingest, live_tables
from venuerec.streaming.chain import TOPIC, StreamingPipeline, IngestPipeline
from venuerec.streaming.drill import run_until_crash
from venuerec.streaming.model_refresh import LiveRecommender
from venuerec.streaming.publish import publish_lines
from venuerec.streaming.replay import REPLAY_BATCHES, replay
from venuerec.streaming.requests import NearbyRecommender, SearchRouter
from venuerec.streaming.runner import Schedule
from venuerec.streaming.tips import TipEnricher


def _backlog_schedule(spark: SparkSession) -> Schedule:
    return Schedule.backlog(scratch_path(spark, "progress"))


def _empty_index(spark: SparkSession) -> ingest.RawIndex:
    return ingest.RawIndex(spark, scratch_path(spark, "index"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump lines with a rate limit, crashing and restarting midway; count the delivered messages."""
    lines = load(spark, data_dir, "dump_lines")
    broker = FolderBroker(spark, scratch_path(spark, "topics"))
    checkpoint_path = scratch_path(spark, "progress")
    publish = partial(publish_lines, lines, broker, lines.count() // REPLAY_BATCHES + 1)
    run_until_crash(publish, checkpoint_path, batches=2)
    publish(Schedule.backlog(checkpoint_path)).awaitTermination()
    return (
        broker.contents()
        .groupBy("topic", F.col("value").alias("payload"))
        .agg(F.count("*").alias("copies"))
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in micro-batches and append each message to the raw index."""
    index = _empty_index(spark)
    ingest.ingest(
        replay(spark, data_dir, "topic_messages"), index, _backlog_schedule(spark)
    ).awaitTermination()
    return index.documents.read().selectExpr("doc_id AS message_id", *DOCUMENT_FIELDS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages with their rejection reason for later repair and replay."""
    index = _empty_index(spark)
    ingest.quarantine_undecodable(
        replay(spark, data_dir, "topic_messages"), index, _backlog_schedule(spark)
    ).awaitTermination()
    return index.quarantine.read()


def stream_ingest_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, dropping duplicate documents."""
    index = _empty_index(spark)
    ingest.ingest_distinct(
        replay(spark, data_dir, "topic_messages"), index, _backlog_schedule(spark)
    ).awaitTermination()
    return index.documents.read().select(*DOCUMENT_FIELDS)


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into an existing index across a crash and two restarts; count documents per business."""
    index = _empty_index(spark)
    checkpoint_path = scratch_path(spark, "progress")
    docs_before = index.documents.replace(load(spark, data_dir, "index_docs")).read()
    consume = partial(ingest.ingest, replay(spark, data_dir, "topic_messages"), index)
    run_until_crash(consume, checkpoint_path, batches=2)
    for _ in range(2):
        consume(Schedule.backlog(checkpoint_path)).awaitTermination()
    docs_after = index.documents.read()
    return (
        docs_before.selectExpr("business_id", "true AS is_before")
        .union(docs_after.selectExpr("business_id", "false"))
        .groupBy(F.expr("nvl(business_id, '') AS business_id"))
        .agg(
            F.expr("count_if(is_before) AS docs_before"),
            F.expr("count_if(NOT is_before) AS docs_after"),
        )
        .selectExpr(
            "business_id",
            "docs_before",
            "docs_after - docs_before AS docs_added",
            "docs_after",
        )
    )


def stream_nearby_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top five nearby restaurants as the topic is ingested."""
    messages = replay(spark, data_dir, "topic_messages")
    path = scratch_path(spark, "result")
    query = ingest.ingest_and_refresh_nearby(
        messages,
        _empty_index(spark),
        path,
        _backlog_schedule(spark),
        RESTAURANTS_NEARBY,
    )
    query.awaitTermination()
    return (
        ingest.nearby_results_table(spark, path)
        .read()
        .withColumnRenamed("doc_id", "message_id")
    )


def stream_business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per business from the topic; late messages never overwrite newer data."""
    table = live_tables.CurrentBusinesses(spark, scratch_path(spark, "businesses"))
    table.follow(
        replay(spark, data_dir, "topic_messages"), _backlog_schedule(spark)
    ).awaitTermination()
    records = table.read().select(
        "business_id",
        "message_id",
        "sent_at",
        "name",
        "categories",
        "stars",
        "latitude",
        "longitude",
        "messages",
    )
    return report(
        "business upsert", records, unusable_messages=table.unusable_messages()
    ).rows


def stream_business_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each business's mean rating as new reviews arrive and supersede older ones."""
    table = live_tables.BusinessRatings(spark, scratch_path(spark, "ratings"))
    table.follow(
        replay(spark, data_dir, "reviews"), _backlog_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly message and business counts per city for the dashboard."""
    table = live_tables.CityActivity(spark, scratch_path(spark, "activity"))
    table.follow(
        replay(spark, data_dir, "topic_messages"), _backlog_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_tip_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming tips with business details and publish the merged documents."""
    enricher = TipEnricher(spark, scratch_path(spark, "tips"))
    broker = FolderBroker(spark, scratch_path(spark, "topics"))
    tips = replay(spark, data_dir, "tips")
    businesses = load(spark, data_dir, "businesses")
    enricher.follow(
        tips, businesses, broker, TOPIC, _backlog_schedule(spark)
    ).awaitTermination()
    return enricher.enriched.read().select(
        "business_id",
        "user_id",
        "tip_date",
        "text",
        "matched",
        "name",
        "city",
        "stars",
        "latitude",
        "longitude",
    )


def stream_nearby_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track user locations and replace a user's top five nearby businesses on each new request."""
    recommender = NearbyRecommender(spark, scratch_path(spark, "lists"))
    requests = replay(spark, data_dir, "nearby_requests")
    businesses = load(spark, data_dir, "businesses")
    recommender.follow(
        requests, businesses, _backlog_schedule(spark)
    ).awaitTermination()
    return recommender.read()


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank search results by stars, and queue requests from users with rating history for model scoring."""
    router = SearchRouter(spark, scratch_path(spark, "searches"))
    businesses, reviews = load_all(spark, data_dir, "businesses", "reviews")
    router.follow(
        replay(spark, data_dir, "search_requests"),
        businesses,
        reviews,
        _backlog_schedule(spark),
    ).awaitTermination()
    return router.answers.read()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as reviews arrive; return the latest model's recommendations for the search requests."""
    recommender = LiveRecommender(spark, scratch_path(spark, "recommender"))
    searches = MatchedSearches.of(
        *load_all(spark, data_dir, "search_requests", "businesses")
    )
    recommender.follow(
        replay(spark, data_dir, "reviews", batches=2),
        searches,
        _backlog_schedule(spark),
    ).awaitTermination()
    return recommender.answers.read()


def dump_to_nearby_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end, from the JSON dumps to the top five nearby restaurants."""
    return StreamingPipeline(
        spark, scratch_path(spark, "chain"), RESTAURANTS_NEARBY
    ).run(load(spark, data_dir, "dump_lines"))


def live_chain_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline on half the dump lines, then twice on all; return a dashboard snapshot per run."""
    lines = load(spark, data_dir, "dump_lines")
    pipeline = StreamingPipeline(spark, scratch_path(spark, "chain"))
    dashboard = Connector("json", {"path": scratch_path(spark, "dashboard")})
    snapshots = [
        materialize(
            pipeline.refresh_dashboard(run_lines, dashboard).selectExpr(
                f"{run_no} AS run_no", "*"
            ),
            "shown",
        )
        for run_no, run_lines in enumerate(
            (lines.filter("line_id % 2 = 0"), lines, lines), 1
        )
    ]
    return reduce(DataFrame.union, snapshots)


def ordered_replay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the first half of the merged file, then the full file twice; return the index in storage order."""
    records = materialize(
        with_row_number(
            load_dataset(spark, data_dir, "csv_records", "merged"),
            [],
            ["record_id"],
            "place",
        )
    )
    row_count = records.count()
    pipeline = IngestPipeline(
        spark, scratch_path(spark, "relay"), row_count // REPLAY_BATCHES + 1
    )
    run_no = F.lit(1)
    for rows_written in (row_count // 2, row_count, row_count):
        index = pipeline.run_on_merged(records.filter(F.col("place") <= rows_written))
        run_no += (F.col("doc_id") > (index.agg(F.max("doc_id")).first()[0] or 0)).cast(
            "int"
        )
    documents = with_storage_order(
        index.select("doc_id", "business_id", "name", "stars", "text")
    )
    return documents.select(
        "position",
        run_no.alias("run_no"),
        "business_id",
        "name",
        "stars",
        "text",
        "newest",
    )
