"""Streaming jobs that serve nearby and search requests.

Static data is prepared once and clustered by its lookup key, so each batch reads only the data it
needs instead of scanning the full tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuerec import defaults
from venuerec.jobs.nearby import (
    Surroundings,
    latest_request_per_user,
    get_business_locations,
    filter_valid_requests,
)
from venuerec.jobs.prepared_search import PreparedSearch
from venuerec.operators.grid import Grid
from venuerec.operators.joins import prefilter_by_keys
from venuerec.operators.radius import PLACE, PROBE
from venuerec.operators.ranking import first_per_group
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import materialize_unless_scan
from venuerec.sources.inputs import SCHEMAS
from venuerec.sources.tables import MergingTable, Table, materialize_clustered
from venuerec.streaming.runner import Batch, Schedule


class NearbyRecommender:
    """Maintains the top-rated businesses near each user's latest location."""

    # Store each user's recommendations in one row, so that a newer result replaces them even if it is empty.
    SCHEMA = (
        "user_id string, requested_at timestamp, request_id bigint, "
        "entries array<struct<rank: int, business_id: string, stars: double, distance_km: double>>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergingTable(spark, path, self.SCHEMA, self._merge)

    def follow(
        self,
        requests: DataFrame,
        businesses: DataFrame,
        schedule: Schedule,
        radius_km: float = defaults.RADIUS_KM,
        k: int = defaults.TOP_K,
    ) -> StreamingQuery:
        """Serve a stream of nearby requests from a snapshot of the businesses taken at startup."""
        grid = Grid(radius_km)
        locations = materialize_clustered(
            grid.locate(get_business_locations(businesses), PLACE), "cell"
        )

        def find_nearby(batch_requests: DataFrame) -> Surroundings:
            candidates = prefilter_by_keys(
                locations,
                grid.cover(filter_valid_requests(batch_requests), PROBE),
                ["cell"],
            )
            return Surroundings.of(
                batch_requests,
                materialize_unless_scan(candidates.drop("cell")),
                radius_km,
            )

        def process_batch(batch: Batch) -> None:
            latest = materialize(latest_request_per_user(batch.rows), "requests")
            recommendations = (
                find_nearby(latest)
                .best_starred(latest, k)
                .groupBy("request_id")
                .agg(
                    F.expr(
                        "sort_array(collect_list(struct(rank, business_id, stars, distance_km))) AS entries"
                    )
                )
            )
            results = latest.select("user_id", "requested_at", "request_id").join(
                recommendations, "request_id", "left"
            )
            self._table.upsert(results, batch.token)

        return schedule.start(requests, process_batch)

    def read(self) -> DataFrame:
        entries = self._table.read().select(
            "user_id", "request_id", F.inline("entries")
        )
        return entries.select(
            "user_id", "rank", "request_id", "business_id", "stars", "distance_km"
        )

    @staticmethod
    def _merge(results: DataFrame) -> DataFrame:
        return first_per_group(
            results, ["user_id"], [F.desc("requested_at"), F.desc("request_id")]
        )


class SearchRouter:
    """Logs a result for every search, and queues it for the model if the user has rated a matching business."""

    def __init__(self, spark: SparkSession, path: str):
        self.answers = Table(
            spark,
            f"{path}/answers",
            "request_id bigint, route string, names array<string>",
        )
        self.model_queue = Table(
            spark, f"{path}/model_queue", SCHEMAS["search_requests"]
        )

    def follow(
        self,
        requests: DataFrame,
        businesses: DataFrame,
        reviews: DataFrame,
        schedule: Schedule,
        k: int = defaults.TOP_K,
    ) -> StreamingQuery:
        """Serve a stream of search requests from a snapshot of the businesses and reviews taken at startup."""
        prepared_search = PreparedSearch.of(businesses, reviews)

        def process_batch(batch: Batch) -> None:
            self.answers.append(prepared_search.route(batch.rows, k), batch.token)
            routed_to_model = self.answers.read_commit(batch.token).filter(
                "route = 'model'"
            )
            self.model_queue.append(
                batch.rows.join(routed_to_model, "request_id", "semi"), batch.token
            )

        return schedule.start(requests, process_batch)
