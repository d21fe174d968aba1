"""Businesses and reviews, materialized and clustered once so that small search batches scan little data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.jobs import search_batch
from venuerec.jobs.ratings import select_rated_pairs
from venuerec.jobs.search_batch import ASKER, PLACE_INPUTS
from venuerec.operators.joins import lookup_join, prefilter_by_keys
from venuerec.operators.substrings import (
    ANCHOR,
    anchor_needles,
    explode_text_anchors,
    join_on_anchors,
)
from venuerec.runtime.scratch import materialize
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.tables import materialize_clustered


@dataclass(frozen=True)
class PreparedSearch:
    """Clustered lookup tables: place name substrings by anchor, restaurants by city and rating history by user."""

    town_pieces: DataFrame
    restaurants: DataFrame
    history: DataFrame

    @classmethod
    def of(cls, businesses: DataFrame, reviews: DataFrame) -> "PreparedSearch":
        restaurants = materialize_clustered(
            search_batch.searchable(businesses), "listed_city"
        )
        place_anchors, history = run_concurrently(
            businesses.sparkSession,
            lambda: materialize_clustered(
                explode_text_anchors(restaurants, PLACE_INPUTS), ANCHOR
            ),
            lambda: materialize_clustered(
                search_batch.user_history(select_rated_pairs(reviews), restaurants),
                "user_id",
            ),
        )
        return cls(place_anchors, restaurants, history)

    def route(self, requests: DataFrame, k: int) -> DataFrame:
        """Return (request_id, route, names): 'model' if the user rated a match, else 'stars' with the top-rated names."""
        requests = materialize(requests, "requests")
        top_names, history = run_concurrently(
            requests.sparkSession,
            lambda: self._best_names(requests, k),
            lambda: search_batch.matching_history(
                requests, prefilter_by_keys(self.history, requests, ["user_id"])
            ),
        )
        scoped_requests = search_batch.scoped(requests)
        return lookup_join(
            lookup_join(scoped_requests, top_names, ["scope"], "left"),
            history,
            ASKER,
            "left",
            scoped_requests,
        ).selectExpr(
            "request_id",
            "if(own_rated > 0, 'model', 'stars') AS route",
            "if(own_rated > 0, NULL, nvl(names, array())) AS names",
        )

    def _best_names(self, requests: DataFrame, k: int) -> DataFrame:
        query_anchors = anchor_needles(
            search_batch.folded_inputs(requests), PLACE_INPUTS
        )
        matched_places = join_on_anchors(
            query_anchors,
            prefilter_by_keys(self.town_pieces, query_anchors, [ANCHOR]),
            PLACE_INPUTS,
        )
        candidates = prefilter_by_keys(
            self.restaurants, matched_places, list(PLACE_INPUTS.values())
        )
        ranked_names = search_batch.star_lists(
            search_batch.match_scopes(requests, candidates, matched_places), k
        )
        return ranked_names.groupBy("scope").agg(
            F.expr("sort_array(collect_list(struct(rank, name))).name AS names")
        )
