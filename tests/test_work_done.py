"""Tests that the rows a job scans and produces scale with the request size, not the table size."""

from functools import partial

import pytest

from tests.support import rows_produced
from venuerec.jobs.prepared_search import PreparedSearch
from venuerec.jobs.ratings import RatingStore
from venuerec.runtime.scratch import materialize, scratch_path
from venuerec.streaming.requests import NearbyRecommender
from venuerec.streaming.runner import Batch, Schedule

# Synthetic tables with 20 businesses per city and 10 reviews per user.
BUSINESS_ID_EXPR = "md5(string({}))"
CITY_EXPR = "md5(string({} div 20))"


def businesses(spark, count: int):
    return spark.range(count).selectExpr(
        f"{BUSINESS_ID_EXPR.format('id')} AS business_id",
        "string(id) AS name",
        f"{CITY_EXPR.format('id')} AS city",
        "'st' AS state",
        "'Restaurants' AS categories",
        "double(id % 5) AS stars",
        "id div 20 % 100 / 2 AS latitude",
        "id div 2000 / 2 AS longitude",
    )


def reviews(spark, count: int, stars: int = 3):
    return spark.range(count).selectExpr(
        "md5(string(id div 10)) AS user_id",
        f"{BUSINESS_ID_EXPR.format('id')} AS business_id",
        f"{stars} AS stars",
        "DATE '2016-01-01' AS review_date",
    )


def search_batch(spark, size: int):
    prepared_search = PreparedSearch.of(businesses(spark, size), reviews(spark, size))
    requests = spark.range(2).selectExpr(
        "id AS request_id",
        "md5(string(id * 5)) AS user_id",
        "'' AS food",
        f"{CITY_EXPR.format('id')} city",
        "'' AS state",
    )
    return lambda: prepared_search.route(requests, 5).collect()


def nearby_batch(spark, size: int):
    class SingleBatchSchedule(Schedule):
        def start(self, stream, handler):
            return partial(handler, Batch(stream, 0, "only"))

    requests = spark.range(1).selectExpr(
        "id AS request_id",
        "'u' AS user_id",
        "0.5D AS ulat",
        "0D AS ulon",
        "'' AS category",
        "now() AS requested_at",
    )
    return NearbyRecommender(spark, scratch_path(spark, "lists")).follow(
        requests, businesses(spark, size), SingleBatchSchedule("")
    )


def rating_batch(spark, size: int):
    store = RatingStore(spark, scratch_path(spark, "ratings"))
    store.apply(reviews(spark, size), 0)
    return partial(store.apply, materialize(reviews(spark, 12, stars=5).coalesce(1)), 1)


@pytest.mark.parametrize("prepare", [search_batch, nearby_batch, rating_batch])
def test_rows_scanned_per_batch_are_bounded_regardless_of_table_size(spark, prepare):
    for size in (20_000, 200_000):
        run_batch = prepare(spark, size)
        with rows_produced(spark) as row_counts:
            run_batch()
        assert 0 < row_counts["Scan parquet"] < 20_000, size
