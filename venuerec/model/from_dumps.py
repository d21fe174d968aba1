"""End-to-end batch pipeline: flatten JSON dumps to CSV, select a search's ratings, train, and recommend per user."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.scores import shown_score
from venuerec.jobs.dumps import flatten_datasets
from venuerec.jobs.outcome import JobResult, report
from venuerec.jobs.search import Search, top_rated_names, ratings_in_scope
from venuerec.model.dictionary import BUSINESS, USER
from venuerec.model.factors import train
from venuerec.model.from_files import (
    export_rating_files,
    read_search_files,
    parse_valid_records,
)
from venuerec.model.recommend import search_top_businesses
from venuerec.model.settings import Settings
from venuerec.operators.joins import lookup_join
from venuerec.operators.metrics import DotProduct
from venuerec.operators.vector_search import VectorSearch
from venuerec.runtime.scratch import materialize_with_metrics
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.tables import overwrite_table
from venuerec.sources.text_files import read_lines


@dataclass(frozen=True)
class BatchSearchPipeline:
    """Runs one search over the dumps, writing `flat`, `rejected_lines`, `ratings` and `answers` under `path`."""

    spark: SparkSession
    path: str
    search: Search
    settings: Settings = Settings()
    k: int = defaults.TOP_K

    def run_on_files(
        self, business_path: str, review_path: str, user_ids: Sequence[str] = ()
    ) -> JobResult:
        return self.run(
            read_lines(self.spark, {"business": business_path, "review": review_path}),
            user_ids,
        )

    def run(self, lines: DataFrame, user_ids: Sequence[str] = ()) -> JobResult:
        """Recommend for `user_ids` (default: every reviewer) from the 'business' and 'review' datasets.

        Users who rated a matching business get model recommendations; the rest fall back to the top-rated
        names. A model is trained only if needed. Rating files are exported for the target user with the lowest id.
        """
        flattened = flatten_datasets(
            lines,
            ("business", "review"),
            f"{self.path}/flat",
            f"{self.path}/rejected_lines",
        )
        records = read_search_files(
            self.spark, flattened.path("business"), flattened.path("review")
        )
        businesses, reviews, skipped_counts = parse_valid_records(*records)
        ratings, rating_metrics = materialize_with_metrics(
            ratings_in_scope(businesses, reviews, self.search),
            "ratings",
            ratings=F.count("*"),
        )
        target_ids = (
            self.spark.createDataFrame(zip(user_ids), "user_id string")
            if user_ids
            else reviews.select("user_id")
        )
        raters = ratings.selectExpr("user_id", "true AS rated").distinct()
        target_users, user_metrics = materialize_with_metrics(
            target_ids.distinct().join(raters, "user_id", "left"),
            "askers",
            first=F.min("user_id"),
            raters=F.count("rated"),
        )

        def write_recommendations() -> DataFrame:
            recommendations = self._by_stars(
                target_users.filter("rated IS NULL"), businesses
            )
            if user_metrics["raters"]:
                recommendations = recommendations.unionByName(
                    self._by_model(target_users.filter("rated"), businesses, ratings)
                )
            rating_count = (
                F.lit(rating_metrics["ratings"])
                .cast("bigint")
                .alias("training_ratings")
            )
            output = recommendations.select(
                "user_id",
                "rank",
                "route",
                rating_count,
                "business_id",
                "name",
                "score",
                "shown",
            )
            return overwrite_table(output, f"{self.path}/answers")

        results, _ = run_concurrently(
            self.spark,
            write_recommendations,
            lambda: export_rating_files(
                ratings, user_metrics["first"] or "", f"{self.path}/ratings"
            ),
        )
        return report("search from dumps", results, **skipped_counts)

    def _by_stars(self, users: DataFrame, businesses: DataFrame) -> DataFrame:
        top_rated = top_rated_names(businesses, self.search, self.k).agg(
            F.collect_list(F.struct("*"))
        )
        return (
            users.select("user_id", top_rated.scalar().alias("list"))
            .select("user_id", F.inline("list"))
            .selectExpr(
                "user_id",
                "rank",
                "'stars' AS route",
                "string(NULL) AS business_id",
                "name",
                "stars score",
                "stars shown",
            )
        )

    def _by_model(
        self, users: DataFrame, businesses: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        model = train(ratings, self.settings)
        user_factors = model.vectors(USER).join(users, "user_id", "semi")
        top_k = search_top_businesses(
            VectorSearch(DotProduct(model.rank), self.k).run,
            user_factors,
            model.vectors(BUSINESS),
        )
        business_names = (
            businesses.filter(self.search.matches())
            .groupBy("business_id")
            .agg(F.min("name").alias("name"))
        )
        recommendations = top_k.select(
            "*", F.lit("model").alias("route"), shown_score(["user_id"])
        )
        return lookup_join(recommendations, business_names, ["business_id"])
