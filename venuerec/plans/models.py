"""Queries that train, evaluate and apply the collaborative-filtering model."""

from pyspark.sql import DataFrame, SparkSession

from venuerec.jobs.ratings import (
    rating_connected_components,
    materialize_ratings_by_user,
)
from venuerec.jobs.search import ratings_in_scope
from venuerec.model import evaluation, from_files, recommend
from venuerec.model.baseline import adjusted_means
from venuerec.model.factors import (
    FactorModel,
    fold_in_users,
    score_known_pairs,
    train,
    train_and_save,
)
from venuerec.model.from_dumps import BatchSearchPipeline
from venuerec.model.requests import answer_per_scope, answer_requests
from venuerec.model.settings import Settings
from venuerec.plans.presets import HELD_OUT_FROM, NEW_USERS_FROM, SEARCH, USER_ID
from venuerec.runtime.scratch import scratch_path
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.inputs import load, load_all, load_dataset
from venuerec.sources.tables import Table, overwrite_table

SETTINGS_TO_COMPARE = [
    Settings(rank=rank, regularization=regularization)
    for rank in (5, 10)
    for regularization in (0.01, 0.1, 0.3)
]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_ratings_by_user(load(spark, data_dir, "reviews"))


def _cast_to_float_array(column: str) -> str:
    return f"CAST({column} AS array<float>) AS {column}"


def search_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank one search over the CSV exports with the model, falling back to stars if the user rated no match."""
    businesses, reviews = (
        load_dataset(spark, data_dir, "csv_records", dataset)
        for dataset in ("business", "review")
    )
    return from_files.answer_from_csv_records(
        businesses, reviews, SEARCH, USER_ID, scratch_path(spark, "export")
    ).rows


def dump_to_search_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline end to end, from the JSON dumps to one search's results for every reviewer."""
    return (
        BatchSearchPipeline(spark, scratch_path(spark, "chain"), SEARCH)
        .run(load(spark, data_dir, "dump_lines"))
        .rows
    )


def rating_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a search's ratings and candidate pairs as '::'-delimited files and return their contents."""
    ratings = ratings_in_scope(
        *load_all(spark, data_dir, "businesses", "reviews"), SEARCH
    )
    return from_files.export_rating_files(
        ratings, USER_ID, scratch_path(spark, "export")
    ).decoded()


def rating_files_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the '::'-delimited rating file and return the top five entries of the candidate file."""
    return from_files.recommend_from_lines(load(spark, data_dir, "rating_lines")).rows


def als_train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on all ratings, save it and return its user and business factors."""
    model = train_and_save(
        _ratings(spark, data_dir), Table(spark, scratch_path(spark, "model"))
    )
    return model.table.selectExpr(
        "kind", "entity_id", "rating_count", _cast_to_float_array("factors")
    )


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then predict ratings for the user-business pairs in the tips table."""
    ratings = _ratings(spark, data_dir)
    model_path = scratch_path(spark, "model")
    train_and_save(ratings, Table(spark, model_path))
    scored = score_known_pairs(
        FactorModel.load(spark, model_path), load(spark, data_dir, "tips"), ratings
    ).rows
    return scored.selectExpr(
        "user_id",
        "business_id",
        "stars",
        _cast_to_float_array("user_factors"),
        _cast_to_float_array("business_factors"),
        "score",
    )


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users first seen after training, computing their factors without retraining."""
    training, new_ratings = evaluation.split_by_date(
        _ratings(spark, data_dir), NEW_USERS_FROM
    )
    model_path = scratch_path(spark, "model")
    train_and_save(training, Table(spark, model_path))
    return fold_in_users(model_path, new_ratings).select(
        "user_id",
        "business_id",
        "stars",
        "rating_count",
        "user_factors",
        "business_factors",
        "score",
    )


def als_scope_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the restaurants matching a search and write a personalised top five for each user who rated any."""
    recommendations = recommend.recommend_for_raters_in_scope(
        *load_all(spark, data_dir, "businesses", "reviews"), SEARCH
    )
    return overwrite_table(recommendations, scratch_path(spark, "lists"))


def als_unrated_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five restaurants in each user's home city that they have not rated."""
    ratings = _ratings(spark, data_dir)
    businesses = load(spark, data_dir, "businesses")
    model, home_towns = run_concurrently(
        spark,
        lambda: train(ratings),
        lambda: recommend.HomeTowns.of(ratings, businesses),
    )
    return overwrite_table(
        recommend.recommend_unrated_in_home_town(model, home_towns),
        scratch_path(spark, "lists"),
    )


def als_similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar restaurants, by latent factors, for each restaurant matching a search."""
    neighbors = recommend.find_similar_restaurants(
        train(_ratings(spark, data_dir)), load(spark, data_dir, "businesses"), SEARCH
    )
    return neighbors.selectExpr(
        "business_id",
        "rank",
        "similar_id",
        "similarity",
        _cast_to_float_array("factors"),
    )


def approx_catalog_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's approximate top five restaurants across the whole catalog."""
    return recommend.recommend_from_catalog(
        train(_ratings(spark, data_dir)), load(spark, data_dir, "businesses")
    )


def nearby_personalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the businesses within 5 km by predicted rating, falling back to stars for unknown users."""
    requests, businesses = load_all(spark, data_dir, "nearby_requests", "businesses")
    return recommend.recommend_near_requests(
        train(_ratings(spark, data_dir)), requests, businesses
    )


def recommend_requests_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all search requests from one global model, falling back to stars for users who rated no match."""
    requests, businesses = load_all(spark, data_dir, "search_requests", "businesses")
    return overwrite_table(
        answer_requests(requests, businesses, _ratings(spark, data_dir)),
        scratch_path(spark, "answers"),
    )


def recommend_requests_per_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personalise all search requests with a separate model for each distinct search."""
    return answer_per_scope(
        *load_all(spark, data_dir, "search_requests", "businesses"),
        _ratings(spark, data_dir),
    )


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on a time-based holdout set, reporting cold-start cases."""
    return evaluation.predict_held_out(
        *evaluation.split_by_date(_ratings(spark, data_dir), HELD_OUT_FROM)
    ).rows


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over rank and regularization on a time-based holdout set and save the best model."""
    training, held_out = evaluation.split_by_date(
        _ratings(spark, data_dir), HELD_OUT_FROM
    )
    return evaluation.compare_settings(
        training, held_out, SETTINGS_TO_COMPARE, scratch_path(spark, "model")
    )


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's held-out ratings for the model's top five against the top five by stars."""
    training, held_out = evaluation.split_by_date(
        _ratings(spark, data_dir), HELD_OUT_FROM
    )
    return evaluation.compare_rankings(
        training, held_out, load(spark, data_dir, "businesses")
    )


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the factorization from a fixed initialization and report the fit after each iteration."""
    return evaluation.trace_convergence(
        _ratings(spark, data_dir), scratch_path(spark, "model")
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean business ratings adjusted for user bias, and vice versa."""
    return adjusted_means(_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-business graph. Model scores across components are meaningless."""
    return rating_connected_components(load(spark, data_dir, "reviews"))
