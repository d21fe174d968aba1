"""File-based recommender: converts CSV exports to '::'-delimited rating files and recommends from them."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.scores import shown_score
from venuerec.functions.text import date_to_epoch_ms
from venuerec.functions.vectors import dot
from venuerec.jobs.catalog import REQUIRED_REVIEW_COLUMNS
from venuerec.jobs.csv_loads import (
    SEARCHED_FIELDS,
    validate_reviews,
    validate_searchable_businesses,
)
from venuerec.jobs.outcome import JobResult, filter_valid_rows, report
from venuerec.jobs.ratings import RATING_KEYS
from venuerec.jobs.search import Search, top_rated_names, ratings_in_scope
from venuerec.model.dictionary import (
    BUSINESS,
    SIDES,
    USER,
    build_dictionary_for,
    encode,
    get_side_entries,
)
from venuerec.model.factors import FactorModel, train
from venuerec.model.settings import Settings
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import first_per_group, top_overall, top_per_group
from venuerec.runtime.scratch import materialize_with_metrics
from venuerec.runtime.sizing import materialize_unless_scan, ensure_parallelism
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.csv_files import (
    BUSINESS_LAYOUT,
    REVIEW_LAYOUT,
    Layout,
    read_csv_records,
)
from venuerec.sources.rating_files import (
    FIELD_COUNTS,
    format_candidate_line,
    parse_rating_lines,
    format_rating_line,
)
from venuerec.sources.tables import Table, overwrite_table

# The user number reserved for the target user in exported rating files.
TARGET_USER_NO = 1

LAYOUTS = (BUSINESS_LAYOUT, REVIEW_LAYOUT)

DICTIONARY_SCHEMA = "kind string, entity_id string, entity_no int"


@dataclass(frozen=True)
class RatingFiles:
    """A single export: the `rating` and `candidate` text directories and their id `dictionary`."""

    spark: SparkSession
    root: str

    def lines(self) -> DataFrame:
        return read_rating_files(
            self.spark, f"{self.root}/rating", f"{self.root}/candidate"
        )

    def dictionary(self) -> DataFrame:
        return self.spark.read.schema(DICTIONARY_SCHEMA).parquet(
            f"{self.root}/dictionary"
        )

    def decoded(self) -> DataFrame:
        """Parse both files into typed rows and look up the original user and business ids."""
        decoded = parse_rating_lines(self.lines())
        for side in SIDES:
            decoded = lookup_join(
                decoded, get_side_entries(self.dictionary(), side), [side.number]
            )
        return decoded.selectExpr(
            "dataset AS kind", *RATING_KEYS, "user_no", "item_no", "rating", "rated_ms"
        )


def read_rating_files(
    spark: SparkSession, rating_path: str, candidate_path: str
) -> DataFrame:
    """Read a rating file and a candidate file as (dataset, line) rows."""
    ratings, candidates = (
        spark.read.text(path).selectExpr(f"'{dataset}' AS dataset", "value AS line")
        for dataset, path in zip(FIELD_COUNTS, (rating_path, candidate_path))
    )
    return ratings.union(candidates)


def load_rating_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse (dataset, line) into typed rows, and overwrite the quarantine table with the invalid lines."""
    parsed = parse_rating_lines(lines)
    overwrite_table(parsed.filter("NOT valid").select(*lines.columns), quarantine_path)
    return parsed.drop("line")


def export_rating_files(
    ratings: DataFrame, user_id: str, output_path: str
) -> RatingFiles:
    """Export the encoded ratings, plus a candidate line pairing the target user with each rated business.

    The two files and their dictionary atomically replace any previous export.
    """
    spark = ratings.sparkSession
    ratings = materialize_unless_scan(ratings)

    def write_export(df: DataFrame, root: str) -> None:
        id_mapping = build_dictionary_for(df, user_id).selectExpr(
            "kind", "entity_id", "int(entity_no) AS entity_no"
        )
        id_mapping.write.parquet(f"{root}/dictionary")
        dictionary = RatingFiles(spark, root).dictionary()
        rating_columns = {
            "rating": F.col("stars").cast("double"),
            "rated_ms": date_to_epoch_ms("review_date"),
        }
        encode(df, dictionary).withColumns(rating_columns).select(
            format_rating_line()
        ).write.text(f"{root}/rating")
        candidates = get_side_entries(
            dictionary, BUSINESS, f"{TARGET_USER_NO} AS user_no"
        )
        candidates.select(format_candidate_line()).write.text(f"{root}/candidate")

    (root,) = Table(spark, output_path).replace(ratings, write=write_export).folders()
    return RatingFiles(spark, root)


def recommend_from_lines(
    lines: DataFrame, settings: Settings = Settings(), k: int = defaults.TOP_K
) -> JobResult:
    """Train on the rating lines in (dataset, line) and return each user's top `k` candidates."""
    parsed, metrics = materialize_with_metrics(
        parse_rating_lines(ensure_parallelism(lines.select("dataset", "line"))).drop(
            "line"
        ),
        "lines",
        skipped_lines=F.expr("count_if(NOT valid)"),
    )
    pairs = parsed.filter("valid").withColumnsRenamed(
        {side.number: side.id for side in SIDES}
    )
    ratings = first_per_group(
        pairs.filter("dataset = 'rating'"),
        RATING_KEYS,
        [F.desc("rated_ms"), F.desc("rating")],
    )
    model = train(ratings.withColumnRenamed("rating", "stars"), settings)
    scored = model.predict(
        pairs.filter("dataset = 'candidate'").select(*RATING_KEYS).distinct()
    )
    scored = scored.withColumnsRenamed({side.id: side.number for side in SIDES})
    candidate_counts = scored.groupBy("user_no").agg(F.count("*").alias("candidates"))
    top_k = top_per_group(scored, ["user_no"], [F.desc("score"), "item_no"], k).join(
        candidate_counts, "user_no"
    )
    top_k = top_k.select(
        "user_no", "rank", "candidates", "item_no", "score", shown_score(["user_no"])
    )
    return report("recommendation from rating files", top_k, **metrics)


def answer_from_csv_files(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    search: Search,
    user_id: str,
    export_path: str,
    settings: Settings = Settings(),
    k: int = defaults.TOP_K,
    layouts: tuple[Layout, Layout] = LAYOUTS,
) -> JobResult:
    """Run one search over business and review CSV files, using each file's header or falling back to `layouts`."""
    records = read_search_files(spark, business_path, review_path)
    return answer_from_csv_records(
        *records, search, user_id, export_path, settings, k, layouts
    )


def read_search_files(
    spark: SparkSession, business_path: str, review_path: str
) -> list[DataFrame]:
    """Read the business and review CSV records concurrently."""
    files = zip((business_path, review_path), LAYOUTS)
    return run_concurrently(
        spark,
        *(partial(read_csv_records, spark, path, layout) for path, layout in files),
    )


def parse_valid_records(
    business_records: DataFrame,
    review_records: DataFrame,
    layouts: tuple[Layout, Layout] = LAYOUTS,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the businesses and reviews that are valid for a search, plus counts of skipped records."""
    (businesses, skipped_businesses), (reviews, skipped_reviews) = run_concurrently(
        business_records.sparkSession,
        lambda: filter_valid_rows(
            validate_searchable_businesses(business_records, layouts[0]),
            SEARCHED_FIELDS,
        ),
        lambda: filter_valid_rows(
            validate_reviews(review_records, layouts[1]), REQUIRED_REVIEW_COLUMNS
        ),
    )
    return (
        businesses,
        reviews,
        {"skipped_businesses": skipped_businesses, "skipped_reviews": skipped_reviews},
    )


def answer_from_csv_records(
    business_records: DataFrame,
    review_records: DataFrame,
    search: Search,
    user_id: str,
    export_path: str,
    settings: Settings = Settings(),
    k: int = defaults.TOP_K,
    layouts: tuple[Layout, Layout] = LAYOUTS,
) -> JobResult:
    """Run one search, returning (rank, route, business_id, name, score, shown) and skipped record counts.

    The in-scope ratings are always exported. A model is trained on them only if they include a rating
    by the user; otherwise the search falls back to the top-rated names.
    """
    spark = business_records.sparkSession
    businesses, reviews, skipped_counts = parse_valid_records(
        business_records, review_records, layouts
    )
    ratings, metrics = materialize_with_metrics(
        ratings_in_scope(businesses, reviews, search),
        "ratings",
        own=F.count_if(F.col("user_id") == user_id),
    )

    def recommend() -> DataFrame:
        if metrics["own"]:
            return _recommend_for_user(
                train(ratings, settings),
                businesses.filter(search.matches()),
                user_id,
                k,
            )
        return top_rated_names(businesses, search, k).selectExpr(
            "rank",
            "'stars' AS route",
            "string(NULL) AS business_id",
            "name",
            "stars AS score",
            "stars AS shown",
        )

    results, _ = run_concurrently(
        spark, recommend, lambda: export_rating_files(ratings, user_id, export_path)
    )
    return report("search", results, **skipped_counts)


def _recommend_for_user(
    model: FactorModel, scope: DataFrame, user_id: str, k: int
) -> DataFrame:
    business_names = scope.groupBy("business_id").agg(F.min("name").alias("name"))
    (user_factors,) = (
        model.vectors(USER)
        .filter(F.col("user_id") == user_id)
        .select("factors")
        .first()
    )
    scored = business_names.join(model.vectors(BUSINESS), "business_id").withColumn(
        "taste", F.lit(user_factors)
    )
    scored = scored.withColumn("score", dot("taste", "factors", model.rank))
    top_k = top_overall(scored, [F.desc("score"), "business_id"], k)
    return top_k.select(
        "rank",
        F.lit("model").alias("route"),
        "business_id",
        "name",
        "score",
        shown_score([]),
    )
