"""Training, persistence and scoring for the matrix factorization model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.functions.vectors import dot
from venuerec.jobs.outcome import JobResult, report
from venuerec.jobs.ratings import RATING_KEYS
from venuerec.model.dictionary import BUSINESS, SIDES, USER, Side, get_side_entries
from venuerec.model.least_squares import alternate, fit_vectors
from venuerec.model.matrix import RatingMatrix
from venuerec.model.settings import Settings
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import is_small, materialize_unless_scan
from venuerec.sources.tables import Table


@dataclass(frozen=True)
class FactorModel:
    """An id dictionary with a `factors` vector of length `rank` for every user and business."""

    table: DataFrame
    rank: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the latest complete model saved at `path`."""
        table = Table(spark, path).read()
        return cls(table, table.schema["factors"].metadata["rank"])

    def save(self, destination: Table, token: str | None = None) -> "FactorModel":
        """Replace the stored ids and factors atomically, and return the saved model."""
        with_metadata = self.table.withMetadata("factors", {"rank": self.rank})
        return FactorModel(destination.replace(with_metadata, token).read(), self.rank)

    def materialized(self) -> "FactorModel":
        """Materialize the model to scratch storage so it can be reused without being saved."""
        return FactorModel(materialize(self.table, "model"), self.rank)

    def vectors(
        self, side: Side, output_col: str = "factors", group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one side's ids with their factors in `output_col`."""
        return get_side_entries(
            self.table, side, *group_cols, f"factors AS {output_col}"
        ).drop(side.number)

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add `user_factors`, `business_factors` and their dot product `score` to pairs of ids.

        Pairs with an unknown id are dropped, or kept with nulls if `how="left"`.
        """
        scored = pairs = pairs if is_small(pairs) else materialize_unless_scan(pairs)
        for side in SIDES:
            scored = lookup_join(
                scored,
                self.vectors(side, f"{side.kind}_factors"),
                [side.id],
                how,
                pairs,
            )
        return scored.withColumn(
            "score", dot("user_factors", "business_factors", self.rank)
        )


def train(
    ratings: DataFrame, settings: Settings = Settings(), group_cols: Sequence[str] = ()
) -> FactorModel:
    """Fit a model to (user_id, business_id, stars), one row per pair.

    With `by`, each value of those columns gets a model of its own. They are all fitted in one run, as
    disconnected blocks of one matrix, so that neither many small models nor one huge one is a problem.
    """
    return factorize(RatingMatrix.of(ratings, group_cols), settings).materialized()


def train_and_save(
    ratings: DataFrame,
    destination: Table,
    settings: Settings = Settings(),
    token: str | None = None,
    previous_model: FactorModel | None = None,
) -> FactorModel:
    """Train as in `train`, but write the model directly to `destination`, replacing any existing one."""
    return factorize(RatingMatrix.of(ratings), settings, previous_model).save(
        destination, token
    )


def factorize(
    matrix: RatingMatrix, settings: Settings, previous_model: FactorModel | None = None
) -> FactorModel:
    """Fit the model and return it as a lazy plan for the caller to save or materialize.

    Business factors are warm-started from `previous_model` where available, or else hashed from the id and seed.
    """
    if matrix.rating_count == 0:
        return FactorModel(
            matrix.dictionary.selectExpr("*", "CAST(NULL AS array<double>) AS factors"),
            settings.rank,
        )
    factors = initial_factors(settings)
    businesses = get_side_entries(matrix.dictionary, BUSINESS)
    if previous_model:
        businesses = businesses.join(
            previous_model.vectors(BUSINESS), "business_id", "left"
        )
        factors = F.coalesce("factors", factors)
    result = alternate(matrix, businesses.withColumn("factors", factors), settings)
    return FactorModel(
        matrix.with_ids(result.users, result.businesses, "factors"), settings.rank
    )


def initial_factors(settings: Settings) -> Column:
    """Return pseudorandom factors in [0, 1) that depend only on `business_id` and the seed."""
    random_expr = (
        f"pmod(xxhash64(business_id, k, {settings.seed:d}), 1000003) / 1000003D"
    )
    return F.expr(f"transform(sequence(1, {settings.rank}), k -> {random_expr})")


def score_known_pairs(
    model: FactorModel, pairs: DataFrame, ratings: DataFrame
) -> JobResult:
    """Score distinct pairs alongside their actual `stars`, dropping and counting pairs with an unknown id.

    `ratings` must have one row per pair. It is joined first, before the factor vectors widen the rows.
    """
    labeled_pairs = (
        pairs.select(*RATING_KEYS)
        .distinct()
        .join(ratings.select(*RATING_KEYS, "stars"), RATING_KEYS, "left")
    )
    scored, metrics = materialize_with_metrics(
        model.predict(labeled_pairs, "left"),
        "scored",
        dropped_pairs=F.count_if(F.isnull("score")),
    )
    known_pairs = scored.filter("score IS NOT NULL").select(
        *scored.drop("stars").columns, "stars"
    )
    return report("pair scoring", known_pairs, **metrics)


def fold_in_users(
    model_path: str, ratings: DataFrame, regularization: float = Settings.regularization
) -> DataFrame:
    """Append factors for new users to the stored model, leaving existing factors unchanged.

    Each new user's vector is fitted to their ratings of businesses already in the model; their
    `entity_no` is assigned by the next training run. Returns those ratings with `rating_count`, both
    vectors and the predicted `score`.
    """
    spark = ratings.sparkSession
    model = FactorModel.load(spark, model_path)
    new_user_ratings = lookup_join(
        ratings, model.vectors(USER).select("user_id"), ["user_id"], "anti"
    )
    ratings_with_factors = materialize(
        lookup_join(
            new_user_ratings, model.vectors(BUSINESS), ["business_id"], "inner", ratings
        ),
        "rated",
    )
    locally_sorted = ratings_with_factors.withColumn(
        "split", F.lit(True)
    ).sortWithinPartitions("user_id")
    fitted = fit_vectors(
        locally_sorted,
        "user_id",
        Settings(rank=model.rank, regularization=regularization),
    )
    users = materialize(fitted.select("user_id", "rating_count", "factors"), "users")

    new_entries = users.selectExpr(
        f"'{USER.kind}' AS kind",
        "bigint(NULL) AS entity_no",
        "user_id AS entity_id",
        "rating_count",
        "factors",
    )
    Table(spark, model_path).append(
        new_entries.withMetadata("factors", {"rank": model.rank})
    )

    return lookup_join(
        ratings_with_factors.withColumnRenamed("factors", "business_factors"),
        users.withColumnRenamed("factors", "user_factors"),
        ["user_id"],
    ).withColumn("score", dot("user_factors", "business_factors", model.rank))
