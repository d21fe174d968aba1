"""Hot key detection and per-key salting to mitigate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from venuerec.runtime.scratch import materialize_with_metrics
from venuerec.runtime.sizing import fits_broadcast, is_small, task_count

MAX_SALTS = 2**20

# Hot keys are detected from a sample of this many rows per salt, which avoids shuffling all keys.
SAMPLED_ROWS_PER_SALT = 50

# Maximum number of times a task can replicate a row without becoming a straggler.
MAX_COPIES_IN_PLACE = 256

# Number of rows of a single key that one task can aggregate in about a second.
AGGREGATION_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Salts:
    """The number of salts for each hot key, by key hash. Salting affects data distribution, never results.

    Apply `salted` to one side of a join and `replicated` to the other, and add `columns` to the join keys.
    Salts for hot keys start at 1; all other keys get salt 0.
    """

    key_types: dict[str, DataType]
    counts: DataFrame
    most: int
    column: str

    @classmethod
    def estimate(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_salt: int,
        salt_col: str = "_salt",
    ) -> "Salts":
        """Estimate from a sample how many salts each key needs to cap each salt at about `rows_per_salt` rows."""
        samples_per_salt = min(SAMPLED_ROWS_PER_SALT, rows_per_salt)
        hot_keys = (
            df.select(*keys)
            .sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(F.xxhash64(*keys).alias("_key_hash"))
            .agg(
                F.expr(
                    f"int(least(ceil(count(*) / {samples_per_salt}), {MAX_SALTS})) AS _salts"
                )
            )
            .filter("_salts > 1")
        )
        salt_counts, metrics = materialize_with_metrics(
            hot_keys, "salts", most=F.max("_salts")
        )
        return cls(
            _get_key_types(df, keys), salt_counts, metrics["most"] or 0, salt_col
        )

    @property
    def hot(self) -> bool:
        """Whether any key is hot."""
        return self.most > 0

    @property
    def columns(self) -> list[str]:
        """The salt column as a list, which is empty if no key is hot."""
        return [self.column] if self.hot else []

    def overlap(self, other: "Salts") -> bool:
        """Return whether this instance and `other` share a hot key."""
        return (
            self.hot
            and other.hot
            and not self.counts.join(other.counts, "_key_hash", "semi").isEmpty()
        )

    def salted(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row one of its key's salts; rows with the same key and `by` values get the same salt.

        Without `by`, the salt is a hash of the row and its input partition id. This also spreads out
        exact duplicates and stays deterministic across task retries.
        """
        if not self.hot:
            return df
        row_hash = (
            F.xxhash64(*by)
            if by
            else F.xxhash64(F.struct("*").cast("string"), F.spark_partition_id())
        )
        salt = F.when(
            F.col("_salts") > 0, F.pmod(row_hash, F.col("_salts")).cast("int") + 1
        ).otherwise(0)
        return self._with_counts(df).withColumn(self.column, salt).drop("_salts")

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        if not self.hot:
            return df
        if self.most > MAX_COPIES_IN_PLACE:
            df = df.repartition(task_count(df))
        salts = F.expr("explode(sequence(least(_salts, 1), _salts))")
        return self._with_counts(df).withColumn(self.column, salts).drop("_salts")

    def _with_counts(self, df: DataFrame) -> DataFrame:
        """Add the salt count as `_salts`. Relies on Spark's skew join if there are too many hot keys to broadcast."""
        if _get_key_types(df, list(self.key_types)) != self.key_types:
            raise TypeError(
                f"join keys {list(self.key_types)} must have the same types on both sides"
            )
        salt_counts = (
            F.broadcast(self.counts) if fits_broadcast(self.counts) else self.counts
        )
        joined = df.withColumn("_key_hash", F.xxhash64(*self.key_types)).join(
            salt_counts, "_key_hash", "left"
        )
        return joined.drop("_key_hash").withColumn("_salts", F.expr("nvl(_salts, 0)"))


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Repartition by `keys` so that downstream aggregations share one shuffle.

    If any key is too hot for one task, return `df` unchanged and rely on Spark's partial aggregation.
    """
    if (
        is_small(df)
        or not Salts.estimate(df, keys, rows_per_task or AGGREGATION_ROWS_PER_TASK).hot
    ):
        return df.repartition(*keys)
    return df


def _get_key_types(df: DataFrame, keys: Sequence[str]) -> dict[str, DataType]:
    return {key: df.schema[key].dataType for key in keys}
