"""Shared helpers for corpus operators: document keys and collision-free temporary column names.

Operators work on narrow rows keyed by `doc` to minimize shuffling of document text.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.runtime.sizing import ensure_parallelism, task_count
from venuerec.sources.inputs import input_path

# A word is a run of characters other than ASCII whitespace, matching `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"

DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

# Maximum copies of a single row that a task generates at a time.
COPIES_PER_TASK = 4096


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def doc_key() -> Column:
    """Build a non-null key that sorts by id and distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def row_key(docs: DataFrame) -> Column:
    """Build a key like `doc_key` that hashes every column, so only identical rows share a key."""
    string_cols = [
        F.col(quote_identifier(name)).cast("string") for name in docs.columns
    ]
    row_hash = F.xxhash64(*string_cols, *(col.isNull() for col in string_cols))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), row_hash.alias("row_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text of every row as (doc, text)."""
    return ensure_parallelism(
        docs.select(doc_key().alias("doc"), F.col("text").cast("string"))
    )


def explode_copies(
    df: DataFrame, most_copies: int, num_tasks: int | None = None
) -> DataFrame:
    """Explode each (key, copies) row into `copies` rows with a zero-based `copy` index.

    Large copy counts are split across tasks to avoid skew.
    """
    first = F.lit(0).cast("bigint")
    last = F.col("copies") - 1
    if most_copies > COPIES_PER_TASK:
        chunks = df.withColumn(
            "first", F.explode(F.sequence(first, last, F.lit(COPIES_PER_TASK)))
        )
        df = chunks.repartition(
            num_tasks or estimate_explode_tasks(df, most_copies), "key", "first"
        )
        first = F.col("first")
        last = F.least(F.col("first") + COPIES_PER_TASK - 1, last)
    return df.withColumn("copy", F.explode(F.sequence(first, last))).drop("first")


def estimate_explode_tasks(df: DataFrame, most_copies: int) -> int:
    """Estimate the task count for an explode, where input size alone understates the work."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(task_count(df), min(shuffle_partitions, most_copies // COPIES_PER_TASK))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, fields)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
