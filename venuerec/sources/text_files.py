"""Readers that load text files as numbered lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuerec.sources.tables import resolve_current_paths


def read_datasets(
    spark: SparkSession, paths: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    """Read each named file, directory or table as (dataset, line), plus the SQL expressions in `extra_exprs`.

    Lines are split on line feeds; a preceding carriage return is preserved.
    """
    datasets = (
        spark.read.text(resolve_current_paths(spark, path), lineSep="\n")
        .selectExpr("value AS line", *extra_exprs)
        .withColumn("dataset", F.lit(dataset))
        for dataset, path in paths.items()
    )
    return reduce(DataFrame.union, datasets)


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Like `read_datasets`, but return (line_id, dataset, line, starts_file).

    `line_id` is a 1-based sequence across all datasets and their files, ordered by name. Files are read in
    parallel splits; numbering shuffles only one row per split to a single partition.
    """
    return read_lines_with_file_info(spark, paths).drop("file", "file_start")


def read_lines_with_file_info(
    spark: SparkSession, paths: Mapping[str, str]
) -> DataFrame:
    """Like `read_lines`, but add the source `file` and that file's first `line_id` as `file_start`."""
    lines = read_datasets(
        spark,
        paths,
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS row",
    )
    split_keys = ["dataset", "file", "offset"]
    split_stats = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.min("row").alias("first_row"))
        .withColumn(
            "lines_before",
            F.sum("size").over(Window.orderBy(*split_keys)) - F.col("size"),
        )
        .withColumn(
            "file_start",
            F.min("lines_before").over(Window.partitionBy("dataset", "file")) + 1,
        )
    )
    return lines.join(split_stats, split_keys).selectExpr(
        "lines_before + row - first_row + 1 AS line_id",
        "dataset",
        "line",
        "offset = 0 AND row = first_row AS starts_file",
        "file",
        "file_start",
    )
