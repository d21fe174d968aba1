"""Queries that turn the raw exports into clean files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.jobs import csv_loads, dumps, feeds, merge
from venuerec.model.from_files import load_rating_lines
from venuerec.plans.presets import SECOND_TIP_LOAD_FROM
from venuerec.runtime.scratch import scratch_path
from venuerec.sources.inputs import load, load_dataset
from venuerec.sources.tables import overwrite_table

BUSINESS_ATTRIBUTES = {
    "business_id": "business_id",
    "garage": "attributes.Parking.garage",
    "price_band": "attributes.Price Band",
    "for_kids": "attributes.Fine for Kids",
    "upstairs_seats": "attributes.Rooms.upstairs.seats",
    "monday_open": "hours.Monday.open",
}


def _output_and_quarantine_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "output"), scratch_path(spark, "quarantine")


def json_dump_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each JSON dump to CSV and return the non-empty cells of the written files."""
    parsed = dumps.with_leaves(load(spark, data_dir, "dump_lines"))
    return dumps.flatten_to_csv(parsed, *_output_and_quarantine_paths(spark)).cells()


def json_column_superset(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every flattened column of the dumps, with its frequency and type conflicts."""
    return dumps.profile_columns(load(spark, data_dir, "dump_lines"))


def json_path_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract selected nested attributes from the business dump by dotted path."""
    return dumps.extract_json_paths(
        load_dataset(spark, data_dir, "dump_lines", "business"), BUSINESS_ATTRIBUTES
    )


def business_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business dump into a typed table, with a status for every line."""
    lines = load_dataset(spark, data_dir, "dump_lines", "business")
    return dumps.load_business_dump(lines, *_output_and_quarantine_paths(spark)).rows


def business_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business CSV into a typed table, with a status for every record."""
    records = load_dataset(spark, data_dir, "csv_records", "business")
    return csv_loads.load_business_csv(
        records, *_output_and_quarantine_paths(spark)
    ).rows


def review_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review CSV into a typed table, with a status for every record."""
    records = load_dataset(spark, data_dir, "csv_records", "review")
    return csv_loads.load_review_csv(records, *_output_and_quarantine_paths(spark)).rows


def rating_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the '::'-delimited rating and candidate lines, flagging invalid ones."""
    return load_rating_lines(
        load(spark, data_dir, "rating_lines"), scratch_path(spark, "quarantine")
    )


def csv_business_tip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the business and tip CSVs into a quoted eleven-column CSV and return its contents."""
    businesses, tips = (
        load_dataset(spark, data_dir, "csv_records", dataset)
        for dataset in ("business", "tip")
    )
    return merge.merge_csv_records(businesses, tips, scratch_path(spark, "merged")).rows


def flat_csv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the business and tip dumps, merge the CSV files by their headers and return the merged CSV."""
    return merge.merge_dumps(
        load(spark, data_dir, "dump_lines"), scratch_path(spark, "merge")
    ).rows


def city_restaurant_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the indexed restaurant documents into one JSON Lines feed per city and return all lines."""
    return feeds.write_city_feeds(
        load(spark, data_dir, "index_docs"), scratch_path(spark, "feeds")
    ).contents()


def merged_csv_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the merged CSV to the JSON Lines input for the topic and return its contents."""
    records = load_dataset(spark, data_dir, "csv_records", "merged")
    return merge.convert_merged_records(
        records, *_output_and_quarantine_paths(spark)
    ).rows


def business_tip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of deduplicated business-tip documents from the typed tables."""
    merged = merge.merge_tips(
        load(spark, data_dir, "businesses"), load(spark, data_dir, "tips")
    )
    return overwrite_table(merged, scratch_path(spark, "merged"))


def business_tip_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two incremental loads of tips to the merged table, replaying the second load."""
    businesses = load(spark, data_dir, "businesses")
    tips = load(spark, data_dir, "tips")
    tip_load_no = F.when(F.col("tip_date") >= SECOND_TIP_LOAD_FROM, 2).otherwise(1)
    path = scratch_path(spark, "merged")
    for load_no in (1, 2, 2):
        merged = merge.append_new_tips(
            businesses, tips.filter(tip_load_no == load_no), path, load_no
        )
    return merged.select("business_id", "text", "name", "city", "stars", "load_no")
