"""Jobs that merge businesses and tips into documents and export them as JSON Lines."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from venuerec.functions.text import null_to_empty
from venuerec.jobs.catalog import deduplicate_businesses
from venuerec.jobs.dumps import flatten_datasets
from venuerec.jobs.outcome import JobResult, validate_rows, filter_valid_rows, report
from venuerec.operators.joins import lookup_join, prefilter_by_keys, tiled_join
from venuerec.runtime.scratch import cached
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.csv_files import (
    BUSINESS_LAYOUT,
    MERGED_LAYOUT,
    TIP_LAYOUT,
    Layout,
    read_csv_records,
    read_records,
    read_well_formed_csv,
    with_fields,
    write_quoted_csv,
)
from venuerec.sources.inputs import DOCUMENT_FIELDS, SCHEMAS
from venuerec.sources.messages import WIRE_SCHEMA, encode_document
from venuerec.sources.tables import Table, overwrite_table, write_text

BUSINESS_DETAIL_COLUMNS = DOCUMENT_FIELDS[1:-1]


def merge_tips(businesses: DataFrame, tips: DataFrame) -> DataFrame:
    """Return one document per known business and distinct tip text, treating null text as empty."""
    return _join_business_details(_distinct_tip_texts(tips), businesses, tips)


def append_new_tips(
    businesses: DataFrame, tips: DataFrame, table_path: str, load_no: int
) -> DataFrame:
    """Append documents that are not yet in the merged table, and return the updated table.

    The load is append-only and idempotent: reloading the same tips adds no rows.
    """
    table = Table(
        tips.sparkSession,
        table_path,
        f"{SCHEMAS['businesses']}, text string, load_no int",
    )
    existing_tips = prefilter_by_keys(
        table.read().select("business_id", "text"), tips, ["business_id"]
    )
    new_tips = _distinct_tip_texts(tips).join(
        existing_tips, ["business_id", "text"], "anti"
    )
    return table.append(
        _join_business_details(new_tips, businesses, tips).withColumn(
            "load_no", F.lit(load_no)
        )
    ).read()


def _distinct_tip_texts(tips: DataFrame) -> DataFrame:
    return (
        tips.filter("business_id IS NOT NULL")
        .select("business_id", null_to_empty("text").alias("text"))
        .distinct()
    )


def _join_business_details(
    tip_texts: DataFrame, businesses: DataFrame, tips: DataFrame
) -> DataFrame:
    details = deduplicate_businesses(businesses, *BUSINESS_DETAIL_COLUMNS)
    return lookup_join(tip_texts, details, ["business_id"], skewed_like=tips).select(
        *DOCUMENT_FIELDS
    )


def merge_csv_files(
    spark: SparkSession,
    business_path: str,
    tip_path: str,
    output_path: str,
    single_file: bool = False,
    business_layout: Layout = BUSINESS_LAYOUT,
    tip_layout: Layout = TIP_LAYOUT,
) -> JobResult:
    """Merge business and tip CSV files into the quoted eleven-field CSV.

    Each file is parsed using its own header, falling back to the given layout if it has none.
    """
    businesses, tips = run_concurrently(
        spark,
        lambda: read_csv_records(spark, business_path, business_layout),
        lambda: read_csv_records(spark, tip_path, tip_layout),
    )
    return merge_csv_records(
        businesses, tips, output_path, single_file, business_layout, tip_layout
    )


def merge_dumps(lines: DataFrame, output_path: str) -> JobResult:
    """Flatten the 'business' and 'tip' datasets from (line_id, dataset, line) rows and merge the resulting files.

    Writes `flat`, `merged` and `rejected_lines` (lines that are not JSON objects) under `output_path`.
    """
    flattened = flatten_datasets(
        lines,
        ("business", "tip"),
        f"{output_path}/flat",
        f"{output_path}/rejected_lines",
    )
    return merge_csv_files(
        lines.sparkSession,
        flattened.path("business"),
        flattened.path("tip"),
        f"{output_path}/merged",
    )


def merge_csv_records(
    business_records: DataFrame,
    tip_records: DataFrame,
    output_path: str,
    single_file: bool = False,
    business_layout: Layout = BUSINESS_LAYOUT,
    tip_layout: Layout = TIP_LAYOUT,
) -> JobResult:
    """Merge CSV records, keeping all fields as strings. Return the written rows and skipped record counts."""
    (businesses, skipped_businesses), (tips, skipped_tips) = run_concurrently(
        business_records.sparkSession,
        lambda: _parse_records_with_ids(business_records, business_layout),
        lambda: _parse_records_with_ids(tip_records, tip_layout),
    )
    merged = write_merged_csv(businesses, tips, output_path, single_file)
    return report(
        "CSV merge",
        merged,
        skipped_businesses=skipped_businesses,
        skipped_tips=skipped_tips,
    )


def _parse_records_with_ids(
    records: DataFrame, layout: Layout
) -> tuple[DataFrame, int]:
    checks = {
        "malformed": F.col("malformed"),
        "no_id": F.col("business_id").isin("", "business_id"),
    }
    return filter_valid_rows(
        validate_rows(with_fields(records.drop("record_id"), layout), checks),
        list(layout),
    )


def write_merged_csv(
    businesses: DataFrame,
    tips: DataFrame,
    output_path: str,
    single_file: bool = False,
    token: str | None = None,
) -> DataFrame:
    """Write the distinct pairs of string-typed businesses and tips as CSV, and return the written rows.

    Both sides are deduplicated before the join, so the wide result needs no deduplication.
    An id may have several distinct business rows. Use `single_file` only if the output fits in one task.
    """
    business_versions = businesses.select(
        "business_id", *BUSINESS_DETAIL_COLUMNS
    ).distinct()
    merged = tiled_join(
        _distinct_tip_texts(tips), business_versions, ["business_id"]
    ).select(*DOCUMENT_FIELDS)
    spark = merged.sparkSession
    Table(spark, output_path).replace(
        merged.repartition(1) if single_file else merged, token, write_quoted_csv
    )
    return read_well_formed_csv(spark, output_path, DOCUMENT_FIELDS)


def convert_merged_file(
    spark: SparkSession, csv_path: str, output_path: str, quarantine_path: str
) -> JobResult:
    """Convert a merged CSV file to JSON Lines."""
    return convert_merged_records(
        read_records(spark, csv_path), output_path, quarantine_path
    )


def convert_merged_records(
    records: DataFrame, output_path: str, quarantine_path: str
) -> JobResult:
    """Write one JSON line per merged record, in order. Skip empty records and quarantine those with invalid quoting."""
    fields = with_fields(records.filter("line != ''"), MERGED_LAYOUT)
    observation = Observation()
    with cached(
        fields.withColumn("line", F.expr("if(field_count IS NULL, line, NULL)"))
    ) as parsed:
        written = write_json_lines(
            parsed.filter("field_count IS NOT NULL").orderBy("record_id"), output_path
        )
        rejected = parsed.filter("field_count IS NULL").select("record_id", "line")
        overwrite_table(
            rejected.observe(observation, F.count("*").alias("badly_quoted")),
            quarantine_path,
        )
    return report("CSV to JSON", written, **observation.get)


def write_json_lines(
    documents: DataFrame, output_path: str, token: str | None = None
) -> DataFrame:
    """Overwrite the JSON Lines directory with the documents in wire format, and return the written rows."""
    spark = documents.sparkSession
    output_table = Table(spark, output_path).replace(
        documents.select(encode_document()), token, write_text
    )
    return (
        spark.read.schema(WIRE_SCHEMA)
        .json(output_table.folders())
        .toDF(*DOCUMENT_FIELDS)
    )
