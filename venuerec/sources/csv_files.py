"""CSV layouts, record parsing for untrusted files, and writers for the output formats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from venuerec.functions.csv_fields import (
    FIELD,
    QUOTED_CONTENT,
    csv_field,
    split_raw_fields,
    unquoted,
)
from venuerec.functions.text import matches_fully
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import ROW_INDEX_BITS, with_running_aggregate
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import (
    materialize_unless_scan,
    ensure_parallelism,
    with_computed_once,
)
from venuerec.sources.inputs import DOCUMENT_FIELDS
from venuerec.sources.tables import resolve_current_paths
from venuerec.sources.text_files import read_lines_with_file_info

Layout = Mapping[str, int]

# Zero-based field positions in the headerless business, review, tip and merged exports.
BUSINESS_LAYOUT: Layout = {
    "city": 0,
    "stars": 1,
    "business_id": 14,
    "categories": 19,
    "name": 22,
    "review_count": 35,
    "state": 37,
    "full_address": 43,
    "latitude": 65,
    "longitude": 68,
}
REVIEW_LAYOUT: Layout = {"user_id": 0, "business_id": 3, "stars": 5, "date": 6}
TIP_LAYOUT: Layout = {"text": 1, "business_id": 2}
MERGED_LAYOUT: Layout = {
    field: position for position, field in enumerate(DOCUMENT_FIELDS)
}

# Column present in every export type, used to detect header rows.
HEADER_MARKER = "business_id"

# Patterns for physical lines that open a multiline quoted field, continue it, or close it and end the record.
OPENS_FIELD_PATTERN = rf'(?:{FIELD},)*+"{QUOTED_CONTENT}'
CONTINUES_FIELD_PATTERN = rf'{QUOTED_CONTENT}(?:",{OPENS_FIELD_PATTERN})?'
ENDS_RECORD_PATTERN = rf'{QUOTED_CONTENT}"(?:,{FIELD})*+\r?'

RFC_4180_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's fields as strings, plus `field_count` (null if `line` is unparseable) and `malformed`.

    A record is malformed if it is null, incorrectly quoted or has too few fields. For records from
    `read_csv_records`, a file's header overrides the layout's positions; fields missing from it are empty.
    """
    header = (
        F.col("header")
        if "header" in records.columns
        else F.lit(None).cast("map<string, int>")
    )
    positions = {
        name: F.when(header.isNull(), position).otherwise(
            F.try_element_at(header, F.lit(name))
        )
        for name, position in layout.items()
    }
    fields = [
        F.when(position.isNull(), "")
        .otherwise(unquoted(F.get("_fields", position)))
        .alias(name)
        for name, position in positions.items()
    ]
    field_count = F.array_size("_fields")
    is_malformed = F.coalesce(field_count, F.lit(0)) <= F.greatest(
        F.lit(0), *positions.values()
    )
    return with_computed_once(
        ensure_parallelism(records), "_fields", split_raw_fields("line")
    ).select(
        *records.columns,
        field_count.alias("field_count"),
        is_malformed.alias("malformed"),
        *fields,
    )


def read_csv_records(
    spark: SparkSession, path: str, fields: Iterable[str]
) -> DataFrame:
    """Like `read_records`, but add a `header` column mapping each of `fields` to its position in the file's header.

    A file's first record is treated as a header if one of its fields is `business_id`. Header rows are
    dropped, and `header` is null for records from headerless files.
    """
    records = materialize_unless_scan(_split_into_records(spark, path))
    names = F.transform(split_raw_fields("line"), unquoted)
    entries = F.array(
        *(
            F.struct(F.lit(name), (F.array_position("names", name) - 1).cast("int"))
            for name in fields
        )
    )
    headers = (
        with_computed_once(records.filter("record_id = file_start"), "names", names)
        .filter(F.array_contains("names", HEADER_MARKER))
        .select(
            "file_start",
            F.map_filter(F.map_from_entries(entries), lambda _, pos: pos >= 0).alias(
                "header"
            ),
        )
    )
    joined = lookup_join(
        records, materialize(headers, "headers"), ["file_start"], "left"
    )
    return joined.filter("header IS NULL OR record_id != file_start").select(
        "record_id", "line", "header"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Split potentially malformed CSV files into (record_id, line), one complete record per row.

    Spark's multiline reader uses a single task per file, and an unclosed quote makes it consume the
    following records. This function reads files in parallel and merges lines only when they form a
    correctly quoted record. `record_id` is the number of the record's first line.
    """
    return _split_into_records(spark, path).drop("file_start")


def _split_into_records(spark: SparkSession, path: str) -> DataFrame:
    flagged_lines = read_lines_with_file_info(spark, {"csv": path}).select(
        "line_id",
        "file_start",
        "line",
        matches_fully("line", OPENS_FIELD_PATTERN).alias("opens"),
        (matches_fully("line", CONTINUES_FIELD_PATTERN) & ~F.col("starts_file")).alias(
            "stays"
        ),
        (matches_fully("line", ENDS_RECORD_PATTERN) & ~F.col("starts_file")).alias(
            "ends"
        ),
    )
    lines, metrics = materialize_with_metrics(
        flagged_lines,
        "lines",
        opening=F.count_if("opens"),
        flipping=F.expr("count_if(opens AND ends)"),
    )
    records = lines.selectExpr("line_id AS record_id", "file_start", "line")
    if metrics["opening"]:
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
        multiline_ids = _assign_multiline_record_ids(
            lines.drop("line", "file_start"), bool(metrics["flipping"])
        )
        records = (
            lines.join(multiline_ids, "line_id", "left")
            .groupBy(
                F.coalesce("record_id", "line_id").alias("record_id"), "file_start"
            )
            .agg(F.array_join(sorted_lines, "\n").alias("line"))
        )
    return records.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _assign_multiline_record_ids(flags: DataFrame, has_toggles: bool) -> DataFrame:
    """Return (line_id, record_id) for lines that belong to multiline records.

    Each line either sets the quote state (whether it ends inside quotes) on its own, keeps the previous state,
    or toggles it. The state is derived from the last line that set it (the anchor) and the toggle count since.
    """
    if has_toggles:
        flags = with_running_aggregate(
            flags, "line_id", F.sum, F.expr("int(opens AND ends)"), "flips"
        )
    else:
        flags = flags.withColumn("flips", F.lit(0))
    anchor = F.expr(
        "if(stays OR (opens AND ends), NULL, struct(line_id, int(opens) - flips AS base))"
    )
    flags = with_running_aggregate(flags, "line_id", F.max, anchor, "plain")
    lines_in_quotes = flags.filter("pmod(plain.base + flips, 2) = 1").selectExpr(
        "line_id + 1 AS line_id", "true AS in_quotes"
    )
    flags = flags.join(lines_in_quotes, "line_id", "left").selectExpr(
        "line_id", "ends", "nvl(in_quotes, false) AND (stays OR ends) AS continues"
    )
    flags = with_running_aggregate(
        flags, "line_id", F.max, F.expr("if(continues, NULL, line_id)"), "record_id"
    )
    complete_record_ids = flags.filter("continues AND ends").select("record_id")
    return lookup_join(
        flags.select("line_id", "record_id"), complete_record_ids, ["record_id"], "semi"
    )


def read_well_formed_csv(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = False
) -> DataFrame:
    """Read well-formed CSV, such as this library's output, by position. Empty fields become empty strings."""
    return read_csv_with_nulls(spark, path, columns, header).fillna("")


def read_csv_with_nulls(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool
) -> DataFrame:
    """Like `read_well_formed_csv`, but read empty fields as null. Supports any number of columns."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(**RFC_4180_OPTIONS, maxColumns=len(columns) + 1)
    return reader.csv(
        resolve_current_paths(spark, path), schema, header=header, multiLine=True
    )


def write_quoted_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV with every field quoted and embedded quotes doubled."""
    rows.write.options(**RFC_4180_OPTIONS).csv(path, quoteAll=True)


def write_csv_with_header(
    rows: DataFrame, header: Column, cells: Column, path: str
) -> None:
    """Write each row's `cells` array as a CSV record, starting every file with `header`.

    Spark's CSV writer rejects column names that differ only in case, which can happen with JSON keys.
    """
    header_line, line = (
        F.array_join(F.transform(values, csv_field), ",") for values in (header, cells)
    )
    starts_file = F.monotonically_increasing_id() % (1 << ROW_INDEX_BITS) == 0
    lines = rows.select(F.concat_ws("\n", F.when(starts_file, header_line), line))
    lines.write.option("maxRecordsPerFile", 0).text(path)
