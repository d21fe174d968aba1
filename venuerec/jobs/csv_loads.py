"""Load CSV records into typed tables. Input rows are (record_id, line) with an optional `header` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.functions.geo import is_valid_point
from venuerec.functions.text import (
    parse_iso_date,
    cast_if_matches,
    parse_decimal,
    date_to_epoch_ms,
)
from venuerec.jobs.outcome import (
    ValidatedRows,
    JobResult,
    validate_rows,
    load_or_quarantine,
)
from venuerec.sources.csv_files import (
    BUSINESS_LAYOUT,
    REVIEW_LAYOUT,
    Layout,
    with_fields,
)

BUSINESS_TEXT = ("business_id", "name", "city", "state", "categories", "full_address")
BUSINESS_COLUMNS = (*BUSINESS_TEXT, "stars", "review_count", "latitude", "longitude")
REVIEW_COLUMNS = ("user_id", "business_id", "stars", "review_date", "rated_ms")
SEARCHED_FIELDS = ("business_id", "name", "city", "state", "categories", "stars")


def validate_businesses(
    records: DataFrame, layout: Layout = BUSINESS_LAYOUT
) -> ValidatedRows:
    """Add the typed business columns and a `status` of 'ok' or the name of the first failed check."""
    typed = with_fields(records, layout).withColumns(
        {
            "is_header": F.col("stars") == "stars",
            **{name: F.expr(f"nullif({name}, '')") for name in BUSINESS_TEXT},
            **{
                name: parse_decimal(name) for name in ("stars", "latitude", "longitude")
            },
            "review_count": cast_if_matches("review_count", "[0-9]{1,9}", "int"),
        }
    )
    checks = {
        "malformed": F.col("malformed"),
        "header": F.col("is_header"),
        "no_id": F.isnull("business_id"),
        "bad_stars": F.isnull("stars"),
        "bad_position": ~is_valid_point(("latitude", "longitude")).eqNullSafe(True),
    }
    return validate_rows(typed, checks)


def validate_searchable_businesses(
    records: DataFrame, layout: Layout = BUSINESS_LAYOUT
) -> ValidatedRows:
    """Validate business records for search.

    Unlike `validate_businesses`, this does not require coordinates, and it trims ids to match those in reviews.
    """
    search_layout = {name: layout[name] for name in SEARCHED_FIELDS}
    typed = with_fields(records, search_layout).withColumns(
        {
            "is_header": F.col("stars") == "stars",
            "business_id": F.trim("business_id"),
            "stars": parse_decimal("stars"),
        }
    )
    checks = {
        "malformed": F.col("malformed"),
        "header": F.col("is_header"),
        "no_id": F.col("business_id") == "",
        "bad_stars": F.isnull("stars"),
    }
    return validate_rows(typed, checks)


def validate_reviews(
    records: DataFrame, layout: Layout = REVIEW_LAYOUT
) -> ValidatedRows:
    """Add the typed review columns and a `status` of 'ok' or the name of the first failed check."""
    trimmed = with_fields(records, layout).withColumns(
        {name: F.trim(name) for name in layout}
    )
    typed = trimmed.withColumns(
        {
            "is_header": F.col("stars") == "stars",
            "stars": parse_decimal("stars"),
            "review_date": parse_iso_date("date"),
        }
    )
    checks = {
        "malformed": F.col("malformed"),
        "header": F.col("is_header"),
        "no_id": F.expr("user_id = '' OR business_id = ''"),
        "bad_stars": F.isnull("stars"),
        "bad_date": F.isnull("review_date"),
    }
    return validate_rows(
        typed.withColumn("rated_ms", date_to_epoch_ms("review_date")), checks
    )


def load_business_csv(
    records: DataFrame,
    table_path: str,
    quarantine_path: str,
    layout: Layout = BUSINESS_LAYOUT,
) -> JobResult:
    """Load valid business records into a typed table and report a status for every record."""
    validated = validate_businesses(records, layout)
    return load_or_quarantine(
        "business CSV load",
        validated,
        "record_id",
        BUSINESS_COLUMNS,
        table_path,
        quarantine_path,
    )


def load_review_csv(
    records: DataFrame,
    table_path: str,
    quarantine_path: str,
    layout: Layout = REVIEW_LAYOUT,
) -> JobResult:
    """Load valid review records into a typed table and report a status for every record."""
    validated = validate_reviews(records, layout)
    return load_or_quarantine(
        "review CSV load",
        validated,
        "record_id",
        REVIEW_COLUMNS,
        table_path,
        quarantine_path,
    )
