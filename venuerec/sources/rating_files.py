"""The '::'-delimited text format for ratings and candidate pairs to score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.functions.text import DECIMAL, INTEGER, matches_fully
from venuerec.runtime.sizing import with_computed_once

SEPARATOR = "::"

# Regex pattern and SQL type of each field, in line order. Candidate lines omit the last field.
FIELDS = {
    "user_no": (INTEGER, "int"),
    "item_no": (INTEGER, "int"),
    "rating": (DECIMAL, "double"),
    "rated_ms": (INTEGER, "bigint"),
}
FIELD_COUNTS = {"rating": 4, "candidate": 3}


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add a `valid` flag and the typed fields to (dataset, line) rows. All parsed fields are null for invalid lines."""
    patterns = [pattern for pattern, _ in FIELDS.values()]
    raw_fields = F.coalesce(
        *(
            F.when(
                (F.col("dataset") == dataset)
                & matches_fully("line", SEPARATOR.join(patterns[:count])),
                F.split("line", SEPARATOR),
            )
            for dataset, count in FIELD_COUNTS.items()
        )
    )
    cast_exprs = [
        f"try_cast(get(_pieces, {i}) AS {data_type})"
        for i, (_, data_type) in enumerate(FIELDS.values())
    ]
    non_null_count = " + ".join(f"int({expr} IS NOT NULL)" for expr in cast_exprs)
    return (
        with_computed_once(lines, "_pieces", raw_fields)
        .selectExpr("*", f"array_size(_pieces) <=> {non_null_count} AS valid")
        .selectExpr(
            *lines.columns,
            "valid",
            *(
                f"if(valid, {expr}, NULL) AS {name}"
                for name, expr in zip(FIELDS, cast_exprs)
            ),
        )
    )


def format_rating_line() -> Column:
    """Format a row as `user::item::rating::milliseconds`, never using scientific notation for the rating."""
    rating_str = F.col("rating").cast("string")
    rating = F.when(
        rating_str.contains("E"), F.format_string("%.20f", "rating")
    ).otherwise(rating_str)
    return F.concat_ws(SEPARATOR, "user_no", "item_no", rating, "rated_ms")


def format_candidate_line() -> Column:
    """Format a candidate pair as `user::item::0`."""
    return F.concat_ws(SEPARATOR, "user_no", "item_no", F.lit(0))
