"""Normalise text and parse numbers and dates. Invalid input yields null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"-?[0-9]+(?:[.][0-9]+)?"
INTEGER = r"-?[0-9]+"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
MILLISECONDS_PER_DAY = 86_400_000


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check that the entire text matches the pattern. Unlike `$`, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast text to `data_type`, returning null if it does not match the pattern or the cast fails."""
    value = F.col(text) if isinstance(text, str) else text
    return F.when(matches_fully(value, pattern), value.try_cast(data_type))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal as a double. Surrounding spaces are allowed; 'NaN', '1e3' and '4,5' are not."""
    return cast_if_matches(text, f" *{DECIMAL} *", "double")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return cast_if_matches(text, ISO_DATE, "date")


def date_to_epoch_ms(date: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC, regardless of the session time zone."""
    return F.unix_date(date).cast("bigint") * MILLISECONDS_PER_DAY


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def fold_case(text: Column | str) -> Column:
    """Lowercase text for case-insensitive search, treating null as empty and preserving spaces."""
    return F.lower(null_to_empty(text))


def normalize_place_name(text: Column | str) -> Column:
    """Lowercase and trim a city or state name for use as a grouping key."""
    return F.trim(fold_case(text))


def parse_categories(categories: Column | str) -> Column:
    """The distinct entries of list text such as "['Indian', 'Restaurants']"."""
    tokens = F.split(F.trim(F.translate(categories, "[]'", "")), " *, *")
    return F.array_distinct(F.array_remove(tokens, ""))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or 'ok' if there is none."""
    return F.coalesce(
        *(F.when(failed, name) for name, failed in checks.items()), F.lit("ok")
    )
