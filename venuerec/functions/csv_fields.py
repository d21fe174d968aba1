"""Column expressions for strict RFC 4180 CSV parsing and formatting.

Spark's CSV parser silently repairs malformed quoting. The loaders must quarantine such
records, so they validate the grammar themselves.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuerec.functions.text import matches_fully

QUOTED_CONTENT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_CONTENT}"|[^",\r\n]*+)'
RECORD = rf"{FIELD}(?:,{FIELD})*+"


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes. Return null if the record is null or has malformed quoting."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"))
    return F.when(matches_fully(record, RECORD), fields)


def unquoted(raw: Column) -> Column:
    """Unquote and unescape a field returned by `split_raw_fields`."""
    content = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), content).otherwise(raw)


def csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting only when required. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike(r'[",\r\n]'), quoted), value, F.lit(""))
