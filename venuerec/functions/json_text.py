"""Strict JSON parsing on the JVM that preserves the original text of each value.

Spark's parser reformats numbers (0.0005 becomes 5.0E-4) and does not distinguish "true" from true. To avoid this,
type markers are added before parsing: strings are prefixed with `s`, and numbers become strings prefixed with `n`.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
UP_TO_NEXT_NUMBER = rf'\G((?:[^-0-9"]++|"{STRING_CONTENT}")*+)([-0-9][-+0-9.eE]*)'

# Matches an escaped surrogate pair, any other escape sequence, or a run of unescaped text.
SURROGATE_PAIR_OR_TEXT = r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++"


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse JSON text into a (value, error) struct.

    Spark's parsers ignore any content after the first value. Text has no trailing content if it both
    parses when wrapped in an object, as it is here, and satisfies `is_single_json_value`.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.from_json(wrapped, f"value {data_type}, error string", STRICT_JSON_OPTIONS)


def is_single_json_value(text: Column) -> Column:
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def is_strict_object(text: Column) -> Column:
    is_parseable = parse_strict_json(text, "struct<none: string>")[
        "error"
    ].isNull() & is_single_json_value(text)
    return (text.rlike(r"\A\s*\{") & F.is_valid_utf8(text) & is_parseable).eqNullSafe(
        True
    )


def quote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, UP_TO_NEXT_NUMBER, '$1"$2"')


def add_markers(text: Column) -> Column:
    """Add the type markers that the functions below expect. The input must be valid JSON."""
    return F.regexp_replace(
        F.regexp_replace(text, f'"({STRING_CONTENT})"', '"s$1"'),
        UP_TO_NEXT_NUMBER,
        '$1"n$2"',
    )


def parse_members(value: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys into a struct for `get_member`. All fields are null if the value is not an object."""
    schema = StructType(
        [StructField(f"s{key}", StringType()) for key in dict.fromkeys(keys)]
    )
    encoded_fields = ", ".join(
        f"{_encode_field_name(field.name[1:])}: string" for field in schema
    )
    return F.from_json(value, schema).cast(f"struct<{encoded_fields}>")


def get_member(members: Column, key: str) -> Column:
    """Return the value for a case-sensitive key, using the last occurrence if the key is duplicated."""
    return members[_encode_field_name(key)]


def to_kind_and_text(value: Column) -> Column:
    """Convert a marked value to a (kind, text) struct.

    Strings and numbers keep their original text, booleans become True or False, and arrays become compact JSON.
    """
    prefix = F.left(value, F.lit(1))
    kinds = {
        "s": "string",
        "n": "number",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    kind = F.try_element_at(
        F.create_map(*(F.lit(item) for pair in kinds.items() for item in pair)), prefix
    )
    text = (
        F.when(prefix.isin("s", "n"), F.substr(value, F.lit(2)))
        .when(prefix.isin("t", "f"), F.initcap(value))
        .when(prefix == "[", _remove_markers(value))
    )
    return F.struct(F.coalesce(kind, F.lit("null")).alias("kind"), text.alias("text"))


def _encode_field_name(key: str) -> str:
    """Hex-encode a key as a field name so that keys differing only in case do not collide."""
    return f"key_{key.encode().hex()}"


def _remove_markers(array: Column) -> Column:
    """Strip the type markers and unescape characters above U+FFFF, which Spark's parser escapes."""

    def decode_surrogate_pair(token: Column) -> Column:
        utf16 = F.unhex(F.replace(token, F.lit("\\u")))
        return F.when(token.startswith("\\uD"), F.decode(utf16, "UTF-16BE")).otherwise(
            token
        )

    unmarked = F.regexp_replace(array, f'"n([^"]*)"|(")s({STRING_CONTENT}")', "$1$2$3")
    return F.array_join(
        F.transform(
            F.regexp_extract_all(unmarked, F.lit(SURROGATE_PAIR_OR_TEXT), 0),
            decode_surrogate_pair,
        ),
        "",
    )
