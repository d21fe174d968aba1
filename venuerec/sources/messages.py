"""Document wire format: one JSON object with eleven string fields per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.functions.json_text import (
    STRING_CONTENT,
    is_single_json_value,
    parse_strict_json,
    quote_numbers,
)
from venuerec.functions.text import matches_fully, null_to_empty
from venuerec.runtime.sizing import with_computed_once
from venuerec.sources.inputs import DOCUMENT_FIELDS

# Maps each document field to its JSON key. Only `business_id` is spelled differently on the wire.
WIRE_KEYS = {field: field for field in DOCUMENT_FIELDS} | {"business_id": "Business_Id"}
WIRE_SCHEMA = ", ".join(f"{key} string" for key in WIRE_KEYS.values())

STRICT_DOCUMENT_EXPR = "get(_json.plain.value, 1)"

UNQUOTED_NUMBER_PATTERN = r'"\s*:\s*[-0-9]'
OBJECT_BOUNDARY_PATTERN = rf'\G((?:[^}}"]++|"{STRING_CONTENT}"|}}(?!\s*\{{))*+}})'

# A single-quoted value may contain unescaped quotes, so it ends only before the next key or the end of its object.
SINGLE_QUOTED_KEY = r"'\w+'(?=\s*:)"
AFTER_VALUE = (
    rf"\s*(?:,\s*{SINGLE_QUOTED_KEY}|}}[\s\]]*(?:\z|,?\s*\{{\s*{SINGLE_QUOTED_KEY}))"
)
SINGLE_QUOTED_VALUE = rf"'(?:[^'\\]++|\\.|'(?!{AFTER_VALUE}))*+'"
TOKEN_PATTERN = rf"""(?s)"{STRING_CONTENT}"|(?<!:\s{{0,9}}){SINGLE_QUOTED_KEY}|{SINGLE_QUOTED_VALUE}|[^"']++|."""


def encode_document() -> Column:
    """Serialize the document columns as single-line JSON, casting values to strings and keeping null fields."""
    fields = ", ".join(f"string({field}) AS {key}" for field, key in WIRE_KEYS.items())
    return F.to_json(F.expr(f"struct({fields})"), {"ignoreNullFields": "false"})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into document fields, adding a `reason` if it is not exactly one strict JSON object.

    The reason is 'empty', 'not_object' or 'broken'; field values are undefined for these rows. Each payload
    is parsed once, unless it is rejected or contains an unquoted number.
    """
    payload = F.col("payload")
    # Spark's parser ignores trailing content, so wrap the payload between two sentinels. Anything other than
    # a single value displaces a sentinel. Each sentinel contains the payload's hash, so the payload cannot forge one.
    payload_hash = F.xxhash64(payload).cast("string")
    sentinel = F.concat(F.lit('{"seal":"'), payload_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit("["), sentinel, F.lit(","), payload, F.lit(","), sentinel, F.lit("]")
    )
    # Spark reformats unquoted numbers (0.0005 becomes 5.0E-4), so quote them and parse again.
    reparsed = parse_strict_json(quote_numbers(payload), f"struct<{WIRE_SCHEMA}>")
    parsed = F.struct(
        parse_strict_json(wrapped, f"array<struct<{WIRE_SCHEMA}, seal string>>").alias(
            "plain"
        ),
        F.when(payload.rlike(UNQUOTED_NUMBER_PATTERN), reparsed).alias("quoted"),
        payload_hash.alias("stamp"),
    )
    sentinels_match = " AND ".join(
        f"get(_json.plain.value, {index}).seal = _json.stamp" for index in (0, 2)
    )
    reason = (
        F.when(
            F.expr(
                f"_json.plain.error IS NULL AND {sentinels_match} AND {STRICT_DOCUMENT_EXPR} IS NOT NULL"
            ),
            None,
        )
        .when(matches_fully(null_to_empty(payload), r"[ \t\r\n]*"), "empty")
        .when(
            is_single_json_value(payload)
            & parse_strict_json(payload, "string")["error"].isNull(),
            "not_object",
        )
        .otherwise("broken")
    )
    return with_computed_once(messages, "_json", parsed).select(
        *messages.columns,
        reason.alias("reason"),
        *(_extract_raw_value(key).alias(field) for field, key in WIRE_KEYS.items()),
    )


def recover_documents(rejected: DataFrame) -> DataFrame:
    """Recover documents from undecodable (message_id, payload) rows without inferring any values.

    Handles single-quoted objects, arrays of objects and concatenated objects. Returns `message_id`,
    `part` (the document's 1-based position in the payload) and the document fields. Objects without
    a business ID and truncated payloads are dropped.
    """
    tokens = F.regexp_extract_all("payload", F.lit(TOKEN_PATTERN), 0)
    delimited = F.regexp_replace(
        F.array_join(F.transform(tokens, _to_double_quoted), ""),
        OBJECT_BOUNDARY_PATTERN,
        "$1,",
    )
    json_array = F.when(F.col("payload").rlike(r"\A\s*\["), delimited).otherwise(
        F.format_string("[%s]", delimited)
    )
    array_col = F.col("_array")
    objects = (
        with_computed_once(rejected, "_array", json_array)
        .filter(
            parse_strict_json(array_col, "array<string>")["error"].isNull()
            & is_single_json_value(array_col)
        )
        .select(
            "message_id",
            F.posexplode(F.from_json(quote_numbers(array_col), "array<string>")),
        )
        .selectExpr("message_id", "pos + 1 AS part", "col AS payload")
    )
    documents = decode_messages(objects).filter(
        "reason IS NULL AND business_id IS NOT NULL"
    )
    return documents.select("message_id", "part", *DOCUMENT_FIELDS)


def _to_double_quoted(token: Column) -> Column:
    content = F.regexp_replace(
        token.substr(F.lit(2), F.length(token) - 2), r"(\\[^'])|\\(')", "$1$2"
    )
    escaped = F.regexp_replace(content, rf'\G({STRING_CONTENT})"', r'$1\\"')
    is_single_quoted = token.startswith("'") & (F.length(token) > 1)
    return F.when(is_single_quoted, F.format_string('"%s"', escaped)).otherwise(token)


def _extract_raw_value(key: str) -> Column:
    plain = f"{STRICT_DOCUMENT_EXPR}.{key}"
    quoted = f"_json.quoted.value.{key}"
    return F.expr(
        f"if(_json.quoted IS NULL OR left({plain}, 1) IN ('[', '{{'), {plain}, {quoted})"
    )
