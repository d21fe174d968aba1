"""Flatten nested JSON lines without a schema.

Spark's JSON readers fold key case, merge conflicting types and reformat numbers, but flattening must
preserve the original keys, types and formatting. With no schema available, each line is decoded in Python.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# (dotted path, JSON type, cell text) of a leaf value.
LeafEntry = tuple[str, str, str | None]

# Matches an escaped backslash, a surrogate pair, or a lone surrogate (captured), which UTF-8 cannot encode.
SURROGATE_ESCAPE = re.compile(
    r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|(\\u[dD][89a-fA-F][0-9a-fA-F]{2})"
)


def extract_leaves(line: Column | str) -> Column:
    """Extract each leaf value as (dotted name, kind, text), treating arrays as leaves.

    Return null unless the line is a single strict JSON object. If two paths flatten to the same name, keep the last.
    """

    def parse_line(text: str, decoder: json.JSONDecoder) -> list[LeafEntry] | None:
        if "\\u" in text:
            text = SURROGATE_ESCAPE.sub(
                lambda match: "?" if match[1] else match[0], text
            )
        try:
            node = decoder.decode(text)
            return list(_flatten(node, "", {}).values()) if type(node) is dict else None
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf("array<struct<name: string, kind: string, text: string>>")
    def json_entries(lines: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            object_pairs_hook=_dict_in_last_occurrence_order,
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=_reject_constant,
        )
        entry_type = pa.struct(
            [(field, pa.string()) for field in ("name", "kind", "text")]
        )
        return pa.array(
            [parse_line(text or "", decoder) for text in lines.to_pylist()],
            pa.list_(entry_type),
        )

    return json_entries(F.try_validate_utf8(line))


class _JsonNumber(str):
    """A JSON number stored as its original text."""


def _dict_in_last_occurrence_order(pairs: list[tuple[str, object]]) -> dict:
    """Build a dict with keys ordered by their last occurrence rather than their first."""
    node = dict(pairs)
    if len(node) < len(pairs):
        for key, _ in pairs:
            node[key] = node.pop(key)
    return node


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _make_leaf_entry(name: str, value: object) -> LeafEntry:
    value_type = type(value)
    if value_type is str:
        return name, "string", value
    if value_type is bool:
        return name, "boolean", str(value)
    if value_type is _JsonNumber:
        return name, "number", value
    if value_type is list:
        return name, "array", _compact(value)
    return name, "null" if value is None else "object", None


def _compact(value: object) -> str:
    value_type = type(value)
    if value_type is str:
        return json.encoder.encode_basestring(value)
    if value_type is list:
        return "[" + ",".join(map(_compact, value)) + "]"
    if value_type is dict:
        return (
            "{"
            + ",".join(
                f"{_compact(key)}:{_compact(item)}" for key, item in value.items()
            )
            + "}"
        )
    return value if value_type is _JsonNumber else json.dumps(value)


def _flatten(
    node: dict, prefix: str, leaves: dict[str, LeafEntry]
) -> dict[str, LeafEntry]:
    for key, value in node.items():
        name = prefix + key
        if type(value) is dict:
            _flatten(value, name + ".", leaves)
        else:
            leaves[name] = _make_leaf_entry(name, value)
    return leaves
