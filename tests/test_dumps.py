"""Test the JSON dump jobs against a pure-Python reference that parses the dumps line by line."""

import csv
import datetime
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from pathlib import Path

import pytest

from tests.model_support import Factors, fit_in_memory, get_initial_factors
from tests.support import (
    assert_top_k_lists,
    assert_same_rows,
    assert_shown_score_is_rescaled,
    create_df,
    haversine_km,
    get_physical_plan,
    sql_rows,
)
from venuerec.defaults import POSITION
from venuerec.jobs import dumps
from venuerec.plans.preparation import BUSINESS_ATTRIBUTES
from venuerec.sources.inputs import DOCUMENT_FIELDS, SCHEMAS
from venuerec.sources.tables import read_table


@dataclass
class JsonNumber:
    text: str


JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    type(None): "null",
    JsonNumber: "number",
    str: "string",
}


def load_parsed_lines(data_dir: str) -> list[tuple[int, str, dict | None]]:
    def parse(line):
        try:
            value = json.loads(
                line, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
            )
        except (TypeError, ValueError):
            return None
        return value if isinstance(value, dict) else None

    lines = sql_rows(data_dir, "SELECT line_id, dataset, line FROM dump_lines")
    return [(line_id, dataset, parse(line)) for line_id, dataset, line in lines]


def flatten_json(node: dict, path: tuple = ()) -> dict:
    leaves = {}
    for key, value in node.items():
        leaves |= (
            flatten_json(value, (*path, key))
            if isinstance(value, dict)
            else {".".join((*path, key)): value}
        )
    return leaves


def format_cell(value) -> str | None:
    if isinstance(value, list):
        json_with_markers = json.dumps(
            value,
            separators=(",", ":"),
            ensure_ascii=False,
            default=lambda n: f"<<{n.text}>>",
        )
        return json_with_markers.replace('"<<', "").replace('>>"', "")
    if value is None or isinstance(value, dict):
        return None
    return value.text if isinstance(value, JsonNumber) else str(value)


def number(value) -> float | None:
    is_decimal_text = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+([.][0-9]+)?", value
    )
    return (
        float(format_cell(value))
        if isinstance(value, JsonNumber) or is_decimal_text
        else None
    )


def status(business: dict | None) -> str:
    if business is None:
        return "bad_json"
    if not (isinstance(business.get("business_id"), str) and business["business_id"]):
        return "no_id"
    stars, latitude, longitude = (
        number(business.get(key)) for key in ("stars", "latitude", "longitude")
    )
    if stars is None:
        return "bad_stars"
    is_valid_point = (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )
    return "ok" if is_valid_point else "bad_position"


@pytest.mark.query("json_dump_to_csv")
def test_csv_output_contains_every_non_empty_leaf(data_dir, result):
    expected = [
        (dataset, line_id, name, format_cell(value))
        for line_id, dataset, node in load_parsed_lines(data_dir)
        for name, value in flatten_json(node or {}).items()
        if format_cell(value)
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.query("json_column_superset")
def test_column_superset_reports_counts_and_types(data_dir, result):
    types_by_column = defaultdict(list)
    for _, dataset, node in load_parsed_lines(data_dir):
        for name, value in flatten_json(node or {}).items():
            types_by_column[dataset, name].append(JSON_TYPE_NAMES[type(value)])
    parent_paths = {
        (dataset, name[: dot.start()])
        for dataset, name in types_by_column
        for dot in re.finditer("[.]", name)
    }
    expected = [
        (
            *column,
            len(types),
            types.count("null"),
            ",".join(sorted(set(types))),
            column in parent_paths,
        )
        for column, types in types_by_column.items()
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.query("json_path_lookup")
def test_path_lookup_traverses_only_objects(data_dir, result):
    def resolve_path(node, path):
        for key in path.split("."):
            node = node.get(key) if isinstance(node, dict) else None
        return format_cell(node)

    expected = [
        (line_id, *(resolve_path(node, path) for path in BUSINESS_ATTRIBUTES.values()))
        for line_id, dataset, node in load_parsed_lines(data_dir)
        if dataset == "business" and node is not None
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.query("business_dump_load")
def test_business_load_returns_status_and_typed_values(data_dir, result):
    def cast_fields(node):
        string_values = [
            node.get(key)
            for key in ("business_id", "name", "city", "state", "full_address")
        ]
        categories = node.get("categories")
        count = node.get("review_count")
        is_integer = isinstance(count, JsonNumber) and count.text.lstrip("-").isdigit()
        return (
            *(value if isinstance(value, str) else None for value in string_values),
            (
                categories
                if isinstance(categories, list)
                and all(isinstance(c, str) for c in categories)
                else None
            ),
            number(node["stars"]),
            (
                int(count.text)
                if is_integer and -(2**31) <= int(count.text) < 2**31
                else None
            ),
            number(node["latitude"]),
            number(node["longitude"]),
        )

    expected = [
        (
            line_id,
            status(node),
            *(cast_fields(node) if status(node) == "ok" else [None] * 10),
        )
        for line_id, dataset, node in load_parsed_lines(data_dir)
        if dataset == "business"
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.query("dump_to_nearby_result")
def test_pipeline_returns_top_rated_nearby_restaurants_with_tips(data_dir, result):
    tips = defaultdict(set)
    versions = defaultdict(list)
    for _, dataset, node in load_parsed_lines(data_dir):
        if dataset == "tip" and status(node) not in ("bad_json", "no_id"):
            tips[node["business_id"]].add(format_cell(node.get("text")) or "")
        if (
            dataset == "business"
            and status(node) == "ok"
            and "Restaurants" in (format_cell(node.get("categories")) or "")
        ):
            if (
                haversine_km(
                    POSITION, (number(node["latitude"]), number(node["longitude"]))
                )
                < 5
            ):
                versions[node["business_id"]].append(node)
    max_stars = {
        key: max(number(node["stars"]) for node in nodes)
        for key, nodes in versions.items()
        if key in tips
    }
    expected = [
        (
            rank,
            key,
            min(format_cell(node.get("name")) or "" for node in versions[key]),
            max_stars[key],
            len(tips[key]),
        )
        for rank, key in enumerate(
            sorted(max_stars, key=lambda key: (-max_stars[key], key))[:5], 1
        )
    ]
    assert len(expected) == 5
    assert_same_rows(result.rows, expected)


def test_conversion_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    source = tmp_path / "in.json"
    output = str(tmp_path / "out")
    quarantine = str(tmp_path / "bad")
    source.write_text('{"old": 1}\nnot json\n')
    dumps.convert_json_files(spark, {"tip": str(source)}, output, quarantine)
    source.write_text(
        '{"a": {"b": 2, "c": 3}}\r\n{"a": \n{"A": "x,\\"y\\"\\n", "a": true}\n'
    )
    files = dumps.convert_json_files(spark, {"tip": str(source)}, output, quarantine)

    records = []
    for part in Path(files.path("tip")).glob("part-*"):
        with part.open(newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == ["line_id", "A", "a", "a.b", "a.c"]
        records += data_rows
    assert sorted(records) == [
        ["1", "", "", "2", "3"],
        ["3", 'x,"y"\n', "True", "", ""],
    ]
    assert_same_rows(read_table(spark, quarantine), [("tip", 2, '{"a": ')])


def test_tolerates_unpaired_surrogates_and_deep_nesting(spark):
    # Synthetic, deliberately malformed lines.
    raw_lines = [r'{"a": "\ud83d x 😀 \\ud83d"}', '{"a":' * 100_000]
    lines_df = create_df(
        spark,
        [(line_id, "d", line) for line_id, line in enumerate(raw_lines)],
        SCHEMAS["dump_lines"],
    )
    assert_same_rows(
        dumps.extract_json_paths(lines_df, {"a": "a"}), [(0, "? x 😀 \\ud83d")]
    )


def dump(spark, lines: list[str]):
    return create_df(
        spark,
        [(line_id, "d", line) for line_id, line in enumerate(lines)],
        SCHEMAS["dump_lines"],
    )


def test_converts_dump_with_very_wide_schema(spark, tmp_path):
    lines_df = dump(
        spark, [json.dumps({f"key{n}": n for n in range(21_000)}), '{"name": "Oak"}']
    )
    files = dumps.flatten_to_csv(
        dumps.with_leaves(lines_df), str(tmp_path / "out"), str(tmp_path / "bad")
    )
    records = [
        record
        for part in Path(files.path("d")).glob("part-*")
        for record in csv.DictReader(part.open())
    ]
    expected = [("", "Oak"), ("20999", "")]
    assert (
        sorted((record["key20999"], record["name"]) for record in records) == expected
    )
    assert_same_rows(files.read("d", ["key20999", "name"]), expected)


def test_path_collision_keeps_last_value(spark):
    lines_df = dump(
        spark,
        ['{"a.b":1,"a":{"b":2},"a.b":"three"}', '{"a":{"c":1},"a.b":2,"a":{"b":true}}'],
    )
    actual_df = dumps.with_leaves(lines_df).select("line_id", "leaves")
    assert_same_rows(
        actual_df,
        [(0, [("a.b", "string", "three")]), (1, [("a.b", "boolean", "True")])],
    )


def test_path_extraction_preserves_literals_without_python_udf(spark):
    cases = {
        '{"a": {"b": 0.0005, "B": 1}}': "0.0005",
        '{"a": {"b": "true"}}': "true",
        ' {"a": {"b": 1, "b": false}}': "False",
        '{"a": {"b": [1.50, "n1", {"s": "é😀\\"\\\\uD83D"}, null]}}': '[1.50,"n1",{"s":"é😀\\"\\\\uD83D"},null]',
        '{"a": "{\\"b\\": 1}"}': None,
        '{"a": [{"b": 1}]}': None,
        '{"a": {"b": {}}, "a.b": 1}': None,
    }
    actual_df = dumps.extract_json_paths(
        dump(spark, list(cases)), {"value": "a.b", "other case": "A"}
    )
    assert_same_rows(
        actual_df,
        [(line_id, value, None) for line_id, value in enumerate(cases.values())],
    )
    assert "Python" not in get_physical_plan(actual_df)


def expected_documents(lines) -> set[tuple]:
    """Return the distinct documents produced by joining businesses to tip texts on business_id."""
    tips = defaultdict(set)
    for _, dataset, node in lines:
        if dataset == "tip":
            tips[format_cell(node.get("business_id"))].add(
                format_cell(node.get("text")) or ""
            )
    return {
        (*(format_cell(node.get(field)) or "" for field in DOCUMENT_FIELDS[:-1]), text)
        for _, dataset, node in lines
        if dataset == "business"
        for text in tips[format_cell(node.get("business_id"))]
    }


@pytest.mark.query("flat_csv_merge")
def test_merge_of_flattened_csv_matches_reference(data_dir, result):
    documents = expected_documents(
        [line for line in load_parsed_lines(data_dir) if line[2] is not None]
    )
    assert result.rows
    assert_same_rows(
        result.rows,
        [document for document in documents if document[0] not in ("", "business_id")],
    )


@pytest.mark.query("live_chain_redelivery")
def test_changed_dumps_append_to_index_and_overwrite_dashboard(data_dir, result):
    valid_lines = [
        line
        for line in load_parsed_lines(data_dir)
        if status(line[2]) not in ("bad_json", "no_id")
    ]
    index, expected = [], []
    for run_no, batch in enumerate(
        [[line for line in valid_lines if line[0] % 2 == 0], valid_lines, []], 1
    ):
        index, max_stars = index + list(expected_documents(batch)), {}
        for document in index:
            stars, *position = (
                number(document[field_index].strip(" ")) for field_index in (2, 8, 9)
            )
            if None not in (stars, *position) and haversine_km(POSITION, position) < 5:
                max_stars[document[0]] = max(stars, max_stars.get(document[0], stars))
        counts = Counter(document[0] for document in index)
        ranked = enumerate(
            sorted(max_stars, key=lambda key: (-max_stars[key], key))[:5], 1
        )
        expected += [
            (run_no, rank, key, max_stars[key], counts[key], len(index))
            for rank, key in ranked
        ]
    assert expected
    assert_same_rows(result.rows, expected)


@pytest.mark.query("dump_to_search_result")
def test_search_on_flattened_csv_matches_reference(spark, data_dir, result):
    candidates, reviews = defaultdict(list), []
    for _, dataset, node in load_parsed_lines(data_dir):
        record = defaultdict(
            str, {key: format_cell(value) or "" for key, value in (node or {}).items()}
        )
        key, user, date = (
            record[name].strip(" ") for name in ("business_id", "user_id", "date")
        )
        if key and (stars := number(record["stars"].strip(" "))) is not None:
            filters = [
                ("restaurant", "categories"),
                ("indian", "categories"),
                ("quenmora", "city"),
                ("qz", "state"),
            ]
            if dataset == "business" and all(
                term in record[field].lower() for term, field in filters
            ):
                candidates[key].append((record["name"], stars))
            if dataset == "review" and user and is_iso_date(date):
                reviews.append((date, stars, user, key))
    ratings = {
        (user, key): stars
        for _, stars, user, key in sorted(reviews)
        if key in candidates
    }
    assert {row.training_ratings for row in result.rows} <= {len(ratings)}

    model_rows = [row for row in result.rows if row.route == "model"]
    model = (
        fit_in_memory(ratings, get_initial_factors(spark, candidates))
        if ratings
        else Factors({}, {})
    )
    scores = {user: model.scores(user, candidates) for user in model.users}
    assert_top_k_lists(
        [(row.user_id, row["rank"], row.business_id, row.score) for row in model_rows],
        scores,
    )
    assert_shown_score_is_rescaled(model_rows, "user_id")
    assert all(row.name == min(candidates[row.business_id])[0] for row in model_rows)

    max_stars = dict(
        sorted(
            version
            for versions in candidates.values()
            for version in versions
            if version[0]
        )
    )
    ranked_names = list(
        enumerate(sorted(max_stars, key=lambda name: (-max_stars[name], name))[:5], 1)
    )
    cold_start_users = {user for _, _, user, _ in reviews} - model.users.keys()
    fallback_rows = [
        (row.user_id, row["rank"], *row[4:])
        for row in result.rows
        if row.route == "stars"
    ]
    expected = [
        (user, rank, None, name, max_stars[name], max_stars[name])
        for user in cold_start_users
        for rank, name in ranked_names
    ]
    assert_same_rows(fallback_rows, expected)


def is_iso_date(text: str) -> bool:
    try:
        return datetime.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False
