"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import csv
import datetime
import io
import json
import random
from collections.abc import Iterable, Mapping
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from venuerec.defaults import POSITION
from venuerec.plans.presets import USER_ID
from venuerec.sources.csv_files import BUSINESS_LAYOUT
from venuerec.sources.inputs import DOCUMENT_FIELDS, SCHEMAS, input_path
from venuerec.sources.messages import WIRE_KEYS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

CITIES = [
    ("Quenmora", "QZ", POSITION),
    ("QUENMORA", "qz", POSITION),
    (" North Quenmora ", "QZ ", POSITION),
    ("Dateline", "DL", (-16.5, 179.995)),
    ("Pôle", "NP", (89.98, 10.0)),
    ("100%_Town", None, (0.0, 0.0)),
    (None, "", (-89.99, -179.0)),
]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (91.0, 0.0),
    (0.0, -180.5),
    (nan, 0.0),
    (0.0, inf),
    POSITION[::-1],
]
NAMES = [
    "Café",
    "café",
    "Café ",
    "",
    None,
    "😀 Grill",
    "￮ Grill",
    'The "Best", Bar',
    "Zest",
    "Ämber",
    "Oak",
    "Elm",
]
CATEGORIES = [
    *["['Indian', 'Restaurants']"] * 5,
    "['West Indian', 'Restaurants', 'Restaurants']",
    "[' Pizza ',, 'RESTAURANTS', 'pizza']",
    "Restaurants, 100% Vegan",
    "['Bars']",
    "[]",
    "",
    None,
]
STARS = [1.0, 2.5, 3.0, 4.0, 4.5, 4.5, 5.0, 5.0, None, nan, inf, -1.0]
STAR_TEXTS = [
    "4.5",
    "5",
    "5.0",
    " 3 ",
    "10",
    "9",
    "-1",
    "4.5",
    "",
    "n/a",
    "NaN",
    "4,5",
    "1e1",
    "4.",
    "4\n",
    None,
]
TEXTS = [
    "Good",
    "good",
    " Good ",
    "",
    None,
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "😀\t",
    "#",
]
USERS = [USER_ID, USER_ID.lower(), "", *(f"u{number}" for number in range(24))]
REQUEST_USER_IDS = [*USERS, *[USER_ID] * 8, USER_ID[:9], "nobody", None]
BUSINESS_IDS = [
    "hot",
    "Hot",
    "",
    "😀",
    "￮",
    "u1",
    *(f"b{number}" for number in range(84)),
]
REFERENCED_BUSINESS_IDS = [*BUSINESS_IDS[:-6], *["hot"] * 40, "unlisted", " hot", None]

INVALID_JSON_OBJECTS = [
    None,
    "",
    " \n",
    "null",
    "7",
    '"x"',
    "[{}]",
    "{'a': 1}",
    '{"a": 1',
    '{"a": 1}{"b": 2}',
    "{} x",
    "oops",
]
NEARBY_RESTAURANT_FIELDS = (
    '"latitude": 36.1, "longitude": -115.17, "categories": ["Restaurants"]'
)
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    ' {"a": {"b": 2, "c": 3}}\r\n',
    '{"a": 1.50, "A": -0, "a b": 1E+2, "é": "\\u00e9", "": "nameless", "big": 123456789012345678901234567890}',
    '{"a.b": "flat", "a": {"b": "nested", "empty": {}, "none": null}, "twice": 1, "twice": 2}',
    '{"list": [1.10, "\\u00e9\\n", null, true, {"k": []}], "quote\\"d,\\nkey": " \\"x\\",\\r\\n\\\\ "}',
    '{"business_id": "j1", "attributes": {"Parking": "none", "Price Band": 2.0, "Fine for Kids": ["x"]}}',
    '{"business_id": "j2", "attributes": {"Parking": {"garage": {"a": 1}}, "Rooms": {"upstairs": {"seats": 8}}}}',
    '{"business_id": 5, "attributes": null, "hours": {"Monday": {"open": ""}}, "attributes.Price Band": 1}',
    '{"business_id": "j3", "stars": 1e1, "name": 7, "review_count": 2147483648, '
    + NEARBY_RESTAURANT_FIELDS
    + "}",
    '{"business_id": "j4", "stars": " 9", "review_count": 3.0, '
    + NEARBY_RESTAURANT_FIELDS
    + "}",
    '{"business_id": "j5", "stars": "8.5", "review_count": "3", "latitude": "90", "longitude": 0, "categories": [1]}',
    '{"business_id": "j6", "stars": NaN}',
    '{"business_id": "j7", "stars": 4,}',
]


def to_arrow_table(table_rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in table_rows], pa.schema(fields)
    )


def write(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "businesses": _make_businesses(rng),
        "reviews": _make_reviews(rng),
        "tips": _with_duplicates([_make_tip(rng) for _ in range(150)]),
        "search_requests": _with_ids(
            _with_duplicates([_make_search_request(rng) for _ in range(90)])
        ),
        "nearby_requests": _with_ids(
            _with_duplicates([_make_nearby_request(rng) for _ in range(90)])
        ),
        "index_docs": _with_ids(
            _with_duplicates(
                [_make_document(rng) for _ in range(900)] + [DOCUMENT_FIELDS]
            )
        ),
        "topic_messages": _with_ids(
            (_random_timestamp(rng), payload)
            for payload in _with_duplicates(_make_payloads(rng))
        ),
        "dump_lines": _with_ids(_with_duplicates(_make_dump_lines(rng))),
        "csv_records": _with_ids(_with_duplicates(_make_csv_records(rng))),
        "rating_lines": _with_ids(_with_duplicates(_make_rating_lines(rng))),
    }


def random_point_near(
    rng: random.Random, centre: tuple[float, float], degrees: float = 0.05
) -> tuple[float, float]:
    """Return a random valid (latitude, longitude) near `centre`. Near a pole, any longitude is possible."""
    latitude = centre[0] + rng.uniform(-degrees, degrees)
    longitude = (
        rng.uniform(0, 360)
        if abs(centre[0]) > 89
        else centre[1] + rng.uniform(-degrees, degrees)
    )
    normalized_latitude = max(min(latitude, 180 - latitude), -180 - latitude)
    return normalized_latitude, (longitude + 180) % 360 - 180


def _with_ids(table_rows: Iterable[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(table_rows, -5)]


def _with_duplicates(table_rows: list) -> list:
    return table_rows + table_rows[::7]


def _random_position(
    rng: random.Random, centre: tuple[float, float]
) -> tuple[float | None, float | None]:
    return rng.choices(
        [random_point_near(rng, centre), centre, rng.choice(INVALID_POSITIONS)],
        [7, 2, 1],
    )[0]


def _random_date(rng: random.Random) -> datetime.date | None:
    dates = [
        "1969-12-31",
        "2014-12-31",
        "2015-01-01",
        "2016-01-01",
        "2016-02-20",
        "2016-07-01",
        "2016-11-05",
    ]
    return (
        None if rng.random() < 0.03 else datetime.date.fromisoformat(rng.choice(dates))
    )


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return datetime.datetime(2017, 3, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=30 * rng.randrange(-4, 4)
    )


def _make_businesses(rng: random.Random) -> list[tuple]:
    businesses = []
    for business_id in BUSINESS_IDS:
        city, state, centre = rng.choice(CITIES)
        details = (
            rng.choice(CATEGORIES),
            rng.choice(STARS),
            rng.choice([0, 12, None]),
            rng.choice(TEXTS),
        )
        businesses.append(
            (
                business_id,
                rng.choice(NAMES),
                city,
                state,
                *details,
                *_random_position(rng, centre),
            )
        )
    businesses.append(
        ("only zeros", "Nil", "Quenmora", "QZ", CATEGORIES[0], 1.0, 1, "", *POSITION)
    )
    return _with_duplicates(businesses)


def _make_reviews(rng: random.Random) -> list[tuple]:
    users = [*USERS, *[USER_ID] * 10, None]
    stars = [0, 1, 2, 3, 3, 4, 4, 4, 5, 5, None]
    early_date = datetime.date(2013, 5, 5)
    late_date = datetime.date(2016, 12, 1)
    reviews = [
        (
            rng.choice(users),
            rng.choice(REFERENCED_BUSINESS_IDS),
            rng.choice(stars),
            _random_date(rng),
        )
        for _ in range(1200)
    ]
    reviews += [
        (f"chain{i}", f"island{i + offset}", 4, early_date)
        for i in range(12)
        for offset in (0, 1)
    ]
    reviews += [
        ("grump", "only zeros", 0, early_date),
        ("u1", "opened late", 5, late_date),
    ]
    reviews += [
        ("newcomer", business_id, 3, late_date)
        for business_id in ("hot", "b1", "opened late")
    ]
    return _with_duplicates(_with_ids(reviews))


def _make_tip(rng: random.Random) -> tuple:
    return (
        rng.choice(REFERENCED_BUSINESS_IDS),
        rng.choice(TEXTS),
        rng.choice(REQUEST_USER_IDS),
        _random_date(rng),
    )


def _make_search_request(rng: random.Random) -> tuple:
    food = rng.choice(
        [
            "Indian",
            "INDIAN",
            "",
            None,
            "dia",
            "pizza",
            "%",
            ".*",
            "west indian', 'restaurants",
            "bars",
        ]
    )
    city = rng.choice(
        [
            "Quenmora",
            "quenmora",
            "",
            None,
            "north quenmora ",
            "PÔLE",
            "%_",
            "o",
            "Nowhere",
        ]
    )
    return (
        rng.choice(REQUEST_USER_IDS),
        food,
        city,
        rng.choice(["QZ", "q", "", "", None, "dl"]),
        _random_timestamp(rng),
    )


def _make_nearby_request(rng: random.Random) -> tuple:
    category = rng.choice(
        [
            "Restaurants",
            "Restaurants",
            "",
            None,
            "restaurants",
            "Ind",
            " Pizza ",
            "%",
            "Zoo",
        ]
    )
    return (
        rng.choice(REQUEST_USER_IDS),
        *_random_position(rng, rng.choice([*CITIES, ("", "", (50.0, 50.0))])[2]),
        category,
        _random_timestamp(rng),
    )


def _make_document(rng: random.Random) -> tuple:
    city, state, centre = rng.choice(CITIES)
    coords = random_point_near(rng, centre, 0.03)
    raw_coords = [
        rng.choice([*[f"{coord:.6f}"] * 12, f" {coord:.3f}", "", "181", None])
        for coord in coords
    ]
    details = (
        rng.choice(STAR_TEXTS),
        rng.choice(CATEGORIES),
        rng.choice(NAMES),
        rng.choice(["3", " 3", "", "-1"]),
    )
    return (
        rng.choice(REFERENCED_BUSINESS_IDS),
        city,
        *details,
        state,
        rng.choice(TEXTS),
        *raw_coords,
        rng.choice(TEXTS),
    )


def _make_payloads(rng: random.Random) -> list[str | None]:
    documents = [dict(zip(WIRE_KEYS.values(), _make_document(rng))) for _ in range(150)]
    payloads = [json.dumps(document) + "\n" for document in documents]
    payloads += [
        json.dumps(duplicate | {"extra": [1]}, sort_keys=True, ensure_ascii=False)
        for duplicate in documents[:9]
    ]
    return (
        payloads
        + ["{}", ' {"business_id": "lower case", "stars": 4.5, "text": true} ']
        + INVALID_JSON_OBJECTS
    )


def _make_dump_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (dataset, line)
        for dataset in ("business", "tip", "a/b c")
        for line in EDGE_CASE_JSON_OBJECTS + INVALID_JSON_OBJECTS
    ]
    for _ in range(200):
        business = dict(zip(DOCUMENT_FIELDS, _make_document(rng)))
        tip = {
            "business_id": rng.choice([business["business_id"], "hot"]),
            "text": business.pop("text"),
        }
        business["categories"] = rng.choice(
            [["Indian", "Restaurants"], ["Crêpes", "Restaurants"], [], "Restaurants"]
        )
        lines += [("business", json.dumps(business)), ("tip", json.dumps(tip))]
    return lines + [("only empty", "{}"), ("only broken", "{")]


def _format_csv_line(
    fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _make_csv_records(rng: random.Random) -> list[tuple]:
    records = []
    for document in [_make_document(rng) for _ in range(150)] + [DOCUMENT_FIELDS]:
        values_by_index = {
            BUSINESS_LAYOUT.get(field): value
            for field, value in zip(DOCUMENT_FIELDS, document)
        }
        records += [
            (
                "business",
                _format_csv_line(
                    map(
                        values_by_index.get,
                        range(rng.choice([70, 70, 70, 69, 68, 38, 75])),
                    )
                ),
            ),
            (
                "tip",
                _format_csv_line(
                    ["u1", document[-1], document[0], "0"][: rng.choice([4, 4, 3, 2])]
                ),
            ),
            (
                "merged",
                _format_csv_line(
                    [*document, "surplus"][: rng.choice([11, 11, 12, 4])], csv.QUOTE_ALL
                ),
            ),
        ]
    dates = [
        "2016-02-20",
        "2016-11-05",
        " 2016-02-29 ",
        "2016-11-05",
        "2015-02-29",
        "2016-1-5",
        "0000-01-01",
        "",
    ]
    for _ in range(600):
        user = rng.choice([*REQUEST_USER_IDS, f" {USER_ID} "])
        stars = rng.choice([*"12345", "3.5", " 4", "stars", "x", ""])
        review = [
            user,
            "r",
            rng.choice(TEXTS),
            rng.choice(REFERENCED_BUSINESS_IDS),
            "0",
            stars,
            rng.choice(dates),
        ]
        records.append(("review", _format_csv_line(review)))
    malformed_lines = [
        None,
        "",
        '"unclosed' + "," * 80,
        'in"side' + "," * 80,
        '"closed"early' + "," * 80,
        "," * 80,
    ]
    return records + [
        (dataset, line)
        for dataset in ("business", "tip", "review", "merged")
        for line in malformed_lines
    ]


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    def make_rating_line() -> str:
        fields = (
            rng.randrange(-1, 15),
            rng.randrange(-3, 30),
            rng.choice([1, 2.5, 4, 5.0]),
            rng.randrange(-1, 3),
        )
        return "::".join(map(str, fields))

    lines = [("rating", make_rating_line()) for _ in range(300)]
    lines += [
        ("candidate", f"{user}::{item}::0")
        for user in (1, 2, 99)
        for item in range(-3, 40, user)
    ]
    edge_cases = [
        None,
        "",
        "1::2::3",
        "1::2::3::",
        " 1::2::3::4",
        "1::2::3::4\n",
        "1:2:3:4",
        "1::2::NaN::4",
        "+1::2::3::4",
    ]
    edge_cases += [
        "2147483648::2::3::4",
        "-2147483648::02::-0.5::9223372036854775807",
        "1::2::3::9223372036854775808",
    ]
    return lines + [
        (dataset, line)
        for dataset in ("rating", "candidate", "other")
        for line in edge_cases
    ]
