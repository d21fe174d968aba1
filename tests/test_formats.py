"""Tests for CSV files, '::'-delimited rating lines and JSON messages. The malformed inputs are synthetic."""

import csv
import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
    sql_rows,
)
from venuerec.sources.csv_files import (
    read_csv_records,
    read_records,
    read_well_formed_csv,
    with_fields,
    write_quoted_csv,
)
from venuerec.sources.inputs import DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from venuerec.sources.messages import (
    decode_messages,
    encode_document,
    recover_documents,
)
from venuerec.sources.rating_files import parse_rating_lines, format_rating_line
from venuerec.sources.text_files import read_lines
from venuerec.sources.topics import FolderBroker, messages_from_kafka

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "0",
}


def create_messages_df(spark, payloads):
    return create_df(spark, enumerate(payloads), "message_id bigint, payload string")


def test_line_numbers_are_consecutive_across_splits_and_files(spark, tmp_path):
    for filename, numbers in (("a.txt", range(1, 400)), ("b.txt", range(400, 500))):
        (tmp_path / filename).write_text("".join(f"{number}\n" for number in numbers))
    with settings(spark, SMALL_SPLITS_CONF):
        lines_df = read_lines(spark, {"numbers": str(tmp_path)})
        assert_same_rows(
            lines_df,
            [
                (number, "numbers", str(number), number in (1, 400))
                for number in range(1, 500)
            ],
        )


def test_reads_multiline_records_across_splits(spark, tmp_path):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\n\n\r\\é ', k=rng.randrange(7))) for _ in range(3)]
        for _ in range(200)
    ]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows(records)
    with settings(spark, SMALL_SPLITS_CONF):
        parsed_df = with_fields(
            read_records(spark, str(tmp_path)), {"a": 0, "b": 1, "c": 2}
        )
        assert_same_rows(parsed_df.select("a", "b", "c"), records)


def test_csv_reader_uses_per_file_header_or_falls_back_to_layout(spark, tmp_path):
    contents = [
        'text,x,business_id\n"two\nlines",,a\nshort\n',
        '"business_id"\nb\n',
        "c,plain\n",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_text(content)
    layout = {"business_id": 0, "text": 1}
    parsed_df = with_fields(read_csv_records(spark, str(tmp_path), layout), layout)
    expected = [
        ("a", "two\nlines", False),
        (None, "short", True),
        ("b", "", False),
        ("c", "plain", False),
    ]
    assert_same_rows(parsed_df.select(*layout, "malformed"), expected)


def test_single_line_records_are_read_without_shuffle(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'1,"a,b"\r\n2,c\n')
    records_df = read_records(spark, str(tmp_path))
    assert_same_rows(records_df, [(1, '1,"a,b"'), (2, "2,c")])
    assert "Exchange" not in get_physical_plan(records_df)


def test_quoted_csv_uses_standard_escaping_and_round_trips(spark, tmp_path):
    texts = [text or "" for text in TEXTS] + [
        '"',
        '""',
        '\\"',
        "\ufeffmarked",
        "nul\0",
        "x" * 100_000,
    ]
    rows = [(text, text) for text in texts]
    write_quoted_csv(
        create_df(spark, rows, "a string, b string").coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    quoted_fields = ['"' + text.replace('"', '""') + '"' for text in texts]
    assert part_file.read_bytes().decode() == "".join(
        f"{field},{field}\n" for field in quoted_fields
    )
    assert_same_rows(
        read_well_formed_csv(spark, str(tmp_path / "out"), ["a", "b"]), rows
    )


def test_rating_lines_round_trip(spark):
    ratings = [
        (1, 2, 4.5, 0),
        (-(2**31), 2**31 - 1, 0.0001, -(2**63)),
        (3, 4, 12345678.0, 1),
    ]
    ratings_df = create_df(
        spark, ratings, "user_no int, item_no int, rating double, rated_ms bigint"
    )
    lines_df = ratings_df.select(
        F.lit("rating").alias("dataset"), format_rating_line().alias("line")
    )
    assert lines_df.first().line == "1::2::4.5::0"
    assert_same_rows(parse_rating_lines(lines_df).select(*ratings_df.columns), ratings)


def test_documents_round_trip_through_json_with_all_keys(spark):
    documents = [(text,) * len(DOCUMENT_FIELDS) for text in TEXTS]
    payloads_df = create_df(spark, documents, DOCUMENT_SCHEMA).select(
        encode_document().alias("payload")
    )
    assert {tuple(json.loads(row.payload)) for row in payloads_df.collect()} == {
        ("Business_Id", *DOCUMENT_FIELDS[1:])
    }
    assert_same_rows(decode_messages(payloads_df).select(*DOCUMENT_FIELDS), documents)


def test_rejection_reason_is_set_unless_payload_is_single_valid_json_object(spark):
    payloads_by_reason = {
        None: [
            "{}",
            '{"seal": {}}',
            ' \t{"name": "x"}\r\n',
            '{"error": "x", "value": 1}',
            '{"other": {"deep": [1e999]}}',
        ],
        "empty": [None, "", " \t\r\n"],
        "not_object": ["null", "true", "-1.5", '"text"', '""', "[]", '[{"name": "x"}]'],
        "broken": [
            *[
                "{",
                "{'name': 'x'}",
                "{name: 1}",
                '{"a": NaN}',
                '{"a": 01}',
                '{"a": 1,}',
                '{"a": "\t"}',
                '{"a": "\\x"}',
            ],
            *[
                "{}{}",
                "{},{}",
                "{}}",
                "{}]",
                '{}, "value": {}',
                "{} x",
                "{} // note",
                "['x']",
                "\f",
                "\ufeff{}",
            ],
            *[
                "nul",
                "{}]}",
                '{}], "value": [{}, {}',
                '{}], "x": [{}',
                '{}, {"seal": "1"}]}',
                '{"a": [1',
                '{"a": "x',
            ],
        ],
    }
    expected = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    decoded_df = decode_messages(
        create_messages_df(spark, [payload for payload, _ in expected])
    )
    assert_same_rows(decoded_df.select("payload", "reason"), expected)


def test_decoding_preserves_value_text_and_keeps_last_duplicate_key(spark):
    cases = {
        '{"stars": 4.50}': "4.50",
        '{"text": "a \\": 1", "stars" : 0.0005}': "0.0005",
        '{"stars": -1E+2}': "-1E+2",
        '{"stars": true}': "true",
        '{"name": 1, "stars": [1,"a"]}': '[1,"a"]',
        '{"stars": {"of":5}}': '{"of":5}',
        '{"stars": "1", "stars": 2}': "2",
        '{"stars": "1", "stars": null}': None,
        '{"st\\u0061rs": " \\u00e9 "}': " é ",
        '{"Stars": "1"}': None,
    }
    assert_same_rows(
        decode_messages(create_messages_df(spark, cases)).select("payload", "stars"),
        cases.items(),
    )


def test_recovers_only_complete_documents(spark):
    payloads = [
        "{'Business_Id': 'a', 'text': \"it's }{ here\"}\n",
        '{"Business_Id": "b", "text": "\\"} {"} \n{"Business_Id": "c", "extra": {"k": {}}}{"text": "no id"}',
        ' [{"Business_Id": "d"}, {"Business_Id": "e"}]',
        '{"Business_Id": "f"}{"Business_Id": "cut',
        '{"Business_Id": "g"',
        *[None, "", "42", "[]", "null", "timed out"],
    ]
    recovered_df = recover_documents(create_messages_df(spark, payloads)).select(
        "message_id", "part", "business_id", "text"
    )
    expected_with_text = [(0, 1, "a", "it's }{ here"), (1, 1, "b", '"} {')]
    assert_same_rows(
        recovered_df,
        [*expected_with_text, (1, 2, "c", None), (2, 1, "d", None), (2, 2, "e", None)],
    )


@pytest.mark.query("quarantine_recovery")
@pytest.mark.parametrize("data_dir", ["given"], indirect=True)
def test_recovers_all_complete_single_quoted_messages(data_dir, result):
    single_quoted_sql = "SELECT message_id FROM topic_messages WHERE payload LIKE '{%''Business_Id'': ''%}' || chr(10)"
    assert {row.message_id for row in result.rows} > {
        message_id for (message_id,) in sql_rows(data_dir, single_quoted_sql)
    }


def test_recovery_preserves_embedded_quotes_and_number_formatting(spark):
    payloads = [
        "{'Business_Id': 'a', 'categories': '['Caf\\u00e9s', 'Bars']', 'name': 'Jo's \"Inn\"', 'stars': 4.50}\n",
        "[{'Business_Id': 'b', 'latitude': 0.0005, 'name': ''s\\' \\\\'}, {'Business_Id': 'c', 'name': null}]",
        '{"Business_Id": "d", "stars": 1E1}{"Business_Id": "e", "stars": 1-2}',
    ]
    recovered_df = recover_documents(create_messages_df(spark, payloads))
    assert_same_rows(
        recovered_df.select("business_id", "categories", "name", "stars", "latitude"),
        [
            ("a", "['Cafés', 'Bars']", 'Jo\'s "Inn"', "4.50", None),
            ("b", None, "'s' \\", None, "0.0005"),
            ("c", None, None, None, None),
        ],
    )


def test_kafka_records_get_distinct_message_ids(spark):
    sent_at = datetime.datetime(2017, 3, 1, tzinfo=datetime.UTC)
    records = [
        (partition, offset, sent_at, "é")
        for partition in (0, 1, 65_535)
        for offset in (0, 1, 2**40)
    ]
    kafka_df = create_df(
        spark,
        records,
        "partition int, offset bigint, timestamp timestamp, value string",
    )
    messages = messages_from_kafka(
        kafka_df.withColumn("value", F.col("value").cast("binary"))
    ).collect()
    assert len({row.message_id for row in messages}) == len(records)
    assert {row.payload for row in messages} == {"é"}


def test_rejects_path_traversal_in_topic_name(spark, tmp_path):
    with pytest.raises(ValueError):
        FolderBroker(spark, str(tmp_path)).subscribe("../*")
