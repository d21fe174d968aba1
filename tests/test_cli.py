"""End-to-end CLI tests, from raw files to printed recommendations. All businesses and users are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import create_df
from venuerec.cli import main
from venuerec.model.factors import FactorModel
from venuerec.sources.csv_files import BUSINESS_LAYOUT, REVIEW_LAYOUT, TIP_LAYOUT
from venuerec.sources.inputs import SCHEMAS
from venuerec.sources.tables import resolve_current_paths, read_table


def business(business_id: str, name: str, stars: float, latitude: float) -> dict:
    location = {
        "city": "Oakby",
        "state": "OB",
        "full_address": "1 Elm St",
        "latitude": latitude,
        "longitude": 20.0,
    }
    return {
        "business_id": business_id,
        "name": name,
        "stars": stars,
        "categories": ["Thai", "Restaurants"],
        **location,
    }


BUSINESSES = [
    business("a", 'Ann\'s, "Best"', 4.0, 10),
    business("b", "Bo", 4.5, 10.01),
    business("c", "Far", 5.0, 11),
]
TIPS = [
    {"business_id": business_id, "text": text}
    for business_id in "abc"
    for text in ("good", "two\nlines", "good")
]
REVIEWS = [
    {
        "user_id": user_id,
        "business_id": business_id,
        "stars": stars,
        "date": "2016-01-01",
    }
    for user_id in ("kim", "lee", "max")
    for business_id, stars in (("a", 5), ("b", 1), ("c", 3))
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding `@` to `tmp_path`, and returns its stdout lines."""

    def run_command(command: str) -> list[str]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.splitlines()

    return run_command


def write_csv(path: Path, layout: dict[str, int], records: list[dict]) -> None:
    names = {position: name for name, position in layout.items()}
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(
            file,
            [
                names.get(position, f"other{position}")
                for position in range(max(names) + 1)
            ],
        )
        writer.writeheader()
        writer.writerows(records)


def test_csv_to_nearby_pipeline_via_topic(run, tmp_path):
    write_csv(tmp_path / "business.csv", BUSINESS_LAYOUT, BUSINESSES)
    write_csv(tmp_path / "tip.csv", TIP_LAYOUT, TIPS)
    run("merge-csv --businesses @business.csv --tips @tip.csv --output @merged")
    (json_dir,) = run("csv-to-json --csv @merged --output @json --quarantine @rejected")
    assert (
        sum(
            len(part.read_text().splitlines()) for part in Path(json_dir).glob("part-*")
        )
        == 6
    )
    run(
        "publish documents=@json --topics @topics --progress @sent --lines-per-batch 4 --backlog"
    )
    run("ingest documents --topics @topics --index @index --progress @read --backlog")
    run("compact --index @index")
    output_lines = run(
        "nearby --index @index --output @result --category Thai --position 10 20"
    )
    assert output_lines == ["Bo 1 Elm St 4.5", 'Ann\'s, "Best" 1 Elm St 4.0']


def test_chain_runs_json_to_nearby_pipeline(spark, run, tmp_path):
    for name, records in (("business", BUSINESSES), ("tip", TIPS)):
        (tmp_path / f"{name}.json").write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
    assert (
        len(
            run(
                "flatten-json business=@business.json tip=@tip.json --output @flat --quarantine @rejected"
            )
        )
        == 2
    )
    output_lines = run(
        "chain --businesses @business.json --tips @tip.json --output @work --position 11 20 --radius-km 1"
    )
    assert output_lines == ["Far 5.0"]
    follow_command = "follow-nearby documents --topics @work/topics --index @index --output @best --progress @read --backlog"
    run(f"{follow_command} --position 10 20 --top 1")
    assert [
        row.name for row in read_table(spark, str(tmp_path / "best")).collect()
    ] == ["Bo"]


def test_load_json_loads_businesses_and_quarantines_invalid_records(
    spark, run, tmp_path
):
    (tmp_path / "business.json").write_text(
        "\n".join([*map(json.dumps, BUSINESSES), "{}"])
    )
    run("load-json --dump @business.json --output @businesses --quarantine @rejected")
    assert [
        read_table(spark, str(tmp_path / name)).count()
        for name in ("businesses", "rejected")
    ] == [3, 1]


def test_import_and_export_support_external_data_sources(spark, run, tmp_path):
    document = {
        "Business_Id": "a",
        "name": "Oak",
        "stars": 4.5,
        "latitude": "1",
        "longitude": "2",
        "a.b": 0,
    }
    (tmp_path / "old.json").write_text(json.dumps(document))
    run("import-documents --index @index --format json --option path=@old.json")
    assert run("nearby --index @index --output @result --position 1 2") == ["Oak 4.5"]

    def export_and_read() -> list[dict]:
        run("export --table @result --format json --option path=@dashboard")
        (export_dir,) = resolve_current_paths(spark, str(tmp_path / "dashboard"))
        return [
            json.loads(line)
            for part in Path(export_dir).glob("part-*")
            for line in part.open()
        ]

    assert export_and_read() == [
        {"rank": 1, "businessId": "a", "name": "Oak", "stars": "4.5", "location": "1,2"}
    ]
    run("nearby --index @index --output @result --position 50 50")
    assert export_and_read() == []


def test_merge_load_and_search_accept_flattened_dumps(spark, run, tmp_path):
    for name, records in (("business", BUSINESSES), ("review", REVIEWS), ("tip", TIPS)):
        (tmp_path / f"{name}.json").write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
    dump_args = "business=@business.json review=@review.json tip=@tip.json"
    businesses_path, reviews_path, tips_path = run(
        f"flatten-json {dump_args} --output @flat --quarantine @rejected"
    )

    (merged_path,) = run(
        f"merge-csv --businesses {businesses_path} --tips {tips_path} --output @merged"
    )
    records = [
        record
        for part in Path(merged_path).glob("part-*")
        for record in csv.reader(part.open(newline=""))
    ]
    assert sorted((record[4], record[5], record[10]) for record in records) == [
        (business["name"], "", text)
        for business in BUSINESSES
        for text in ("good", "two\nlines")
    ]
    run(f"load-csv review --csv {reviews_path} --output @reviews --quarantine @bad")
    assert read_table(spark, str(tmp_path / "reviews")).count() == len(REVIEWS)
    search_command = f"search --businesses {businesses_path} --reviews {reviews_path} --export @export --food thai --top 2"
    assert run(search_command) == ["Far 5.0", "Bo 4.5"]

    run(
        "search-dumps --businesses @business.json --reviews @review.json --output @all --users kim new --iterations 2"
    )
    top_ranked_df = (
        read_table(spark, str(tmp_path / "all" / "answers"))
        .filter("rank = 1")
        .select("user_id", "route", "name")
    )
    assert sorted(top_ranked_df.collect()) == [
        ("kim", "model", 'Ann\'s, "Best"'),
        ("new", "stars", "Far"),
    ]


def test_load_csv_reads_headerless_file_with_custom_layout(spark, run, tmp_path):
    (tmp_path / "review.csv").write_text("2016-01-01,kim,,a,5\n")
    layout = "--review-layout date,user_id,,business_id,stars"
    run(f"load-csv review --csv @review.csv --output @out --quarantine @bad {layout}")
    assert read_table(spark, str(tmp_path / "out")).select(
        "user_id", "business_id", "stars"
    ).first() == ("kim", "a", 5)


def test_search_is_personalised_only_for_users_with_history(run, tmp_path):
    write_csv(tmp_path / "business.csv", BUSINESS_LAYOUT, BUSINESSES)
    write_csv(tmp_path / "review.csv", REVIEW_LAYOUT, REVIEWS)
    search_command = "search --businesses @business.csv --reviews @review.csv --export @export --food THAI --city oak"
    assert run(f"{search_command} --user stranger --top 2") == ["Far 5.0", "Bo 4.5"]
    assert [
        line.rpartition(" ")[0] for line in run(f"{search_command} --user kim")
    ] == ['Ann\'s, "Best"', "Far", "Bo"]


def test_trained_model_personalises_nearby_lists(spark, run, tmp_path):
    write_csv(tmp_path / "review.csv", REVIEW_LAYOUT, REVIEWS)
    run("load-csv review --csv @review.csv --output @reviews --quarantine @rejected")
    run("train --reviews @reviews --output @model --rank 2 --iterations 2")
    model = FactorModel.load(spark, str(tmp_path / "model"))
    assert (model.rank, model.table.count()) == (2, 6)

    business_rows = [
        (b["business_id"], b["name"], "Thai", b["stars"], b["latitude"], b["longitude"])
        for b in BUSINESSES
    ]
    schema = "business_id string, name string, categories string, stars double, latitude double, longitude double"
    create_df(spark, business_rows, schema).write.parquet(str(tmp_path / "businesses"))
    create_df(
        spark, [(1, "kim", 10, 20, "", None)], SCHEMAS["nearby_requests"]
    ).write.parquet(str(tmp_path / "requests"))
    for option, expected_id in (("", "b"), ("--model @model", "a")):
        run(
            f"nearby-lists --requests @requests --businesses @businesses --output @lists --top 1 {option}"
        )
        assert [
            row.business_id
            for row in read_table(spark, str(tmp_path / "lists")).collect()
        ] == [expected_id]


def test_score_files_ranks_candidates(spark, run, tmp_path):
    (tmp_path / "ratings").write_text("1::7::5.0::0\n1::8::1.0::0\n2::7::4.0::0\n")
    (tmp_path / "candidates").write_text("1::7::0\n1::8::0\n1::9::0\n")
    run("score-files --ratings @ratings --candidates @candidates --output @lists")
    assert [
        row.item_no
        for row in read_table(spark, str(tmp_path / "lists")).orderBy("rank").collect()
    ] == [7, 8]


def test_answer_processes_request_table(spark, run, tmp_path, data_dirs):
    table_args = "--requests {0}/search_requests.parquet --businesses {0}/businesses.parquet --reviews {0}/reviews.parquet"
    run(
        f"answer {table_args.format(data_dirs['odd'])} --output @answers --top 1 --iterations 2"
    )
    answers = read_table(spark, str(tmp_path / "answers")).collect()
    assert {(row.route, row["rank"]) for row in answers} == {("model", 1), ("stars", 1)}


def test_query_prints_named_query_result(run, data_dirs):
    assert any(
        "index_docs" in line
        for line in run(f"query orphan_report --data {data_dirs['odd']}")
    )


@pytest.mark.parametrize(
    "line",
    ["", "query unknown --data @", "flatten-json nameless --output @ --quarantine @"],
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
