"""Tests for the side outputs and metrics of the batch jobs."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df, get_physical_plan, sql_rows
from venuerec.jobs import catalog, csv_loads, feeds, index, merge, nearby
from venuerec.jobs.ratings import RatingStore
from venuerec.jobs.search import Search, find_restaurants
from venuerec.model import from_files
from venuerec.model.dictionary import extend_dictionary
from venuerec.plans import discover_queries, sql
from venuerec.plans.presets import SEARCH, USER_ID
from venuerec.sources.csv_files import BUSINESS_LAYOUT
from venuerec.sources.inputs import load, load_dataset
from venuerec.sources.tables import resolve_current_paths, read_table
from venuerec.streaming.ingest import RawIndex


def count_statuses(data_dir: str, query_name: str) -> Counter:
    rows = sql_rows(
        data_dir,
        f"SELECT status FROM ({sql.get_query_sql(query_name)}) WHERE status <> 'ok'",
    )
    return Counter(status for (status,) in rows)


def test_csv_load_splits_records_between_table_and_quarantine(spark, odd_dir, tmp_path):
    records_df = load_dataset(spark, odd_dir, "csv_records", "business")
    table_path = tmp_path / "t"
    quarantine_path = tmp_path / "q"
    job_result = csv_loads.load_business_csv(
        records_df, str(table_path), str(quarantine_path)
    )
    assert Counter(job_result.figures) == count_statuses(odd_dir, "business_csv_load")
    rejected_df = records_df.join(
        read_table(spark, str(table_path)), "record_id", "anti"
    )
    assert_same_rows(
        read_table(spark, str(quarantine_path)).drop("status"),
        rejected_df.drop("dataset"),
    )


def test_validate_businesses_accepts_custom_layout(spark):
    layout = {field: position for position, field in enumerate(BUSINESS_LAYOUT)}
    records_df = spark.range(1).selectExpr(
        "id AS record_id", "'Town,4.5,b1,[],Oak,3,ST,,1.5,-2' AS line"
    )
    row = csv_loads.validate_businesses(records_df, layout).rows.first()
    assert (row.status, row.business_id, row.full_address, row.longitude) == (
        "ok",
        "b1",
        None,
        -2.0,
    )


def test_csv_merge_counts_skipped_records_and_supports_single_file_output(
    spark, odd_dir, tmp_path
):
    businesses_df, tips_df = (
        load_dataset(spark, odd_dir, "csv_records", dataset)
        for dataset in ("business", "tip")
    )
    job_result = merge.merge_csv_records(
        businesses_df, tips_df, str(tmp_path), single_file=True
    )
    skipped_counts_sql = """SELECT count_if(dataset = 'business' AND (coalesce(len(f), 0) < 69 OR f[15] IN ('', 'business_id'))),
                        count_if(dataset = 'tip' AND coalesce(f[3], '') IN ('', 'business_id')) FROM ${csv_fields}"""
    assert [tuple(job_result.figures.values())] == sql_rows(odd_dir, skipped_counts_sql)
    assert (
        len(list(Path(*resolve_current_paths(spark, str(tmp_path))).glob("part-*")))
        == 1
    )


def test_empty_nearby_result_overwrites_previous_output(spark, odd_dir, tmp_path):
    documents_df = load(spark, odd_dir, "index_docs")
    rejected_counts = count_statuses(odd_dir, "index_document_validation")
    assert Counter(index.validate_documents(documents_df).figures) == rejected_counts
    first_run = index.recommend_nearby(documents_df, str(tmp_path), k=3)
    second_run = index.recommend_nearby(
        documents_df, str(tmp_path), index.Vicinity(category="indian")
    )
    assert first_run.figures == {
        "unusable_documents": rejected_counts.total(),
        "replaced_results": 0,
    }
    assert second_run.figures["replaced_results"] == 3
    output_df = read_table(spark, str(tmp_path))
    assert output_df.isEmpty() and output_df.columns[1:] == [
        "businessId",
        *index.RESULT_FIELDS,
    ]


def test_counts_requests_with_invalid_coordinates(spark, odd_dir, tmp_path):
    requests_df = load(spark, odd_dir, "nearby_requests")
    businesses_df = load(spark, odd_dir, "businesses")
    invalid_count_sql = "SELECT count(*) FROM nearby_requests WHERE (abs(ulat) <= 90 AND abs(ulon) <= 180) IS NOT TRUE"
    metrics = nearby.publish_top_rated(
        requests_df, businesses_df, str(tmp_path)
    ).figures
    assert [(metrics["unusable_positions"],)] == sql_rows(odd_dir, invalid_count_sql)


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    raw_index = RawIndex(spark, str(tmp_path))
    raw_index.documents.replace(load(spark, odd_dir, "index_docs"))
    assert_same_rows(raw_index.compact().collect(), raw_index.compact())


def test_replayed_batch_writes_no_ratings(spark, odd_dir, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    for token in ("first", "again"):
        store.apply(load(spark, odd_dir, "reviews"), 0, token)
    assert store.table.read_commit("again").isEmpty()


def test_extend_dictionary_ignores_existing_ids(spark, odd_dir, tmp_path):
    reviews_df = load(spark, odd_dir, "reviews")
    assert_same_rows(
        extend_dictionary(reviews_df, str(tmp_path), 1),
        extend_dictionary(reviews_df, str(tmp_path), 2),
    )


@pytest.mark.parametrize(
    "search, condition",
    [
        (Search(), "true"),
        (Search(city="%_"), "city = '100%_Town'"),
        (Search(food="it's"), "false"),
    ],
)
def test_search_terms_are_literal_and_empty_terms_match_all(
    spark, odd_dir, search, condition
):
    expected_sql = (
        "SELECT business_id FROM ${listed} WHERE categories ILIKE '%restaurant%' AND "
        + condition
    )
    actual_df = find_restaurants(load(spark, odd_dir, "businesses"), search)
    assert_same_rows(actual_df.select("business_id"), sql_rows(odd_dir, expected_sql))


def test_partial_user_id_falls_back_to_star_ranking_without_training(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(from_files, "train", None)
    record_dfs = [
        load_dataset(spark, odd_dir, "csv_records", dataset)
        for dataset in ("business", "review")
    ]
    recommendations_df, metrics = from_files.answer_from_csv_records(
        *record_dfs, SEARCH, USER_ID[:5], str(tmp_path)
    )
    assert {
        (row.route, row.business_id, row.score == row.shown)
        for row in recommendations_df.collect()
    } == {("stars", None, True)}
    assert (
        metrics["skipped_reviews"] == count_statuses(odd_dir, "review_csv_load").total()
    )
    exported_df = from_files.RatingFiles(
        spark, *resolve_current_paths(spark, str(tmp_path))
    ).decoded()
    assert {(row.kind, row.user_no == 1) for row in exported_df.collect()} == {
        ("rating", False),
        ("candidate", True),
    }


@pytest.mark.parametrize(
    "name, expected",
    [
        ("nearby_category_documents", "StringContains(categories,Restaurants)"),
        (
            "stars_by_name",
            "ReadSchema: struct<business_id:string,name:string,categories:string,stars:double>",
        ),
        ("scope_reviews", "BroadcastHashJoin LeftSemi"),
        ("fallback_top_five", "TakeOrderedAndProject"),
        ("fallback_per_request", "row_number(), 5, Partial"),
        ("nearby_join", "BroadcastHashJoin Inner"),
    ],
)
def test_plans_prune_early_and_avoid_nested_loops_and_python_udfs(
    spark, odd_dir, name, expected
):
    plan = get_physical_plan(discover_queries()[name](spark, odd_dir))
    assert expected in plan
    assert not [
        operator
        for operator in ("NestedLoop", "Cartesian", "EvalPython")
        if operator in plan
    ]


def test_city_location_is_inferred_from_majority_of_businesses(spark):
    coords_by_city = {
        "small": [(36.24, -115.1), (36.26, -115.1), (0.0, 0.0)],
        "wide": [
            (10.0, 179.9),
            (10.3, 179.9),
            (10.0, -179.9),
            (-5.0, 5.0),
            (-5.0, 5.0),
        ],
        "torn": [(1.0, 1.0), (50.0, 50.0)],
    }
    rows = [
        (f"{city}{n}", city, "ST", *coords)
        for city in coords_by_city
        for n, coords in enumerate(coords_by_city[city])
    ]
    businesses_df = create_df(
        spark,
        rows,
        "business_id string, city string, state string, latitude double, longitude double",
    )
    expected = dict.fromkeys(["small2", "wide3", "wide4"], "elsewhere") | dict.fromkeys(
        ["torn0", "torn1"], "undecided"
    )
    assert_same_rows(
        catalog.find_location_anomalies(businesses_df).select("business_id", "problem"),
        expected.items(),
    )


def test_feed_is_self_contained_and_rerun_overwrites_all_feeds(
    spark, odd_dir, tmp_path
):
    documents_df = load(spark, odd_dir, "index_docs")
    feeds.write_city_feeds(documents_df, str(tmp_path))
    filtered_df = documents_df.filter(
        "city = 'Quenmora' AND state = 'QZ' AND contains(categories, 'Restaurants')"
    )
    (city_feed,) = feeds.write_city_feeds(filtered_df, str(tmp_path)).towns().collect()
    records = [
        json.loads(line)
        for part_file in sorted(Path(city_feed.path).glob("part-*"))
        for line in part_file.open()
    ]
    assert [tuple(record.values()) for record in records] == [
        row[1:] for row in filtered_df.orderBy("doc_id").collect()
    ]
