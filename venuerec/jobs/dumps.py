"""Jobs for nested JSON-lines dumps: column profiling, flattening to CSV and loading businesses.

The input is a DataFrame of (line_id, dataset, line), except for `convert_json_files`, which reads files.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.functions import json_text
from venuerec.functions.geo import is_valid_point
from venuerec.functions.json_leaves import extract_leaves
from venuerec.functions.text import (
    DECIMAL,
    INTEGER,
    cast_if_matches,
    matches_fully,
    null_to_empty,
)
from venuerec.jobs.outcome import JobResult, validate_rows, load_or_quarantine
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import ensure_parallelism, with_computed_once
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.csv_files import read_csv_with_nulls, write_csv_with_header
from venuerec.sources.tables import Table, overwrite_table
from venuerec.sources.text_files import read_lines

MAX_CONCURRENT_WRITES = 4

LEAF_KINDS = ("array", "boolean", "null", "number", "string")
ARRAY_OF_STRINGS = r'\[(?:"(?:[^"\\]++|\\.)*+",?)*+\]'
CELL_SCHEMA = "dataset string, line_id bigint, column_name string, cell string"


def with_leaves(lines: DataFrame) -> DataFrame:
    """Add a `leaves` column, which is null unless the line is a single strict JSON object."""
    return with_computed_once(
        ensure_parallelism(lines), "leaves", extract_leaves("line")
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each dataset's flattened columns: line and null counts, JSON types and whether it is also a parent."""
    kind_exprs = ", ".join(
        f"if(bool_or(kind = '{kind}'), '{kind}', NULL)" for kind in LEAF_KINDS
    )
    column_stats = materialize(
        with_leaves(lines)
        .select("dataset", F.inline("leaves"))
        .groupBy("dataset", F.col("name").alias("column_name"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(kind = 'null') AS null_count"),
            F.expr(f"concat_ws(',', {kind_exprs}) AS kinds"),
        ),
        "columns",
    )
    parent_paths = (
        column_stats.filter("contains(column_name, '.')")
        .selectExpr(
            "*", "explode(sequence(1, regexp_count(column_name, '[.]'))) AS depth"
        )
        .selectExpr(
            "dataset",
            "substring_index(column_name, '.', depth) AS column_name",
            "true AS also_parent",
        )
        .distinct()
    )
    return column_stats.join(parent_paths, ["dataset", "column_name"], "left").fillna(
        False, "also_parent"
    )


def extract_json_paths(lines: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return `line_id` and one text column per {column: dotted path} entry for each line that is a JSON object."""
    extracted = _with_path_values(lines, paths).filter("is_object")
    return extracted.selectExpr(
        "line_id", *(f"`{column}`.text AS `{column}`" for column in paths)
    )


def _with_path_values(lines: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add `is_object` and one (kind, text) struct column per {column: dotted path} entry."""
    path_keys = {column: path.split(".") for column, path in paths.items()}
    line = F.col("line")
    top_level = json_text.parse_members(
        json_text.add_markers(line), (keys[0] for keys in path_keys.values())
    )
    values = []
    for first_key, *nested_keys in path_keys.values():
        value = json_text.get_member(F.col("_top"), first_key)
        for key in nested_keys:
            value = json_text.get_member(json_text.parse_members(value, [key]), key)
        values.append(value)
    flagged = with_computed_once(
        ensure_parallelism(lines), "is_object", json_text.is_strict_object(line)
    )
    extracted = with_computed_once(
        with_computed_once(flagged, "_top", top_level), "_values", F.array(*values)
    )
    path_columns = (
        json_text.to_kind_and_text(F.col("_values")[index]).alias(column)
        for index, column in enumerate(paths)
    )
    return extracted.select("line_id", "line", "is_object", *path_columns)


def load_business_dump(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> JobResult:
    """Load valid lines of the business dump into a typed table and report a status for every line."""

    def get_text_if_kind(key: str, kind: str) -> Column:
        return F.expr(f"if({key}.kind = '{kind}', {key}.text, NULL)")

    def parse_number(key: str) -> Column:
        from_string = cast_if_matches(
            get_text_if_kind(key, "string"), DECIMAL, "double"
        )
        return F.coalesce(
            get_text_if_kind(key, "number").try_cast("double"), from_string
        )

    categories = get_text_if_kind("categories", "array")
    columns = {
        key: get_text_if_kind(key, "string")
        for key in ("business_id", "name", "city", "state", "full_address")
    }
    columns |= {
        "categories": F.from_json(
            F.when(matches_fully(categories, ARRAY_OF_STRINGS), categories),
            "array<string>",
        ),
        "stars": parse_number("stars"),
        "review_count": cast_if_matches(
            get_text_if_kind("review_count", "number"), INTEGER, "int"
        ),
        "latitude": parse_number("latitude"),
        "longitude": parse_number("longitude"),
    }
    checks = {
        "bad_json": ~F.col("is_object"),
        "no_id": null_to_empty("business_id") == "",
        "bad_stars": F.isnull("stars"),
        "bad_position": ~is_valid_point(("latitude", "longitude")).eqNullSafe(True),
    }
    validated = validate_rows(
        _with_path_values(lines, {key: key for key in columns}).withColumns(columns),
        checks,
    )
    return load_or_quarantine(
        "business dump load",
        validated,
        "line_id",
        list(columns),
        table_path,
        quarantine_path,
    )


@dataclass(frozen=True)
class FlatFiles:
    """CSV output directories of one conversion. Each dataset's header is `line_id` followed by its `columns`."""

    spark: SparkSession
    root: str
    columns: dict[str, list[str]]

    def path(self, dataset: str) -> str:
        return f"{self.root}/dataset={quote(dataset, safe='')}"

    def read(self, dataset: str, column_names: list[str]) -> DataFrame:
        """Read the requested columns of a dataset as text, filling missing columns with empty strings."""
        if dataset not in self.columns:
            return self.spark.range(0).select(
                *(F.lit("").alias(name) for name in column_names)
            )
        fields = {
            name: null_to_empty(f"c{index}")
            for index, name in enumerate(self.columns[dataset])
            if name in column_names
        }
        return self._records(dataset).select(
            *(fields.get(name, F.lit("")).alias(name) for name in column_names)
        )

    def cells(self) -> DataFrame:
        """Unpivot all datasets into one row per non-empty cell."""
        cell_dfs = [
            self._cells(dataset) for dataset, names in self.columns.items() if names
        ]
        return (
            reduce(DataFrame.union, cell_dfs)
            if cell_dfs
            else self.spark.createDataFrame([], CELL_SCHEMA)
        )

    def _records(self, dataset: str) -> DataFrame:
        fields = [f"c{index}" for index in range(len(self.columns[dataset]))]
        return read_csv_with_nulls(
            self.spark, self.path(dataset), ["line_id", *fields], header=True
        )

    def _cells(self, dataset: str) -> DataFrame:
        records = self._records(dataset)
        return (
            records.selectExpr(
                "line_id",
                f"posexplode(array({', '.join(records.columns[1:])})) AS (position, cell)",
            )
            .filter("cell != ''")
            .select(
                F.lit(dataset).alias("dataset"),
                F.col("line_id").cast("bigint"),
                F.get(_string_array_literal(self.columns[dataset]), "position").alias(
                    "column_name"
                ),
                "cell",
            )
        )


def convert_json_files(
    spark: SparkSession,
    json_paths: Mapping[str, str],
    output_path: str,
    quarantine_path: str,
) -> FlatFiles:
    """Flatten JSON-lines files, given as {dataset: path}, into one CSV directory per dataset."""
    return flatten_datasets(
        read_lines(spark, json_paths), json_paths, output_path, quarantine_path
    )


def flatten_datasets(
    lines: DataFrame, datasets: Collection[str], output_path: str, quarantine_path: str
) -> FlatFiles:
    """Filter the lines to the given datasets and flatten them to CSV."""
    parsed = with_leaves(lines.filter(F.col("dataset").isin(*datasets)))
    return flatten_to_csv(parsed, output_path, quarantine_path, datasets)


def flatten_to_csv(
    parsed: DataFrame,
    output_path: str,
    quarantine_path: str,
    datasets: Collection[str] = (),
) -> FlatFiles:
    """Write the output of `with_leaves` as CSV, using the union of each dataset's column names as its header.

    Lines with null `leaves` go to the quarantine table. Both outputs overwrite those of any previous run.
    Every dataset in `datasets` gets a directory, even if it has no lines.
    """
    spark = parsed.sparkSession
    select_exprs = [
        "dataset",
        "line_id",
        "leaves.name AS names",
        "leaves.text AS texts",
    ]
    parsed = materialize(
        parsed.selectExpr(*select_exprs, "if(leaves IS NULL, line, NULL) AS line"),
        "leaves",
    )
    accepted = parsed.filter("names IS NOT NULL")
    rejected = parsed.filter("names IS NULL")
    columns, _ = run_concurrently(
        spark,
        lambda: _collect_column_names(accepted, datasets),
        lambda: overwrite_table(
            rejected.select("dataset", "line_id", "line"), quarantine_path
        ),
    )

    def write_datasets(df: DataFrame, root: str) -> None:
        files = FlatFiles(spark, root, columns)
        writes = (partial(_write_dataset, df, dataset, files) for dataset in columns)
        run_concurrently(spark, *writes, at_once=MAX_CONCURRENT_WRITES)

    (root,) = (
        Table(spark, output_path).replace(accepted, write=write_datasets).folders()
    )
    return FlatFiles(spark, root, columns)


def _write_dataset(accepted: DataFrame, dataset: str, files: FlatFiles) -> None:
    names = files.columns[dataset]
    empty_row = F.map_from_arrays(
        _string_array_literal(names), F.array_repeat(F.lit(""), len(names))
    )
    aligned_row = F.map_zip_with(
        empty_row, F.map_from_arrays("names", "texts"), lambda name, empty, text: text
    )
    write_csv_with_header(
        accepted.filter(F.col("dataset") == dataset),
        header=_string_array_literal(["line_id", *names]),
        cells=F.concat(
            F.array(F.col("line_id").cast("string")), F.map_values(aligned_row)
        ),
        path=files.path(dataset),
    )


def _collect_column_names(
    accepted: DataFrame, datasets: Collection[str]
) -> dict[str, list[str]]:
    """Collect the sorted column names of each dataset."""
    pairs = accepted.select("dataset", F.explode_outer("names")).distinct().collect()
    headers: dict[str, list[str]] = {dataset: [] for dataset in datasets}
    for dataset, name in pairs:
        headers.setdefault(dataset, []).extend([] if name is None else [name])
    return {dataset: sorted(names) for dataset, names in sorted(headers.items())}


def _string_array_literal(values: list[str]) -> Column:
    """Build an array literal from one JSON string, since `F.lit` on a list makes several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")
