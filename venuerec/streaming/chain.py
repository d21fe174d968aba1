"""End-to-end streaming pipeline: JSON dumps, flat CSV, merged CSV, JSON lines, topic, raw index, nearby result."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.text import DECIMAL, matches_fully
from venuerec.jobs.dumps import flatten_to_csv, with_leaves
from venuerec.jobs.index import NUMERIC_COLUMNS, Vicinity
from venuerec.jobs.merge import (
    BUSINESS_DETAIL_COLUMNS,
    convert_merged_records,
    write_json_lines,
    write_merged_csv,
)
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import top_overall
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import materialize_unless_scan
from venuerec.sources.connectors import Connector
from venuerec.sources.csv_files import read_well_formed_csv
from venuerec.sources.inputs import DOCUMENT_FIELDS
from venuerec.sources.tables import Table, overwrite_table
from venuerec.sources.text_files import read_lines
from venuerec.sources.topics import FolderBroker
from venuerec.streaming.ingest import RawIndex, ingest
from venuerec.streaming.publish import publish_files
from venuerec.streaming.runner import Schedule

TOPIC = "documents"

# About `defaults.BATCH_BYTES` of documents.
LINES_PER_BATCH = 5_000_000


@dataclass(frozen=True)
class IngestPipeline:
    """Publishes JSON lines to a topic and ingests them into the raw index, storing its state under `path`.

    Document ids increase in line order, regardless of the rate limit or any restarts.
    """

    spark: SparkSession
    path: str
    lines_per_batch: int = LINES_PER_BATCH

    def run(self, json_path: str, delivery: str = "") -> DataFrame:
        """Publish and ingest any unsent lines, and return the full index."""
        broker = FolderBroker(self.spark, f"{self.path}/topics")
        index = RawIndex(self.spark, f"{self.path}/index")
        publish_schedule, ingest_schedule = (
            Schedule.backlog(f"{self.path}/progress/{stage}")
            for stage in ("publish", "ingest")
        )
        topic_paths = {TOPIC: json_path}
        publish_files(
            self.spark,
            topic_paths,
            broker,
            self.lines_per_batch,
            publish_schedule,
            delivery,
        ).awaitTermination()
        ingest(broker.subscribe(TOPIC), index, ingest_schedule).awaitTermination()
        return index.documents.read()

    def run_on_merged(self, records: DataFrame) -> DataFrame:
        """Like `run`, but for the (record_id, line) rows of a merged CSV that may have grown since the last run."""
        convert_merged_records(
            records, f"{self.path}/json", f"{self.path}/rejected_records"
        )
        return self.run(f"{self.path}/json")


@dataclass(frozen=True)
class StreamingPipeline:
    """Runs each delivery of dumps through all stages, each reading the previous stage's output under `path`.

    If the input lines differ from the previous run's, they count as a new delivery and all their documents are
    appended to the index. Rerunning with the same lines is idempotent and resumes any interrupted work.
    """

    spark: SparkSession
    path: str
    vicinity: Vicinity = Vicinity()
    k: int = defaults.TOP_K
    lines_per_batch: int = LINES_PER_BATCH

    def read_dumps(self, business_path: str, tip_path: str) -> DataFrame:
        return read_lines(self.spark, {"business": business_path, "tip": tip_path})

    def run(self, lines: DataFrame) -> DataFrame:
        """Process the 'business' and 'tip' rows of (line_id, dataset, line), then write and return the result."""
        documents = self._deliver(
            lines, lambda dumps: _expand_scientific_notation(_parse_and_validate(dumps))
        )
        return overwrite_table(self._best_nearby(documents), f"{self.path}/result")

    def refresh_dashboard(self, lines: DataFrame, dashboard: Connector) -> DataFrame:
        """Ingest the lines without reformatting numbers, and overwrite the dashboard with the top nearby businesses.

        Return the updated dashboard rows: (rank, business_id, stars, documents, index_size).
        """
        documents = self._deliver(lines, _parse_and_validate)
        nearby = (
            self.vicinity.documents(documents)
            .groupBy("business_id")
            .agg(F.max("star_value").alias("stars"))
        )
        top_k = materialize(
            top_overall(nearby, [F.desc("stars"), "business_id"], self.k), "best"
        )
        grouped = lookup_join(
            documents.select("business_id"), top_k, ["business_id"]
        ).groupBy("rank", *nearby.columns)
        index_size = F.lit(documents.count()).cast("bigint")
        summary = grouped.agg(
            F.count("*").alias("documents"), index_size.alias("index_size")
        )
        dashboard.replace(summary)
        return dashboard.read(self.spark, summary.schema)

    def _deliver(
        self, lines: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Ingest the dumps and return the updated index. Each stage is written once per delivery."""
        dumps = materialize_unless_scan(lines.filter("dataset IN ('business', 'tip')"))
        merged_table, json_table = (
            Table(self.spark, f"{self.path}/{stage}") for stage in ("merged", "json")
        )
        delivery = _resolve_delivery_name(dumps, merged_table.last_token())
        if not merged_table.has(delivery):
            flat = flatten_to_csv(
                parse(dumps), f"{self.path}/flat", f"{self.path}/rejected_lines"
            )
            businesses = flat.read(
                "business", ["business_id", *BUSINESS_DETAIL_COLUMNS]
            )
            write_merged_csv(
                businesses,
                flat.read("tip", ["business_id", "text"]),
                merged_table.path,
                token=delivery,
            )
        write_json_lines(
            read_well_formed_csv(self.spark, merged_table.path, DOCUMENT_FIELDS),
            json_table.path,
            delivery,
        )
        return IngestPipeline(self.spark, self.path, self.lines_per_batch).run(
            json_table.path, delivery
        )

    def _best_nearby(self, documents: DataFrame) -> DataFrame:
        # Numeric validation is stricter for dumps than for the index: leading and trailing spaces are rejected.
        for field in NUMERIC_COLUMNS:
            documents = documents.filter(matches_fully(field, DECIMAL))
        businesses = (
            self.vicinity.documents(documents)
            .groupBy("business_id")
            .agg(
                F.min("name").alias("name"),
                F.max("star_value").alias("stars"),
                F.count_distinct("text").alias("tip_texts"),
            )
        )
        return top_overall(businesses, [F.desc("stars"), "business_id"], self.k).select(
            "rank", *businesses.columns
        )


def _resolve_delivery_name(dumps: DataFrame, previous_name: str | None) -> str:
    """Return the previous delivery name if the lines are unchanged (ignoring order), otherwise a new name."""
    digest = (
        dumps.agg(F.sum(F.xxhash64("dataset", "line").cast("decimal(38)"))).first()[0]
        or 0
    )
    return (
        previous_name
        if previous_name and previous_name.endswith(f".{digest}")
        else f"{uuid.uuid4().hex}.{digest}"
    )


def _parse_and_validate(dumps: DataFrame) -> DataFrame:
    """Parse lines into JSON leaves and reject lines without a string id, since CSV does not preserve JSON types."""

    def is_valid_business_id(leaf: Column) -> Column:
        return (
            (leaf["name"] == "business_id")
            & (leaf["kind"] == "string")
            & (leaf["text"] != "")
        )

    return with_leaves(dumps).withColumn(
        "leaves", F.when(F.exists("leaves", is_valid_business_id), F.col("leaves"))
    )


def _expand_scientific_notation(parsed: DataFrame) -> DataFrame:
    """Convert stars and coordinates that are JSON numbers in scientific notation to fixed-point notation."""

    def to_fixed_point(leaf: Column) -> Column:
        has_exponent = (
            (leaf["kind"] == "number")
            & leaf["name"].isin(*NUMERIC_COLUMNS)
            & leaf["text"].rlike("[eE]")
        )
        expanded = leaf.withField(
            "text", F.format_string("%.25f", leaf["text"].cast("double"))
        )
        return F.when(has_exponent, expanded).otherwise(leaf)

    return parsed.withColumn("leaves", F.transform("leaves", to_fixed_point))
