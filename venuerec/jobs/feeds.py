"""Export restaurant documents as one independently publishable JSON-lines feed per city."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.functions.text import normalize_place_name
from venuerec.jobs.catalog import is_restaurant
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import task_count
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.inputs import DOCUMENT_FIELDS
from venuerec.sources.messages import WIRE_SCHEMA, encode_document
from venuerec.sources.tables import Table
from venuerec.sources.text_files import read_lines_with_file_info

CITY_KEYS = ("feed_state", "feed_city")


@dataclass(frozen=True)
class CityFeeds:
    """Feeds stored under `root`. Each `lines/feed=<name>` partition holds one city's documents in file name order."""

    spark: SparkSession
    root: str

    def towns(self) -> DataFrame:
        """Return one (feed, feed_state, feed_city, path) row per feed."""
        cities = self.spark.read.schema(
            "feed string, feed_state string, feed_city string"
        ).parquet(f"{self.root}/towns")
        return cities.withColumn(
            "path", F.concat(F.lit(f"{self.root}/lines/feed="), "feed")
        )

    def contents(self) -> DataFrame:
        """Return every feed line with its state, city, 1-based `line_no` within the feed and document fields."""
        lines = read_lines_with_file_info(self.spark, {"feeds": f"{self.root}/lines"})
        lines = materialize(
            lines.selectExpr(
                "regexp_extract(file, '.*/feed=([^/]+)') AS feed", "line_id", "line"
            )
        )
        offsets = (
            lines.groupBy("feed")
            .agg(F.min("line_id").alias("first_id"))
            .join(self.towns().drop("path"), "feed")
        )
        return (
            lookup_join(lines, offsets, ["feed"])
            .withColumn("document", F.from_json("line", WIRE_SCHEMA))
            .selectExpr(*CITY_KEYS, "line_id - first_id + 1", "document.*")
            .toDF(*CITY_KEYS, "line_no", *DOCUMENT_FIELDS)
        )


def write_city_feeds(documents: DataFrame, output_path: str) -> CityFeeds:
    """Write restaurant documents to one feed per state and city, sorted by `doc_id`.

    Place names can contain arbitrary text, so each feed directory is named with a slug plus a hash of the full name.
    Large cities are written by multiple tasks. The feeds atomically replace those of any previous run.
    """
    slug = F.left(
        F.regexp_replace(F.concat_ws("-", *CITY_KEYS), "[^a-z0-9]+", "-"), F.lit(40)
    )
    digest = F.left(F.sha2(F.to_json(F.array(*CITY_KEYS)), 256), F.lit(32))
    feed_name = F.concat_ws("_", slug, digest).alias("feed")
    restaurants = documents.filter(is_restaurant())
    keyed = restaurants.withColumns(
        {
            "feed_state": normalize_place_name("state"),
            "feed_city": normalize_place_name("city"),
        }
    )

    def write_feeds(df: DataFrame, root: str) -> None:
        # A task writes one file per feed, however small. Range partitioning by name could send many small cities
        # to one task. Using a hash spreads them across tasks and still splits large cities in `doc_id` order.
        partitioned = df.repartitionByRange(
            task_count(df), F.xxhash64(*CITY_KEYS), "doc_id"
        )
        lines = (
            partitioned.withColumn("feed", feed_name)
            .sortWithinPartitions("feed", "doc_id")
            .select("feed", encode_document())
        )
        run_concurrently(
            df.sparkSession,
            lambda: lines.write.partitionBy("feed").text(f"{root}/lines"),
            lambda: df.select(*CITY_KEYS)
            .distinct()
            .select(feed_name, *CITY_KEYS)
            .write.parquet(f"{root}/towns"),
        )

    (root,) = (
        Table(documents.sparkSession, output_path)
        .replace(keyed, write=write_feeds)
        .folders()
    )
    return CityFeeds(documents.sparkSession, root)
