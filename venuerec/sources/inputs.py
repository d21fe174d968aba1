"""Input table schemas and loaders."""

from pyspark.sql import DataFrame, SparkSession

# The eleven fields of a merged business-and-tip document, in file order.
DOCUMENT_FIELDS = (
    "business_id",
    "city",
    "stars",
    "categories",
    "name",
    "review_count",
    "state",
    "full_address",
    "latitude",
    "longitude",
    "text",
)
DOCUMENT_SCHEMA = ", ".join(f"{field} string" for field in DOCUMENT_FIELDS)

SCHEMAS = {
    "businesses": (
        "business_id string, name string, city string, state string, categories string, stars double, "
        "review_count int, full_address string, latitude double, longitude double"
    ),
    "reviews": "review_id bigint, user_id string, business_id string, stars int, review_date date",
    "tips": "business_id string, text string, user_id string, tip_date date",
    "search_requests": (
        "request_id bigint, user_id string, food string, city string, state string, requested_at timestamp"
    ),
    "nearby_requests": (
        "request_id bigint, user_id string, ulat double, ulon double, category string, requested_at timestamp"
    ),
    "index_docs": f"doc_id bigint, {DOCUMENT_SCHEMA}",
    "topic_messages": "message_id bigint, sent_at timestamp, payload string",
    "dump_lines": "line_id bigint, dataset string, line string",
    "csv_records": "record_id bigint, dataset string, line string",
    "rating_lines": "line_id bigint, dataset string, line string",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def load_dataset(
    spark: SparkSession, data_dir: str, name: str, dataset: str
) -> DataFrame:
    """Load the lines of one dataset from an input table that contains several."""
    lines = load(spark, data_dir, name)
    return lines.filter(lines["dataset"] == dataset)


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]
