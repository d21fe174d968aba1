"""Jobs on the raw index: string-typed documents, one per business and tip, with possible duplicates and conflicts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.functions.geo import (
    km_to_degrees,
    distance_km,
    point_literal,
    is_valid_point,
)
from venuerec.functions.text import parse_decimal, normalize_place_name
from venuerec.jobs.catalog import deduplicate_businesses
from venuerec.jobs.outcome import (
    JobResult,
    failure_count_columns,
    validate_rows,
    report,
)
from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import first_per_group, with_row_number, top_overall
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.inputs import DOCUMENT_FIELDS
from venuerec.sources.tables import Table

# Maps each string field that holds a number to the name of its parsed numeric column.
NUMERIC_COLUMNS = {"stars": "star_value", "latitude": "lat", "longitude": "lon"}
POINT = ("lat", "lon")

RESULT_FIELDS = ("name", "full_address", "categories", "stars", "location")
RESULT_SCHEMA = "rank int, businessId string, " + ", ".join(
    f"{field} string" for field in RESULT_FIELDS
)

# Result documents use this constant key; the destination store assigns the ids.
DOCUMENT_KEY = "key"


def with_validity(documents: DataFrame) -> DataFrame:
    """Add `star_value`, `lat`, `lon` and `is_usable`, which requires an id, numeric stars and valid coordinates."""
    parsed = documents.withColumns(
        {
            numeric_col: parse_decimal(field)
            for field, numeric_col in NUMERIC_COLUMNS.items()
        }
    )
    has_required_fields = F.expr("business_id IS NOT NULL AND star_value IS NOT NULL")
    return parsed.withColumn(
        "is_usable", has_required_fields & is_valid_point(POINT).eqNullSafe(True)
    )


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Return valid documents with their parsed numeric columns and a "latitude,longitude" `location` string."""
    location = F.concat_ws(",", "latitude", "longitude")
    return with_validity(documents).filter("is_usable").withColumn("location", location)


def validate_documents(documents: DataFrame) -> JobResult:
    """Return each document's parsed numeric fields and validation status, with rejection counts per status."""
    checks = {
        "header": F.col("stars") == "stars",
        "no_id": F.isnull("business_id"),
        "bad_stars": F.isnull("star_value"),
        "bad_position": F.isnull("lat") | F.isnull("lon"),
        "out_of_range": ~is_valid_point(POINT),
    }
    validated, failure_statuses = validate_rows(with_validity(documents), checks)
    results = validated.selectExpr(
        "doc_id",
        "status",
        *(
            f"{numeric_col} AS {field}"
            for field, numeric_col in NUMERIC_COLUMNS.items()
        ),
    )
    return report(
        "index validation",
        results,
        **results.agg(*failure_count_columns(failure_statuses)).first().asDict(),
    )


@dataclass(frozen=True)
class Vicinity:
    """A single user's radius query. The category is a case-sensitive substring; an empty one matches all."""

    category: str = ""
    position: tuple[float, float] = defaults.POSITION
    radius_km: float = defaults.RADIUS_KM

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return valid documents that match the category and lie within the radius, with their `distance_km`."""
        if self.category:
            documents = documents.filter(F.col("categories").contains(self.category))
        # A cheap latitude range filter drops most rows before any regex or trigonometry is evaluated.
        latitude = self.position[0]
        lat_delta = km_to_degrees(self.radius_km) * 1.001
        candidates = documents.filter(
            F.col("latitude")
            .try_cast("double")
            .between(latitude - lat_delta, latitude + lat_delta)
        )
        with_distance = filter_valid_documents(candidates).withColumn(
            "distance_km", distance_km(point_literal(self.position), POINT)
        )
        return with_distance.filter(F.col("distance_km") < self.radius_km)


def top_document_per_business(documents: DataFrame) -> DataFrame:
    """Return each business's highest-rated document, breaking ties by smallest id. Expects valid documents."""
    return first_per_group(documents, ["business_id"], [F.desc("star_value"), "doc_id"])


def top_k_businesses(documents: DataFrame, k: int) -> DataFrame:
    """Return the top document for each of the `k` highest-rated businesses, with its `rank`."""
    return top_overall(
        top_document_per_business(documents), [F.desc("star_value"), "business_id"], k
    )


def recommend_nearby(
    documents: DataFrame,
    result_path: str,
    query: Vicinity = Vicinity(),
    k: int = defaults.TOP_K,
) -> JobResult:
    """Overwrite the result table with the top `k` businesses matching the query, even if there are none.

    Returns the stored rows with a `line` column for display.
    """
    result_table = Table(documents.sparkSession, result_path, RESULT_SCHEMA)
    previous_results = result_table.read()
    top_businesses = top_k_businesses(query.documents(documents), k)
    stored, replaced_count, invalid_count = run_concurrently(
        documents.sparkSession,
        lambda: result_table.replace(
            top_businesses.selectExpr(
                "rank", "business_id AS businessId", *RESULT_FIELDS
            )
        ).read(),
        previous_results.count,
        lambda: with_validity(documents)
        .selectExpr("count_if(NOT is_usable)")
        .first()[0],
    )
    line_expr = "trim(concat_ws(' ', name, full_address, stars)) AS line"
    display_rows = stored.selectExpr(
        "rank", "businessId AS business_id", *RESULT_FIELDS, line_expr
    )
    return report(
        "nearby recommendation",
        display_rows,
        unusable_documents=invalid_count,
        replaced_results=replaced_count,
    )


def top_k_from_top_documents(
    documents: DataFrame,
    query: Vicinity = Vicinity(),
    k: int = defaults.TOP_K,
    max_documents: int = defaults.MAX_TOP_DOCUMENTS,
) -> DataFrame:
    """Return the top `k` businesses among the highest-rated documents, with their document counts as `places`.

    Businesses with many tips can use up `max_documents`, leaving fewer than `k` results.
    `recommend_nearby` avoids this by deduplicating before it applies a limit.
    """
    order = [F.desc("star_value"), "business_id"]
    candidates = (
        query.documents(documents)
        .orderBy(*order, "doc_id")
        .limit(max_documents)
        .groupBy("business_id")
        .agg(
            F.expr(
                "min_by(struct(doc_id, name, star_value), struct(-star_value, doc_id)) AS best"
            ),
            F.expr("count(*) AS places"),
        )
        .select("business_id", "best.*", "places")
    )
    return top_overall(candidates, order, k).selectExpr(
        "rank", "business_id", "doc_id", "name", "star_value AS stars", "places"
    )


def build_map_documents(documents: DataFrame) -> DataFrame:
    """Build one result document with a geo point per business, from its highest-rated valid document."""
    top_documents = top_document_per_business(filter_valid_documents(documents))
    return top_documents.select(
        "business_id", F.lit(DOCUMENT_KEY).alias("doc_key"), *RESULT_FIELDS
    )


def aggregate_map_cells(
    documents: DataFrame, zoom_levels: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Compute business count, document count and mean stars per map cell. Zoom levels are in cells per degree.

    Each business is assigned to a cell by the coordinates of its latest valid document.
    """
    return (
        filter_valid_documents(documents)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("documents"),
            *(
                F.max_by(name, "doc_id").alias(name)
                for name in NUMERIC_COLUMNS.values()
            ),
        )
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(lat * cells_per_degree)) AS cell_y"),
            F.expr("int(floor(lon * cells_per_degree)) AS cell_x"),
        )
        .agg(
            F.count("*").alias("businesses"),
            F.sum("documents").alias("documents"),
            F.avg("star_value").alias("mean_stars"),
        )
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by content, keeping the smallest `doc_id` and the total number of `copies`."""
    copies = (
        F.coalesce("copies", F.lit(1)) if "copies" in documents.columns else F.lit(1)
    )
    return (
        documents.groupBy(*DOCUMENT_FIELDS)
        .agg(F.min("doc_id").alias("doc_id"), F.sum(copies).alias("copies"))
        .select("doc_id", *DOCUMENT_FIELDS, "copies")
    )


def reconcile(documents: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compare each business's latest document with the business catalog."""
    documents_with_id = documents.filter("business_id IS NOT NULL").select(
        "business_id", "doc_id", "name", "stars"
    )
    indexed = first_per_group(
        documents_with_id, ["business_id"], [F.desc("doc_id")]
    ).select(
        "business_id",
        "doc_id",
        F.col("name").alias("indexed_name"),
        parse_decimal("stars").alias("indexed_stars"),
    )
    catalog = deduplicate_businesses(
        businesses,
        "name",
        F.col("stars").alias("listed_stars"),
        F.lit(True).alias("is_listed"),
    )
    status_expr = """CASE
        WHEN doc_id IS NULL THEN 'not_indexed'
        WHEN is_listed IS NULL THEN 'not_listed'
        WHEN indexed_name <=> name AND indexed_stars <=> listed_stars THEN 'same'
        ELSE 'differs'
    END"""
    return indexed.join(catalog, "business_id", "full").selectExpr(
        "business_id",
        f"{status_expr} AS status",
        "doc_id",
        "indexed_stars",
        "listed_stars",
    )


def find_heavy_hitters(documents: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Find businesses with roughly `min_share` or more of a city's documents, using one sketch per city.

    The sketch is sized for an error below a tenth of `min_share`: every business at or above the
    threshold is reported, and none below 80% of it.
    """
    cutoff = 0.9 * min_share
    frequent_items_expr = f"approx_top_k(business_id, {int(2 / min_share)}, {int(50 / min_share)}) AS frequent"
    return (
        documents.filter("business_id IS NOT NULL")
        .groupBy(normalize_place_name("city").alias("city"))
        .agg(F.count("*").alias("city_docs"), F.expr(frequent_items_expr))
        .selectExpr("city", "inline(frequent) AS (business_id, docs)", "city_docs")
        .filter(F.col("docs") >= F.col("city_docs") * cutoff)
        .select("city", "business_id", "city_docs", "docs")
    )


def with_storage_order(documents: DataFrame) -> DataFrame:
    """Add a 1-based `position` in `doc_id` order and a `newest` flag for each business's latest document."""
    latest_ids = documents.groupBy("business_id").agg(F.max("doc_id").alias("last_id"))
    numbered = lookup_join(
        with_row_number(documents, [], ["doc_id"], "position"),
        latest_ids,
        ["business_id"],
        "left",
        documents,
    )
    return numbered.withColumn(
        "newest", F.col("doc_id").eqNullSafe(F.col("last_id"))
    ).drop("last_id")
