"""Join incoming tips with their businesses, as a streaming alternative to the batch merge job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuerec.jobs.catalog import deduplicate_businesses
from venuerec.jobs.merge import BUSINESS_DETAIL_COLUMNS
from venuerec.operators.joins import lookup_join, prefilter_by_keys
from venuerec.sources.inputs import SCHEMAS
from venuerec.sources.messages import encode_document
from venuerec.sources.tables import Table, materialize_clustered
from venuerec.sources.topics import Broker, to_broker_records
from venuerec.streaming.runner import Batch, Schedule


class TipEnricher:
    """Stores every tip enriched with business details, and also writes unmatched tips to a separate table."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['businesses']}, text string, user_id string, tip_date date, matched boolean"
        self.enriched = Table(spark, f"{path}/enriched", schema)
        self.unmatched = Table(spark, f"{path}/unmatched", SCHEMAS["tips"])

    def follow(
        self,
        tips_df: DataFrame,
        businesses_df: DataFrame,
        broker: Broker,
        topic: str,
        schedule: Schedule,
    ) -> StreamingQuery:
        """Enrich the stream of tips and publish matched tips as documents that the ingest job can read."""
        business_details_df = materialize_clustered(
            deduplicate_businesses(
                businesses_df, *BUSINESS_DETAIL_COLUMNS, F.lit(True).alias("matched")
            ),
            "business_id",
        )

        def enrich_batch(batch: Batch) -> None:
            batch_businesses_df = prefilter_by_keys(
                business_details_df, batch.rows, ["business_id"]
            )
            joined_df = lookup_join(
                batch.rows, batch_businesses_df, ["business_id"], "left"
            ).fillna(False, "matched")
            enriched_df = self.enriched.append(joined_df, batch.token).read_commit(
                batch.token
            )
            broker.send(
                to_broker_records(
                    enriched_df.filter("matched"), F.lit(topic), encode_document()
                ),
                batch.token,
            )
            self.unmatched.append(
                enriched_df.filter("NOT matched").select(*tips_df.columns), batch.token
            )

        return schedule.start(tips_df, enrich_batch)
