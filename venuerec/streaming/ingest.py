"""Consumer that ingests a stream of (message_id, sent_at, payload) messages into the raw index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuerec import defaults
from venuerec.jobs.index import Vicinity, top_k_businesses, deduplicate_documents
from venuerec.runtime.scratch import cached
from venuerec.sources.inputs import DOCUMENT_FIELDS, SCHEMAS
from venuerec.sources.messages import decode_messages
from venuerec.sources.tables import Table
from venuerec.streaming.runner import Batch, Schedule

QUARANTINE_SCHEMA = f"{SCHEMAS['topic_messages']}, reason string"
NEARBY_SCHEMA = "rank int, business_id string, doc_id bigint, name string, stars double, location string"

# Number of salt buckets, which caps how many duplicates of a document reach the final deduplication task.
COPY_SALTS = 1024


class RawIndex:
    """Tables of ingested documents and quarantined messages. A message's id becomes its `doc_id`."""

    def __init__(self, spark: SparkSession, path: str):
        self.documents = Table(
            spark, f"{path}/documents", f"{SCHEMAS['index_docs']}, copies bigint"
        )
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def add(self, batch: Batch) -> None:
        """Append a batch from `decode_messages`. Replaying a batch is a no-op."""
        with cached(batch.rows) as decoded:
            accepted = decoded.filter("reason IS NULL").selectExpr(
                "message_id AS doc_id", *DOCUMENT_FIELDS
            )
            self.documents.append(accepted, batch.token)
            self.quarantine.append(_select_rejected(decoded), batch.token)

    def compact(self) -> DataFrame:
        """Deduplicate and rewrite the documents. Ingestion must be stopped; readers are unaffected."""
        return self.documents.replace(
            deduplicate_documents(self.documents.read())
        ).read()


def _decode_with_quarantine_payload(messages: DataFrame) -> DataFrame:
    """Decode messages, retaining the payload only for those that will be quarantined."""
    return decode_messages(messages).withColumn(
        "payload", F.expr("if(reason IS NULL, NULL, payload)")
    )


def _select_rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL").select(
        "message_id", "sent_at", "payload", "reason"
    )


def ingest(messages: DataFrame, index: RawIndex, schedule: Schedule) -> StreamingQuery:
    """Append valid messages to the index as documents and quarantine the rest."""
    return schedule.start(_decode_with_quarantine_payload(messages), index.add)


def quarantine_undecodable(
    messages: DataFrame, index: RawIndex, schedule: Schedule
) -> StreamingQuery:
    """Write only to the quarantine table, to audit a topic without indexing it."""
    rejected = _select_rejected(decode_messages(messages))
    return schedule.start(
        rejected, lambda batch: index.quarantine.append(batch.rows, batch.token)
    )


def ingest_distinct(
    messages: DataFrame, index: RawIndex, schedule: Schedule
) -> StreamingQuery:
    """Like `ingest`, but deduplicate documents across the stream's entire history.

    Spark's state store holds a digest per document. A first pass deduplicates on salted digests, so
    that a heavily duplicated document does not skew a single task.
    """
    content = F.when(F.isnull("reason"), F.to_json(F.array(*DOCUMENT_FIELDS)))
    digest = F.unhex(
        F.sha2(F.coalesce(content, F.col("message_id").cast("string")), 256)
    )
    salt = F.pmod(F.xxhash64("message_id"), F.lit(COPY_SALTS))
    salted = _decode_with_quarantine_payload(messages).withColumns(
        {"digest": digest, "salt": salt}
    )
    deduplicated = (
        salted.dropDuplicates(["digest", "salt"])
        .drop("salt")
        .dropDuplicates(["digest"])
    )

    def process_batch(batch: Batch) -> None:
        if index.quarantine.has(batch.token):
            # The batch is already written, but Spark only commits its state if it is evaluated.
            batch.rows.write.format("noop").mode("append").save()
        index.add(batch)

    return schedule.start(deduplicated, process_batch)


def ingest_and_refresh_nearby(
    messages: DataFrame,
    index: RawIndex,
    result_path: str,
    schedule: Schedule,
    nearby_query: Vicinity = Vicinity(),
    k: int = defaults.TOP_K,
) -> StreamingQuery:
    """Ingest messages and overwrite the result table with the top `k` nearby businesses after each batch.

    A business's top document can only improve, so the ranking is computed incrementally from the previous
    result and the batch. The full index is scanned only when there is no previous result.
    """
    results = nearby_results_table(messages.sparkSession, result_path)
    columns = ["business_id", "doc_id", "name", "star_value", "location"]

    def process_batch(batch: Batch) -> None:
        index.add(batch)
        documents = (
            index.documents.read_commit(batch.token)
            if results.folders()
            else index.documents.read()
        )
        candidates = (
            nearby_query.documents(documents)
            .select(*columns)
            .union(results.read().drop("rank"))
        )
        top_k = top_k_businesses(candidates, k).select("rank", *columns)
        results.replace(top_k.withColumnRenamed("star_value", "stars"), batch.token)

    return schedule.start(_decode_with_quarantine_payload(messages), process_batch)


def nearby_results_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, NEARBY_SCHEMA)
