"""Message brokers: Kafka and a file-based substitute."""

import re
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.sources.tables import COMMIT_PREFIX, WatchedTable

RECORD_SCHEMA = "key string, value string, position bigint"

# A `FolderBroker` message id holds the batch number in the high bits and the position in this many low bits.
POSITION_BITS = 40

# Size of the position range reserved for each task of a batch when no explicit positions are given.
POSITIONS_PER_TASK = 2**26

TOPIC_NAME = re.compile(r"[A-Za-z0-9._-]+")


def to_broker_records(
    df: DataFrame, topic: Column, line: Column, position: Column | None = None
) -> DataFrame:
    """Build (topic, key, value, position) records with a null key and the newline-terminated line as value.

    `position` orders the records within a batch and defaults to partition order, then row order.
    """
    if position is None:
        row_index = F.monotonically_increasing_id() % POSITIONS_PER_TASK
        position = (
            F.spark_partition_id().cast("bigint") * POSITIONS_PER_TASK + row_index
        )
    records = df.select(
        topic, F.lit(None).cast("string"), F.concat(line, F.lit("\n")), position
    )
    return records.toDF("topic", "key", "value", "position")


class Broker(Protocol):
    def send(self, records: DataFrame, token: str) -> None:
        """Publish a batch from `to_broker_records`. `token` is stable across retries of the batch."""

    def subscribe(self, topic: str) -> DataFrame:
        """Stream the topic from its earliest message as (message_id, sent_at, payload)."""


class FolderBroker:
    """A broker backed by Parquet directories. Each batch is published exactly once, atomically across topics.

    Message ids increase by batch, then by position within the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_bytes_per_batch: int = defaults.BATCH_BYTES,
    ):
        self._spark = spark
        self._log = WatchedTable(spark, path, f"topic string, {RECORD_SCHEMA}")
        self._max_bytes_per_batch = max_bytes_per_batch

    def send(self, records: DataFrame, token: str) -> None:
        self._log.append(
            records, token, lambda df, path: df.write.partitionBy("topic").parquet(path)
        )

    def subscribe(self, topic: str) -> DataFrame:
        if not TOPIC_NAME.fullmatch(topic):
            raise ValueError(f"not a topic name: {topic!r}")
        batch_number_expr = (
            f"regexp_extract(_metadata.file_path, '.*/{COMMIT_PREFIX}([0-9]+)')"
        )
        return (
            self._spark.readStream.schema(RECORD_SCHEMA)
            .option("maxBytesPerTrigger", self._max_bytes_per_batch)
            .parquet(f"{self._log.path}/{COMMIT_PREFIX}*/topic={topic}")
            .selectExpr(
                f"shiftleft(bigint({batch_number_expr}), {POSITION_BITS}) + position AS message_id",
                "_metadata.file_modification_time AS sent_at",
                "value AS payload",
            )
        )

    def contents(self) -> DataFrame:
        """Return all records published so far as (topic, key, value)."""
        if not (commit_paths := self._log.folders()):
            return self._log.read()
        reader = self._spark.read.schema(f"topic string, {RECORD_SCHEMA}").option(
            "basePath", self._log.path
        )
        records = reader.parquet(*commit_paths)
        return records.selectExpr("nvl(topic, '') AS topic", "key", "value")


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Kafka; requires spark-sql-kafka. Delivery is at least once: a crashed batch is resent.

    Order is preserved across batches and within each task, but the tasks of a batch send concurrently.
    """

    spark: SparkSession
    servers: str
    max_messages_per_batch: int = 10_000_000
    options: dict[str, str] = field(default_factory=dict)

    def send(self, records: DataFrame, token: str) -> None:
        records.orderBy("position").drop("position").write.format("kafka").options(
            **self._connection()
        ).save()

    def subscribe(self, topic: str) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self._connection(), subscribe=topic, startingOffsets="earliest")
            .option("maxOffsetsPerTrigger", self.max_messages_per_batch)
            .load()
        )
        return messages_from_kafka(records)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids are unique within a topic and increase within each partition."""
    return records.selectExpr(
        "shiftleft(`offset`, 16) + `partition` AS message_id",
        "`timestamp` AS sent_at",
        "string(value) AS payload",
    )
