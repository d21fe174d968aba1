"""Rate-limited producer that publishes lines from files to message topics in order.

Each run rereads the source and spools new lines into numbered batches. The stream then sends spooled
batch n as micro-batch n, so a restart at any point does not lose, duplicate or reorder lines.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuerec.operators.ranking import with_row_number
from venuerec.runtime.folders import Folder
from venuerec.runtime.scratch import scratch_scope
from venuerec.runtime.threads import run_concurrently
from venuerec.sources.tables import COMMIT_PREFIX, WatchedTable
from venuerec.sources.text_files import read_lines
from venuerec.sources.topics import Broker, to_broker_records
from venuerec.streaming.runner import Batch, Schedule


def publish_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    broker: Broker,
    lines_per_batch: int,
    schedule: Schedule,
    delivery: str = "",
) -> StreamingQuery:
    """Publish text files, given as {topic: path}."""
    return publish_lines(
        read_lines(spark, paths), broker, lines_per_batch, schedule, delivery
    )


def publish_lines(
    lines: DataFrame,
    broker: Broker,
    lines_per_batch: int,
    schedule: Schedule,
    delivery: str = "",
) -> StreamingQuery:
    """Publish each non-null line of (line_id, dataset, line), unparsed, to the topic named by its dataset.

    Messages have no key and end in a newline. At most `lines_per_batch` are sent per trigger interval.
    When resuming from a checkpoint, only newly appended lines are sent. A dataset is republished in full
    if its earlier lines have changed, and a new `delivery` name republishes all datasets.
    """
    if lines_per_batch < 1:
        raise ValueError("the rate limit must allow at least one line per batch")
    spool = _Spool(lines.sparkSession, f"{schedule.progress_path}/spool")
    with scratch_scope(lines.sparkSession):
        non_null_lines = lines.filter("line IS NOT NULL").select(
            "line_id", "dataset", "line"
        )
        spool.add_new(
            with_row_number(non_null_lines, ["dataset"], ["line_id"], "line_no"),
            lines_per_batch,
            delivery,
        )

    def send_batch(batch: Batch) -> None:
        broker.send(
            to_broker_records(
                spool.batch(batch.number), *map(F.col, ("dataset", "line", "position"))
            ),
            batch.token,
        )

    return schedule.start(spool.tickets(), send_batch)


class _Spool:
    """Staging table. Each commit holds `lines` partitioned by batch, one trigger file per batch, and a manifest.

    The manifest records the number of batches spooled so far and each topic's source line count and digest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = WatchedTable(spark, path)
        self._commits = f"{self._table.path}/{COMMIT_PREFIX}*"

    def add_new(self, lines: DataFrame, lines_per_batch: int, delivery: str) -> None:
        manifest = self._manifest()
        line_hash = F.xxhash64(F.lit(delivery), "line_no", "line")
        prefix_line_hash = F.when(
            F.col("line_no") <= _lookup_by_dataset(manifest["counts"]), line_hash
        )
        dataset_stats = lines.groupBy("dataset").agg(
            F.count("*"), F.bit_xor(line_hash), F.bit_xor(prefix_line_hash)
        )

        skip_counts, offsets, num_new_lines = {}, {}, 0
        for name, count, digest, prefix_digest in sorted(dataset_stats.collect()):
            skip_counts[name] = (
                manifest["counts"].get(name, 0)
                if manifest["digests"].get(name) == prefix_digest
                else 0
            )
            offsets[name], num_new_lines = (
                num_new_lines - skip_counts[name] - 1,
                num_new_lines + count - skip_counts[name],
            )
            manifest["counts"][name], manifest["digests"][name] = count, digest
        if not num_new_lines:
            return

        start_batch = manifest["batches"]
        end_batch = manifest["batches"] + math.ceil(num_new_lines / lines_per_batch)
        batch_ids = self._spark.range(
            start_batch, end_batch, numPartitions=1
        ).selectExpr("string(id)")

        def write_commit(df: DataFrame, path: str) -> None:
            Folder(self._spark, path).write_text(
                "manifest", json.dumps(manifest | {"batches": end_batch})
            )
            run_concurrently(
                self._spark,
                lambda: df.write.partitionBy("batch").parquet(f"{path}/lines"),
                lambda: batch_ids.write.option("maxRecordsPerFile", 1).text(
                    f"{path}/tickets"
                ),
            )

        batched_lines = (
            lines.filter(F.col("line_no") > _lookup_by_dataset(skip_counts))
            .select(
                "dataset",
                "line",
                (F.col("line_no") + _lookup_by_dataset(offsets)).alias("position"),
            )
            .withColumn(
                "batch", F.expr(f"{start_batch} + position div {lines_per_batch:d}")
            )
        )
        self._table.append(batched_lines, write=write_commit)

    def tickets(self) -> DataFrame:
        """Return a stream that triggers one micro-batch per spooled batch."""
        return self._spark.readStream.option("maxFilesPerTrigger", 1).text(
            f"{self._commits}/tickets"
        )

    def batch(self, batch_number: int) -> DataFrame:
        reader = self._spark.read.schema("dataset string, line string, position bigint")
        return reader.parquet(f"{self._commits}/lines/batch={batch_number}")

    def _manifest(self) -> dict:
        if commit_paths := self._table.folders():
            return json.loads(
                Folder(self._spark, commit_paths[-1]).read_text("manifest")
            )
        return {"batches": 0, "counts": {}, "digests": {}}


def _lookup_by_dataset(values_by_dataset: Mapping[str, int]) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(values_by_dataset)), "map<string, bigint>"),
        "dataset",
    )
