"""Shuffle a corpus into shards using a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second shuffles
each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly random permutation
of all rows, which is split into shards of equal row count.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuerec.llm.batches import rebatch_by_key
from venuerec.llm.corpus import explode_copies, row_key
from venuerec.llm.findings import split_by_bloom_filter
from venuerec.operators.ranking import with_running_aggregate
from venuerec.runtime.scratch import materialize_with_metrics

BUCKET_BYTES = 16 * 1024 * 1024
TASK_BYTES = 64 * 1024 * 1024

# Lets a small corpus use many cores, without making the order depend on the cluster.
MIN_BUCKETS = 256

# Per-row memory overhead, excluding the column values.
ROW_OVERHEAD_BYTES = 128


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to the Parquet partitions `shard=0`, `shard=1`, ... under a new `path`.

    Returns the written rows with their `shard` and `slot`, a contiguous zero-based index within the shard.
    Shard row counts differ by at most one, and reading a shard's files in name order yields slot order. The
    order depends only on the rows and the arguments. Every row is preserved regardless of nulls or length,
    and duplicate rows are shuffled independently. Empty input produces no shard directories.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    rows = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    column_bytes = [
        F.coalesce(F.octet_length(rows["row"][name].cast("string")), F.lit(0))
        for name in docs.columns
    ]
    row_bytes = sum(column_bytes, F.lit(ROW_OVERHEAD_BYTES).cast("bigint"))
    key_stats, metrics = materialize_with_metrics(
        rows.groupBy("key").agg(
            F.count("*").alias("copies"), F.max(row_bytes).alias("bytes")
        ),
        "census",
        count=F.expr("nvl(sum(copies), 0)"),
        bytes=F.expr("nvl(sum(copies * bytes), 0)"),
        most_copies=F.expr("nvl(max(copies), 1)"),
    )
    num_buckets = max(MIN_BUCKETS, math.ceil(metrics["bytes"] / bucket_bytes))
    num_partitions = min(
        num_buckets,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(metrics["bytes"] / TASK_BYTES),
        ),
    )
    assign_buckets = partial(
        _assign_random_buckets,
        seed=seed,
        buckets=num_buckets,
        most_copies=metrics["most_copies"],
    )

    # Duplicate rows have the same hash, so count them first and salt the hash with the copy index.
    # The remaining rows bypass that aggregation and are shuffled only once.
    rows = rows.withColumn("copies", F.lit(1).cast("bigint"))
    if metrics["most_copies"] > 1:
        duplicate_candidates, unique_rows = split_by_bloom_filter(
            rows, key_stats.filter("copies > 1"), "key"
        )
        deduplicated = duplicate_candidates.groupBy("key").agg(
            F.first("row").alias("row"), F.count("*").alias("copies")
        )
        bucketed = assign_buckets(deduplicated).unionByName(
            assign_buckets(unique_rows, most_copies=1)
        )
    else:
        bucketed = assign_buckets(rows)
    # Prepend a header row to each bucket with the bucket's end offset in the global order.
    headers = with_running_aggregate(
        assign_buckets(key_stats).groupBy("bucket").count(),
        "bucket",
        F.sum,
        F.col("count"),
        "end",
    ).drop("count")
    sharded = (
        bucketed.unionByName(headers, allowMissingColumns=True)
        .repartitionById(
            num_partitions, F.expr(f"int(bucket * {num_partitions} div {num_buckets})")
        )
        .sortWithinPartitions("bucket", F.asc_nulls_first("draw"), "key")
        .select("bucket", "end", "row")
        .mapInArrow(
            partial(_shuffle_buckets, seed=seed, total=metrics["count"], shards=shards),
            StructType([rows.schema["row"]])
            .toNullable()
            .add("shard", "integer")
            .add("slot", "long"),
        )
        .select("row.*", "shard", "slot")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return spark.read.schema(sharded.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_random_buckets(
    rows: DataFrame, seed: int, buckets: int, most_copies: int
) -> DataFrame:
    """Explode each row into `copies` rows, each with a seeded hash `draw` and the `bucket` derived from it."""
    shuffle_key = F.xxhash64(F.lit(seed), "key", "copy")
    return explode_copies(rows, most_copies, buckets).withColumns(
        {"draw": shuffle_key, "bucket": F.pmod(shuffle_key, F.lit(buckets))}
    )


def _shuffle_buckets(
    batches: Iterator[pa.RecordBatch], seed: int, total: int, shards: int
) -> Iterator[pa.RecordBatch]:
    shard_starts = np.array([-(-shard * total // shards) for shard in range(shards)])
    for bucket in rebatch_by_key(batches, "bucket"):
        bucket_id = bucket["bucket"][0].as_py()
        end_offset = bucket["end"][0].as_py()
        rows = bucket["row"][1:]
        permutation = fisher_yates(
            len(rows), np.random.default_rng([seed % 2**64, bucket_id])
        )
        positions = np.arange(end_offset - len(rows), end_offset)
        shard = np.searchsorted(shard_starts, positions, "right") - 1
        yield pa.record_batch(
            {
                "row": rows.take(permutation),
                "shard": shard.astype(np.int32),
                "slot": positions - shard_starts[shard],
            }
        )
