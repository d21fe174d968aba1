"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Stage outputs
are materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from venuerec.llm.corpus import load
from venuerec.llm.decontamination import drop_contaminated
from venuerec.llm.language_id import drop_unidentified, train_dictionaries
from venuerec.llm.mixing import assign_cyclic_weights, mix_sources
from venuerec.llm.queries import SHARDS
from venuerec.llm.sharding import write_shards
from venuerec.llm.simhash import drop_near_duplicates
from venuerec.runtime.scratch import materialize, scratch_path
from venuerec.runtime.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a labelled language.

    Language dictionaries are trained on the input's `lang` column; if no row is labelled, all are dropped.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 for up to three epochs, dropping documents with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into equal-sized shards, adding `shard` and `slot`. Duplicates are shuffled independently."""
    return write_shards(docs, scratch_path(spark, "shards"), SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the sharded rows, backed by scratch storage."""
    *_, mixed_df = _run_stages_before_sharding(spark, sf_dir).values()
    return shard(spark, mixed_df, sf_dir)


def export(
    spark: SparkSession, sf_dir: str, path: str, shards: int = SHARDS
) -> dict[str, int]:
    """Like `run`, but write the shards to the new directory `path`. Return the input and per-stage row counts."""
    stage_outputs = _run_stages_before_sharding(spark, sf_dir)
    *_, mixed_df = stage_outputs.values()
    stage_outputs["sharding"] = write_shards(mixed_df, path, shards)
    return {name: df.count() for name, df in stage_outputs.items()}


def _run_stages_before_sharding(
    spark: SparkSession, sf_dir: str
) -> dict[str, DataFrame]:
    """Return the input and the materialized output of each stage except sharding, which writes its own output."""
    docs = load(spark, sf_dir, "documents")
    stage_outputs = {"documents": docs}
    for name, stage in STAGES[:-1]:
        stage_outputs[name] = docs = materialize(stage(spark, docs, sf_dir), name)
    return stage_outputs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument("--shards", type=int, default=SHARDS)
    args = parser.parse_args()
    for name, row_count in export(
        get_session(), args.input, args.output, args.shards
    ).items():
        print(f"{name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
