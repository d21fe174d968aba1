"""Entry points that run each corpus operator with production settings, given `(spark, data_dir)`.

Each query reads full tables and returns one compact, verifiable row per input row or result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.llm.block_max_search import quantize, top_k
from venuerec.llm.corpus import load
from venuerec.llm.decontamination import measure_contamination
from venuerec.llm.language_id import identify_language, train_dictionaries
from venuerec.llm.line_dedup import remove_repeated_lines
from venuerec.llm.mixing import assign_cyclic_weights, mix_sources
from venuerec.llm.positional_index import PositionalIndex
from venuerec.llm.sharding import write_shards
from venuerec.llm.simhash import near_duplicate_groups
from venuerec.llm.substring_dedup import remove_repeated_passages
from venuerec.llm.toxicity import score_toxicity, train_toxicity
from venuerec.llm.url_filter import apply_url_rules
from venuerec.runtime.scratch import scratch_path

SHARDS = 8

# The URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document when sources are weighted 1, 2, 3 round-robin."""
    docs = load(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).report()


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal row count and return each document's shard and slot."""
    sharded_docs = write_shards(
        load(spark, data_dir, "documents"), scratch_path(spark, "shards"), SHARDS
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) + 1 AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = quantize(load(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("id % 100 = 0"), vectors)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched items."""
    index = PositionalIndex.build(
        load(spark, data_dir, "documents"), scratch_path(spark, "index")
    )
    return measure_contamination(index, load(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on two thirds of the documents."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, of=3))
    predictions = identify_language(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL allow/block rules to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(load(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with four fifths of the manual labels."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
