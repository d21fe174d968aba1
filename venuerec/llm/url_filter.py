"""URL filtering against allow/block lists of any size, using a Bloom filter followed by an exact join.

The canonical form of a URL is its lowercased host followed by its path. A URL's lookup keys are its own
canonical form and those of its parent domains and path prefixes. The Bloom filter rejects most keys; only
candidate matches reach the join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from venuerec.llm.corpus import ascii_lower, unique_column_name
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize, materialize_with_metrics
from venuerec.runtime.sizing import fits_broadcast

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Key prefix for exact-match rules. This character cannot occur in a host or path.
EXACT_MATCH_PREFIX = "?"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Match each row's `url` against `rules`, adding `host`, `path`, the matched `rule` and its `verdict`.

    `rules` has columns (host, path, verdict) and optionally `exact`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path; an exact rule requires the same host and path. The longest
    rule takes precedence; ties prefer exact rules, then 'block' over 'allow'. If no rule matches, `rule` is null
    and the verdict is `default`. A URL that is null or lacks '://' has an empty host and path and matches no
    rule. Rules without a host or verdict are ignored, and a null path is treated as empty. Every row is
    evaluated independently, including duplicates.
    """
    normalized_rules, metrics = materialize_with_metrics(
        _normalize_rules(rules),
        "entries",
        depths=F.expr("collect_set(if(exact, NULL, depth))"),
        lengths=F.expr("collect_set(if(exact, NULL, path_length))"),
    )
    probe_bloom_filter = build_bloom_filter(
        normalized_rules.select("key"), max_filter_bytes
    )
    hits_col = unique_column_name(pages, "hits")
    decision_col = unique_column_name(pages, "decision")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    probed = probe_bloom_filter(
        parsed,
        _lookup_keys(sorted(metrics["depths"]), sorted(metrics["lengths"])),
        hits_col,
    )

    # Resolve each distinct set of candidate keys once, so a high-volume host collapses to one row in this join.
    decisions = materialize(
        probed.select(F.col(hits_col).alias("hits"))
        .distinct()
        .withColumn("key", F.explode("hits"))
        .join(
            normalized_rules.hint(
                "broadcast" if fits_broadcast(normalized_rules) else "shuffle_hash"
            ),
            "key",
        )
        .groupBy("hits")
        .agg(F.expr("max(struct(length(rule) AS length, exact, verdict, rule))"))
        .toDF(hits_col, decision_col),
        "decisions",
    )
    if fits_broadcast(decisions):
        joined = probed.join(F.broadcast(decisions), hits_col, "left")
    else:
        candidates = lookup_join(
            probed.filter(F.size(hits_col) > 0), decisions, [hits_col], "left"
        )
        joined = candidates.unionByName(
            probed.filter(F.size(hits_col) == 0), allowMissingColumns=True
        )
    verdict = F.coalesce(F.col(decision_col)["verdict"], F.lit(default))
    return joined.withColumns(
        {"rule": F.col(decision_col)["rule"], "verdict": verdict}
    ).drop(hits_col, decision_col)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_exact = (
        F.coalesce("exact", F.lit(False)) if "exact" in rules.columns else F.lit(False)
    )
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .select(
            F.concat(
                F.when(is_exact, EXACT_MATCH_PREFIX).otherwise(""), host, path
            ).alias("key"),
            F.concat(host, path).alias("rule"),
            is_exact.alias("exact"),
            "verdict",
            F.size(F.split(host, r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
        )
        .distinct()
    )


def _lookup_keys(domain_depths: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's lookup keys for the domain label counts and path lengths that occur in the rules."""
    host, path = F.col("host"), F.col("path")

    def build_prefix_keys(depth: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -depth)
        return F.transform(
            F.lit(path_lengths).cast("array<int>"),
            lambda length: F.concat(domain, F.left(path, length)),
        )

    prefix_keys = F.flatten(
        F.transform(F.lit(domain_depths).cast("array<int>"), build_prefix_keys)
    )
    return F.array_union(
        prefix_keys, F.array(F.concat(F.lit(EXACT_MATCH_PREFIX), host, path))
    )
