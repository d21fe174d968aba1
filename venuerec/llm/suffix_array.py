"""Generalized suffix array and LCP array construction by distributed prefix doubling.

Each pass ranks the distinct prefixes of one length with a range-partitioned sort, then concatenates the
ranks of adjacent prefixes into sort keys for longer ones (Manber and Myers, 1993). A suffix is excluded
from later passes once its ranked prefix is unique or spans the whole suffix (Dementiev et al., 2008). Keys
are aggregated before sorting, so frequent symbols do not skew the sort.

A symbol that occurs only once cannot be part of a repeat. Its suffix is dropped, and it terminates the
preceding suffixes, which splits each sequence into segments of repeated symbols.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuerec.operators.joins import lookup_join
from venuerec.operators.ranking import with_running_aggregate, with_increasing_id
from venuerec.runtime.scratch import materialize, materialize_with_metrics

# Each pass combines four ranks, doubling the prefix length twice, which halves the number of shuffles.
PREFIX_GROWTH_FACTOR = 4


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of sequences given as (doc, position, symbol) rows. Other columns are passed through.

    Returns one row per suffix, with a `slot` that increases in sort order and `lcp`, the length of the longest
    common prefix with the previous suffix. Ties are broken by doc and position.
    """
    repeated_symbols = materialize(
        symbols.groupBy("symbol").count().filter("count > 1"), "repeated"
    )
    doc_window = Window.partitionBy("doc").orderBy("position")
    suffixes = (
        lookup_join(symbols, _assign_ranks(repeated_symbols, "symbol"), ["symbol"])
        .withColumn("stretch", F.col("position") - F.row_number().over(doc_window))
        .withColumn(
            "end", F.max("position").over(Window.partitionBy("doc", "stretch")) + 1
        )
        .withColumns({"names": F.array("name"), "open": F.expr("end - position > 1")})
        .drop("symbol", "stretch", "name", "count")
    )
    sorted_suffixes = with_increasing_id(
        _with_prefix_ranks(suffixes), ["names", "doc", "position"], "slot"
    )
    return _with_lcp(materialize(sorted_suffixes, "suffixes")).drop("names", "end")


def _assign_ranks(distinct_keys: DataFrame, key: str) -> DataFrame:
    return materialize(with_increasing_id(distinct_keys, [key], "name"), "names")


def _segment_window():
    return Window.partitionBy("doc", "end").orderBy("position")


def _with_prefix_ranks(suffixes: DataFrame) -> DataFrame:
    """Extend `names`, the ranks of the prefixes of length 1, 4, 16, ..., until it determines the suffix order."""
    finished, prefix_length = [], 1
    while True:
        next_ranks = [
            F.lead("names", i * prefix_length).over(_segment_window())
            for i in range(1, PREFIX_GROWTH_FACTOR)
        ]
        key = F.when(F.col("open"), F.array(F.slice("names", -1, 1), *next_ranks))
        is_segment_active = F.max("open").over(Window.partitionBy("doc", "end"))
        keyed, metrics = materialize_with_metrics(
            suffixes.withColumns({"key": key, "busy": is_segment_active}),
            "prefixes",
            open=F.count_if("open"),
        )
        finished.append(keyed.filter("NOT busy").drop("key", "busy", "open"))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, finished)

        prefix_length, unresolved = prefix_length * PREFIX_GROWTH_FACTOR, keyed.filter(
            "open"
        )
        reranked = lookup_join(
            unresolved, _assign_ranks(unresolved.groupBy("key").count(), "key"), ["key"]
        ).withColumns(
            {
                "names": F.expr("array_append(names, name)"),
                "open": F.expr(f"count > 1 AND end - position > {prefix_length}"),
            }
        )
        suffixes = (
            reranked.drop("name", "count")
            .unionByName(keyed.filter("busy AND NOT open"))
            .drop("key", "busy")
        )


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix of each suffix and its predecessor.

    Prefix ranks bound the LCP within a factor of four, and the symbols between the bounds are compared directly.
    Only the first pair in a run of consecutive pairs is compared; the LCP decreases by one for each later pair
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    current_suffix = F.struct("slot", "doc", "position", "end", "names")
    num_equal_ranks = "nvl(size(filter(zip_with(names, other.names, (a, b) -> a = b), same -> same)), 0)"
    max_lcp = "least(end - position, other.end - other.position)"
    pairs = (
        with_running_aggregate(
            suffixes, "slot", F.max, current_suffix, "other", inclusive=False
        )
        .withColumn(
            "sure",
            F.expr(
                f"if({num_equal_ranks} > 0, least({max_lcp}, bigint(pow({PREFIX_GROWTH_FACTOR}, {num_equal_ranks} - 1))), 0)"
            ),
        )
        .withColumn(
            "most",
            F.expr(f"least({max_lcp}, greatest(sure * {PREFIX_GROWTH_FACTOR} - 1, 0))"),
        )
        .withColumn(
            "diagonal",
            F.expr(
                "if(sure > 0, struct(other.doc, other.position - position AS shift), NULL)"
            ),
        )
        .withColumn(
            "head",
            ~F.coalesce(
                F.col("diagonal") == F.lag("diagonal").over(_segment_window()),
                F.lit(False),
            ),
        )
    )
    pairs = materialize(pairs.drop("other"), "neighbours")

    symbols = suffixes.selectExpr("doc", "position AS at", "names[0] AS symbol")
    other_symbols = symbols.toDF("other_doc", "other_at", "other_symbol")
    comparisons = (
        pairs.filter("head AND sure < most")
        .withColumn(
            "at",
            F.expr("explode(sequence(int(position + sure), int(position + most - 1)))"),
        )
        .selectExpr(
            "doc",
            "position",
            "at",
            "diagonal.doc AS other_doc",
            "at + diagonal.shift AS other_at",
        )
    )
    mismatches = (
        lookup_join(
            comparisons.join(symbols, ["doc", "at"]),
            other_symbols,
            ["other_doc", "other_at"],
        )
        .filter("symbol != other_symbol")
        .groupBy("doc", "position")
        .agg(F.min("at").alias("mismatch"))
    )
    match_end = F.last(
        F.expr("if(head, nvl(mismatch, position + most), NULL)"), ignorenulls=True
    ).over(_segment_window())
    joined = pairs.join(mismatches, ["doc", "position"], "left")
    return materialize(
        joined.select(
            *suffixes.columns, (match_end - F.col("position")).cast("int").alias("lcp")
        ),
        "lcp",
    )
