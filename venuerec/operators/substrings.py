"""Substring matching of search terms (needles) against texts, using an equi-join instead of a cross join."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from venuerec.operators.joins import tiled_join
from venuerec.runtime.scratch import materialize

# A needle's join key is its anchor: its longest prefix with one of these lengths.
ANCHOR_LENGTHS = (16, 8, 4, 2, 1)
ANCHOR = "_anchor"


def substring_join(
    needles: DataFrame, texts: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Join distinct needles to the distinct texts that contain them as literal substrings.

    `column_map` maps each needle column to its text column. These columns must not contain nulls and
    are the only ones returned. An empty needle matches every text. Each text is exploded into n-grams
    of the anchor lengths and compared only with rows whose longest needle starts with one of them.
    """
    return join_on_anchors(
        anchor_needles(needles, column_map),
        explode_text_anchors(texts, column_map),
        column_map,
    )


def anchor_needles(needles: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    needle_structs = ", ".join(
        f"named_struct('length', length({needle_col}), 'needle', {needle_col})"
        for needle_col in column_map
    )
    prefix_cases = " ".join(
        f"WHEN _longest.length >= {n} THEN left(_longest.needle, {n})"
        for n in ANCHOR_LENGTHS
    )
    return (
        needles.select(*column_map)
        .distinct()
        .selectExpr("*", f"array_max(array({needle_structs})) AS _longest")
        .selectExpr(*column_map, f"CASE {prefix_cases} ELSE '' END AS {ANCHOR}")
    )


def explode_text_anchors(texts: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Return one row per distinct text and n-gram. Streaming jobs compute this side of the join only once."""
    all_text = f"concat({', '.join(column_map.values())})"
    ngrams = ", ".join(
        f"regexp_extract_all({all_text}, '(?s)(?=(.{{{n}}}))')" for n in ANCHOR_LENGTHS
    )
    return (
        texts.select(*column_map.values())
        .distinct()
        .selectExpr(
            "*", f"explode(array_distinct(concat(array(''), {ngrams}))) AS {ANCHOR}"
        )
    )


def join_on_anchors(
    needles: DataFrame, texts: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    return materialize(
        tiled_join(texts, needles, [ANCHOR])
        .filter(contains_all_sql(column_map))
        .drop(ANCHOR),
        "hits",
    )


def contains_all_sql(column_map: Mapping[str, str]) -> str:
    """Build a SQL predicate that checks that every text column contains its needle."""
    return " AND ".join(
        f"contains({text_col}, {needle_col})"
        for needle_col, text_col in column_map.items()
    )
