import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_text,
    split,
    submit_cases,
)
from venuerec.llm.fm_index import FMIndex
from venuerec.llm.substring_dedup import remove_repeated_passages

PASSAGE = random_text("passage", 80)
DUPLICATE_PASSAGE_ROWS = [
    (1, f"{random_text(1, 30)} {PASSAGE} {random_text(2, 30)} {PASSAGE}"),
    (2, f"Before\tit:  {PASSAGE.replace(' ', chr(10), 5)}\n\nafter  it. "),
    (3, " ".join(split(PASSAGE)[:49])),
    (4, " ".join(split(PASSAGE)[30:])),
    (5, PASSAGE.upper()),
    (None, PASSAGE),
    (9500, random_text("long", 60_000)),
    (9501, random_text("no id", 70)),
    (9502, "la " * 400),
    (9503, "la " * 51),
    *(
        (100 + n, f"{random_text(n, n % 40)} {PASSAGE} {random_text(-n, 40)}")
        for n in range(3, 200)
    ),
    *make_edge_case_rows(),
]
SMALL_VOCABULARY_ROWS = [
    (random.Random(n).randrange(150), random_text(n, n % 45, vocabulary=3))
    for n in range(200)
]


def brute_force(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split(text)
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(
                " ".join(words[start : start + window]), doc_id
            )
    for doc_id, text, *_ in rows:
        words = split(text)
        removed = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            removed[start : start + window] |= (
                first_doc_by_ngram[" ".join(words[start : start + window])] < doc_id
            )
        yield doc_id, len(words), int(removed.sum()), [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]


@pytest.fixture(scope="module")
def cases(spark):
    def run_dedup(rows, *args):
        return remove_repeated_passages(documents(spark, rows), *args).collect()

    return submit_cases(
        planted=lambda: run_dedup(DUPLICATE_PASSAGE_ROWS),
        tangled=lambda: run_dedup(SMALL_VOCABULARY_ROWS, 9, 10**6),
        crowded=lambda: run_dedup(SMALL_VOCABULARY_ROWS, 9, 4),
        single_words=lambda: run_dedup(SMALL_VOCABULARY_ROWS, 1),
        empty=lambda: run_dedup([]),
    )


@pytest.mark.parametrize(
    ("case", "rows", "window"),
    [
        ("planted", DUPLICATE_PASSAGE_ROWS, 50),
        ("tangled", SMALL_VOCABULARY_ROWS, 9),
        ("crowded", SMALL_VOCABULARY_ROWS, 9),
        ("single_words", SMALL_VOCABULARY_ROWS, 1),
        ("empty", [], 50),
    ],
)
def test_passage_dedup_matches_brute_force(cases, case, rows, window):
    actual = cases[case].result()
    expected = sorted_rows(brute_force(rows, window))
    assert (
        sorted_rows(
            (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in actual
        )
        == expected
    )
    assert preserves_extra_columns(actual)


def test_preserves_text_outside_removed_spans(cases):
    rows_by_id = {row.doc_id: row for row in cases["planted"].result()}
    assert (rows_by_id[2].text, rows_by_id[2].removed) == (
        "Before\tit:  after  it. ",
        [(2, 82)],
    )
    assert [
        rows_by_id[doc_id].n_removed for doc_id in (1, 3, 4, 5, 9500, 9501, 9503)
    ] == [0, 0, 50, 0, 60_000, 0, 51]
    assert [rows_by_id[doc_id].text for doc_id in (9000, 9001, 9002)] == [
        None,
        "",
        " \t\n",
    ]


def owner_text_pairs_strategy(alphabet_size: int):
    texts = st.lists(st.integers(1, alphabet_size), max_size=14)
    return st.lists(st.tuples(st.integers(0, 4), texts), min_size=1, max_size=6)


@settings(deadline=None, max_examples=200, database=None)
@given(indexed=owner_text_pairs_strategy(3), streamed=owner_text_pairs_strategy(4))
def test_matching_statistics_return_longest_matches_in_earlier_texts(indexed, streamed):
    def to_arrays(texts):
        symbols = np.array([symbol for _, text in texts for symbol in text], int)
        return (
            symbols,
            np.array([len(text) for _, text in texts]),
            np.array([doc_id for doc_id, _ in texts]),
        )

    def longest_match_length(suffix, query_doc_id):
        earlier_texts = [
            bytes(text) for doc_id, text in indexed if doc_id < query_doc_id
        ]
        return sum(
            any(bytes(suffix[: size + 1]) in text for text in earlier_texts)
            for size in range(len(suffix))
        )

    expected = [
        longest_match_length(text[start:], query_doc_id)
        for query_doc_id, text in streamed
        for start in range(len(text))
    ]
    assert (
        FMIndex(*to_arrays(indexed)).matching_statistics(*to_arrays(streamed)).tolist()
        == expected
    )
