from os.path import commonprefix

import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_text,
    submit_cases,
    table,
    random_words,
)
from venuerec.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from venuerec.llm.previous_factors import previous_factors
from venuerec.llm.suffix_array import suffix_array

FOOTER = "Subscribe to our letter for more."
DUPLICATE_LINE_ROWS = [
    (1, f"Yes.\nFirst story.\n{FOOTER}\nBye."),
    (2, f"Yes.\nSecond story.\r\n  {FOOTER} \n\nBye.\n\nThe end.\n"),
    (3, FOOTER),
    (4, "again and again\n" * 5),
    (5, "\n".join(random_words("list", 90))),
    (6, "\n".join(["Top.", *random_words("list", 70), "Yes."])),
    (None, FOOTER),
    (9500, random_text("long", 60_000)),
    (9501, random_text("no id", 70)),
    *make_edge_case_rows(),
]
BOILERPLATE_ROWS = [
    (n, f"Story {n}.\nShare this\nSequel {n}.\n*") for n in range(100, 130)
]
NESTED_REPEAT_ROWS = [
    (1, f"{FOOTER}\nx"),
    (2, f"{FOOTER}\nBye."),
    (3, f"{FOOTER}\nBye."),
]
SMALL_VOCABULARY_ROWS = [
    (
        n,
        "\n".join(
            word * int(word[1]) for word in random_words(n, n % 40, vocabulary=4)
        ),
    )
    for n in range(50)
]
SEQUENCES = [random_words(n, 30, vocabulary=2) for n in range(8)] + [
    ["w0"] * 40,
    random_words(1, 25, vocabulary=2),
] * 2


def brute_force(rows, min_lines, min_bytes):
    suffixes_by_prefix = {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=lambda row: row[0] or 0):
        lines, removed = [
            line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
        ], set()
        for start in range(len(lines) if doc_id is not None else 0):
            candidate_ends = range(start + min_lines, len(lines) + 1)
            valid_ends = (
                end
                for end in candidate_ends
                if sum(map(len, lines[start:end])) >= min_bytes
            )
            if prefix := tuple(lines[start : next(valid_ends, start)]):
                for earlier_suffix in suffixes_by_prefix.setdefault(prefix, []):
                    removed.update(
                        range(
                            start,
                            start + len(commonprefix([earlier_suffix, lines[start:]])),
                        )
                    )
                suffixes_by_prefix[prefix].append(lines[start:])
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield from [(doc_id, len(lines), len(removed), remaining_lines)] * [
            row[:2] for row in rows
        ].count((doc_id, text))


@pytest.fixture(scope="module")
def cases(spark):
    def run_dedup(rows, *limits):
        return remove_repeated_lines(documents(spark, rows), *limits).collect()

    def compute_previous_factors():
        symbols_df = table(spark, symbol_rows, schema).selectExpr(
            "struct(doc AS id, 0L AS text_hash) AS doc",
            "position",
            "symbol",
            "1 AS opening",
        )
        suffixes = suffix_array(symbols_df)
        return [
            previous_factors(suffixes, block_slots).collect()
            for block_slots in (1, 7, 1000)
        ]

    symbol_rows = [
        (doc, *indexed_symbol)
        for doc, sequence in enumerate(SEQUENCES)
        for indexed_symbol in enumerate(sequence)
    ]
    schema = pa.schema(
        {"doc": pa.int64(), "position": pa.int32(), "symbol": pa.string()}
    )
    return submit_cases(
        planted=lambda: run_dedup(DUPLICATE_LINE_ROWS, 1, 20),
        default=lambda: run_dedup(DUPLICATE_LINE_ROWS + BOILERPLATE_ROWS),
        runs=lambda: find_repeated_runs(
            documents(spark, DUPLICATE_LINE_ROWS[:4]), 1, 20
        ).collect(),
        growing=lambda: find_repeated_runs(
            documents(spark, NESTED_REPEAT_ROWS), 1, 20
        ).collect(),
        factors=compute_previous_factors,
        tangled=lambda: run_dedup(SMALL_VOCABULARY_ROWS, 5, 26),
        empty=lambda: run_dedup([]),
        suffixes=lambda: suffix_array(table(spark, symbol_rows, schema))
        .orderBy("slot")
        .collect(),
    )


@pytest.mark.parametrize(
    ("case", "rows", "limits"),
    [
        ("planted", DUPLICATE_LINE_ROWS, (1, 20)),
        ("default", DUPLICATE_LINE_ROWS + BOILERPLATE_ROWS, (1, 1)),
        ("tangled", SMALL_VOCABULARY_ROWS, (5, 26)),
        ("empty", [], (1, 20)),
    ],
)
def test_line_dedup_matches_brute_force(cases, case, rows, limits):
    def split_lines(text):
        return list(filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))))

    actual = cases[case].result()
    expected = sorted_rows(brute_force(rows, *limits))
    assert (
        sorted_rows(
            (row.doc_id, row.n_lines, row.n_removed, split_lines(row.text))
            for row in actual
        )
        == expected
    )
    assert preserves_extra_columns(actual)


def test_keeps_short_boilerplate_only_in_first_document(cases):
    texts = {row.doc_id: row.text for row in cases["default"].result()}
    assert [texts[n] for n, _ in BOILERPLATE_ROWS] == [
        BOILERPLATE_ROWS[0][1],
        *(f"Story {n}.\nSequel {n}." for n, _ in BOILERPLATE_ROWS[1:]),
    ]


def test_removes_short_lines_only_within_runs_and_preserves_other_text(cases):
    texts = {row.doc_id: row.text for row in cases["planted"].result()}
    assert [texts[doc_id] for doc_id in (1, 2, 3, 4, 6, 9000, 9002)] == [
        DUPLICATE_LINE_ROWS[0][1],
        "Yes.\nSecond story.\r\n\nThe end.\n",
        "",
        "again and again\n",
        "Top.\nYes.",
        None,
        " \t\n",
    ]


def test_runs_are_maximal_and_reference_their_source(cases):
    runs = [(row.doc.id, *row[1:]) for row in cases["runs"].result()]
    assert sorted(runs) == [(2, 2, 4, 1, 2), (3, 0, 1, 1, 2), (4, 1, 5, 4, 0)]


def test_run_references_longest_earlier_match(cases):
    runs = [(row.doc.id, *row[1:]) for row in cases["growing"].result()]
    assert sorted(runs) == [(2, 0, 1, 1, 0), (3, 0, 2, 2, 0)]


def test_longest_previous_factors_are_exact_across_block_boundaries(cases):
    positions = [
        (doc, start)
        for doc, symbols in enumerate(SEQUENCES)
        for start in range(len(symbols))
    ]
    expected = []
    for i, (doc, start) in enumerate(positions):
        lcp_lengths = [
            len(
                commonprefix([SEQUENCES[doc][start:], SEQUENCES[prev_doc][prev_start:]])
            )
            for prev_doc, prev_start in positions[:i]
        ]
        if max_lcp := max(lcp_lengths, default=0):
            expected.append(
                (doc, start, start + max_lcp, *positions[lcp_lengths.index(max_lcp)])
            )
    for actual in cases["factors"].result():
        assert sorted((row.doc.id, *row[1:]) for row in actual) == expected


def test_suffix_array_is_sorted_with_exact_lcp_values(cases):
    rows = cases["suffixes"].result()
    suffixes = [SEQUENCES[row.doc][row.position :] for row in rows]
    assert suffixes == sorted(
        sequence[start:] for sequence in SEQUENCES for start in range(len(sequence))
    )
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
