"""Test alignment against reference Smith-Waterman, and leak detection against brute force."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dbvitals.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakSettings,
    align,
    find_leaks,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.rows import values


def benchmark(spark, rows=()):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def compute_reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[i + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=15), st.lists(st.integers(0, 4), max_size=30)
)
def test_align_returns_optimal_score_and_span(item, passage):
    score, first, last = align(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[first : last + 1])
    )


def test_find_leaks_matches_brute_force_for_edited_and_frequent_items(cluster):
    rng = Random(1)
    items = [prose(rng, size) for size in (14, 25, 40, 60)]

    def apply_random_edits(item):
        edits = rng.choices(
            [[None], [], ["new"], [None, "new"]], [17, 1, 1, 1], k=len(item)
        )
        return [
            token or word
            for word, edit in zip(item, edits, strict=True)
            for token in edit
        ]

    passages = [items[0]] * 100 + [
        apply_random_edits(items[1 + n % 3]) for n in range(90)
    ]
    passages += [items[3][20:33], items[3][20:27], items[2][::-1]] + [[]] * 100
    texts = [
        [*prose(rng, rng.randrange(200)), *passage, *prose(rng, 9)]
        for passage in passages
    ]
    scores = {
        (doc_id, item_id): align(np.array(item), np.array(text))[0]
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    thresholds = [LeakSettings().passing_score(len(item)) for item in items]
    expected = [
        (*pair, score) for pair, score in scores.items() if score >= thresholds[pair[1]]
    ]

    docs_df = documents(cluster, enumerate(", ".join(text).title() for text in texts))
    leaks_df = find_leaks(docs_df, benchmark(cluster, enumerate(map(" ".join, items))))
    assert values(leaks_df, "doc_id", "item_id", "score") == expected
    assert 185 < len(expected) <= 191


def test_handles_edge_case_rows(spark):
    item = "Which of these nine made-up words comes last here"
    text = f"{LONG_TEXT} {item.upper()}?"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "repeated row"),
    ]
    leaks_df = find_leaks(
        documents(spark, [*EDGE_CASE_ROWS, (7, text), (7, text)]),
        benchmark(spark, items),
    )
    assert values(leaks_df, *leaks_df.columns) == [
        (7, 1, len(LONG_TEXT) + 1, len(text) - 1, 20, 1.0)
    ]


def test_handles_empty_input(spark):
    rows = [(1, "one two three four")]
    assert find_leaks(documents(spark), benchmark(spark, rows)).isEmpty()
    assert find_leaks(documents(spark, rows), benchmark(spark)).isEmpty()
