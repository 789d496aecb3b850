"""Test BagMinHash against weighted Jaccard similarity, and clustering against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from dbvitals.llm.bagminhash import Bags, compute_signatures
from dbvitals.llm.near_duplicates import NearDuplicateSettings, near_duplicate_classes
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.rows import values


def similarity(left, right):
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_by_brute_force(texts):
    bags = [
        Counter(tuple(text[i : i + 5]) for i in range(len(text) - 4)) for text in texts
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if labels[left] != labels[right] and similarity(bags[left], bags[right]) >= 0.8:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1, "b": 1}, {"a": 1, "c": 1}),
        ({"a": 3}, {"a": 7}),
        ({"a": 700, "b": 1, "c": 90}, {"a": 530, "b": 200, "d": 5}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    bags = Counter(one), Counter(other)
    first, second = compute_signatures(
        Bags.of(pa.array([" ".join(x.elements()) for x in bags]), 1), 8192
    )
    assert (first == second).mean() == pytest.approx(similarity(*bags), abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = ["a b c d e f " * 9, "", LONG_TEXT, "x"]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (compute_signatures(Bags.of(pa.array([text]), 5), 64) == signature).all()


def test_clusters_match_brute_force_for_large_groups_chains_and_shared_passages(
    cluster,
):
    rng = Random(1)

    def mutate(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            prose(rng, 1)[0] if i in positions else word for i, word in enumerate(words)
        ]

    original = prose(rng, 150)
    passage = prose(rng, 80)
    chain = [prose(rng, 120)]
    for _ in range(30):
        chain.append(mutate(chain[-1], 2))
    texts = (
        [original] * 40
        + [mutate(original, rng.randrange(1, 6)) for _ in range(110)]
        + chain
    )
    texts += [passage + prose(rng, rng.randrange(5, 40)) for _ in range(80)]
    texts += [original[:10] * repeats for repeats in (3, 10, 11, 30)]
    rng.shuffle(texts)

    docs_df = documents(cluster, enumerate(map(" ".join, texts)))
    small_task_settings = NearDuplicateSettings(
        tile_rows=16, first_quota=1, links_per_task=120
    )
    result_df = near_duplicate_classes(docs_df, small_task_settings)
    expected = cluster_by_brute_force(texts)
    assert values(result_df, "class_id", by="doc_id") == expected
    assert 50 < len(set(expected)) < 150


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, LONG_TEXT + " more"), (2, "A  repeated\nROW"), (3, "row repeated a")]
    rows += [(4, " ".join(words)), (5, " ".join(words[:84])), (6, " ".join(words[21:]))]
    result_df = near_duplicate_classes(documents(spark, EDGE_CASE_ROWS + rows))
    assert values(result_df.filter("doc_id = class_id"), "doc_id") == [
        -6,
        -5,
        -4,
        -3,
        3,
        4,
        6,
    ]
    duplicates = values(result_df.filter("doc_id != class_id"), "doc_id", "class_id")
    assert duplicates == [(-2, -3), (-1, -3), (1, -4), (2, -6), (5, 4)]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark)).isEmpty()
