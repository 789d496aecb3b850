"""Tests for maximal segments and held-out toxicity model accuracy. The insults are synthetic."""

from itertools import accumulate, combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dbvitals.llm import jobs
from dbvitals.llm.toxicity import fit_toxicity, find_maximal_segments, predict_toxicity
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.rows import values

TOXIC_WORDS = ["zorkwit", "quazzle", "vexnob", "wuxhead"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def score_documents(spark, model, rows):
    prediction = predict_toxicity(F.col("text"), model).alias("verdict")
    scored_df = (
        documents(spark, rows)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )
    return values(scored_df, "score", "passages", by="doc_id")


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus with edge cases, where a third of the rows duplicate one toxic text."""
    random = Random(1)
    texts = [prose(random, 200) for _ in range(600)]
    for text in texts[:100]:
        text[50:90:10] = random.choices(TOXIC_WORDS, k=4)
    rows = list(enumerate(map(" ".join, texts + [texts[0]] * 300)))
    label_rows = [(doc_id, int(not 100 <= doc_id < 600)) for doc_id, _ in rows]
    label_rows += [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (0, 0),
        (1, None),
        (5000, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


@settings(deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))

    def find_segments_brute_force(start, end):
        spans = combinations(range(start, end + 1), 2)
        best = max(
            ((prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in spans),
            default=[0],
        )
        if best[0] <= 0:
            return []
        score, _, a, b = best
        return [
            *find_segments_brute_force(start, a),
            (a, b - 1, score),
            *find_segments_brute_force(b, end),
        ]

    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == find_segments_brute_force(
        0, len(scores)
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorkwit, bala quazzle", "vexnobs and WUXHEADS"]
    text = f"{passages[0]}! {LONG_TEXT} {passages[1]}."
    [(score, spans)] = score_documents(spark, model, [(1, text)])
    assert (
        score > 0.9
        and [text[span["start"] : span["end"]] for span in spans] == passages
    )


def test_clean_and_edge_case_rows_score_below_threshold(spark, model):
    random = Random(2)
    rows = [
        (doc_id, " ".join(prose(random, 500))) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    results = score_documents(spark, model, rows)
    assert (
        len(results) == len(rows)
        and sum(score >= jobs.TOXICITY_THRESHOLD for score, _ in results) == 0
    )
    assert results[7] == (min(score for score, _ in results), [])


def test_duplicate_training_rows_do_not_make_neutral_words_toxic(spark):
    random = Random(3)
    rows = [
        (n, " ".join(prose(random, 100) + TOXIC_WORDS * (n < 40))) for n in range(300)
    ]
    rows += [(-1, "zorkwit hovelmoss")] * 150
    labels_df = labels(spark, [(doc_id, int(doc_id < 40)) for doc_id, _ in rows])
    trained_model = fit_toxicity(documents(spark, rows), labels_df)
    [(toxic_score, _), (neutral_score, _)] = score_documents(
        spark, trained_model, [(1, "zorkwit"), (2, "hovelmoss " * 5)]
    )
    assert neutral_score < min(toxic_score, jobs.TOXICITY_THRESHOLD)


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(documents(spark), labels(spark, []))
    [(score, passages)] = score_documents(spark, untrained_model, [(1, "zorkwit")])
    assert (
        0 < score < 0.1
        and not passages
        and not score_documents(spark, untrained_model, [])
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(jobs.read(spark, data_dir, "labels"), "doc_id")
    outcomes = values(labeled_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 19 * outcomes.count((0, 1))
