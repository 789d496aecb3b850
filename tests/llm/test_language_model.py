"""Test the Pitman-Yor sampler against exact enumeration, and scores against reference counts."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dbvitals.llm import jobs
from dbvitals.llm.language_model import ModelSettings, score_documents
from dbvitals.llm.seating import (
    MAX_TABULATED_COUNT,
    Dishes,
    PitmanYorPrior,
    sample_table_counts,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.rows import values

SINGLE_SWEEP_SETTINGS = ModelSettings(burn_in=0, samples=1)
PRIOR = PitmanYorPrior(discount=0.7, strength=2.0)


def draws(num_samples, num_customers, *seating_state):
    dishes = Dishes(np.full(num_samples, num_customers), *seating_state)
    return sample_table_counts(dishes, PRIOR, np.random.default_rng(0))


def test_sampled_table_counts_match_exact_distribution():
    other_tables = 3
    other_parent_count = 4
    parent_scale = 0.05
    weights = Counter()

    def enumerate_seatings(sizes, weight):
        if sum(sizes) == 6:
            weights[len(sizes)] += weight
            return
        for i, size in enumerate(sizes):
            enumerate_seatings(
                [*sizes[:i], size + 1, *sizes[i + 1 :]],
                weight * (size - PRIOR.discount),
            )
        new_table_weight = PRIOR.strength + PRIOR.discount * (other_tables + len(sizes))
        enumerate_seatings(
            [*sizes, 1],
            weight
            * new_table_weight
            * parent_scale
            * (other_parent_count + len(sizes)),
        )

    enumerate_seatings([1], 1.0)
    parent_count = other_parent_count + 2
    samples = draws(
        200_000, 6, 2, other_tables + 2, parent_scale * parent_count, parent_count
    )
    expected = [weights[num_tables] / weights.total() for num_tables in range(7)]
    assert np.bincount(samples) / len(samples) == pytest.approx(expected, abs=0.004)


@pytest.mark.parametrize("parent", [1e-6, 1e-4, 1e-3, 1e-1])
def test_approximate_sampling_matches_exact_at_tabulation_limit(parent):
    exact, approx = (
        draws(4000, MAX_TABULATED_COUNT + n, 50, 10**5, parent, np.inf) for n in (0, 1)
    )
    assert approx.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approx.std() == pytest.approx(exact.std(), rel=0.25)


def test_counts_are_exact_and_scores_are_independent_of_chunking(spark):
    rng = Random(1)
    rows = [(n, " ".join(prose(rng, n)).title() + " the end" * 30) for n in range(200)]
    rows += EDGE_CASE_ROWS
    tokenized_docs = [
        (doc_id, [*re.findall(rb"\S+", (text or "").encode().lower()), None])
        for doc_id, text in rows
        if doc_id is not None
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized_docs if doc_id % 4 for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (doc_id, len(tokens), sum(token in counts for token in tokens), counts.total())
        + (
            pytest.approx(
                sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
            ),
        )
        for doc_id, tokens in sorted(tokenized_docs, key=lambda row: row[0])
    ]

    docs_df = documents(spark, rows)
    train_filter = F.col("doc_id") % 4 != 0
    sharded_settings = replace(SINGLE_SWEEP_SETTINGS, shard_tokens=30_000)
    scores_df = score_documents(
        docs_df, train_filter, replace(sharded_settings, chunk_bytes=20_000)
    )
    assert (
        values(scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
        == expected
    )
    single_chunk_df = score_documents(
        docs_df.coalesce(1), train_filter, sharded_settings
    )
    assert values(scores_df, "doc_id", "score") == values(
        single_chunk_df, "doc_id", "score"
    )


def test_scores_match_closed_form_when_seating_is_unique(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "b a"), (3, "c")])
    scores_df = score_documents(
        docs_df, F.col("doc_id") == 1, ModelSettings(PRIOR, PRIOR, 0, 2)
    )
    p_oov = (2 + 0.7 * 3) / 4 / (2 + 3)
    p_unigram = (1 - 0.7) / (2 + 3) + p_oov
    backoff = (2 + 0.7) / (2 + 1)
    p_bigram = (1 - 0.7) / (2 + 1) + backoff * p_unigram
    assert p_bigram + backoff * (2 * p_unigram + p_oov) == pytest.approx(1)
    expected = [p_bigram**3, (backoff * p_unigram) ** 3, backoff * p_oov * p_unigram]
    assert values(scores_df, "score", by="doc_id") == pytest.approx(
        np.log10(expected), abs=1e-5
    )
    assert values(scores_df, "perplexity", by="doc_id")[0] == pytest.approx(
        1 / p_bigram, rel=1e-5
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores_pdf = jobs.perplexity_scores(spark, data_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 1 for n in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), F.lit(None), SINGLE_SWEEP_SETTINGS
    )
    assert values(untrained_df, "n_known", "train_tokens", "base_score", "score") == [
        (0, 0, 0, 0)
    ]
    assert score_documents(
        documents(spark), F.lit(True), SINGLE_SWEEP_SETTINGS
    ).isEmpty()
