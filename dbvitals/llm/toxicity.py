"""Detect toxic passages as the maximal scoring segments of a text.

Each word is scored by its log-odds in toxic versus clean text, estimated under a Dirichlet prior.
Neutral words score slightly below zero, so a high sum indicates a toxic passage regardless of the
length of the surrounding text. The Ruzzo-Tompa (1999) algorithm finds all maximal segments in
linear time. The Karlin-Altschul (1990) extreme-value distribution gives each segment's E-value:
the number of such segments expected by chance in a clean text of the same length. A document's
score is derived from its segments with low E-values.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.arrays import HashFilter, mix64, sizes_to_segment_ids
from dbvitals.llm.frames import (
    Columns,
    batched_column,
    low_footprint_conf,
    map_batches,
    select_texts,
)
from dbvitals.llm.words import Words, split_alphanumeric
from dbvitals.sources.scratch import materialize, scratch_scope

FOLDS = 4
STEM_BYTES = 5

_PASSAGE_TYPE = "struct<start: bigint, end: bigint, log_odds: double, expected: double>"
_TOXICITY_SCHEMA = f"score double, passages array<{_PASSAGE_TYPE}>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their ids, and
    keeps at most `max_terms` words and stems. A term must be `min_odds` times more likely in one
    class, with a likelihood-ratio statistic of at least `min_evidence`; all other terms share a
    background score. The Dirichlet prior adds a pseudocount of `prior_count` to each term, split
    between the classes in proportion to their size.
    """

    max_examples: int = 200_000
    max_terms: int = 200_000
    min_odds: float = 8.0
    min_evidence: float = 12.0
    prior_count: float = 1.0


class Segments(NamedTuple):
    """Maximal segments of a batch, each with its text index, first and last word index, and score."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


class _CandidateSegment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower_start: int


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (first, last, score) for every maximal scoring segment of a sequence.

    `positive_steps` holds the index of each positive score and the cumulative sum before and after
    it. Each candidate links to the nearest one with a lower starting sum, keeping the scan linear.
    """
    stack: list[_CandidateSegment] = []
    for idx, low, high in positive_steps:
        first = idx
        while True:
            lower_idx = len(stack) - 1
            while lower_idx >= 0 and stack[lower_idx].low >= low:
                lower_idx = stack[lower_idx].lower_start
            if lower_idx < 0 or stack[lower_idx].high >= high:
                break
            first = stack[lower_idx].first
            low = stack[lower_idx].low
            del stack[lower_idx:]
        stack.append(_CandidateSegment(first, idx, low, high, lower_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]


class Lexicon:
    """Log-odds of discriminative words and stems, with one `background` score for all others."""

    def __init__(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        settings: ToxicitySettings,
    ):
        """Build from per-term (clean, toxic) `counts` and the class `totals` over all words."""
        class_priors = (totals + 1) / (totals.sum() + 2)
        clean_freq, toxic_freq = (
            (counts + settings.prior_count * class_priors) / class_priors
        ).T
        log_odds = np.log(toxic_freq / clean_freq)
        expected_counts = np.outer(np.maximum(counts.sum(axis=1), 1), class_priors)
        g_statistic = 2 * (
            counts * np.log(np.maximum(counts, 1) / expected_counts)
        ).sum(axis=1)
        is_selected = np.abs(log_odds) >= math.log(settings.min_odds)
        is_selected &= g_statistic >= settings.min_evidence
        self.terms = pd.Index(terms[is_selected])
        self.log_odds = log_odds[is_selected]
        self.filter = HashFilter.of(terms[is_selected])
        clean_share, toxic_share = counts[is_selected].sum(axis=0) / (2 * totals + 1)
        self.background = min(
            math.log1p(-toxic_share) - math.log1p(-clean_share), -1e-3
        )

    def segments(self, words: Words) -> Segments:
        """Find all maximal segments of each text. Unknown words fall back to their stem's score."""
        scores = np.full(len(words.hashes), self.background)
        for terms in (words.stems(STEM_BYTES), words.hashes):
            indices = np.flatnonzero(self.filter.admits(terms))
            term_ids = self.terms.get_indexer(terms[indices].view(np.int64))
            scores[indices[term_ids >= 0]] = self.log_odds[term_ids[term_ids >= 0]]
        rows = []
        for text_idx in np.unique(words.text_of(np.flatnonzero(scores > 0))).tolist():
            text_scores = scores[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            indices = np.flatnonzero(text_scores > 0)
            cum_scores = np.cumsum(text_scores)[indices]
            positive_steps = (
                indices + words.bounds[text_idx],
                cum_scores - text_scores[indices],
                cum_scores,
            )
            segments = find_maximal_segments(
                zip(*(column.tolist() for column in positive_steps), strict=True)
            )
            rows += [(text_idx, *segment) for segment in segments]
        *indices, segment_scores = np.array(rows).reshape(-1, 4).T
        return Segments(
            *(column.astype(np.int64) for column in indices), segment_scores
        )


class ChanceLaw(NamedTuple):
    """Null model: clean text has `rate * exp(-decay * s)` segments per word scoring at least s."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_words: int, min_odds: float) -> "ChanceLaw":
        """Fit to the excess of clean segment scores over the minimum possible segment score.

        Decay is capped at 1, the value for independent words with true log-odds, because real text
        decays no faster.
        """
        min_score = math.log(min_odds)
        decay = min((len(scores) + 1) / ((scores - min_score).sum() + 1), 1.0)
        return cls(
            (len(scores) + 1) / (num_words + 1) * math.exp(decay * min_score), decay
        )

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return each segment's negative log E-value, given the word count of its text."""
        return self.decay * scores - np.log(self.rate * word_counts)

    def evidence(
        self, scores: np.ndarray, text_indices: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Sum the negative log E-values per text, counting only segments with an E-value below 1."""
        neg_log_e_values = np.maximum(
            self.surprise(scores, word_counts[text_indices]), 0
        )
        return np.bincount(text_indices, neg_log_e_values, len(word_counts))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model of its segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ChanceLaw
    intercept: float
    slope: float

    def judge(self, texts: pa.Array, max_expected: float) -> Columns:
        """Return each text's score and its passages with an E-value of at most `max_expected`."""
        words = split_alphanumeric(texts)
        segments = self.lexicon.segments(words)
        evidence = self.law.evidence(segments.score, segments.text, words.counts)
        e_values = np.exp(
            -self.law.surprise(segments.score, words.counts[segments.text])
        )
        passages = [[] for _ in range(len(texts))]
        significant = np.flatnonzero(e_values <= max_expected)
        for text_idx in np.unique(segments.text[significant]):
            indices = significant[segments.text[significant] == text_idx]
            spans = words.character_spans(
                text_idx, segments.first[indices], segments.last[indices]
            )
            for span, idx in zip(spans, indices, strict=True):
                passages[text_idx].append((*span, segments.score[idx], e_values[idx]))
        return {
            "score": _sigmoid(self.intercept + self.slope * evidence),
            "passages": passages,
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    The null model and calibration are fitted on out-of-fold scores. Duplicate rows, duplicate texts
    and most near-duplicates count once. Null labels are ignored, and conflicting labels resolve to
    toxic. If either class has no examples, all texts get the same score, which is near 0 when there
    are no toxic examples.
    """
    with low_footprint_conf(docs.sparkSession), scratch_scope(docs.sparkSession):
        examples_df = _sample_labelled_examples(docs, labels, settings.max_examples)
        terms, counts, totals = _count_terms(examples_df, settings)
        lexicons = [
            Lexicon(
                terms,
                counts[:, train_mask].sum(axis=1),
                totals[train_mask].sum(axis=0),
                settings,
            )
            for train_mask in ~np.eye(FOLDS + 1, FOLDS, dtype=bool)
        ]
        cv_results = _cross_validate(examples_df, lexicons[:FOLDS])
    toxic = cv_results["toxic"].to_numpy()
    word_counts = cv_results["words"].to_numpy()
    scores = cv_results["scores"].combine_chunks()
    text_indices = sizes_to_segment_ids(scores.value_lengths().to_numpy())
    scores = scores.flatten().to_numpy()
    null_model = ChanceLaw.fit(
        scores[toxic[text_indices] == 0],
        word_counts[toxic == 0].sum(),
        settings.min_odds,
    )
    intercept, slope = _calibrate(
        null_model.evidence(scores, text_indices, word_counts), toxic
    )
    return ToxicityModel(lexicons[FOLDS], null_model, intercept, slope)


def predict_toxicity(
    text: Column, model: ToxicityModel, max_expected: float = 0.01
) -> Column:
    """Return a struct column with the text's `score`, from 0 to 1, and its significant `passages`.

    Each passage has `start` and `end` offsets in code points, its `log_odds`, and its E-value
    (`expected`): the number of passages scoring at least as high expected in a clean text of the
    same length. Null or empty text gets no passages and the lowest score. The score depends only on
    the text, so identical texts get identical scores.
    """
    return batched_column(
        lambda batch: model.judge(batch["text"], max_expected), _TOXICITY_SCHEMA, text
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` deduplicated documents with their `text`, `toxic` and `fold`.

    The limit bounds the size of both broadcasts. The texts are materialized so that the corpus is
    scanned only once, however often training reads them.
    """
    sampled_labels_df = materialize(
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = materialize(
        select_texts(docs).join(F.broadcast(sampled_labels_df), "doc_id").distinct()
    )
    families_df = map_batches(
        labelled_df, _compute_family_hashes, "doc_id bigint, toxic int, family bigint"
    )
    representative = F.min(F.struct(F.xxhash64("doc_id"), "doc_id", "toxic")).alias(
        "one"
    )
    deduped_df = families_df.groupBy("family").agg(representative)
    folds_df = deduped_df.select(
        "one.doc_id", "one.toxic", F.pmod("family", F.lit(FOLDS)).alias("fold")
    )
    return labelled_df.drop("toxic").join(F.broadcast(materialize(folds_df)), "doc_id")


def _compute_family_hashes(batch: pa.RecordBatch) -> Columns:
    """Compute each text's `family`: a MinHash of its shingles, shared by most near-duplicates."""
    words = split_alphanumeric(batch["text"])
    shingles, is_complete = words.grams(3)
    text_indices = sizes_to_segment_ids(words.counts)
    is_short = words.counts[text_indices] < 3
    min_hashes = np.full(len(batch), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, text_indices[is_complete], shingles[is_complete])
    np.minimum.at(min_hashes, text_indices[is_short], words.hashes[is_short])
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "family": mix64(min_hashes).view(np.int64),
    }


def _count_terms(
    examples_df: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the most discriminative terms, their counts by fold and class, and all-word totals.

    Counts are document frequencies, so repetition in a single document cannot make a word toxic.
    """
    count_cols = [f"cell_{i}" for i in range(2 * FOLDS)]

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_alphanumeric(batch["text"])
        cell_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        codes, terms = pd.factorize(
            np.concatenate([words.hashes, words.stems(STEM_BYTES)])
        )
        term_doc_keys = np.sort(
            codes * len(batch) + np.tile(sizes_to_segment_ids(words.counts), 2)
        )
        term_ids, text_indices = np.divmod(
            term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(batch)
        )
        counts = np.bincount(
            term_ids * len(count_cols) + cell_ids[text_indices],
            minlength=len(terms) * len(count_cols),
        )
        counts_by_cell = zip(
            count_cols, counts.reshape(-1, len(count_cols)).T, strict=True
        )
        return {"term": terms.view(np.int64), **dict(counts_by_cell)}

    schema = ", ".join(f"{name} bigint" for name in ["term", *count_cols])
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    partial_counts_df = map_batches(examples_df, count_batch, schema)
    term_counts_df = materialize(partial_counts_df.groupBy("term").agg(*sum_exprs))
    totals = np.array(term_counts_df.agg(*sum_exprs).first()).reshape(FOLDS, 2) / 2

    toxic_share = (totals[:, 1].sum() + 1) / (totals.sum() + 2)
    toxic_count = sum(map(F.col, count_cols[1::2]))
    total_count = sum(map(F.col, count_cols))
    chi2_score = (toxic_count - total_count * toxic_share) ** 2 / total_count
    top_terms = (
        term_counts_df.orderBy(chi2_score.desc(), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    counts = np.column_stack([top_terms[name].to_numpy() for name in count_cols])
    return top_terms["term"].to_numpy(), counts.reshape(-1, FOLDS, 2), totals


def _cross_validate(examples_df: DataFrame, lexicons: Sequence[Lexicon]) -> pa.Table:
    """Return each example's label, word count and out-of-fold segment scores."""

    def score_batch(batch: pa.RecordBatch) -> list[tuple]:
        rows = []
        for fold, lexicon in enumerate(lexicons):
            held_out = batch.filter(batch["fold"].to_numpy() == fold)
            words = split_alphanumeric(held_out["text"])
            segments = lexicon.segments(words)
            scores = np.split(
                segments.score, np.searchsorted(segments.text, np.arange(len(held_out)))
            )[1:]
            ids_and_labels = (
                held_out["doc_id"].to_pylist(),
                held_out["toxic"].to_pylist(),
            )
            rows += zip(*ids_and_labels, words.counts, scores, strict=True)
        return rows

    schema = "doc_id bigint, toxic int, words bigint, scores array<double>"
    result_agg = F.max(F.struct("toxic", "words", "scores")).alias("trial")
    results_df = (
        map_batches(examples_df, score_batch, schema).groupBy("doc_id").agg(result_agg)
    )
    return results_df.select("doc_id", "trial.*").toArrow().sort_by("doc_id")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's intercept and slope by Newton's method with a weak normal prior."""
    prior_mean = np.array([-3.0, 1.0])
    precision = 0.25
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = prior_mean.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - precision * (weights - prior_mean)
        hessian = (features.T * probs * (1 - probs)) @ features + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
