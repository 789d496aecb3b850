"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Texts and templates are represented as sets of two-word shingles. Templates are grouped by length,
and each group has its own window size. Windows overlap so that a notice fits entirely within one.
The bands of a window's MinHash signature retrieve candidate templates, which are then verified by
exact containment: the fraction of the template's shingles that appear in the window.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dbvitals.llm.arrays import (
    HashFilter,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
)
from dbvitals.llm.frames import map_batches, select_texts
from dbvitals.llm.license_texts import LicenseTemplate, build_standard_templates
from dbvitals.llm.words import Words, split_alphanumeric

SHINGLE_WORDS = 2
ROWS_PER_BAND = 2
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARACTERS = 20_000_000

_MATCH_TYPE = "struct<license: string, containment: double, start: bigint, end: bigint>"
_SCAN_SCHEMA = f"doc_id bigint, licenses array<string>, matches array<{_MATCH_TYPE}>"


class _Match(NamedTuple):
    text: int
    first_word: int
    last_word: int
    license: str
    containment: float
    shared: int


def compute_num_bands(similarity: float, miss_rate: float) -> int:
    """Return the LSH bands needed to cap false negatives at `miss_rate` for a Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**ROWS_PER_BAND)))


class _LshIndex:
    """MinHash LSH index of the templates that fit within `stride` shingles, allowing for edits."""

    def __init__(
        self,
        stride: int,
        templates: list[tuple[str, set[int]]],
        min_containment: float,
        miss_rate: float,
    ):
        self.stride = stride
        self.templates = templates
        self.least = min_containment
        min_size = min(len(shingles) for _, shingles in templates)
        self.fewest_shared = int(min_containment * min_size)
        # Lower bound on the Jaccard similarity of any window that passes the containment check.
        min_similarity = (
            min_containment * min_size / (2 * stride + (1 - min_containment) * min_size)
        )
        num_hashes = ROWS_PER_BAND * compute_num_bands(min_similarity, miss_rate)
        self.multipliers = mix64(np.arange(num_hashes)) | 1
        keys = np.array(
            [
                self._band_keys(np.fromiter(shingles, np.uint64))
                for _, shingles in templates
            ]
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.template_of_key = order // keys.shape[1]
        all_shingles = set().union(*(shingles for _, shingles in templates))
        self.shingles = HashFilter.of(np.fromiter(all_shingles, np.uint64))

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.multiply.outer(shingles, self.multipliers).min(axis=0)
        return mix64(signature).reshape(ROWS_PER_BAND, -1).sum(axis=0)

    def _retrieve(self, window: np.ndarray) -> list[int]:
        keys = self._band_keys(window)
        starts = self.keys.searchsorted(keys, "left")
        collisions = concat_ranges(
            starts, self.keys.searchsorted(keys, "right") - starts
        )
        return np.unique(self.template_of_key[collisions]).tolist()

    def matches(self, words: Words, shingles: np.ndarray) -> Iterator[_Match]:
        """Yield the verified matches from all windows in a batch of texts."""
        shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
        window_counts = -(-shingle_counts // self.stride)
        text_ids = sizes_to_segment_ids(window_counts)
        starts = words.bounds[text_ids] + concat_ranges(0, window_counts) * self.stride
        ends = np.minimum(
            starts + 2 * self.stride, words.bounds[text_ids] + shingle_counts[text_ids]
        )
        # Skip computing signatures for windows with too few template shingles to match.
        cum_hits = sizes_to_offsets(self.shingles.admits(shingles))
        for i in np.flatnonzero(
            cum_hits[ends] - cum_hits[starts] >= max(self.fewest_shared, 1)
        ):
            window = shingles[starts[i] : ends[i]]
            window_list = window.tolist()
            for template_idx in self._retrieve(window):
                license_id, template = self.templates[template_idx]
                shared = template.intersection(window_list)
                containment = len(shared) / len(template)
                if containment >= self.least:
                    first, last = (
                        _find_shortest_covering_span(window_list, shared) + starts[i]
                    )
                    last += SHINGLE_WORDS - 1
                    yield _Match(
                        text_ids[i], first, last, license_id, containment, len(shared)
                    )


def _find_shortest_covering_span(window: list[int], targets: set[int]) -> np.ndarray:
    """Return the first and last index of the shortest span containing every target shingle.

    The span is extended over any target shingles that immediately follow it.
    """
    last_seen: dict[int, int] = {}
    best_span = 0, len(window)
    for idx, shingle in enumerate(window):
        if shingle in targets:
            last_seen.pop(shingle, None)
            last_seen[shingle] = idx
            first = next(iter(last_seen.values()))
            if (
                len(last_seen) == len(targets)
                and idx - first < best_span[1] - best_span[0]
            ):
                best_span = first, idx
    first, last = best_span
    while last + 1 < len(window) and window[last + 1] in targets:
        last += 1
    return np.array([first, last])


def _build_lsh_indexes(
    templates: Sequence[LicenseTemplate], min_containment: float, miss_rate: float
) -> list[_LshIndex]:
    total_chars = sum(len(template.text) for template in templates)
    if len(templates) > MAX_TEMPLATES or total_chars > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "too many templates to send to every task; scan with a part at a time"
        )
    words = split_alphanumeric(
        pa.array([template.text for template in templates], pa.string())
    )
    shingles, is_complete = words.grams(SHINGLE_WORDS)
    by_stride = defaultdict(list)
    for template, start, end in zip(
        templates, words.bounds, words.bounds[1:], strict=False
    ):
        template_shingles = shingles[start:end][is_complete[start:end]]
        if not len(template_shingles):
            raise ValueError(
                f"a template of {template.license} has under {SHINGLE_WORDS} words"
            )
        stride = 1 << math.ceil(math.log2(len(template_shingles) / min_containment))
        by_stride[stride].append((template.license, set(template_shingles.tolist())))
    return [
        _LshIndex(stride, group, min_containment, miss_rate)
        for stride, group in by_stride.items()
    ]


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    """Keep the best of any overlapping matches, since related licenses differ by a word or two."""
    covered_positions: set[int] = set()
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.containment, -match.shared, match)
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per document with its `doc_id`, distinct `licenses` and `matches` in text order.

    Each match has a `license`, the template's `containment`, and `start` and `end` offsets in code
    points. Matching ignores case and punctuation. The number of LSH bands is chosen so that a window
    that reaches `min_containment` misses its template with probability at most `miss_rate`.

    Null or empty text has no matches, duplicate rows produce duplicate results, rows with a null ID
    are dropped, and other columns are ignored. No shuffle is required.
    """
    templates = build_standard_templates() if templates is None else templates
    lsh_indexes = _build_lsh_indexes(templates, min_containment, miss_rate)

    def scan_batch(batch: pa.RecordBatch) -> list[tuple]:
        words = split_alphanumeric(batch["text"])
        shingles, _ = words.grams(SHINGLE_WORDS)
        matches_by_text = defaultdict(list)
        for lsh_index in lsh_indexes:
            for match in lsh_index.matches(words, shingles):
                matches_by_text[match.text].append(match)
        rows = [(doc_id, [], []) for doc_id in batch["doc_id"].to_pylist()]
        for text_idx, matches in matches_by_text.items():
            best = _select_best_matches(matches)
            _, first_words, last_words, license_ids, containments, _ = map(
                list, zip(*best, strict=True)
            )
            spans = zip(
                *words.character_spans(text_idx, first_words, last_words), strict=True
            )
            match_structs = list(zip(license_ids, containments, *spans, strict=True))
            rows[text_idx] = (
                rows[text_idx][0],
                sorted(set(license_ids)),
                match_structs,
            )
        return rows

    return map_batches(select_texts(docs), scan_batch, _SCAN_SCHEMA)
