"""Weighted shingle sets and their BagMinHash signatures (Ertl, 2018)."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dbvitals.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from dbvitals.llm.words import split_on_whitespace

# Arrival times use integer ticks so that they do not depend on summation order.
_TICKS_PER_UNIT = float(1 << 40)
_UNSET_TIME = np.iinfo(np.int64).max
_POINTS_PER_STEP = 1 << 14


class Bags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, sorted within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Lowercase each text, split it on whitespace and count its word shingles.

        A non-empty text with fewer than `shingle_size` words becomes a single shingle.
        """
        words = split_on_whitespace(pc.utf8_lower(texts))
        ngrams, is_valid = words.grams(shingle_size)
        is_short = (words.counts > 0) & (words.counts < shingle_size)
        starts = words.bounds[:-1][is_short]
        lengths = words.counts[is_short]
        positional_hashes = mix64(
            words.hashes[concat_ranges(starts, lengths)]
            ^ mix64(concat_ranges(0, lengths))
        )
        ngrams[starts], is_valid[starts] = (
            sum_segments(positional_hashes, sizes_to_offsets(lengths)),
            True,
        )
        shingles = ngrams[is_valid]
        offsets = sizes_to_offsets(is_valid)[words.bounds]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return sum_segments(self.weights, self.bounds)

    def members(self) -> np.ndarray:
        """Expand the bags into unweighted sets, with one hash per shingle occurrence."""
        occurrence_idx = concat_ranges(0, self.weights).view(np.uint64)
        return mix64(np.repeat(self.shingles, self.weights) + occurrence_idx)


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute BagMinHash signatures, with one row of `num_hashes` slots per bag.

    The probability that two signatures match in a slot is the bags' weighted Jaccard similarity.

    Weights are split into the intervals (0, 1], (1, 2], (2, 4] and so on. Each shingle has one
    Poisson process per interval, with the interval's width as its rate. Each point is assigned an
    integer weight in its interval by random bisection, and is accepted if the shingle has at least
    that weight. It is hashed to a random slot, and each slot keeps its minimum arrival time.

    Points later than the largest minimum cannot change the signature, so the processes stop at a
    time limit by which all slots are likely filled. The few bags that still have an empty slot are
    retried with the limit doubled.
    """
    signatures = np.full((len(bags.bounds) - 1, num_hashes), _UNSET_TIME)
    level_counts = np.frexp(bags.weights - 1)[1] + 1
    shingle_ids = sizes_to_segment_ids(level_counts)
    levels = concat_ranges(0, level_counts)
    bag_ids = sizes_to_segment_ids(np.diff(bags.bounds))[shingle_ids]
    seeds = mix64(bags.shingles[shingle_ids] + levels.view(np.uint64))
    sizes = bags.sizes
    time_limits = (
        _TICKS_PER_UNIT * num_hashes * (math.log(num_hashes) + 3) / np.maximum(sizes, 1)
    ).astype(np.int64)
    is_incomplete = sizes > 0
    while is_incomplete.any():
        pending = np.flatnonzero(is_incomplete[bag_ids])
        weights = bags.weights[shingle_ids[pending]]
        _run_poisson_processes(
            seeds[pending],
            levels[pending],
            weights,
            bag_ids[pending],
            time_limits[bag_ids[pending]],
            signatures,
        )
        is_incomplete &= (signatures == _UNSET_TIME).any(axis=1)
        time_limits *= 2
    return signatures


def _run_poisson_processes(
    seeds: np.ndarray,
    levels: np.ndarray,
    weights: np.ndarray,
    bag_ids: np.ndarray,
    time_limits: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Simulate each process up to its time limit, updating the minima in `signatures` in place."""
    num_hashes = signatures.shape[1]
    lower_bounds = (1 << levels) >> 1
    widths = (1 << levels) - lower_bounds
    mean_wait = _TICKS_PER_UNIT / widths
    residual_weights = weights - lower_bounds
    active = np.arange(len(seeds))
    last_times = np.zeros(len(seeds), np.int64)
    num_drawn = 0
    while len(active):
        batch_size = min(max(_POINTS_PER_STEP // len(active), 1), 64)
        counters = np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)
        random_bits = mix64(counters[:, None] * GOLDEN_RATIO_64 + seeds[active])
        uniform = ((random_bits >> 11).view(np.int64) + 0.5) / float(1 << 53)
        times = last_times + np.cumsum(
            (-np.log(uniform) * mean_wait[active]).astype(np.int64), axis=0
        )
        within_limit = times < time_limits[active]

        point_idx = np.flatnonzero(within_limit)
        process_ids = np.tile(active, batch_size)[point_idx]
        hashes = mix64(random_bits.ravel()[point_idx])
        slots = bag_ids[process_ids] * num_hashes + (
            (hashes >> 32).view(np.int64) * num_hashes >> 32
        )
        is_accepted = (
            hashes.view(np.int64) & (widths[process_ids] - 1)
        ) < residual_weights[process_ids]
        np.minimum.at(
            signatures.ravel(),
            slots,
            np.where(is_accepted, times.ravel()[point_idx], _UNSET_TIME),
        )

        still_active = np.flatnonzero(within_limit[-1])
        active = active[still_active]
        last_times = times[-1, still_active]
        num_drawn = num_drawn + batch_size
