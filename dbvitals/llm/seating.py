"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. Each step
therefore resamples that count directly, marginalising over the arrangements: their total weight
for c customers at t tables is the generalised Stirling number S(c, t).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Stirling numbers are precomputed up to this count; larger counts use a saddle-point approximation.
MAX_TABULATED_COUNT = 256
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters shared by the restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def opening_weight(self, num_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the weight of opening a new table in a restaurant with `num_tables` tables."""
        return self.strength + self.discount * num_tables

    def predict(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of each dish for a restaurant's next customer."""
        discounted_counts = customer_counts - self.discount * table_counts
        return (discounted_counts + self.opening_weight(total_tables) * parent_prob) / (
            self.strength + total_customers
        )

    def first_seating(self, customer_counts: np.ndarray) -> np.ndarray:
        """Return initial table counts that follow the prior's expected power-law growth."""
        return np.floor(customer_counts**self.discount).astype(np.int64)


class Dishes(NamedTuple):
    """Current sampler state for a set of dishes, possibly from different restaurants.

    Each table contributes one customer to the parent restaurant. `parent` is the dish's probability
    there, estimated from `parent_customers`; an infinite count denotes a fixed base distribution.
    """

    customers: np.ndarray
    tables: np.ndarray
    restaurant_tables: np.ndarray
    parent: np.ndarray
    parent_customers: np.ndarray

    def take(self, indices: np.ndarray) -> "Dishes":
        """Return the dishes at the given indices."""
        return Dishes(*(column[indices] for column in np.broadcast_arrays(*self)))


def sample_table_counts(
    dishes: Dishes, prior: PitmanYorPrior, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, conditioned on the current state of all other dishes."""
    table_counts = np.minimum(dishes.customers, 1)
    stirling_table = log_stirling(prior.discount)
    to_resample = np.flatnonzero(dishes.customers > 1)
    widths = 1 << np.frexp(dishes.customers[to_resample] - 1)[1].astype(np.int64)
    for width in np.unique(widths):
        bucket = to_resample[widths == width]
        if width > MAX_TABULATED_COUNT:
            table_counts[bucket] = _sample_saddle_point(dishes.take(bucket), prior, rng)
            continue
        stirling_slice = stirling_table[:, 1 : width + 1]
        for batch in np.array_split(
            bucket, len(bucket) * width // _CELLS_PER_BATCH + 1
        ):
            table_counts[batch] = _sample_exact(
                dishes.take(batch), prior, stirling_slice, rng
            )
    return table_counts


def log_stirling(discount: float) -> np.ndarray:
    """Return a lookup table of log S(c, t) for c and t up to MAX_TABULATED_COUNT."""
    table = np.full((MAX_TABULATED_COUNT + 1, MAX_TABULATED_COUNT + 1), -np.inf)
    table[0, 0] = 0
    for c in range(MAX_TABULATED_COUNT):
        t = np.arange(1, c + 1)
        table[c + 1, 1:] = table[c, :-1]
        log_join_weights = table[c, t] + np.log(c - discount * t)
        table[c + 1, t] = np.logaddexp(table[c + 1, t], log_join_weights)
    return table


def _sample_exact(
    dishes: Dishes,
    prior: PitmanYorPrior,
    stirling_table: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    table_deltas = np.arange(1, stirling_table.shape[1])[:, None] - dishes.tables
    parent_probs = dishes.parent * (1 + table_deltas / dishes.parent_customers)
    new_table_weights = (
        prior.opening_weight(dishes.restaurant_tables + table_deltas) * parent_probs
    )
    log_weights = stirling_table.T.take(dishes.customers, axis=1)
    log_weights[1:] += np.cumsum(np.log(new_table_weights), axis=0)
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
    return 1 + (cum_weights < rng.random(len(dishes.customers)) * cum_weights[-1]).sum(
        axis=0
    )


def _sample_saddle_point(
    dishes: Dishes, prior: PitmanYorPrior, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts from a binomial centred on the saddle-point estimate.

    The saddle point s solves c = weight * (1 - s) * s ** (discount - 1).
    """
    weight = prior.opening_weight(dishes.restaurant_tables) * dishes.parent
    low = np.full(len(weight), -700.0)
    high = np.zeros(len(weight))
    for _ in range(60):
        log_s = (low + high) / 2
        scaled_customers = dishes.customers * np.exp((1 - prior.discount) * log_s)
        too_low = -weight * np.expm1(log_s) > scaled_customers
        low = np.where(too_low, log_s, low)
        high = np.where(too_low, high, log_s)
    expected_tables = -weight * np.expm1(prior.discount * high) / prior.discount
    return 1 + rng.binomial(
        dishes.customers - 1, np.minimum(expected_tables / dishes.customers, 1)
    )
