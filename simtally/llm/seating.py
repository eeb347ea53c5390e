"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. These counts are
conditionally independent given two auxiliary gamma variables, one for the restaurant and one for
the parent's probability of the dish, so all dishes can be resampled in parallel.

Sampling is deterministic given a 64-bit seed. Every task that processes a dish therefore samples
the same table count for it, including on task retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from simtally.llm.arrays import combine_hashes

# Up to this many customers, a dish's table count is sampled from the exact distribution.
EXACT_CUSTOMERS = 64
_POISSON_MEAN = 15
_NEWTON_STEPS = 5


def derive_seeds(seeds: np.ndarray, *salts: int) -> np.ndarray:
    """Derive seeds for an independent sample by hashing in each salt."""
    for salt in salts:
        seeds = combine_hashes(seeds, np.uint64(salt + 1))
    return seeds


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1)."""
    return ((seeds >> np.uint64(12)).view(np.int64) + 0.5) / 2.0**52


def sample_normal(seeds: np.ndarray) -> np.ndarray:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    return np.sqrt(-2 * np.log(uniform(seeds))) * np.cos(
        2 * np.pi * uniform(derive_seeds(seeds, 0))
    )


def sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates for positive shapes by Marsaglia-Tsang (2000) rejection sampling."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    for attempt in count(step=2):
        if not len(pending):
            # Correct for sampling with shape + 1, which the method requires for shapes below 1.
            return np.maximum(samples * uniform(seeds) ** (1 / shapes), 1e-100)
        shifted_shape = shapes[pending] + 2 / 3
        normal = sample_normal(derive_seeds(seeds[pending], attempt))
        root = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-100)
        factor = root * root * root
        samples[pending] = shifted_shape * factor
        bound = normal**2 / 2 + shifted_shape * (1 - factor + np.log(factor))
        pending = pending[
            np.log(uniform(derive_seeds(seeds[pending], attempt + 1))) >= bound
        ]


@dataclass(frozen=True)
class RestaurantPrior:
    """The discount and concentration shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, the concentration above 0"
            )

    def mass(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return a dish's unnormalized predictive probability.

        To normalize, divide by the sum of the restaurant's customer count and the concentration.
        """
        backoff_mass = self.concentration + self.discount * total_tables
        return customers - self.discount * tables + backoff_mass * parent_prob

    def draw_openness(self, total_tables: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample each restaurant's new-table weight, before scaling by the parent probability.

        The product of ``concentration + discount * k`` over the tables is a gamma integral, and
        this samples its variable of integration.
        """
        return self.discount * sample_gamma(
            self.concentration / self.discount + total_tables, seeds
        )

    def draw_tables(
        self, customers: np.ndarray, table_weights: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Resample the table count for each dish.

        The probability of ``t`` tables is proportional to ``S(customers, t) * table_weight ** t``,
        where the generalized Stirling number ``S`` sums the weights of all seating arrangements
        with ``t`` tables.
        """
        tables = np.minimum(customers, 1)
        log_weights = np.log(table_weights)
        sizes = np.minimum(customers, EXACT_CUSTOMERS + 1).astype(np.uint8)
        order = np.argsort(sizes, kind="stable")
        buckets = np.split(
            order, np.searchsorted(sizes[order], range(1, EXACT_CUSTOMERS + 2))
        )
        log_stirling = self.log_stirling(EXACT_CUSTOMERS)
        for size in range(2, EXACT_CUSTOMERS + 1):
            dishes = buckets[size]
            support = np.arange(1, size + 1)[:, None]
            logits = log_stirling[size, support] + support * log_weights[dishes]
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            tables[dishes] += (
                cumulative < uniform(seeds[dishes]) * cumulative[-1]
            ).sum(axis=0)
        frequent_dishes = buckets[-1]
        tables[frequent_dishes] += self._more_tables(
            customers[frequent_dishes] - 1,
            log_weights[frequent_dishes],
            seeds[frequent_dishes],
        )
        return tables

    def log_stirling(self, max_count: int) -> np.ndarray:
        """Return a lookup table of ``log S(customers, tables)``, with both up to ``max_count``."""
        log_s = np.full((max_count + 1, max_count + 1), -np.inf)
        log_s[0, 0] = 0
        for n in range(max_count):
            log_existing_weights = np.log(n - self.discount * np.arange(1, n + 1))
            log_s[n + 1, 1 : n + 1] = log_s[n, 1 : n + 1] + log_existing_weights
            log_s[n + 1, 1:] = np.logaddexp(log_s[n + 1, 1:], log_s[n, :-1])
        return log_s

    def _more_tables(
        self, customers: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample additional tables for large customer counts using a saddle-point approximation.

        At the saddle point ``z``, ``weight * z * (1 - z) ** (discount - 1)`` equals ``customers``.
        """
        discount = self.discount
        log_ratio = np.log(customers) - log_weights
        logit = np.maximum(log_ratio, log_ratio / (1 - discount))
        for _ in range(_NEWTON_STEPS):
            log_z = np.minimum(logit, 0) - np.log1p(np.exp(-np.abs(logit)))
            log_one_minus_z = log_z - logit
            slope = 1 - discount * np.exp(log_z)
            logit -= (log_z + (discount - 1) * log_one_minus_z - log_ratio) / slope
        mean = -np.exp(log_weights) * np.expm1(discount * log_one_minus_z) / discount
        variance = np.maximum(mean - customers * np.exp(log_one_minus_z) / slope, 0)
        samples = np.rint(mean + np.sqrt(variance) * sample_normal(seeds))

        use_poisson = mean < _POISSON_MEAN
        counts = np.arange(1, 4 * _POISSON_MEAN)[:, None]
        pmf = np.cumprod(
            np.vstack((np.exp(-mean[use_poisson]), mean[use_poisson] / counts)), axis=0
        )
        samples[use_poisson] = (
            np.cumsum(pmf, axis=0) < uniform(seeds[use_poisson])
        ).sum(axis=0)
        return np.clip(samples, 0, customers).astype(np.int64)
