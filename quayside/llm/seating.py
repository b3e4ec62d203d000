"""Gibbs sampling of table counts in the Chinese restaurant process under a Pitman-Yor prior.

Predictions depend on the seating arrangement only through each dish's table count, so those counts are
sampled directly, marginalising out customer assignments (Buntine and Hutter, 2010). Dishes in a restaurant
are coupled through its total table count. One auxiliary gamma variable per restaurant makes them
conditionally independent, so all dishes can be resampled in parallel on any number of machines.
"""

from dataclasses import dataclass

import numpy as np

# Dishes with more customers use a saddle-point approximation, whose error decreases as the customer count grows.
MAX_EXACT_CUSTOMERS = 512

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class PitmanYor:
    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def new_table_mass(self, n_tables: np.ndarray | int) -> np.ndarray | float:
        return self.strength + self.discount * n_tables

    def draw_pull(
        self, n_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary gamma variable given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + n_tables)

    def typical_tables(self, n_customers: np.ndarray) -> np.ndarray:
        """Return initial table counts for the sampler."""
        return np.rint(n_customers**self.discount).astype(np.int64)

    def draw_tables(
        self, n_customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts. A dish's weight is its restaurant's auxiliary variable times its parent probability.

        The probability of ``t`` tables is proportional to ``S(n_customers, t) * weight ** t``, where the
        generalised Stirling number ``S`` sums over all assignments of the customers to those tables.
        """
        n_tables = np.minimum(n_customers, 1)
        order = np.argsort(
            np.minimum(n_customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint16),
            kind="stable",
        )
        group_ends = np.cumsum(
            np.bincount(
                np.minimum(n_customers, MAX_EXACT_CUSTOMERS + 1),
                minlength=MAX_EXACT_CUSTOMERS + 2,
            )
        )
        log_stirling = np.zeros(1)
        for count in range(
            2, min(int(n_customers.max(initial=0)), MAX_EXACT_CUSTOMERS) + 1
        ):
            existing_table_term = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(existing_table_term, -np.inf),
                np.append(-np.inf, log_stirling),
            )
            if len(dish_indices := order[group_ends[count - 1] : group_ends[count]]):
                logits = log_stirling + np.log(weights[dish_indices])[
                    :, None
                ] * np.arange(count)
                cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                    axis=1
                )
                n_tables[dish_indices] = 1 + (
                    cumulative < rng.random((len(dish_indices), 1)) * cumulative[:, -1:]
                ).sum(axis=1)
        approx_indices = order[group_ends[MAX_EXACT_CUSTOMERS] :]
        n_tables[approx_indices] = 1 + self._draw_further_tables(
            n_customers[approx_indices] - 1, weights[approx_indices], rng
        )
        return n_tables

    def _draw_further_tables(
        self,
        n_extra_customers: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample extra tables from a binomial moment-matched at the saddle point, found by bisection on its logit."""
        low = np.full(len(n_extra_customers), -100.0)
        high = np.full(len(n_extra_customers), 600.0)
        for _ in range(_BISECTION_STEPS):
            logit = (low + high) / 2
            log_expected_customers = (
                np.log(weights)
                - np.logaddexp(0, -logit)
                + (1 - self.discount) * np.logaddexp(0, logit)
            )
            low, high = np.where(
                log_expected_customers < np.log(n_extra_customers),
                (logit, high),
                (low, logit),
            )
        mean = (
            -weights * np.expm1(-self.discount * np.logaddexp(0, low)) / self.discount
        )
        variance_reduction = n_extra_customers / (1 + (1 - self.discount) * np.exp(low))
        n_trials = np.clip(
            np.rint(mean**2 / variance_reduction),
            np.ceil(mean),
            100 * n_extra_customers,
        ).astype(np.int64)
        return np.minimum(
            rng.binomial(n_trials, mean / np.maximum(n_trials, 1)), n_extra_customers
        )
