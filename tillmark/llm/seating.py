"""Gibbs sampling of Chinese restaurant process seating arrangements under a Pitman-Yor prior.

A restaurant with discount ``d`` and strength ``theta`` seats the ``c`` customers of each dish at ``t`` tables. These
counts are sufficient for prediction. With ``T`` tables in total and ``G`` the probability of a dish under the parent
distribution, their posterior is proportional to::

    theta (theta + d) ... (theta + (T - 1) d)  *  the product over dishes of  S(c, t) G^t

where the generalized Stirling number ``S`` sums the weights of all ways to seat ``c`` customers at ``t`` tables. Given
an auxiliary variable ``z ~ Gamma(theta / d + T)``, the dishes are independent, each with weight ``S(c, t) (d z G)^t``.
Each Gibbs sweep therefore samples ``z`` for every restaurant, then resamples the table counts of all dishes at once.
See Teh (2006), "A Bayesian Interpretation of Interpolated Kneser-Ney", and Buntine and Hutter (2010).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor parameters for one level of the restaurant hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def own_share(self, customers, tables, total_customers) -> np.ndarray:
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def backoff(self, total_tables, total_customers) -> np.ndarray:
        """Return the backoff weight: the probability of a new table, with a dish drawn from the parent distribution."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables, rng: np.random.Generator) -> np.ndarray:
        """Sample ``d z`` for each restaurant. Multiplied by ``G``, it is the weight of an extra table for a dish."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count ``t`` for each dish, with probability proportional to ``S(customers, t) * weight^t``.

    Dishes with up to ``MAX_EXACT_CUSTOMERS`` customers are sampled exactly using Stirling numbers. Larger dishes use a
    normal approximation, so a dish with billions of customers costs no more than a small one.
    """
    tables = np.ones(len(customers), np.int64)
    capped_counts = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.int16)
    order = np.argsort(capped_counts, kind="stable")
    offsets = np.searchsorted(capped_counts[order], np.arange(MAX_EXACT_CUSTOMERS + 2))
    for count in range(2, MAX_EXACT_CUSTOMERS + 1):
        dishes = order[offsets[count] : offsets[count + 1]]
        if len(dishes):
            log_stirling = _log_stirling(discount)[count, 1 : count + 1, None]
            log_weights = log_stirling + np.arange(count)[:, None] * np.log(
                weights[dishes]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
    large_dishes = order[offsets[-1] :]
    mean, variance = _normal_approximation(
        customers[large_dishes], weights[large_dishes], discount
    )
    tables[large_dishes] = np.clip(
        np.rint(rng.normal(mean, np.sqrt(variance))), 1, customers[large_dishes]
    )
    return tables


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` by recurrence: the last customer either opens a new table or joins an existing one."""
    log_values = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    log_values[1, 1] = 0
    for count in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, count + 1)
        log_values[count + 1, tables] = log_values[count, tables] + np.log(
            count - discount * tables
        )
        log_values[count + 1, tables + 1] = np.logaddexp(
            log_values[count + 1, tables + 1], log_values[count, tables]
        )
    return log_values


def _normal_approximation(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count for dishes with many customers.

    Table sizes form a Poisson process, exponentially tilted by ``x`` per customer so that the expected customer count
    is ``weight * x (1 - x)^(d - 1)``. Conditioning on the exact count reduces the variance. Newton's method solves for
    the log-odds of ``x``.
    """
    log_odds = target = np.log(customers / weights)
    for _ in range(20):
        log_complement = -np.logaddexp(0, log_odds)
        log_odds = log_odds - (log_odds + discount * log_complement - target) / (
            1 + discount * np.expm1(log_complement)
        )
    mean = -weights / discount * np.expm1(discount * log_complement)
    complement = np.exp(log_complement)
    variance = np.maximum(
        0,
        mean
        - customers * complement / (complement + (1 - discount) * (1 - complement)),
    )
    # When one table holds nearly all customers, the number of other tables is Poisson, so add that table to the mean.
    return mean + variance / mean, variance
