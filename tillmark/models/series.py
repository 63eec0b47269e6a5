"""Expected purchases conditional on the customer being active, computed on the executors.

The formula contains a hypergeometric series. Spark can sum it with ``aggregate``, but interprets the expression
term by term, which is many times slower than vectorized NumPy over a batch of customers.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERMS_PER_CHECK = 8
_SERIES_TOLERANCE = 1e-15


def forecast_purchases_if_active(
    horizons: Sequence[float], discount_rate: float, *columns: pa.Array
) -> pa.Array:
    """Return a list of per-horizon forecasts for each row. ``columns`` are frequency, tenure, r, alpha, a and b."""
    x, tenure, r, alpha, a, b = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    forecasts = np.empty((len(x), len(horizons)))
    for index, horizon in enumerate(horizons):
        z = horizon / (alpha + tenure + horizon)
        # When r is far above a + b + x, the closed form's large alternating terms cause catastrophic cancellation.
        is_unstable = (r + 1 - a - b) * z * np.maximum(a / 2, 1) > a + b + x
        for mask, formula in (
            (~is_unstable, _evaluate_closed_form),
            (is_unstable, _sum_positive_series),
        ):
            forecasts[mask, index] = formula(
                x[mask], z[mask], r[mask], a[mask], b[mask]
            )
    if discount_rate:
        periods = np.arange(1, len(horizons) + 1)
        forecasts = np.cumsum(
            np.diff(forecasts, prepend=0) / (1 + discount_rate) ** periods, axis=1
        )
    values = pa.array(forecasts.ravel(), from_pandas=True)
    return pa.ListArray.from_arrays(
        np.arange(len(x) + 1, dtype=np.int32) * len(horizons), values
    )


def _evaluate_closed_form(
    x: np.ndarray, z: np.ndarray, r: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Evaluate ``c / (a - 1) * (1 - (1 - z) ** (a - 1) * 2F1(a + b - 1 - r, a - 1; c; z))``, with c = a + b + x - 1.

    In this form of the series x appears only in denominators, so high purchase counts cannot overflow it. Dividing
    by a - 1 term by term keeps the result accurate at and near a = 1, where fitted values often lie.
    """
    hyp_a = a + b - 1 - r
    hyp_b = a - 1
    c = a + b + x - 1
    log1m_z = np.log1p(-z)
    first_term = np.divide(
        -np.expm1(hyp_b * log1m_z), hyp_b, out=-log1m_z, where=hyp_b != 0
    )
    return c * first_term - np.exp(hyp_b * log1m_z) * hyp_a * z * _sum_hyp2f1_tail(
        hyp_a, hyp_b, c, z
    )


def _sum_hyp2f1_tail(
    hyp_a: np.ndarray, hyp_b: np.ndarray, c: np.ndarray, z: np.ndarray
) -> np.ndarray:
    """Sum ``2F1(hyp_a, hyp_b; c; z) - 1``, divided by its first term. Each row stops iterating once it converges."""
    sums, term, indices, start = np.ones_like(z), np.ones_like(z), np.arange(len(z)), 1
    while len(indices):
        partial_sum = np.zeros_like(term)
        for j in range(start, start + _TERMS_PER_CHECK):
            term = term * z * (hyp_a + j) * (hyp_b + j) / ((c + j) * (j + 1))
            partial_sum += term
        sums[indices] += partial_sum
        unconverged = np.abs(term) > _SERIES_TOLERANCE * (1 - z) * np.abs(sums[indices])
        indices, term, hyp_a, hyp_b, c, z = (
            values[unconverged] for values in (indices, term, hyp_a, hyp_b, c, z)
        )
        start += _TERMS_PER_CHECK
    return sums


def _sum_positive_series(
    x: np.ndarray, z: np.ndarray, r: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the closed form's value from positive terms: the sum of P(n purchase opportunities) * E[purchases | n]."""
    total = np.zeros_like(z)
    expected_purchases = 0.0
    survival = 1.0
    log_pmf = (r + x) * np.log1p(-z)
    nbd_mean = (r + x) * z / (1 - z)
    n = 0
    while np.any((n <= nbd_mean) | (log_pmf > np.log(_SERIES_TOLERANCE * (1 - z)))):
        expected_purchases = expected_purchases + survival
        survival = survival * (b + x + n) / (a + b + x + n)
        log_pmf = log_pmf + np.log((r + x + n) * z / (n + 1))
        total += np.exp(log_pmf) * expected_purchases
        n += 1
    return total
