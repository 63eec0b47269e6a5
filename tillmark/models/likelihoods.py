"""Compute per-customer log-likelihoods, gradients and Hessians, and sum them inside Spark tasks.

Spark has no gamma functions, and the equivalent SQL expressions are too large for the JVM to compile,
so this is the only part of fitting that runs in NumPy. The formulas follow Fader, Hardie and Lee (2005),
"Counting Your Customers the Easy Way", and Fader and Hardie (2013), "The Gamma-Gamma Model of Monetary Value".
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps parameters and data columns to the log-likelihood, its gradient and the upper triangle of its Hessian.
LikelihoodTerms = Callable[..., list[np.ndarray]]

_GAMMA_SHIFT = 8

# The Poisson(1) CDF, truncated where the tail probability is below 1e-13.
POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod(np.maximum(1.0, np.arange(16))))
# The five XXH64 primes.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Return log-gamma and its first two derivatives (digamma and trigamma) as three rows, for z > 0.

    The recurrence relation shifts z into the range where Stirling's series is accurate to about 1e-12.
    """
    product = 1.0
    inverse_sum = 0.0
    inverse_sq_sum = 0.0
    for _ in range(_GAMMA_SHIFT):
        inverse = 1 / z
        product = product * z
        inverse_sum = inverse_sum + inverse
        inverse_sq_sum = inverse_sq_sum + inverse * inverse
        z = z + 1
    log_z, u = np.log(z), 1 / z
    w = u * u
    value = (
        (z - 0.5) * log_z
        - z
        + u * (1 / 12 - w * (1 / 360 - w * (1 / 1260 - w * (1 / 1680 - w / 1188))))
    )
    digamma = (
        log_z
        - u / 2
        - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w * (1 / 240 - w / 132))))
    )
    trigamma = (
        u
        + w / 2
        + u * w * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w * (1 / 30 - w * 5 / 66))))
    )
    return np.stack(
        [
            value + np.log(np.sqrt(2 * np.pi) / product),
            digamma - inverse_sum,
            trigamma + inverse_sq_sum,
        ]
    )


def purchase_terms(
    parameters: np.ndarray, x: np.ndarray, recency: np.ndarray, tenure: np.ndarray
) -> list:
    """Return the BG/NBD log-likelihood and its derivatives with respect to r, alpha, a and b.

    The likelihood is that of an active customer multiplied by one plus the odds of having churned.
    The odds are computed in log space to avoid overflow for large purchase counts.
    """
    r, alpha, a, b = parameters
    lgamma_diff_r, lgamma_diff_b, lgamma_diff_ab = (
        log_gamma(z + x) - log_gamma(z) for z in (r, b, a + b)
    )
    shape = r + x
    tenure_scale = 1 / (alpha + tenure)
    recency_scale = 1 / (alpha + recency)
    inv_shifted_b = 1 / (b + np.maximum(x - 1, 0))
    log_scale_ratio = np.log1p((tenure - recency) * recency_scale)
    log_odds = np.where(
        x > 0, np.log(a * inv_shifted_b) + shape * log_scale_ratio, -np.inf
    )
    log_normalizer = np.logaddexp(0, log_odds)
    p_churned = np.exp(log_odds - log_normalizer)
    p_alive = np.exp(-log_normalizer)
    expected_scale = p_alive * tenure_scale + p_churned * recency_scale

    loglik = (
        lgamma_diff_r[0]
        + lgamma_diff_b[0]
        - lgamma_diff_ab[0]
        + r * np.log(alpha)
        + shape * np.log(tenure_scale)
        + log_normalizer
    )
    gradient = [
        lgamma_diff_r[1] + np.log(alpha * tenure_scale) + p_churned * log_scale_ratio,
        r / alpha - shape * expected_scale,
        p_churned / a - lgamma_diff_ab[1],
        lgamma_diff_b[1] - lgamma_diff_ab[1] - p_churned * inv_shifted_b,
    ]
    curvature = {
        (0, 0): lgamma_diff_r[2],
        (0, 1): 1 / alpha - expected_scale,
        (1, 1): shape * (p_alive * tenure_scale**2 + p_churned * recency_scale**2)
        - r / alpha**2,
        (2, 2): -lgamma_diff_ab[2] - p_churned / a**2,
        (2, 3): -lgamma_diff_ab[2],
        (3, 3): lgamma_diff_b[2] - lgamma_diff_ab[2] + p_churned * inv_shifted_b**2,
    }
    log_odds_gradient = [
        log_scale_ratio,
        shape * (tenure_scale - recency_scale),
        1 / a,
        -inv_shifted_b,
    ]
    hessian = [
        curvature.get((i, j), 0.0)
        + p_churned * p_alive * log_odds_gradient[i] * log_odds_gradient[j]
        for i in range(4)
        for j in range(i, 4)
    ]
    return [loglik, *gradient, *hessian]


def spend_terms(parameters: np.ndarray, x: np.ndarray, monetary: np.ndarray) -> list:
    """Return the Gamma-Gamma log-likelihood and its derivatives with respect to p, q and v."""
    p, q, v = parameters
    shape, total_spend = p * x + q, x * monetary
    lgamma_shape = log_gamma(shape)
    lgamma_px = log_gamma(p * x)
    lgamma_q = log_gamma(q)
    scale = 1 / (total_spend + v)
    log_spend_share = -np.log1p(v / total_spend)
    log_prior_share = np.log(v * scale)
    loglik = (
        lgamma_shape[0]
        - lgamma_px[0]
        - lgamma_q[0]
        + p * x * log_spend_share
        + q * log_prior_share
        - np.log(monetary)
    )
    gradient = [
        x * (lgamma_shape[1] - lgamma_px[1] + log_spend_share),
        lgamma_shape[1] - lgamma_q[1] + log_prior_share,
        q / v - shape * scale,
    ]
    hessian = [
        x * x * (lgamma_shape[2] - lgamma_px[2]),
        x * lgamma_shape[2],
        -x * scale,
        lgamma_shape[2] - lgamma_q[2],
        1 / v - scale,
        shape * scale**2 - q / v**2,
    ]
    return [loglik, *gradient, *hessian]


def sum_terms(
    batches: Iterator[pa.RecordBatch],
    terms: LikelihoodTerms,
    models: Sequence,
    parameters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition to one row per model: the total weight, followed by the weighted sum of each term.

    The input columns are ``model``, ``weight`` and the data columns passed to ``terms``. Row i of ``parameters``
    corresponds to ``models[i]``.
    """
    sums, keys = 0.0, None
    for batch in batches:
        keys = (
            pa.array(models, batch.schema.field("model").type) if keys is None else keys
        )
        indices = pc.index_in(batch["model"], keys).to_numpy()
        weight, *data = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
        )
        row_parameters = parameters.T[
            :, indices[:1] if (indices == indices[:1]).all() else indices
        ]
        with np.errstate(all="ignore"):
            values = [1.0, *terms(row_parameters, *data)]
            sums = sums + np.array(
                [np.bincount(indices, weight * value, len(models)) for value in values]
            )
    if keys is not None:
        has_data = sums[0] > 0
        yield pa.record_batch(
            {
                "model": keys.filter(has_data),
                **{f"sum_{i}": s[has_data] for i, s in enumerate(sums)},
            }
        )


def sum_resampled_terms(
    batches: Iterator[pa.RecordBatch],
    terms: LikelihoodTerms,
    models: Sequence[int],
    parameters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Apply ``sum_terms`` to Poisson bootstrap resamples.

    The input has one row per customer, with a 64-bit ``draw`` hash as its first column.
    """

    def generate_resamples() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in models:
                uniform = (
                    _extend_xxhash64(batch["draw"].to_numpy(), model) / 2.0**64 + 0.5
                )
                weight = np.searchsorted(POISSON_CDF, uniform, side="right")
                weighted = batch.set_column(0, "weight", pa.array(weight))
                yield weighted.add_column(
                    0, "model", pa.array(np.full(len(batch), model, np.int32))
                ).filter(weight > 0)

    return sum_terms(generate_resamples(), terms, models, parameters)


def _extend_xxhash64(hashes: np.ndarray, value: int) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` with the int ``value`` appended to the columns that produced ``hashes``."""
    state = (hashes.view(np.uint64) + _XXHASH_PRIMES[4] + 4) ^ (
        _XXHASH_PRIMES[:1] * value
    )
    state = (state << 23 | state >> 41) * _XXHASH_PRIMES[1] + _XXHASH_PRIMES[2]
    state = (state ^ state >> 33) * _XXHASH_PRIMES[1]
    state = (state ^ state >> 29) * _XXHASH_PRIMES[2]
    return (state ^ state >> 32).view(np.int64)
