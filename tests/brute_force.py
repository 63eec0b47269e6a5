"""Reference implementations of the published models, solved without derivatives or series transformations."""

import math

import numpy as np
import pandas as pd


def log_gamma(z):
    distinct, index = np.unique(z, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[index]


def purchase_log_likelihood(parameters, x, recency, tenure):
    r, alpha, a, b = parameters
    gammas = (
        log_gamma(r + x)
        - log_gamma(r)
        + log_gamma(a + b)
        + log_gamma(b + x)
        - log_gamma(b)
        - log_gamma(a + b + x)
    )
    churn_term = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + recency),
        -np.inf,
    )
    return (
        gammas
        + r * np.log(alpha)
        + np.logaddexp(-(r + x) * np.log(alpha + tenure), churn_term)
    )


def spend_log_likelihood(parameters, x, m):
    p, q, v = parameters
    gammas = log_gamma(p * x + q) - log_gamma(p * x) - log_gamma(q)
    return (
        gammas
        + q * np.log(v)
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(x * m + v)
    )


def fit_reference_purchase_model(
    customers: pd.DataFrame, penalty: float = 0.001
) -> tuple[float, ...]:
    """Fit the BG/NBD model and return r, alpha, a, b and the objective value."""
    scale = customers.tenure.max()
    data = (
        customers.frequency.to_numpy(),
        customers.recency.to_numpy() / scale,
        customers.tenure.to_numpy() / scale,
    )
    r, alpha, *rest = _minimize(
        lambda theta: penalty * theta @ theta
        - purchase_log_likelihood(theta, *data).mean(),
        4,
    )
    return r, alpha * scale, *rest


def fit_reference_spend_model(
    customers: pd.DataFrame, penalty: float = 0.01
) -> tuple[float, ...]:
    """Fit the Gamma-Gamma model and return p, q, v and the objective value."""
    data = customers.frequency.to_numpy(), customers.monetary.to_numpy()
    return _minimize(
        lambda theta: penalty * theta @ theta
        - spend_log_likelihood(theta, *data).mean(),
        3,
    )


def forecast_purchases(
    parameters, weeks: float, x: int, recency: float, tenure: float
) -> float:
    """Return expected purchases as the sum over n of P(more than n purchase opportunities) * P(active after n)."""
    r, alpha, a, b = parameters[:4]
    n = np.arange(5_000)
    z = weeks / (alpha + tenure + weeks)
    log_ratios = np.log((r + x + n[:-1]) * z / n[1:])
    pmf = np.exp((r + x) * np.log1p(-z) + np.concatenate([[0], np.cumsum(log_ratios)]))
    tail_probs = np.cumsum(pmf[::-1])[::-1] - pmf
    survival_probs = np.concatenate(
        [[1], np.cumprod((b + x + n[:-1]) / (a + b + x + n[:-1]))]
    )
    log_odds = (
        math.log(a / (b + x - 1))
        + (r + x) * math.log((alpha + tenure) / (alpha + recency))
        if x
        else -math.inf
    )
    return float(tail_probs @ survival_probs * np.exp(-np.logaddexp(0, log_odds)))


def forecasts(parameters, weeks: float, customers: pd.DataFrame) -> np.ndarray:
    return np.array(
        [
            forecast_purchases(parameters, weeks, c.frequency, c.recency, c.tenure)
            for c in customers.itertuples()
        ]
    )


def fitted_predictions(
    summary: pd.DataFrame, purchase_history: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Fit both models and add purchase forecasts, expected spend, three-month CLV and segment to the summary."""
    history = summary if purchase_history is None else purchase_history
    purchase_params, (p, q, v, _) = fit_reference_purchase_model(
        history
    ), fit_reference_spend_model(summary)
    spend = (
        p * (v + summary.frequency * summary.monetary) / (p * summary.frequency + q - 1)
    )
    monthly = np.diff(
        [forecasts(purchase_params, 4.345 * month, history) for month in (1, 2, 3)],
        axis=0,
        prepend=0,
    )
    clv = spend * sum(
        purchases / 1.01**month for month, purchases in enumerate(monthly, start=1)
    )
    horizons = {
        f"weeks_{weeks}": forecasts(purchase_params, weeks, history)
        for weeks in (1, 4, 12)
    }
    return summary.assign(
        **horizons, spend=spend, clv=clv, segment=pd.qcut(clv, 4, labels=list("DCBA"))
    )


def _minimize(objective, num_params: int) -> tuple[float, ...]:
    """Minimize by simplex search over log-parameters, restarting once because a simplex can degenerate and stall."""

    def evaluate(point):
        return objective(np.exp(point)), tuple(point)

    best_point = np.zeros(num_params)
    for width in (1, 0.01):
        simplex = sorted(
            map(evaluate, [best_point, *(best_point + width * np.eye(num_params))])
        )
        while simplex[-1][0] - simplex[0][0] > 1e-12:
            points = np.array([point for _, point in simplex])
            centroid = points[:-1].mean(axis=0)
            trial = min(
                evaluate(centroid + step * (centroid - points[-1]))
                for step in (2, 1, 0.5, -0.5)
            )
            simplex = sorted(
                [*simplex[:-1], trial]
                if trial < simplex[-1]
                else map(evaluate, (points + points[0]) / 2)
            )
        value, best_point = simplex[0]
    return *np.exp(best_point), value
