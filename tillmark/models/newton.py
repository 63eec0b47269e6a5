"""Newton optimizer for model fitting: uses the aggregates from one Spark pass to choose the next parameters."""

from enum import Enum

import numpy as np

# Steps are in log space. Convergence is quadratic, so a final step of 2e-3 leaves an error near 1e-5.
_STEP_TOLERANCE = 2e-3
_MAX_STEP_SIZE = 2.0
# Steps shrink near a minimum. Large steps with no improvement mean a parameter tends to zero or infinity.
_DIVERGENCE_STEP_THRESHOLD = 0.1
_FLATNESS_TOLERANCE = 1e-10
# An objective that is still decreasing this far from the starting point is treated as unbounded below.
_MAX_LOG_PARAMETER = 60.0
_ROUNDOFF_TOLERANCE = 1e-13


class SearchStatus(Enum):
    """Convergence status of a Newton search."""

    RUNNING = "the limit on passes was reached"
    MINIMUM = "a minimum was found"
    LIMIT = "the objective only levels off as a parameter tends to zero or infinity"
    FAILED = "the objective falls without bound or cannot be improved"


class NewtonSearch:
    """Minimizes ``-mean log-likelihood + sum(penalties * parameters ** 2)`` over positive parameters.

    The caller evaluates the likelihood at ``trial`` and passes it to ``update`` until ``outcome`` is no longer
    ``RUNNING``. With an exact Hessian, this takes about six passes over the data.
    """

    def __init__(self, start: np.ndarray, penalties: np.ndarray):
        self.penalties = np.asarray(penalties, dtype=float)
        self.start = self.best = self.trial = np.asarray(start, dtype=float)
        self.objective = np.inf
        self.outcome = SearchStatus.RUNNING
        self._step = np.zeros_like(self.start)
        self._reach = _MAX_STEP_SIZE

    def update(self, means: np.ndarray) -> None:
        """Advance the search given the mean log-likelihood, gradient and Hessian upper triangle at ``trial``."""
        objective, gradient, hessian = self._in_log_space(means)
        if np.isfinite(
            means
        ).all() and objective <= self.objective + _ROUNDOFF_TOLERANCE * (
            1 + abs(objective)
        ):
            self.best, self.objective = self.trial, objective
            self._reach = min(_MAX_STEP_SIZE, 2 * self._reach)
            self._aim(gradient, hessian)
        else:
            self._reach = min(self._reach, np.abs(self._step).max()) / 4
            if self._reach < _FLATNESS_TOLERANCE:
                self.outcome = SearchStatus.FAILED
        if self.outcome is SearchStatus.RUNNING:
            self.trial = self.best * np.exp(
                self._step * min(1.0, self._reach / np.abs(self._step).max())
            )

    def _aim(self, gradient: np.ndarray, hessian: np.ndarray) -> None:
        # Using absolute eigenvalues gives a descent direction even where the objective is not convex.
        scale = 1 / np.sqrt(np.maximum(np.abs(np.diag(hessian)), 1e-100))
        eigvals, eigvecs = np.linalg.eigh(hessian * np.outer(scale, scale))
        self._step = -scale * (
            eigvecs
            @ (eigvecs.T @ (gradient * scale) / np.maximum(np.abs(eigvals), 1e-12))
        )
        predicted_decrease = -gradient @ self._step / 2
        step_size = np.abs(self._step).max()
        is_convex = eigvals.min() > 0
        if step_size < _STEP_TOLERANCE and is_convex:
            self.best, self.objective = (
                self.best * np.exp(self._step),
                self.objective - predicted_decrease,
            )
            self.outcome = SearchStatus.MINIMUM
        elif predicted_decrease < _FLATNESS_TOLERANCE and (
            step_size > _DIVERGENCE_STEP_THRESHOLD or not is_convex
        ):
            self.outcome = SearchStatus.LIMIT
        elif np.abs(np.log(self.best / self.start)).max() > _MAX_LOG_PARAMETER:
            self.outcome = SearchStatus.FAILED

    def _in_log_space(self, means: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        params, n_params = self.trial, len(self.trial)
        upper = np.zeros((n_params, n_params))
        upper[np.triu_indices(n_params)] = means[1 + n_params :]
        gradient = (2 * self.penalties * params - means[1 : 1 + n_params]) * params
        hessian = (
            np.diag(2 * self.penalties) - upper - np.triu(upper, 1).T
        ) * np.outer(params, params)
        return (
            self.penalties @ params**2 - means[0],
            gradient,
            hessian + np.diag(gradient),
        )
