"""Fit the models by penalized maximum likelihood in a few aggregation passes over the customers.

Customers with identical inputs are first aggregated into weighted rows called *cells*. Each pass sums the
log-likelihood and its derivatives over the cells and returns one row per model for the next parameter update.
Cells have a ``model`` key, so models for different countries or penalties share the same passes. Bootstrap cells
have a ``draw`` hash instead, from which each task derives their weight in every replicate.
"""

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tillmark.functions.columns import none_missing, nested_literal
from tillmark.models import likelihoods
from tillmark.models.newton import NewtonSearch, SearchStatus
from tillmark.models.scoring import Model, PurchaseModel, SpendModel
from tillmark.quality import (
    DataQualityError,
    TypeFamily,
    report_quality_issue,
    require_columns,
)
from tillmark.runtime import Checkpoint, checkpoint, measure

PURCHASE_PENALTY = 0.001
SPEND_PENALTY = 0.01
MAX_PASSES = 100

SummaryStats = Mapping[str, float]
Parameters = Mapping[Hashable, Sequence[float]]


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge."""


@dataclass(frozen=True)
class Fit:
    """The result of fitting one model."""

    model: Model
    customer_count: int
    objective: float
    outcome: SearchStatus

    def checked(self, *, accept_limit: bool = False) -> Self:
        """Return this fit if it converged to a minimum, otherwise raise ``ConvergenceError``.

        With ``accept_limit``, a fit whose objective only plateaus is reported as a quality issue and returned.
        """
        name = type(self.model).__name__
        if accept_limit and self.outcome is SearchStatus.LIMIT:
            report_quality_issue(f"{name}: {self.outcome.value}; using {self.model}")
        elif self.outcome is not SearchStatus.MINIMUM:
            raise ConvergenceError(f"{name} did not converge: {self.outcome.value}")
        return self


class ModelFamily(ABC):
    """Specification for fitting one type of model.

    Attributes:
        inputs: the customer columns passed to ``terms``.
        discrete: whether enough customers share identical inputs to make pre-aggregation worthwhile.
        valid: a SQL predicate that the inputs must satisfy.
        figures: SQL aggregates over the cells, giving the summary statistics that initialize the optimizer.
    """

    model: type[Model]
    terms: likelihoods.LikelihoodTerms
    inputs: tuple[str, ...]
    discrete: bool
    valid: str
    figures: Mapping[str, str]

    @abstractmethod
    def start(self, stats: SummaryStats) -> list[float]:
        """Return the optimizer's initial parameters."""

    def units(self, stats: SummaryStats) -> np.ndarray:
        """Return the scale of each parameter in the penalty. A zero means the model cannot be fitted."""
        return np.ones(len(self.model.names()))

    def objective_offset(self, stats: SummaryStats) -> float:
        """Return the constant added to the objective by rescaling the data to ``units``."""
        return 0.0


class _PurchaseFamily(ModelFamily):
    """BG/NBD family. The penalty uses times scaled by the maximum tenure, so fits are invariant to the time unit."""

    model = PurchaseModel
    terms = staticmethod(likelihoods.purchase_terms)
    inputs = ("frequency", "recency", "tenure")
    discrete = True
    valid = "frequency >= 0 AND frequency = rint(frequency) AND recency BETWEEN 0 AND tenure"
    figures = {
        "customers": "sum(weight)",
        "purchases": "sum(weight * frequency)",
        "exposure": "sum(weight * tenure)",
        "longest": "max(tenure)",
    }

    def start(self, stats: SummaryStats) -> list[float]:
        return [1.5, 1.25 * stats["exposure"] / stats["purchases"], 1.0, 4.0]

    def units(self, stats: SummaryStats) -> np.ndarray:
        return np.array([1, stats["longest"] if stats["purchases"] else 0, 1, 1])

    def objective_offset(self, stats: SummaryStats) -> float:
        return -stats["purchases"] / stats["customers"] * math.log(stats["longest"])


class _SpendFamily(ModelFamily):
    model = SpendModel
    terms = staticmethod(likelihoods.spend_terms)
    inputs = ("frequency", "monetary")
    discrete = False
    valid = "frequency >= 1 AND frequency = rint(frequency) AND monetary > 0"
    figures = {"customers": "sum(weight)"}

    def start(self, stats: SummaryStats) -> list[float]:
        return [4.0, 0.5, 4.0]


PURCHASES = _PurchaseFamily()
SPEND = _SpendFamily()


def fit_purchase_model(
    customers: DataFrame,
    penalty: float = PURCHASE_PENALTY,
    *,
    accept_limit: bool = False,
) -> Fit | None:
    """Fit BG/NBD on ``frequency``, ``recency`` and ``tenure``. Return None if there are no purchases or no tenure.

    Raises ``ConvergenceError`` if there is no minimizer, as when no customer ever churns. In that case ``accept_limit``
    returns the point where the optimizer stopped. Its forecasts are usable, but ``a`` and ``b`` are not meaningful.
    """
    fit = _fit_single_model(PURCHASES, count_cells(PURCHASES, customers), penalty)
    return fit and fit.checked(accept_limit=accept_limit)


def fit_spend_model(
    customers: DataFrame, penalty: float = SPEND_PENALTY, *, saved: bool = False
) -> Fit | None:
    """Fit Gamma-Gamma on ``frequency`` and ``monetary``. Return None if there are no customers.

    Raises ``ConvergenceError`` if there is no minimizer. Set ``saved`` to skip checkpointing when ``customers``
    is cheap to read on every pass.
    """
    fit = _fit_single_model(SPEND, count_cells(SPEND, customers, saved=saved), penalty)
    return fit and fit.checked()


def log_likelihood(customers: DataFrame, model: Model) -> DataFrame:
    """Return one row with ``customer_count``, ``total_loglik`` and ``mean_loglik`` for the customers under a model."""
    family = PURCHASES if isinstance(model, PurchaseModel) else SPEND
    require_columns(customers, dict.fromkeys(family.inputs, TypeFamily.NUMBER))
    cells = customers.selectExpr("0 AS model", "1 AS weight", *family.inputs)
    return _sum_likelihood_terms(family, cells, {0: astuple(model)}).selectExpr(
        "bigint(coalesce(sum(sum_0), 0)) AS customer_count",
        "sum(sum_1) AS total_loglik",
        "sum(sum_1) / sum(sum_0) AS mean_loglik",
    )


def count_cells(
    family: ModelFamily,
    customers: DataFrame,
    by: str | None = None,
    *,
    saved: bool = False,
) -> Checkpoint:
    """Validate the customers and checkpoint them as weighted cells, using column ``by`` as the model key."""
    require_columns(customers, dict.fromkeys(family.inputs, TypeFamily.NUMBER))
    model_key = F.col(by) if by else F.lit(0)
    input_df = customers.select(
        model_key.alias("model"),
        *(F.col(name).cast("double") for name in family.inputs),
    )
    if family.discrete:
        cells = input_df.groupBy(input_df.columns).agg(F.expr("count(1) AS weight"))
    else:
        cells = input_df.withColumn("weight", F.lit(1))
    is_valid = none_missing(cells, family.inputs) & F.expr(family.valid)
    stats = {
        "invalid": F.sum(F.when(~is_valid, F.col("weight"))),
        **_build_stat_columns(family),
    }
    result = (
        measure(cells, **stats)
        if saved and not family.discrete
        else checkpoint(cells, **stats)
    )
    if invalid_count := result.stats["invalid"]:
        raise DataQualityError(
            f"{invalid_count} customers break the model's condition: {family.valid}"
        )
    return result


def compute_model_stats(family: ModelFamily, cells: DataFrame) -> DataFrame:
    """Return one row per ``model`` with the summary statistics required by ``fit_models``."""
    return cells.groupBy("model").agg(
        *(column.alias(name) for name, column in _build_stat_columns(family).items())
    )


def fit_models(
    family: ModelFamily,
    cells: DataFrame,
    stats_by_model: Mapping[Hashable, SummaryStats],
    penalty: float | Mapping[Hashable, float],
    start: Model | None = None,
) -> dict[Hashable, Fit]:
    """Fit every model in ``stats_by_model`` that has usable data, returning results whether or not they converged.

    Finished models are excluded from later passes, and a failed fit does not stop the others.
    """
    penalties = (
        penalty
        if isinstance(penalty, Mapping)
        else dict.fromkeys(stats_by_model, penalty)
    )
    if not all(value >= 0 for value in penalties.values()):
        raise ValueError("a penalty cannot be negative")
    searches = {
        key: NewtonSearch(
            astuple(start) if start else family.start(stats), penalties[key] / scales**2
        )
        for key, stats in stats_by_model.items()
        if (scales := family.units(stats)).all()
    }
    for _ in range(MAX_PASSES):
        trials = {
            key: search.trial
            for key, search in searches.items()
            if search.outcome is SearchStatus.RUNNING
        }
        if not trials:
            break
        for key, means in _average_likelihood_terms(family, cells, trials).items():
            searches[key].update(means)
    return {
        key: Fit(
            family.model(*search.best.tolist()),
            stats_by_model[key]["customers"],
            float(search.objective) + family.objective_offset(stats_by_model[key]),
            search.outcome,
        )
        for key, search in searches.items()
    }


def _fit_single_model(
    family: ModelFamily, cells: Checkpoint, penalty: float
) -> Fit | None:
    return (
        fit_models(family, cells.frame, {0: cells.stats}, penalty).get(0)
        if cells.rows
        else None
    )


def _build_stat_columns(family: ModelFamily) -> dict[str, Column]:
    return {name: F.expr(aggregate) for name, aggregate in family.figures.items()}


def _average_likelihood_terms(
    family: ModelFamily, cells: DataFrame, parameters: Parameters
) -> dict[Hashable, np.ndarray]:
    """Compute each model's weighted mean likelihood terms in one pass over the cells.

    A single model yields one row per task, so its partial sums are combined on the driver to avoid a shuffle.
    """
    sums_df = _sum_likelihood_terms(family, cells, parameters)
    if len(parameters) > 1:
        sums_df = sums_df.groupBy("model").sum(*sums_df.columns[1:])
    totals = defaultdict(float)
    for key, *values in sums_df.collect():
        totals[key] += np.array(values)
    return {key: total[1:] / total[0] for key, total in totals.items()}


def _sum_likelihood_terms(
    family: ModelFamily, cells: DataFrame, parameters: Parameters
) -> DataFrame:
    """Sum the weight (``sum_0``), log-likelihood (``sum_1``) and derivatives (``sum_2`` on) per partition and model."""
    num_params = len(family.model.names())
    is_resampled = "draw" in cells.columns
    key_type = IntegerType() if is_resampled else cells.schema["model"].dataType
    if is_resampled:
        reducer = likelihoods.sum_resampled_terms
        input_df = cells.select("draw", *family.inputs)
    else:
        model_filter = F.array_contains(
            nested_literal(list(parameters), f"array<{key_type.simpleString()}>"),
            F.col("model"),
        )
        reducer = likelihoods.sum_terms
        input_df = cells.filter(model_filter).select("model", "weight", *family.inputs)
    parameter_matrix = np.array(list(parameters.values()), dtype=float)
    sum_fields = [
        StructField(f"sum_{i}", DoubleType())
        for i in range(2 + num_params + num_params * (num_params + 1) // 2)
    ]
    return input_df.mapInArrow(
        partial(
            reducer,
            terms=family.terms,
            models=list(parameters),
            parameters=parameter_matrix,
        ),
        StructType([StructField("model", key_type), *sum_fields]),
    )
