"""Bootstrap confidence intervals for both models' parameters and for total predicted customer lifetime value.

Uses the Poisson bootstrap: each replicate assigns every customer a Poisson(1) weight.
Weights are derived from a hash of the customer and replicate ids, so resamples need no shuffle, are never
materialized, and are deterministic across passes and executor failures. Each fitting pass reads every customer
once and computes their weights inside the task.
"""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import nested_literal
from tillmark.models import fitting
from tillmark.models.fitting import (
    PURCHASE_PENALTY,
    PURCHASES,
    SPEND,
    SPEND_PENALTY,
    ConvergenceError,
    ModelFamily,
    Fit,
)
from tillmark.models.likelihoods import POISSON_CDF
from tillmark.models.scoring import Model, PurchaseModel, SpendModel
from tillmark.models.value import DEFAULT_MONTHS, lifetime_value
from tillmark.runtime import checkpoint, run_in_parallel, spread
from tillmark.sources.tables import create_literal_table

_ORIGINAL_SAMPLE_ID = 0
_SCHEMA = "quantity string, estimate double, std_error double, lower double, upper double, replicate_count int"


def resample(customers: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return a row per customer and replicate (``model``) with a nonzero ``weight``. Model 0 is the original sample."""
    poisson_cases = " ".join(
        f"WHEN _draw < {bound!r}D THEN {count}"
        for count, bound in enumerate(POISSON_CDF.tolist())
    )
    return (
        customers.withColumn(
            "model",
            F.explode(F.sequence(F.lit(_ORIGINAL_SAMPLE_ID), F.lit(replicates))),
        )
        .withColumn(
            "_draw", F.xxhash64(F.lit(seed), "customer_id", "model") / 2.0**64 + 0.5
        )
        .withColumn(
            "weight",
            F.expr(
                f"CASE WHEN model = {_ORIGINAL_SAMPLE_ID} THEN 1 {poisson_cases} ELSE {len(POISSON_CDF)} END"
            ),
        )
        .filter("weight > 0")
        .drop("_draw")
    )


def bootstrap_intervals(
    summary: DataFrame,
    *,
    replicates: int = 100,
    level: float = 0.95,
    months: int = DEFAULT_MONTHS,
    seed: int = 0,
    accept_limit: bool = False,
) -> DataFrame:
    """Return the estimate, standard error and confidence interval for each parameter and for ``total_clv``.

    Both models are refitted on every replicate in shared passes, warm-started from the point estimate.
    A replicate's ``total_clv`` uses its own customers and parameters, scaled to the actual customer count.
    ``lower`` and ``upper`` are percentiles over all replicates. Dropping any would narrow the interval, so a replicate
    that cannot be fitted raises. ``accept_limit`` also accepts fits whose objective plateaus without a minimum.
    """
    if replicates < 2 or not 0 < level < 1:
        raise ValueError(
            "intervals need at least two replicates and a level between 0 and 1"
        )
    spark = summary.sparkSession
    customers = checkpoint(spread(checkpoint(summary).frame))
    resampled_df = resample(customers.frame, replicates, seed)
    seeded_df = customers.frame.withColumn(
        "draw", F.xxhash64(F.lit(seed), "customer_id")
    )

    def fit_replicates(
        family: ModelFamily, original_fit: Fit | None, penalty: float
    ) -> dict[int, Model]:
        if original_fit is None:
            return {}
        stats = fitting.compute_model_stats(
            family, resampled_df.filter(F.col("model") != _ORIGINAL_SAMPLE_ID)
        ).collect()
        fits = fitting.fit_models(
            family,
            seeded_df,
            {row.model: row.asDict() for row in stats},
            penalty,
            original_fit.model,
        )
        if len(fits) < replicates:
            raise ConvergenceError(
                f"{replicates - len(fits)} of {replicates} replicates have nothing to fit"
            )
        replicate_models = {
            key: fit.checked(accept_limit=accept_limit).model
            for key, fit in fits.items()
        }
        return {_ORIGINAL_SAMPLE_ID: original_fit.model, **replicate_models}

    purchase_models, spend_models = run_in_parallel(
        spark,
        lambda: fit_replicates(
            PURCHASES, fitting.fit_purchase_model(customers.frame), PURCHASE_PENALTY
        ),
        lambda: fit_replicates(
            SPEND, fitting.fit_spend_model(customers.frame, saved=True), SPEND_PENALTY
        ),
    )
    results = {
        key: asdict(purchase_models[key]) | asdict(spend_models[key])
        for key in purchase_models.keys() & spend_models.keys()
    }
    if not results:
        return create_literal_table(spark, [], _SCHEMA)
    for key, mean_clv in _compute_mean_clv(
        resampled_df, results, replicates, months
    ).collect():
        results[key]["total_clv"] = mean_clv * customers.rows

    point_estimates = results.pop(_ORIGINAL_SAMPLE_ID)
    rows = []
    for name, estimate in point_estimates.items():
        values = [result[name] for result in results.values()]
        bounds = np.quantile(
            values, [(1 - level) / 2, (1 + level) / 2], method="median_unbiased"
        )
        rows.append((name, estimate, np.std(values, ddof=1), *bounds, len(values)))
    return create_literal_table(spark, rows, _SCHEMA)


def _compute_mean_clv(
    resampled_df: DataFrame, parameters: dict[int, dict], replicates: int, months: int
) -> DataFrame:
    schema = f"array<struct<{PurchaseModel.schema()}, {SpendModel.schema()}>>"
    parameters_by_model = nested_literal(
        [parameters.get(key) for key in range(replicates + 1)], schema
    )
    scoring_df = (
        resampled_df.withColumn("_own", parameters_by_model[F.col("model")])
        .filter("_own IS NOT NULL")
        .select("*", "_own.*")
    )
    clv = lifetime_value(
        PurchaseModel.from_columns(), SpendModel.from_columns(), months
    )
    total_clv = F.coalesce(F.sum(F.col("weight") * clv), F.lit(0.0))
    return scoring_df.groupBy("model").agg(
        (total_clv / F.sum("weight")).alias("mean_value")
    )
