"""Fit a separate purchase model for each customer group, such as each country."""

import math
from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.models.fitting import (
    PURCHASE_PENALTY,
    PURCHASES,
    count_cells,
    fit_models,
    compute_model_stats,
)
from tillmark.models.newton import SearchStatus
from tillmark.models.scoring import PurchaseModel
from tillmark.quality import report_quality_issue
from tillmark.runtime import checkpoint
from tillmark.sources.tables import create_literal_table


def fit_purchase_models(
    customers: DataFrame,
    by: str,
    *,
    penalty: float = PURCHASE_PENALTY,
    min_customers: int = 30,
    models_at_once: int = 1_000,
) -> DataFrame:
    """Return one row per value of ``by`` with ``customer_count``, the four fitted parameters and ``objective``.

    Each group's customers are distributed across all tasks, so skewed group sizes do not cause stragglers.
    Groups that are too small or do not converge get null parameters; the latter are reported as quality issues.
    Optimizer state is held for about ``models_at_once`` groups at a time, regardless of the number of groups.
    """
    cells = count_cells(PURCHASES, customers.filter(F.col(by).isNotNull()), by).frame
    has_min_customers = F.col("customers") >= min_customers
    groups = checkpoint(
        compute_model_stats(PURCHASES, cells), to_fit=F.count_if(has_min_customers)
    )
    num_batches = max(1, math.ceil(groups.stats["to_fit"] / models_at_once))
    batch_id_col = F.pmod(F.xxhash64("model"), F.lit(num_batches))
    fitted_dfs = []
    for batch_id in range(num_batches):
        batch_df = _fit_model_batch(
            cells,
            groups.frame.filter(has_min_customers & (batch_id_col == batch_id)),
            by,
            penalty,
        )
        fitted_dfs.append(batch_df if num_batches == 1 else checkpoint(batch_df).frame)
    counts_df = groups.frame.select("model", F.col("customers").alias("customer_count"))
    return counts_df.join(
        reduce(DataFrame.unionByName, fitted_dfs), "model", "left"
    ).withColumnRenamed("model", by)


def _fit_model_batch(
    cells: DataFrame, groups: DataFrame, by: str, penalty: float
) -> DataFrame:
    stats_by_model = {row.model: row.asDict() for row in groups.collect()}
    fits = fit_models(PURCHASES, cells, stats_by_model, penalty)
    rows = []
    for key in stats_by_model:
        fit = fits.get(key)
        if fit and fit.outcome is SearchStatus.MINIMUM:
            rows.append((key, *astuple(fit.model), fit.objective))
        else:
            report_quality_issue(
                f"no purchase model for {by} {key!r}: {fit.outcome.value if fit else 'nothing to fit'}"
            )
    key_type = groups.schema["model"].dataType.simpleString()
    return create_literal_table(
        cells.sparkSession,
        rows,
        f"model {key_type}, {PurchaseModel.schema()}, objective double",
    )
