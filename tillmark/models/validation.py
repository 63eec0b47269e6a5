"""Goodness-of-fit diagnostics for the models, and holdout backtests of purchase forecasts."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import nested_literal
from tillmark.functions.dates import timestamp_ntz_literal
from tillmark.models.fitting import (
    PURCHASE_PENALTY,
    PURCHASES,
    count_cells,
    fit_models,
    fit_purchase_model,
)
from tillmark.models.scoring import PurchaseModel
from tillmark.operators.cleaning import clean_transactions, filter_before
from tillmark.operators.lifetime import HISTORY_COLUMNS, Frequency, with_history
from tillmark.runtime import checkpoint
from tillmark.sources.tables import create_literal_table


def frequency_calibration(
    summary: DataFrame, model: PurchaseModel, max_purchases: int = 6
) -> DataFrame:
    """Compare observed and modelled customer counts for each ``purchase_count`` from 0 to ``max_purchases``.

    Modelled counts use exact probabilities. These depend only on tenure, so customers are pre-aggregated by tenure.
    """
    counts = range(max_purchases + 1)
    by_tenure = summary.groupBy("tenure").agg(
        F.count("*").alias("customers"),
        *(F.expr(f"count_if(frequency = {n}) AS observed_{n}") for n in counts),
    )
    entries = [
        F.struct(
            F.lit(n).alias("purchase_count"),
            F.sum(f"observed_{n}").alias("observed_customers"),
            F.sum(F.col("customers") * model.count_probability(n)).alias(
                "modelled_customers"
            ),
        )
        for n in counts
    ]
    return (
        by_tenure.agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
        .na.fill(0)
    )


def spend_independence(summary: DataFrame) -> DataFrame:
    """Return one row with the correlation between frequency and spend per purchase, on raw and log scales.

    The spend model assumes the two are independent, and is biased for frequent buyers when they are not.
    """

    def build_correlation_sql(x: str, y: str) -> str:
        return f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"

    return summary.selectExpr(
        "count(1) AS customer_count",
        f"{build_correlation_sql('frequency', 'monetary')} AS correlation",
        f"{build_correlation_sql('ln(frequency)', 'ln(monetary)')} AS log_correlation",
    )


def holdout_summary(
    transactions: DataFrame,
    cutoff: datetime,
    weeks: int,
    frequency: Frequency = "invoices",
) -> DataFrame:
    """Summarize customer history as of ``cutoff``, with the invoice count for the next ``weeks`` as ``actual_count``."""
    purchases = filter_before(
        clean_transactions(transactions, positive_price=True),
        cutoff + timedelta(weeks=weeks),
    )
    invoice_ts = F.col("invoice_date").cast("timestamp_ntz")
    train_ts = F.when(invoice_ts < timestamp_ntz_literal(cutoff), invoice_ts)
    invoices = purchases.groupBy("customer_id", "invoice").agg(
        F.min(train_ts).alias("first"),
        F.max(train_ts).alias("last"),
        F.bool_or(train_ts.isNull()).alias("held_out"),
    )
    totals = invoices.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.count("first").alias("total_transaction"),
        F.count_if("held_out").alias("actual_count"),
    )
    return with_history(totals, cutoff, frequency).select(
        "customer_id", *HISTORY_COLUMNS, "actual_count"
    )


def run_backtest(
    transactions: DataFrame,
    cutoff: datetime,
    weeks: int = 12,
    penalty: float = PURCHASE_PENALTY,
    frequency: Frequency = "invoices",
) -> DataFrame:
    """Fit on data before ``cutoff`` and return each customer's holdout ``predicted_count`` and ``actual_count``."""
    summary = checkpoint(holdout_summary(transactions, cutoff, weeks, frequency)).frame
    fit = fit_purchase_model(summary, penalty)
    predicted = (
        fit.model.expected_purchases(weeks) if fit else F.lit(None).cast("double")
    )
    return summary.select(
        "customer_id", "frequency", predicted.alias("predicted_count"), "actual_count"
    )


def compute_forecast_errors(predictions: DataFrame, by: str) -> DataFrame:
    """Aggregate ``run_backtest`` output per ``by``: customer count, predicted and actual totals, ``rmse`` and ``mae``."""
    error = F.col("predicted_count") - F.col("actual_count")
    return predictions.groupBy(by).agg(
        F.count("*").alias("customer_count"),
        F.sum("predicted_count").alias("predicted_total"),
        F.sum("actual_count").alias("actual_total"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def grid_search_penalties(
    transactions: DataFrame,
    cutoff: datetime,
    penalties: Sequence[float],
    weeks: int = 12,
) -> DataFrame:
    """Backtest each penalty and return its forecast errors; ``is_best`` marks the lowest ``rmse``.

    All fits share the same passes over the data, and evaluation takes one additional pass.
    """
    summary = checkpoint(holdout_summary(transactions, cutoff, weeks)).frame
    cells = count_cells(PURCHASES, summary)
    penalty_grid = dict(enumerate(sorted(set(penalties)))) if cells.rows else {}
    replicated_cells = cells.frame.withColumn(
        "model", F.explode(nested_literal(list(penalty_grid), "array<int>"))
    )
    fits = fit_models(
        PURCHASES,
        replicated_cells,
        dict.fromkeys(penalty_grid, cells.stats),
        penalty_grid,
    )

    models = [
        {"penalty": penalty_grid[key], **asdict(fit.checked().model)}
        for key, fit in fits.items()
    ]
    model_columns = F.inline(
        nested_literal(
            models, f"array<struct<penalty double, {PurchaseModel.schema()}>>"
        )
    )
    predicted = PurchaseModel.from_columns().expected_purchases(weeks)
    predictions = summary.select("*", model_columns).withColumn(
        "predicted_count", predicted
    )
    errors = compute_forecast_errors(predictions, "penalty").drop("customer_count")
    ranked = sorted(errors.collect(), key=lambda row: (row.rmse, row.penalty))
    rows = [(*row, rank == 0) for rank, row in enumerate(ranked)]
    return create_literal_table(
        transactions.sparkSession,
        sorted(rows),
        f"{errors.schema.toDDL()}, is_best boolean",
    )
