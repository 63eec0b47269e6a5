"""Fitting and validation queries for the purchase (BG/NBD) and spend (Gamma-Gamma) models."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import ratings, valuation
from tillmark.models import validation
from tillmark.models.bootstrap import bootstrap_intervals
from tillmark.models.fitting import fit_purchase_model, fit_spend_model, log_likelihood
from tillmark.models.grouped import fit_purchase_models
from tillmark.models.scoring import PurchaseModel, SpendModel
from tillmark.models.store import save_fit
from tillmark.operators.lifetime import Frequency, lifetime_summary, purchase_history
from tillmark.plans.inputs import (
    ANALYSIS_TIME,
    HOLDOUT_START,
    PURCHASE_MODEL,
    SECOND_YEAR_SHEET,
    SPEND_MODEL,
    invoice_lines,
)
from tillmark.runtime import make_run_path
from tillmark.sources.tables import read_table


def predicted_cltv_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models on the ledger and export the predicted CLV and tier of each repeat customer."""
    output = make_run_path(spark, "fitted_value")
    return valuation.fit_and_predict_value(
        invoice_lines(spark, folder), ANALYSIS_TIME, output=output
    )


def predicted_cltv_all_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models on the ledger and export each customer's predicted CLV and tier, including one-time buyers."""
    output = make_run_path(spark, "all_buyers_value")
    return valuation.value_all_buyers(
        invoice_lines(spark, folder), ANALYSIS_TIME, output=output
    )


def predicted_cltv_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models on the second-year workbook sheets and export each customer's predicted CLV and tier."""
    files = read_table(spark, folder, "workbooks")
    output = make_run_path(spark, "workbook_predictions")
    return valuation.fit_and_predict_workbooks(
        files, SECOND_YEAR_SHEET, output, ANALYSIS_TIME
    )


def bgnbd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the purchase model on all repeat customers and save its parameters."""
    return _fit_and_save_purchase_model(spark, folder, "invoices")


def bgnbd_fit_all_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the purchase model on repeat purchase counts, including one-time buyers, and save its parameters."""
    return _fit_and_save_purchase_model(spark, folder, "repeat")


def bgnbd_fit_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a purchase model for each country with at least 30 repeat customers."""
    return fit_purchase_models(
        purchase_history(invoice_lines(spark, folder), ANALYSIS_TIME, by=["country"]),
        "country",
    )


def gamma_gamma_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the spend model on all repeat customers and save its parameters."""
    return save_fit(
        spark,
        SpendModel,
        fit_spend_model(_load_lifetime_summary(spark, folder)),
        make_run_path(spark, "spend_model"),
    )


def bgnbd_loglik(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored purchase model's log-likelihood on current customer data."""
    return log_likelihood(_load_purchase_history(spark, folder), PURCHASE_MODEL)


def gamma_gamma_loglik(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored spend model's log-likelihood on current customer data."""
    return log_likelihood(_load_lifetime_summary(spark, folder), SPEND_MODEL)


def frequency_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and expected customer counts for purchase frequencies 0 to 6."""
    return validation.frequency_calibration(
        _load_purchase_history(spark, folder), PURCHASE_MODEL
    )


def holdout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the purchase model, using the last 12 weeks as the holdout period."""
    return validation.run_backtest(invoice_lines(spark, folder), HOLDOUT_START)


def holdout_backtest_all_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the purchase model on repeat purchase counts, including one-time buyers."""
    backtest = validation.run_backtest(
        invoice_lines(spark, folder), HOLDOUT_START, frequency="repeat"
    )
    return backtest.filter("predicted_count IS NOT NULL").withColumnRenamed(
        "frequency", "repeat_count"
    )


def rating_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare segment, historical CLV and predicted CLV ratings against actual spend in the 12-week holdout."""
    return ratings.compare_ratings(
        invoice_lines(spark, folder), HOLDOUT_START, make_run_path(spark, "ratings")
    )


def holdout_errors_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout forecast errors, grouped by historical purchase frequency."""
    return validation.compute_forecast_errors(
        holdout_backtest(spark, folder), "frequency"
    )


def spend_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Check the spend model's assumption that spend per purchase is independent of purchase frequency."""
    return validation.spend_independence(_load_lifetime_summary(spark, folder))


def penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search the purchase model's regularization penalty by forecast error on the 12-week holdout."""
    return validation.grid_search_penalties(
        invoice_lines(spark, folder), HOLDOUT_START, (0.0001, 0.001, 0.01, 0.1)
    )


def clv_bootstrap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for all seven model parameters and total predicted CLV."""
    return bootstrap_intervals(_load_lifetime_summary(spark, folder))


def _load_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime_summary(invoice_lines(spark, folder), ANALYSIS_TIME)


def _load_purchase_history(
    spark: SparkSession, folder: str, frequency: Frequency = "invoices"
) -> DataFrame:
    return purchase_history(
        invoice_lines(spark, folder), ANALYSIS_TIME, frequency=frequency
    )


def _fit_and_save_purchase_model(
    spark: SparkSession, folder: str, frequency: Frequency
) -> DataFrame:
    fit = fit_purchase_model(_load_purchase_history(spark, folder, frequency))
    return save_fit(spark, PurchaseModel, fit, make_run_path(spark, "purchase_model"))
