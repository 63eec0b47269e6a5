"""Purchase, spend and customer lifetime value (CLV) predictions for repeat customers, using the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.jobs import valuation
from tillmark.models import value
from tillmark.operators import lifetime, reports
from tillmark.operators.ranking import top_k
from tillmark.plans.inputs import (
    ANALYSIS_TIME,
    PURCHASE_MODEL,
    SPEND_MODEL,
    invoice_lines,
)
from tillmark.runtime import make_run_path


def lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the raw ledger into model features: recency, tenure, frequency and spend per repeat customer."""
    return lifetime.lifetime_summary(invoice_lines(spark, folder), ANALYSIS_TIME)


def expected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each repeat customer's purchases over the next week, month and quarter."""
    return value.with_forecasts(
        _load_purchase_history(spark, folder), PURCHASE_MODEL
    ).select("customer_id", *value.FORECAST_WEEKS)


def probability_alive(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each repeat customer is still active."""
    return _load_purchase_history(spark, folder).select(
        "customer_id", PURCHASE_MODEL.probability_alive().alias("p_alive")
    )


def forecast_total(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast total purchases across all repeat customers over the next 12 weeks."""
    return value.forecast_total(
        _load_purchase_history(spark, folder), PURCHASE_MODEL, 12
    )


def top_expected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customers by expected purchases for each of the 1-week and 4-week horizons."""
    horizon_structs = [
        F.struct(
            F.lit(weeks).alias("horizon_weeks"),
            PURCHASE_MODEL.expected_purchases(weeks).alias("expected_count"),
        )
        for weeks in (1, 4)
    ]
    forecasts = _load_purchase_history(spark, folder).select(
        "customer_id", F.inline(F.array(*horizon_structs))
    )
    return top_k(forecasts, 10, "expected_count", "customer_id", by=["horizon_weeks"])


def expected_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repeat customer's expected spend per purchase."""
    return value.with_expected_spend(
        lifetime_summary(spark, folder).drop("recency", "tenure"), SPEND_MODEL
    )


def top_expected_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customers by expected spend per purchase."""
    return top_k(
        expected_spend(spark, folder), 10, "expected_average_profit", "customer_id"
    )


def discounted_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repeat customer's discounted CLV over 1, 3, 6 and 12 months."""
    return value.value_by_horizon(
        lifetime_summary(spark, folder), PURCHASE_MODEL, SPEND_MODEL, (1, 3, 6, 12)
    )


def predicted_cltv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and export each repeat customer's purchase forecasts, expected spend, 3-month CLV and tier."""
    return _run_value_prediction(spark, folder, make_run_path(spark, "predicted_value"))


def top_predicted_cltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 customers by predicted 3-month CLV, with their tiers."""
    output_columns = (
        "customer_id",
        "expected_purc_3_month",
        "expected_average_profit",
        "clv",
        "segment",
    )
    return top_k(
        _run_value_prediction(spark, folder).select(*output_columns),
        50,
        "clv",
        "customer_id",
    )


def predicted_tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean and sum of each metric per predicted tier."""
    return reports.tier_profile(_run_value_prediction(spark, folder))


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Export a scorecard with each customer's historical CLV, RFM segment and predicted CLV."""
    return _build_scorecard(spark, folder, make_run_path(spark, "scorecard"))


def segment_tier_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate customer counts and value by RFM segment and predicted tier."""
    return reports.segment_tier_crosstab(_build_scorecard(spark, folder))


def _load_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime.purchase_history(invoice_lines(spark, folder), ANALYSIS_TIME)


def _run_value_prediction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    lines = invoice_lines(spark, folder)
    return valuation.predict_value(
        lines, PURCHASE_MODEL, SPEND_MODEL, ANALYSIS_TIME, output=output
    )


def _build_scorecard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    return valuation.scorecard(
        invoice_lines(spark, folder),
        PURCHASE_MODEL,
        SPEND_MODEL,
        ANALYSIS_TIME,
        output=output,
    )
