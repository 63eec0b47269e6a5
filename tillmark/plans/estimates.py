"""Sketch-based approximate queries, for when an exact result does not justify a sort or a large shuffle."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.value import lifetime_value
from tillmark.operators import rfm, sketches
from tillmark.operators.binning import assign_value_tiers
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.lifetime import lifetime_summary
from tillmark.operators.outliers import outlier_limits
from tillmark.plans.inputs import (
    ANALYSIS_TIME,
    PURCHASE_MODEL,
    SPEND_MODEL,
    invoice_lines,
    purchases,
)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct product, invoice and customer counts in the raw ledger, per month and overall."""
    columns = {
        "product_estimate": "description",
        "invoice_estimate": "invoice",
        "customer_estimate": "customer_id",
    }
    return sketches.estimate_distinct_by_month(invoice_lines(spark, folder), columns)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customer counts for each trading day over rolling 30-, 90- and 365-day windows."""
    return sketches.estimate_active_customers(purchases(spark, folder), (30, 90, 365))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that appear on at least 0.5% of invoice lines, without counting the long tail."""
    return sketches.find_frequent_values(
        invoice_lines(spark, folder), "description", share=0.005, error=0.001
    )


def approx_outlier_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the outlier limits for quantity and price."""
    return outlier_limits(
        clean_transactions(invoice_lines(spark, folder), positive_price=True),
        approximate=True,
    )


def approx_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign RFM scores and segments to ledger customers using approximate quintile boundaries."""
    scored = rfm.score_customers(
        rfm.metrics_from_lines(invoice_lines(spark, folder)), approximate=True
    )
    return scored.select("customer_id", *rfm.METRICS, *rfm.SCORES, "segment")


def approx_value_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign predicted CLV tiers to repeat customers using approximate quartile boundaries."""
    summary = lifetime_summary(invoice_lines(spark, folder), ANALYSIS_TIME)
    customer_clv = summary.select(
        "customer_id", lifetime_value(PURCHASE_MODEL, SPEND_MODEL).alias("clv")
    )
    return assign_value_tiers(customer_clv, "clv", approximate=True)
