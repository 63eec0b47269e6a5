"""Historical customer value queries: totals, repeat rates and formula-based lifetime value."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import valuation
from tillmark.operators import customers
from tillmark.operators.historical_value import compute_value_metrics, cltv_sort_key
from tillmark.operators.ranking import top_k
from tillmark.operators.reports import tier_profile
from tillmark.plans.inputs import FIRST_YEAR_SHEET, invoice_lines, purchases
from tillmark.runtime import make_run_path
from tillmark.sources.tables import read_table


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate invoices, units, spend, and first and last purchase times per ledger customer."""
    return customers.customer_totals(purchases(spark, folder))


def repeat_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the repeat purchase rate and its complement, the churn rate."""
    return customers.compute_repeat_rates(customer_totals(spark, folder)).drop(
        "total_purchase"
    )


def cohort_repeat_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repeat rate, churn rate and spend per monthly acquisition cohort."""
    return customers.cohort_repeat_rates(customer_totals(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue per monthly cohort, by months since first purchase."""
    return customers.cohort_retention(purchases(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue share of each customer spend decile."""
    return customers.revenue_concentration(customer_totals(spark, folder))


def customer_value_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's order value, purchase frequency, margin and lifetime value, without tiers."""
    return compute_value_metrics(customer_totals(spark, folder))


def historical_cltv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and export each ledger customer's formula-based lifetime value and quartile tier."""
    return valuation.compute_historical_cltv(
        invoice_lines(spark, folder), output=make_run_path(spark, "historical_value")
    )


def historical_cltv_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and export historical lifetime values and tiers from the first-year workbook sheets."""
    files = read_table(spark, folder, "workbooks")
    return valuation.compute_historical_cltv_from_workbooks(
        files, FIRST_YEAR_SHEET, make_run_path(spark, "workbook_value")
    )


def historical_tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean and sum of each metric per historical tier."""
    return tier_profile(valuation.compute_historical_cltv(invoice_lines(spark, folder)))


def top_historical_cltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 customers by historical lifetime value."""
    customer_cltv = valuation.compute_historical_cltv(invoice_lines(spark, folder))
    projected = customer_cltv.select(
        "customer_id", "total_transaction", "total_purchase", "cltv", "segment"
    )
    return top_k(projected, 5, cltv_sort_key(), "customer_id")
