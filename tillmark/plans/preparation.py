"""Queries that clean the ledger and prepare the customer export."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import ingest
from tillmark.operators import cleaning, outliers
from tillmark.plans.inputs import channel_customers, invoice_lines
from tillmark.runtime import make_run_path


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the complete, non-cancelled invoice lines with a positive quantity, adding line totals."""
    return ingest.clean_ledger(
        invoice_lines(spark, folder), make_run_path(spark, "clean_ledger")
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report line count, customer count and total value for rows dropped by each cleaning rule and rows retained."""
    return cleaning.cleaning_audit(invoice_lines(spark, folder))


def drop_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Drop cancelled invoices without applying other cleaning rules."""
    return cleaning.drop_cancelled(invoice_lines(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines with missing values without applying other cleaning rules."""
    return cleaning.drop_incomplete(invoice_lines(spark, folder))


def keep_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to lines with a positive quantity and price without applying other cleaning rules."""
    return cleaning.keep_positive(invoice_lines(spark, folder), "quantity", "price")


def outlier_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outlier limits for quantity and price from their exact 1st and 99th percentiles."""
    return outliers.outlier_limits(
        cleaning.clean_transactions(invoice_lines(spark, folder), positive_price=True)
    )


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the ledger for the models, capping quantity and price outliers."""
    return outliers.clean_and_cap_transactions(invoice_lines(spark, folder))


def prepare_channel_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Add cross-channel totals to the customer export and parse its dates, reporting parse failures."""
    return ingest.prepare_export(channel_customers(spark, folder))
