"""Exploratory data analysis: profiles, counts, totals and rankings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators import channel, profiling, ranking, reducers, reports
from tillmark.plans.inputs import channel_customers, invoice_lines, purchases
from tillmark.runtime import run_in_parallel

# Percentiles used for outlier caps, quintile scores and quartile tiers.
_PERCENTS = (1, 20, 25, 40, 50, 60, 75, 80, 99)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size, column types and missing values of the raw ledger and the raw customer export."""
    tables = {
        "invoice_lines": invoice_lines(spark, folder),
        "channel_customers": channel_customers(spark, folder),
    }
    return _union_table_profiles(
        {name: profiling.profile_columns(df) for name, df in tables.items()}
    )


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the numeric columns of both raw tables."""
    lines_profile_df, customers_profile_df = run_in_parallel(
        spark,
        lambda: profiling.profile_numeric(invoice_lines(spark, folder)),
        lambda: profiling.profile_numeric(
            channel_customers(spark, folder).drop("row_id")
        ),
    )
    return _union_table_profiles(
        {"invoice_lines": lines_profile_df, "channel_customers": customers_profile_df}
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rows of the customer export."""
    return profiling.preview(channel_customers(spark, folder), "row_id", 10)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts of products and invoices in the raw ledger."""
    columns = {"product_count": "description", "invoice_count": "invoice"}
    return profiling.distinct_counts(invoice_lines(spark, folder), columns)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count invoice lines per product, most frequent first."""
    return profiling.value_counts(invoice_lines(spark, folder), "description")


def product_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each product's net quantity, including returns."""
    return reports.product_quantities(invoice_lines(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by net quantity."""
    return ranking.top_k(
        product_quantities(spark, folder), 5, "total_quantity", "description"
    )


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per invoice."""
    return reports.invoice_totals(invoice_lines(spark, folder))


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles of line, invoice and customer revenue."""
    return reports.revenue_quantiles(purchases(spark, folder), _PERCENTS)


def custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's line count, median and trimmed mean line total, and longest gap between purchases."""
    aggregations = {
        "total_price": {
            "line_count": reducers.count,
            "median_total": reducers.median,
            "trimmed_mean_total": reducers.trimmed_mean(10),
        },
        "invoice_date": {"longest_gap_days": reducers.longest_gap_days},
    }
    return reducers.reduce_groups(purchases(spark, folder), "customer_id", aggregations)


def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customer count, orders and spend by order channel."""
    return channel.channel_summary(channel_customers(spark, folder))


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten export rows by total spend across channels."""
    return ranking.top_k(
        _channel_totals(spark, folder), 10, "customer_value_total", "row_id"
    )


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten export rows by order count across channels."""
    return ranking.top_k(
        _channel_totals(spark, folder), 10, "order_num_total", "row_id"
    )


def rank_first(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each export row a unique rank by order count, breaking ties by ``row_id``."""
    frequency_df = _channel_totals(spark, folder).selectExpr(
        "row_id", "master_id", "order_num_total AS frequency"
    )
    return ranking.rank_first(frequency_df, "frequency", "row_id", "frequency_rank")


def _channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    totals_df = channel.with_channel_totals(channel_customers(spark, folder))
    return totals_df.select(
        "row_id", "master_id", "order_num_total", "customer_value_total"
    )


def _union_table_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
