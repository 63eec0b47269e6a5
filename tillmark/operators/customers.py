"""Per-customer aggregates of cleaned invoice lines, and the metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import round_for_comparison
from tillmark.functions.dates import month_start
from tillmark.operators.binning import Measure, assign_quantile_bins


def customer_totals(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate first and last purchase, distinct invoices, units and spend per customer and ``by`` group.

    This is the only step whose shuffle scales with the ledger. Lines are partially aggregated per invoice,
    then shuffled by customer and invoice, so the largest account does not skew a single task.
    """
    invoice_ts = F.col("invoice_date").cast("timestamp_ntz")
    return purchases.groupBy(*by, "customer_id").agg(
        F.min(invoice_ts).alias("first_purchase"),
        F.max(invoice_ts).alias("last_purchase"),
        F.count_distinct("invoice").alias("total_transaction"),
        F.sum("quantity").alias("total_unit"),
        F.sum("total_price").alias("total_purchase"),
    )


def compute_repeat_rates(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of customers with more than one invoice, its complement (churn rate), and total spend."""
    customer_count = F.count("*")
    repeat_count = F.count_if(F.col("total_transaction") > 1)
    repeat_rate = F.try_divide(repeat_count, customer_count)
    return totals.groupBy(*by).agg(
        customer_count.alias("customer_count"),
        repeat_count.alias("repeat_count"),
        repeat_rate.alias("repeat_rate"),
        (1 - repeat_rate).alias("churn_rate"),
        F.sum("total_purchase").alias("total_purchase"),
    )


def cohort_repeat_rates(totals: DataFrame) -> DataFrame:
    """Apply ``compute_repeat_rates`` per calendar month of first purchase."""
    cohorts = totals.withColumn("cohort_month", month_start(F.col("first_purchase")))
    return compute_repeat_rates(cohorts, ["cohort_month"])


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue per ``cohort_month`` and month offset ``month_no``."""
    monthly_spend = purchases.groupBy(
        "customer_id", month_start(F.col("invoice_date")).alias("month")
    ).agg(F.sum("total_price").alias("spend"))
    cohorts = monthly_spend.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    stats = cohorts.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_no"),
    ).agg(F.count("*").alias("active_count"), F.sum("spend").alias("revenue"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_month"))
    return stats.withColumn("retention_rate", F.col("active_count") / cohort_size)


def revenue_concentration(totals: DataFrame) -> DataFrame:
    """Compute customers, revenue, share and top-down cumulative share per spend ``decile`` (10 is the highest)."""
    spend = Measure(round_for_comparison("total_purchase"))
    deciles = assign_quantile_bins(
        totals.select("total_purchase"), {"decile": spend}, 10
    )
    sums = deciles.groupBy("decile").agg(
        F.count("*").alias("customer_count"), F.sum("total_purchase").alias("revenue")
    )
    exploded = sums.agg(F.collect_list(F.struct("*")).alias("deciles")).selectExpr(
        "deciles", "inline(deciles)"
    )
    total_sql = "aggregate(deciles, 0D, (total, d) -> total + d.revenue)"
    cumsum_sql = "aggregate(deciles, 0D, (total, d) -> total + if(d.decile >= decile, d.revenue, 0))"
    return exploded.selectExpr(
        *sums.columns,
        f"try_divide(revenue, {total_sql}) AS share",
        f"try_divide({cumsum_sql}, {total_sql}) AS top_share",
    )
