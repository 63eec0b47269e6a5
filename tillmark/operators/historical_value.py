"""Formula-based customer lifetime value, computed from historical purchases only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import round_for_comparison
from tillmark.operators.binning import assign_value_tiers
from tillmark.runtime import checkpoint

DEFAULT_PROFIT_RATE = 0.10


def compute_value_metrics(
    totals: DataFrame, profit_rate: float = DEFAULT_PROFIT_RATE
) -> DataFrame:
    """Compute order value, purchase frequency, margin, customer value and ``cltv`` from ``customer_totals``.

    ``cltv`` is customer value divided by the churn rate, times the margin. It grows with the square of spend,
    so it ranks customers but is not a monetary amount. It is null if every customer is a repeat buyer.
    """
    return _compute_value_metrics_and_count(totals, profit_rate)[0]


def historical_value(
    totals: DataFrame, profit_rate: float = DEFAULT_PROFIT_RATE, *, strict: bool = False
) -> DataFrame:
    """Return the ``compute_value_metrics`` output with the ``cltv`` quartile as ``segment``, from D up to A."""
    metrics_df, customer_count = _compute_value_metrics_and_count(totals, profit_rate)
    return assign_value_tiers(
        metrics_df, cltv_sort_key(), rows=customer_count, strict=strict
    )


def cltv_sort_key() -> Column:
    """Return a sort key with the same ordering as ``cltv``, rounded so that equal spends tie exactly."""
    return F.when(
        F.col("cltv").isNotNull(), round_for_comparison(F.abs("total_purchase"))
    )


def _compute_value_metrics_and_count(
    totals: DataFrame, profit_rate: float
) -> tuple[DataFrame, int]:
    if not profit_rate > 0:
        raise ValueError("the profit rate must be positive")
    invoice_count = F.col("total_transaction")
    spend = F.col("total_purchase")
    checkpointed = checkpoint(
        totals.select(
            "customer_id", "total_transaction", "total_unit", "total_purchase"
        ),
        churn_rate=F.avg((invoice_count == 1).cast("double")),
    )
    margin = spend * profit_rate
    customer_value = spend / checkpointed.rows
    metrics = {
        "avg_purchase_value": spend / invoice_count,
        "avg_purchase_frequency": invoice_count / checkpointed.rows,
        "profit_margin": margin,
        "customer_value": customer_value,
        "cltv": F.try_divide(customer_value, F.lit(checkpointed.stats["churn_rate"]))
        * margin,
    }
    return checkpointed.frame.withColumns(metrics), checkpointed.rows
