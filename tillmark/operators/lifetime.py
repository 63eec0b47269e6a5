"""Per-customer input features for the purchase and spend models.

Here ``recency`` is the weeks from a customer's first to their last purchase, not the time since the
last one as in segmentation. ``tenure`` is the weeks from the first purchase to the analysis time.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import elapsed_weeks, timestamp_ntz_literal
from tillmark.operators.cleaning import clean_transactions, filter_before
from tillmark.operators.customers import customer_totals
from tillmark.operators.outliers import clean_and_cap_transactions
from tillmark.operators.rfm import LEDGER_OFFSET_DAYS, analysis_time

Frequency = Literal["invoices", "repeat"]
Monetary = Literal["average", "total"]

# SQL expression for a customer's invoice count under each frequency definition.
INVOICE_COUNT_SQL = {"invoices": "frequency", "repeat": "frequency + 1"}

HISTORY_COLUMNS = ("recency", "tenure", "frequency")


def lifetime_summary(
    lines: DataFrame,
    as_of: datetime | None = None,
    *,
    frequency: Frequency = "invoices",
    monetary: Monetary = "average",
    lower: bool = False,
) -> DataFrame:
    """Compute ``recency``, ``tenure``, ``frequency`` and ``monetary`` per customer from raw invoice lines.

    Quantities and prices are capped first; the lines are then filtered to those dated before ``as_of``.

    Args:
        as_of: the analysis time; by default two days after the latest purchase.
        frequency: ``invoices`` counts every invoice and keeps only customers with more than one.
            ``repeat`` excludes the first invoice and keeps all customers, as the published models do.
        monetary: ``average`` for spend per invoice, or ``total`` for total spend.
        lower: also cap values at the lower outlier limit.
    """
    if monetary not in ("average", "total"):
        raise ValueError("monetary is 'average' or 'total'")
    as_of = as_of or _default_analysis_time(lines)
    totals = customer_totals(
        filter_before(clean_and_cap_transactions(lines, lower=lower), as_of)
    )
    spend = (
        "total_purchase / total_transaction"
        if monetary == "average"
        else "total_purchase"
    )
    return with_history(totals, as_of, frequency).selectExpr(
        "customer_id", *HISTORY_COLUMNS, f"{spend} AS monetary"
    )


def purchase_history(
    lines: DataFrame,
    as_of: datetime | None = None,
    *,
    by: Sequence[str] = (),
    frequency: Frequency = "invoices",
) -> DataFrame:
    """Compute ``lifetime_summary`` without ``monetary``, per ``by`` group. Skips outlier capping, saving a scan."""
    as_of = as_of or _default_analysis_time(lines)
    totals = customer_totals(
        filter_before(clean_transactions(lines, positive_price=True), as_of), by
    )
    return with_history(totals, as_of, frequency).select(
        *by, "customer_id", *HISTORY_COLUMNS
    )


def with_history(
    totals: DataFrame, as_of: datetime | None, frequency: Frequency = "invoices"
) -> DataFrame:
    """Filter ``customer_totals`` to rows eligible for the purchase model and add recency, tenure and frequency."""
    if frequency not in ("invoices", "repeat"):
        raise ValueError("frequency is 'invoices' or 'repeat'")
    first_purchase = F.col("first_purchase")
    invoice_count = F.col("total_transaction")
    return totals.filter(
        invoice_count > (1 if frequency == "invoices" else 0)
    ).withColumns(
        {
            "recency": F.when(
                invoice_count > 1, elapsed_weeks(first_purchase, F.col("last_purchase"))
            ).otherwise(0.0),
            "tenure": elapsed_weeks(first_purchase, timestamp_ntz_literal(as_of)),
            "frequency": (
                invoice_count if frequency == "invoices" else invoice_count - 1
            ),
        }
    )


def _default_analysis_time(lines: DataFrame) -> datetime | None:
    purchases = clean_transactions(lines, positive_price=True)
    return (
        analysis_time(purchases, "invoice_date", LEDGER_OFFSET_DAYS)
        .first()
        .analysis_time
    )
