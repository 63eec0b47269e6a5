"""Lapse detection: long inactivity gaps between a customer's purchases.

Time is bucketed into periods as long as the inactivity threshold. No lapse fits inside one period, so only
a customer's first and last purchase per period need to be stored, regardless of purchase volume.
These spans can be merged in any order, so a late-arriving line can shorten, split or retract a lapse.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import add_days

SPAN_KEY = ("customer_id", "period")


def purchase_spans(purchases: DataFrame, days: int) -> DataFrame:
    """Return each customer's ``first_purchase`` and ``last_purchase`` per ``period`` of length ``days``."""
    invoice_ts = F.col("invoice_date").cast("timestamp_ntz")
    period = F.floor(F.unix_date(invoice_ts.cast("date")) / days)
    return merge_spans(
        purchases.withColumns(
            {
                "period": period,
                "first_purchase": invoice_ts,
                "last_purchase": invoice_ts,
            }
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans with the same customer and period."""
    return spans.groupBy(*SPAN_KEY).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )


def find_lapses(spans: DataFrame, days: int) -> DataFrame:
    """Return each purchase followed by more than ``days`` of inactivity, with ``lapsed_at`` and ``returned_at``.

    Inactivity after a customer's last purchase is measured up to the latest purchase across all customers.
    """
    next_purchase = F.lead("first_purchase").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    gaps = spans.select(
        "customer_id",
        "last_purchase",
        add_days(F.col("last_purchase"), days).alias("lapsed_at"),
        next_purchase.alias("returned_at"),
    )
    latest_purchase = spans.agg(F.max("last_purchase")).scalar()
    return gaps.filter(F.coalesce("returned_at", latest_purchase) > F.col("lapsed_at"))
