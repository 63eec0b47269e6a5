"""Customer lifetime value (CLV): purchase forecasts, expected spend and discounted value for a lifetime summary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.models.scoring import PurchaseModel, SpendModel

DEFAULT_MONTHS = 3
MONTHLY_DISCOUNT = 0.01

# The length of a month in each supported unit of recency and tenure.
MONTH_LENGTHS = {"hour": 720.0, "day": 30.0, "week": 4.345, "month": 1.0}

# The standard forecast columns and their horizons in weeks. These treat a month as four weeks.
FORECAST_WEEKS = {
    "expected_purc_1_week": 1,
    "expected_purc_1_month": 4,
    "expected_purc_3_month": 12,
}


def with_forecasts(
    summary: DataFrame,
    model: PurchaseModel,
    horizons: Mapping[str, float] = FORECAST_WEEKS,
) -> DataFrame:
    """Add a column of expected purchases for each named horizon."""
    return summary.withColumns(
        dict(zip(horizons, model.forecasts(list(horizons.values())), strict=True))
    )


def with_expected_spend(
    summary: DataFrame, model: SpendModel, invoices: str = "frequency"
) -> DataFrame:
    """Add ``expected_average_profit``: the expected spend per purchase, with no margin applied."""
    return summary.withColumn("expected_average_profit", model.expected_spend(invoices))


def lifetime_value(
    purchases: PurchaseModel,
    spend: SpendModel,
    months: int = DEFAULT_MONTHS,
    *,
    discount_rate: float = MONTHLY_DISCOUNT,
    unit: str = "week",
    invoices: str = "frequency",
) -> Column:
    """Return the expected CLV over the next ``months``, discounted monthly. ``unit`` is the time unit of tenure."""
    return (
        spend.expected_spend(invoices)
        * _forecast_discounted_purchases(purchases, months, discount_rate, unit)[-1]
    )


def with_predictions(
    summary: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    months: int = DEFAULT_MONTHS,
    *,
    discount_rate: float = MONTHLY_DISCOUNT,
    invoices: str = "frequency",
) -> DataFrame:
    """Add the standard forecasts, the expected spend and ``clv``. See ``expected_spend`` for ``invoices``."""
    scored = with_expected_spend(with_forecasts(summary, purchases), spend, invoices)
    clv = lifetime_value(
        purchases, spend, months, discount_rate=discount_rate, invoices=invoices
    )
    return scored.withColumn("clv", clv)


def value_by_horizon(
    summary: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    horizons: Sequence[int],
) -> DataFrame:
    """Compute ``clv`` per customer and ``horizon_months``. All horizons share one set of monthly forecasts."""
    discounted = _forecast_discounted_purchases(purchases, max(horizons))
    avg_spend = spend.expected_spend()
    entries = [
        F.struct(
            F.lit(months).alias("horizon_months"),
            (avg_spend * discounted[months - 1]).alias("clv"),
        )
        for months in horizons
    ]
    return summary.select("customer_id", F.inline(F.array(*entries)))


def forecast_total(summary: DataFrame, model: PurchaseModel, weeks: float) -> DataFrame:
    """Return one row with ``customer_count`` and ``expected_total``, the total purchases expected within ``weeks``."""
    total = F.coalesce(F.sum(model.expected_purchases(weeks)), F.lit(0.0))
    return summary.agg(
        F.count("*").alias("customer_count"), total.alias("expected_total")
    )


def _forecast_discounted_purchases(
    model: PurchaseModel,
    months: int,
    discount_rate: float = MONTHLY_DISCOUNT,
    unit: str = "week",
) -> list[Column]:
    if months < 1:
        raise ValueError("the horizon must be at least one month")
    return model.forecasts(
        [MONTH_LENGTHS[unit] * month for month in range(1, months + 1)], discount_rate
    )
