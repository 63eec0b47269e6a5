"""Historical and predicted customer lifetime value (CLTV) jobs, from raw input to the exported tier table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.jobs.ingest import sheet_lines
from tillmark.models.fitting import (
    PURCHASE_PENALTY,
    SPEND_PENALTY,
    Fit,
    fit_purchase_model,
    fit_spend_model,
)
from tillmark.models.scoring import PurchaseModel, SpendModel
from tillmark.models.store import load_model, save_fit
from tillmark.models.value import (
    DEFAULT_MONTHS,
    FORECAST_WEEKS,
    MONTHLY_DISCOUNT,
    lifetime_value,
    with_predictions,
)
from tillmark.operators import rfm
from tillmark.operators.binning import assign_value_tiers
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.customers import customer_totals
from tillmark.operators.historical_value import DEFAULT_PROFIT_RATE, historical_value
from tillmark.operators.joins import left_join_scores
from tillmark.operators.lifetime import (
    INVOICE_COUNT_SQL,
    Frequency,
    Monetary,
    lifetime_summary,
)
from tillmark.quality import report_quality_issue
from tillmark.runtime import checkpoint, run_in_parallel
from tillmark.sources.sinks import write_keyed_csv, write_numbered_csv, write_table


def compute_historical_cltv(
    lines: DataFrame,
    profit_rate: float = DEFAULT_PROFIT_RATE,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each customer's totals, formula-based ``cltv`` and tier.

    Writes ``historical_cltv`` under ``output``, if given. Duplicate tier edges caused by ties are reported, or raise
    if ``strict``.
    """
    cltv = historical_value(
        customer_totals(clean_transactions(lines)), profit_rate, strict=strict
    )
    if output:
        write_keyed_csv(cltv, f"{output}/historical_cltv")
    return cltv


def compute_historical_cltv_from_workbooks(
    files: DataFrame, sheet: str, output: str, profit_rate: float = DEFAULT_PROFIT_RATE
) -> DataFrame:
    """Run ``compute_historical_cltv`` on ``sheet`` across all workbooks."""
    return compute_historical_cltv(
        sheet_lines(files, sheet, output), profit_rate, output=output
    )


def fit_and_save_models(
    lines: DataFrame, output: str, as_of: datetime | None = None
) -> None:
    """Fit both models on raw invoice lines, and write them to ``purchase_model`` and ``spend_model``."""
    purchase_fit, spend_fit = _fit_purchase_and_spend_models(
        checkpoint(lifetime_summary(lines, as_of)).frame,
        PURCHASE_PENALTY,
        SPEND_PENALTY,
    )
    save_fit(
        lines.sparkSession, PurchaseModel, purchase_fit, f"{output}/purchase_model"
    )
    save_fit(lines.sparkSession, SpendModel, spend_fit, f"{output}/spend_model")


def load_models(spark: SparkSession, folder: str) -> tuple[PurchaseModel, SpendModel]:
    """Load the models written by ``fit_and_save_models``, for use with ``predict_value``."""
    purchase_model = load_model(spark, PurchaseModel, f"{folder}/purchase_model")
    return purchase_model, load_model(spark, SpendModel, f"{folder}/spend_model")


def predict_value(
    lines: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    as_of: datetime | None = None,
    months: int = DEFAULT_MONTHS,
    *,
    output: str | None = None,
    discount_rate: float = MONTHLY_DISCOUNT,
    lower: bool = False,
) -> DataFrame:
    """Predict purchases, expected spend, ``clv`` and tier for each repeat customer using the given models.

    Writes ``predicted_cltv`` under ``output``, if given, with a row number as the first column.
    ``discount_rate`` is per month, and ``lower`` also clips quantities and prices at the lower outlier limit.
    """
    summary = lifetime_summary(lines, as_of, lower=lower)
    return _assign_tiers_and_export(
        with_predictions(
            summary, purchases, spend, months, discount_rate=discount_rate
        ),
        output,
    )


def fit_and_predict_value(
    lines: DataFrame,
    as_of: datetime | None = None,
    months: int = DEFAULT_MONTHS,
    *,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Fit both models on ``lines`` and predict as in ``predict_value``. ``options`` are passed to ``fit_and_score``."""
    return _assign_tiers_and_export(
        fit_and_score(lines, as_of, months, **options), output
    )


def value_all_buyers(
    lines: DataFrame,
    as_of: datetime | None = None,
    months: int = DEFAULT_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT,
    *,
    output: str | None = None,
    lower: bool = False,
) -> DataFrame:
    """Predict CLTV as in ``fit_and_predict_value`` for all customers, ranking one-time and repeat buyers together.

    The purchase model is fitted on repeat purchases, but the returned ``frequency`` includes the first invoice.
    Returns an empty DataFrame if there are no repeat buyers.
    """
    scored = fit_and_score(
        lines,
        as_of,
        months,
        frequency="repeat",
        discount_rate=discount_rate,
        lower=lower,
    )
    predictions = scored.filter("expected_purc_1_week IS NOT NULL")
    return _assign_tiers_and_export(
        predictions.withColumn("frequency", F.expr(INVOICE_COUNT_SQL["repeat"])), output
    )


def fit_and_score(
    lines: DataFrame,
    as_of: datetime | None = None,
    months: int = DEFAULT_MONTHS,
    *,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
    clv_penalty: float | None = None,
    frequency: Frequency = "invoices",
    monetary: Monetary = "average",
    discount_rate: float = MONTHLY_DISCOUNT,
    lower: bool = False,
) -> DataFrame:
    """Fit both models on raw invoice lines and score customers, without tiers. Raise if a fit finds no minimum.

    ``clv_penalty`` fits a second purchase model used only for ``clv``. ``frequency``, ``monetary`` and ``lower`` are
    passed to ``lifetime_summary``. The spend model always counts every invoice.
    """
    checkpointed = checkpoint(
        lifetime_summary(
            lines, as_of, frequency=frequency, monetary=monetary, lower=lower
        )
    )
    summary = checkpointed.frame
    clv_kwargs = {
        "discount_rate": discount_rate,
        "invoices": INVOICE_COUNT_SQL[frequency],
    }
    purchase_fit, spend_fit = _fit_purchase_and_spend_models(
        summary, purchase_penalty, spend_penalty, frequency
    )
    if not (purchase_fit and spend_fit):
        if checkpointed.rows:
            report_quality_issue(
                "the customers have too little history to fit the models on; predictions are null"
            )
        null_cols = dict.fromkeys(
            [*FORECAST_WEEKS, "expected_average_profit", "clv"],
            F.lit(None).cast("double"),
        )
        return summary.withColumns(null_cols)
    predictions = with_predictions(
        summary, purchase_fit.model, spend_fit.model, months, **clv_kwargs
    )
    if clv_penalty is None:
        return predictions
    clv_purchase_model = fit_purchase_model(summary, clv_penalty).model
    return predictions.withColumn(
        "clv", lifetime_value(clv_purchase_model, spend_fit.model, months, **clv_kwargs)
    )


def fit_and_predict_workbooks(
    files: DataFrame,
    sheet: str,
    output: str,
    as_of: datetime | None = None,
    months: int = DEFAULT_MONTHS,
    **options,
) -> DataFrame:
    """Run ``fit_and_predict_value`` on ``sheet`` across all workbooks."""
    return fit_and_predict_value(
        sheet_lines(files, sheet, output), as_of, months, output=output, **options
    )


def compute_historical_ratings(lines: DataFrame) -> DataFrame:
    """Compute each customer's spend, ``cltv``, ``historical_tier`` and ``rfm_segment`` in one scan of the raw lines."""
    totals = checkpoint(customer_totals(clean_transactions(lines))).frame
    cltv, segments = run_in_parallel(
        lines.sparkSession,
        lambda: historical_value(totals),
        lambda: rfm.build_segment_table(rfm.metrics_from_totals(totals)),
    )
    return left_join_scores(
        cltv.selectExpr(
            "customer_id", "total_purchase", "cltv", "segment AS historical_tier"
        ),
        segments.selectExpr("customer_id", "segment AS rfm_segment"),
    )


def scorecard(
    lines: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    as_of: datetime | None = None,
    *,
    output: str | None = None,
) -> DataFrame:
    """Join each customer's historical CLTV, RFM segment and predicted CLTV.

    Each rating applies its own cleaning and ranks its own population; the first two share one scan.
    Writes ``scorecard`` under ``output``, if given.
    """

    def predict_tiers() -> DataFrame:
        values = lifetime_summary(lines, as_of).select(
            "customer_id", lifetime_value(purchases, spend).alias("clv")
        )
        return assign_value_tiers(values, "clv", name="predicted_tier")

    ratings = left_join_scores(
        *run_in_parallel(
            lines.sparkSession, lambda: compute_historical_ratings(lines), predict_tiers
        )
    )
    return write_table(ratings, f"{output}/scorecard") if output else ratings


def _fit_purchase_and_spend_models(
    summary: DataFrame,
    purchase_penalty: float,
    spend_penalty: float,
    frequency: Frequency = "invoices",
) -> list[Fit | None]:
    """Fit the purchase and spend models in parallel on a checkpointed summary."""
    spend_summary = summary.withColumn(
        "frequency", F.expr(INVOICE_COUNT_SQL[frequency])
    )
    return run_in_parallel(
        summary.sparkSession,
        lambda: fit_purchase_model(summary, purchase_penalty),
        lambda: fit_spend_model(spend_summary, spend_penalty, saved=True),
    )


def _assign_tiers_and_export(predictions: DataFrame, output: str | None) -> DataFrame:
    tiered = assign_value_tiers(predictions, "clv")
    if output:
        write_numbered_csv(tiered, f"{output}/predicted_cltv")
    return tiered
