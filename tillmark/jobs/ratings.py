"""Backtest how well each customer rating method predicts future spend."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.jobs.valuation import fit_and_predict_value, compute_historical_ratings
from tillmark.models.value import FORECAST_WEEKS
from tillmark.operators.cleaning import (
    clean_transactions,
    filter_before,
    filter_on_or_after,
)
from tillmark.operators.joins import left_join_scores
from tillmark.operators.reports import spend_by_rating
from tillmark.runtime import run_in_parallel
from tillmark.sources.sinks import write_table

RATING_METHODS = ("rfm_segment", "historical_tier", "predicted_tier")

_FORECAST_COLUMN = "expected_purc_3_month"


def compare_ratings(lines: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Compare all three ratings, computed from lines before ``cutoff``, against spend in a 12-week holdout period.

    Writes and returns ``customer_ratings``, and writes ``rating_report`` with the spend per method and label.
    Lines on or after the cutoff do not leak into outlier caps, model fits or ranks. A rating is null for customers
    that its method excludes.
    """
    train_lines = filter_before(lines, cutoff)
    holdout_end = cutoff + timedelta(weeks=FORECAST_WEEKS[_FORECAST_COLUMN])
    historical, predicted = run_in_parallel(
        lines.sparkSession,
        lambda: compute_historical_ratings(train_lines),
        lambda: fit_and_predict_value(train_lines, cutoff),
    )
    forecasts = predicted.selectExpr(
        "customer_id",
        "segment AS predicted_tier",
        "clv",
        f"{_FORECAST_COLUMN} * expected_average_profit AS predicted_spend",
    )
    holdout_lines = clean_transactions(
        filter_before(filter_on_or_after(lines, cutoff), holdout_end)
    )
    holdout_spend = holdout_lines.groupBy("customer_id").agg(
        F.sum("total_price").alias("actual_spend")
    )
    actual_spend = F.coalesce("actual_spend", F.lit(0.0)).alias("actual_spend")
    ratings = left_join_scores(
        left_join_scores(historical, forecasts), holdout_spend
    ).select("customer_id", *RATING_METHODS, "clv", "predicted_spend", actual_spend)
    stored_ratings = write_table(ratings, f"{output}/customer_ratings")
    write_table(
        spend_by_rating(stored_ratings, RATING_METHODS), f"{output}/rating_report"
    )
    return stored_ratings
