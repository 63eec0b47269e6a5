"""DuckDB SQL equivalents of the ``predictions`` queries."""

from tillmark.plans.historical_sql import HISTORICAL_CLTV
from tillmark.plans.preparation_sql import CAP_OUTLIERS
from tillmark.plans.segments_sql import RFM_SEGMENTS
from tillmark.plans.shared_sql import (
    ANALYSIS_TIME,
    tier_sql,
    tier_profile_sql,
    top_k_sql,
    days_between_sql,
)

LIFETIME_SUMMARY = f"""
    SELECT customer_id, {days_between_sql("min(invoice_date)", "max(invoice_date)")} / 7 AS recency,
           {days_between_sql("min(invoice_date)", ANALYSIS_TIME)} / 7 AS tenure,
           count(DISTINCT invoice) AS frequency, sum(total_price) / frequency AS monetary
    FROM ({CAP_OUTLIERS})
    WHERE invoice_date < {ANALYSIS_TIME}
    GROUP BY customer_id
    HAVING frequency > 1"""

MODEL_INPUT = f"""
    SELECT *, frequency AS x, 1.9e0 AS r, 8.2e0 AS alpha, 0.8e0 AS a, 4.5e0 AS b, 3.9e0 AS p, 0.5e0 AS q, 3.6e0 AS v,
           ln(a / (b + x - 1)) + (r + x) * ln((alpha + tenure) / (alpha + recency)) AS log_odds,
           1 / (1 + exp(least(log_odds, 700))) AS p_alive,
           p * (v + x * monetary) / (p * x + q - 1) AS expected_average_profit
    FROM ({LIFETIME_SUMMARY})"""


def _forecast_sql(weeks: float) -> str:
    z = f"({weeks} / (alpha + tenure + {weeks}))"
    ratio = f"(a + b - 1 - r + j) * (a - 1 + j) * {z} / ((a + b + x - 1 + j) * (j + 1))"
    ratios = f"list_transform(range(200, -1, -1), lambda j: {ratio})"
    series = f"list_reduce({ratios}, lambda rest, ratio: 1 + rest * ratio, 1e0)"
    return (
        f"((a + b + x - 1) / (a - 1) * (1 - pow(1 - {z}, a - 1) * {series}) * p_alive)"
    )


def _clv_sql(months: int) -> str:
    forecasts = [
        "0",
        *(_forecast_sql(round(4.345 * month, 3)) for month in range(1, months + 1)),
    ]
    discounted_purchases = [
        f"({forecasts[i]} - {forecasts[i - 1]}) / pow(1.01, {i})"
        for i in range(1, months + 1)
    ]
    return f"expected_average_profit * ({' + '.join(discounted_purchases)})"


_FORECASTS = f"""
    {_forecast_sql(1)} AS expected_purc_1_week,
    {_forecast_sql(4)} AS expected_purc_1_month,
    {_forecast_sql(12)} AS expected_purc_3_month"""

EXPECTED_PURCHASES = f"SELECT customer_id, {_FORECASTS} FROM ({MODEL_INPUT})"

PROBABILITY_ALIVE = f"SELECT customer_id, p_alive FROM ({MODEL_INPUT})"

FORECAST_TOTAL = f"""
    SELECT count(*) AS customer_count, coalesce(sum(expected_purc_3_month), 0) AS expected_total
    FROM ({EXPECTED_PURCHASES})"""

_BY_HORIZON = f"""
    SELECT customer_id, unnest([1, 4]) AS horizon_weeks,
           unnest([expected_purc_1_week, expected_purc_1_month]) AS expected_count
    FROM ({EXPECTED_PURCHASES})"""

TOP_EXPECTED_PURCHASES = f"""
    SELECT horizon_weeks, place, customer_id, expected_count
    FROM ({top_k_sql(_BY_HORIZON, "expected_count DESC, customer_id", 10, within="horizon_weeks")})"""

EXPECTED_SPEND = f"SELECT customer_id, frequency, monetary, expected_average_profit FROM ({MODEL_INPUT})"

TOP_EXPECTED_SPEND = top_k_sql(
    EXPECTED_SPEND, "expected_average_profit DESC, customer_id", 10
)

DISCOUNTED_CLV = f"""
    SELECT customer_id, unnest([1, 3, 6, 12]) AS horizon_months,
           unnest([{_clv_sql(1)}, {_clv_sql(3)}, {_clv_sql(6)}, {_clv_sql(12)}]) AS clv
    FROM ({MODEL_INPUT})"""

PREDICTED_CLTV = f"""
    SELECT *, {tier_sql("clv")} AS segment
    FROM (
        SELECT customer_id, recency, tenure, frequency, monetary, {_FORECASTS},
               expected_average_profit, {_clv_sql(3)} AS clv
        FROM ({MODEL_INPUT}))"""

TOP_PREDICTED_CLTV = top_k_sql(
    f"SELECT customer_id, expected_purc_3_month, expected_average_profit, clv, segment FROM ({PREDICTED_CLTV})",
    "clv DESC NULLS LAST, customer_id",
    50,
)

PREDICTED_TIER_PROFILE = tier_profile_sql(PREDICTED_CLTV)

CUSTOMER_SCORECARD = f"""
    SELECT customer_id, total_purchase, cltv, past.segment AS historical_tier, segments.segment AS rfm_segment,
           clv, future.segment AS predicted_tier
    FROM ({HISTORICAL_CLTV}) AS past
    LEFT JOIN ({RFM_SEGMENTS}) AS segments USING (customer_id)
    LEFT JOIN ({PREDICTED_CLTV}) AS future USING (customer_id)"""

SEGMENT_TIER_CROSSTAB = f"""
    SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY rfm_segment) AS segment_share
    FROM (
        SELECT coalesce(rfm_segment, 'none') AS rfm_segment, coalesce(predicted_tier, 'none') AS predicted_tier,
               count(*) AS customer_count, sum(total_purchase) AS total_purchase, sum(coalesce(clv, 0)) AS total_clv
        FROM ({CUSTOMER_SCORECARD})
        GROUP BY 1, 2)"""
