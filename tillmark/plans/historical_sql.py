"""DuckDB SQL equivalents of the ``historical`` queries."""

from tillmark.plans.shared_sql import (
    PURCHASES,
    quantile_bin_sql,
    tier_sql,
    tier_profile_sql,
    top_k_sql,
)

CUSTOMER_TOTALS = f"""
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           count(DISTINCT invoice) AS total_transaction, sum(quantity)::BIGINT AS total_unit,
           sum(total_price) AS total_purchase
    FROM ({PURCHASES})
    GROUP BY customer_id"""

_RATES = """
    count(*) AS customer_count, count(*) FILTER (total_transaction > 1) AS repeat_count,
    repeat_count / nullif(customer_count, 0) AS repeat_rate, 1 - repeat_rate AS churn_rate"""

REPEAT_CHURN_RATE = f"SELECT {_RATES} FROM ({CUSTOMER_TOTALS})"

COHORT_REPEAT_RATES = f"""
    SELECT date_trunc('month', first_purchase)::DATE AS cohort_month, {_RATES}, sum(total_purchase) AS total_purchase
    FROM ({CUSTOMER_TOTALS})
    GROUP BY cohort_month"""

COHORT_RETENTION = f"""
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INTEGER AS month_no,
           count(DISTINCT customer_id) AS active_count, sum(total_price) AS revenue,
           active_count / any_value(customer_count) AS retention_rate
    FROM ({PURCHASES}) JOIN ({CUSTOMER_TOTALS}) USING (customer_id)
    JOIN ({COHORT_REPEAT_RATES}) ON cohort_month = date_trunc('month', first_purchase)
    GROUP BY 1, 2"""

_DECILES = f"SELECT *, {quantile_bin_sql('round(total_purchase, 4)', 10)} AS decile FROM ({CUSTOMER_TOTALS})"

REVENUE_CONCENTRATION = f"""
    SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS share,
           sum(revenue) OVER (ORDER BY decile DESC) / nullif(sum(revenue) OVER (), 0) AS top_share
    FROM (SELECT decile, count(*) AS customer_count, sum(total_purchase) AS revenue FROM ({_DECILES}) GROUP BY 1)"""

_RATIOS = f"""
    SELECT customer_id, total_transaction, total_unit, total_purchase,
           total_purchase / total_transaction AS avg_purchase_value,
           total_transaction / (SELECT customer_count FROM ({REPEAT_CHURN_RATE})) AS avg_purchase_frequency,
           0.10 * total_purchase AS profit_margin
    FROM ({CUSTOMER_TOTALS})"""

CUSTOMER_VALUE_METRICS = f"""
    SELECT *, avg_purchase_value * avg_purchase_frequency AS customer_value,
           customer_value / (SELECT nullif(churn_rate, 0) FROM ({REPEAT_CHURN_RATE})) * profit_margin AS cltv
    FROM ({_RATIOS})"""

_CLTV_SORT_KEY = "(CASE WHEN cltv IS NOT NULL THEN round(abs(total_purchase), 4) END)"

HISTORICAL_CLTV = (
    f"SELECT *, {tier_sql(_CLTV_SORT_KEY)} AS segment FROM ({CUSTOMER_VALUE_METRICS})"
)

HISTORICAL_TIER_PROFILE = tier_profile_sql(HISTORICAL_CLTV)

TOP_HISTORICAL_CLTV = top_k_sql(
    f"SELECT customer_id, total_transaction, total_purchase, cltv, segment FROM ({HISTORICAL_CLTV})",
    f"{_CLTV_SORT_KEY} DESC, customer_id",
    5,
)
