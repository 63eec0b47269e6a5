"""DuckDB reference queries for ``upkeep``: each final result equals a single batch run over the full input."""

from tillmark.plans.historical_sql import CUSTOMER_TOTALS
from tillmark.plans.predictions_sql import EXPECTED_PURCHASES, MODEL_INPUT
from tillmark.plans.segments_sql import (
    FIRST_YEAR_PURCHASES,
    RFM_SEGMENTS,
    SECOND_YEAR_PURCHASES,
    score_ledger_sql,
)
from tillmark.plans.shared_sql import IS_COMPLETE, PURCHASES

INCREMENTAL_CUSTOMER_TOTALS = CUSTOMER_TOTALS

UPSERT_CHANNEL_CUSTOMERS = """
    SELECT * EXCLUDE (row_id)
    FROM (FROM channel_customers UNION ALL BY NAME FROM channel_updates)
    WHERE master_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY master_id ORDER BY exported_at DESC NULLS LAST, update_id DESC, row_id DESC)"""

STREAM_CLEAN_TRANSACTIONS = f"""
    SELECT *, CASE WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
                   WHEN contains(invoice, 'C') THEN 'cancelled'
                   WHEN quantity <= 0 THEN 'bad_quantity'
                   ELSE 'kept' END AS outcome,
           CASE WHEN outcome = 'kept' THEN quantity * price END AS total_price
    FROM invoice_lines"""

STREAM_INVOICE_TOTALS = """
    SELECT invoice, count(*) AS line_count,
           coalesce(sum(quantity * price) FILTER (NOT isnan(price)), 0) AS total_price, max(loaded_at) AS last_loaded_at
    FROM invoice_lines WHERE invoice IS NOT NULL AND quantity > 0 GROUP BY invoice"""

STREAM_DAILY_REVENUE = f"""
    SELECT invoice_date::DATE AS invoice_day, country, count(*) AS line_count, sum(quantity)::BIGINT AS total_unit,
           sum(total_price) AS revenue, count(*) FILTER (loaded_at > invoice_date + INTERVAL 24 HOUR) AS late_count
    FROM ({PURCHASES}) GROUP BY ALL"""

STREAM_SEGMENT_REVENUE = f"""
    SELECT date_trunc('week', invoice_date)::DATE AS week_start, coalesce(segment, 'unsegmented') AS segment,
           count(*) AS line_count, sum(total_price) AS revenue
    FROM ({SECOND_YEAR_PURCHASES}) LEFT JOIN ({score_ledger_sql(FIRST_YEAR_PURCHASES)}) USING (customer_id)
    GROUP BY 1, 2"""

STREAM_RFM_SEGMENTS = RFM_SEGMENTS

STREAM_PURCHASE_FORECASTS = f"""
    SELECT customer_id, frequency, recency, tenure, expected_purc_1_month, p_alive
    FROM ({MODEL_INPUT}) JOIN ({EXPECTED_PURCHASES}) USING (customer_id)"""

STREAM_CUSTOMER_LAPSES = f"""
    SELECT customer_id, invoice_date AS last_purchase, invoice_date + INTERVAL 90 DAY AS lapsed_at,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_at
    FROM (SELECT DISTINCT customer_id, invoice_date FROM ({PURCHASES}))
    QUALIFY coalesce(returned_at, max(invoice_date) OVER ()) > lapsed_at"""
