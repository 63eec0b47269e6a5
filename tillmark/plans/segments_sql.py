"""DuckDB reference queries for ``segments``."""

from tillmark.plans.loading_sql import INGEST_CHANNEL_CSV
from tillmark.plans.preparation_sql import prepare_customers_sql
from tillmark.plans.shared_sql import (
    PURCHASES,
    SECOND_YEAR_START,
    quantile_bin_sql,
    top_k_sql,
    days_between_sql,
)

# Segment lookup by recency score (rows) and frequency score (columns), each from 1 to 5.
_SEGMENT_GRID = """[
    ['hibernating', 'hibernating', 'at_risk', 'at_risk', 'cant_loose'],
    ['hibernating', 'hibernating', 'at_risk', 'at_risk', 'cant_loose'],
    ['about_to_sleep', 'about_to_sleep', 'need_attention', 'loyal_customers', 'loyal_customers'],
    ['promising', 'potential_loyalists', 'potential_loyalists', 'loyal_customers', 'loyal_customers'],
    ['new_customers', 'potential_loyalists', 'potential_loyalists', 'champions', 'champions']]"""

_SEGMENT_COLUMNS = "customer_id, recency, frequency, monetary, segment"


def _ledger_metrics_sql(purchases_sql: str, scope: str = "0") -> str:
    return f"""
        SELECT scope, customer_id, {days_between_sql("last_line", "analysis_time")} AS recency, frequency, monetary
        FROM (
            SELECT *, max(last_line) OVER (PARTITION BY scope) + INTERVAL 2 DAY AS analysis_time
            FROM (
                SELECT {scope} AS scope, customer_id, max(invoice_date) AS last_line,
                       count(DISTINCT invoice) AS frequency, sum(total_price) AS monetary
                FROM ({purchases_sql}) GROUP BY ALL))
        WHERE round(monetary, 4) > 0"""


def _export_metrics_sql(customers_sql: str) -> str:
    recency_expr = days_between_sql(
        "last_order_date", "max(last_order_date) OVER () + INTERVAL 1 DAY"
    )
    return f"""
        SELECT *, 0 AS scope, {recency_expr} AS recency, order_num_total AS frequency, customer_value_total AS monetary
        FROM ({prepare_customers_sql(customers_sql)})"""


def _score_metrics_sql(metrics_sql: str, monetary_expr: str, tie_break: str) -> str:
    return f"""
        SELECT *, recency_score::VARCHAR || frequency_score AS rf_score, rf_score || monetary_score AS rfm_score,
               {_SEGMENT_GRID}[recency_score][frequency_score] AS segment
        FROM (
            SELECT *, 6 - {quantile_bin_sql("recency", 5, within="scope")} AS recency_score,
                   {quantile_bin_sql("frequency", 5, tie_break=tie_break, within="scope")} AS frequency_score,
                   {quantile_bin_sql(monetary_expr, 5, within="scope")} AS monetary_score
            FROM ({metrics_sql}))"""


def score_ledger_sql(purchases_sql: str, scope: str = "0") -> str:
    """Build a query for customer RFM metrics, scores and segments from cleaned lines, partitioned by ``scope``."""
    return _score_metrics_sql(
        _ledger_metrics_sql(purchases_sql, scope), "round(monetary, 4)", "customer_id"
    )


def score_export_sql(customers_sql: str, tie_break: str) -> str:
    """Build a query that adds RFM metrics, scores and a segment to each customer export row."""
    return _score_metrics_sql(_export_metrics_sql(customers_sql), "monetary", tie_break)


FIRST_YEAR_PURCHASES = f"{PURCHASES} AND invoice_date < {SECOND_YEAR_START}"
SECOND_YEAR_PURCHASES = f"{PURCHASES} AND invoice_date >= {SECOND_YEAR_START}"

ANALYSIS_DATE = f"SELECT max(invoice_date) AS latest, latest + INTERVAL 2 DAY AS analysis_time FROM ({PURCHASES})"

RFM_METRICS = f"SELECT * EXCLUDE (scope) FROM ({_ledger_metrics_sql(PURCHASES)})"

RFM_SEGMENTS = f"SELECT {_SEGMENT_COLUMNS} FROM ({score_ledger_sql(PURCHASES)})"

RFM_SEGMENTS_BY_COUNTRY = f"SELECT scope AS country, {_SEGMENT_COLUMNS} FROM ({score_ledger_sql(PURCHASES, 'country')})"

RFM_SCORES = f"""
    SELECT customer_id, recency_score, frequency_score, monetary_score, rf_score, rfm_score
    FROM ({score_ledger_sql(PURCHASES)})"""

RFM_SEGMENTS_FROM_SUMMARY = f"""
    SELECT row_id, master_id AS customer_id, recency, frequency, monetary, rf_score, rfm_score, segment
    FROM ({score_export_sql("FROM channel_customers", "row_id")})"""

RFM_SEGMENTS_FROM_CSV = f"""
    SELECT line_id, master_id AS customer_id, recency, frequency, monetary, rf_score, rfm_score, segment
    FROM ({score_export_sql(f"FROM ({INGEST_CHANNEL_CSV}) WHERE status = 'ok'", "line_id")})"""

RFM_METRICS_FROM_SUMMARY = f"SELECT * EXCLUDE (rf_score, rfm_score, segment) FROM ({RFM_SEGMENTS_FROM_SUMMARY})"


def _frozen_bin_sql(value: str) -> str:
    edges_sql = f"""
        SELECT list_transform([1, 2, 3, 4], lambda j: sorted[j * (len(sorted) - 1) // 5 + 1])
        FROM (SELECT list({value} ORDER BY {value}) AS sorted FROM earlier HAVING count(*) > 0)"""
    return (
        f"(1 + len(list_filter(({edges_sql}), lambda edge: edge < {value})))::INTEGER"
    )


RFM_SCORES_FROZEN_EDGES = f"""
    WITH earlier AS ({_ledger_metrics_sql(FIRST_YEAR_PURCHASES)})
    SELECT customer_id, 6 - {_frozen_bin_sql("recency")} AS recency_score, {_frozen_bin_sql("frequency")} AS frequency_score,
           {_frozen_bin_sql("round(monetary, 4)")} AS monetary_score
    FROM ({_ledger_metrics_sql(SECOND_YEAR_PURCHASES)})"""

SEGMENT_LABELS_BY_RULES = f"""
    SELECT customer_id, rule_set, rfm_score, min(rule_id) FILTER (found) AS rule_id,
           coalesce(arg_min(segment, rule_id) FILTER (found), rfm_score) AS segment
    FROM (SELECT *, try(regexp_matches(rfm_score, code_pattern)) AS found FROM ({RFM_SCORES}), segment_rules)
    GROUP BY customer_id, rule_set, rfm_score"""

SEGMENT_PROFILE = f"""
    SELECT origin, segment, avg(recency) AS recency_mean, count(recency) AS recency_count,
           avg(frequency) AS frequency_mean, count(frequency) AS frequency_count,
           avg(monetary) AS monetary_mean, count(monetary) AS monetary_count
    FROM (SELECT 'lines' AS origin, * EXCLUDE (customer_id) FROM ({RFM_SEGMENTS})
          UNION ALL BY NAME SELECT 'summary' AS origin, * FROM ({RFM_SEGMENTS_FROM_SUMMARY}))
    WHERE segment IS NOT NULL
    GROUP BY ALL"""

_SEGMENT_PRODUCTS = f"""
    SELECT segment, description, sum(quantity)::BIGINT AS total_quantity, count(DISTINCT customer_id) AS customer_count
    FROM ({PURCHASES}) JOIN ({RFM_SEGMENTS}) USING (customer_id)
    GROUP BY ALL"""

SEGMENT_TOP_PRODUCTS = f"""
    SELECT segment, * EXCLUDE (segment)
    FROM ({top_k_sql(_SEGMENT_PRODUCTS, "total_quantity DESC, description", 5, within="segment")})"""

SEGMENT_MIGRATION = f"""
    SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS from_share
    FROM (
        SELECT coalesce(earlier.segment, 'absent') AS from_segment, coalesce(later.segment, 'absent') AS to_segment,
               count(*) AS customer_count
        FROM ({score_ledger_sql(FIRST_YEAR_PURCHASES)}) AS earlier
        FULL JOIN ({score_ledger_sql(SECOND_YEAR_PURCHASES)}) AS later USING (customer_id)
        GROUP BY ALL)"""

_MONTHS = f"SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS snapshot_month FROM ({PURCHASES})"
_CUMULATIVE_PURCHASES = f"SELECT * FROM ({PURCHASES}) JOIN ({_MONTHS}) ON invoice_date < snapshot_month + INTERVAL 1 MONTH"

RFM_MONTHLY_SNAPSHOTS = f"""
    SELECT scope AS snapshot_month, {_SEGMENT_COLUMNS} FROM ({score_ledger_sql(_CUMULATIVE_PURCHASES, "snapshot_month")})"""

SEGMENT_HISTORY = f"""
    WITH months AS (
        SELECT *, lead(snapshot_month) OVER (ORDER BY snapshot_month) AS next_month FROM ({_MONTHS})),
    marked AS (
        SELECT *, (lag(segment) OVER own = segment AND lag(next_month) OVER own = snapshot_month) IS NOT TRUE AS starts
        FROM ({RFM_MONTHLY_SNAPSHOTS}) JOIN months USING (snapshot_month)
        WINDOW own AS (PARTITION BY customer_id ORDER BY snapshot_month))
    SELECT customer_id, min(snapshot_month) AS valid_from, last(next_month ORDER BY snapshot_month) AS valid_to,
           segment, count(*) AS snapshot_count
    FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY customer_id ORDER BY snapshot_month) AS run FROM marked)
    GROUP BY customer_id, segment, run"""

_LOADED_ON_TIME = "loaded_at < snapshot_month + INTERVAL 1 MONTH"

SEGMENT_RESTATEMENTS = f"""
    SELECT snapshot_month, customer_id, first_segment, final_segment, coalesce(late, 0) AS late_line_count
    FROM (
        SELECT scope AS snapshot_month, customer_id, segment AS first_segment
        FROM ({score_ledger_sql(f"FROM ({_CUMULATIVE_PURCHASES}) WHERE {_LOADED_ON_TIME}", "snapshot_month")}))
    FULL JOIN (SELECT snapshot_month, customer_id, segment AS final_segment FROM ({RFM_MONTHLY_SNAPSHOTS}))
        USING (snapshot_month, customer_id)
    LEFT JOIN (
        SELECT snapshot_month, customer_id, count(*) AS late FROM ({_CUMULATIVE_PURCHASES}) WHERE NOT {_LOADED_ON_TIME} GROUP BY ALL)
        USING (snapshot_month, customer_id)
    WHERE first_segment IS DISTINCT FROM final_segment"""
