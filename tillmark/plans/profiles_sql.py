"""DuckDB reference queries for ``profiles``."""

from tillmark.plans.preparation_sql import PREPARE_CHANNEL_CUSTOMERS
from tillmark.plans.shared_sql import PURCHASES, top_k_sql, days_between_sql
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA, INVOICE_LINE_SCHEMA

_COLUMNS = {
    "invoice_lines": [
        (field.name, field.dataType.simpleString()) for field in INVOICE_LINE_SCHEMA
    ],
    "channel_customers": [
        ("row_id", "bigint"),
        *((f.name, f.dataType.simpleString()) for f in EXPORT_RECORD_SCHEMA),
    ],
}


def _is_present_sql(name: str, data_type: str) -> str:
    return f"NOT isnan({name})" if data_type == "double" else f"{name} IS NOT NULL"


PROFILE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS column_no, '{data_type}' AS data_type,
           count(*) AS row_count, {len(columns)} AS column_count,
           count(*) FILTER (({_is_present_sql(name, data_type)}) IS NOT TRUE) AS missing_count,
           row_count - missing_count AS present_count
    FROM {table}"""
    for table, columns in _COLUMNS.items()
    for ordinal, (name, data_type) in enumerate(columns, start=1)
)

PROFILE_NUMERIC = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
           stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
           quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {name}::DOUBLE AS v FROM {table} WHERE {_is_present_sql(name, data_type)})"""
    for table, columns in _COLUMNS.items()
    for name, data_type in columns
    if data_type in ("bigint", "double") and name != "row_id"
)

PREVIEW_ROWS = "SELECT * FROM channel_customers ORDER BY row_id LIMIT 10"

DISTINCT_COUNTS = """
    SELECT count(DISTINCT description) AS product_count, count(DISTINCT invoice) AS invoice_count FROM invoice_lines"""

VALUE_COUNTS = """
    SELECT description, count(*) AS line_count FROM invoice_lines WHERE description IS NOT NULL GROUP BY ALL"""

PRODUCT_QUANTITIES = """
    SELECT description, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM invoice_lines WHERE description IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS = top_k_sql(PRODUCT_QUANTITIES, "total_quantity DESC, description", 5)

INVOICE_TOTALS = """
    SELECT invoice, coalesce(sum(quantity * price) FILTER (NOT isnan(price)), 0) AS total_price
    FROM invoice_lines WHERE invoice IS NOT NULL AND quantity > 0 GROUP BY ALL"""

_REVENUES = {
    "line": f"SELECT total_price AS v FROM ({PURCHASES})",
    "invoice": f"SELECT sum(total_price) AS v FROM ({PURCHASES}) GROUP BY invoice",
    "customer": f"SELECT sum(total_price) AS v FROM ({PURCHASES}) GROUP BY customer_id",
}

EXACT_QUANTILES = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, unnest([1, 20, 25, 40, 50, 60, 75, 80, 99]) AS pct, count(v) AS value_count,
           unnest(quantile_cont(v, [0.01, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 0.99])) AS quantile_value
    FROM ({revenue_sql})""" for measure, revenue_sql in _REVENUES.items())

CUSTOM_AGGREGATE = f"""
    SELECT customer_id, count(*) AS line_count, median(total_price) AS median_total,
           avg(total_price) FILTER (position > n // 10 AND position <= n - n // 10) AS trimmed_mean_total,
           coalesce(max({days_between_sql("earlier", "invoice_date")}), 0) AS longest_gap_days
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
               row_number() OVER (PARTITION BY customer_id ORDER BY total_price) AS position,
               lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS earlier
        FROM ({PURCHASES}))
    GROUP BY customer_id"""

CHANNEL_SUMMARY = f"""
    SELECT order_channel, count(master_id) AS customer_count, coalesce(sum(order_num_total), 0) AS order_num_total,
           coalesce(sum(customer_value_total), 0) AS customer_value_total
    FROM ({PREPARE_CHANNEL_CUSTOMERS}) WHERE order_channel IS NOT NULL GROUP BY order_channel"""

_CHANNEL_TOTALS = f"SELECT row_id, master_id, order_num_total, customer_value_total FROM ({PREPARE_CHANNEL_CUSTOMERS})"

TOP_SPENDERS = top_k_sql(
    _CHANNEL_TOTALS, "customer_value_total DESC NULLS LAST, row_id", 10
)

TOP_BUYERS = top_k_sql(_CHANNEL_TOTALS, "order_num_total DESC NULLS LAST, row_id", 10)

RANK_FIRST = f"""
    SELECT row_id, master_id, order_num_total AS frequency,
           CASE WHEN frequency IS NOT NULL
                THEN row_number() OVER (ORDER BY order_num_total NULLS LAST, row_id) END AS frequency_rank
    FROM ({_CHANNEL_TOTALS})"""
