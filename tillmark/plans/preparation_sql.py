"""DuckDB SQL equivalents of the ``preparation`` queries."""

from tillmark.plans.shared_sql import IS_COMPLETE, PRICED_PURCHASES, PURCHASES

CLEAN_TRANSACTIONS = PURCHASES

CLEANING_AUDIT = f"""
    WITH labelled AS (
        SELECT *, CASE WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
                       WHEN contains(invoice, 'C') THEN 'cancelled'
                       WHEN quantity <= 0 THEN 'bad_quantity'
                       WHEN price <= 0 THEN 'bad_price'
                       ELSE 'kept' END AS outcome
        FROM invoice_lines)
    SELECT outcome, count(loaded_at) AS line_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(quantity * price) FILTER (NOT isnan(price)), 0) AS total_price
    FROM (SELECT unnest(['incomplete', 'cancelled', 'bad_quantity', 'bad_price', 'kept']) AS outcome)
    LEFT JOIN labelled USING (outcome)
    GROUP BY outcome"""

DROP_CANCELLED = (
    "SELECT * FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false)"
)

DROP_INCOMPLETE = f"SELECT * FROM invoice_lines WHERE {IS_COMPLETE}"

KEEP_POSITIVE = (
    "SELECT * FROM invoice_lines WHERE quantity > 0 AND price > 0 AND NOT isnan(price)"
)


def _outlier_limits_sql(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS value_count,
               quantile_cont({column}::DOUBLE, 0.01) AS p01, quantile_cont({column}::DOUBLE, 0.99) AS p99,
               p01 - 1.5 * (p99 - p01) AS low_limit, p99 + 1.5 * (p99 - p01) AS up_limit
        FROM ({PRICED_PURCHASES})"""


OUTLIER_LIMITS = (
    f"{_outlier_limits_sql('quantity')} UNION ALL {_outlier_limits_sql('price')}"
)

CAP_OUTLIERS = f"""
    SELECT * REPLACE (quantity * price AS total_price)
    FROM (
        SELECT * REPLACE (least(quantity::DOUBLE, (SELECT up_limit FROM ({_outlier_limits_sql("quantity")}))) AS quantity,
                          least(price, (SELECT up_limit FROM ({_outlier_limits_sql("price")}))) AS price)
        FROM ({PRICED_PURCHASES}))"""


def prepare_customers_sql(customers_sql: str) -> str:
    """Build SQL that parses a customer export's dates and adds cross-channel totals."""
    date_columns = (
        "first_order_date",
        "last_order_date",
        "last_order_date_online",
        "last_order_date_offline",
    )
    total_columns = ("order_num_total", "customer_value_total")
    channel_columns = [
        f"{total}_ever_{channel}"
        for total in total_columns
        for channel in ("online", "offline")
    ]
    replace_exprs = [f"{_parse_timestamp_sql(name)} AS {name}" for name in date_columns]
    replace_exprs += [
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in channel_columns
    ]
    total_exprs = [
        f"{total}_ever_online + {total}_ever_offline AS {total}"
        for total in total_columns
    ]
    return f"SELECT *, {', '.join(total_exprs)} FROM (SELECT * REPLACE ({', '.join(replace_exprs)}) FROM ({customers_sql}))"


def _parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp, yielding NULL unless it round-trips to the input and has a positive year."""
    timestamp = f"try_strptime({column}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])"
    round_trip_check = f"{column} IN (strftime({timestamp}, '%Y-%m-%d'), strftime({timestamp}, '%Y-%m-%d %H:%M:%S'))"
    return (
        f"CASE WHEN {round_trip_check} AND year({timestamp}) > 0 THEN {timestamp} END"
    )


PREPARE_CHANNEL_CUSTOMERS = prepare_customers_sql("FROM channel_customers")
