"""Pieces of DuckDB SQL that several statements of results share.

The statements follow the definitions as directly as SQL allows: global ranks, no edges, no sketches, and
their own copy of every setting. They would not scale, which makes them an independent check.
"""

IS_COMPLETE = """
    invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
    AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL"""

PURCHASES = f"""
    SELECT *, quantity * price AS total_price
    FROM invoice_lines
    WHERE {IS_COMPLETE} AND NOT contains(invoice, 'C') AND quantity > 0"""

PRICED_PURCHASES = f"{PURCHASES} AND price > 0"

SECOND_YEAR_START = "TIMESTAMP '2010-12-01'"
ANALYSIS_TIME = "TIMESTAMP '2011-12-11'"


def days_between_sql(start: str, end: str) -> str:
    """Complete 24-hour days between two timestamps."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS BIGINT)"


def quantile_bin_sql(
    value: str, bins: int, *, tie_break: str | None = None, within: str = "NULL"
) -> str:
    """The bin of a value by its rank among the non-null values of its group."""
    order = f"{value} NULLS LAST" + (f", {tie_break}" if tie_break else "")
    rank = f"rank() OVER (PARTITION BY {within} ORDER BY {order})"
    size = f"count({value}) OVER (PARTITION BY {within})"
    number = f"CAST(greatest(1, ceil({bins} * ({rank} - 1) / greatest({size} - 1, 1))) AS INTEGER)"
    return f"(CASE WHEN {value} IS NOT NULL THEN {number} END)"


def tier_sql(value: str) -> str:
    """The quartile tier of a value."""
    return f"['D', 'C', 'B', 'A'][{quantile_bin_sql(value, 4)}]"


def top_k_sql(source: str, order: str, k: int, within: str = "NULL") -> str:
    """The first ``k`` rows of each group, led by their ``place``."""
    place = (
        f"CAST(row_number() OVER (PARTITION BY {within} ORDER BY {order}) AS INTEGER)"
    )
    return f"SELECT {place} AS place, * FROM ({source}) QUALIFY place <= {k}"


def tier_profile_sql(customers: str) -> str:
    """Count, mean and sum of every measure per tier."""
    return f"""
        SELECT segment, metric, count(value) AS value_count, avg(value) AS mean_value, sum(value) AS sum_value
        FROM (SELECT segment, CAST(COLUMNS(* EXCLUDE (customer_id, segment)) AS DOUBLE) FROM ({customers}))
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
        WHERE segment IS NOT NULL
        GROUP BY ALL"""
