"""Outlier limits from the 1st and 99th percentiles, and capping at those limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import as_number
from tillmark.operators.cleaning import clean_transactions, with_line_total
from tillmark.operators.quantiles import compute_column_quantiles
from tillmark.sources.tables import create_literal_table

CAPPED_COLUMNS = ("quantity", "price")

# The limits extend 1.5 times the interquantile range below the lower quantile and above the upper one.
_QUANTILE_LEVELS = (0.01, 0.99)
_RANGE_MULTIPLIER = 1.5


def outlier_limits(
    df: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS, *, approximate: bool = False
) -> DataFrame:
    """Return one row per column with ``value_count``, ``p01``, ``p99``, ``low_limit`` and ``up_limit``.

    With ``approximate``, percentiles come from a sketch (rank error within 0.04%) and only sketches are shuffled.
    """
    columns_df = create_literal_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(
        _compute_limits(df, columns, approximate), "column_name", "left"
    ).na.fill({"value_count": 0})


def cap_outliers(
    df: DataFrame,
    columns: Sequence[str] = CAPPED_COLUMNS,
    *,
    lower: bool = False,
    approximate: bool = False,
) -> DataFrame:
    """Cap each column at its upper outlier limit, and also at its lower limit if ``lower`` is set.

    The columns are cast to double. Missing values stay missing, and no rows are dropped.
    """
    capped_columns = {name: as_number(name) for name in columns}
    for limits in _compute_limits(df, columns, approximate).collect():
        value = capped_columns[limits.column_name]
        cap_expr = F.when(value > limits.up_limit, limits.up_limit)
        if lower:
            cap_expr = cap_expr.when(value < limits.low_limit, limits.low_limit)
        capped_columns[limits.column_name] = cap_expr.otherwise(value)
    return df.withColumns(capped_columns)


def clean_and_cap_transactions(
    lines: DataFrame, *, lower: bool = False, approximate: bool = False
) -> DataFrame:
    """Prepare lines for spend modelling: clean, require positive prices, cap outliers and recompute line totals."""
    purchases = clean_transactions(lines, positive_price=True)
    return with_line_total(
        cap_outliers(purchases, lower=lower, approximate=approximate)
    )


def _compute_limits(
    df: DataFrame, columns: Sequence[str], approximate: bool
) -> DataFrame:
    quantiles = compute_column_quantiles(
        df, columns, _QUANTILE_LEVELS, approximate=approximate
    )
    low = F.col("quantiles")[0]
    high = F.col("quantiles")[1]
    margin = (high - low) * _RANGE_MULTIPLIER
    limits = {
        "p01": low,
        "p99": high,
        "low_limit": low - margin,
        "up_limit": high + margin,
    }
    return quantiles.withColumns(limits).drop("quantiles")
