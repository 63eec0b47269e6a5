"""Exact quantiles with linear interpolation.

Spark's ``percentile`` collects every distinct value in a single task; these operators do not.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import as_number
from tillmark.operators.ranking import compute_order_statistics
from tillmark.operators.sketches import build_quantile_sketch


def unpivot_numeric(
    df: DataFrame,
    values: Mapping[str, Column | str],
    variable_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``values`` to long format, with each entry's key in ``variable_column`` and a double ``value``."""
    wide_df = df.select(
        *keep, *(as_number(value).alias(key) for key, value in values.items())
    )
    return wide_df.unpivot(list(keep), None, variable_column, "value")


def exact_quantiles(
    df: DataFrame,
    column: str,
    levels: Sequence[float],
    by: Sequence[str],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and a ``quantiles`` array with one entry per level.

    Quantile p of n values is at the 0-based sorted position p(n-1). Null and NaN are ignored, and
    groups with no values are omitted. ``weight`` names a column of frequency weights.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError("quantile levels must lie from 0 to 1")
    positions = [f"({float(level)!r}D * (total - 1))" for level in levels]
    adjacent_ranks = [
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    values = df.withColumn("value", as_number(column)).filter("value IS NOT NULL")
    order_stats = compute_order_statistics(
        values, by, ["value"], adjacent_ranks, weight=weight
    )
    exprs = [
        _interpolation_sql(
            f"picked[{2 * i}].value", f"picked[{2 * i + 1}].value", position
        )
        for i, position in enumerate(positions)
    ]
    return order_stats.select(
        *by,
        F.expr("total AS value_count"),
        F.expr(f"array({', '.join(exprs)}) AS quantiles"),
    )


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    *,
    approximate: bool = False,
) -> DataFrame:
    """Compute quantiles of several columns in one scan, keyed by ``column_name``; ``approximate`` uses sketches."""
    long_df = unpivot_numeric(df, {name: name for name in columns}, "column_name")
    by = ["column_name"]
    if approximate:
        return exact_quantiles(
            build_quantile_sketch(long_df, by), "value", levels, by, weight="weight"
        )
    return exact_quantiles(long_df, "value", levels, by)


def _interpolation_sql(low: str, high: str, position: str) -> str:
    return f"if({low} = {high}, {low}, {low} + ({high} - {low}) * ({position} - floor({position})))"
