"""Data profiling: table size, column types, missing values and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillmark.functions.columns import none_missing, as_number, nested_literal, quoted
from tillmark.operators.quantiles import compute_column_quantiles


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in a single scan: position, type, table size, and missing and non-missing counts."""
    present_counts = F.array(
        *(F.count_if(none_missing(df, [name])) for name in df.columns)
    )
    counts = df.agg(F.count("*").alias("row_count"), present_counts.alias("present"))
    schema_literal = nested_literal(df.dtypes, "array<array<string>>")
    return counts.select(
        "row_count", schema_literal.alias("layout"), F.posexplode("present")
    ).selectExpr(
        "layout[pos][0] AS column_name",
        "pos + 1 AS column_no",
        "layout[pos][1] AS data_type",
        "row_count",
        "size(layout) AS column_count",
        "row_count - col AS missing_count",
        "col AS present_count",
    )


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    if not columns:
        raise ValueError("there is no numeric column to describe")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.avg(as_number(name)).alias("mean_value"),
            F.stddev_samp(as_number(name)).alias("std_value"),
        )
        for name in columns
    ]
    moments = df.agg(F.array(*column_stats).alias("entries")).select(
        F.inline("entries")
    )
    levels = {"min_value": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_value": 1}
    quantiles = compute_column_quantiles(df, columns, list(levels.values()))
    return moments.join(quantiles, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "mean_value",
        "std_value",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(levels)),
    )


def preview(df: DataFrame, order_by: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows, sorted by the ``order_by`` column."""
    return df.orderBy(order_by).limit(limit)


def distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row of exact distinct counts, excluding nulls; ``columns`` maps output names to input columns."""
    return df.agg(
        *(
            F.count_distinct(quoted(column)).alias(name)
            for name, column in columns.items()
        )
    )


def value_counts(
    df: DataFrame, column: str, count_column: str = "line_count"
) -> DataFrame:
    """Count rows per non-null value, most frequent first."""
    counts = (
        df.filter(none_missing(df, [column]))
        .groupBy(quoted(column))
        .agg(F.count("*").alias(count_column))
    )
    return counts.orderBy(F.desc(count_column), quoted(column))
