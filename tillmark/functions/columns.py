"""Column helpers for null handling, numeric casts, literals and multi-column transformations."""

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def none_missing(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a predicate that no given column is null or NaN. The null checks are pushed down to the Parquet scan."""
    dtypes = dict(df.dtypes)
    predicates = []
    for name in columns:
        predicates.append(f"{quoted(name)} IS NOT NULL")
        if dtypes[name] in ("float", "double"):
            predicates.append(f"NOT isnan({quoted(name)})")
    return F.expr(" AND ".join(predicates) or "true")


def as_number(value: Column | str) -> Column:
    """Cast to double and replace NaN with null, because Spark sorts NaN above every number."""
    column = F.col(quoted(value)) if isinstance(value, str) else value
    return F.nanvl(column.cast("double"), F.lit(None))


def as_whole_number(value: Column) -> Column:
    """Cast a number or numeric string such as ``12346.0`` to bigint; return null unless it is an in-range integer."""
    decimal_value = value.try_cast("decimal(38,18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("bigint")
    )


def round_for_comparison(amount: Column | str) -> Column:
    """Round to four decimal places so that floating-point summation order cannot break a tie."""
    return F.rint(as_number(amount) * 10_000) / 10_000


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding one expression node per element."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring`` (case-sensitive)."""
    return [name for name in df.columns if substring in name]


def apply_to_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each given column with the result of ``transform``, in a single projection."""
    return df.withColumns({name: transform(F.col(quoted(name))) for name in columns})
