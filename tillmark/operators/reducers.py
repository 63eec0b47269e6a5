"""Grouped aggregation with user-defined reducers, without loading a large group into a single task."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import none_missing, quoted
from tillmark.functions.dates import elapsed_days
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import compute_sorted_runs
from tillmark.runtime import (
    checkpoint,
    get_shuffle_partitions,
    get_small_table_threshold,
)

# Rows are sorted once per column, duplicates included, so split each shuffle partition into this many tasks per column.
_TASKS_PER_COLUMN = 2

# Groups up to this size never count as skewed, however small the table.
_SMALL_GROUP_ROWS = 256


@dataclass(frozen=True)
class Runs:
    """A group's non-missing values for one column, sorted ascending and run-length encoded.

    A reducer is any Spark aggregate over these columns that ignores nulls. It receives each distinct value once,
    regardless of group size. To aggregate the raw rows, use ``UnorderedReducer``.

    Attributes:
        value: the value of the run.
        length: the number of rows in the run.
        start: the 0-based position of its first row in the group.
        total: the number of values in the group.
        previous: the value of the preceding run, if any.
    """

    value: Column
    length: Column
    start: Column
    total: Column
    previous: Column

    def mean_between(self, start: Column, end: Column) -> Column:
        """Return the mean of the values at positions ``start`` (inclusive) to ``end`` (exclusive)."""
        overlap = F.least(self.start + self.length, end) - F.greatest(self.start, start)
        weight = F.when(overlap > 0, overlap)
        return F.sum(self.value * weight) / F.sum(weight)


Reducer = Callable[[Runs], Column]


@dataclass(frozen=True)
class UnorderedReducer:
    """A Spark column aggregate that needs no sort, such as ``UnorderedReducer(F.sum)``. NaN is treated as null."""

    aggregate: Callable[[Column], Column]


@dataclass(frozen=True)
class PandasReducer:
    """A two-phase pandas aggregation, so that each call processes only part of a large group.

    Attributes:
        partial: aggregates a Series with some of a group's values into a partial result of type ``partial_type``.
        combine: merges a Series of partial results into the final result, of type ``result_type``.
    """

    partial: Callable[[pd.Series], Any]
    combine: Callable[[pd.Series], Any]
    partial_type: str = "double"
    result_type: str = "double"


def count(runs: Runs) -> Column:
    """Return the number of non-missing values."""
    return F.coalesce(F.sum(runs.length), F.lit(0))


def median(runs: Runs) -> Column:
    """Return the exact median, averaging the two middle values if the count is even."""
    return runs.mean_between(F.floor((runs.total - 1) / 2), F.floor(runs.total / 2) + 1)


def trimmed_mean(percent: int) -> Reducer:
    """Build a mean reducer that trims ``percent`` of the values from each tail, rounding the count down."""
    if not 0 <= percent < 50:
        raise ValueError("trim from 0 to 49 percent of each side")

    def reducer(runs: Runs) -> Column:
        trim_count = F.floor(runs.total * percent / 100)
        return runs.mean_between(trim_count, runs.total - trim_count)

    return reducer


def longest_gap_days(runs: Runs) -> Column:
    """Return the longest gap between consecutive timestamps in whole days, or 0 for a single timestamp."""
    return F.coalesce(F.max(elapsed_days(runs.previous, runs.value)), F.lit(0))


def reduce_groups(
    df: DataFrame,
    key: str,
    reducers: Mapping[str, Mapping[str, Reducer | UnorderedReducer]],
) -> DataFrame:
    """Aggregate to one row per non-null ``key``. ``reducers`` maps each input column to its reducers by output name.

    Reducers over ``Runs`` share a single scan of ``df``. Large groups are pre-aggregated to value counts before
    sorting. All ``UnorderedReducer`` instances share one regular aggregation.
    """
    valid_df = df.where(F.col(key).isNotNull())
    unordered_aggs = []
    ordered_reducers = {}
    for column, col_reducers in reducers.items():
        for name, reducer in col_reducers.items():
            if isinstance(reducer, UnorderedReducer):
                values = F.when(none_missing(df, [column]), F.col(quoted(column)))
                unordered_aggs.append(reducer.aggregate(values).alias(name))
            else:
                ordered_reducers.setdefault(column, {})[name] = reducer
    result = (
        _reduce_by_size(valid_df, key, ordered_reducers)
        if ordered_reducers
        else valid_df.groupBy(key).agg(*unordered_aggs)
    )
    if ordered_reducers and unordered_aggs:
        result = result.join(valid_df.groupBy(key).agg(*unordered_aggs), key)
    return result.select(
        key,
        *(quoted(name) for col_reducers in reducers.values() for name in col_reducers),
    )


def reduce_groups_with_pandas(
    df: DataFrame, key: str, reducers: Mapping[str, Mapping[str, PandasReducer]]
) -> DataFrame:
    """Aggregate like ``reduce_groups`` with pandas reducers, computing partials per group and input partition."""
    specs = [
        (column, name, reducer)
        for column, col_reducers in reducers.items()
        for name, reducer in col_reducers.items()
    ]
    with_partition_id = df.where(F.col(key).isNotNull()).withColumn(
        "_part", F.spark_partition_id()
    )
    partials = with_partition_id.groupBy(key, "_part").agg(
        *(
            _make_pandas_aggregate(r.partial, r.partial_type)(quoted(column)).alias(
                name
            )
            for column, name, r in specs
        )
    )
    return partials.groupBy(key).agg(
        *(
            _make_pandas_aggregate(r.combine, r.result_type)(quoted(name)).alias(name)
            for _, name, r in specs
        )
    )


def _reduce_by_size(
    df: DataFrame, key: str, reducers: Mapping[str, Mapping[str, Reducer]]
) -> DataFrame:
    """Aggregate groups that fit in one task with a single shuffle by key, and distribute skewed groups by value."""
    spark = df.sparkSession
    checkpointed = checkpoint(
        df.select(key, *(quoted(name) for name in reducers if name != key))
    )
    num_tasks = _TASKS_PER_COLUMN * len(reducers) * get_shuffle_partitions(spark)
    skew_threshold = min(
        get_small_table_threshold(spark),
        max(checkpointed.rows // num_tasks, _SMALL_GROUP_ROWS),
    )
    group_sizes = checkpointed.frame.groupBy(key).agg(F.expr("count(1) AS _size"))
    hot_keys = checkpoint(
        group_sizes.where(F.col("_size") > skew_threshold).select(key)
    )
    regular, skewed = (
        lookup_join(checkpointed.frame, hot_keys.frame, [key], how, rows=hot_keys.rows)
        for how in ("left_anti", "left_semi")
    )
    reduced = _reduce_runs(
        regular.repartition(num_tasks, key), key, reducers, rows=skew_threshold
    )
    return (
        reduced.unionByName(_reduce_runs(skewed, key, reducers))
        if hot_keys.rows
        else reduced
    )


def _reduce_runs(
    df: DataFrame,
    key: str,
    reducers: Mapping[str, Mapping[str, Reducer]],
    rows: int | None = None,
) -> DataFrame:
    """Explode to one row per column to share one sort, then reduce. Each reducer gets other columns' runs as null."""
    value_cols = [f"value_{i}" for i in range(len(reducers))]
    values = [
        F.when(
            (F.col("column_no") == i) & none_missing(df, [name]), F.col(quoted(name))
        ).alias(value_cols[i])
        for i, name in enumerate(reducers)
    ]
    exploded = df.withColumn(
        "column_no", F.expr(f"explode(sequence(0, {len(value_cols) - 1}))")
    )
    # Missing values go to a sentinel group, which keeps their key in the result but is never reduced.
    has_value = " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols)
    grouped = exploded.select(key, "column_no", *values).withColumn(
        "column_no", F.expr(f"if({has_value}, column_no, -1)")
    )

    aggs = []
    for i, col_reducers in enumerate(reducers.values()):
        fields = (
            value_cols[i],
            "length",
            "start",
            "total",
            f"previous.{value_cols[i]}",
        )
        runs = Runs(
            *(F.expr(f"if(column_no = {i}, {field}, NULL)") for field in fields)
        )
        aggs += [reducer(runs).alias(name) for name, reducer in col_reducers.items()]
    return (
        compute_sorted_runs(grouped, [key, "column_no"], value_cols, rows=rows)
        .groupBy(key)
        .agg(*aggs)
    )


def _make_pandas_aggregate(
    function: Callable[[pd.Series], Any], result_type: str
) -> Callable[[str], Column]:
    def series_to_scalar(values: pd.Series) -> float:
        return function(values)

    return F.pandas_udf(series_to_scalar, result_type)
