"""Test grouped aggregation with user-defined reducers."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillmark.operators import reducers
from tillmark.operators.reducers import (
    PandasReducer,
    UnorderedReducer,
    reduce_groups,
    reduce_groups_with_pandas,
)
from tillmark.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def table():
    rng = random.Random(3)
    keys = [0] * 200 + [rng.randrange(1, 40) for _ in range(200)]
    return pd.DataFrame(
        {
            "k": keys,
            "x": [rng.randrange(90) / 4 for _ in keys],
            "s": rng.choices("abcde", k=400),
        }
    )


def test_multiple_custom_reducers_per_column(spark, any_size, table):
    def count_distinct(runs):
        return F.count_if(~runs.value.eqNullSafe(runs.previous))

    aggregations = {
        "x": {
            "spread": lambda runs: F.max(runs.value) - F.min(runs.value),
            "middle": reducers.median,
        },
        "s": {"kinds": count_distinct},
    }
    expected = table.groupby("k").agg(
        spread=("x", lambda x: x.max() - x.min()),
        middle=("x", "median"),
        kinds=("s", "nunique"),
    )
    assert_same_rows(
        collect_sorted_rows(
            reduce_groups(spark.createDataFrame(table), "k", aggregations)
        ),
        expected.itertuples(),
    )


def test_reducer_input_is_consistent_across_group_size_threshold(spark, any_size):
    rows = [
        (key, float(n % cardinality))
        for key, cardinality in enumerate([1, 10, 11])
        for n in range(2 * cardinality)
    ]
    aggregations = {
        "sum": lambda runs: F.sum(runs.value),
        "count": lambda runs: F.count(runs.value),
        "step": lambda runs: F.min(runs.value - runs.previous),
    }
    df, rows_read = with_read_counter(
        create_literal_table(spark, rows, "k int, x double")
    )
    assert collect_sorted_rows(reduce_groups(df, "k", {"x": aggregations})) == [
        (0, 0, 1, None),
        (1, 45, 10, 1),
        (2, 55, 11, 1),
    ]
    assert rows_read.value == len(rows)


def test_unordered_reducers_match_pandas_with_and_without_ordered_reducers(
    spark, any_size, table
):
    df = spark.createDataFrame(table)
    unordered = {"sum": UnorderedReducer(F.sum), "count": UnorderedReducer(F.count)}
    for aggregations in (unordered, {"median": reducers.median, **unordered}):
        expected = table.groupby("k").x.agg(list(aggregations))
        assert_same_rows(
            collect_sorted_rows(reduce_groups(df, "k", {"x": aggregations})),
            expected.itertuples(),
        )


def test_missing_values_are_skipped_and_null_keys_dropped(spark):
    rows = [(1, 1.0), (1, None), (1, math.nan), (1, 4.0), (2, None), (None, 9.0)]
    df = create_literal_table(spark, rows, "k int, x double")
    reduced_df = reduce_groups(
        df, "k", {"x": {"n": reducers.count, "middle": reducers.median}}
    )
    assert collect_sorted_rows(reduced_df) == [(1, 2, 2.5), (2, 0, None)]


def test_groups_that_fit_one_task_are_shuffled_once(spark, large_tables):
    df = spark.range(400, numPartitions=2).selectExpr(
        "id div 10 AS k", "double(id) AS x", "-id AS y"
    )
    aggregations = {
        "x": {"middle_x": reducers.median},
        "y": {"middle_y": reducers.median},
    }
    # Each input row is shuffled once, plus one row count per group.
    assert (
        count_shuffled_rows(spark, lambda: reduce_groups(df, "k", aggregations))
        == 400 + 40
    )


def test_skewed_group_is_preaggregated_before_shuffle(spark, any_size):
    df = spark.range(4_000, numPartitions=2).selectExpr("0 AS k", "id % 5 AS x")
    assert (
        count_shuffled_rows(
            spark, lambda: reduce_groups(df, "k", {"x": {"middle": reducers.median}})
        )
        < 50
    )


def test_missing_and_duplicate_values_are_handled_consistently_across_group_sizes(
    spark, any_size
):
    group = [(1.0, None), (1.0, None), (math.nan, None), (None, None), (7.0, None)]
    rows = [
        (key, *values)
        for key, copies in (("", 1), ("large", 9), (None, 9))
        for values in group * copies
    ]
    aggregations = {
        "x": {"n": reducers.count, "middle": reducers.median},
        "y": {"n_y": reducers.count},
    }
    df = create_literal_table(spark, rows, "k string, x double, y bigint")
    assert collect_sorted_rows(reduce_groups(df, "k", aggregations)) == [
        ("", 3, 1.0, 0),
        ("large", 27, 1.0, 0),
    ]
    assert collect_sorted_rows(
        reduce_groups(df, "k", {"k": {"n": reducers.count}})
    ) == [("", 5), ("large", 45)]
    assert (
        collect_sorted_rows(
            reduce_groups(create_literal_table(spark, [], df.schema), "k", aggregations)
        )
        == []
    )


def test_pandas_reducers_process_skewed_group_in_batches(spark, table):
    aggregations = {
        "x": {
            "norm": PandasReducer(
                lambda x: (x**2).sum(), lambda partial_sums: partial_sums.sum() ** 0.5
            ),
            "largest_part": PandasReducer(len, max, "bigint", "bigint"),
        }
    }
    reduced_pdf = reduce_groups_with_pandas(
        spark.createDataFrame(table).repartition(4), "k", aggregations
    ).toPandas()
    expected = table.groupby("k").x.agg(lambda x: math.hypot(*x))
    assert_same_rows(
        reduced_pdf[["k", "norm"]].itertuples(index=False), expected.items()
    )
    assert reduced_pdf.largest_part.max() < 100
