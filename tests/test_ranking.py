"""Check that row numbers, ranks, quantiles and bins match pandas regardless of partitioning."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, checkpointed, collect_sorted_rows
from tillmark.operators import binning
from tillmark.operators.binning import Measure, assign_quantile_bins, assign_value_tiers
from tillmark.operators.joins import (
    BLOOM_WORDS_SETTING,
    bloom_split,
    is_balanced,
    semi_join,
    lookup_join,
)
from tillmark.operators.quantiles import exact_quantiles
from tillmark.operators.ranking import (
    number_rows,
    rank_first,
    compute_sorted_runs,
    top_k,
)
from tillmark.quality import DataQualityError
from tillmark.runtime import SMALL_TABLE_ROWS_KEY, session_settings
from tillmark.sources.tables import create_literal_table

tied_numbers = st.lists(st.integers(-3, 25).map(float), min_size=2, max_size=60)


def numbers(spark, values):
    return create_literal_table(
        spark, enumerate(values), "id bigint, x double"
    ).repartition(3)


def collect_column(df, column):
    return [value for _, value in collect_sorted_rows(df, "id", column)]


def test_row_numbers_are_consecutive_across_partitions(spark, large_tables):
    numbered_df = number_rows(
        spark.range(1_000).repartition(5), [F.desc("id")], "n", start=0
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == [(i, 999 - i) for i in range(1_000)]


def test_rank_first_breaks_ties_and_skips_missing_values(spark, any_size):
    values = [2.0, None, 1.0, math.nan, 2.0, math.inf, 1.0] * 5
    ranks = collect_column(
        rank_first(numbers(spark, values), "x", "id", "rank"), "rank"
    )
    assert ranks == [
        None if math.isnan(rank) else rank
        for rank in pd.Series(values).rank(method="first")
    ]


def test_top_k_puts_nulls_last_and_ties_in_key_order(spark):
    top_df = top_k(numbers(spark, [None, 5.0, 7.0, 5.0, None]), 4, "x", "id")
    assert collect_sorted_rows(top_df, "place", "id") == [
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 0),
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("odd", F.col("id") % 2), 2, "id", "id", by=["odd"]
    )
    assert collect_sorted_rows(top_df) == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_sorted_runs_track_offset_and_previous_value_across_partitions(
    spark, large_tables
):
    df = spark.range(200).selectExpr("if(id < 190, NULL, 'rare') AS g", "id div 2 AS x")
    runs = collect_sorted_rows(
        compute_sorted_runs(df, ["g"], ["x"]),
        "g",
        "x",
        "length",
        "start",
        "total",
        "previous.x",
    )
    hot_key_runs = [(None, x, 2, 2 * x, 190, x - 1 if x else None) for x in range(95)]
    rare_key_runs = [
        ("rare", x, 2, 2 * (x - 95), 10, x - 1 if x > 95 else None)
        for x in range(95, 100)
    ]
    assert runs == hot_key_runs + rare_key_runs


@given(values=st.lists(st.floats(-1e6, 1e6) | st.just(1.0), min_size=1, max_size=80))
@example(values=[float(i * i) for i in range(50)] + [1.0] * 30)
def test_quantile_interpolation_matches_numpy(spark, large_tables, values):
    probabilities = [0, 0.01, 0.25, 0.5, 0.99, 1]
    df = numbers(spark, [*values, None, math.nan]).withColumn("g", F.col("id") >= 0)
    actual = exact_quantiles(df, "x", probabilities, ["g"]).first()
    assert actual.value_count == len(values)
    assert actual.quantiles == pytest.approx(
        np.quantile(values, probabilities), rel=1e-9, abs=1e-6
    )


@given(values=tied_numbers)
@example(values=[float(i // 2) for i in range(41)])
def test_strict_bins_match_qcut_and_raise_on_duplicate_edges(spark, any_size, values):
    df = numbers(spark, values)
    measures = {"bin": Measure("x")}
    try:
        expected = pd.qcut(values, 4, labels=False) + 1
    except ValueError:
        with pytest.raises(DataQualityError, match="repeated bin edges"):
            assign_quantile_bins(df, measures, 4, strict=True)
    else:
        assert collect_column(
            assign_quantile_bins(df, measures, 4, strict=True), "bin"
        ) == list(expected)


@given(values=tied_numbers)
@example(values=[1.0] * 37)
def test_bins_with_tie_break_match_qcut_of_ranks(spark, any_size, values):
    binned_df = assign_quantile_bins(
        numbers(spark, values), {"bin": Measure("x", "id")}, 5, strict=True
    )
    assert collect_column(binned_df, "bin") == list(
        pd.qcut(pd.Series(values).rank(method="first"), 5, labels=False) + 1
    )


@pytest.mark.parametrize("approximate", [False, True])
@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([9], [1]),
        ([2, None, 1, math.nan], [5, None, 1, None]),
        ([None], [None]),
    ],
)
def test_bins_for_small_inputs(spark, values, bins, approximate):
    binned_df = assign_quantile_bins(
        numbers(spark, values), {"bin": Measure("x")}, 5, approximate=approximate
    )
    assert collect_column(binned_df, "bin") == bins


def test_duplicate_edges_are_logged_and_leave_bins_empty(spark, caplog):
    assert collect_column(
        assign_value_tiers(numbers(spark, [1, 1, 1, 1, 2]), "x"), "segment"
    ) == list("DDDDA")
    assert "repeated bin edges" in caplog.text


def test_bin_edges_are_computed_per_group(spark, any_size):
    rng = random.Random(1)
    pdf = pd.DataFrame({"id": range(300), "g": [0] * 150 + list(range(1, 31)) * 5})
    pdf["x"] = [rng.random() for _ in pdf.id]
    binned_df = assign_quantile_bins(
        spark.createDataFrame(pdf), {"bin": Measure("x")}, 4, by=["g"]
    )
    assert binned_df.columns == ["id", "g", "x", "bin"]
    assert collect_column(binned_df, "bin") == list(
        pdf.groupby("g").x.transform(pd.qcut, 4, labels=False) + 1
    )


@pytest.mark.parametrize("by", [[], ["g"]])
@pytest.mark.parametrize("margin", [2.0, 0.1], ids=["brackets hold", "brackets miss"])
def test_bracketed_edges_match_qcut_without_checkpointing_all_rows(
    spark, monkeypatch, by, margin
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(60_000),
            "x": rng.lognormal(size=60_000),
            "tied": rng.geometric(0.6, 60_000),
        }
    )
    pdf["g"] = np.where(pdf.id % 50, 0, pdf.id % 7) if by else 0
    measures = {"bin": Measure("x"), "tied_bin": Measure("tied", tie_break="id")}
    monkeypatch.setattr(binning, "_MARGIN", margin)
    with session_settings(spark, {SMALL_TABLE_ROWS_KEY: "20000"}), checkpointed(
        spark
    ) as checkpoint_sizes:
        binned_df = assign_quantile_bins(
            spark.createDataFrame(pa.table(pdf)), measures, 5, by=by, rows=len(pdf)
        )
    groups = pdf.assign(tied=pdf.groupby("g").tied.rank(method="first")).groupby("g")
    assert collect_column(binned_df, "bin") == list(
        groups.x.transform(pd.qcut, 5, labels=False) + 1
    )
    assert collect_column(binned_df, "tied_bin") == list(
        groups.tied.transform(pd.qcut, 5, labels=False) + 1
    )
    assert max(checkpoint_sizes) < len(measures) * len(pdf) / 4


def test_large_lookup_join_checkpoints_large_side_only_for_hot_keys_without_row_key(
    spark, large_tables
):
    lookup_df = spark.range(50).toDF("k")
    for key_expr, row_key in (("id", []), ("id div 3000", ["id"])):
        df = spark.range(4_000).selectExpr("id", f"{key_expr} AS k")
        with checkpointed(spark) as checkpoint_sizes:
            assert collect_sorted_rows(
                lookup_join(df, lookup_df, ["k"], row_key=row_key)
            ) == collect_sorted_rows(df.join(lookup_df, "k"))
        assert checkpoint_sizes == [50]


def test_bloom_split_preserves_all_rows_without_shuffle(spark):
    df = spark.range(20_000, numPartitions=5).selectExpr("nullif(id, 5) AS k")
    candidates_df, unmatched_df = bloom_split(
        df, spark.range(0, 20_000, 100).selectExpr("int(id) AS k"), ["k"]
    )
    candidate_keys = {key for (key,) in collect_sorted_rows(candidates_df)}
    assert candidate_keys >= set(range(0, 20_000, 100))
    assert len(candidate_keys) < 210
    assert len(candidate_keys) + unmatched_df.count() == 20_000
    assert unmatched_df.rdd.getNumPartitions() == 5


def test_saturated_bloom_filter_rejects_null_keys(spark):
    df = spark.range(300).selectExpr("nullif(id % 3, 0) AS k")
    with session_settings(spark, {BLOOM_WORDS_SETTING: "1"}):
        candidates_df, unmatched_df = bloom_split(
            df, spark.range(5_000).toDF("k"), ["k"]
        )
    assert candidates_df.count() == 200
    assert collect_sorted_rows(unmatched_df) == [(None,)] * 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, large_tables, how):
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 0 WHEN id < 290 THEN id END AS k"
    )
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS k", "id * 10 AS v")
    assert_same_rows(
        collect_sorted_rows(lookup_join(df, lookup_df, ["k"], how)),
        collect_sorted_rows(df.join(lookup_df, "k", how)),
    )


def test_large_semi_join_distributes_identical_rows_across_partitions(
    spark, large_tables
):
    joined_df = semi_join(
        spark.range(4_000).selectExpr("0L AS k"), spark.range(50).toDF("k"), ["k"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) <= 2_000


@pytest.mark.parametrize(
    ("key", "expected"),
    [("id", True), ("id div 3", True), ("if(id % 5 = 0, 0, id)", False)],
)
def test_is_balanced_detects_key_skew(spark, key, expected):
    assert is_balanced(spark.range(20_000).selectExpr(f"{key} AS k"), ["k"]) is expected
