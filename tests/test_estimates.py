"""Tests for approximation error bounds and clustering invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    ledger,
    line,
    open_duckdb_views,
    collect_sorted_rows,
)
from tillmark.functions.labels import TIERS, score_code, segment_label
from tillmark.operators import rfm, sketches
from tillmark.operators.binning import Measure, assign_quantile_bins
from tillmark.operators.clustering import cluster_customers
from tillmark.plans import estimates, predictions_sql, segments, segments_sql
from tillmark.plans.shared_sql import PRICED_PURCHASES, PURCHASES


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(approx_counts, exact_counts):
    for estimate, exact in zip(approx_counts, exact_counts, strict=True):
        assert abs(estimate - exact) <= max(1, 0.03 * exact)


def assert_bins_within_rank_tolerance(actual_bins, ranks, num_bins):
    row_count = len(ranks)
    tolerance = math.floor(0.002 * row_count)
    min_bins, max_bins = (
        np.clip(np.ceil(num_bins * (ranks + offset - 1) / (row_count - 1)), 1, num_bins)
        for offset in (-tolerance, tolerance)
    )
    assert ((min_bins <= actual_bins) & (actual_bins <= max_bins)).all()


def test_distinct_counts_per_month(spark, tables):
    exact = open_duckdb_views(tables).sql(
        """
        SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'all'), count(*), count(DISTINCT description),
               count(DISTINCT invoice), count(DISTINCT customer_id)
        FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY ROLLUP (strftime(invoice_date, '%Y-%m'))"""
    )
    actual = collect_sorted_rows(estimates.approx_distinct_counts(spark, tables))
    for row, expected in zip(actual, sorted(exact.fetchall()), strict=True):
        assert row[:2] == expected[:2]
        assert_estimates_close(row[2:], expected[2:])


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    lines_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "TIMESTAMP_NTZ '2021-01-01' AS invoice_date"
    )
    variants = [
        lines_df,
        lines_df.sortWithinPartitions(F.desc("id")),
        lines_df.union(lines_df).repartition(5),
    ]
    [estimate] = {
        row.n
        for variant in variants
        for row in sketches.estimate_distinct_by_month(variant, {"n": "id"}).collect()
    }
    assert_estimates_close([estimate], [50_000])


def test_active_customers_per_day(spark, tables):
    lines_pdf = (
        open_duckdb_views(tables)
        .sql(f"SELECT invoice_date::DATE AS day, customer_id FROM ({PURCHASES})")
        .df()
    )
    actual = collect_sorted_rows(estimates.approx_active_customers(spark, tables))
    assert [row[:2] for row in actual] == [
        (day.date(), row_count)
        for day, row_count in lines_pdf.groupby("day").size().items()
    ]
    for day, _, *active_counts in actual:
        age_days = (pd.Timestamp(day) - lines_pdf.day).dt.days
        assert_estimates_close(
            active_counts,
            [
                lines_pdf.customer_id[age_days.between(0, window_days - 1)].nunique()
                for window_days in (30, 90, 365)
            ],
        )


def test_active_customers_rolling_window_boundaries(spark):
    days = [0, 1, 2, 4, 5, 9, 10, 11, 12, 20]
    lines_df = ledger(spark, [line("1", day, f"2021-01-{day + 1:02}") for day in days])
    expected = [
        (sum(day - 3 < d <= day for d in days), sum(day - 7 < d <= day for d in days))
        for day in days
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            sketches.estimate_active_customers(lines_df, (3, 7))
        )
    ] == expected


def assert_frequent_values(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert (
        {value for value, count in exact_counts.items() if count >= 0.005 * total}
        <= approx_counts.keys()
        != set()
    )
    assert all(
        exact_counts[value] >= 0.004 * total
        and abs(n - exact_counts[value]) <= 0.001 * total
        for value, n in approx_counts.items()
    )


def test_frequent_products(spark, tables):
    exact_counts = (
        open_duckdb_views(tables)
        .sql("FROM invoice_lines")
        .df()
        .description.value_counts()
        .to_dict()
    )
    assert_frequent_values(
        dict(collect_sorted_rows(estimates.approx_frequent_products(spark, tables))),
        exact_counts,
    )


def test_finds_frequent_values_when_long_tail_exceeds_sketch_capacity(spark):
    values_df = spark.range(400_000).selectExpr(
        "string(if(id % 200 = 0, -1, if(id % 251 = 0, -2, id))) AS v"
    )
    approx_counts = dict(
        collect_sorted_rows(
            sketches.find_frequent_values(values_df, "v", share=0.005, error=0.001)
        )
    )
    assert_frequent_values(
        approx_counts, values_df.toPandas().v.value_counts().to_dict()
    )


def test_outlier_limits(spark, tables):
    lines_pdf = open_duckdb_views(tables).sql(PRICED_PURCHASES).df()
    for column, row_count, p01, p99, *limits in collect_sorted_rows(
        estimates.approx_outlier_limits(spark, tables)
    ):
        assert row_count == len(lines_pdf)
        assert (
            lines_pdf[column].quantile(0.009, "lower")
            <= p01
            <= lines_pdf[column].quantile(0.011, "higher")
        )
        assert (
            lines_pdf[column].quantile(0.989, "lower")
            <= p99
            <= lines_pdf[column].quantile(0.991, "higher")
        )
        assert limits == pytest.approx(
            [p01 - 1.5 * (p99 - p01), p99 + 1.5 * (p99 - p01)]
        )


def test_quantile_sketch_bounds_rank_error_across_skewed_merge_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    skewed_df = spark.range(300_000, numPartitions=12).where(
        "id < 100000 OR id % 7 = 0"
    )
    values_df = skewed_df.selectExpr(
        "'x' AS name", "if(id % 11 = 0, NULL, sqrt(id) + id % 100) AS value"
    )
    points, weights = np.array(
        sorted(
            collect_sorted_rows(
                sketches.build_quantile_sketch(values_df, ["name"]), "value", "weight"
            )
        )
    ).T
    exact = np.sort(values_df.toPandas().value.dropna())
    assert weights.sum() == len(exact)
    assert sketches._QUANTILE_POINTS < len(points) <= 6 * sketches._QUANTILE_POINTS
    assert np.abs(
        np.cumsum(weights) - np.searchsorted(exact, points)
    ).max() <= 0.0004 * len(exact)


def test_segments_from_approx_quantiles(spark, tables):
    scored_df = estimates.approx_rfm_segments(spark, tables)
    exact = open_duckdb_views(tables).sql(segments_sql.RFM_METRICS).fetchall()
    assert_same_rows(collect_sorted_rows(scored_df, "customer_id", *rfm.METRICS), exact)
    assert scored_df.where(
        F.col("segment") != segment_label(score_code(*rfm.SCORES[:2]))
    ).isEmpty()
    scored_pdf = scored_df.toPandas().sort_values("customer_id")
    assert_bins_within_rank_tolerance(
        6 - scored_pdf.recency_score, scored_pdf.recency.rank(method="min"), 5
    )
    assert_bins_within_rank_tolerance(
        scored_pdf.frequency_score, scored_pdf.frequency.rank(method="first"), 5
    )
    assert_bins_within_rank_tolerance(
        scored_pdf.monetary_score, scored_pdf.monetary.round(4).rank(method="min"), 5
    )


def test_approx_binning_splits_heavily_tied_values_with_large_ids(spark):
    customers_df = spark.range(200_000).selectExpr(
        "id + 9000000000000000000 AS id", "if(id % 10 < 7, 1, id % 50) AS x"
    )
    binned_pdf = (
        assign_quantile_bins(
            customers_df, {"bin": Measure("x", "id")}, 5, approximate=True
        )
        .toPandas()
        .sort_values("id")
    )
    assert_bins_within_rank_tolerance(
        binned_pdf.bin, binned_pdf.x.rank(method="first"), 5
    )


def test_tiers_from_approx_quantiles(spark, tables):
    tiered_df = estimates.approx_value_tiers(spark, tables)
    exact = open_duckdb_views(tables).sql(
        f"SELECT customer_id, clv FROM ({predictions_sql.PREDICTED_CLTV})"
    )
    assert_same_rows(
        collect_sorted_rows(tiered_df, "customer_id", "clv"), exact.fetchall()
    )
    tiered_pdf = tiered_df.toPandas()
    assert_bins_within_rank_tolerance(
        tiered_pdf.segment.map(TIERS.index) + 1, tiered_pdf.clv.rank(method="min"), 4
    )


def test_clusters_converge_with_inertia_no_worse_than_score_bins(spark, tables):
    scores_pdf = open_duckdb_views(tables).sql(segments_sql.RFM_SCORES).df()
    clustered_pdf = (
        segments.rfm_clusters(spark, tables)
        .toPandas()
        .merge(scores_pdf, on="customer_id", how="outer")
    )
    features = pd.DataFrame(
        {
            "r": clustered_pdf.recency,
            "f": np.log(clustered_pdf.frequency),
            "m": np.log(clustered_pdf.monetary),
        }
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clustered_pdf.cluster_no).mean()
    nearest_cluster = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(
        clustered_pdf.groupby("cluster_no", dropna=False)
        .monetary.mean()
        .sort_values()
        .index
    ) == [1, 2, 3, 4, 5]
    assert (nearest_cluster == clustered_pdf.cluster_no).mean() >= 0.98
    assert compute_inertia(clustered_pdf.cluster_no) <= min(
        compute_inertia(clustered_pdf[score]) for score in rfm.SCORES
    )


@pytest.mark.parametrize(
    ("spends", "groups"),
    [
        ([], []),
        ([0.1] * 7, [1] * 7),
        ([1.0, 1.0, 30.0, 2.0], [1, 1, 3, 2]),
        ([1.0] * 40 + [2.0, 3.0, 4.0, 5.0], [1] * 40 + [2, 3, 4, 5]),
    ],
)
def test_fewer_than_five_clusters_only_with_too_few_distinct_points(
    spark, spends, groups
):
    lines_df = ledger(
        spark,
        [line("1", n, "2021-01-01", price=spend) for n, spend in enumerate(spends)],
    )
    clustered_df = cluster_customers(rfm.metrics_from_lines(lines_df))
    assert collect_sorted_rows(clustered_df, "customer_id", "cluster_no") == list(
        enumerate(groups)
    )
