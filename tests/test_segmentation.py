"""Test RFM segmentation and historical CLTV on a ledger small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    ledger,
    line,
    read_csv_folder,
    collect_sorted_rows,
)
from tillmark.jobs import segmentation
from tillmark.jobs.valuation import compute_historical_cltv
from tillmark.operators import rfm
from tillmark.operators.lifetime import lifetime_summary
from tillmark.plans.segments import rfm_scores_frozen_edges
from tillmark.plans.segments_sql import RFM_SCORES_FROZEN_EDGES
from tillmark.quality import DataQualityError, SchemaError
from tillmark.sources.tables import read_table

# The last four lines each fail a different cleaning rule. They have the latest dates, so a missed rule changes recency.
LINES = [
    line("101", 1, "2021-01-01 10:00", 2, 5.0),
    line("102", 2, "2021-01-05 18:00", 4, 5.0),
    line("103", 3, "2021-01-02 09:00", 1, 10.0),
    line("104", 3, "2021-01-10 09:00", 2, 10.0),
    line("105", 4, "2021-01-03 12:00", 2, 5.0),
    line("105", 4, "2021-01-03 12:00", 1, 10.0),
    line("106", 4, "2021-01-15 13:00", 2, 10.0),
    line("107", 5, "2021-01-20 12:00", 5, 10.0),
    line("C108", 1, "2021-01-25 12:00", 1, 5.0),
    line("109", 2, "2021-01-26 12:00", -1, 5.0),
    line("110", None, "2021-01-27 12:00", 1, 5.0),
    line("111", 3, "2021-01-28 12:00", 1, 5.0, description=None),
]
SEGMENTS = [
    (1, 21, 1, 10.0, "hibernating"),
    (2, 16, 1, 20.0, "hibernating"),
    (3, 12, 2, 30.0, "loyal_customers"),
    (4, 6, 2, 40.0, "loyal_customers"),
    (5, 2, 1, 50.0, "potential_loyalists"),
]


@pytest.fixture
def lines(spark):
    return ledger(spark, LINES)


def test_rfm_scores(lines):
    scores_df = rfm.score_customers(rfm.metrics_from_lines(lines), strict=True)
    assert collect_sorted_rows(scores_df, "rfm_score") == [
        ("111",),
        ("222",),
        ("343",),
        ("454",),
        ("535",),
    ]


def test_csv_export_is_opt_in_and_overwritten_on_rerun(lines, tmp_path):
    assert (
        collect_sorted_rows(segmentation.segment_ledger(lines, output=str(tmp_path)))
        == SEGMENTS
    )
    assert not list(tmp_path.iterdir())
    segmentation.segment_ledger(lines.union(lines), csv=True, output=str(tmp_path))
    segmentation.segment_ledger(lines, csv=True, output=str(tmp_path))
    exported_pdf = read_csv_folder(tmp_path / "rfm_segments")
    assert list(exported_pdf.columns) == [
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "segment",
    ]
    assert sorted(exported_pdf.values.tolist()) == [
        list(map(str, row)) for row in SEGMENTS
    ]


def test_accepts_string_ids_decimal_prices_and_timezone_aware_timestamps(lines):
    column_types = {
        "customer_id": "string",
        "price": "decimal(9,2)",
        "invoice_date": "timestamp",
        "quantity": "int",
    }
    segments_df = segmentation.segment_ledger(
        lines.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
        )
    )
    assert collect_sorted_rows(segments_df) == [
        (str(customer_id), *rest) for customer_id, *rest in SEGMENTS
    ]


def test_accepts_custom_analysis_time_and_rules(lines):
    segments_df = segmentation.segment_ledger(
        lines, as_of=datetime(2021, 2, 1, 12), rules=[("^[45]", "fresh")]
    )
    assert collect_sorted_rows(segments_df, "recency", "segment") == [
        (12, "fresh"),
        (16, "fresh"),
        (22, "34"),
        (26, "22"),
        (31, "11"),
    ]


def test_excludes_lines_on_or_after_analysis_time(lines):
    segments_df = segmentation.segment_ledger(lines, as_of=datetime(2021, 1, 3, 12))
    assert collect_sorted_rows(segments_df, "customer_id", "recency", "frequency") == [
        (1, 2, 1),
        (3, 1, 1),
    ]


def test_strict_mode_raises_on_duplicate_bin_edges(spark):
    lines = ledger(spark, [line(str(n), n, "2021-01-01") for n in range(6)])
    with pytest.raises(DataQualityError, match="recency_score"):
        segmentation.segment_ledger(lines, strict=True)
    with pytest.raises(DataQualityError, match="repeated bin edges"):
        compute_historical_cltv(lines, strict=True)


def test_zero_net_spend_customer_has_no_segment_but_sets_analysis_time(spark):
    refunded_lines = [
        line("9", 9, "2021-01-30 12:00", price=price) for price in (0.1, 0.2, -0.3)
    ]
    lines = ledger(spark, [*LINES, *refunded_lines])
    assert collect_sorted_rows(segmentation.segment_ledger(lines), "recency") == [
        (12,),
        (16,),
        (22,),
        (26,),
        (31,),
    ]
    assert compute_historical_cltv(lines).count() == 6


def test_scoring_with_saved_edges_does_not_need_original_lines(spark, lines, tmp_path):
    segmentation.save_quintile_edges(lines, f"{tmp_path}/edges")
    new_metrics_df = rfm.metrics_from_lines(
        ledger(spark, [line("1", 7, "2022-01-01", price=30.0)])
    )
    assert collect_sorted_rows(
        segmentation.score_with_saved_edges(new_metrics_df, f"{tmp_path}/edges"),
        *rfm.SCORES,
    ) == [(5, 1, 3)]
    segmentation.save_quintile_edges(lines.limit(0), f"{tmp_path}/edges")
    assert collect_sorted_rows(
        segmentation.score_with_saved_edges(new_metrics_df, f"{tmp_path}/edges"),
        *rfm.SCORES,
    ) == [(None,) * 3]


def test_frozen_edge_scores_are_null_without_first_year_data(spark, lines, tmp_path):
    lines.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    scores_df = rfm_scores_frozen_edges(spark, str(tmp_path))
    assert collect_sorted_rows(scores_df, *rfm.SCORES) == [(None,) * 3] * 5
    assert_matches_sql(scores_df, tmp_path, RFM_SCORES_FROZEN_EDGES)


def test_export_offset_days_shifts_recency_without_changing_scores(spark, odd_tables):
    customers_df = read_table(spark, odd_tables, "channel_customers")
    one_day_df, two_day_df = (
        segmentation.segment_export(customers_df, offset_days=days) for days in (1, 2)
    )
    assert collect_sorted_rows(two_day_df) == collect_sorted_rows(
        one_day_df.withColumn("recency", F.col("recency") + 1)
    )


def test_export_is_validated_before_segmentation(spark, odd_tables):
    customers_df = read_table(spark, odd_tables, "channel_customers")
    with pytest.raises(SchemaError, match="row_id"):
        segmentation.segment_export(customers_df.drop("row_id"))
    with pytest.raises(DataQualityError, match="unparseable dates"):
        segmentation.segment_export(customers_df, strict=True)


def test_historical_cltv_and_tiers(lines, tmp_path):
    cltv_df = compute_historical_cltv(lines, 0.3, output=str(tmp_path), strict=True)
    expected = [
        (1, 10.0, "D"),
        (2, 40.0, "D"),
        (3, 90.0, "C"),
        (4, 160.0, "B"),
        (5, 250.0, "A"),
    ]
    assert_same_rows(
        collect_sorted_rows(cltv_df, "customer_id", "cltv", "segment"), expected
    )
    assert (
        list(read_csv_folder(tmp_path / "historical_cltv").columns) == cltv_df.columns
    )


def test_historical_cltv_is_null_when_churn_rate_is_zero(lines):
    assert (
        collect_sorted_rows(
            compute_historical_cltv(lines.filter("customer_id IN (3, 4)")),
            "cltv",
            "segment",
        )
        == [(None, None)] * 2
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(3, 8 / 7, 20 / 7, 2, 15.0), (4, 12 / 7, 19 / 7, 2, 20.0)]),
        (
            {"as_of": datetime(2021, 1, 15, 13), "monetary": "total"},
            [(3, 8 / 7, 13 / 7, 2, 30.0)],
        ),
        (
            {"as_of": datetime(2021, 1, 3), "frequency": "repeat"},
            [(1, 0.0, 1 / 7, 0, 10.0), (3, 0.0, 0.0, 0, 10.0)],
        ),
    ],
)
def test_lifetime_summary_options(lines, options, expected):
    assert_same_rows(collect_sorted_rows(lifetime_summary(lines, **options)), expected)


def test_invoices_one_hour_apart_count_as_repeat_purchase(spark):
    lines = ledger(
        spark, [line("1", 1, "2021-01-01 23:30"), line("2", 1, "2021-01-02 00:30")]
    )
    assert collect_sorted_rows(lifetime_summary(lines), "frequency", "recency") == [
        (2, 0.0)
    ]
