"""Tests for cleaning rules, outlier capping and customer export preparation."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import ledger, line, collect_sorted_rows
from tillmark.jobs.ingest import clean_ledger, prepare_export
from tillmark.operators import cleaning
from tillmark.operators.channel import check_dates
from tillmark.operators.outliers import cap_outliers, clean_and_cap_transactions
from tillmark.quality import DataQualityError, SchemaError
from tillmark.sources.schemas import LEDGER_HEADERS
from tillmark.sources.tables import create_literal_table, read_table

DAY = "2021-01-01"


def test_drop_cancelled_matches_only_uppercase_c_at_any_position(spark):
    lines = ledger(spark, [line(invoice, 1, DAY) for invoice in ("12C3", "c123", None)])
    assert collect_sorted_rows(cleaning.drop_cancelled(lines), "invoice") == [
        (None,),
        ("c123",),
    ]


def test_nan_is_treated_as_missing_and_non_positive(spark):
    lines = ledger(
        spark, [line("1", 1, DAY, price=math.nan), line("2", 1, DAY, description="")]
    )
    assert collect_sorted_rows(cleaning.drop_incomplete(lines), "invoice") == [("2",)]
    assert collect_sorted_rows(cleaning.keep_positive(lines, "price"), "invoice") == [
        ("2",)
    ]
    assert cleaning.drop_incomplete(lines, subset=["invoice"]).count() == 2


def test_quantity_and_price_filters_are_configurable(spark):
    lines = ledger(
        spark,
        [
            line("return", 1, DAY, quantity=-1),
            line("gift", 1, DAY, price=0.0),
            line("sale", 1, DAY),
        ],
    )
    assert cleaning.clean_transactions(lines, positive_quantity=False).count() == 3
    assert collect_sorted_rows(cleaning.clean_transactions(lines), "invoice") == [
        ("gift",),
        ("sale",),
    ]
    assert collect_sorted_rows(
        cleaning.clean_transactions(lines, positive_price=True), "invoice"
    ) == [("sale",)]


def test_cleaning_is_idempotent_on_stored_output(spark, odd_tables, tmp_path):
    cleaned_df = clean_ledger(
        read_table(spark, odd_tables, "invoice_lines"), str(tmp_path)
    )
    assert collect_sorted_rows(
        cleaning.clean_transactions(spark.read.parquet(f"{tmp_path}/clean_lines"))
    ) == collect_sorted_rows(cleaned_df)


def test_renames_spreadsheet_headers_to_standard_column_names(spark):
    lines = ledger(spark, [])
    assert (
        cleaning.with_standard_names(lines.withColumnsRenamed(LEDGER_HEADERS)).columns
        == lines.columns
    )


def test_schema_error_reports_all_violations(spark):
    lines = ledger(spark, []).drop("price").withColumn("invoice", F.lit(1))
    with pytest.raises(
        SchemaError, match="invoice is int, expected text; column price is missing"
    ):
        cleaning.clean_transactions(lines)


@pytest.mark.parametrize(("lower", "lowest"), [(False, -1e6), (True, -5.0)])
def test_caps_high_outliers_and_optionally_low_outliers(spark, lower, lowest):
    values = [-1e6, 1e6, None, *[10.0, 20.0] * 150]
    capped_df = cap_outliers(
        create_literal_table(spark, enumerate(values), "id int, x double"),
        ["x"],
        lower=lower,
    )
    assert [x for _, x in collect_sorted_rows(capped_df)] == [lowest, 35.0, *values[2:]]


def test_line_total_uses_capped_quantity_and_price(spark):
    typical_lines = [
        line("1", 1, DAY, quantity=1 + n % 2, price=2.0 + n % 2) for n in range(300)
    ]
    capped_df = clean_and_cap_transactions(
        ledger(spark, [*typical_lines, line("2", 1, DAY, quantity=500, price=900.0)])
    )
    assert collect_sorted_rows(
        capped_df.filter("invoice = '2'"), "quantity", "price", "total_price"
    ) == [(3.5, 4.5, 15.75)]


def test_unparseable_dates_are_counted_per_column(spark, caplog):
    rows = [("2011-02-30", None, "x"), ("", "2011-01-01", "x")]
    assert check_dates(
        create_literal_table(spark, rows, "a_date string, b_date string, Date string")
    ) == {"a_date": 2}
    assert "2 in a_date" in caplog.text


def test_strict_mode_raises_on_unparseable_dates(spark, odd_tables):
    customers = read_table(spark, odd_tables, "channel_customers")
    with pytest.raises(DataQualityError, match="last_order_date"):
        prepare_export(customers, strict=True)
    reprocessed_df = prepare_export(prepare_export(customers), strict=True)
    assert isinstance(reprocessed_df.agg(F.max("last_order_date")).first()[0], datetime)
