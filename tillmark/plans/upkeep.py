"""Incremental table maintenance using batch merges and streaming jobs.

Each stream reads the source table's files in place and stops once all of them have been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs.incremental import CurrentCustomers, CustomerTotals
from tillmark.jobs.segmentation import segment_ledger
from tillmark.operators.cleaning import filter_before, filter_on_or_after
from tillmark.plans.inputs import (
    ANALYSIS_TIME,
    HOLDOUT_START,
    PURCHASE_MODEL,
    SECOND_YEAR_START,
    channel_customers,
    invoice_lines,
)
from tillmark.runtime import make_run_path
from tillmark.sources.schemas import INVOICE_LINE_SCHEMA, WORKBOOK_FILE_SCHEMA
from tillmark.sources.tables import read_table, get_table_path
from tillmark.streaming.base import read_table_stream
from tillmark.streaming.customers import ForecastsJob, LapsesJob, SegmentsJob
from tillmark.streaming.ingest import LineCleaningJob, WorkbookIngestJob
from tillmark.streaming.revenue import (
    DailyRevenueJob,
    InvoiceTotalsJob,
    SegmentRevenueJob,
)


def incremental_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer totals by merging the ledger in three incremental loads."""
    lines_df = invoice_lines(spark, folder)
    totals_table = CustomerTotals(spark, make_run_path(spark, "customer_totals"))
    totals_table.catch_up(lines_df, [SECOND_YEAR_START, HOLDOUT_START])
    return totals_table.read()


def upsert_channel_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the initial customer export and upsert later exports, keeping the latest row per customer."""
    customers_table = CurrentCustomers(spark, make_run_path(spark, "current_customers"))
    customers_table.start(channel_customers(spark, folder))
    customers_table.merge(read_table(spark, folder, "channel_updates"))
    return customers_table.read()


def stream_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each incoming ledger workbook exactly once, and return the load log."""
    workbooks_df = read_table_stream(
        spark, get_table_path(folder, "workbooks"), WORKBOOK_FILE_SCHEMA
    )
    return WorkbookIngestJob(spark, make_run_path(spark, "workbook_loads")).catch_up(
        workbooks_df
    )


def stream_clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming lines to the clean or rejected table, and return both with each line's outcome."""
    return LineCleaningJob(spark, make_run_path(spark, "line_cleaning")).catch_up(
        _read_invoice_line_stream(spark, folder)
    )


def stream_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update invoice totals as lines arrive."""
    return InvoiceTotalsJob(spark, make_run_path(spark, "invoice_totals")).catch_up(
        _read_invoice_line_stream(spark, folder)
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily revenue per country, correcting past days for late-arriving lines."""
    return DailyRevenueJob(spark, make_run_path(spark, "daily_revenue")).catch_up(
        _read_invoice_line_stream(spark, folder)
    )


def stream_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate second-year revenue by week and first-year customer segment."""
    job = SegmentRevenueJob(spark, make_run_path(spark, "segment_revenue"))
    job.fix_segments(
        segment_ledger(filter_before(invoice_lines(spark, folder), SECOND_YEAR_START))
    )
    return job.catch_up(
        filter_on_or_after(_read_invoice_line_stream(spark, folder), SECOND_YEAR_START)
    )


def stream_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Update every customer's RFM segment as lines arrive."""
    return SegmentsJob(spark, make_run_path(spark, "live_segments")).catch_up(
        _read_invoice_line_stream(spark, folder)
    )


def stream_purchase_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Update each repeat customer's purchase forecast and probability of being active as lines arrive."""
    job = ForecastsJob(
        spark, make_run_path(spark, "live_forecasts"), PURCHASE_MODEL, ANALYSIS_TIME
    )
    return job.catch_up(_read_invoice_line_stream(spark, folder))


def stream_customer_lapses(spark: SparkSession, folder: str) -> DataFrame:
    """Record each period of inactivity longer than 90 days, and when the customer returned."""
    return LapsesJob(spark, make_run_path(spark, "lapses")).catch_up(
        _read_invoice_line_stream(spark, folder)
    )


def _read_invoice_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(
        spark, get_table_path(folder, "invoice_lines"), INVOICE_LINE_SCHEMA
    )
