"""Test that streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.spreadsheets import HEADERS, workbook
from tests.support import (
    assert_matches_sql,
    ledger,
    line,
    collect_sorted_rows,
    stop_after_write,
)
from tillmark.jobs.segmentation import segment_ledger
from tillmark.operators.cleaning import filter_before, filter_on_or_after
from tillmark.plans import upkeep_sql
from tillmark.plans.inputs import (
    ANALYSIS_TIME,
    PURCHASE_MODEL,
    SECOND_YEAR_START,
    invoice_lines,
)
from tillmark.sources.schemas import INVOICE_LINE_SCHEMA
from tillmark.sources.workbooks import stream_workbook_files
from tillmark.streaming.base import read_table_stream
from tillmark.streaming.customers import ForecastsJob, LapsesJob, SegmentsJob
from tillmark.streaming.ingest import LineCleaningJob, WorkbookIngestJob
from tillmark.streaming.revenue import (
    DailyRevenueJob,
    InvoiceTotalsJob,
    SegmentRevenueJob,
)


def live_forecasts(spark, folder):
    return ForecastsJob(spark, folder, PURCHASE_MODEL, ANALYSIS_TIME)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_batch(input_dir, table):
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def run_with_restarts(make_job, stream_df, input_dir, lines, writes_per_batch):
    """Process the lines in three micro-batches, failing and restarting the second after each of its writes."""
    batch_size = len(lines) // 3
    write_input_batch(input_dir, lines[:batch_size])
    make_job().catch_up(stream_df)
    write_input_batch(input_dir, lines[batch_size : 2 * batch_size])
    for _ in range(writes_per_batch):
        with stop_after_write(1), pytest.raises(StreamingQueryException, match="Stop"):
            make_job().catch_up(stream_df)
    write_input_batch(input_dir, lines[2 * batch_size :])
    return make_job().catch_up(stream_df)


@pytest.mark.parametrize(
    ("job", "writes_per_batch", "sql"),
    [
        (LineCleaningJob, 1, upkeep_sql.STREAM_CLEAN_TRANSACTIONS),
        (InvoiceTotalsJob, 1, upkeep_sql.STREAM_INVOICE_TOTALS),
        (DailyRevenueJob, 1, upkeep_sql.STREAM_DAILY_REVENUE),
        (SegmentsJob, 3, upkeep_sql.STREAM_RFM_SEGMENTS),
        (live_forecasts, 3, upkeep_sql.STREAM_PURCHASE_FORECASTS),
        (LapsesJob, 2, upkeep_sql.STREAM_CUSTOMER_LAPSES),
    ],
    ids=["cleaning", "invoices", "days", "segments", "forecasts", "lapses"],
)
def test_out_of_order_stream_matches_sql_after_restarts(
    spark, odd_tables, inbox, tmp_path, job, writes_per_batch, sql
):
    lines = pq.read_table(f"{odd_tables}/invoice_lines.parquet")
    stream_df = read_table_stream(spark, inbox, INVOICE_LINE_SCHEMA)
    result_df = run_with_restarts(
        lambda: job(spark, f"{tmp_path}/job"), stream_df, inbox, lines, writes_per_batch
    )
    assert_matches_sql(result_df, odd_tables, sql)


def test_revenue_by_static_segments_matches_sql_after_restarts(
    spark, odd_tables, inbox, tmp_path
):
    job = SegmentRevenueJob(spark, f"{tmp_path}/job")
    job.fix_segments(
        segment_ledger(
            filter_before(invoice_lines(spark, odd_tables), SECOND_YEAR_START)
        )
    )
    job.fix_segments(spark.sql("SELECT 1L AS customer_id, 'too late' AS segment"))
    stream_df = filter_on_or_after(
        read_table_stream(spark, inbox, INVOICE_LINE_SCHEMA), SECOND_YEAR_START
    )
    result_df = run_with_restarts(
        lambda: job,
        stream_df,
        inbox,
        pq.read_table(f"{odd_tables}/invoice_lines.parquet"),
        1,
    )
    assert_matches_sql(result_df, odd_tables, upkeep_sql.STREAM_SEGMENT_REVENUE)


def test_state_partition_count_is_configurable(spark, inbox, tmp_path):
    write_input_batch(inbox, ledger(spark, [line("1", 1, "2021-01-01")]).toArrow())
    DailyRevenueJob(spark, f"{tmp_path}/job", state_partitions=3).catch_up(
        read_table_stream(spark, inbox, INVOICE_LINE_SCHEMA)
    )
    assert sorted(
        partition_dir.name
        for partition_dir in (tmp_path / "job/checkpoint/state/0").glob("[0-9]*")
    ) == ["0", "1", "2"]


def test_lapse_is_emitted_as_event_time_advances_and_retracted_by_late_data(
    spark, inbox, tmp_path
):
    job = LapsesJob(spark, f"{tmp_path}/job")
    stream_df = read_table_stream(spark, inbox, INVOICE_LINE_SCHEMA)
    steps = [
        ([line("1", 1, "2021-01-01"), line("2", 2, "2021-04-01")], []),
        ([line("3", 2, "2021-04-01 00:00:01")], [(1, None)]),
        ([line("4", 1, "2021-02-01")], []),
    ]
    for lines, expected_lapses in steps:
        write_input_batch(inbox, ledger(spark, lines).toArrow())
        assert (
            collect_sorted_rows(job.catch_up(stream_df), "customer_id", "returned_at")
            == expected_lapses
        )


def test_running_stream_drops_customer_when_spend_falls_to_zero(spark, inbox, tmp_path):
    job = SegmentsJob(spark, f"{tmp_path}/job")
    query = job.start(
        read_table_stream(spark, inbox, INVOICE_LINE_SCHEMA), every="1 second"
    )
    steps = [
        ([line("1", 1, "2021-01-01"), line("2", 2, "2021-01-02")], [(1,), (2,)]),
        ([line("A3", 1, "2021-01-03", price=-1.0)], [(2,)]),
    ]
    try:
        for lines, expected_customers in steps:
            ledger(spark, lines).coalesce(1).write.mode("append").parquet(str(inbox))
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(job.read(), "customer_id") == expected_customers
    finally:
        query.stop()


def test_each_workbook_is_ingested_exactly_once(spark, inbox, tmp_path):
    content = workbook({"Year 1": [HEADERS, line("1", 1, "2021-01-01", 5)[:8]]})
    job = WorkbookIngestJob(spark, f"{tmp_path}/job")
    stream_df = stream_workbook_files(spark, str(inbox), 2)
    (inbox / "a.xlsx").write_bytes(content)
    with stop_after_write(1), pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(stream_df)
    # The corrupt file is synthetic test data.
    for name, new_content in {
        "copy.xlsx": content,
        "bare.xlsx": workbook({"Notes": []}),
        "cut.xlsx": content[:99],
    }.items():
        (inbox / name).write_bytes(new_content)
    load_log = collect_sorted_rows(
        job.catch_up(stream_df), "status", "line_count", "total_quantity"
    )
    assert load_log == [
        ("loaded", 0, 0),
        ("loaded", 1, 5),
        ("loaded", 1, 5),
        ("unreadable", 0, 0),
    ]
    assert (job.read_lines().count(), job.unreadable.read().count()) == (2, 1)
