"""Tests that incremental loads match a full recompute, including after an interrupted run."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_matches_sql,
    ledger,
    line,
    with_read_counter,
    collect_sorted_rows,
    stop_after_write,
)
from tillmark.jobs.history import SegmentHistory, SnapshotTable, restate_segments
from tillmark.jobs.incremental import (
    CurrentCustomers,
    CustomerTotals,
    compute_load_boundaries,
)
from tillmark.operators.cleaning import clean_transactions, filter_before
from tillmark.plans import segments_sql, upkeep_sql
from tillmark.plans.inputs import channel_customers, invoice_lines
from tillmark.sources.tables import create_literal_table, read_table


@pytest.fixture
def lines(spark, odd_tables):
    return invoice_lines(spark, odd_tables)


def test_merge_counts_split_invoice_once_and_ignores_replayed_loads(spark, tmp_path):
    totals = CustomerTotals(spark, str(tmp_path))
    first_df = clean_transactions(ledger(spark, [line("7", 1, "2021-03-01")]))
    second_df = clean_transactions(
        ledger(spark, [line("7", 1, "2021-02-01", 2), line("7", 2, "2021-02-01")])
    )
    for load_id, purchases_df in [
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (1, first_df),
    ]:
        totals.merge(purchases_df, load_id)
    february = datetime(2021, 2, 1)
    march = datetime(2021, 3, 1)
    assert collect_sorted_rows(totals.read()) == [
        (1, february, march, 1, 3, 3.0),
        (2, february, february, 1, 1, 1.0),
    ]


def test_interrupted_catch_up_resumes_without_already_loaded_lines(
    spark, odd_tables, lines, tmp_path
):
    boundaries = compute_load_boundaries(lines, 4)
    with stop_after_write(3), pytest.raises(Stop):
        CustomerTotals(spark, str(tmp_path)).catch_up(lines, boundaries)
    resumed = CustomerTotals(spark, str(tmp_path))
    resumed.totals.compact_every = resumed.invoices.compact_every = 2
    resumed.catch_up(
        lines.filter(f"loaded_at > TIMESTAMP_NTZ '{boundaries[0]}'"),
        compute_load_boundaries(lines, 3),
    )
    assert_matches_sql(
        resumed.read(), odd_tables, upkeep_sql.INCREMENTAL_CUSTOMER_TOTALS
    )


def test_catch_up_scans_input_once_across_loads(spark, odd_tables, lines, tmp_path):
    totals, (instrumented_df, read_counter) = CustomerTotals(
        spark, str(tmp_path)
    ), with_read_counter(lines)
    totals.catch_up(instrumented_df, [datetime(2010, 6, 1), datetime(2011, 6, 1)])
    assert_matches_sql(
        totals.read(), odd_tables, upkeep_sql.INCREMENTAL_CUSTOMER_TOTALS
    )
    assert len(list((tmp_path / "customer_totals").iterdir())) == 3
    assert read_counter.value == lines.count()


def test_merge_skips_stored_invoices_outside_load_key_ranges(spark, tmp_path):
    def merge_invoices(load_id: int, *invoices: str) -> None:
        totals.merge(
            clean_transactions(
                ledger(spark, [line(invoice, 1, "2021-01-01") for invoice in invoices])
            ),
            load_id,
        )

    totals = CustomerTotals(spark, str(tmp_path))
    merge_invoices(1, "100", "101")
    merge_invoices(2, "200", "A100")
    # Deliberately corrupt the first load's Parquet data pages so any attempt to read them fails.
    for file in tmp_path.glob("counted_invoices/change_1_*/*.parquet"):
        file.write_bytes(b"PAR1" + bytes(40) + file.read_bytes()[44:])
        file.with_name(f".{file.name}.crc").unlink()
    merge_invoices(3, "200", "201", "A100")
    assert collect_sorted_rows(totals.read(), "total_transaction") == [(5,)]


def test_upsert_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    customers_df = channel_customers(spark, odd_tables)
    updates_df = read_table(spark, odd_tables, "channel_updates")
    updates_df = updates_df.union(
        updates_df.limit(1).withColumns(
            {"update_id": F.lit(999), "master_id": F.lit(None)}
        )
    )
    table = CurrentCustomers(spark, str(tmp_path))
    table.start(customers_df)
    for batch_df in (
        updates_df.filter("update_id >= 30"),
        updates_df.filter("update_id < 30"),
        updates_df,
    ):
        table.merge(batch_df)
    assert_matches_sql(table.read(), odd_tables, upkeep_sql.UPSERT_CHANNEL_CUSTOMERS)
    assert (
        table.rows_without_id.read().count()
        == customers_df.filter("master_id IS NULL").count()
        > 0
    )
    assert (
        table.updates_without_id.read().count()
        == updates_df.filter("master_id IS NULL").distinct().count()
    )


def test_interrupted_backfill_resumes_without_duplicates(
    spark, odd_tables, lines, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    with stop_after_write(1), pytest.raises(Stop):
        table.backfill(lines, months_per_write=10)
    finished_months = table.finished_months()
    unlogged_table = SnapshotTable(spark, str(tmp_path))
    monkeypatch.setattr(unlogged_table.log, "append", lambda rows, version: None)
    unlogged_table.backfill(lines)
    assert len(finished_months) == 10
    assert finished_months.isdisjoint(table.backfill(lines))
    assert_matches_sql(table.read(), odd_tables, segments_sql.RFM_MONTHLY_SNAPSHOTS)


def test_snapshot_recency_uses_microsecond_precision(spark, tmp_path):
    timestamps = [
        "2021-01-09 10:00:00.000002",
        "2021-01-08 10:00:00.000002",
        "2021-01-08 10:00:00.000003",
    ]
    table = SnapshotTable(spark, str(tmp_path))
    table.backfill(
        ledger(
            spark,
            [
                line("1", customer_id, timestamp)
                for customer_id, timestamp in enumerate(timestamps)
            ],
        )
    )
    assert collect_sorted_rows(table.read(), "customer_id", "recency") == [
        (0, 2),
        (1, 3),
        (2, 2),
    ]


def test_rerun_overwrites_only_target_month(spark, tmp_path):
    initial_lines = [line("1", 1, "2021-01-31 23:59"), line("2", 2, "2021-02-01")]
    table = SnapshotTable(spark, str(tmp_path))
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    table.backfill(ledger(spark, initial_lines))
    unchanged_rows = [(february, 1, 1.0), (february, 2, 1.0)]
    table.rerun(
        ledger(spark, [*initial_lines, line("3", 1, "2021-01-05", price=4.0)]), january
    )
    assert collect_sorted_rows(
        table.read(), "snapshot_month", "customer_id", "monetary"
    ) == [(january, 1, 5.0), *unchanged_rows]
    table.rerun(
        ledger(spark, [*initial_lines, line("3", 1, "2021-01-05", price=-4.0)]), january
    )
    assert (
        collect_sorted_rows(table.read(), "snapshot_month", "customer_id", "monetary")
        == unchanged_rows
    )


def test_incremental_history_matches_full_recompute(spark, odd_tables, lines, tmp_path):
    history = SegmentHistory(spark, str(tmp_path))
    for input_df in (filter_before(lines, datetime(2011, 9, 15)), lines, lines):
        history.update(input_df)
    assert_matches_sql(history.read(), odd_tables, segments_sql.SEGMENT_HISTORY)


@pytest.mark.parametrize("repair", ["update", "restate"])
def test_history_includes_late_arriving_data_for_closed_months(
    spark, sample_tables, tmp_path, repair
):
    history = SegmentHistory(spark, str(tmp_path))
    lines_df = invoice_lines(spark, sample_tables)
    history.update(lines_df.filter("loaded_at < TIMESTAMP_NTZ '2011-12-02'"))
    for _ in range(2):
        if repair == "update":
            history.update(lines_df)
        else:
            restate_segments(lines_df, str(tmp_path), history)
        assert_matches_sql(history.read(), sample_tables, segments_sql.SEGMENT_HISTORY)


def test_customer_returning_after_gap_gets_new_history_row(spark, tmp_path):
    history = SegmentHistory(spark, str(tmp_path))
    months = [date(2021, month, 1) for month in (1, 2, 4, 5)]
    snapshot_df = create_literal_table(
        spark, [(1, "promising")], "customer_id bigint, segment string"
    )
    for month in [*months, months[-1]]:
        history.merge(
            snapshot_df.limit(0) if month == months[2] else snapshot_df, month
        )
    assert collect_sorted_rows(history.read()) == [
        (1, months[0], months[2], "promising", 2),
        (1, months[3], None, "promising", 1),
    ]


def test_remerging_latest_month_replaces_previous_merge(spark, tmp_path):
    history = SegmentHistory(spark, str(tmp_path))
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    for month, segments in [(january, "aa"), (february, "abc"), (february, "ba")]:
        history.merge(
            create_literal_table(
                spark, enumerate(segments), "customer_id bigint, segment string"
            ),
            month,
        )
    expected = [
        (0, january, february, "a", 1),
        (0, february, None, "b", 1),
        (1, january, None, "a", 2),
    ]
    assert collect_sorted_rows(history.read()) == expected


def test_backfill_rewrites_latest_open_month(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    lines = [line("1", 1, "2021-01-31"), line("2", 1, "2021-02-01")]
    table.backfill(ledger(spark, lines))
    assert table.backfill(ledger(spark, [*lines, line("3", 1, "2021-02-20")])) == [
        date(2021, 2, 1)
    ]
    assert collect_sorted_rows(table.read(), "snapshot_month", "frequency") == [
        (date(2021, 1, 1), 1),
        (date(2021, 2, 1), 3),
    ]
