"""Tests for reading raw CSV exports and writing results and audience lists."""

import csv
import gzip
import io
import logging
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.support import checkpointed, read_csv_folder, collect_sorted_rows
from tillmark.jobs import campaigns
from tillmark.jobs.ingest import ingest_exports
from tillmark.jobs.segmentation import segment_ledger
from tillmark.plans.loading import sink_csv_ids
from tillmark.quality import DataQualityError
from tillmark.runtime import session_settings
from tillmark.sources import sinks
from tillmark.sources.csv_files import (
    infer_types,
    parse_records,
    read_csv,
    read_csv_lines,
)
from tillmark.sources.tables import create_literal_table, read_table


def make_raw_lines_df(spark, lines):
    return create_literal_table(
        spark, enumerate(["header", *lines], start=1), "line_no bigint, raw_line string"
    )


@given(
    records=st.lists(
        st.tuples(*[st.text('a," \\#é', max_size=5)] * 2), min_size=50, max_size=100
    )
)
def test_parse_records_round_trips_csv_writer_output(spark, records):
    csv.writer(buffer := io.StringIO()).writerows(records)
    parsed_df = parse_records(
        make_raw_lines_df(spark, buffer.getvalue().splitlines()),
        StructType.fromDDL("a string, b string"),
    )
    assert collect_sorted_rows(parsed_df, "line_no", "status", "a", "b") == [
        (n, "ok", a or None, b or None) for n, (a, b) in enumerate(records, start=2)
    ]


def test_parse_records_assigns_status_per_line(spark):
    # The malformed lines are synthetic test data.
    cases = {
        '"a,1': "bad_shape",
        'a"b,1': "bad_shape",
        '"a" ,1': "bad_shape",
        "a,1,": "bad_shape",
        "a;1": "bad_shape",
        "a,+1": "bad_number",
        "a,.5": "bad_number",
        "a,NaN": "bad_number",
        "a,١": "bad_number",
        'a,"-1.50"': "ok",
        '"' + 'x""' * 50_000 + '",': "ok",
    }
    parsed_df = parse_records(
        make_raw_lines_df(spark, [*cases, ""]), StructType.fromDDL("a string, n double")
    )
    assert [
        status for _, status in collect_sorted_rows(parsed_df, "line_no", "status")
    ] == list(cases.values())


def test_single_value_can_widen_inferred_type(spark):
    inferred_df = infer_types(
        make_raw_lines_df(spark, ["1,1,1,1", '"-2",2.5,,x']), list("abcd")
    )
    types = dict(collect_sorted_rows(inferred_df, "column_name", "inferred_type"))
    assert types == {"a": "bigint", "b": "double", "c": "double", "d": "string"}


def test_line_numbers_are_consecutive_across_file_splits(spark, any_size, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(1, 300)],
        "b.csv.gz": ["header", "last"],
    }
    (tmp_path / "a.csv").write_text(
        "\r\n".join(lines_by_file["a.csv"]), encoding="utf-8-sig"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"header\nlast\n"))
    (tmp_path / "notes.txt").write_text("not an export")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_sorted_rows(read_csv_lines(spark, str(tmp_path)))
    expected = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, start=1)
    ]
    assert [
        (name.rpartition("/")[2], line_no, text) for _, name, line_no, text in actual
    ] == expected


def test_malformed_lines_are_quarantined_with_location_and_reason(
    spark, odd_tables, tmp_path
):
    lines_df = read_table(spark, odd_tables, "channel_csv_lines")
    for _ in range(2):
        records_df = ingest_exports(lines_df, str(tmp_path))
    malformed_df = lines_df.join(
        records_df.filter("status != 'ok'").select("line_id", "status"), "line_id"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/malformed_lines"))
        == collect_sorted_rows(malformed_df)
        != []
    )
    stored_df = spark.read.parquet(f"{tmp_path}/export_records/status=ok").drop(
        "file_name", "line_no", "raw_line"
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        records_df.filter("status = 'ok'").drop("status")
    )


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    rows = [
        (' a, "b"\nc\\ ', datetime(2011, 1, 2, 3, 4, 5, 6), 1),
        ("é", datetime(2011, 1, 2), 2),
        (None, None, 3),
    ]
    df = create_literal_table(
        spark, rows, "note string, time timestamp_ntz, customer_id int"
    )
    assert sinks.write_keyed_csv(df, f"{tmp_path}/out") == 3
    reloaded_df = read_csv(
        spark,
        f"{tmp_path}/out",
        "customer_id int, note string, time timestamp_ntz",
        multi_line=True,
    )
    assert collect_sorted_rows(reloaded_df, *df.columns) == collect_sorted_rows(df)
    assert read_csv(spark, f"{tmp_path}/out", multi_line=True).dtypes[0] == (
        "customer_id",
        "bigint",
    )


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        sinks.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_refuses_to_overwrite_table_from_another_writer(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/ledger")
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(1), f"{tmp_path}/ledger")
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 3


def test_refuses_to_overwrite_output_after_unrelated_files_are_added(spark, tmp_path):
    sinks.write_csv(spark.range(1), f"{tmp_path}/out")
    (tmp_path / "out/remarks.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="remarks.txt"):
        sinks.write_csv(spark.range(1), f"{tmp_path}/out")


def test_ingest_does_not_checkpoint_raw_lines(spark, large_tables, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join(f"{number},,,,,,,1,1,1,1," for number in range(501))
    )
    with checkpointed(spark) as checkpoint_sizes:
        assert (
            ingest_exports(
                read_csv_lines(spark, str(tmp_path)), f"{tmp_path}/out"
            ).count()
            == 500
        )
    assert max(checkpoint_sizes) == 1


def test_id_export_preserves_empty_ids(spark, tmp_path):
    ids_df = create_literal_table(
        spark, [("a",), ("",), (" ",), (None,)], "master_id string"
    )
    ids_df.write.parquet(f"{tmp_path}/channel_customers.parquet")
    assert collect_sorted_rows(sink_csv_ids(spark, str(tmp_path))) == [
        ("",),
        (" ",),
        ("a",),
    ]


def test_exports_each_audience_separately_and_logs_row_count(
    spark, odd_tables, tmp_path, caplog
):
    lines_df = read_table(spark, odd_tables, "channel_csv_lines")
    with caplog.at_level(logging.INFO, "tillmark"):
        members = collect_sorted_rows(
            campaigns.audiences_from_csv(lines_df, str(tmp_path)),
            "audience",
            "master_id",
        )
    for name in ("new_brand", "discount"):
        exported_pdf = read_csv_folder(tmp_path / f"{name}_audience")
        assert list(exported_pdf.columns) == ["master_id"]
        assert sorted(exported_pdf.master_id) == [
            master_id for audience, master_id in members if audience == name
        ]
        assert f"audience {name} has {len(exported_pdf)} rows" in caplog.text
    with pytest.raises(DataQualityError, match="unparseable dates"):
        campaigns.audiences_from_csv(lines_df, str(tmp_path), strict=True)


def test_campaign_export_rerun_removes_stale_partitions(spark, odd_tables, tmp_path):
    customers_df, campaigns_df = (
        read_table(spark, odd_tables, name)
        for name in ("channel_customers", "campaigns")
    )
    campaigns.export_campaigns(customers_df, campaigns_df, str(tmp_path))
    members_df = campaigns.export_campaigns(
        customers_df, campaigns_df.filter("campaign_id = 2"), str(tmp_path)
    )
    [partition_dir] = (tmp_path / "campaign_audiences").glob("campaign_id=*")
    assert sorted(
        read_csv_folder(partition_dir).itertuples(index=False)
    ) == collect_sorted_rows(members_df, "master_id")


def test_empty_campaign_exports_header_only_csv(spark, sample_tables, tmp_path):
    customers_df, campaigns_df = (
        read_table(spark, sample_tables, name)
        for name in ("channel_customers", "campaigns")
    )
    members_df = campaigns.export_campaigns(customers_df, campaigns_df, str(tmp_path))
    exports = [
        read_csv_folder(partition_dir)
        for partition_dir in (tmp_path / "campaign_audiences").glob("campaign_id=*")
    ]
    assert [list(pdf.columns) for pdf in exports] == [
        ["master_id"]
    ] * campaigns_df.count()
    assert (min(map(len, exports)), sum(map(len, exports))) == (0, members_df.count())


def test_mailing_lists_are_partitioned_by_segment(spark, odd_tables, tmp_path):
    segments_df = segment_ledger(read_table(spark, odd_tables, "invoice_lines"))
    campaigns.export_mailing_lists(
        segments_df, read_table(spark, odd_tables, "contacts"), str(tmp_path)
    )
    for segment, row_count in collect_sorted_rows(
        segments_df.groupBy("segment").count()
    ):
        exported_pdf = read_csv_folder(tmp_path / f"mailing_lists/segment={segment}")
        assert (len(exported_pdf), list(exported_pdf.columns)) == (
            row_count,
            ["customer_id", "has_contact", "last_name", "email"],
        )
