"""Test decoding of xlsx ledgers and the jobs that consume them."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests import brute_force
from tests.spreadsheets import HEADERS, read_ledger, workbook
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    checkpointed,
    ledger,
    open_duckdb_views,
    read_csv_folder,
    collect_sorted_rows,
)
from tillmark.jobs.ingest import ingest_workbooks
from tillmark.jobs.segmentation import segment_workbooks
from tillmark.plans import (
    fits,
    historical,
    historical_sql,
    loading,
    predictions_sql,
    segments,
    segments_sql,
    upkeep,
)
from tillmark.plans.inputs import FIRST_YEAR_SHEET, SECOND_YEAR_SHEET
from tillmark.sources.schemas import LEDGER_LINE_SCHEMA, WORKBOOK_FILE_SCHEMA
from tillmark.sources.tables import create_literal_table, read_table
from tillmark.sources.workbooks import decode_workbooks, read_workbook_files

LINES = [
    (
        "C536",
        "85A",
        ' <MUG> & "JUG"\nß𝒜 ',
        -2,
        datetime(2010, 3, 14, 2, 30, 59),
        2.55,
        2**53 + 1,
        "Velmark",
    ),
    (None, "007", "NULL", 0, datetime(1899, 12, 29, 6), -0.001, None, None),
]


def make_workbook_files_df(spark, *contents):
    return create_literal_table(
        spark,
        [(n, f"{n}.xlsx", content) for n, content in enumerate(contents)],
        WORKBOOK_FILE_SCHEMA,
    )


def collect_decoded_rows(spark, content, *columns, **options):
    return collect_sorted_rows(
        decode_workbooks(make_workbook_files_df(spark, content), **options).lines,
        "row_no",
        *columns,
    )


@pytest.mark.parametrize("inline", [False, True])
def test_lines_round_trip_regardless_of_column_order(spark, inline):
    rows = [row[::-1] for row in [HEADERS, *LINES * 400]]
    content = workbook(
        {"Notes": [HEADERS, LINES[0]], "Year 1": rows, "Year 2": []}, inline=inline
    )
    assert collect_decoded_rows(spark, content, *LEDGER_LINE_SCHEMA.names) == [
        (n, *row) for n, row in enumerate(LINES * 400, 2)
    ]


def test_cells_incompatible_with_column_type_decode_to_null(spark):
    rows = [
        ["Invoice", "Quantity", "Price", "InvoiceDate", "Extra"],
        [536365.0, 17.0, 3, 40179.999999],
        [],
        ["", ""],
        [1e21, 2.5, "3", "2010-01-01"],
        [12.5, 1e30, None, 1e30],
        [None, None, None, None, "note"],
    ]
    content = workbook({"Year 1": rows})
    assert collect_decoded_rows(
        spark, content, "invoice", "quantity", "price", "invoice_date", "country"
    ) == [
        (2, "536365", 17, 3.0, datetime(2010, 1, 2), None),
        (5, "1" + "0" * 21, None, None, None, None),
        (6, "12.5", None, None, None, None),
        (7, None, None, None, None, None),
    ]


def test_decodes_uncommon_cell_types_with_custom_schema(spark):
    xml = """
        <row><c t="str"><v>note</v></c><c t="inlineStr"><is><r><t>da</t></r><r><t>y</t></r></is></c></row>
        <row><c t="inlineStr"><is><t>a_x000D_b</t><rPh><t>hint</t></rPh></is></c><c><f>1+0</f><v>1</v></c></row>
        <row><c t="b"><v>1</v></c><c t="d"><v>2011-05-06T07:08:09</v></c></row>
        <row r="9"><c t="e"><v>#N/A</v></c><c/></row>"""
    content = workbook(
        {"a.b": xml, "axb": xml}, properties='<workbookPr date1904="1"/>'
    )
    schema = StructType.fromDDL("note string, day timestamp_ntz")
    assert collect_decoded_rows(
        spark, content, "note", "day", sheet="a.b", schema=schema
    ) == [
        (2, "a\rb", datetime(1904, 1, 2)),
        (3, "TRUE", datetime(2011, 5, 6, 7, 8, 9)),
        (9, None, None),
    ]


def test_ingest_partitions_by_sheet_and_reports_unreadable_files(
    spark, tmp_path, caplog
):
    valid_content = workbook(
        {"Year 1": [HEADERS, *LINES], "Year 2": [HEADERS, LINES[0]]}
    )
    # The corrupt files are synthetic test data.
    corrupt_files = {
        "cut.xlsx": valid_content[:300],
        "empty.xlsx": b"",
        "halfway.xlsx": workbook({"Year 1": [HEADERS, *LINES], "Year 2": "<row><c>"}),
        "text.xlsx": b"not a workbook",
    }
    (input_dir := tmp_path / "inbox").mkdir()
    for name, content in {
        "a.xlsx": valid_content,
        "copy of a.XLSX": valid_content,
        "notes.txt": b"hello",
        **corrupt_files,
    }.items():
        (input_dir / name).write_bytes(content)
    for _ in range(2):
        lines = ingest_workbooks(
            read_workbook_files(spark, str(input_dir)), f"{tmp_path}/out"
        )
    assert collect_sorted_rows(lines.groupBy("sheet").count()) == [
        ("Year 1", 4),
        ("Year 2", 2),
    ]
    assert (tmp_path / "out/ledger/part=lines/sheet=Year 2").is_dir()
    error_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_files"), "file_name", "problem"
    )
    assert [name.rpartition("/")[2] for name, error in error_rows if error] == list(
        corrupt_files
    )
    assert "4 workbooks could not be read" in caplog.text


def test_file_with_one_corrupt_byte_decodes_fully_or_is_reported_unreadable(spark):
    valid_content = workbook({"Year 1": [HEADERS, *LINES]})
    # The corruption is synthetic. Byte values 12 and 14 are the ZIP compression method IDs for bzip2 and LZMA.
    corrupt_files = [
        valid_content[:offset] + bytes([byte]) + valid_content[offset + 1 :]
        for offset in range(len(valid_content))
        for byte in (0, 12, 14, 255)
    ]
    decoded = decode_workbooks(make_workbook_files_df(spark, *corrupt_files))
    readable_count = len(corrupt_files) - decoded.unreadable.count()
    assert decoded.files.count() == len(corrupt_files)
    assert 0 < readable_count < len(corrupt_files)
    assert_same_rows(
        collect_sorted_rows(decoded.lines, *LEDGER_LINE_SCHEMA.names),
        LINES * readable_count,
    )


@pytest.fixture(scope="module")
def sample_files(sample_tables):
    files = pq.read_table(f"{sample_tables}/workbooks.parquet").to_pylist()
    return {file["file_id"]: read_ledger(file["content"]) for file in files}


def write_sheet_as_ledger(spark, lines_by_file, sheet, output_dir):
    lines = [
        (*line[2:], datetime(2012, 1, 1))
        for file_lines in lines_by_file.values()
        for line in file_lines or []
        if line[0] == sheet
    ]
    ledger(spark, lines).write.parquet(f"{output_dir}/invoice_lines.parquet")
    return output_dir


def test_ingests_all_sample_lines_without_checkpointing(
    spark, sample_tables, sample_files
):
    expected = [
        (file_id, *line)
        for file_id, lines in sample_files.items()
        for line in lines or []
    ]
    with checkpointed(spark) as checkpoint_sizes:
        assert_same_rows(
            collect_sorted_rows(loading.ingest_workbooks(spark, sample_tables)),
            expected,
        )
    assert checkpoint_sizes == []


def test_load_log_matches_sample_files(spark, sample_tables, sample_files):
    expected = []
    for file_id, lines in sample_files.items():
        status, lines = "unreadable" if lines is None else "loaded", lines or []
        latest_invoice_date = max((line[6] for line in lines if line[6]), default=None)
        expected.append(
            (
                file_id,
                status,
                len(lines),
                sum(line[5] or 0 for line in lines),
                latest_invoice_date,
            )
        )
    assert_same_rows(
        collect_sorted_rows(upkeep.stream_workbook_ingest(spark, sample_tables)),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loading.scan_workbooks, "SELECT * EXCLUDE (loaded_at) FROM invoice_lines"),
        (segments.rfm_segments_from_workbooks, segments_sql.RFM_SEGMENTS),
        (historical.historical_cltv_from_workbooks, historical_sql.HISTORICAL_CLTV),
    ],
    ids=["lines", "segments", "value"],
)
def test_first_year_sheet_queries_match_sql(
    spark, sample_tables, sample_files, tmp_path, query, sql
):
    reference_dir = write_sheet_as_ledger(
        spark, sample_files, FIRST_YEAR_SHEET, tmp_path
    )
    assert_matches_sql(query(spark, sample_tables), reference_dir, sql)


def test_second_year_sheet_predictions_match_brute_force(
    spark, sample_tables, sample_files, tmp_path
):
    connection = open_duckdb_views(
        write_sheet_as_ledger(spark, sample_files, SECOND_YEAR_SHEET, tmp_path)
    )
    expected = brute_force.fitted_predictions(
        connection.sql(predictions_sql.LIFETIME_SUMMARY).df()
    )
    actual = collect_sorted_rows(
        fits.predicted_cltv_from_workbooks(spark, sample_tables)
    )
    assert_same_rows(actual, expected.itertuples(index=False), tolerance=1e-3)


def test_segment_workbooks_also_exports_new_customers(spark, sample_tables, tmp_path):
    segments_df = segment_workbooks(
        read_table(spark, sample_tables, "workbooks"), FIRST_YEAR_SHEET, str(tmp_path)
    )
    new_customers = collect_sorted_rows(
        segments_df.filter("segment = 'new_customers'"), "customer_id"
    )
    exported_pdf = read_csv_folder(tmp_path / "new_customers")
    assert list(exported_pdf.columns) == ["row_no", "new_customer_id"]
    assert (
        exported_pdf.values.tolist()
        == [
            [str(n), str(customer_id)] for n, (customer_id,) in enumerate(new_customers)
        ]
        != []
    )
    assert len(read_csv_folder(tmp_path / "rfm_segments")) == segments_df.count()
