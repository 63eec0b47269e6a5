"""Ingest raw input into typed tables, quarantining and reporting anything that cannot be loaded."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators import channel, cleaning
from tillmark.quality import report_quality_issue
from tillmark.runtime import checkpoint
from tillmark.sources.csv_files import OK, parse_records
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA, LEDGER_LINE_SCHEMA
from tillmark.sources.sinks import write_table_and_count, write_table
from tillmark.sources.workbooks import YEAR_SHEETS, DecodedWorkbooks, decode_workbooks


def ingest_workbooks(
    files: DataFrame, output: str, sheet: str | re.Pattern = YEAR_SHEETS
) -> DataFrame:
    """Decode workbooks directly into ``ledger/part=lines``, partitioned by sheet, and return the invoice lines.

    ``files`` is a DataFrame of workbooks, e.g. from ``read_workbook_files``. All files are listed in
    ``ledger/part=files``, and unreadable ones are also listed in ``unreadable_files``.
    """
    rows = decode_workbooks(files, sheet).rows.withColumn(
        "part", F.expr("nvl2(sheet, 'lines', 'files')")
    )
    decoded = DecodedWorkbooks(
        write_table(rows, f"{output}/ledger", ["part", "sheet"]).drop("part")
    )
    _report_unreadable(decoded, output)
    return decoded.lines


def sheet_lines(files: DataFrame, sheet: str, output: str) -> DataFrame:
    """Read invoice lines from ``sheet`` in each workbook. Unreadable files are listed in ``unreadable_files``."""
    decoded = DecodedWorkbooks(checkpoint(decode_workbooks(files, sheet).rows).frame)
    _report_unreadable(decoded, output)
    return decoded.lines.select(LEDGER_LINE_SCHEMA.names)


def ingest_exports(lines: DataFrame, output: str) -> DataFrame:
    """Parse CSV lines directly into ``export_records``, with valid records in the ``status=ok`` partition.

    ``lines`` is raw text, e.g. from ``read_csv_lines``. Invalid lines are quarantined in ``malformed_lines`` with
    their source location, raw text and rejection reason. Returns every record's ``status`` and values.
    """
    is_malformed = F.col("status") != OK
    source_cols = ("file_name", "line_no", "raw_line")
    parsed = parse_records(lines).withColumns(
        {name: F.when(is_malformed, F.col(name)) for name in source_cols}
    )
    records = write_table(parsed, f"{output}/export_records", ["status"])
    rejects = records.filter(is_malformed).selectExpr(
        "line_id", *source_cols, "status AS reason"
    )
    if malformed_count := write_table_and_count(rejects, f"{output}/malformed_lines"):
        report_quality_issue(
            f"{malformed_count} malformed lines were set aside in {output}/malformed_lines"
        )
    return records.select("line_id", "status", *EXPORT_RECORD_SCHEMA.names)


def ingest_valid_records(lines: DataFrame, output: str) -> DataFrame:
    """Run ``ingest_exports`` and return only the valid records."""
    return ingest_exports(lines, output).filter(F.col("status") == OK).drop("status")


def clean_ledger(lines: DataFrame, output: str) -> DataFrame:
    """Write and return ``clean_lines``: the cleaned invoice lines used for segmentation and historical CLTV."""
    return write_table(cleaning.clean_transactions(lines), f"{output}/clean_lines")


def prepare_export(
    customers: DataFrame, *, date_format: str | None = None, strict: bool = False
) -> DataFrame:
    """Add totals to a customer export and parse its dates. Report unparseable dates, or raise if ``strict``."""
    prepared = channel.prepare_customers(customers, date_format)
    channel.check_dates(customers, date_format, strict=strict)
    return prepared


def _report_unreadable(decoded: DecodedWorkbooks, output: str) -> None:
    if unreadable_count := write_table_and_count(
        decoded.unreadable, f"{output}/unreadable_files"
    ):
        report_quality_issue(
            f"{unreadable_count} workbooks could not be read; see {output}/unreadable_files"
        )
