"""Ingestion and export queries: ledger workbooks, raw CSV exports and the three CSV sinks."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import ingest
from tillmark.operators.customers import customer_totals
from tillmark.plans.inputs import FIRST_YEAR_SHEET, channel_customers, purchases
from tillmark.runtime import make_run_path
from tillmark.sources import sinks
from tillmark.sources.csv_files import infer_types, read_csv
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA
from tillmark.sources.tables import read_table


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the yearly sheets of all ledger workbooks into one typed table of invoice lines."""
    return ingest.ingest_workbooks(
        read_table(spark, folder, "workbooks"), make_run_path(spark, "workbook_lines")
    )


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first trading year's sheet from all ledger workbooks."""
    files = read_table(spark, folder, "workbooks")
    return ingest.sheet_lines(
        files, FIRST_YEAR_SHEET, make_run_path(spark, "sheet_lines")
    )


def ingest_channel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw customer exports, with a parse status for every record and parsed values for valid records."""
    return ingest.ingest_exports(
        read_table(spark, folder, "channel_csv_lines"),
        make_run_path(spark, "export_records"),
    )


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export column's type from all its values and report the value counts per type."""
    return infer_types(
        read_table(spark, folder, "channel_csv_lines"), EXPORT_RECORD_SCHEMA.names
    )


def sink_csv_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer totals to CSV with the key column first, then read the output back."""
    totals = customer_totals(purchases(spark, folder))
    path = make_run_path(spark, "keyed_totals")
    sinks.write_keyed_csv(totals, path)
    return read_csv(spark, path, totals.schema)


def sink_csv_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer totals to CSV with a leading row number column, then read the output back."""
    path = make_run_path(spark, "numbered_totals")
    numbered_totals = sinks.write_numbered_csv(
        customer_totals(purchases(spark, folder)), path
    )
    return read_csv(spark, path, numbered_totals.schema)


def sink_csv_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer export's non-null IDs to a single-column CSV, then read the output back."""
    ids = (
        channel_customers(spark, folder)
        .select("master_id")
        .filter("master_id IS NOT NULL")
    )
    path = make_run_path(spark, "customer_ids")
    sinks.write_csv(ids, path)
    return read_csv(spark, path, ids.schema, multi_line=True).na.fill("")
