"""Cleaning rules that determine which invoice lines count as purchases."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import none_missing, as_number
from tillmark.functions.dates import timestamp_ntz_literal
from tillmark.quality import TypeFamily, require_columns
from tillmark.sources.schemas import LEDGER_HEADERS
from tillmark.sources.tables import create_literal_table

# A capital C anywhere in an invoice number marks a cancellation.
CANCELLATION_MARKER = "C"
OUTCOME_KEPT = "kept"

LINE_COLUMNS = {
    "invoice": TypeFamily.TEXT,
    "quantity": TypeFamily.NUMBER,
    "invoice_date": TypeFamily.TIME,
    "price": TypeFamily.NUMBER,
    "customer_id": TypeFamily.NUMBER_OR_TEXT,
}


def with_standard_names(lines: DataFrame) -> DataFrame:
    """Rename spreadsheet headers, such as ``Customer ID``, to the standard column names."""
    return lines.withColumnsRenamed(
        {header: name for name, header in LEDGER_HEADERS.items()}
    )


def line_total() -> Column:
    """Return quantity times price, or null if either is missing."""
    return as_number("quantity") * as_number("price")


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``total_price``."""
    return lines.withColumn("total_price", line_total())


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, or in any column of ``subset``."""
    return df.filter(none_missing(df, df.columns if subset is None else subset))


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Drop the lines of cancelled invoices. Lines with a null invoice number are kept."""
    return lines.filter(F.col("invoice").isNull() | _not_cancelled())


def keep_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows in which every named column is a positive number."""
    for name in columns:
        df = df.filter(none_missing(df, [name]) & (F.col(name) > 0))
    return df


def filter_before(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the lines with an ``invoice_date`` before ``cutoff``."""
    return lines.filter(F.col("invoice_date") < timestamp_ntz_literal(cutoff))


def filter_on_or_after(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the lines with an ``invoice_date`` at or after ``cutoff``."""
    return lines.filter(F.col("invoice_date") >= timestamp_ntz_literal(cutoff))


def clean_transactions(
    lines: DataFrame, *, positive_quantity: bool = True, positive_price: bool = False
) -> DataFrame:
    """Keep complete, uncancelled lines, by default only those with a positive quantity, and add ``total_price``.

    A null or NaN in any column drops the line, even if no job uses that column. Select the required columns
    first to avoid this and to prune the scan. Duplicates are kept. Set ``positive_price`` for model input.
    """
    for predicate in _build_cleaning_rules(
        lines, positive_quantity, positive_price
    ).values():
        lines = lines.filter(predicate)
    return with_line_total(lines)


def label_outcomes(lines: DataFrame, *, positive_price: bool = False) -> DataFrame:
    """Add ``outcome``: the first cleaning rule that a line fails, or ``kept``."""
    outcome = F.lit(OUTCOME_KEPT)
    for name, predicate in reversed(
        _build_cleaning_rules(lines, True, positive_price).items()
    ):
        outcome = F.when(predicate, outcome).otherwise(name)
    return lines.withColumn("outcome", outcome)


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Aggregate line count, customer count and value per cleaning outcome, with zeros for empty outcomes."""
    outcome_stats = (
        label_outcomes(lines, positive_price=True)
        .groupBy("outcome")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum(line_total()).alias("total_price"),
        )
    )
    outcome_names = [*_build_cleaning_rules(lines, True, True), OUTCOME_KEPT]
    outcomes = create_literal_table(
        lines.sparkSession, [(name,) for name in outcome_names], "outcome string"
    )
    return outcomes.join(outcome_stats, "outcome", "left").na.fill(0)


def _not_cancelled() -> Column:
    return ~F.col("invoice").contains(CANCELLATION_MARKER)


def _build_cleaning_rules(
    lines: DataFrame, positive_quantity: bool, positive_price: bool
) -> dict[str, Column]:
    """Return the predicates that a valid line must satisfy, in order, keyed by their failure outcome."""
    require_columns(lines, LINE_COLUMNS)
    rules = {
        "incomplete": none_missing(lines, lines.columns),
        "cancelled": _not_cancelled(),
    }
    if positive_quantity:
        rules["bad_quantity"] = F.col("quantity") > 0
    if positive_price:
        rules["bad_price"] = F.col("price") > 0
    return rules
