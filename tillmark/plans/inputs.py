"""Input tables and default settings shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.scoring import PurchaseModel, SpendModel
from tillmark.operators.cleaning import clean_transactions
from tillmark.sources.tables import read_table

# Start of the second trading year, start of its final 12 weeks (the holdout), and the analysis as-of time.
SECOND_YEAR_START = datetime(2010, 12, 1)
HOLDOUT_START = datetime(2011, 9, 17)
ANALYSIS_TIME = datetime(2011, 12, 11)

# Workbook sheet names for the two trading years.
FIRST_YEAR_SHEET = "Year 2009-2010"
SECOND_YEAR_SHEET = "Year 2010-2011"

# Model parameters used for scoring between refits; alpha is in weeks.
PURCHASE_MODEL = PurchaseModel(r=1.9, alpha=8.2, a=0.8, b=4.5)
SPEND_MODEL = SpendModel(p=3.9, q=0.5, v=3.6)

# Email domains to match in the contacts table.
TARGET_DOMAINS = ("quillbox.example", "fernmail.example")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ledger, with one row per invoice line."""
    return read_table(spark, folder, "invoice_lines")


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned ledger with line totals."""
    return clean_transactions(invoice_lines(spark, folder))


def channel_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw export of each customer's online and offline totals."""
    return read_table(spark, folder, "channel_customers")
