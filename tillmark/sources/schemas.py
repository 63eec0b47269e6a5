"""Schemas of the input datasets."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

LEDGER_LINE_SCHEMA = (
    StructType()
    .add("invoice", StringType())
    .add("stock_code", StringType())
    .add("description", StringType())
    .add("quantity", LongType())
    .add("invoice_date", TimestampNTZType())
    .add("price", DoubleType())
    .add("customer_id", LongType())
    .add("country", StringType())
)

# Maps each LEDGER_LINE_SCHEMA column to its header in a ledger spreadsheet.
LEDGER_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

INVOICE_LINE_SCHEMA = StructType(list(LEDGER_LINE_SCHEMA)).add(
    "loaded_at", TimestampNTZType()
)

WORKBOOK_FILE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("content", BinaryType())
)

# Customer export schema. Field order matches the CSV column order.
EXPORT_RECORD_SCHEMA = (
    StructType()
    .add("master_id", StringType())
    .add("order_channel", StringType())
    .add("last_order_channel", StringType())
    .add("first_order_date", StringType())
    .add("last_order_date", StringType())
    .add("last_order_date_online", StringType())
    .add("last_order_date_offline", StringType())
    .add("order_num_total_ever_online", DoubleType())
    .add("order_num_total_ever_offline", DoubleType())
    .add("customer_value_total_ever_offline", DoubleType())
    .add("customer_value_total_ever_online", DoubleType())
    .add("interested_in_categories_12", StringType())
)
