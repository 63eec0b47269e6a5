"""Customer exports: one row of lifetime totals per customer, split into online and offline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import (
    apply_to_columns,
    as_number,
    columns_containing,
    quoted,
)
from tillmark.functions.dates import parse_timestamp
from tillmark.quality import TypeFamily, report_quality_issue, require_columns

# Maps each cross-channel total to its online and offline source columns.
_TOTAL_SOURCE_COLUMNS = {
    "order_num_total": ("order_num_total_ever_online", "order_num_total_ever_offline"),
    "customer_value_total": (
        "customer_value_total_ever_online",
        "customer_value_total_ever_offline",
    ),
}
_AMOUNT_COLUMNS = [name for pair in _TOTAL_SOURCE_COLUMNS.values() for name in pair]

EXPORT_COLUMNS = {
    "master_id": TypeFamily.NUMBER_OR_TEXT,
    "last_order_date": TypeFamily.TIME_OR_TEXT,
    **dict.fromkeys(_AMOUNT_COLUMNS, TypeFamily.NUMBER),
}


def with_channel_totals(customers: DataFrame) -> DataFrame:
    """Add ``order_num_total`` and ``customer_value_total``; each is null if either channel's value is missing."""
    require_columns(customers, dict.fromkeys(_AMOUNT_COLUMNS, TypeFamily.NUMBER))
    totals = {
        name: F.col(online) + F.col(offline)
        for name, (online, offline) in _TOTAL_SOURCE_COLUMNS.items()
    }
    return apply_to_columns(customers, _AMOUNT_COLUMNS, as_number).withColumns(totals)


def parse_date_columns(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse every string column with ``date`` in its name as a timestamp. Unparseable values become null."""
    return apply_to_columns(
        df, _get_string_date_columns(df), lambda col: parse_timestamp(col, date_format)
    )


def prepare_customers(
    customers: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Validate the export's schema, parse its dates and add cross-channel totals."""
    require_columns(customers, EXPORT_COLUMNS)
    return with_channel_totals(parse_date_columns(customers, date_format))


def check_dates(
    df: DataFrame, date_format: str | None = None, *, strict: bool = False
) -> dict[str, int]:
    """Count and report, per date column, the values that ``parse_date_columns`` cannot parse."""
    columns = {name: F.col(quoted(name)) for name in _get_string_date_columns(df)}
    if not columns:
        return {}
    exprs = [
        (F.count(col) - F.count(parse_timestamp(col, date_format))).alias(name)
        for name, col in columns.items()
    ]
    invalid_counts = {
        name: count for name, count in df.agg(*exprs).first().asDict().items() if count
    }
    if invalid_counts:
        details = ", ".join(
            f"{count} in {name}" for name, count in invalid_counts.items()
        )
        report_quality_issue(f"unparseable dates: {details}", strict=strict)
    return invalid_counts


def channel_summary(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, orders and spend per order channel."""
    return (
        with_channel_totals(customers.filter("order_channel IS NOT NULL"))
        .groupBy("order_channel")
        .agg(
            F.count("master_id").alias("customer_count"),
            *(
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in _TOTAL_SOURCE_COLUMNS
            ),
        )
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's last row in an export, in the schema that ``upsert_customers`` maintains."""
    latest = _get_latest_per_customer(customers, F.col("row_id")).drop("row_id")
    return latest.selectExpr(
        "*", "bigint(NULL) AS update_id", "CAST(NULL AS timestamp_ntz) AS exported_at"
    )


def upsert_customers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, keeping the latest record per customer by ``exported_at``, then ``update_id``.

    The latest record replaces the whole row, including nulls. The upsert is idempotent and order-independent.
    """
    version = F.struct("exported_at", "update_id")
    old_df, new_df = (
        _get_latest_per_customer(df, version)
        for df in (current, updates.select(current.columns))
    )
    # A join avoids reshuffling rows that are already partitioned by customer.
    joined = old_df.alias("old").join(
        new_df.alias("new"), F.expr("old.master_id = new.master_id"), "full"
    )
    is_not_stale = F.struct("new.exported_at", "new.update_id") >= F.struct(
        "old.exported_at", "old.update_id"
    )
    use_update = F.col("new.master_id").isNotNull() & is_not_stale
    return joined.select(
        *(
            F.when(use_update, F.col(f"new.{quoted(name)}"))
            .otherwise(F.col(f"old.{quoted(name)}"))
            .alias(name)
            for name in old_df.columns
        )
    )


def orders_since_export(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return whether each exported customer ``bought`` again according to ``updates``, and their ``added_spend``.

    ``bought`` is false if either order count is missing. ``added_spend`` is null for non-buyers or missing spend.
    """
    old = current_customers(
        with_channel_totals(customers).select(
            "row_id", "master_id", *_TOTAL_SOURCE_COLUMNS
        )
    )
    new = _get_latest_per_customer(
        with_channel_totals(updates).select(old.columns),
        F.struct("exported_at", "update_id"),
    )
    before, after = (
        df.select("master_id", *_TOTAL_SOURCE_COLUMNS) for df in (old, new)
    )
    joined = before.join(
        after.toDF("master_id", "orders", "spend"), "master_id", "left"
    )
    has_new_orders = F.coalesce(
        F.col("orders") > F.col("order_num_total"), F.lit(False)
    )
    added_spend = F.when(has_new_orders, F.col("spend") - F.col("customer_value_total"))
    return joined.select(
        "master_id", has_new_orders.alias("bought"), added_spend.alias("added_spend")
    )


def _get_latest_per_customer(df: DataFrame, version: Column) -> DataFrame:
    # Unlike a window, an aggregate handles skewed IDs with partial aggregation before the shuffle.
    payload = F.struct(*(quoted(name) for name in df.columns if name != "master_id"))
    latest = (
        df.filter("master_id IS NOT NULL")
        .groupBy("master_id")
        .agg(F.max_by(payload, version).alias("row"))
    )
    return latest.select("master_id", "row.*")


def _get_string_date_columns(df: DataFrame) -> list[str]:
    dtypes = dict(df.dtypes)
    return [name for name in columns_containing(df, "date") if dtypes[name] == "string"]
