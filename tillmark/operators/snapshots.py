"""Month-end segment snapshots and per-customer segment history (SCD Type 2)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import nested_literal
from tillmark.functions.dates import month_start, add_days
from tillmark.operators.rfm import (
    LEDGER_OFFSET_DAYS,
    metrics_from_dated_totals,
    build_segment_table,
)
from tillmark.runtime import checkpoint, run_in_parallel


@dataclass(frozen=True)
class RunningTotals:
    """Cumulative customer totals and monthly statistics used to build the snapshots.

    Attributes:
        frame: each customer's running totals for every ``month`` with a purchase, valid until ``next_month``.
        latest: the latest purchase timestamp of every month that has one, in chronological order.
        customers: the number of customers.
        line_counts: the number of lines in each month.
    """

    frame: DataFrame
    latest: dict[date, datetime]
    customers: int
    line_counts: dict[date, int]

    @property
    def months(self) -> list[date]:
        """The months that have a snapshot."""
        return list(self.latest)


def compute_running_totals(
    purchases: DataFrame, effective_ts: Column | None = None
) -> RunningTotals:
    """Aggregate cleaned lines into the running totals for all monthly snapshots in a single scan.

    Lines are pre-aggregated by month, so each window partition holds at most one row per calendar month.
    A line is assigned to the month of ``effective_ts``, which defaults to its ``invoice_date``.
    """
    invoice_ts = F.col("invoice_date").cast("timestamp_ntz")
    month = month_start(invoice_ts if effective_ts is None else effective_ts)
    invoice_months = purchases.groupBy(
        "customer_id", "invoice", month.alias("month")
    ).agg(
        F.max(invoice_ts).alias("latest"),
        F.sum("total_price").alias("spend"),
        F.count("*").alias("lines"),
    )
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("customer_id", "invoice")
    )
    customer_months = invoice_months.withColumn(
        "opens_invoice", is_first_month
    ).groupBy("customer_id", "month")
    monthly = customer_months.agg(
        F.max("latest").alias("latest"),
        F.count_if("opens_invoice").alias("invoices"),
        F.sum("spend").alias("spend"),
        F.sum("lines").alias("lines"),
    )
    running_window = Window.partitionBy("customer_id").orderBy("month")
    totals = monthly.select(
        "customer_id",
        "month",
        F.lead("month").over(running_window).alias("next_month"),
        "lines",
        F.max("latest").over(running_window).alias("last_purchase"),
        F.sum("invoices").over(running_window).alias("total_transaction"),
        F.sum("spend").over(running_window).alias("total_purchase"),
    )
    checkpointed = checkpoint(
        totals, customers=F.count_if(F.col("next_month").isNull())
    )
    month_stats = sorted(
        checkpointed.frame.groupBy("month")
        .agg(F.max("last_purchase"), F.sum("lines"))
        .collect()
    )
    latest, line_counts = ({row.month: row[i] for row in month_stats} for i in (1, 2))
    return RunningTotals(
        checkpointed.frame, latest, checkpointed.stats["customers"], line_counts
    )


def build_monthly_snapshots(
    totals: RunningTotals, months: Sequence[date] | None = None
) -> DataFrame:
    """Build the point-in-time segment table as of the end of each of ``months`` (all months by default)."""
    cutoffs = [
        {"snapshot_month": month, "latest": latest}
        for month, latest in totals.latest.items()
        if months is None or month in months
    ]
    as_of_totals = (
        totals.frame.select(
            "*",
            F.inline(
                nested_literal(
                    cutoffs, "array<struct<snapshot_month date, latest timestamp_ntz>>"
                )
            ),
        )
        .filter(
            "month <= snapshot_month AND (snapshot_month < next_month OR next_month IS NULL)"
        )
        .withColumn("analysis_time", add_days(F.col("latest"), LEDGER_OFFSET_DAYS))
    )
    return build_segment_table(
        metrics_from_dated_totals(as_of_totals, totals.customers, ["snapshot_month"])
    )


def restatements(purchases: DataFrame, totals: RunningTotals) -> DataFrame:
    """Find customers whose segment for a month changed because of late-arriving lines.

    Each month's initial snapshot, built from the lines loaded by month end, is compared with its final snapshot.
    ``totals`` is the result of ``compute_running_totals`` on the same cleaned lines. ``late_line_count`` counts the
    customer's lines missing from the initial snapshot. It may be 0, since scores are relative to other customers.
    """
    loaded_totals = compute_running_totals(
        purchases, F.greatest("invoice_date", "loaded_at")
    )
    times_by_month = {
        month: [
            ts for load_month, ts in loaded_totals.latest.items() if load_month <= month
        ]
        for month in totals.months
    }
    initial_totals = replace(
        loaded_totals,
        latest={month: max(times) for month, times in times_by_month.items() if times},
    )
    join_keys = ["snapshot_month", "customer_id"]
    initial, final = run_in_parallel(
        purchases.sparkSession,
        lambda: build_monthly_snapshots(initial_totals).selectExpr(
            *join_keys, "segment AS first_segment"
        ),
        lambda: build_monthly_snapshots(totals).selectExpr(
            *join_keys, "segment AS final_segment"
        ),
    )
    invoice_month = month_start(F.col("invoice_date"))
    loaded_month = month_start(F.col("loaded_at"))
    late_arrivals = (
        purchases.filter(invoice_month < loaded_month)
        .groupBy(
            "customer_id", invoice_month.alias("dated"), loaded_month.alias("loaded")
        )
        .count()
    )
    late_by_month = late_arrivals.withColumn(
        "snapshot_month",
        F.expr("explode(sequence(dated, loaded - 1, INTERVAL 1 MONTH))"),
    )
    late_counts = late_by_month.groupBy(join_keys).agg(
        F.sum("count").alias("late_line_count")
    )
    changed = initial.join(final, join_keys, "full").filter(
        "first_segment IS DISTINCT FROM final_segment"
    )
    return changed.join(late_counts, join_keys, "left").na.fill({"late_line_count": 0})


def build_segment_history(snapshots: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build one row per customer and run of consecutive snapshots in the same segment.

    ``months`` lists all snapshot months. ``valid_to`` is the month of the snapshot after the run, or null
    if the run includes the latest snapshot.
    """
    calendar = nested_literal(list(months), "array<date>")
    numbered = snapshots.withColumn(
        "number", F.array_position(calendar, F.col("snapshot_month")).cast("int")
    )
    # Gaps and islands: the snapshot number minus the row number within the segment is constant across a run.
    row_number = F.row_number().over(
        Window.partitionBy("customer_id", "segment").orderBy("number")
    )
    runs = numbered.withColumn("run", F.col("number") - row_number).groupBy(
        "customer_id", "segment", "run"
    )
    return runs.agg(
        F.min("snapshot_month").alias("valid_from"),
        F.get(calendar, F.max("number")).alias("valid_to"),
        F.count("*").alias("snapshot_count"),
    ).select("customer_id", "valid_from", "valid_to", "segment", "snapshot_count")


def compute_history_upserts(
    history: DataFrame, snapshot: DataFrame, month: date
) -> DataFrame:
    """Return the segment history rows that the next snapshot extends, closes or inserts."""
    latest = snapshot.selectExpr("customer_id", "segment AS latest")
    joined = (
        history.filter("valid_to IS NULL")
        .join(latest, "customer_id", "full")
        .withColumn("month", F.lit(month))
    )
    updated_row = """named_struct(
        'valid_from', valid_from,
        'valid_to', if(segment = latest, NULL, month),
        'segment', segment,
        'snapshot_count', snapshot_count + if(segment = latest, 1, 0))"""
    inserted_row = """named_struct(
        'valid_from', month,
        'valid_to', date(NULL),
        'segment', nullif(latest, segment),
        'snapshot_count', 1L)"""
    return joined.selectExpr(
        "customer_id", f"inline(array({updated_row}, {inserted_row}))"
    ).filter("segment IS NOT NULL")


def roll_back_history(history: DataFrame, month: date) -> DataFrame:
    """Return the segment history as it was before its latest snapshot, ``month``, was merged."""
    decrement = F.col("valid_to").isNull().cast("bigint")
    reverted_cols = {
        "valid_to": F.nullif("valid_to", F.lit(month)),
        "snapshot_count": F.col("snapshot_count") - decrement,
    }
    return history.filter(F.col("valid_from") < month).withColumns(reverted_cols)


def rebuild_history_since(
    history: DataFrame, snapshots: DataFrame, months: Sequence[date], since: date
) -> DataFrame:
    """Keep ``history`` before the month ``since`` and rebuild the rest from ``snapshots``.

    ``months`` lists all snapshot months. A run that spans the boundary is merged back into one row.
    """
    prior_months = [month for month in months if month < since]
    rebuild_months = [month for month in months if month >= since]
    boundary = F.lit(rebuild_months[0] if rebuild_months else None).cast("date")
    existing = history.filter(F.col("valid_from") < since)
    rebuilt = build_segment_history(snapshots, rebuild_months)
    is_closed = F.coalesce(F.col("valid_to") < since, F.lit(False))
    starts_at_boundary = F.col("valid_from") == boundary
    prior_count = (
        len(prior_months)
        + 1
        - F.array_position(
            nested_literal(prior_months, "array<date>"), F.col("valid_from")
        )
    )
    truncated = existing.filter(~is_closed).withColumns(
        {"valid_to": boundary, "snapshot_count": prior_count}
    )
    boundary_runs = truncated.unionByName(rebuilt.filter(starts_at_boundary)).groupBy(
        "customer_id", "segment"
    )
    merged = boundary_runs.agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("snapshot_count").alias("snapshot_count"),
    )
    return (
        existing.filter(is_closed)
        .unionByName(merged)
        .unionByName(rebuilt.filter(~starts_at_boundary))
    )
