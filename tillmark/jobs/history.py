"""Persisted monthly segment snapshots and segment change history."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.snapshots import (
    RunningTotals,
    roll_back_history,
    compute_history_upserts,
    build_monthly_snapshots,
    restatements,
    compute_running_totals,
    build_segment_history,
    rebuild_history_since,
)
from tillmark.sources.folders import exists
from tillmark.sources.sinks import (
    overwrite_partition,
    overwrite_partitions,
    write_table,
)
from tillmark.sources.stored_table import StoredTable
from tillmark.sources.tables import create_literal_table


class SnapshotTable:
    """Monthly segment snapshots, stored in ``snapshots`` partitioned by month, with a log of completed months."""

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        self.spark = spark
        self.path = f"{folder}/snapshots"
        self.schema = (
            f"snapshot_month date, customer_id {id_type}, "
            "recency bigint, frequency bigint, monetary double, segment string"
        )
        self.log = StoredTable(spark, f"{folder}/finished_months", "months array<date>")

    def backfill(self, lines: DataFrame, months_per_write: int = 36) -> list[date]:
        """Write snapshots for pending months and return those months. Rerun to resume an interrupted backfill.

        A month is logged only after it is written, and each write overwrites partial output from an interrupted run.
        The latest month may still receive lines, so it stays pending until a later month exists.
        """
        totals = compute_running_totals(clean_transactions(lines))
        completed_months = self.finished_months()
        pending_months = [
            month for month in totals.months if month not in completed_months
        ]
        for batch in batched(pending_months, months_per_write):
            overwrite_partitions(
                build_monthly_snapshots(totals, batch), self.path, ["snapshot_month"]
            )
            closed = [month for month in batch if month < totals.months[-1]]
            self.log.append(
                create_literal_table(self.spark, [(closed,)], self.log.schema),
                self.log.next_version(),
            )
        return pending_months

    def rerun(self, lines: DataFrame, month: date) -> None:
        """Recompute and overwrite a single month's partition, e.g. after late-arriving data."""
        month = month.replace(day=1)
        lines_to_date = lines.filter(
            F.col("invoice_date") < F.add_months(F.lit(month), 1).cast("timestamp_ntz")
        )
        snapshot = build_monthly_snapshots(
            compute_running_totals(clean_transactions(lines_to_date)), [month]
        )
        overwrite_partition(snapshot, self.path, "snapshot_month", month)

    def finished_months(self) -> set[date]:
        """Return the months that a backfill has completed."""
        return {month for row in self.log.read().collect() for month in row.months}

    def read(self) -> DataFrame:
        """Read all stored snapshots."""
        empty = create_literal_table(self.spark, [], self.schema)
        if not exists(self.spark, self.path):
            return empty
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(empty.columns)
        )


class SegmentHistory:
    """SCD Type 2 history of each customer's segment."""

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        schema = f"customer_id {id_type}, valid_from date, valid_to date, segment string, snapshot_count bigint"
        self.table = StoredTable(
            spark,
            f"{folder}/segment_history",
            schema,
            key=["customer_id", "valid_from"],
        )
        self.counted = StoredTable(
            spark, f"{folder}/counted_lines", "month date, line_count bigint"
        )

    def update(self, lines: DataFrame) -> None:
        """Update the history from the full ledger, with the same result as a full rebuild.

        The initial load builds all earlier months in one pass. After that, months are merged one at a time, starting
        with the latest stored month. Late-arriving lines in a closed month trigger a rebuild from that month on.
        """
        totals = compute_running_totals(clean_transactions(lines))
        version = self.table.latest_version()
        changed_months = [
            month
            for month, _ in totals.line_counts.items()
            ^ dict(self.counted.read().collect()).items()
        ]
        if (
            version is not None
            and changed_months
            and _month_version_range(min(changed_months)).stop <= version
        ):
            self.rebuild(totals, min(changed_months))
        else:
            self._extend(totals, version)
        line_counts = create_literal_table(
            lines.sparkSession, totals.line_counts.items(), self.counted.schema
        )
        self.counted.replace(line_counts, self.counted.next_version())

    def rebuild(self, totals: RunningTotals, since: date) -> None:
        """Rebuild the history from month ``since`` on. Earlier months are preserved without re-ranking."""
        snapshots = build_monthly_snapshots(
            totals, [month for month in totals.months if month >= since]
        )
        version = max(
            self.table.next_version(),
            _month_version_range(max([since, *totals.months])).start,
        )
        self.table.replace(
            rebuild_history_since(self.table.read(), snapshots, totals.months, since),
            version,
        )

    def _extend(self, totals: RunningTotals, version: int | None) -> None:
        months = [
            month
            for month in totals.months
            if version is None or version < _month_version_range(month).stop
        ]
        snapshots = build_monthly_snapshots(totals, months)
        month_col = F.col("snapshot_month")
        if version is None and len(months) > 1:
            closed_months, months = months[:-1], months[-1:]
            initial_history = build_segment_history(
                snapshots.filter(month_col <= closed_months[-1]), closed_months
            )
            self.table.replace(
                initial_history, _month_version_range(closed_months[-1]).start
            )
        for month in months:
            self.merge(snapshots.filter(month_col == month), month)

    def merge(self, snapshot: DataFrame, month: date) -> None:
        """Merge the next month's snapshot by extending, closing or inserting history rows.

        Re-merging the latest month replaces its previous merge, so the operation is idempotent.
        """
        version = self.table.latest_version()
        if version is not None and version in _month_version_range(month):
            rolled_back = roll_back_history(self.table.read(), month)
            closed = rolled_back.filter("valid_to IS NOT NULL")
            self.table.replace(
                closed.unionByName(
                    compute_history_upserts(rolled_back, snapshot, month)
                ),
                version + 1,
            )
        else:
            self.table.upsert(
                compute_history_upserts(self.table.read(), snapshot, month),
                _month_version_range(month).start,
            )

    def newest_month(self) -> date | None:
        """Return the latest merged month, if any."""
        version = self.table.latest_version()
        return None if version is None else date(*divmod(version // 10**6, 100), 1)

    def read(self) -> DataFrame:
        """Read the full history."""
        return self.table.read()


def restate_segments(
    lines: DataFrame, output: str, history: SegmentHistory | None = None
) -> DataFrame:
    """Write and return ``segment_restatements``: closed-month segment corrections caused by late-arriving lines.

    If given, ``history`` is rebuilt from the earliest affected month on. This job is idempotent.
    """
    purchases = clean_transactions(lines)
    totals = compute_running_totals(purchases)
    corrections = write_table(
        restatements(purchases, totals), f"{output}/segment_restatements"
    )
    if history and totals.months:
        first_affected_month = (
            corrections.agg(F.min("snapshot_month")).first()[0] or totals.months[-1]
        )
        history.rebuild(
            totals,
            min(first_affected_month, history.newest_month() or totals.months[0]),
        )
    return corrections


def _month_version_range(month: date) -> range:
    """Return the versions for a history whose latest month is ``month``: yyyyMM plus a six-digit merge counter."""
    first_version = (month.year * 100 + month.month) * 10**6
    return range(first_version, first_version + 10**6)
