"""Customer tables maintained by incremental merges instead of full refreshes."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import timestamp_ntz_literal
from tillmark.operators.channel import current_customers, upsert_customers
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.joins import broadcast_if_small, bloom_prefilter
from tillmark.runtime import (
    Checkpoint,
    checkpoint,
    run_in_parallel,
    measure,
    make_run_path,
)
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA
from tillmark.sources.sinks import write_table
from tillmark.sources.stored_table import StoredTable

_MICROSECOND = timedelta(microseconds=1)
_INVOICE_KEY = ["customer_id", "invoice"]
_MAX_RANGES = 32


class CustomerTotals:
    """The ``customer_totals`` table, aggregated incrementally across loads.

    A state table tracks the invoices already counted for each customer, so an invoice spanning several loads is
    counted once without rereading old lines. Each load scans only the stored invoice numbers within its own
    ranges, and prefilters them with a Bloom filter of its invoices to reduce the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        self.invoices = StoredTable(
            spark,
            f"{folder}/counted_invoices",
            f"customer_id {id_type}, invoice string",
        )
        self.totals = StoredTable(
            spark,
            f"{folder}/customer_totals",
            f"customer_id {id_type}, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
            "total_transaction bigint, total_unit bigint, total_purchase double",
            key=["customer_id"],
        )

    def merge(self, purchases: DataFrame, load_number: int) -> None:
        """Merge cleaned lines under a monotonically increasing ``load_number``, skipping loads already committed.

        Both writes are based on the table versions before the load, so an interrupted load is safe to retry.
        """
        if not self.totals.has(load_number):
            self._merge_invoices(
                checkpoint(_aggregate_invoices(purchases)), load_number
            )

    def _merge_invoices(self, batch: Checkpoint, load_number: int) -> None:
        if (last_started := self.invoices.latest_version()) not in (
            load_number,
            self.totals.latest_version(),
        ):
            raise ValueError(
                f"load {last_started} was stopped halfway and must be repeated before load {load_number}"
            )
        incoming = batch.frame
        counted = bloom_prefilter(
            self.invoices.read(before=load_number).filter(
                _invoice_range_filter(incoming)
            ),
            incoming,
            _INVOICE_KEY,
        )
        self.invoices.append(
            incoming.join(counted, _INVOICE_KEY, "left_anti").sortWithinPartitions(
                "invoice"
            ),
            load_number,
        )

        customer_ids = broadcast_if_small(
            incoming.select("customer_id").distinct(), batch.rows
        )
        existing = self.totals.read(before=load_number, only=customer_ids)
        new_invoices = self.invoices.written_as(load_number).selectExpr(
            "customer_id", "1L AS total_transaction"
        )
        increments = incoming.unionByName(new_invoices, allowMissingColumns=True)
        by_customer = existing.unionByName(increments.select(existing.columns)).groupBy(
            "customer_id"
        )
        merged = by_customer.agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            *(
                F.sum(name).alias(name)
                for name in ("total_transaction", "total_unit", "total_purchase")
            ),
        )
        self.totals.upsert(merged, load_number)

    def catch_up(self, lines: DataFrame, cutoffs: Iterable[datetime] = ()) -> None:
        """Merge raw lines loaded after the last committed load, as one load per cutoff plus one for the remainder.

        The lines are scanned once and staged as invoice totals partitioned by load. Pass only new files if possible,
        since older lines are read and then filtered out. Load numbers derive from the maximum ``loaded_at``, so a
        later run completes any interrupted load before continuing, even if it uses different cutoffs.
        """
        watermark = self.totals.latest_version()
        last_started = self.invoices.latest_version()
        boundaries = {_to_load_number(cutoff) for cutoff in cutoffs}
        if last_started is not None:
            boundaries = {
                max(boundary, last_started) for boundary in boundaries | {last_started}
            }
        partition_col = sum(
            (_loaded_after(boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        new_lines = clean_transactions(
            lines if watermark is None else lines.filter(_loaded_after(watermark))
        ).withColumn("part", partition_col)
        totals = _aggregate_invoices(
            new_lines, ["part"], F.max("loaded_at").alias("loaded_at")
        )
        staged = write_table(
            totals, make_run_path(lines.sparkSession, "loads"), ["part"]
        )
        for partition in range(len(boundaries) + 1):
            batch = measure(
                staged.filter(F.col("part") == partition), latest=F.max("loaded_at")
            )
            if batch.rows:
                self._merge_invoices(batch, _to_load_number(batch.stats["latest"]))

    def read(self) -> DataFrame:
        """Read the current totals, one row per customer."""
        return self.totals.read()


def _aggregate_invoices(
    purchases: DataFrame, by: Iterable[str] = (), *extra_aggs: Column
) -> DataFrame:
    invoice_time = F.col("invoice_date").cast("timestamp_ntz")
    return purchases.groupBy(*by, *_INVOICE_KEY).agg(
        F.min(invoice_time).alias("first_purchase"),
        F.max(invoice_time).alias("last_purchase"),
        F.sum("quantity").alias("total_unit"),
        F.sum("total_price").alias("total_purchase"),
        *extra_aggs,
    )


def _invoice_range_filter(incoming: DataFrame) -> Column:
    """Build a predicate of a few ranges covering a load's invoice numbers, for Parquet data skipping.

    Invoice numbers increase over time, so most older files are skipped. Each invoice series, identified by its first
    character and length, is hashed to a bucket with its own range.
    """
    series_bucket = F.pmod(
        F.hash(F.substring("invoice", 1, 1), F.length("invoice")), F.lit(_MAX_RANGES)
    )
    ranges = (
        incoming.groupBy(series_bucket)
        .agg(F.min("invoice"), F.max("invoice"))
        .collect()
    )
    return reduce(
        lambda acc, row: acc | F.col("invoice").between(row[1], row[2]),
        ranges,
        F.lit(False),
    )


def _to_load_number(timestamp: datetime) -> int:
    return (timestamp - datetime.min) // _MICROSECOND


def _loaded_after(load_number: int) -> Column:
    return F.col("loaded_at") > timestamp_ntz_literal(
        datetime.min + load_number * _MICROSECOND
    )


def compute_load_boundaries(lines: DataFrame, num_loads: int) -> list[datetime]:
    """Return cutoffs that split the ``loaded_at`` range into equal intervals. Requires a scan of that column."""
    first, last = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    return (
        []
        if first is None
        else [last - (last - first) * i / num_loads for i in reversed(range(num_loads))]
    )


class CurrentCustomers:
    """The latest record for each customer, maintained by upserting later exports.

    Rows with a null ``master_id`` cannot be merged and are stored once each in separate tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        record_ddl = EXPORT_RECORD_SCHEMA.toDDL()
        update_ddl = f"{record_ddl}, update_id bigint, exported_at timestamp_ntz"
        self.table = StoredTable(
            spark, f"{folder}/customers", update_ddl, key=["master_id"]
        )
        self.rows_without_id = StoredTable(
            spark, f"{folder}/rows_without_id", f"row_id bigint, {record_ddl}"
        )
        self.updates_without_id = StoredTable(
            spark, f"{folder}/updates_without_id", update_ddl, key=["update_id"]
        )

    def start(self, customers: DataFrame) -> None:
        """Initialize the table with each customer's last row in the export, unless already initialized."""
        run_in_parallel(
            self.spark,
            lambda: self.rows_without_id.replace(
                customers.filter("master_id IS NULL"), 0
            ),
            lambda: self.table.replace(current_customers(customers), 0),
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that supersede the stored rows. The operation is idempotent."""
        if not self.table.has(0):
            raise RuntimeError("store the starting table before merging updates")
        batch = checkpoint(updates.select(self.table.schema.names))
        incoming = batch.frame
        existing = self.table.read(
            only=broadcast_if_small(incoming.select("master_id").distinct(), batch.rows)
        )
        latest = upsert_customers(
            existing.withColumn("stored", F.lit(True)),
            incoming.withColumn("stored", F.lit(False)),
        )
        without_id = incoming.filter("master_id IS NULL").distinct()
        run_in_parallel(
            self.spark,
            lambda: self.updates_without_id.upsert(
                without_id, self.updates_without_id.next_version()
            ),
            lambda: self.table.upsert(
                latest.filter("NOT stored"), self.table.next_version()
            ),
        )

    def read(self) -> DataFrame:
        """Read the current rows, each with the ``update_id`` and ``exported_at`` of its source update."""
        return self.table.read()
