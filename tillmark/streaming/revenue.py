"""Running totals of revenue: per invoice, per day and country, and per week and segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import add_days, week_start
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.reports import filter_invoiced_lines
from tillmark.runtime import get_shuffle_partitions
from tillmark.sources.stored_table import StoredTable
from tillmark.streaming.base import ROCKSDB_STATE_SETTINGS, StreamJob

UNSEGMENTED = "unsegmented"


class _StatefulAggregationJob(StreamJob):
    """Base class for stateful streaming aggregations that upsert the totals updated by each micro-batch.

    Partial aggregation runs before rows reach the state store, so a hot key produces one row per task.
    The number of state partitions cannot change after the first run, so size ``state_partitions`` for expected
    state growth. It defaults to ``spark.sql.shuffle.partitions`` and never depends on the available cores.
    """

    output_mode = "update"
    name: str
    schema: str
    key: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, base_path: str, state_partitions: int | None = None
    ):
        super().__init__(spark, base_path)
        num_partitions = state_partitions or get_shuffle_partitions(spark)
        self.settings = {
            **self.settings,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        self.table = StoredTable(
            spark, f"{base_path}/{self.name}", self.schema, self.key
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # This batch is already written, but Spark only commits its state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class InvoiceTotalsJob(_StatefulAggregationJob):
    """Aggregate line count, revenue and latest load time per invoice, no matter how late its lines arrive."""

    name = "invoice_totals"
    schema = "invoice string, line_count bigint, total_price double, last_loaded_at timestamp_ntz"
    key = ("invoice",)
    settings = ROCKSDB_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped_by_invoice = filter_invoiced_lines(stream_df).groupBy("invoice")
        return grouped_by_invoice.agg(
            F.count("*").alias("line_count"),
            F.sum("total_price").alias("total_price"),
            F.max("loaded_at").alias("last_loaded_at"),
        )


class DailyRevenueJob(_StatefulAggregationJob):
    """Aggregate line count, units and revenue per invoice day and country.

    ``late_count`` is the number of lines loaded more than one day after their invoice timestamp.
    """

    name = "daily_revenue"
    schema = "invoice_day date, country string, line_count bigint, total_unit bigint, revenue double, late_count bigint"
    key = ("invoice_day", "country")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        invoice_ts = F.col("invoice_date")
        daily_groups = clean_transactions(stream_df).groupBy(
            invoice_ts.cast("date").alias("invoice_day"), "country"
        )
        return daily_groups.agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_unit"),
            F.sum("total_price").alias("revenue"),
            F.count_if(F.col("loaded_at") > add_days(invoice_ts, 1)).alias(
                "late_count"
            ),
        )


class SegmentRevenueJob(StreamJob):
    """Aggregate weekly line count and revenue per segment, using a static customer-to-segment mapping.

    Each micro-batch is pre-aggregated by customer and week before the segment join to avoid data skew.
    A stream-static join would shuffle all lines of the largest customer to one task.
    """

    def __init__(self, spark: SparkSession, base_path: str, id_type: str = "bigint"):
        super().__init__(spark, base_path)
        self.segments = StoredTable(
            spark,
            f"{base_path}/fixed_segments",
            f"customer_id {id_type}, segment string",
        )
        self.table = StoredTable(
            spark,
            f"{base_path}/segment_revenue",
            "week_start date, segment string, line_count bigint, revenue double",
        )

    def fix_segments(self, segments_df: DataFrame) -> None:
        """Write the customer-to-segment mapping only once, so a restart cannot reassign customers."""
        self.segments.replace(segments_df, 0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if not self.segments.has(0):
            raise RuntimeError("call fix_segments before starting the stream")
        return clean_transactions(stream_df).select(
            "customer_id", "invoice_date", "total_price"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = batch_df.groupBy(
            "customer_id", week_start(F.col("invoice_date")).alias("week_start")
        ).agg(F.count("*").alias("line_count"), F.sum("total_price").alias("revenue"))
        segmented_df = weekly_df.join(
            self.segments.read(), "customer_id", "left"
        ).na.fill({"segment": UNSEGMENTED})
        combined_df = self.table.read(before=batch_id).unionByName(
            segmented_df.drop("customer_id")
        )
        totals_df = combined_df.groupBy("week_start", "segment").agg(
            F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")
        )
        self.table.replace(totals_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
