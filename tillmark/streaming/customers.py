"""Streaming jobs that maintain per-customer segments, forecasts and lapses from invoice lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs.incremental import CustomerTotals
from tillmark.models.scoring import PurchaseModel
from tillmark.models.value import with_forecasts
from tillmark.operators import lapses, rfm
from tillmark.operators.cleaning import clean_transactions, filter_before
from tillmark.operators.joins import broadcast_if_small
from tillmark.operators.lifetime import with_history
from tillmark.runtime import checkpoint
from tillmark.sources.stored_table import StoredTable
from tillmark.streaming.base import StreamJob

_PURCHASE_COLUMNS = [
    "customer_id",
    "invoice",
    "invoice_date",
    "quantity",
    "total_price",
]


class SegmentsJob(StreamJob):
    """Merges each batch into the stored customer totals, then overwrites ``rfm_segments``.

    Every customer is rescored, because the analysis time and the ranks change with each batch. Rescoring
    reads only the totals, never historical invoice lines.
    """

    def __init__(self, spark: SparkSession, output_dir: str, id_type: str = "bigint"):
        super().__init__(spark, output_dir)
        self.customers = CustomerTotals(spark, output_dir, id_type)
        schema = f"customer_id {id_type}, recency bigint, frequency bigint, monetary double, segment string"
        self.table = StoredTable(spark, f"{output_dir}/rfm_segments", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_transactions(stream_df).select(_PURCHASE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.merge(batch_df, batch_id)
        self.table.replace(
            rfm.build_segment_table(rfm.metrics_from_totals(self.customers.read())),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ForecastsJob(StreamJob):
    """Maintains each repeat customer's expected purchases next month and probability of being active at ``as_of``.

    Scores are independent across customers, so only customers whose totals the batch updated are rescored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: PurchaseModel,
        as_of: datetime,
        id_type: str = "bigint",
    ):
        super().__init__(spark, output_dir)
        self.model = model
        self.as_of = as_of
        self.customers = CustomerTotals(spark, output_dir, id_type)
        self.table = StoredTable(
            spark,
            f"{output_dir}/purchase_forecasts",
            f"customer_id {id_type}, frequency bigint, recency double, tenure double, "
            "expected_purc_1_month double, p_alive double",
            key=["customer_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_before(
            clean_transactions(stream_df, positive_price=True), self.as_of
        ).select(_PURCHASE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.merge(batch_df, batch_id)
        summary = with_history(self.customers.totals.written_as(batch_id), self.as_of)
        scores = with_forecasts(summary, self.model).withColumn(
            "p_alive", self.model.probability_alive()
        )
        self.table.upsert(scores, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LapsesJob(StreamJob):
    """Maintains ``lapses``: every period of inactivity longer than ``days``, and when the customer returned.

    The table is fully overwritten on each batch, since customers lapse without appearing in new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        days: int = 90,
        id_type: str = "bigint",
    ):
        super().__init__(spark, output_dir)
        self.days = days
        self.spans = StoredTable(
            spark,
            f"{output_dir}/purchase_spans",
            f"customer_id {id_type}, period bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz",
            key=lapses.SPAN_KEY,
        )
        self.table = StoredTable(
            spark,
            f"{output_dir}/lapses",
            f"customer_id {id_type}, last_purchase timestamp_ntz, lapsed_at timestamp_ntz, returned_at timestamp_ntz",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_transactions(stream_df).select("customer_id", "invoice_date")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spans = checkpoint(lapses.purchase_spans(batch_df, self.days))
        affected_keys = broadcast_if_small(
            new_spans.frame.select(*lapses.SPAN_KEY), new_spans.rows
        )
        existing_spans = self.spans.read(before=batch_id, only=affected_keys)
        self.spans.upsert(
            lapses.merge_spans(existing_spans.unionByName(new_spans.frame)), batch_id
        )
        self.table.replace(lapses.find_lapses(self.spans.read(), self.days), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
