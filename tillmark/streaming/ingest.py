"""Streaming ingestion jobs that route incoming invoice lines and workbooks into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.operators.cleaning import OUTCOME_KEPT, label_outcomes, with_line_total
from tillmark.runtime import run_in_parallel
from tillmark.sources.schemas import INVOICE_LINE_SCHEMA, LEDGER_LINE_SCHEMA
from tillmark.sources.stored_table import StoredTable
from tillmark.sources.workbooks import DecodedWorkbooks, decode_workbooks
from tillmark.streaming.base import StreamJob


class LineCleaningJob(StreamJob):
    """Appends valid invoice lines to ``clean_lines``, and invalid ones, with their outcome, to ``rejected_lines``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: StructType = INVOICE_LINE_SCHEMA,
    ):
        super().__init__(spark, output_dir)
        ddl = schema.toDDL()
        self.clean = StoredTable(
            spark,
            f"{output_dir}/clean_lines",
            f"{ddl}, total_price double",
            compact_every=None,
        )
        self.rejected = StoredTable(
            spark,
            f"{output_dir}/rejected_lines",
            f"{ddl}, outcome string",
            compact_every=None,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return label_outcomes(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("outcome") == OUTCOME_KEPT
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self.clean.append(
                with_line_total(batch_df.filter(is_valid)), batch_id
            ),
            lambda: self.rejected.append(batch_df.filter(~is_valid), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``outcome`` on every line and ``total_price`` on valid lines."""
        clean_df = self.clean.read().withColumn("outcome", F.lit(OUTCOME_KEPT))
        return self.rejected.read().unionByName(clean_df, allowMissingColumns=True)


class WorkbookIngestJob(StreamJob):
    """Decodes incoming workbooks directly into ``ledger``, and appends one row per file to ``load_log``.

    An unreadable file does not fail the stream: it is recorded in ``unreadable_files`` with its error message.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        ddl = f"file_id bigint, file_name string, problem string, sheet string, row_no bigint, {LEDGER_LINE_SCHEMA.toDDL()}"
        self.ledger = StoredTable(
            spark, f"{output_dir}/ledger", ddl, compact_every=None
        )
        self.unreadable = StoredTable(
            spark,
            f"{output_dir}/unreadable_files",
            "file_id bigint, file_name string, problem string",
        )
        self.log = StoredTable(
            spark,
            f"{output_dir}/load_log",
            "file_id bigint, status string, line_count bigint, total_quantity bigint, last_invoice_date timestamp_ntz",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.append(decode_workbooks(batch_df).rows, batch_id)
        decoded = DecodedWorkbooks(self.ledger.written_as(batch_id))
        load_stats = decoded.rows.groupBy("file_id").agg(
            F.expr("if(count(problem) > 0, 'unreadable', 'loaded') AS status"),
            F.expr("count(row_no) AS line_count"),
            F.expr("coalesce(sum(quantity), 0) AS total_quantity"),
            F.expr("max(invoice_date) AS last_invoice_date"),
        )
        self.unreadable.append(decoded.unreadable, batch_id)
        self.log.append(load_stats, batch_id)

    def read_lines(self) -> DataFrame:
        """Return the invoice lines of all files loaded so far."""
        return DecodedWorkbooks(self.ledger.read()).lines

    def read(self) -> DataFrame:
        """Return the load log. A file is logged only after its lines are committed."""
        return self.log.read()
