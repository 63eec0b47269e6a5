"""Shared streaming components: a file source reader and a base class for exactly-once micro-batch processing.

On restart, Spark replays an uncommitted batch from the checkpoint with the same ID and rows. Jobs use that ID
as the table version, and stored tables skip committed versions, so no data is lost or duplicated.
Watermarks are not used, because late data must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark.runtime import session_settings

# Keep unbounded state on disk in RocksDB. Changelog checkpointing uploads only the changes after each batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema."""
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    parent, sep, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{sep}{{{name}}}")


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in one directory. Reusing the directory resumes the job."""

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``, or with ``availableNow`` if none is given."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        # A query copies the session config on start, so the overrides are only needed for this call.
        with session_settings(stream_df.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
