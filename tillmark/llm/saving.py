"""Truncate lineage by materializing DataFrames to shared storage, so that long jobs survive executor loss."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillmark.runtime import Checkpoint, checkpoint, make_run_path, session_settings
from tillmark.sources.folders import get_filesystem_and_path

# A step's shuffle files are never read again once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows may be large, so the writer checks its buffer sizes starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


def save(frame: DataFrame, **stats: Column) -> Checkpoint:
    """Create a reliable checkpoint of ``frame``, recording its row count and the ``stats`` aggregates."""
    with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(frame, **stats)


def write_parquet(frame: DataFrame, folder: str) -> None:
    """Write ``frame`` as Parquet, supporting rows of any size. ``folder`` must not already exist."""
    with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        frame.write.options(**_PARQUET_OPTIONS).parquet(folder)


@dataclass(frozen=True)
class ScratchTable(Checkpoint):
    """An intermediate Parquet table written by ``store`` to its own new folder."""

    _folder: str

    def without(self, *columns: str) -> "ScratchTable":
        """Return a view of this table with ``columns`` dropped."""
        return replace(self, frame=self.frame.drop(*columns))

    def discard(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        file_system, path = get_filesystem_and_path(
            self.frame.sparkSession, self._folder
        )
        file_system.delete(path, True)


def store(frame: DataFrame, name: str, **stats: Column) -> ScratchTable:
    """Like ``save``, but write Parquet, which is smaller, supports column pruning and gives the planner a known size.

    Use this in iterative algorithms: size estimates multiply at every join, and a checkpoint propagates them.
    """
    spark = frame.sparkSession
    observation = Observation()
    folder = make_run_path(spark, name)
    aggregates = [column.alias(stat_name) for stat_name, column in stats.items()]
    write_parquet(
        frame.observe(observation, F.count("*").alias("_rows"), *aggregates), folder
    )
    metrics = dict(observation.get)
    return ScratchTable(
        spark.read.schema(frame.schema).parquet(folder),
        metrics.pop("_rows"),
        metrics,
        folder,
    )
