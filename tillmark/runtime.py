"""Runtime utilities for Spark jobs: shared storage paths, reliable checkpoints and the small-table threshold."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SMALL_TABLE_ROWS_KEY = "spark.tillmark.smallTableRows"
DEFAULT_SMALL_TABLE_ROWS = 100_000


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to shared storage, with its row count and any other collected statistics."""

    frame: DataFrame
    rows: int
    stats: dict[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillmark-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique output path for a job run, under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillmark/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame, **stats: Column) -> Checkpoint:
    """Checkpoint ``frame``, collecting its row count and the ``stats`` aggregates in the same pass.

    DataFrames read in multiple passes are checkpointed rather than cached. Every pass then sees the same
    rows, in the same partitions and with the same floating-point sums, even if executors are lost.
    """
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    aggregates = [column.alias(name) for name, column in stats.items()]
    checkpointed_df = frame.observe(
        observation, F.expr("count(1) AS _rows"), *aggregates
    ).checkpoint()
    metrics = dict(observation.get)
    return Checkpoint(checkpointed_df, metrics.pop("_rows"), metrics)


def measure(frame: DataFrame, **stats: Column) -> Checkpoint:
    """Collect the row count and ``stats`` for a simple projection of materialized data, without checkpointing again."""
    aggregates = [column.alias(name) for name, column in stats.items()]
    metrics = frame.agg(F.expr("count(1) AS _rows"), *aggregates).first().asDict()
    return Checkpoint(frame, metrics.pop("_rows"), metrics)


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Plan a file scan's partitions once, up front, so that every pass sees each row at the same position."""
    spark, jdf = frame.sparkSession, frame._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows that may be broadcast or sorted in a single task."""
    return int(spark.conf.get(SMALL_TABLE_ROWS_KEY, str(DEFAULT_SMALL_TABLE_ROWS)))


def is_small_table(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` is known and does not exceed ``get_small_table_threshold``."""
    return row_count is not None and row_count <= get_small_table_threshold(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(frame: DataFrame) -> DataFrame:
    """Repartition across all cores for expensive per-row work, unless there are already more partitions than cores."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() <= parallelism
        else frame
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
